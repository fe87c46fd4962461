"""Readers and writers: exact CSV round trip and key-range reads."""

import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from salarium.sources.csv_io import read_csv, write_csv
from salarium.sources.partitioned import read_ranges
from salarium.sources.schemas import PREPROCESSED

# Made-up texts that stress CSV quoting.
AWKWARD = [
    (1, 'a "quoted" word', " leading", 1, 2, 3, 1.5),
    (2, "", None, None, 1, 2, 2.0),
    (3, "x\r\ny\rz\n", "Привет ", 0, 0, 0, 3.25),
    (4, None, "", 1, 1, 1, 0.1),
    (5, ",", '""', 1, 1, 1, 1e300),
    (6, "  ", "tab\tinside", 2, 2, 2, 123456.789),
]


def test_csv_round_trip_is_exact(spark):
    df = spark.createDataFrame(AWKWARD, PREPROCESSED)
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    write_csv(df, path)
    back = read_csv(spark, path, PREPROCESSED)
    assert back.count() == df.count()
    assert df.exceptAll(back).count() == 0 and back.exceptAll(df).count() == 0


def test_csv_round_trip_partitioned(spark):
    schema = T.StructType([*PREPROCESSED.fields, T.StructField("split", T.StringType())])
    rows = [(*r, "train" if r[0] % 2 else "test") for r in AWKWARD]
    df = spark.createDataFrame(rows, schema)
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    write_csv(df, path, partition_by=["split"])
    back = read_csv(spark, path, schema)
    assert df.exceptAll(back.select(*df.columns)).count() == 0
    assert back.select(*df.columns).exceptAll(df).count() == 0


def test_key_ranges_hold_every_row_once(spark):
    ids = [None, None, -5, 0, 1, 7, 8, 99, 100, 101, 10**12] + [50] * 40
    df = spark.createDataFrame([(i, f"r{n}") for n, i in enumerate(ids)], "id long, t string")
    path = tempfile.mkdtemp(prefix="ranges-") + "/t"
    df.write.parquet(path)
    for parts in (1, 2, 7, 50):
        got = read_ranges(spark, path, df.schema, "id", parts)
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
        places = got.select("id", F.spark_partition_id().alias("place")).distinct()
        assert places.count() == got.select("id").distinct().count()
    got = read_ranges(spark, path, df.schema, "id", 7)
    assert got._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
