"""Explicit schemas of the source tables and of the tables the jobs write.

Reading with a fixed schema avoids inference passes over the data and makes a
changed upstream type fail loudly instead of silently changing results.
"""

from pyspark.sql import types as T

VACANCY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("published_at", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("employment", T.StringType()),
    T.StructField("experience", T.StringType()),
    T.StructField("salary", T.StringType()),
    T.StructField("scraped_at", T.TimestampType()),
])

VACANCY_ROLES = T.StructType([
    T.StructField("vacancy_id", T.LongType()),
    T.StructField("role_id", T.LongType()),
])

JOB_ROLE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])

VOCAB_LISTS = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("entries", T.ArrayType(T.StringType())),
])

CURRENCY_RATES = T.StructType([
    T.StructField("currency", T.StringType()),
    T.StructField("rate", T.DoubleType()),
])

RUN_METRICS = T.StructType([
    T.StructField("experiment", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("logged_at", T.TimestampType()),
])

RUN_PARAMS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

PREDICTIONS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("vacancy_id", T.LongType()),
    T.StructField("role_id", T.LongType()),
    T.StructField("batch", T.IntegerType()),
    T.StructField("label", T.DoubleType()),
    T.StructField("prediction", T.DoubleType()),
])

BOARD_POSTINGS = T.StructType([
    T.StructField("id", T.LongType()),
    *[T.StructField(c, T.StringType()) for c in ("published_at", "description", "title", "employment", "experience", "role", "salary")],
])

SOURCE_TABLES = {
    "vacancy": VACANCY,
    "vacancy_roles": VACANCY_ROLES,
    "job_role": JOB_ROLE,
    "vocab_lists": VOCAB_LISTS,
    "currency_rates": CURRENCY_RATES,
    "run_metrics": RUN_METRICS,
    "run_params": RUN_PARAMS,
    "predictions": PREDICTIONS,
    "board_postings": BOARD_POSTINGS,
}

# Output of ingestion: one row per vacancy row and linked role.
RAW = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("description", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("employment", T.StringType()),
    T.StructField("experience", T.StringType()),
    T.StructField("salary", T.StringType()),
    T.StructField("role", T.StringType()),
])

# The six-field model row, with the vacancy id carried along.
PREPROCESSED = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("description", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("experience", T.IntegerType()),
    T.StructField("employment", T.IntegerType()),
    T.StructField("role", T.IntegerType()),
    T.StructField("salary", T.DoubleType()),
])

SPLIT_NAMES = ("train", "val", "test")
