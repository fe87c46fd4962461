"""Streaming jobs over tables that the scraper and the trainer keep appending to.

Each source is a table, a Parquet file or a folder of them; a stream picks up
the files that arrive there, with the table's explicit schema. Progress and
state live in a checkpoint under the shared workspace, so a stopped job
resumes where it left off. Sinks are exactly-once: the file sink commits
through its own log, and ``foreachBatch`` writers replace the folder of their
batch id, so a replayed batch overwrites instead of repeating rows.

No watermark is set: rows scraped months after publication must still
count, so aggregation state is kept for every key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import before_cutoff, date_prefix
from ..operators.ingest import RAW_COLUMNS, join_roles
from ..operators.prepare import preprocess_sources, quarantine
from ..operators.ingest import ingest
from ..operators.runs import best_step
from ..plans.context import Context, Params
from ..sources.schemas import RUN_METRICS, VACANCY

PREPROCESSED_COLUMNS = ["id", "description", "title", "experience", "employment", "role", "salary"]


def table_stream(spark: SparkSession, folder: str, name: str, schema, files_per_batch: int = 16) -> DataFrame:
    """Stream the files of the table ``name`` in ``folder``: the file ``name.parquet``
    or the files in a folder of that name."""
    # As a pattern, the path may be a single file as well.
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(f"{folder.rstrip('/')}/{name}.parque[t]"))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _latest_by_batch(spark: SparkSession, path: str, key: list[str], cols: list[str]) -> DataFrame:
    """Final content of an update log written per batch: each key's row from its
    newest batch."""
    log = spark.read.parquet(path)
    pick = F.max_by(F.struct(*cols), F.col("batch"))
    return log.groupBy(*key).agg(pick.alias("__r")).select(*key, *[F.col(f"__r.{c}").alias(c) for c in cols])


def stream_ingest_vacancies(spark: SparkSession, base_dir: str, params: Params | None = None) -> DataFrame:
    """Ingest vacancy rows as they arrive into the raw table (appends through the
    exactly-once file sink) and return the raw table."""
    ctx = Context(spark, base_dir, params)
    root = ctx.out("streams", "ingest")
    vac = table_stream(spark, base_dir, "vacancy", VACANCY)
    vac = (vac.where(before_cutoff("published_at", ctx.params.cutoff) & F.col("salary").isNotNull())
           .select("id", date_prefix("published_at").alias("date"), "description", "title",
                   "employment", "experience", "salary"))
    raw = join_roles(vac, ctx.t.vacancy_roles, ctx.t.job_role).select(*RAW_COLUMNS)
    q = (raw.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True).start(f"{root}/raw"))
    _run(q)
    return spark.read.parquet(f"{root}/raw").select(*RAW_COLUMNS)


def stream_preprocess_vacancies(spark: SparkSession, base_dir: str, params: Params | None = None) -> DataFrame:
    """Keep the preprocessed and quarantine tables current as vacancy rows
    arrive; each micro-batch replaces only its own batch folder."""
    ctx = Context(spark, base_dir, params)
    root = ctx.out("streams", "preprocess")
    bridge, role, vocab, rates = ctx.t.vacancy_roles, ctx.t.job_role, ctx.vocab, ctx.rates
    p, sw = ctx.params, ctx.stop_words

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        pre = preprocess_sources(batch, bridge, role, vocab, rates, p.cutoff, sw, p.bounds)
        pre.write.mode("overwrite").parquet(f"{root}/preprocessed/batch={batch_id}")
        bad = quarantine(ingest(batch, bridge, role, p.cutoff), rates, p.bounds)
        bad.write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}")
        batch.unpersist()

    vac = table_stream(spark, base_dir, "vacancy", VACANCY)
    q = (vac.writeStream.foreachBatch(write_batch)
         .option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True).start())
    _run(q)
    return spark.read.parquet(f"{root}/preprocessed").select(*PREPROCESSED_COLUMNS)


def stream_daily_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running rows and distinct vacancies per publication day.

    Two stateful streams: row counts per day, and distinct (day, id) pairs
    counted per day. Each writes its updated days per batch; the result is
    every day's newest counts.
    """
    ctx = Context(spark, base_dir)
    root = ctx.out("streams", "daily")
    days = (table_stream(spark, base_dir, "vacancy", VACANCY)
            .select(date_prefix("published_at").alias("day"), "id")
            .where(F.col("day").isNotNull()))
    counts = {
        "rows": days.groupBy("day").agg(F.count(F.lit(1)).alias("n")),
        "vacancies": days.dropDuplicates(["day", "id"]).groupBy("day").agg(F.count(F.lit(1)).alias("n")),
    }
    for name, agg in counts.items():
        def write_batch(batch: DataFrame, batch_id: int, name=name) -> None:
            batch.write.mode("overwrite").parquet(f"{root}/{name}/batch={batch_id}")
        q = (agg.writeStream.outputMode("update").foreachBatch(write_batch)
             .option("checkpointLocation", f"{root}/checkpoint_{name}")
             .trigger(availableNow=True).start())
        _run(q)
    rows = _latest_by_batch(spark, f"{root}/rows", ["day"], ["n"]).withColumnRenamed("n", "rows")
    vac = _latest_by_batch(spark, f"{root}/vacancies", ["day"], ["n"]).withColumnRenamed("n", "vacancies")
    return rows.join(vac, "day", "left").select("day", "rows", F.coalesce("vacancies", F.lit(0)).alias("vacancies"))


def stream_best_epoch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run's best validation loss and step, kept live as metric records
    stream in; state is one small row per run."""
    ctx = Context(spark, base_dir)
    root = ctx.out("streams", "best_epoch")
    metrics = table_stream(spark, base_dir, "run_metrics", RUN_METRICS)
    best = best_step(metrics)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/updates/batch={batch_id}")

    q = (best.writeStream.outputMode("update").foreachBatch(write_batch)
         .option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True).start())
    _run(q)
    return _latest_by_batch(spark, f"{root}/updates", ["run_id"],
                            ["experiment", "best_step", "best_loss"]) \
        .select("experiment", "run_id", "best_step", "best_loss")
