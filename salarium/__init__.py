"""salarium: Spark jobs that turn scraped job vacancies into clean, model-ready
tables and evaluated pay-prediction models.

Layout:

* ``sources``   - table schemas, readers and writers (Parquet, CSV, ranged reads).
* ``functions`` - Column expressions: dates, money parsing, text cleanup, vectors.
* ``operators`` - DataFrame -> DataFrame building blocks: ingestion, preprocessing,
  quantiles, exact stratified splits, metrics, run-log analytics, versioning, models.
* ``plans``     - runnable jobs over a folder of source tables, one per report.
* ``streaming`` - Structured Streaming versions of the ingestion jobs.
"""

__version__ = "0.2.0"
