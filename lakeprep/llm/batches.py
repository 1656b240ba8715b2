"""How many texts Spark hands to Python at a time."""

from __future__ import annotations

from pyspark.sql import SparkSession

TEXTS_PER_BATCH = 1000
SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def small_batches(spark: SparkSession) -> None:
    """Hand at most ``TEXTS_PER_BATCH`` rows to Python at a time, or fewer if the session says so.

    Spark's default of 10,000 suits narrow rows. As many whole texts take tens of megabytes, several
    times over in each task. Plans read the setting when they run, so it stays set for the session.
    """
    now = int(spark.conf.get(SETTING, "10000"))
    if not 0 < now <= TEXTS_PER_BATCH:
        spark.conf.set(SETTING, str(TEXTS_PER_BATCH))
