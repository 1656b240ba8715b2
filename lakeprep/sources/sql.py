"""Name DataFrames for the session and query them with SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Register each keyword argument as a temporary view under its name, then run ``text``.

    Catalyst plans SQL and DataFrame code alike, so a report may be written in whichever reads
    more clearly.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)
