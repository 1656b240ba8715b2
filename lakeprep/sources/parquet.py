"""Parquet in and out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory; filters and projections are pushed into the scan."""
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace ``path`` with a Parquet directory of ``df``.

    The default is one unpartitioned directory, as the trusted layer is published; pass
    ``partition_by`` to lay the files out by a low-cardinality column for partition pruning.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
