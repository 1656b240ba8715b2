"""Keep a keyed table of each cart's latest version current as versions stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakeprep.plans.latest import LatestTable
from lakeprep.streaming.carts import read_arrivals
from lakeprep.streaming.runner import run


def stream_latest_versions(
    spark: SparkSession,
    arrivals: str,
    schema: T.StructType,
    table: LatestTable,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Merge every micro-batch into ``table`` by key; a newer version replaces the stored one.

    Merging is idempotent, so a batch replayed after a restart does no harm, and the table may hold
    rows before the stream starts.
    """
    stream = read_arrivals(spark, arrivals, schema, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return run(writer, trigger)
