"""Cart rows arriving as files: cleaned, de-duplicated across the whole stream, then joined or
counted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakeprep.operators.columns import drop_columns, keep_columns, qcol
from lakeprep.operators.joins import lookup_join
from lakeprep.plans.recipes import Recipe, clean_table
from lakeprep.plans.shop import CART_DROP, CART_NORMALISE, CART_STREAM_COLUMNS, CARTS, WIDE_JOINS
from lakeprep.plans.wide import ShopLake
from lakeprep.streaming.runner import run

ROW_KEY = ("_row_h1", "_row_h2")


def dedupe_rows(stream: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows equal (NULL equal to NULL) to a row seen earlier in the stream.

    The state keeps two independent 64- and 32-bit hashes of each distinct row instead of the
    row itself, so it costs a few bytes per distinct row however wide the rows are. Spark's hash
    functions skip NULL values, so the row's pattern of NULLs is hashed too: without it, a row
    with NULL in one column and a value in the next would hash like its mirror image.
    """
    cols = [qcol(c) for c in (columns or stream.columns)]
    nulls = F.concat(*[F.when(c.isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    keyed = stream.withColumn(ROW_KEY[0], F.xxhash64(nulls, *cols)).withColumn(ROW_KEY[1], F.hash(nulls, *cols))
    return keyed.dropDuplicates(list(ROW_KEY)).drop(*ROW_KEY)


def read_arrivals(spark: SparkSession, folder: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files that arrive in ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def clean_cart_stream(stream: DataFrame) -> DataFrame:
    """The cart cleaning recipe for a stream, step for step as in batch: the drop list, exact
    repeats removed across the whole stream, a fixed column list instead of sparse pruning, then
    dates, names and e-mails normalised."""
    distinct = dedupe_rows(drop_columns(stream, CART_DROP))
    return clean_table(keep_columns(distinct, CART_STREAM_COLUMNS), Recipe(CARTS, CART_NORMALISE)).df


def stream_carts_to_wide(
    spark: SparkSession,
    arrivals: str,
    schema: T.StructType,
    lake: ShopLake,
    trusted_folder: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append arriving carts, cleaned and joined to the lake's cleaned dimensions, to the trusted
    Parquet table. Dimensions are cleaned and written once, before the stream starts; each small one
    is broadcast to the stream."""
    lake.settle([spec.dimension for spec in WIDE_JOINS])
    carts = clean_cart_stream(read_arrivals(spark, arrivals, schema, max_files_per_trigger))
    wide = carts
    for spec in WIDE_JOINS:
        wide = lake.join_dimension(wide, spec)
    writer = wide.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return run(writer, trigger, trusted_folder)


def stream_payment_status_counts(
    spark: SparkSession,
    arrivals: str,
    schema: T.StructType,
    statuses: DataFrame,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep a running count of distinct cart rows per payment status label in ``output``.

    Counts live in the query's state store (restored from the checkpoint after a restart); each
    batch rewrites the small result table.
    """
    carts = dedupe_rows(read_arrivals(spark, arrivals, schema, max_files_per_trigger))
    labels = statuses.select(F.col("id").alias("_status_id"), F.col("estado").alias("estado"))
    counted = (
        lookup_join(carts.select("estado_pago"), labels, "estado_pago", "", key="_status_id")
        .groupBy("estado")
        .agg(F.count(F.lit(1)).alias("carts"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(output)

    writer = counted.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return run(writer, trigger)
