"""Streaming jobs over files that arrive in two rounds, with a restart in between."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from lakeprep.plans.shop import CARTS, PAYMENT_STATUSES
from lakeprep.plans.wide import ShopLake
from lakeprep.session import new_work_dir
from lakeprep.streaming import (
    dedupe_rows,
    stream_carts_to_wide,
    stream_payment_status_counts,
)


def _arrive(df, folder, parts, which, fmt="parquet"):
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    for i in which:
        writer = df.where(bucket == i).coalesce(1).write.mode("overwrite")
        if fmt == "csv":
            writer.option("header", "true").option("sep", ";").csv(f"{folder}/b{i}")
        else:
            writer.parquet(f"{folder}/b{i}")


def _carts(spark, small_folder):
    return spark.read.parquet(os.path.join(small_folder, f"{CARTS}.parquet"))


def test_status_counts_survive_a_restart(spark, small_folder):
    carts = _carts(spark, small_folder)
    statuses = spark.read.parquet(os.path.join(small_folder, f"{PAYMENT_STATUSES}.parquet"))
    root = new_work_dir(spark, "test-counts")
    doubled = carts.unionByName(carts.limit(50))
    for which in ([0, 1], [2]):
        _arrive(doubled, f"{root}/in", 3, which)
        stream_payment_status_counts(spark, f"{root}/in/*", carts.schema, statuses, f"{root}/out", f"{root}/ckpt", 1)
    got = {r["estado"]: r["carts"] for r in spark.read.parquet(f"{root}/out").collect()}
    batch = (
        carts.dropDuplicates()
        .join(statuses.select(F.col("id").alias("sid"), "estado"), F.col("estado_pago") == F.col("sid"), "left")
        .groupBy(statuses["estado"])
        .count()
    )
    assert got == {r[0]: r[1] for r in batch.collect()}


def test_streamed_wide_table_equals_the_batch_wide_table(spark, small_folder):
    carts = _carts(spark, small_folder)
    lake = ShopLake.from_folder(spark, small_folder)
    root = new_work_dir(spark, "test-wide")
    for which in ([0], [1, 2]):
        _arrive(carts, f"{root}/in", 3, which)
        stream_carts_to_wide(spark, f"{root}/in/*", carts.schema, lake, f"{root}/trusted", f"{root}/ckpt", 1)
    streamed = spark.read.parquet(f"{root}/trusted")
    batch = lake.wide()
    assert streamed.columns == batch.columns
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_row_keys_tell_apart_rows_whose_nulls_sit_in_different_columns(spark):
    rows = spark.createDataFrame([(5, None), (None, 5), (5, None)], "a long, b long")
    deduplicated = dedupe_rows(rows)
    assert deduplicated.columns == ["a", "b"]
    assert sorted(map(tuple, deduplicated.collect()), key=repr) == [(5, None), (None, 5)]
