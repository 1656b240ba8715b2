"""The wide table stored by creation day, and brought up to date by rewriting only the days that changed."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.plans.recipes import DropSparse, Recipe
from lakeprep.plans.shop import CARTS, RECIPES, cart_recipe
from lakeprep.plans.wide import ShopLake
from lakeprep.session import WorkTable, exists

DAY = "fecha"

# The table's columns, whatever an export holds or lacks.
COLUMNS = (
    "id", "id_cliente", "id_campania", "id_articulo_ppal", "id_fpago", "estado", "estado_pago", "monto", "monto_DLS",
    "cantidad", "fecha", "fecha_pago", "provincia", "courier", "email", "id_ShCli", "nombre", "apellido", "sexo",
    "id_ShCam", "campania", "id_ShArt", "articulo", "precio", "stock", "activo", "id_ShFp", "formapago", "id_ShEst",
    "estado_ShEst", "orden", "id_ShEstp", "estado_ShEstp", "descripcion",
)


def _steady(recipe: Recipe) -> Recipe:
    """``recipe``, but it never removes one of the table's columns for being mostly NULL."""
    steps = [replace(s, keep=(*s.keep, *COLUMNS)) if isinstance(s, DropSparse) else s for s in recipe.steps]
    return Recipe(recipe.table, tuple(steps))


STEADY_RECIPES = {t: _steady(r) for t, r in RECIPES.items()} | {CARTS: cart_recipe(sparse_threshold=None)}


def steady_wide_table(spark: SparkSession, read_table: Callable[[str], DataFrame]) -> DataFrame:
    """The wide table with its fixed columns, from the tables that ``read_table`` gives by name."""
    return ShopLake(spark, read_table, STEADY_RECIPES).wide().select(*COLUMNS)


def publish_days(spark: SparkSession, read_table: Callable[[str], DataFrame], path: str) -> None:
    """Store the wide table by day at ``path`` for the first time, from the tables that ``read_table`` gives by name.

    There is nothing to compare it with, so each row is dealt to its day once and written once. If this was
    stopped, :func:`refresh_days` completes the table.
    """
    _write_days(ShopLake(spark, read_table, STEADY_RECIPES).wide(together=DAY).select(*COLUMNS), path)


def _write_days(rows: DataFrame, path: str) -> None:
    """Replace the days of ``rows``, which lie together by day, and leave all others as they are."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(path)


def _fingerprints(rows: DataFrame, name: str) -> DataFrame:
    """One row per day: a struct that differs if the day's rows do, counted with repetition.

    Spark's hashes skip NULL values, so the row's pattern of NULLs is hashed too.
    """
    columns = [F.col(f"`{c}`") for c in COLUMNS]
    nulls = F.concat(*[F.col(f"`{c}`").isNull().cast("int").cast("string") for c in COLUMNS])
    sums = [F.sum(F.xxhash64(F.lit(seed), nulls, *columns).cast("decimal(20,0)")) for seed in (1, 2)]
    return rows.groupBy(F.col(DAY).alias(f"{name}_day")).agg(F.struct(F.count(F.lit(1)).alias("rows"), *sums).alias(name))


def read_days(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The table stored at ``path``, with the column types of ``like``."""
    return spark.read.schema(like.schema).parquet(path).select(*COLUMNS)


def refresh_days(wide: DataFrame, path: str) -> list:
    """Make the table at ``path`` hold exactly the rows of ``wide``; returns the days that were written.

    A day is written only if its rows differ from the stored ones; the files of all other days stay as they are.
    Rows without a day form a day of their own (None). The first refresh writes every day. One that was
    stopped can be repeated: it finds the days that are still missing or old.
    """
    spark = wide.sparkSession
    table = WorkTable(wide.select(*COLUMNS), "wide-rows")
    stored = read_days(spark, path, table.df) if exists(spark, path) else table.df.limit(0)
    # One row per calendar day.
    compared = _fingerprints(table.df, "new").join(_fingerprints(stored, "old"), F.col("new_day").eqNullSafe(F.col("old_day")), "full")
    changed = compared.where(~F.col("new").eqNullSafe(F.col("old"))).select(
        F.coalesce("new_day", "old_day").alias("day"), F.col("new").isNull().alias("gone")
    ).collect()
    written = [r.day for r in changed if not r.gone]
    if written:
        days = spark.createDataFrame([(d,) for d in written], "_day date")
        rows = table.df.join(F.broadcast(days), F.col(DAY).eqNullSafe(F.col("_day"))).drop("_day")
        # A day's rows lie together in one file, or in several if it is a large one.
        _write_days(rows.hint("rebalance", DAY), path)
    for r in changed:
        if r.gone:
            folder = "__HIVE_DEFAULT_PARTITION__" if r.day is None else r.day.isoformat()
            table.df.drop(DAY).limit(0).write.mode("overwrite").parquet(f"{path}/{DAY}={folder}")
    table.drop()
    return [r.day for r in changed]
