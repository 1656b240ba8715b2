"""Data-quality audits of the shop's tables: NULLs, sparse columns, orphans, duplicates, e-mails.

Each audit is one Spark job over the tables (several tables are combined with ``unionByName``
into a single plan); only aggregates leave the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeprep.functions.numeric import percent
from lakeprep.functions.text import email_status
from lakeprep.operators.aggregates import group_count
from lakeprep.operators.columns import qcol
from lakeprep.operators.profile import null_counts
from lakeprep.plans.shop import CARTS, DIMENSIONS, TABLES, WIDE_JOINS
from lakeprep.plans.wide import ShopLake

AUDIT_SCHEMA = "table_name string, column_name string, nulls bigint, rows bigint, null_pct double"


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def null_profile_all_tables(lake: ShopLake, tables: tuple[str, ...] = TABLES) -> DataFrame:
    """NULLs per column of every source table, with the table's row count and the NULL share."""
    parts = [
        null_counts(lake.source(t)).select(F.lit(t).alias("table_name"), "column_name", "nulls", "rows")
        for t in tables
    ]
    return _union(parts).withColumn("null_pct", percent("nulls", "rows"))


def sparse_column_audit(lake: ShopLake, tables: tuple[str, ...] = TABLES) -> DataFrame:
    """Columns each cleaning recipe's sparse step removed, with the NULL counts seen at that step.

    The counts come from the one-row profiles the recipes already ran, so this is a handful of
    rows built from values Spark computed over the tables.
    """
    rows = [
        (t, p.column_name, p.nulls, p.rows, None)
        for t in tables
        for p in lake.cleaned(t).sparse_dropped
    ]
    df = lake.spark.createDataFrame(rows, AUDIT_SCHEMA)
    return df.withColumn("null_pct", percent("nulls", "rows"))


_DIMENSION_NAMES = {
    "shop_clientes": "customers",
    "campanias_gp": "campaigns",
    "articulos": "products",
    "shop_formapago": "payment_methods",
    "shop_carrito_estados": "order_statuses",
    "shop_carrito_estados_pago": "payment_statuses",
}


def orphan_key_report(lake: ShopLake) -> DataFrame:
    """Per dimension: cleaned cart rows with a NULL key, with a key no dimension row has, and the
    number of distinct such keys.

    The cart table is scanned once, and its rows are counted per dimension and key value before
    anything is joined. Only those counts, one row per value, meet the dimensions' ids, so no hot
    key reaches the join.
    """
    keys = [
        F.struct(F.lit(_DIMENSION_NAMES[s.dimension]).alias("dimension"), qcol(s.foreign_key).cast("bigint").alias("key"))
        for s in WIDE_JOINS
    ]
    counts = group_count(lake.cleaned(CARTS).df.select(F.inline(F.array(*keys))), ["dimension", "key"], "n")
    ids = _union(
        [
            lake.cleaned(s.dimension).df.select(
                F.lit(_DIMENSION_NAMES[s.dimension]).alias("dimension"), F.col("id").cast("bigint").alias("key")
            )
            for s in WIDE_JOINS
        ]
    ).distinct()
    found = counts.join(ids.withColumn("hit", F.lit(True)), ["dimension", "key"], "left")
    orphan = F.col("key").isNotNull() & F.col("hit").isNull()

    def rows(which: Column) -> Column:
        return F.sum(F.when(which, F.col("n")).otherwise(0)).cast("bigint")

    return found.groupBy("dimension").agg(
        rows(F.col("key").isNull()).alias("null_keys"),
        rows(orphan).alias("orphan_keys"),
        F.count_if(orphan).alias("orphan_values"),
    )


def duplicate_dimension_keys(lake: ShopLake, dimensions: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """Dimension ids on two or more cleaned rows, and how many cleaned cart rows point at them."""
    carts = lake.cleaned(CARTS).df
    parts = []
    for spec in WIDE_JOINS:
        if spec.dimension not in dimensions:
            continue
        repeated = (
            group_count(lake.cleaned(spec.dimension).df, "id", "rows")
            .where(F.col("rows") >= 2)
            .select(F.lit(spec.dimension).alias("table_name"), F.col("id").cast("bigint").alias("id"), "rows")
        )
        cart_rows = group_count(carts.where(qcol(spec.foreign_key).isNotNull()), spec.foreign_key, "cart_rows")
        joined = repeated.join(cart_rows, repeated["id"] == cart_rows[spec.foreign_key], "left")
        parts.append(
            joined.select("table_name", "id", "rows", F.coalesce("cart_rows", F.lit(0)).cast("bigint").alias("cart_rows"))
        )
    return _union(parts)


def cart_duplicate_summary(carts: DataFrame) -> DataFrame:
    """Rows, distinct rows, distinct ids, ids on several rows and ids with several payment statuses.

    Full-row copies are first collapsed with their multiplicity (partial aggregation merges them
    before the shuffle), then summarised per id, then over all ids.
    """
    copies = carts.groupBy(*[qcol(c) for c in carts.columns]).agg(F.count(F.lit(1)).alias("_n"))
    per_id = copies.groupBy("id").agg(
        F.sum("_n").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        (F.count_distinct("estado_pago") + F.max(F.col("estado_pago").isNull().cast("int"))).alias("_statuses"),
    )
    return per_id.agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.sum("_distinct").cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.count_if(F.col("_rows") >= 2).alias("repeated_ids"),
        F.count_if(F.col("_statuses") >= 2).alias("versioned_ids"),
    )


def email_quality_report(tables: dict[str, DataFrame], column: str = "email") -> DataFrame:
    """Share of missing, '@'-less, multi-'@' and well-formed e-mails in each table."""
    parts = [df.select(F.lit(name).alias("table_name"), email_status(column).alias("status")) for name, df in tables.items()]
    counts = group_count(_union(parts), ["table_name", "status"], "rows")
    total = F.sum("rows").over(Window.partitionBy("table_name"))
    return counts.withColumn("pct", percent(F.col("rows"), total))


def frequent_values(df: DataFrame, column: str, min_share: float, count_alias: str = "count") -> DataFrame:
    """Non-NULL values of ``column`` on at least ``min_share`` of all rows, with their row counts.

    Counting is exact: a grouped count with map-side partial aggregation, whose shuffle carries
    one partial count per value and partition. The total is a scalar subquery over the same
    input, which Spark plans once and reuses.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    counts = group_count(df.where(qcol(column).isNotNull()), column, count_alias)
    return counts.where(F.col(count_alias) * F.lit(1.0) >= total * F.lit(min_share))


def spelling_variants(df: DataFrame, column: str, normalise) -> DataFrame:
    """Distinct raw spellings behind each normalised value, with the rows they cover.

    A normalised value with several spellings shows where typing discipline is missing; the
    counts come from one grouped aggregate over (normalised, raw) pairs.
    """
    pairs = df.select(normalise(column).alias("normalised"), qcol(column).alias("raw"))
    per_spelling = pairs.groupBy("normalised", "raw").agg(F.count(F.lit(1)).alias("rows"))
    return per_spelling.groupBy("normalised").agg(
        F.count("raw").alias("spellings"), F.sum("rows").cast("bigint").alias("rows")
    ).withColumnRenamed("normalised", column)
