"""Grouping, shares, top-k and ranking.

Every grouping is a hash aggregate with a map-side partial step, so a key that holds a large
share of the rows is combined on each executor before the shuffle. Top-k is a sort plus limit,
which Spark runs as ``TakeOrderedAndProject``: each partition keeps only its k best rows and
there is no global sort. Ranks are numbered after the limit, over at most k rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeprep.functions.numeric import exact_sum, percent
from lakeprep.operators.columns import qcol


def group_count(df: DataFrame, key: str | Sequence[str], alias: str = "count") -> DataFrame:
    """Rows per key; NULL is a group."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*[qcol(k) for k in keys]).agg(F.count(F.lit(1)).alias(alias))


def group_sum(df: DataFrame, key: str | Sequence[str], measure: str, alias: str | None = None, scale: int = 3) -> DataFrame:
    """Exact decimal sum of ``measure`` per key, rounded half up; NULL for an all-NULL group."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*[qcol(k) for k in keys]).agg(exact_sum(qcol(measure), scale).alias(alias or measure))


def share_of_total(
    df: DataFrame,
    key: str | Sequence[str],
    count_alias: str = "count",
    pct_alias: str = "porcentaje",
    within: Sequence[str] = (),
    scale: int = 3,
) -> DataFrame:
    """Rows per key and their percentage of all rows (or of the rows sharing ``within`` keys).

    The total of all rows is counted first, which reads no column, so that the groups need not meet
    in one task. With ``within``, it is a window sum over the grouped rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    grouped = group_count(df, keys, count_alias)
    scope = Window.partitionBy(*[qcol(k) for k in within])
    total = F.sum(qcol(count_alias)).over(scope) if within else F.lit(df.count())
    return grouped.withColumn(pct_alias, percent(qcol(count_alias), total, scale))


def _order(by: str | Column, tie_break: Sequence[str], descending: bool = True) -> list[Column]:
    main = qcol(by) if isinstance(by, str) else by
    first = main.desc_nulls_last() if descending else main.asc_nulls_last()
    return [first] + [qcol(t).asc_nulls_last() for t in tie_break]


def top_k(df: DataFrame, by: str | Column, k: int, tie_break: Sequence[str] = (), descending: bool = True) -> DataFrame:
    """The first ``k`` rows by ``by`` (descending, NULLs last), ties broken ascending, NULLs last."""
    return df.orderBy(*_order(by, tie_break, descending)).limit(k)


def rank_top_k(
    df: DataFrame,
    by: str | Column,
    k: int,
    tie_break: Sequence[str] = (),
    rank_col: str = "rank",
    descending: bool = True,
) -> DataFrame:
    """:func:`top_k` with a ``rank`` column numbered 1..k; tied values get different numbers."""
    order = _order(by, tie_break, descending)
    limited = df.orderBy(*order).limit(k)
    ranked = limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("long"))
    return ranked.select(rank_col, *[c for c in limited.columns])
