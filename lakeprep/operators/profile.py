"""NULL profiling and sparse-column pruning.

A profile is one aggregate over the table: a row count and, per column, the number of NULLs.
It is a single scan with map-side partial aggregation; only one row (one value per column)
comes back to the driver, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.operators.columns import drop_columns, qcol


@dataclass(frozen=True)
class ColumnNulls:
    column_name: str
    nulls: int
    rows: int


def _profile_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [(F.count(F.lit(1)) - F.count(qcol(c))).alias(f"n{i}") for i, c in enumerate(columns)]
    return df.agg(*aggs)


def null_counts(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """One row per column: ``column_name``, ``nulls`` and ``rows`` (the same on every row).

    Only NULL counts as missing: empty strings and NaN are values. All columns are counted in
    one aggregate, then turned into rows with ``inline``.
    """
    names = list(columns) if columns is not None else list(df.columns)
    wide = _profile_columns(df, names)
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"), F.col("rows").alias("rows"))
            for i, c in enumerate(names)
        ]
    )
    return wide.select(F.inline(entries))


def row_count(df: DataFrame) -> DataFrame:
    """One row, one column ``rows``: the number of rows, repeats and NULLs included."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def collect_null_counts(df: DataFrame, columns: Iterable[str] | None = None) -> list[ColumnNulls]:
    """Run the profile and return it to the driver (one small row)."""
    names = list(columns) if columns is not None else list(df.columns)
    row = _profile_columns(df, names).first()
    rows = int(row["rows"])
    return [ColumnNulls(c, int(row[f"n{i}"]), rows) for i, c in enumerate(names)]


def is_sparse(nulls: int, rows: int, threshold: float) -> bool:
    """``100 * nulls >= threshold * rows`` in exact arithmetic; an empty table has no sparse column."""
    return rows > 0 and 100 * nulls >= Fraction(str(threshold)) * rows


def sparse_columns(df: DataFrame, threshold: float = 70.0, keep: Iterable[str] = ()) -> list[ColumnNulls]:
    """Columns whose NULL share is at least ``threshold`` percent, leaving out protected ones."""
    protected = {k.lower() for k in keep}
    candidates = [c for c in df.columns if c.lower() not in protected]
    if not candidates:
        return []
    return [p for p in collect_null_counts(df, candidates) if is_sparse(p.nulls, p.rows, threshold)]


def drop_sparse_columns(df: DataFrame, threshold: float = 70.0, keep: Iterable[str] = ()) -> DataFrame:
    """Remove every unprotected column that is at least ``threshold`` percent NULL.

    The test is ``100 * nulls >= threshold * rows``, so exactly 70% goes; an empty table is
    returned unchanged. Protect the keys and the columns later steps name with ``keep``.
    """
    gone = sparse_columns(df, threshold, keep)
    return drop_columns(df, [p.column_name for p in gone]) if gone else df
