"""Projection operators: drop, rename, select, suffix and fill columns by name.

Spark resolves column names case-insensitively by default, so every name comparison here is
case-insensitive too; otherwise ``URL`` and ``url`` could both survive a projection and make
later references ambiguous. Names are quoted, because CSV headers may contain dots or spaces.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def qcol(name: str) -> Column:
    """A column reference that survives dots, spaces and back-ticks in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def _lower(names: Iterable[str]) -> set[str]:
    return {n.lower() for n in names}


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Remove the listed columns; absent and repeated names are ignored."""
    gone = _lower(names)
    kept = [c for c in df.columns if c.lower() not in gone]
    if len(kept) == len(df.columns):
        return df
    return df.select(*[qcol(c) for c in kept])


def keep_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Keep only the listed columns that exist, in table order."""
    wanted = _lower(names)
    return df.select(*[qcol(c) for c in df.columns if c.lower() in wanted])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in place. An absent source name is ignored.

    Renaming onto a name that another column already has is rejected: Spark would accept it and
    leave two columns of the same name, which breaks every later reference.
    """
    present = {c.lower(): c for c in df.columns}
    renames: dict[str, str] = {}
    for old, new in mapping.items():
        actual = present.get(old.lower())
        if actual is None:
            continue
        clash = present.get(new.lower())
        if clash is not None and clash.lower() != actual.lower():
            raise ValueError(f"cannot rename column {actual!r} to {new!r}: column {clash!r} already exists")
        renames[actual] = new
    return df.withColumnsRenamed(renames) if renames else df


def select_columns(
    df: DataFrame, names: Iterable[str] | None = None, containing: str | None = None
) -> DataFrame:
    """Project the listed columns, or those whose name contains ``containing`` (case-sensitive)."""
    if containing is not None:
        return df.select(*[qcol(c) for c in df.columns if containing in c])
    return df.select(*[qcol(c) for c in (names or [])])


def suffix_collisions(
    df: DataFrame, other_columns: Iterable[str], suffix: str, always: Iterable[str] = ()
) -> DataFrame:
    """Append ``suffix`` to every column whose name also occurs in ``other_columns``.

    Names in ``always`` (a join key) get the suffix whether or not they collide. Column order,
    rows and values are unchanged; it is a single projection.
    """
    taken = _lower(other_columns) | _lower(always)
    return df.select(*[qcol(c).alias(c + suffix) if c.lower() in taken else qcol(c) for c in df.columns])


def fill_from_columns(df: DataFrame, names: Iterable[str], suffix: str, drop_twins: bool = True) -> DataFrame:
    """Replace NULLs in each listed column with its ``<name><suffix>`` twin, then drop the twins.

    When the two sides have different types and one is a string, both are merged as strings.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    fills: dict[str, Column] = {}
    twins = []
    for name in names:
        twin = name + suffix
        if name not in types or twin not in types:
            continue
        left, right = qcol(name), qcol(twin)
        if types[name] != types[twin]:
            left, right = left.cast("string"), right.cast("string")
        fills[name] = F.coalesce(left, right)
        twins.append(twin)
    out = df.withColumns(fills) if fills else df
    return drop_columns(out, twins) if drop_twins else out


def filter_equals(df: DataFrame, column: str, value: object) -> DataFrame:
    """Keep rows whose ``column`` equals ``value`` exactly; NULL never matches.

    Written as a plain comparison so Catalyst can push it into a Parquet scan.
    """
    return df.where(qcol(column) == F.lit(value))
