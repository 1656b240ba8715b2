"""Table recipes: an ordered list of cleaning steps, applied to one DataFrame.

Step order changes results (de-duplicating before or after a column is dropped decides whether
rows that differed only in that column collapse), so a recipe is a list, run top to bottom.
Every step but the sparse-column check is lazy; that one runs a one-row profile, because which
columns survive depends on the data.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame

from lakeprep.operators.columns import drop_columns, qcol, rename_columns
from lakeprep.operators.profile import ColumnNulls, collect_null_counts, is_sparse
from lakeprep.operators.rows import distinct_rows, epoch_to_date
from lakeprep.session import WorkTable


@dataclass(frozen=True)
class Drop:
    """Remove the named columns that exist (case-insensitive)."""

    names: tuple[str, ...]


@dataclass(frozen=True)
class Distinct:
    """Remove rows equal in every column.

    ``materialize`` writes the result to the shared folder, so that profiles, key counts and the
    rest of the job read it instead of repeating the shuffle; that also cuts the lineage.
    """

    materialize: bool = False


@dataclass(frozen=True)
class DropSparse:
    """Remove unprotected columns with ``100 * nulls >= threshold * rows``."""

    threshold: float = 70.0
    keep: tuple[str, ...] = ()


@dataclass(frozen=True)
class DatesFromEpoch:
    """Turn every column whose name contains ``containing`` into the UTC date of its epoch seconds."""

    containing: str


@dataclass(frozen=True)
class Rename:
    mapping: Mapping[str, str]


@dataclass(frozen=True)
class Apply:
    """Replace each listed column by ``function(column)``; absent columns are skipped."""

    columns: tuple[str, ...]
    function: Callable[[Column], Column]


Step = Drop | Distinct | DropSparse | DatesFromEpoch | Rename | Apply


@dataclass(frozen=True)
class Recipe:
    table: str
    steps: tuple[Step, ...]


@dataclass
class Cleaned:
    """A cleaned table, the columns its sparse step removed, and the source columns it keeps."""

    table: str
    df: DataFrame
    sparse_dropped: list[ColumnNulls] = field(default_factory=list)
    profiled_rows: int | None = None
    source_columns: list[str] = field(default_factory=list)


def clean_table(df: DataFrame, recipe: Recipe) -> Cleaned:
    """Apply a recipe's steps in order and report what its sparse step removed."""
    origin = {c: c for c in df.columns}
    dropped: list[ColumnNulls] = []
    profiled_rows: int | None = None

    def forget(gone: Sequence[str]) -> None:
        lowered = {g.lower() for g in gone}
        for c in list(origin):
            if c.lower() in lowered:
                del origin[c]

    for step in recipe.steps:
        if isinstance(step, Drop):
            before = set(df.columns)
            df = drop_columns(df, step.names)
            forget(sorted(before - set(df.columns)))
        elif isinstance(step, Distinct):
            df = distinct_rows(df)
            if step.materialize:
                df = WorkTable(df, f"{recipe.table}-deduplicated").df
        elif isinstance(step, DropSparse):
            protected = {k.lower() for k in step.keep}
            candidates = [c for c in df.columns if c.lower() not in protected]
            profile = collect_null_counts(df, candidates) if candidates else []
            gone = [p for p in profile if is_sparse(p.nulls, p.rows, step.threshold)]
            profiled_rows = profile[0].rows if profile else None
            dropped.extend(gone)
            df = drop_columns(df, [p.column_name for p in gone])
            forget([p.column_name for p in gone])
        elif isinstance(step, DatesFromEpoch):
            df = epoch_to_date(df, [c for c in df.columns if step.containing in c])
        elif isinstance(step, Rename):
            df = rename_columns(df, step.mapping)
            lowered = {k.lower(): v for k, v in step.mapping.items()}
            origin = {lowered.get(c.lower(), c): src for c, src in origin.items()}
        elif isinstance(step, Apply):
            present = {c.lower(): c for c in df.columns}
            changes = {present[c.lower()]: step.function(qcol(present[c.lower()])) for c in step.columns if c.lower() in present}
            df = df.withColumns(changes) if changes else df
        else:
            raise TypeError(f"unknown step {step!r}")
    return Cleaned(recipe.table, df, dropped, profiled_rows, [origin[c] for c in df.columns if c in origin])
