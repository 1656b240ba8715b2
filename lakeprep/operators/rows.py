"""Row-level operators: de-duplication and date conversion in place."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from lakeprep.functions.dates import epoch_seconds_to_date
from lakeprep.operators.columns import qcol


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove rows equal in every column, NULL equal to NULL.

    Planned as a hash aggregate on all columns with a map-side partial step, so exact copies
    are merged before the shuffle, and a row repeated very many times never reaches one task
    in full.
    """
    return df.dropDuplicates()


def epoch_to_date(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace each listed column by the UTC calendar date of its epoch seconds, in one projection."""
    types = {f.name: f.dataType for f in df.schema.fields}
    changes = {c: epoch_seconds_to_date(qcol(c), types.get(c)) for c in columns if c in types}
    return df.withColumns(changes) if changes else df
