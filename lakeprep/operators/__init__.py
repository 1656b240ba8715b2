"""Reusable DataFrame -> DataFrame operators. They know nothing about the shop's tables."""

from lakeprep.operators.aggregates import group_count, group_sum, rank_top_k, share_of_total, top_k
from lakeprep.operators.columns import (
    drop_columns,
    fill_from_columns,
    filter_equals,
    keep_columns,
    qcol,
    rename_columns,
    select_columns,
    suffix_collisions,
)
from lakeprep.operators.joins import can_broadcast, lookup_join, size_bound_bytes
from lakeprep.operators.profile import (
    ColumnNulls,
    collect_null_counts,
    drop_sparse_columns,
    is_sparse,
    null_counts,
    row_count,
    sparse_columns,
)
from lakeprep.operators.rows import distinct_rows, epoch_to_date

__all__ = [
    "ColumnNulls",
    "can_broadcast",
    "collect_null_counts",
    "distinct_rows",
    "drop_columns",
    "drop_sparse_columns",
    "epoch_to_date",
    "fill_from_columns",
    "filter_equals",
    "group_count",
    "group_sum",
    "is_sparse",
    "keep_columns",
    "lookup_join",
    "null_counts",
    "qcol",
    "rank_top_k",
    "rename_columns",
    "row_count",
    "select_columns",
    "share_of_total",
    "size_bound_bytes",
    "sparse_columns",
    "suffix_collisions",
    "top_k",
]
