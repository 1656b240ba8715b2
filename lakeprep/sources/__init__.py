"""Readers, writers, SQL views and the lake's folder layout."""

from lakeprep.sources.csv import read_csv, widen_integers, write_csv
from lakeprep.sources.layout import Layout
from lakeprep.sources.parquet import read_parquet, write_parquet
from lakeprep.sources.sql import run_sql

__all__ = [
    "Layout",
    "read_csv",
    "read_parquet",
    "run_sql",
    "widen_integers",
    "write_csv",
    "write_parquet",
]
