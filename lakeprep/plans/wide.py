"""The shop lake: source tables -> cleaned tables -> the wide cart table.

``ShopLake`` reads each source table once, cleans it with its recipe on first use and joins the
cleaned carts to their six dimensions in one plan. The wide table is meant to be published once
(Parquet in the trusted layer) and read by every report, which keeps the six joins out of the
reports' plans.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeprep.operators.joins import can_broadcast, hot_keys, lookup_join, size_bound_bytes
from lakeprep.plans.recipes import Cleaned, Recipe, clean_table
from lakeprep.plans.shop import CARTS, RECIPES, TABLES, WIDE_JOINS, JoinSpec
from lakeprep.session import WorkTable, broadcast_limit_bytes, files_state, new_work_dir
from lakeprep.sources.csv import read_csv
from lakeprep.sources.layout import Layout
from lakeprep.sources.parquet import read_parquet, write_parquet


class ShopLake:
    """Source tables of the shop, their cleaned versions and the wide table built from them."""

    def __init__(
        self, spark: SparkSession, read_table: Callable[[str], DataFrame], recipes: Mapping[str, Recipe] | None = None
    ):
        self.spark = spark
        self._read_table = read_table
        self._recipes = {**RECIPES, **(recipes or {})}
        self._sources: dict[str, DataFrame] = {}
        self._cleaned: dict[str, Cleaned] = {}
        self._bounds: dict[str, int] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> ShopLake:
        """Tables stored as ``<folder>/<table>.parquet``."""
        return cls(spark, lambda t: read_parquet(spark, f"{folder.rstrip('/')}/{t}.parquet"))

    @classmethod
    def from_raw(
        cls,
        spark: SparkSession,
        layout: Layout,
        schemas: Mapping[str, T.StructType | str] | None = None,
        recipes: Mapping[str, Recipe] | None = None,
        reader_options: Mapping[str, str] | None = None,
    ) -> ShopLake:
        """Tables in the raw layer: comma-separated CSV, types inferred unless a schema is given."""
        schemas, options = schemas or {}, reader_options or {}
        return cls(
            spark,
            lambda t: read_csv(spark, layout.raw(t), infer=t not in schemas, schema=schemas.get(t), **options),
            recipes,
        )

    def source(self, table: str) -> DataFrame:
        if table not in self._sources:
            self._sources[table] = self._read_table(table)
        return self._sources[table]

    def cleaned(self, table: str) -> Cleaned:
        if table not in self._cleaned:
            self._cleaned[table] = clean_table(self.source(table), self._recipes[table])
        return self._cleaned[table]

    def clean_all(self, tables: tuple[str, ...] = TABLES, parallelism: int = 8) -> dict[str, Cleaned]:
        """Clean several tables at once.

        Each recipe runs its own small profiling job; submitting them from a thread pool lets
        Spark's scheduler run those jobs side by side instead of one after another.
        """
        missing = [t for t in tables if t not in self._cleaned]
        if len(missing) > 1:
            with ThreadPoolExecutor(max_workers=min(parallelism, len(missing))) as pool:
                done = dict(zip(missing, pool.map(lambda t: clean_table(self.source(t), self._recipes[t]), missing)))
            self._cleaned.update(done)
        return {t: self.cleaned(t) for t in tables}

    def prepare(self, joins: tuple[JoinSpec, ...] = WIDE_JOINS, parallelism: int = 8) -> None:
        """Clean every table the wide table needs and measure each dimension, concurrently."""
        self.clean_all((CARTS, *[s.dimension for s in joins]), parallelism)
        missing = [s.dimension for s in joins if s.dimension not in self._bounds]
        if missing:
            with ThreadPoolExecutor(max_workers=min(parallelism, len(missing))) as pool:
                self._bounds.update(zip(missing, pool.map(self.dimension_size_bound, missing)))

    def dimension_size_bound(self, table: str) -> int:
        """Bytes bound of a cleaned dimension, measured on the source columns it keeps.

        Cleaning only removes rows and columns, so the source restricted to the surviving
        columns bounds the cleaned table, and measuring it needs no shuffle. Measuring stops
        early (and reports "too large") once the table has more rows than could fit under the
        session's broadcast threshold.
        """
        if table not in self._bounds:
            cleaned = self.cleaned(table)
            source = self.source(table)
            kept = source.select(*[f"`{c}`" for c in cleaned.source_columns])
            self._bounds[table] = size_bound_bytes(kept, cap=max(broadcast_limit_bytes(self.spark), 0))
        return self._bounds[table]

    def join_salts(self, foreign_key: str) -> dict[object, int]:
        """Hot values of a cart foreign key and how many salt values each needs.

        A value is hot when it holds more than half of an average shuffle partition's carts. The
        counts come from the de-duplicated carts, which cleaning has written as Parquet: a scan of
        one column and a partial aggregate, whatever format the source has.
        """
        carts = self.cleaned(CARTS)
        partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions", "200"))
        rows = carts.profiled_rows or carts.df.count()
        return hot_keys(carts.df, foreign_key, max(1, rows // (2 * partitions)))

    def settle(self, tables: Sequence[str]) -> None:
        """Write the cleaned ``tables`` once, so that whatever reads them later does not clean them again."""
        for table in tables:
            cleaned = self.cleaned(table)
            self._cleaned[table] = replace(cleaned, df=WorkTable(cleaned.df, f"clean-{table}").df)

    def join_dimension(self, fact: DataFrame, spec: JoinSpec) -> DataFrame:
        dim = self.cleaned(spec.dimension).df
        bound = self.dimension_size_bound(spec.dimension)
        broadcast = can_broadcast(dim, bound)
        return lookup_join(
            fact,
            dim,
            spec.foreign_key,
            spec.suffix,
            merge=spec.merge,
            broadcast=broadcast,
            # Hot keys are counted on de-duplicated carts; a stream has none and needs none.
            salts=None if broadcast or fact.isStreaming else self.join_salts(spec.foreign_key),
        )

    def wide(self, joins: tuple[JoinSpec, ...] = WIDE_JOINS, together: str | None = None) -> DataFrame:
        """Cleaned carts left-joined to each cleaned dimension in order (a lazy plan).

        Rows with the same value of the cart column ``together`` are dealt to the same task, or to a few if
        they are many. That happens before the last joins that are broadcasts, while the rows are narrow.
        """
        self.prepare(joins)
        out = self.cleaned(CARTS).df
        shuffled = [i for i, s in enumerate(joins, 1) if not can_broadcast(out, self.dimension_size_bound(s.dimension))]
        deal_after = max(shuffled, default=0)
        for i, spec in enumerate((None, *joins)):
            out = self.join_dimension(out, spec) if spec else out
            if together and i == deal_after:
                out = out.hint("rebalance", together)
        return out

    def publish(self, layout: Layout) -> DataFrame:
        """Overwrite the trusted wide table and return it read back from Parquet.

        Rows are written as they are joined. Sorting them first would hold a task's share of the
        widest table in memory, or spill it, and the file of one task is seldom more than one row group.
        """
        write_parquet(self.wide(), layout.trusted())
        return read_parquet(self.spark, layout.trusted())


_PUBLISHED: dict[tuple[str, str, int], str] = {}


def remember_published(spark: SparkSession, folder: str, path: str) -> None:
    """Record that the wide table of ``folder`` is published at ``path`` for this application."""
    _PUBLISHED[(spark.sparkContext.applicationId, folder.rstrip("/"), files_state(spark, folder))] = path


def published_wide_table(spark: SparkSession, folder: str, lake: ShopLake | None = None) -> DataFrame:
    """The wide table of the tables in ``folder``, published once per application and state of its files.

    Reports call this; the first call cleans, joins and writes the table under the session's
    shared folder, later calls in the same application read the written table.
    """
    key = (spark.sparkContext.applicationId, folder.rstrip("/"), files_state(spark, folder))
    path = _PUBLISHED.get(key)
    if path is None:
        layout = Layout(new_work_dir(spark, "lake"))
        (lake or ShopLake.from_folder(spark, folder)).publish(layout)
        path = layout.trusted()
        _PUBLISHED[key] = path
    return read_parquet(spark, path)
