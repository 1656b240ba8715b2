"""Where each layer of the lake lives.

One object gives every stage its paths, so the stage that writes a dataset and the stage that
reads it can never disagree. The root may be any URI Spark can write (a local folder in tests,
an object store or HDFS on a cluster). Exports that lie elsewhere, under names of their own, are
reached by full folder URIs and ``file_names``::

    Layout(
        "abfss://lake@shop/",
        origin_folder="abfss://exports@source/shop",
        file_names={"shop_carrito": "Shop_carrito.csv"},
    )
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Layout:
    root: str
    origin_folder: str = "origin"
    raw_folder: str = "raw_data"
    trusted_folder: str = "trusted"
    wide_table_name: str = "tablon_shop_carrito"
    # Names of the exports that are not called after their table.
    file_names: Mapping[str, str] = field(default_factory=dict)

    def _folder(self, folder: str) -> str:
        """``folder`` below the root, or as it is if it is a URI or an absolute path."""
        own_root = folder.startswith("/") or "://" in folder or folder.startswith("file:")
        return folder.rstrip("/") if own_root else f"{self.root.rstrip('/')}/{folder}"

    def origin(self, table: str) -> str:
        """The source system's export of ``table`` (one headed CSV file)."""
        return f"{self._folder(self.origin_folder)}/{self.file_names.get(table, f'{table}.csv')}"

    def raw(self, table: str) -> str:
        """The landed copy of ``table`` (a headed, comma-separated CSV directory)."""
        return f"{self._folder(self.raw_folder)}/{table}.csv"

    def trusted(self, table: str | None = None) -> str:
        """A published Parquet table; by default the wide cart table."""
        return f"{self._folder(self.trusted_folder)}/{table or self.wide_table_name}"
