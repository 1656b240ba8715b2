"""DuckDB statements of what the shop's queries return, used as independent oracles in tests.

``shop_tables.sql`` defines the cleaned tables, the wide table and its paid rows as common table
expressions; every other file is one query over those names and the stored tables (registered
as views under their table names).
"""

from __future__ import annotations

from importlib import resources

SHARED = "shop_tables"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def shared_expressions() -> str:
    """The common table expressions every statement may use (without the leading ``WITH``)."""
    return _read(SHARED).strip()


def oracle_queries() -> dict[str, str]:
    """Query name -> complete DuckDB SQL (the shared expressions prefixed to each query)."""
    shared = shared_expressions()
    out = {}
    for entry in sorted(resources.files(__package__).iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql") and entry.name != f"{SHARED}.sql":
            out[entry.name[: -len(".sql")]] = f"WITH {shared}\n{entry.read_text(encoding='utf-8').strip()}\n"
    return out
