"""Left lookup joins of a fact table to a dimension, without column-name collisions.

Strategy: a dimension is broadcast only when a measured upper bound of its size is below the
session's broadcast threshold. Otherwise the join is a sort-merge join on the key plus a salt:
fact rows whose key is hot (or NULL) are spread over several salt values by a hash of the row,
and the dimension rows of hot keys are repeated once per salt value, so no single task receives
a hot key's rows. The salt is a deterministic hash, so a recomputed task produces the same rows.
Adaptive execution still coalesces partitions and may switch to a broadcast at run time.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeprep.operators.columns import fill_from_columns, qcol, suffix_collisions
from lakeprep.session import broadcast_limit_bytes

# Bytes Spark's row format spends per row and per field, used to bound a broadcast table's size.
_ROW_OVERHEAD = 16
_FIELD_BYTES = 8


def size_bound_bytes(df: DataFrame, cap: int | None = None) -> int:
    """An upper bound of the in-memory size of ``df``, measured with one aggregate.

    Every field is charged 8 bytes plus, for strings and binaries, its length rounded up to a
    word, the way Spark lays out rows; arrays are charged for their elements. Bound the source table instead of a cleaned one (cleaning
    only removes rows and columns) to avoid running the cleaning plan twice.

    With a ``cap``, a table that has more rows than could ever fit under it is recognised from a
    limited count that stops reading early, and ``cap + 1`` is returned; so checking a huge table
    costs about as much as reading ``cap / row overhead`` rows, not the whole table.
    """
    row_floor = _ROW_OVERHEAD + _FIELD_BYTES * len(df.columns)
    if cap is not None:
        most_rows = cap // row_floor + 1
        if df.limit(most_rows).count() >= most_rows:
            return cap + 1
    parts = [F.lit(row_floor)]
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.ceil(F.octet_length(qcol(f.name)) / 8) * 8, F.lit(0)))
        elif isinstance(f.dataType, T.ArrayType):
            # Elements of fixed size: numbers, or structs of numbers.
            fields = len(f.dataType.elementType.fields) if isinstance(f.dataType.elementType, T.StructType) else 0
            parts.append(_ROW_OVERHEAD + F.coalesce(F.size(qcol(f.name)), F.lit(0)) * (_ROW_OVERHEAD + _FIELD_BYTES * (fields + 1)))
    row_bytes = parts[0]
    for p in parts[1:]:
        row_bytes = row_bytes + p
    total = df.agg(F.sum(row_bytes.cast("long")).alias("bytes")).first()["bytes"]
    return int(total or 0)


def can_broadcast(df: DataFrame, size_bound: int | None = None) -> bool:
    """True when ``df`` (or the given bound of its size) fits the session's broadcast threshold."""
    limit = broadcast_limit_bytes(df.sparkSession)
    if limit < 0:
        return False
    bound = size_bound if size_bound is not None else size_bound_bytes(df, cap=limit)
    return bound <= limit


def hot_keys(df: DataFrame, column: str, rows_per_task: int) -> dict[object, int]:
    """Keys of ``column`` on more than ``rows_per_task`` rows, with the number of salt values each
    needs so that every salted share stays under ``rows_per_task`` rows. NULL counts as a key.

    One grouped count with partial aggregation; the answer has at most ``rows / rows_per_task``
    keys, so it is small by construction.
    """
    counts = df.groupBy(qcol(column)).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > rows_per_task)
    return {r[0]: int(-(-r["rows"] // rows_per_task)) for r in counts.collect()}


def _salted_join(fact: DataFrame, right: DataFrame, fk: str, joined_key: str, salts: dict[object, int]) -> DataFrame:
    spark = fact.sparkSession
    key_type = dict(right.dtypes)[joined_key]
    keyed = [(k, n) for k, n in salts.items() if k is not None]
    spread = spark.createDataFrame(keyed, f"_hot {key_type}, _salts int")
    # Salt values per fact row: from the small table of hot keys (broadcast, so no shuffle), the
    # NULL key's own count, or a single value for every other key.
    salted_fact = (
        fact.withColumn("_row_hash", F.xxhash64(*[qcol(c) for c in fact.columns]))
        .join(F.broadcast(spread), qcol(fk) == F.col("_hot"), "left")
        .withColumn(
            "_salt",
            F.pmod(
                F.col("_row_hash"),
                F.when(qcol(fk).isNull(), F.lit(salts.get(None, 1))).otherwise(F.coalesce("_salts", F.lit(1))).cast("long"),
            ),
        )
        .drop("_row_hash", "_hot", "_salts")
    )
    repeated = (
        right.join(F.broadcast(spread), qcol(joined_key) == F.col("_hot"), "left")
        .withColumn("_dim_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("_salts", F.lit(1)).cast("long") - 1)))
        .drop("_hot", "_salts")
    )
    joined = salted_fact.join(
        repeated, (qcol(fk) == qcol(joined_key)) & (F.col("_salt") == F.col("_dim_salt")), "left"
    )
    return joined.drop("_salt", "_dim_salt")


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    fk: str,
    suffix: str,
    key: str = "id",
    merge: Iterable[str] = (),
    broadcast: bool | None = None,
    size_bound: int | None = None,
    salts: dict[object, int] | None = None,
) -> DataFrame:
    """Left-join ``dim`` to ``fact`` on ``fact[fk] == dim[key]``.

    Before the join, the dimension's key and every dimension column whose name equals
    (case-insensitively) a column already in ``fact`` get ``suffix``. Columns listed in
    ``merge`` are then filled: the fact's value wins and the dimension's fills its NULLs, and
    the suffixed twins are dropped. Every fact row survives; a key on k dimension rows gives k
    rows. ``broadcast=None`` decides by measured size (see :func:`can_broadcast`). Without a
    broadcast, ``salts`` (from :func:`hot_keys`) spreads hot and NULL keys over several tasks.
    """
    renamed = suffix_collisions(dim, fact.columns, suffix, always=[key])
    joined_key = next(c for c in renamed.columns if c.lower() == (key + suffix).lower())
    if broadcast is None:
        broadcast = can_broadcast(dim, size_bound)
    if broadcast:
        out = fact.join(F.broadcast(renamed), qcol(fk) == qcol(joined_key), "left")
    elif salts:
        out = _salted_join(fact, renamed, fk, joined_key, salts)
    else:
        out = fact.join(renamed, qcol(fk) == qcol(joined_key), "left")
    merge = list(merge)
    return fill_from_columns(out, merge, suffix) if merge else out


def balanced_lookup(fact: DataFrame, dim: DataFrame, fk: str, key: str, suffix: str = "") -> DataFrame:
    """:func:`lookup_join` that measures what it needs: broadcast a small ``dim``, else salt hot keys.

    ``fact`` is read once more for the hot keys when ``dim`` is too large to broadcast, so pass a
    written table or a cheap plan. A key counts as hot above twice an even share of the rows.
    """
    if can_broadcast(dim):
        return lookup_join(fact, dim, fk, suffix, key=key, broadcast=True)
    partitions = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    salts = hot_keys(fact, fk, max(1000, 2 * fact.count() // partitions))
    return lookup_join(fact, dim, fk, suffix, key=key, broadcast=False, salts=salts)
