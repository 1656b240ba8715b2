"""Mixing sources to target weights by Sainte-Laguë apportionment of equal-token blocks.

1. Every source gets a target: its weight's share of the whole mix, but at most ``most`` times its
   own size; what it cannot take is shared again by weight.
2. A source's documents are dealt into shards by a seeded hash, so no task holds a large source.
   Each shard is cut into blocks of equal size.
3. Sainte-Laguë apportionment gives sources, and then each source's shards, whole numbers of blocks
   by highest quotients weight / (2 blocks + 1).
4. A shard that is due more blocks than it has takes all of them once; a run of blocks from a seeded
   start makes up the rest. Documents lie in seeded order, so a run is a random choice.

The driver holds one row per source and at most ``SHARDS`` more, whatever the input's size.

Defined results: NULL texts and texts of white space have size 0 and are taken 0 times. A NULL
source is a source of its own, named last. Repeated ids are separate documents. The same rows and
seed give the same mix.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeprep.session import WorkTable

SHARDS = 2000

# Tokens that a shard has at least, if its source has as many.
SHARD_TOKENS = 500_000

# Tokens per block; smaller where the smallest source would otherwise have under 512 blocks.
BLOCK_TOKENS = 1024


def word_count(text: Column) -> Column:
    """Runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return."""
    spaced = F.trim(F.translate(F.coalesce(text.cast("string"), F.lit("")), "\t\n\x0b\x0c\r", "     "))
    return F.when(spaced == "", 0).otherwise(F.size(F.split(spaced, " +"))).cast("long")


def targets(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """What each source is due of ``share`` times all sizes, none above ``most`` times its size."""
    left, open_to = share * sum(sizes), {i for i, n in enumerate(sizes) if n}
    out = [0.0] * len(sizes)
    while open_to:
        level = left / sum(weights[i] for i in open_to)
        full = {i for i in open_to if weights[i] * level > most * sizes[i]}
        for i in full or open_to:
            out[i] = most * sizes[i] if full else weights[i] * level
            left -= out[i]
        open_to -= full or open_to
    return out


def sainte_lague(seats: int, weights: Sequence[float], limits: Sequence[int]) -> list[int]:
    """``seats`` given one by one to the highest quotient weight / (2 won + 1), within ``limits``."""

    def won(quotient: float) -> list[int]:
        return [min(limit, int((w / quotient + 1) / 2)) for w, limit in zip(weights, limits)]

    seats = min(seats, sum(limit for w, limit in zip(weights, limits) if w > 0))
    if seats <= 0:
        return [0] * len(weights)
    # All seats above some quotient are certain; search for one that leaves few to give singly.
    low, high = 0.0, 2 * max(weights)
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (low, middle) if middle and sum(won(middle)) <= seats else (middle, high)
    out = won(high)
    queue = [(-w / (2 * out[i] + 1), i) for i, w in enumerate(weights) if w > 0 and out[i] < limits[i]]
    heapq.heapify(queue)
    for _ in range(seats - sum(out)):
        _, i = heapq.heappop(queue)
        out[i] += 1
        if out[i] < limits[i]:
            heapq.heappush(queue, (-weights[i] / (2 * out[i] + 1), i))
    return out


@dataclass(frozen=True)
class _Placed:
    """Documents in the seeded order of their shards, and where the shards' chosen runs begin and end."""

    rows: DataFrame  # key, source, shard, order, size, begin, end, rounds and the shard's plan
    runs: list[tuple[Column, Column]]


def _seeded(seed: int, key: Column, size: Column) -> Column:
    return F.xxhash64(F.lit(seed), key, size)


def _place(
    docs: DataFrame, cycle: Sequence[float], share: float, most: int, seed: int, key: str, source: str, size: str
) -> _Placed:
    tokens = docs.select(
        F.col(f"`{key}`").alias("key"), F.col(f"`{source}`").alias("source"), F.col(f"`{size}`").cast("long").alias("size")
    )
    by_source = {r["source"]: r["n"] or 0 for r in tokens.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    names = sorted(by_source, key=lambda s: (s is None, s or ""))
    sizes = [by_source[s] for s in names]
    due = targets(sizes, [cycle[i % len(cycle)] for i in range(len(names))], share, most)
    total = sum(sizes)
    block = min([BLOCK_TOKENS, *(max(1, n // 512) for n in sizes if n)])

    session = docs.sparkSession
    shards = [1 + n // max(SHARD_TOKENS, -(-total // SHARDS)) for n in sizes]
    source_plan = session.createDataFrame(
        [(s, n, float(t), k) for s, n, t, k in zip(names, sizes, due, shards)],
        "name string, source_size long, target double, shards long",
    )
    dealt = (
        tokens.withColumn("order", _seeded(seed, F.col("key"), F.col("size")))
        .join(F.broadcast(source_plan), F.col("source").eqNullSafe(F.col("name")))
        .withColumn("shard", F.pmod(F.xxhash64("order"), "shards"))
    )
    held: dict[str | None, list[tuple[int, int]]] = {s: [] for s in names}
    for r in dealt.groupBy("source", "shard").agg(F.sum("size").alias("n")).where("n > 0").collect():
        held[r["source"]].append((r["shard"], r["n"]))

    blocks = {s: [max(1, round(n / block)) for _, n in sorted(held[s])] for s in names}
    quotas = sainte_lague(round(sum(due) / block), due, [most * sum(blocks[s]) for s in names])
    plan = []
    for name, quota in zip(names, quotas):
        parts = sorted(held[name])
        given = sainte_lague(quota, [n for _, n in parts], [most * b for b in blocks[name]])
        plan += [(name, shard, n, b, q) for (shard, n), b, q in zip(parts, blocks[name], given)]
    shard_plan = session.createDataFrame(
        plan, "shard_name string, shard_number long, shard_size long, blocks long, quota long"
    )

    along = Window.partitionBy("source", "shard").orderBy("order", "key").rowsBetween(Window.unboundedPreceding, 0)
    placed = dealt.withColumn("end", F.sum("size").over(along)).join(
        F.broadcast(shard_plan),
        F.col("source").eqNullSafe(F.col("shard_name")) & (F.col("shard") == F.col("shard_number")),
        "left",
    )
    first = F.pmod(F.xxhash64(F.lit(seed), "shard_name", "shard_number"), "blocks")
    last = first + F.col("quota") % F.col("blocks")

    def edge(number: Column) -> Column:
        return F.floor(number.cast("decimal(20,0)") * F.col("shard_size") / F.col("blocks")).cast("long")

    runs = [
        (edge(first), edge(F.least(last, F.col("blocks")))),
        (F.lit(0).cast("long"), edge(F.greatest(last - F.col("blocks"), F.lit(0)))),
    ]
    placed = placed.withColumn("begin", F.col("end") - F.col("size"))
    return _Placed(placed.withColumn("rounds", F.floor(F.col("quota") / F.col("blocks"))), runs)


def mix(
    docs: DataFrame,
    cycle: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: int = 2,
    seed: int = 17,
    key: str = "doc_id",
    source: str = "source",
    size: str = "size",
) -> DataFrame:
    """How much of each document the mix takes: ``key``, ``source``, ``size``, ``source_size``,
    ``target``, ``taken`` and ``copies``, one row per row of ``docs``.

    ``docs`` has a token count in ``size``. Sources, ordered by name, get the weights of ``cycle`` in
    turn. ``taken`` counts tokens with repeats; ``copies`` is the same decision for whole documents:
    how many chosen blocks hold the document's first token.
    """
    placed = _place(docs, cycle, share, most, seed, key, source, size)
    begin, end, rounds = F.col("begin"), F.col("end"), F.col("rounds")
    part = sum((F.greatest(F.least(end, b) - F.greatest(begin, a), F.lit(0)) for a, b in placed.runs), F.lit(0))
    head = sum(((begin >= a) & (begin < b)).cast("long") for a, b in placed.runs)
    taken = F.when(F.col("size") > 0, rounds * F.col("size") + part).otherwise(0)
    return placed.rows.select(
        F.col("key").alias(key),
        F.col("source").alias(source),
        "size",
        "source_size",
        "target",
        F.coalesce(taken, F.lit(0)).cast("long").alias("taken"),
        F.coalesce(F.when(F.col("size") > 0, rounds + head), F.lit(0)).cast("long").alias("copies"),
    )


def repeat(
    docs: DataFrame,
    cycle: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: int = 2,
    seed: int = 17,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """``docs`` with every row as often as the mix takes it (``copies`` of :func:`mix`), or left out.

    No text moves. A shard's chosen runs begin and end at a few places of its seeded order, so each task gets
    those places, one row per shard, and finds out by itself where its rows lie. Rows with equal id and
    size have the same place and are taken equally often.
    """
    sizes = sized(docs, key, source, text=text)
    placed = _place(sizes, cycle, share, most, seed, key, source, "size")
    place = F.struct("order", "key")
    edges = [edge for run in placed.runs for edge in run]
    # The first document at or after each edge; NULL if there is none.
    cuts = placed.rows.where("size > 0").groupBy("source", "shard", "shards", "rounds").agg(
        *[F.min(F.when(F.col("begin") >= edge, place)).alias(f"cut{i}") for i, edge in enumerate(edges)]
    )
    cuts = WorkTable(cuts.select(*[F.col(c).alias(f"_{c}") for c in cuts.columns]), "mix-cuts").df
    sources = cuts.select(F.col("_source").alias("_name"), F.col("_shards").alias("_of")).distinct()

    size = word_count(F.col(f"`{text}`"))
    here = F.struct(F.col("_order").alias("order"), F.col(f"`{key}`").alias("key"))

    def within(start: str, stop: str) -> Column:
        return F.coalesce(here >= F.col(start), F.lit(False)) & F.coalesce(here < F.col(stop), F.lit(True))

    copies = F.col("_rounds") + sum(within(f"_cut{i}", f"_cut{i + 1}").cast("long") for i in (0, 2))
    name = F.col(f"`{source}`")
    found = (
        docs.withColumn("_size", size)
        .where("_size > 0")
        .withColumn("_order", _seeded(seed, F.col(f"`{key}`"), F.col("_size")))
        .join(F.broadcast(sources), name.eqNullSafe(F.col("_name")))
        .withColumn("_place", F.pmod(F.xxhash64("_order"), "_of"))
        .join(F.broadcast(cuts), name.eqNullSafe(F.col("_source")) & (F.col("_place") == F.col("_shard")))
        .withColumn("_copies", copies.cast("int"))
        .where("_copies > 0")
    )
    return found.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select([F.col(f"`{c}`") for c in docs.columns])


def sized(docs: DataFrame, *columns: str, text: str = "text") -> DataFrame:
    """``columns`` of ``docs`` with each text's word count as ``size``, written so that texts are read once."""
    return WorkTable(docs.select(*columns, word_count(F.col(f"`{text}`")).alias("size")), "mix-sizes").df
