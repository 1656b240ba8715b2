"""Near-duplicate texts by Order MinHash, verified by banded alignment.

A text is its sequence of five-word shingles. Each of 16 hash functions samples the four smallest
shingles, numbered by occurrence, and hashes them in text order: texts that agree in such a sample
share shingles *and* their order. Two texts link when an alignment of their shingle sequences keeps
at least 0.8 of their union, the same bound as a Jaccard similarity of 0.8 for texts in one order.

Equal texts are merged first, so any number of copies costs one row each. Texts that share a sample
form a bucket. In a small bucket all texts are compared. In a larger one each meets the few members
that occur in the largest buckets: in a family of copies, its originals. That joins most of a family.
Links between the groups that this leaves are then searched for without samples: texts of larger
buckets are compared wherever they share one of their rarest shingles, of which each has so many that
no similar pair is without a common one. A template's own shingles are frequent, so texts that have
only the template in common do not meet, and no pair of a bucket is left out.

Defined results: a NULL text counts as an empty one, and empty texts are copies of each other. Texts
under five words form one shingle. Rows with a NULL id are left out; equal ids count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeprep.llm.batches import small_batches
from lakeprep.operators.components import connected_components
from lakeprep.operators.joins import balanced_lookup
from lakeprep.session import WorkTable

WORDS = 5
SIMILARITY = 0.8
SAMPLES = 16
SAMPLED = 4

# Members of a bucket that all others meet.
HUBS = 6

# Shingles are counted in this many counters (as a power of two). Collisions only cost time.
COUNTER_BITS = 20

_rng = np.random.default_rng(20)
_BYTE = _rng.integers(1 << 63, size=256, dtype=np.uint64) | np.uint64(1)
_PLACE = _rng.integers(1 << 63, size=WORDS, dtype=np.uint64) | np.uint64(1)
_SEED = _rng.integers(1 << 63, size=(SAMPLES, 1), dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: bytes) -> np.ndarray:
    """Hashes of the overlapping five-word sequences of a text, in order."""
    chars = np.frombuffer(text + b" ", np.uint8)
    inside = chars > 32
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    if len(chars) > 1 and inside[0]:
        starts = np.concatenate([[0], starts])
    if not len(starts):
        return np.zeros(1, np.uint64)
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    # A word's hash adds up its bytes, each weighed by its place in the word.
    place = np.arange(len(chars)) - np.repeat(np.concatenate([[0], starts]), np.diff([0, *starts, len(chars)]))
    powers = np.cumprod(np.full(int((ends - starts).max()) + 1, _STEP))
    weighed = np.where(inside, _BYTE[chars] * powers[np.minimum(place, len(powers) - 1)], np.uint64(0))
    words = _mixed(np.add.reduceat(weighed, starts))
    count = max(1, len(words) - WORDS + 1)
    total = np.zeros(count, np.uint64)
    for k in range(min(WORDS, len(words))):
        total += words[k : k + count] * _PLACE[k]
    return _mixed(total)


def _numbered(sequence: np.ndarray) -> np.ndarray:
    """``sequence`` with each repeat of a value made distinct by its number."""
    order = np.argsort(sequence, kind="stable")
    ranked = sequence[order]
    first = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    if first.all():
        return sequence
    at = np.arange(len(order))
    number = at - np.maximum.accumulate(np.where(first, at, 0))
    out = np.empty_like(sequence)
    out[order] = ranked + number.astype(np.uint64) * _STEP
    return out


def samples(sequence: np.ndarray) -> np.ndarray:
    """One hash per function: its smallest numbered shingles, in text order."""
    ranks = _mixed(_numbered(sequence)[None, :] * _SEED)
    if len(sequence) > SAMPLED:
        at = np.sort(np.argpartition(ranks, SAMPLED, axis=1)[:, :SAMPLED], axis=1)
    else:
        at = np.broadcast_to(np.arange(len(sequence)), (SAMPLES, len(sequence)))
    total = np.arange(SAMPLES, dtype=np.uint64)
    for k in range(at.shape[1]):
        total = _mixed(total * _STEP + sequence[at[:, k]])
    return total.view(np.int64)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Aligned shingles as a share of both sequences' union; 0.0 once it must be below ``SIMILARITY``.

    The longest common subsequence, with one bit per shingle of ``a`` and one step per shingle of
    ``b``. Positions further apart than a similar pair allows are outside the band and don't match.
    """
    if len(a) > len(b):
        a, b = b, a
    total = len(a) + len(b)
    needed = SIMILARITY / (1 + SIMILARITY) * total
    if len(np.intersect1d(_numbered(a), _numbered(b), assume_unique=True)) < needed - 1e-9:
        return 0.0
    differs = np.flatnonzero(a != b[: len(a)])
    head = int(differs[0]) if len(differs) else len(a)
    differs = np.flatnonzero(a[head:][::-1] != b[head:][::-1][: len(a) - head])
    tail = int(differs[0]) if len(differs) else len(a) - head
    middle, other = a[head : len(a) - tail].tolist(), b[head : len(b) - tail].tolist()
    band = int(len(b) - needed) + 1
    places: dict[int, int] = {}
    for i, x in enumerate(middle):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(middle)) - 1
    window, row = (1 << 2 * band + 1) - 1, full
    for j, y in enumerate(other):
        if y in places:
            near = window << j - band if j >= band else window >> band - j
            hit = row & places[y] & near
            row = (row + hit | row - hit) & full
    aligned = head + tail + len(middle) - row.bit_count()
    return aligned / (total - aligned)


def _sketches(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``id``, ``digest`` of the text, number of shingles ``n`` and ``samples`` of each document."""
    kind = pa.struct([("n", pa.int64()), ("samples", pa.list_(pa.int64()))])

    @F.arrow_udf("struct<n:long,samples:array<long>>")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = []
            for t in texts:
                sequence = shingles(t.as_buffer().to_pybytes())
                rows.append({"n": len(sequence), "samples": samples(sequence)})
            yield pa.array(rows, kind)

    body = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    return (
        docs.where(F.col(f"`{key}`").isNotNull())
        .select(F.col(f"`{key}`").cast("long").alias("id"), F.md5(body.cast("binary")).alias("digest"), sketch(body).alias("s"))
        .select("id", "digest", "s.*")
    )


def _linked(pairs: DataFrame, texts: DataFrame, label: str) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose texts are similar."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple[int | None, np.ndarray] = (None, np.empty(0, np.uint64))
        for batch in batches:
            rows = []
            for i, (a, b) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                if last[0] != a:
                    last = a, shingles(batch.column(2)[i].as_buffer().to_pybytes())
                if similarity(last[1], shingles(batch.column(3)[i].as_buffer().to_pybytes())) >= SIMILARITY:
                    rows.append({"a": a, "b": b})
            yield pa.RecordBatch.from_pylist(rows, schema)

    joined = pairs.join(texts.select(F.col("id").alias("a"), F.col("t").alias("ta")), "a").join(
        texts.select(F.col("id").alias("b"), F.col("t").alias("tb")), "b"
    )
    return WorkTable(joined.select("a", "b", "ta", "tb").mapInArrow(meet, "a long, b long"), label).df


def _meetings(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs (``a``, ``b``) of texts that meet, and the texts (``first``) that did not meet all of a bucket.

    ``rows`` has ``bucket``, text id ``first`` and size ``n``.
    """
    rows = WorkTable(rows, "near-rows").df
    shared = rows.groupBy(F.col("bucket").alias("_bucket")).agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = balanced_lookup(rows, WorkTable(shared, "near-shared").df, "bucket", "_bucket")
    members = WorkTable(members.where("members is not null").drop("_bucket"), "near-members").df
    fame = members.groupBy(F.col("first").alias("_first")).agg(F.sum("members").alias("fame"))
    known = balanced_lookup(members, WorkTable(fame, "near-fame").df, "first", "_first")
    rank = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("fame"), "first"))
    hubs = known.withColumn("rank", rank).where(F.col("rank") <= HUBS).groupBy(F.col("bucket").alias("_bucket"))
    hubs = WorkTable(hubs.agg(F.collect_list(F.struct(F.col("first").alias("id"), "n")).alias("hubs")), "near-hubs").df
    # Members of a family share most of their buckets and these their hubs, so a member's hubs are
    # merged before they become pairs: one row per member and bucket, then one per pair.
    met = balanced_lookup(members.select("bucket", "first", "n"), hubs, "bucket", "_bucket")
    met = met.groupBy("first", "n").agg(F.array_distinct(F.flatten(F.collect_list("hubs"))).alias("hubs"))
    # Sizes alone rule out pairs whose smaller text is under 0.8 of the larger one.
    alike = F.filter(
        "hubs", lambda h: (h.id != F.col("first")) & (F.least("n", h.n) >= SIMILARITY * F.greatest("n", h.n))
    )
    met = met.select("first", F.explode(alike).alias("hub"))
    pairs = met.select(F.least("first", "hub.id").alias("a"), F.greatest("first", "hub.id").alias("b")).distinct()
    # With one member more than hubs, every pair has a hub.
    crowded = members.where(F.col("members") > HUBS + 1).select("first").distinct()
    return WorkTable(pairs, "near-pairs").df, WorkTable(crowded, "near-crowded").df


def _shingle_counts(texts: DataFrame) -> np.ndarray:
    """How often the shingles of each counter occur in ``texts`` (``t``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for t in batch.column(0):
                np.add.at(counts, _counter(_numbered(shingles(t.as_buffer().to_pybytes()))), 1)
        # What occurs once in a task is rare enough to go first.
        filled = np.flatnonzero(counts > 1)
        yield pa.record_batch([pa.array(filled, pa.int32()), pa.array(counts[filled])], ["counter", "n"])

    table = texts.select("t").mapInArrow(count, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << COUNTER_BITS, np.uint32)
    counts[table["counter"]] = np.minimum(table["n"], np.iinfo(np.uint32).max)
    return counts


def _counter(sequence: np.ndarray) -> np.ndarray:
    return (sequence >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def rarest(sequence: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The first numbered shingles in an order that all texts share, rare ones before frequent ones.

    A similar text has at least 0.8 of all shingles of ``sequence``, so it has one of these.
    """
    sequence = _numbered(sequence)
    order = np.lexsort((sequence, counts[_counter(sequence)]))
    return sequence[order[: int((1 - SIMILARITY) * len(sequence) + 1e-9) + 1]]


def _remaining(texts: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of different groups that may be similar, from ``texts`` of ``id``, ``component``, ``t``.

    If the first shingle that two texts share, in the common order, has ``left`` shingles from it to
    the end of a text, they share at most the smaller ``left``. That must reach what similar texts of
    their sizes share, which takes one text where it reaches what two texts of its own size share: a
    ``near`` one.
    """
    counts = _shingle_counts(texts)
    names = ["bucket", "id", "component", "n", "left"]

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], [np.empty(0, np.uint64)]
            for t in batch.column(2):
                sequence = shingles(t.as_buffer().to_pybytes())
                sizes.append(len(sequence))
                found.append(rarest(sequence, counts))
            each = [len(f) for f in found[1:]]
            n = np.repeat(np.array(sizes, np.int64), each)
            left = n - np.concatenate([np.empty(0, np.int64), *map(np.arange, each)])
            ids, components = (np.repeat(batch.column(i).to_numpy(), each) for i in (0, 1))
            yield pa.record_batch([pa.array(x) for x in (np.concatenate(found).view(np.int64), ids, components, n, left)], names)

    def enough(left: Column, sizes: Column) -> Column:
        return left >= SIMILARITY / (1 + SIMILARITY) * sizes - 1e-9

    rows = texts.select("id", "component", "t").mapInArrow(explode, "bucket long, id long, component long, n long, left long")
    rows = WorkTable(rows.withColumn("near", enough(F.col("left"), 2 * F.col("n"))), "near-rare").df
    mixed = rows.groupBy(F.col("bucket").alias("_bucket")).agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.max("near").alias("any_near")
    )
    mixed = WorkTable(mixed.where("low < high and any_near").select("_bucket", F.lit(True).alias("mixed")), "near-mixed").df
    rows = WorkTable(balanced_lookup(rows, mixed, "bucket", "_bucket").where("mixed").drop("_bucket", "mixed"), "near-left").df
    # Most of a bucket is often one group already. Only the others, the strays, have someone to meet.
    main = WorkTable(rows.groupBy(F.col("bucket").alias("_bucket")).agg(F.mode("component").alias("main")), "near-main").df
    rows = WorkTable(balanced_lookup(rows, main, "bucket", "_bucket").drop("_bucket"), "near-sided").df
    stray = F.struct("id", "component", "n", "left")
    strays = rows.where("component != main").groupBy(F.col("bucket").alias("_bucket")).agg(
        F.collect_list(F.when(F.col("near"), stray)).alias("near_strays"),
        F.collect_list(F.when(~F.col("near"), stray)).alias("far_strays"),
    )
    met = balanced_lookup(rows, WorkTable(strays, "near-strays").df, "bucket", "_bucket")
    others = F.when(F.col("near") & (F.col("component") == F.col("main")), F.concat("near_strays", "far_strays"))
    alike = F.filter(
        others.otherwise(F.col("near_strays")),
        lambda s: (s.component != F.col("component")) & enough(F.least("left", s.left), F.col("n") + s.n),
    )
    met = met.select("id", F.explode(alike).alias("other"))
    return met.select(F.least("id", "other.id").alias("a"), F.greatest("id", "other.id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``group_id`` (smallest id of its near-duplicates) and ``kept``."""
    small_batches(docs.sparkSession)
    sketched = WorkTable(_sketches(docs, key, text), "near-sketches").df
    classes = WorkTable(
        sketched.groupBy("digest").agg(F.min("id").alias("first"), F.min_by("n", "id").alias("n"), F.min_by("samples", "id").alias("samples")),
        "near-classes",
    ).df
    pairs, crowded = _meetings(classes.select(F.explode("samples").alias("bucket"), "first", "n"))
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).unionByName(crowded.select(F.col("first").alias("id"))).distinct()
    body = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    # Only texts that may be compared are kept. The hint makes the plan the same at every size.
    texts = docs.select(F.col(f"`{key}`").cast("long").alias("id"), body.alias("t")).join(wanted.hint("merge"), "id", "left_semi")
    texts = WorkTable(texts.dropDuplicates(["id"]), "near-texts").df
    links = _linked(pairs, texts, "near-first").select(F.col("a").alias("src"), F.col("b").alias("dst"))
    nodes = classes.select(F.col("first").alias("node"))
    groups = WorkTable(connected_components(nodes, links), "near-groups").df

    apart = crowded.join(groups, F.col("first") == F.col("node")).select(F.col("first").alias("id"), "component")
    pairs = WorkTable(_remaining(texts.join(apart, "id")).join(pairs, ["a", "b"], "left_anti"), "near-remaining").df
    more = _linked(pairs, texts, "near-second").select(F.col("a").alias("src"), F.col("b").alias("dst"))
    if not more.isEmpty():
        groups = WorkTable(connected_components(nodes, links.unionByName(more)), "near-joined").df
    named = classes.select("digest", "first").join(groups, F.col("first") == F.col("node")).select(
        F.col("digest").alias("_digest"), "component"
    )
    out = balanced_lookup(sketched.select("id", "digest"), WorkTable(named, "near-named").df, "digest", "_digest")
    return out.groupBy(F.col("id").alias(key)).agg(F.min("component").alias("group_id")).withColumn(
        "kept", F.col(key) == F.col("group_id")
    )
