"""Hard negatives for contrastive training, by exact integer scores of packed vectors.

An anchor's positives are the rows of its label that score highest with it. A hard negative has
another label and scores nearly as high as a positive, but not higher.

Vectors are scaled to whole numbers. Several candidates' components are raised to be positive and packed
into separate fields of one wide integer, each field wide enough for a whole score. One
multiplication per anchor component then adds to the scores of all packed candidates at once, and
the fields are unpacked into exact scores. Integers of up to 53 bits are exact in double precision, so
the products are matrix products; wider fields use Python's integers.

Anchors are dealt into groups and all rows into blocks; a task scores one group against one block and
returns each anchor's best rows there, which are merged by rank. Every anchor meets every row. Positives are
found first, and a second pass looks for the negatives under each positive's score.

Defined results: rows with a NULL id, label or vector, or with NULL or infinite components or NaN,
take no part, and neither do components of ``LARGEST`` or more, whose scores would not fit 64 bits.
Vectors of different length don't meet. Of rows with equal ids the one with the greatest label, then
vector, counts. Ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeprep.session import WorkTable

# Rows that a task scores, and anchors that it scores them against.
BLOCK_ROWS = 16_384
GROUP_ANCHORS = 16_384

# Scores that are held at a time.
STEP = 1_000_000

# Scaled components are under this, so that the scores of up to 2,048 of them fit 64 bits.
LARGEST = 2**26

# Bits that are exact in double precision, and candidates packed into one of Python's integers.
EXACT_BITS = 53
WIDE_FIELDS = 32


def packed_scores(anchors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two integer arrays, several rows of ``others`` per multiplication."""
    lift, bias = -int(anchors.min(initial=0)), -int(others.min(initial=0))
    raised = anchors + lift
    width = max(1, (anchors.shape[1] * int(raised.max(initial=0)) * (int(others.max(initial=0)) + bias)).bit_length())
    kind, fields = (np.float64, EXACT_BITS // width) if width <= EXACT_BITS else (object, WIDE_FIELDS)
    rows = np.zeros((-(-len(others) // fields) * fields, others.shape[1]), np.int64)
    rows[: len(others)] = others + bias
    packed = sum(rows[field::fields].astype(kind) * (1 << width * field) for field in range(fields))
    product = raised.astype(kind) @ packed.T
    if kind is np.float64:
        product = product.astype(np.int64)
    out = np.empty((len(anchors), len(rows)), np.int64)
    for field in range(fields):
        out[:, field::fields] = (product >> width * field) & ((1 << width) - 1)
    # Take back what raising both sides has added.
    return out[:, : len(others)] - bias * raised.sum(1)[:, None] - lift * others.sum(1)


def best(scores: np.ndarray, allowed: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``most`` highest allowed scores of each row; of equal ones the first columns."""
    if scores.shape[1] > most:
        low = np.iinfo(np.int64).min
        bound = np.partition(np.where(allowed, scores, low), -most, axis=1)[:, -most]
        allowed = allowed & (scores >= bound[:, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < most
    return row[kept], column[kept]


def _sides(table: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray, pa.Table, np.ndarray]]:
    """Anchors in steps, their scores, and the rows that they are scored with, in order of id."""
    table = table.combine_chunks()
    is_anchor = table["is_anchor"].to_numpy()
    anchors, others = table.filter(pa.array(is_anchor)), table.filter(pa.array(~is_anchor)).sort_by("id")
    if not (anchors.num_rows and others.num_rows):
        return

    def matrix(side: pa.Table) -> np.ndarray:
        return side["v"].combine_chunks().flatten().to_numpy().astype(np.int64).reshape(side.num_rows, -1)

    a, b = matrix(anchors), matrix(others)
    step = max(1, STEP // len(b))
    for i in range(0, len(a), step):
        yield anchors.slice(i, step), packed_scores(a[i : i + step], b), others, others["label"].to_numpy()


def _positives(most: int):
    def find(table: pa.Table) -> pa.Table:
        parts = [pa.table({n: pa.array([], pa.int64()) for n in ("anchor_id", "other_id", "score")})]
        for anchors, scores, others, labels in _sides(table):
            ids, other_ids = anchors["id"].to_numpy(), others["id"].to_numpy()
            allowed = (anchors["label"].to_numpy()[:, None] == labels) & (ids[:, None] != other_ids)
            row, column = best(scores, allowed, most)
            parts.append(pa.table({"anchor_id": ids[row], "other_id": other_ids[column], "score": scores[row, column]}))
        return pa.concat_tables(parts)

    return find


def _negatives(most: int, percent: int):
    names = ("anchor_id", "positive_id", "positive_score", "other_id", "score")

    def find(table: pa.Table) -> pa.Table:
        parts = [pa.table({n: pa.array([], pa.int64()) for n in names})]
        for anchors, scores, others, labels in _sides(table):
            ids, other_ids = anchors["id"].to_numpy(), others["id"].to_numpy()
            differs = anchors["label"].to_numpy()[:, None] != labels
            lists = anchors["positives"].combine_chunks()
            counts = lists.value_lengths().to_numpy()
            score, positive = (lists.flatten().field(n).to_numpy() for n in ("score", "other_id"))
            first = np.cumsum(counts) - counts
            for place in range(int(counts.max(initial=0))):
                has = np.flatnonzero(counts > place)
                at = first[has] + place
                top = score[at][:, None]
                near = scores[has]
                allowed = differs[has] & (near <= top) & (near * 100 >= top * percent)
                row, column = best(near, allowed, most)
                found = (ids[has][row], positive[at][row], score[at][row], other_ids[column], near[row, column])
                parts.append(pa.table(dict(zip(names, found))))
        return pa.concat_tables(parts)

    return find


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
    scale: int = 256,
    key: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
) -> DataFrame:
    """For each anchor and each of its ``positives``, the ``negatives`` highest-scoring rows of other labels
    whose score is at most the positive's and at least ``percent`` per cent of it.

    ``is_anchor`` is a condition on the columns of ``vectors``. Returns ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    scaled = F.transform(F.col(f"`{vector}`").cast("array<double>"), lambda x: F.floor(x * scale))
    finite = F.forall(
        F.col(f"`{vector}`").cast("array<double>"),
        lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) * scale < LARGEST),
    )
    usable = vectors.where(
        F.col(f"`{key}`").isNotNull() & F.col(f"`{label}`").isNotNull() & (F.size(f"`{vector}`") > 0) & finite
    )
    held = usable.groupBy(F.col(f"`{key}`").cast("long").alias("id")).agg(
        F.max(F.struct(F.col(f"`{label}`").cast("long").alias("label"), scaled.alias("v"), is_anchor.alias("anchor"))).alias("r")
    )
    held = WorkTable(held.select("id", "r.*").withColumn("dim", F.size("v")), "scaled-vectors").df
    rows, chosen = held.agg(F.count(F.lit(1)), F.count_if("anchor")).first()
    blocks, groups = max(1, -(-rows // BLOCK_ROWS)), max(1, -(-chosen // GROUP_ANCHORS))
    pair = "array<struct<score:long,other_id:long>>"

    def everywhere(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def dealt(anchors: DataFrame) -> DataFrame:
        """Each anchor beside every block, each row beside every group of anchors."""
        block, group = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"), F.pmod(F.hash("id"), F.lit(groups))
        shared = ("id", "label", "v", "dim")
        others = held.select(*shared, F.lit(None).cast(pair).alias("positives"), F.lit(False).alias("is_anchor"), block.alias("block"), everywhere(groups).alias("group"))
        asked = anchors.select(*shared, "positives", F.lit(True).alias("is_anchor"), everywhere(blocks).alias("block"), group.alias("group"))
        return others.unionByName(asked).groupBy("dim", "block", "group")

    def ranked(found: DataFrame, most: int, *by: str) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc("score"), "other_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    anchors = held.where("anchor")
    near = dealt(anchors.withColumn("positives", F.lit(None).cast(pair))).applyInArrow(
        _positives(positives), "anchor_id long, other_id long, score long"
    )
    near = ranked(near, positives, "anchor_id").groupBy("anchor_id").agg(
        F.collect_list(F.struct("score", "other_id")).alias("positives")
    )
    # Written once: the second pass sends each anchor, with its positives, to every block.
    anchors = WorkTable(anchors.join(near, F.col("id") == F.col("anchor_id")), "anchors").df
    found = dealt(anchors).applyInArrow(
        _negatives(negatives, percent),
        "anchor_id long, positive_id long, positive_score long, other_id long, score long",
    )
    return ranked(found, negatives, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
