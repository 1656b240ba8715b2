"""Exact duplicates by a tree merge of sorted digest runs.

Every document is reduced to a digest of its text without white space. Each partition sorts its
digests into a run and merges the equal ones. Then partitions exchange runs in rounds: ``FAN`` runs
become one, and each of the merged run's ``FAN`` slices (ranges of digests) goes to a task of its own.
So a task holds about as many digests in the last round as in the first, and no task ever holds all.
After log(partitions) rounds each digest is in one place, with its number of copies and the document
that stays. A text that a third of all documents share is one row per run from the first round on.

Runs are ordered by a digest of 8 bytes. Rows that are equal in it are verified by the SHA-256 of their
texts at every level, so texts whose short digests collide stay apart.

Defined results: a NULL text counts as empty, and all texts of white space are equal. Of equal texts the
longest one stays, then the one with the smallest id (NULL last). Rows that share text and id have the
same answer. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.operators.joins import balanced_lookup
from lakeprep.session import WorkTable

# Runs that are merged into one in a round.
FAN = 8

# Digests that one task of a round holds, about; a partition's run is split into slices of that size.
SLICE_ROWS = 250_000

WHITE_SPACE = " \t\n\x0b\x0c\r"

RUN = "run int, slice long, short long, sha string, chars long, id long, copies long"

_LAST = np.iinfo(np.int64).max


def merge_runs(table: pa.Table) -> pa.Table:
    """One row per digest of ``table``, whose rows are sorted runs laid end to end: the sum of
    ``copies``, and the ``chars`` and ``id`` of the longest text, of equally long ones the smallest id."""
    table = table.combine_chunks()
    if not table.num_rows:
        return table
    # A stable sort merges runs that are sorted already instead of sorting them again.
    order = np.argsort(table["short"].to_numpy(), kind="stable")
    sha = table["sha"].combine_chunks().cast(pa.binary()).cast(pa.binary(64))
    sha = np.frombuffer(sha.buffers()[1], "S64")[sha.offset : sha.offset + len(sha)]
    short = table["short"].to_numpy()[order]
    if ((short[1:] == short[:-1]) & (sha[order][1:] != sha[order][:-1])).any():
        order = np.lexsort((sha, table["short"].to_numpy()))  # short digests collide
    sorted_sha = sha[order]
    first = np.flatnonzero(np.concatenate([[True], sorted_sha[1:] != sorted_sha[:-1]]))
    chars, ids = table["chars"].to_numpy()[order], table["id"].fill_null(_LAST).to_numpy()[order]
    longest = np.maximum.reduceat(chars, first)
    size = np.diff(np.append(first, len(order)))
    smallest = np.minimum.reduceat(np.where(chars == np.repeat(longest, size), ids, _LAST), first)
    out = table.take(pa.array(order[first]))
    for name, values in (
        ("chars", pa.array(longest)),
        ("id", pa.array(smallest, mask=smallest == _LAST)),
        ("copies", pa.array(np.add.reduceat(table["copies"].to_numpy()[order], first))),
    ):
        out = out.set_column(out.column_names.index(name), name, values)
    return out


def _local_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of a partition as sorted runs without repeats, of ``SLICE_ROWS`` rows or a bit more."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= SLICE_ROWS:
            held = merge_runs(pa.Table.from_batches(held)).to_batches()
            rows = sum(b.num_rows for b in held)
            if rows >= SLICE_ROWS // 2:
                yield from held
                held, rows = [], 0
    if held:
        yield from merge_runs(pa.Table.from_batches(held)).to_batches()


def merged_digests(digests: DataFrame) -> DataFrame:
    """One row per distinct text of ``digests`` (sha, chars, id): ``sha``, ``id`` of the one that stays, ``copies``."""
    last, rows = digests.select(F.spark_partition_id().alias("run")).agg(F.max("run"), F.count(F.lit(1))).first()
    runs = (last or 0) + 1
    slices = max(1, -(-rows // (runs * SLICE_ROWS)))
    local = digests.select(
        F.pmod(F.spark_partition_id(), F.lit(runs)).alias("run"),
        F.lit(0).cast("long").alias("slice"),
        F.xxhash64("sha").alias("short"),
        "sha",
        "chars",
        "id",
        F.lit(1).cast("long").alias("copies"),
    ).mapInArrow(_local_runs, RUN)
    while True:
        runs, slices = -(-runs // FAN), slices * FAN
        # The short digest's upper 31 bits say which of the slices, all equally wide, a row belongs to.
        upper = F.shiftrightunsigned("short", 33)
        local = (
            local.withColumn("run", F.floor(F.col("run") / FAN).cast("int"))
            .withColumn("slice", F.shiftright(upper * F.lit(slices), 31))
            .groupBy("run", "slice")
            .applyInArrow(merge_runs, RUN)
        )
        if runs == 1:
            return local.select("sha", "id", "copies")


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``keep_id`` (the document of equal text that stays),
    ``group_size``, ``kept`` and ``text_sha256`` (of the text without white space)."""
    whole = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    digests = docs.select(
        F.col(f"`{key}`").cast("long").alias("id"),
        F.length(whole).cast("long").alias("chars"),
        F.sha2(F.translate(whole, WHITE_SPACE, ""), 256).alias("sha"),
    )
    digests = WorkTable(digests, "digests").df
    # Most texts occur once and need no lookup.
    repeated = merged_digests(digests).where("copies > 1").select(
        F.col("sha").alias("_sha"), F.col("id").alias("keep_id"), "copies"
    )
    found = balanced_lookup(digests, WorkTable(repeated, "repeated-texts").df, "sha", "_sha")
    keep = F.when(F.col("_sha").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(
        F.col("id").alias(key),
        keep.alias("keep_id"),
        F.coalesce("copies", F.lit(1).cast("long")).alias("group_size"),
        keep.eqNullSafe(F.col("id")).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )
