"""Exact duplicates against a dictionary of texts, with many runs, ties and odd rows."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow as pa

from lakeprep.llm import exact_duplicates
from lakeprep.llm.exact_duplicates import merge_runs

SCHEMA = "doc_id long, text string, copies string"


def brute(rows):
    groups = {}
    for doc_id, text, *_ in rows:
        text = text or ""
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text), []).append((-len(text), doc_id))
    out = []
    for text, members in groups.items():
        keep = min(members)[1]
        sha = hashlib.sha256(text.encode()).hexdigest()
        out += [(doc_id, keep, len(members), doc_id == keep, sha) for _, doc_id in members]
    return sorted(out)


def test_groups_match_a_dictionary(spark, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "FAN", 2)
    monkeypatch.setattr(exact_duplicates, "SLICE_ROWS", 40)
    rng = random.Random(4)
    texts = ["".join(rng.choice("ab \n\té ") for _ in range(rng.randrange(7))) for _ in range(500)]
    texts += [None, "", " ", "x" * 50_000, "x" * 50_000 + "\r"] * 3 + ["copied everywhere"] * 400
    rows = [(i * 7 % 5003, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(13)
    got = exact_duplicates.exact_duplicates(docs).collect()
    assert sorted(map(tuple, got)) == brute(rows)


def test_null_ids_and_repeated_rows(spark):
    rows = [(1, "a", None), (1, "a", None), (None, "a b", None), (None, "c", None), (None, "c", None), (5, "c", None)]
    got = exact_duplicates.exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    told = sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got), key=repr)
    assert told == sorted(
        [(1, 1, 2, True)] * 2 + [(None, None, 1, True)] + [(None, 5, 3, False)] * 2 + [(5, 5, 3, True)], key=repr
    )
    assert exact_duplicates.exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_colliding_short_digests_stay_apart():
    names = ("run", "slice", "short", "sha", "chars", "id", "copies")
    rows = [(0, 0, 5, c * 64, n, i, 1) for c, n, i in (("a", 1, 9), ("b", 1, 8), ("a", 2, 7), ("b", 1, 6), ("a", 2, 3))]
    merged = merge_runs(pa.table({n: list(c) for n, c in zip(names, zip(*rows))})).to_pylist()
    assert [(r["sha"][0], r["chars"], r["id"], r["copies"]) for r in merged] == [("a", 2, 3, 3), ("b", 1, 6, 2)]
