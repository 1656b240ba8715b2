"""Apportionment against plain one-by-one giving, and mixes of small, empty and hot sources."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from lakeprep.llm import mixing


def test_seats_equal_one_by_one_giving():
    rng = random.Random(1)
    for _ in range(60):
        weights = [rng.choice([0, 1, 2, 5, rng.random() * 100]) for _ in range(rng.randrange(1, 9))]
        limits = [rng.randrange(0, 40) for _ in weights]
        seats = rng.randrange(0, 120)
        won = [0] * len(weights)
        for _ in range(seats):
            free = [i for i, w in enumerate(weights) if w > 0 and won[i] < limits[i]]
            if not free:
                break
            won[max(free, key=lambda i: (weights[i] / (2 * won[i] + 1), -i))] += 1
        got = mixing.sainte_lague(seats, weights, limits)
        assert sum(got) == sum(won)
        assert sorted(w / (2 * g + 1) for w, g in zip(weights, got)) == sorted(w / (2 * g + 1) for w, g in zip(weights, won))


def test_targets_share_what_full_sources_leave():
    assert mixing.targets([100, 100, 100], [5, 2, 1], 1.5, 2) == [200.0, 500 / 3, 250 / 3]
    assert mixing.targets([0, 10], [5, 2], 1.5, 2) == [0.0, 15.0]
    assert mixing.targets([], [], 1.5, 2) == []


def test_word_count_matches_the_pattern(spark):
    texts = [None, "", " \t\r\n", "a", " a  b\x0bc\x0cd ", "é x y", " "]
    got = spark.createDataFrame(list(enumerate(texts)), "i long, t string").select("i", mixing.word_count(F.col("t")).alias("n"))
    assert [r.n for r in got.orderBy("i").collect()] == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]


def test_every_source_comes_near_its_target(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["hot"] * 5 + ["b", "c", "Z", None]), rng.choice([0, 1, 50, 400, 9000])) for i in range(3000)]
    rows += [(10_000, "tiny", 3), (10_001, "empty", 0), (10_001, "empty", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mixing.mix(docs)
    result = got.collect()
    assert len(result) == len(rows)
    for row in result:
        assert 0 <= row.taken <= 2 * (row["size"] or 0)
    for source in {r.source for r in result}:
        own = [r for r in result if r.source == source]
        target, size = own[0].target, sum(r["size"] or 0 for r in own)
        assert own[0].source_size == size and target <= 2 * size
        assert abs(sum(r.taken for r in own) - target) <= max(1.5, 0.03 * target), source
        copied = sum(r.copies * (r["size"] or 0) for r in own)
        assert abs(copied - target) <= max(20_000, 0.1 * target), source
    assert sorted(map(str, got.repartition(7).collect())) == sorted(map(str, mixing.mix(docs.repartition(5)).collect()))
    assert mixing.mix(docs.limit(0)).count() == 0


def test_repeated_rows_are_those_that_the_mix_takes(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_TOKENS", 300)
    rng = random.Random(5)
    rows = [(i, rng.choice(["hot"] * 5 + ["b", None]), "w " * rng.choice([0, 1, 3, 20]), "x") for i in range(1500)]
    rows += [(None, "b", "two words", "x"), (7000, "nothing", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, copies string")
    sizes = mixing.sized(docs, "doc_id", "source")
    want = {r.doc_id: r.copies for r in mixing.mix(sizes).collect() if r.copies}
    repeated = mixing.repeat(docs)
    assert repeated.columns == docs.columns
    assert {r.doc_id: r["count"] for r in repeated.groupBy("doc_id").count().collect()} == want
    assert len(set(want.values())) > 1 and mixing.repeat(docs.limit(0)).count() == 0


def test_texts_are_never_sorted_and_merged(spark, small_folder):
    docs = spark.read.parquet(f"{small_folder}/documents.parquet")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = mixing.repeat(docs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
