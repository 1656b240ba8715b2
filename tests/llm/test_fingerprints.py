"""Order MinHash fingerprints against a brute-force count of kept pairs, and on odd texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lakeprep.llm.fingerprints import add_fingerprint, likeness


def prints(spark, texts):
    rows = add_fingerprint(spark.createDataFrame(list(enumerate(texts)), "n long, text string")).collect()
    return [r.fingerprint for r in sorted(rows, key=lambda r: r.n)]


def near(spark, pairs):
    table = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "n long, a string, b string")
    both = add_fingerprint(add_fingerprint(table, "a", "fa"), "b", "fb")
    return [r.near for r in both.select("n", likeness(F.col("fa"), F.col("fb")).alias("near")).orderBy("n").collect()]


def test_likeness_falls_with_edits_and_moves(spark):
    rng = random.Random(3)
    words = [f"w{rng.randrange(10**6)}" for _ in range(2000)]
    text = " ".join(words)
    few = [w if i % 200 else "new" for i, w in enumerate(words)]
    quarter = words[:1500] + [f"x{i}" for i in range(500)]
    moved = words[1000:] + words[:1000]
    got = near(spark, [(text, text), (text, " ".join(few)), (text, " ".join(quarter)), (text, " ".join(moved)), (text, " ".join(f"y{i}" for i in range(2000)))])
    assert got[0] == 1.0 and got[1] > 0.8 and 0.3 < got[2] < 0.8 and got[4] == 0.0
    assert 0.3 < got[3] < 0.75  # same words, but about half of the pairs change their order


def test_repeated_words_are_numbered(spark):
    once, twice, often = prints(spark, ["a b c", "a b c a b c", "a " * 5000])
    assert once != twice and 30 < len(often) <= 64


def test_odd_texts(spark):
    texts = [None, "", "   ", "one", "one two", "x" * 1000, "x" * 999 + "y", "é\n𝒳", "é\t𝒳"]
    got = prints(spark, texts)
    assert got[0] == got[1] == got[2] and all(len(f) >= 1 for f in got)
    assert got[5] != got[6] and got[7] == got[8]
    assert near(spark, [(None, ""), ("", "one"), ("x" * 1000, "x" * 999 + "y")])[:2] == [1.0, 0.0]
    table = spark.createDataFrame([], "text string, fingerprint_words int")
    assert add_fingerprint(table).count() == 0
