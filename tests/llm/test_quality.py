"""The rule ensemble on made-up good and bad texts: held-out accuracy, compiled rules, odd labels."""

from __future__ import annotations

import random

from lakeprep.llm import quality


def texts(n, seed):
    rng = random.Random(seed)
    for i in range(n):
        words = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(rng.randrange(20, 200))]
        good = i % 3 > 0
        if not good:
            words = [w.upper() + "!!" for w in words] if i % 2 else [f"{w} |" for w in words]
        yield i, " ".join(words) + ".", int(good)


def test_scores_separate_unseen_texts(spark):
    train = spark.createDataFrame(list(texts(300, 1)), "doc_id long, text string, label int")
    model = quality.fit(train)
    assert 0 < len(model.weights) < 120
    unseen = spark.createDataFrame([*texts(200, 2), (900, None, None), (901, "", None)], "score long, text string, label int")
    got = quality.score(unseen, model, out="quality").collect()
    assert len(got) == 202 and all(0 <= r.quality <= 1 for r in got)
    assert sum((r.quality >= 0.5) == bool(r.label) for r in got if r.label is not None) >= 194
    assert len({r.quality for r in got if not r.text}) == 1


def test_labels_of_one_kind_or_none(spark):
    rows = [(1, "a", 1), (2, "b", 1), (3, None, None), (4, "c", 7)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    assert min(r.score for r in quality.score(table, quality.fit(table)).collect()) > 0.99
    assert {r.score for r in quality.score(table, quality.fit(table.limit(0))).collect()} == {0.5}
