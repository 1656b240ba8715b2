"""Hard negatives against a plain search over all pairs, and packed products against plain ones."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeprep.llm import hard_negatives
from lakeprep.llm.hard_negatives import packed_scores


@pytest.mark.parametrize("largest", [1, 150, 9_000, 2**25])
def test_packed_products_are_exact(largest):
    rng = np.random.default_rng(largest)
    a, b = rng.integers(-largest, largest + 1, (7, 33)), rng.integers(-largest, largest + 1, (101, 33))
    assert (packed_scores(a, b) == a @ b.T).all()
    assert (packed_scores(abs(a), -abs(b)) == abs(a) @ -abs(b).T).all()


def brute(rows):
    scaled = {i: (label, np.floor(np.array(v, np.float64) * 256).astype(int)) for i, label, v in rows}
    out = []
    for anchor in (i for i in scaled if i % 5 == 0):
        label, vector = scaled[anchor]
        scores = sorted((-int(vector @ v), i, other) for i, (other, v) in scaled.items() if len(v) == len(vector))
        positives = [(-s, i) for s, i, other in scores if other == label and i != anchor][:5]
        for top, positive in positives:
            near = [(-s, i) for s, i, other in scores if other != label and 80 * top <= -100 * s <= 100 * top][:5]
            out += [(anchor, positive, k, i, top, s) for k, (s, i) in enumerate(near, 1)]
    return sorted(out)


def test_negatives_match_a_plain_search(spark, monkeypatch):
    for name, value in (("BLOCK_ROWS", 70), ("GROUP_ANCHORS", 30), ("STEP", 200)):
        monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 6)) * 0.4
    rows = [(i, int(rng.integers(3)), (centres[i % 4] + rng.normal(size=6) * 0.1).tolist()) for i in range(400)]
    rows += [(1000 + i, i % 3, rows[0][2]) for i in range(60)]  # many equal scores
    rows += [(2000, 1, [0.5, 0.5]), (2001, 1, [0.25, 0.5]), (2002, 2, [0.25, 0.5])]
    odd = [(3000, None, rows[0][2]), (3005, 1, None), (3010, 1, []), (3015, 1, [None] * 6), (3020, 1, [float("nan")] * 6)]
    odd += [(None, 1, rows[0][2]), (3025, 1, [float("inf")] * 6), (3030, 1, [1e300] * 6), rows[5]]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>")
    got = hard_negatives.hard_negatives(table.withColumn("rank", F.lit(0)), F.col("vec_id") % 5 == 0)
    want = brute(rows)
    assert len(want) > 500 and sorted(map(tuple, got.collect())) == want


def test_no_vectors(spark):
    table = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.hard_negatives(table, F.lit(True)).count() == 0
