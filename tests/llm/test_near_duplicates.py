"""Near-duplicate groups against every pair's exact shingle similarity, and on odd texts."""

from __future__ import annotations

import random

import numpy as np

from lakeprep.llm import near_duplicates as nd


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


def lcs(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        last = 0
        for j, y in enumerate(b):
            last, row[j + 1] = row[j + 1], last + 1 if x == y else max(row[j], row[j + 1])
    return row[-1]


def test_banded_alignment_equals_plain_alignment():
    rng = random.Random(4)
    for _ in range(150):
        words = [f"w{rng.randrange(60)}" for _ in range(rng.randrange(1, 120))]
        other = edited(rng, words, rng.randrange(0, 4))
        if rng.random() < 0.5:
            other = other[rng.randrange(3) :] + ["end"] * rng.randrange(4)
        a, b = (nd.shingles(" ".join(w).encode()) for w in (words, other))
        aligned = lcs(a.tolist(), b.tolist())
        plain = aligned / (len(a) + len(b) - aligned)
        got = nd.similarity(a, b)
        assert abs(got - plain) < 1e-12 if plain >= nd.SIMILARITY else got < nd.SIMILARITY


def test_shingles_depend_on_words_and_their_order():
    assert len(nd.shingles(b"a b c d e f")) == 2 and len(nd.shingles(b"")) == len(nd.shingles(b"a b")) == 1
    assert (nd.shingles(b" a b\nc\td  e f ") == nd.shingles(b"a b c d e f")).all()
    assert nd.shingles(b"a b c d e") != nd.shingles(b"b a c d e")
    assert len(np.unique(nd.shingles(" ".join(map(str, range(5000))).encode()))) == 4996


def test_groups_hold_copies_and_near_copies_and_nothing_else(spark):
    rng = random.Random(9)
    rows, families = [], []
    for f in range(12):
        words = [f"f{rng.randrange(10**6)}" for _ in range(200)]
        ids = []
        for copy in range(40 if f == 0 else 5):
            ids.append(len(rows))
            rows.append((len(rows), " ".join(edited(rng, words, 2 if copy else 0))))
        families.append(ids)
    # Copies of an edited copy: similar to each other, not to the large family's original.
    branch = edited(rng, rows[0][1].split(), 14)
    branched = [len(rows) + i for i in range(4)]
    rows += [(i, " ".join(edited(rng, branch, 1))) for i in branched]
    families.append(branched)
    passage = " ".join(f"common{i}" for i in range(60))
    rows += [(len(rows) + i, passage + " " + " ".join(f"own{i}x{k}" for k in range(90))) for i in range(60)]
    odd = [(9000, None), (9001, ""), (9002, "two words"), (9003, "two words"), (9004, "Two words"), (None, "x"), (9005, rows[0][1])]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string")
    got = {r.doc_id: r.group_id for r in nd.near_duplicates(table).collect()}
    assert len(got) == len(rows) + 6
    for ids in families:
        assert {got[i] for i in ids} == {ids[0]}
    grouped = {i for ids in families for i in ids}
    assert all(got[i] == i for i, _ in rows if i not in grouped)
    assert [got[9000 + i] for i in range(6)] == [9000, 9000, 9002, 9002, 9004, 0]
    assert nd.near_duplicates(table.limit(0)).count() == 0


def grouped_by_brute_force(texts):
    """The smallest index of each text's group, with every pair compared."""
    sequences = [nd.shingles(t.encode()) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sequences):
        for j in range(i):
            if group[i] != group[j] and nd.similarity(a, sequences[j]) >= nd.SIMILARITY:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_pairs_within_a_large_template_family_are_found(spark):
    rng = random.Random(3)
    template = [f"common{i}" for i in range(109)]
    texts = []
    for pair in range(350):
        # 105 of 124 shingles are the template's; two texts share 6 or 7 more.
        shared = [f"pair{pair}x{k}" for k in range(6 + pair % 2)]
        for side in "ab":
            texts.append(" ".join(template + shared + [f"{side}{pair}x{k}" for k in range(19 - len(shared))]))
    rng.shuffle(texts)
    expected = grouped_by_brute_force(texts)
    assert len(set(expected)) == 350
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.group_id for r in nd.near_duplicates(table).collect()} == dict(enumerate(expected))


def test_long_near_copies_among_short_pages_with_their_passage_are_found(spark):
    passage = [f"common{i}" for i in range(104)]
    texts = [" ".join([*passage, f"short{i}"]) for i in range(150)]
    for pair in range(120):
        # The short pages have under 0.8 of these texts' sizes.
        shared = [f"pair{pair}x{k}" for k in range(13)]
        texts += [" ".join(passage + shared + [f"{side}{pair}x{k}" for k in range(14)]) for side in "ab"]
    expected = grouped_by_brute_force(texts)
    assert len(set(expected)) == 121
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.group_id for r in nd.near_duplicates(table).collect()} == dict(enumerate(expected))
