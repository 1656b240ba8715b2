"""Token alignment against whole-text encoding with both tokenizers and a plain search for shared ends."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakeprep.llm import alignment
from lakeprep.llm.bpe import piece_bytes
from lakeprep.llm.jobs import piece_model, tokenizer_json

TEXTS = [
    "The quick brown fox isn't here.  Two  spaces, 1234 numbers\n\n new line\tand tab ",
    "  leading spaces, café über naïve × 中文没有空格 \U0001f600 emoji",
    "<|endoftext|> and <s> </s> <0x41> [INST] in a text",
    "a marker ▁ that the second tokenizer reads as a space",
    "", None, " ", "\n", "x", "é combining", "  no-break 　 wide", "word " * 300, "ab" * 2000,
    "The quick brown fox", "the end of it all is \x00 a zero byte",
]


@pytest.mark.parametrize("a, b", [([3], [3]), ([1, 2, 3], [3]), ([1, 4, 6, 9, 12], [2, 4, 9, 10, 12]), ([*range(0, 99, 2)], [*range(0, 99, 7)]), ([], [])])
def test_shared_cuts(a, b):
    i, j = alignment.shared_cuts(np.array(a), np.array(b))
    assert [a[k] for k in i] == [b[k] for k in j] == sorted(set(a) & set(b))


def brute(rows):
    first = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_proto=piece_model())
    bytes_a = piece_bytes(tokenizer_json())

    def bytes_b(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    out, links = {}, {}
    for key, text in rows:
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        spelled_a, spelled_b = [bytes_a[i] for i in a], [bytes_b(i) for i in b]
        links[key], out[key] = [], ("", 0, 0, 0)
        if not text or not b"".join(spelled_a) == b"".join(spelled_b) == (" " + text).encode():
            continue
        ends_a, ends_b = list(accumulate(map(len, spelled_a))), list(accumulate(map(len, spelled_b)))
        links[key] = [(a[i], b[ends_b.index(e)]) for i, e in enumerate(ends_a) if e in set(ends_b)]
        groups, start = [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            sides = (",".join(str(t) for t, e in zip(ids, ends) if start < e <= end) for ids, ends in ((a, ends_a), (b, ends_b)))
            groups.append("|".join(sides))
            start = end
        out[key] = (";".join(groups), len(a), len(b), len(groups))
    counts = Counter(pair for found in links.values() for pair in found)
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return {
        key: (*out[key], len(found), sum(counts[p] == most[p[1]] for p in found), sum(counts[p] for p in found))
        for key, found in links.items()
    }


@pytest.mark.parametrize("words", [200_000, 3])
def test_alignment_matches_whole_texts(spark, small_folder, monkeypatch, words):
    monkeypatch.setattr(alignment, "TABLE_WORDS", words)
    monkeypatch.setattr(alignment, "SLICE_BYTES", 500)
    stored = spark.read.parquet(f"{small_folder}/documents.parquet").where("doc_id % 5 = 0").select("doc_id", "text")
    rows = [(-i, t) for i, t in enumerate(TEXTS, 1)] + [tuple(r) for r in stored.collect()]
    docs = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, groups string").repartition(3)
    got = {r[0]: tuple(r)[1:] for r in alignment.align(docs, tokenizer_json(), piece_model()).collect()}
    want = brute(rows)
    assert got == want


def test_no_texts(spark):
    for rows in ([], [(1, None), (2, "")]):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        got = alignment.align(docs, tokenizer_json(), piece_model()).collect()
        assert sorted(map(tuple, got)) == [(k, "", 0, 0, 0, 0, 0, 0) for k, _ in rows]
