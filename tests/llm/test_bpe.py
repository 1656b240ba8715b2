"""Encoding and decoding against the tokenizers library itself."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from lakeprep.llm import bpe
from lakeprep.llm.jobs import tokenizer_json

TEXTS = [
    None, "", " ", "  a  b\n c  d", "<|endoftext|> x<|endoftext|>", "don't  'S\t\n x", " é ñandú  über",
    "日本語 テキスト　です 𝒳 👩‍👩‍👧 á ​ z", "a" * 5000, "\x00 \x01 b", "x    y \u0085 w",
    "two words " * 3000, "two words " * 3000,
]


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_json()


def test_ids_and_texts_equal_the_library_s(spark, tokenizer):
    library = Tokenizer.from_str(tokenizer)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "ids long, text string")
    rows = bpe.decode(bpe.encode(docs, tokenizer), tokenizer).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == ids, row.text
        assert row.decoded == library.decode(ids, skip_special_tokens=False) == (row.text or "")


def test_a_full_word_table_starts_anew(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(bpe, "TABLE_WORDS", 3)
    monkeypatch.setattr(bpe, "SLICE_ITEMS", 40)
    texts = [f"word{i} and word{i + 1} again" for i in range(50)]
    library = Tokenizer.from_str(tokenizer)
    import pyarrow as pa

    table = bpe.WordTable(tokenizer)
    rows = [ids for part in bpe._slices(pa.array(texts)) for ids in bpe._encoded(part, table).to_pylist()]
    assert rows == [library.encode(t).ids for t in texts]


def test_unknown_ids_and_broken_characters(spark, tokenizer):
    rows = spark.createDataFrame([([-1, 999999999, None, 64],), (None,), ([],), ([127],)], "token_ids array<int>")
    assert [r.decoded for r in bpe.decode(rows, tokenizer).collect()] == ["a", "", "", "�"]
    assert bpe.decode(bpe.encode(rows.selectExpr("'x' as text").limit(0), tokenizer), tokenizer).count() == 0
