"""Byte-pair encoding of whole texts through a table of distinct words, and decoding.

Each Spark task splits its texts into words at places where the tokenizer always splits too,
builds a table of the distinct words it meets, encodes each of them once, and joins the ids back
to the words by position. Decoding joins every id to its piece and concatenates the pieces.

The word table belongs to the task, not to the corpus: a table shared by all tasks would need
every word occurrence, or every text, to be shuffled to meet its ids, which costs several times
the input in disk and network, to save the encoding of words that takes a few per cent of the
time. A lost task rebuilds its own table.

Defined results: a NULL text encodes as an empty text, an empty text as no ids; ids that the
vocabulary lacks (and NULL ids) decode to nothing. Special tokens spelled out in a text become
their ids, as the tokenizers library does by default. Every input row and column stays.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.llm.batches import small_batches

# Words that a task's table holds before it starts anew; bounds a Python worker's memory.
TABLE_WORDS = 200_000

# New words that are encoded in one string.
JOINED_WORDS = 1000

# Bytes of text, or ids, that pass through one step of a task at a time.
SLICE_ITEMS = 2_000_000


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of ``texts`` in order, and the number of words before each text (and after the last).

    A word begins with each text, and at each space before a visible ASCII character or an accented
    Latin letter. Byte-level tokenizers attach such a space to what follows, so no token crosses
    the cut; elsewhere the text stays in one piece, which the tokenizer then splits itself.
    """
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or offsets[0] == offsets[-1]:
        return pa.array([], pa.large_binary()), np.zeros(len(texts) + 1, np.int64)
    chars = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    visible = (chars > 0x20) & (chars < 0x7F) | (chars == 0xC3)
    begins = np.zeros(len(chars) + 1, bool)
    begins[:-2] = (chars[:-1] == 0x20) & visible[1:]
    begins[offsets - offsets[0]] = True
    cuts = np.flatnonzero(begins)
    words = pa.Array.from_buffers(
        pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), data.slice(int(offsets[0]))]
    )
    return words, np.searchsorted(cuts, offsets - offsets[0])


class WordTable:
    """Distinct words with their ids: word ``w`` owns ``ids[start[w]:start[w] + count[w]]``."""

    def __init__(self, tokenizer_json: str):
        # Tasks already use every core, so the tokenizer starts no threads of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._clear()

    def _clear(self) -> None:
        self._rows: dict[str, int] = {}
        self._flat = np.empty(0, np.int32)
        self._start = np.empty(0, np.int64)
        self._count = np.empty(0, np.int64)

    def _add(self, words: list[str]) -> None:
        """Encode new words. Most begin with a space, so they may stand side by side in one string
        without changing each other's ids, which saves most of the tokenizer's cost per call."""
        words.sort(key=lambda w: w[:1] == " ")
        alone = next((i for i, w in enumerate(words) if w[:1] == " "), len(words))
        groups = [[w] for w in words[:alone]]
        groups += [words[i : i + JOINED_WORDS] for i in range(alone, len(words), JOINED_WORDS)]
        ids, counts = [self._flat], [self._count]
        for encoding, group in zip(
            self._tokenizer.encode_batch(["".join(g) for g in groups], add_special_tokens=False), groups
        ):
            begins = np.cumsum([0, *map(len, group[:-1])])
            word = np.searchsorted(begins, [start for start, _ in encoding.offsets], "right") - 1
            ids.append(np.array(encoding.ids, np.int32))
            counts.append(np.bincount(word, minlength=len(group)))
        self._rows.update(zip(words, range(len(self._rows), len(self._rows) + len(words))))
        self._flat, self._count = np.concatenate(ids), np.concatenate(counts)
        self._start = np.cumsum(self._count) - self._count

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``words`` in order, and how many of them each word has."""
        coded = words.dictionary_encode()
        distinct = coded.dictionary.cast(pa.large_string()).to_pylist()
        if len(self._rows) > TABLE_WORDS:
            self._clear()
        if new := [w for w in distinct if w not in self._rows]:
            self._add(new)
        row = np.fromiter(map(self._rows.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        count = self._count[row]
        # The ids of all words, side by side: each word's own range of the table, by position.
        ends = np.cumsum(count)
        total = int(ends[-1]) if len(ends) else 0
        at = np.arange(total) + np.repeat(self._start[row] - (ends - count), count)
        return self._flat[at], count


def encode(docs: DataFrame, tokenizer_json: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with a column ``ids``: the token ids of each whole text.

    ``tokenizer_json`` is the content of a byte-level BPE file of the tokenizers library.
    """

    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = WordTable(tokenizer_json)
        for texts in batches:
            for part in _slices(texts):
                yield _encoded(part, table)

    small_batches(docs.sparkSession)
    return docs.withColumn(ids, ids_of(F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))))


def _offsets(rows: pa.Array) -> np.ndarray:
    """Where each row of a string or list array begins and ends."""
    return np.frombuffer(rows.buffers()[1], np.int32)[rows.offset : rows.offset + len(rows) + 1].astype(np.int64)


def _slices(rows: pa.Array) -> Iterator[pa.Array]:
    """``rows`` in runs that hold about ``SLICE_ITEMS`` bytes or items together."""
    start = 0
    while start < len(rows) or start == 0:
        offsets = _offsets(rows) if len(rows) else np.zeros(1, np.int64)
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + SLICE_ITEMS)))
        yield rows.slice(start, min(stop, len(rows)) - start)
        start = stop


def _encoded(texts: pa.Array, table: WordTable) -> pa.ListArray:
    words, first = split_words(texts)
    ids, count = table.encode(words)
    ends = np.concatenate([[0], np.cumsum(count)])
    return pa.ListArray.from_arrays(pa.array(ends[first], pa.int32()), pa.array(ids, pa.int32()))


def piece_bytes(tokenizer_json: str) -> list[bytes]:
    """The bytes that each id stands for; ids the vocabulary lacks stand for none."""
    spec = json.loads(tokenizer_json)
    # Byte-level vocabularies write a byte as a visible character: printable Latin-1 characters
    # stand for themselves and the other 68 bytes, in order, for the characters from U+0100 on.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    pieces = {i: bytes(byte_of[c] for c in piece) for piece, i in spec["model"]["vocab"].items()}
    pieces |= {t["id"]: t["content"].encode() for t in spec.get("added_tokens", [])}
    return [pieces.get(i, b"") for i in range(max(pieces, default=-1) + 1)]


def decode(encoded: DataFrame, tokenizer_json: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``encoded`` with a column ``text``: the text that the ids stand for.

    Bytes that are not valid UTF-8, which only edited ids can give, become U+FFFD.
    """

    @F.arrow_udf("string")
    def text_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = pa.array([*piece_bytes(tokenizer_json), b""], pa.large_binary())
        for rows in batches:
            for part in _slices(rows):
                yield _decoded(part, pieces)

    small_batches(encoded.sparkSession)
    return encoded.withColumn(text, text_of(F.coalesce(F.col(f"`{ids}`"), F.array().cast("array<int>"))))


def _decoded(rows: pa.ListArray, pieces: pa.Array) -> pa.Array:
    """The texts of ``rows``; the last of ``pieces`` stands for every id without a piece."""
    ids = rows.flatten().fill_null(-1).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(pieces) - 1), ids, len(pieces) - 1)
    joined = pieces.take(pa.array(ids))
    _, offsets, data = joined.buffers()
    ends = np.frombuffer(offsets, np.int64)[_offsets(rows) - _offsets(rows)[0]] if len(ids) else np.zeros(len(rows) + 1, np.int64)
    texts = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends.astype(np.int32)), data])
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())
