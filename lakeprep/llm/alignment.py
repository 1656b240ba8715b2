"""Token alignment of two tokenizers by divide and conquer at shared cuts.

Both tokenizers cut the same text into tokens. Where a token of each ends at the same byte, the text can
be cut for both; between two such cuts lies a group of tokens that belong together. Shared cuts are found
by divide and conquer: locate one near the middle of an interval by bisection, then treat both halves the
same way; an interval without a shared cut is a group.

Neither tokenizer joins a word's end with the space after it. So texts are cut there, and each distinct
word is encoded and aligned once per task. The aligned tokens are written as a table, which costs about twice
as much disk as the stored texts.

Two tokens that end together are linked. How often each pair of ids is linked in the whole corpus tells
which token of one vocabulary stands for which of the other. Of two tokens that end together one is the
other's ending, so there are never more pairs than the two vocabularies have bytes, however large the
corpus is. That bounds the table of counts that every task receives.

Defined results: the first tokenizer (byte-level BPE) reads a space and the text, the second
(SentencePiece, which adds that space itself) the text. Special tokens spelled out in a text are plain
text. A text has no tokens if it is NULL or empty, or if the tokens of either don't spell it exactly.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.llm.batches import small_batches
from lakeprep.llm.bpe import piece_bytes
from lakeprep.session import WorkTable

# Distinct words, and bytes of them, that a task's table holds before it starts anew.
TABLE_WORDS = 200_000
TABLE_BYTES = 16_000_000

# New words that the first tokenizer reads in one string.
JOINED_WORDS = 1000

# Bytes of text that pass through one step of a task at a time.
SLICE_BYTES = 1_000_000

# Aligned tokens that are written as text at a time.
SLICE_TOKENS = 250_000

COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
ALIGNED = "struct<groups:string," + ",".join(f"{c}:long" for c in COUNTS) + ">"

# An aligned token is its id times 4, plus these marks.
IS_SECOND, IS_LAST = 2, 1


def shared_cuts(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places i and j, in order, where ``a[i] == b[j]``; both arrays ascend.

    All open intervals take their next step at once: look for an end of ``a`` near the interval's middle
    among those of ``b``; found, it cuts the interval in two, else the next one outwards is tried.
    """
    found = [np.zeros((2, 0), np.int64)]
    a0, a1, b0, b1, step = (np.array([n]) for n in (0, len(a), 0, len(b), 0))
    while len(step := step[(some := (step < a1 - a0) & (b0 < b1))]):
        a0, a1, b0, b1 = a0[some], a1[some], b0[some], b1[some]
        away = (step + 1) // 2
        i = (a0 + a1) // 2 + np.where(step % 2, -away, away)
        j = np.searchsorted(b, a[i])
        cut = j < b1
        cut[cut] = b[j[cut]] == a[i[cut]]
        found.append(np.stack([i[cut], j[cut]]))
        on, new = ~cut, np.zeros(cut.sum(), np.int64)
        a0, a1, b0, b1, step = (
            np.concatenate(parts)
            for parts in (
                (a0[on], a0[cut], i[cut] + 1),
                (a1[on], i[cut], a1[cut]),
                (b0[on], b0[cut], j[cut] + 1),
                (b1[on], j[cut], b1[cut]),
                (step[on] + 1, new, new),
            )
        )
    i, j = np.concatenate(found, axis=1)
    return np.sort(i), np.sort(j)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of ``texts``, which begin with a space each, and the number of words before each text.

    A word begins with each text, and at a space between a byte that is no space and a visible ASCII
    character or accented Latin letter.
    """
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    chars = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    visible = (chars > 0x20) & (chars < 0x7F) | (chars == 0xC3)
    begins = np.zeros(len(chars) + 1, bool)
    begins[1:-2] = (chars[1:-1] == 0x20) & visible[2:] & (chars[:-2] != 0x20)
    begins[offsets - offsets[0]] = True
    cuts = np.flatnonzero(begins)
    words = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), data.slice(int(offsets[0]))])
    return words, np.searchsorted(cuts, offsets - offsets[0])


def _starts(counts: np.ndarray) -> np.ndarray:
    """Where each of the runs of ``counts`` items begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts)])


class AlignedWords:
    """Distinct words with the aligned tokens of both tokenizers, each encoded when it is first met."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        # Tasks already use every core, so the tokenizers start no threads of their own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_str(tokenizer_json)
        self._a.no_truncation()
        self._a.no_padding()
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=piece_model)
        self._sizes_a = np.array([len(p) for p in piece_bytes(tokenizer_json)])
        pieces = [self._b.id_to_piece(i).replace("▁", " ") for i in range(self._b.get_piece_size())]
        if any(" " in piece.lstrip(" ") for piece in pieces):
            raise ValueError("the SentencePiece model joins words, so texts cannot be cut between them")
        self._bytes_b = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.encode() for i, p in enumerate(pieces)]
        self._sizes_b = np.array([len(p) for p in self._bytes_b])
        self._clear()

    def _clear(self) -> None:
        self._rows: dict[str, int] = {}
        self._bytes = 0
        self._exact = np.empty(0, bool)
        self._tokens, self._count = np.empty(0, np.int32), np.empty(0, np.int64)

    def _first_ids(self, words: list[str], alone: int) -> np.ndarray:
        """The first tokenizer's ids of all words; those from ``alone`` on may stand side by side in one
        string, because a single space begins them and none ends them."""
        texts = words[:alone] + ["".join(words[i : i + JOINED_WORDS]) for i in range(alone, len(words), JOINED_WORDS)]
        encoded = self._a.encode_batch(texts, add_special_tokens=False)
        return np.fromiter(chain.from_iterable(e.ids for e in encoded), np.int64)

    def _add(self, words: list[str]) -> None:
        plain = [bool(w[1:2].strip() and w[-1:].strip()) for w in words]
        words = [w for w, p in zip(words, plain) if not p] + [w for w, p in zip(words, plain) if p]
        text = "".join(words).encode()
        begin = _starts([len(w.encode()) for w in words])
        a = self._first_ids(words, len(words) - sum(plain))
        a_end = np.cumsum(self._sizes_a[a])
        if len(a) and a_end[-1] != len(text):
            raise ValueError("the first tokenizer is no byte-level one: its tokens don't spell the text")
        a_word = np.searchsorted(begin[1:], a_end)

        lists = self._b.encode([w[1:] for w in words], num_threads=1)
        b = np.fromiter(chain.from_iterable(lists), np.int64)
        b_word = np.repeat(np.arange(len(words)), [len(x) for x in lists])
        spelled = b"".join([self._bytes_b[i] for i in b.tolist()])
        b_begin = _starts(np.bincount(b_word, self._sizes_b[b], len(words)).astype(np.int64))
        edges = zip(begin.tolist(), begin[1:].tolist(), b_begin.tolist(), b_begin[1:].tolist())
        exact = np.array([text[s:e] == spelled[t:f] for s, e, t, f in edges])
        b_end = np.cumsum(self._sizes_b[b]) + (begin - b_begin)[b_word]

        a, a_end, a_word = (x[exact[a_word]] for x in (a, a_end, a_word))
        b, b_end, b_word = (x[exact[b_word]] for x in (b, b_end, b_word))
        i, j = shared_cuts(a_end, b_end)
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[i], last_b[j] = IS_LAST, IS_LAST
        # Each group's tokens lie together, those of the first tokenizer before those of the second.
        place = np.concatenate([2 * (np.cumsum(last_a) - last_a), 2 * (np.cumsum(last_b) - last_b) + 1])
        tokens = np.concatenate([a * 4 + last_a, b * 4 + IS_SECOND + last_b])[np.argsort(place, kind="stable")]

        self._rows.update(zip(words, range(len(self._rows), len(self._rows) + len(words))))
        self._bytes += len(text)
        self._exact = np.concatenate([self._exact, exact])
        self._tokens = np.concatenate([self._tokens, tokens.astype(np.int32)])
        self._count = np.concatenate([self._count, np.bincount(np.concatenate([a_word, b_word]), minlength=len(words))])

    def align(self, texts: pa.Array) -> pa.ListArray:
        """The aligned tokens of each text; none if a tokenizer doesn't spell the text exactly."""
        words, first = split_words(texts)
        coded = words.dictionary_encode()
        distinct = coded.dictionary.cast(pa.large_string()).to_pylist()
        if len(self._rows) > TABLE_WORDS or self._bytes > TABLE_BYTES:
            self._clear()
        if new := [w for w in distinct if w not in self._rows]:
            self._add(new)
        row = np.fromiter(map(self._rows.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        # A text that was empty is a single space now.
        exact = (np.diff(_starts(~self._exact[row])[first]) == 0) & (texts.cast(pa.binary()) != b" ")
        count = np.where(np.repeat(exact, np.diff(first)), self._count[row], 0)
        # The tokens of all words side by side: each word's own range of the table, by position.
        begin = _starts(count)
        at = np.arange(begin[-1]) + np.repeat(_starts(self._count)[row] - begin[:-1], count)
        return pa.ListArray.from_arrays(pa.array(begin[first], pa.int32()), pa.array(self._tokens[at]))


def _slices(rows: pa.Array, most: int) -> Iterator[pa.Array]:
    """``rows``, texts or lists, in runs of about ``most`` bytes or items together."""
    if not len(rows):
        yield rows
        return
    start = 0
    offsets = np.frombuffer(rows.buffers()[1], np.int32)[rows.offset : rows.offset + len(rows) + 1].astype(np.int64)
    while start < len(rows):
        stop = min(len(rows), max(start + 1, int(np.searchsorted(offsets, offsets[start] + most))))
        yield rows.slice(start, stop - start)
        start = stop


def aligned_tokens(docs: DataFrame, tokenizer_json: str, piece_model: bytes, key: str, text: str) -> DataFrame:
    """Each document's ``key`` and ``tokens``: group after group, the ids of the first and then of the second
    tokenizer, each times 4 plus ``IS_SECOND`` and plus ``IS_LAST`` on a group's last token of its side."""

    @F.arrow_udf("array<int>")
    def tokens_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = AlignedWords(tokenizer_json, piece_model)
        for batch in batches:
            for texts in _slices(batch, SLICE_BYTES):
                yield table.align(texts) if len(texts) else pa.array([], pa.list_(pa.int32()))

    small_batches(docs.sparkSession)
    # The second tokenizer adds the space itself.
    whole = F.concat(F.lit(" "), F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")))
    return docs.select(F.col(f"`{key}`").alias("key"), tokens_of(whole).alias("tokens"))


def _links(tokens: np.ndarray) -> np.ndarray:
    """The two ids that end each group, as one number."""
    marks = tokens & 3
    return (tokens[marks == IS_LAST].astype(np.int64) >> 2 << 32) | (tokens[marks == IS_SECOND + IS_LAST] >> 2)


def linked_pairs(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids ends together in ``aligned``: ``pair``, ``n``, and whether ``n`` is the highest of
    the second id. A pair is the first id times 2**32 plus the second."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, n = np.unique(_links(batch.column(0).flatten().to_numpy()), return_counts=True)
            yield pa.RecordBatch.from_pydict({"pair": pairs, "n": n})

    pairs = aligned.select("tokens").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    second = F.col("pair").bitwiseAND(0xFFFFFFFF)
    highest = pairs.groupBy(second.alias("second")).agg(F.max("n").alias("most"))
    return pairs.join(highest, second == F.col("second")).select("pair", "n", (F.col("n") == F.col("most")).alias("is_best"))


def align(docs: DataFrame, tokenizer_json: str, piece_model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's token groups and how its links do in the whole corpus.

    ``tokenizer_json`` is the content of a byte-level BPE file of the tokenizers library, ``piece_model`` of a
    SentencePiece model. Returns ``key``; ``groups``, text such as ``1,2|7;3|8,9`` (ids of the first and the
    second tokenizer for each group); the numbers of tokens ``n_a`` and ``n_b``, ``n_groups`` and ``n_links``;
    ``n_best``, the links whose count is the highest of their second id; and ``count_sum``, the sum of all counts.
    """
    aligned = WorkTable(aligned_tokens(docs, tokenizer_json, piece_model, key, text), "aligned-tokens").df
    # Bounded by the vocabularies, see above: some hundred thousand rows at most.
    counted = linked_pairs(aligned).orderBy("pair").toArrow()
    columns = [counted[c].to_numpy().astype(np.int64) for c in ("pair", "n", "is_best")]
    shared = docs.sparkSession.sparkContext.broadcast(columns)

    @F.arrow_udf(ALIGNED)
    def described(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        written = written_tokens(2**16)
        for batch in batches:
            for rows in _slices(batch, SLICE_TOKENS):
                tokens = rows.flatten().to_numpy()
                if tokens.max(initial=-1) >= len(written):
                    written = written_tokens(int(tokens.max()) // 4 + 1)
                yield _described(rows, tokens, written, *shared.value)

    found = aligned.select("key", described("tokens").alias("found"))
    return found.select(F.col("key").alias(key), "found.groups", *(f"found.{c}" for c in COUNTS))


def written_tokens(ids: int) -> pa.Array:
    """Every aligned token of the first ``ids`` ids as text: its id and what follows it in ``groups``."""
    marks = pa.array([",", "|", ",", ";"] * ids, pa.large_string())
    nothing = pa.scalar("", pa.large_string())
    return pc.binary_join_element_wise(pa.array(np.repeat(np.arange(ids), 4)).cast(pa.large_string()), marks, nothing)


def _described(rows: pa.ListArray, tokens: np.ndarray, written: pa.Array, pairs, count, is_best) -> pa.StructArray:
    """``groups`` and ``COUNTS`` of each row; ``written`` holds every marked token as text."""
    begin = _starts(rows.value_lengths().to_numpy())
    marks = tokens & 3
    last = marks == IS_LAST
    at = np.searchsorted(pairs, _links(tokens))
    groups = _starts(last)[begin]

    def summed(values: np.ndarray, edges: np.ndarray) -> pa.Array:
        return pa.array(np.diff(_starts(values)[edges]))

    _, offsets, data = written.take(pa.array(tokens)).buffers()
    ends = np.frombuffer(offsets, np.int64)[begin].tolist() if len(tokens) else [0] * len(begin)
    held = data.to_pybytes() if data else b""
    texts = [held[a : max(a, b - 1)].decode() for a, b in zip(ends, ends[1:])]
    links = pa.array(np.diff(groups))
    numbers = [summed(marks < IS_SECOND, begin), summed(marks >= IS_SECOND, begin), links, links, summed(is_best[at], groups), summed(count[at], groups)]
    return pa.StructArray.from_arrays([pa.array(texts, pa.string()), *numbers], ["groups", *COUNTS])
