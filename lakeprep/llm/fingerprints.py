"""Document fingerprints by Order MinHash, with DataFrame functions alone.

A text becomes the sequence of its overlapping word triples, each numbered by how often it has
occurred before. A hash of (triple, number) deals them into 64 bins and ranks them within a bin;
each bin keeps the two smallest, puts them back in text order, and hashes the pair. Two texts
share a bin's hash when the same triples are smallest *and* stand in the same order, so the share
of equal bins falls with edits and with moved passages, not only with changed vocabulary.

Defined results: a NULL text counts as empty, and an empty text as one empty word. Texts of one or
two words form one shortened triple. Equal texts have equal fingerprints. Every input row and
column stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words stand between white space; one of more than 32 characters counts as several.
LONG_WORD, WORD = r"\S{33}", r"\S{1,32}"

# A 64-bit value holds a hash in its upper bits and a position in its lower 28, so that sorting
# plain numbers groups equal hashes in text order. The top 6 bits are the bin.
POSITION_BITS = 28
POSITION = (1 << POSITION_BITS) - 1
BIN_SHIFT = 58


def _at(values: Column, index: Column) -> Column:
    return F.get(values, index)


def _position(packed: Column) -> Column:
    return packed.bitwiseAND(F.lit(POSITION)).cast("int")


def _hash_part(packed: Column) -> Column:
    return F.shiftright(packed, POSITION_BITS)


def _bin(packed: Column) -> Column:
    return F.shiftrightunsigned(packed, BIN_SHIFT)


def _pack(hashed: Column, position: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~POSITION)).bitwiseOR(position.cast("long"))


def _occurrence(packed: Column, index: Column, ordered: Column) -> Column:
    """How many equal triples stand before this one in ``ordered``: its distance from the first of
    the run it belongs to, found by steps of halving length."""

    def same(at: Column) -> Column:
        return _hash_part(_at(ordered, at)) == _hash_part(packed)

    steps = F.array(*(F.lit(1 << b) for b in range(POSITION_BITS - 1, -1, -1)))
    first = F.aggregate(steps, index, lambda at, s: F.when((at >= s) & same(at - s), at - s).otherwise(at))
    return F.when((index > 0) & same(index - 1), index - first).otherwise(F.lit(0))


def add_fingerprint(docs: DataFrame, text: str = "text", fingerprint: str = "fingerprint") -> DataFrame:
    """``docs`` with an array column of up to 64 strings: a bin in two hex digits, its pair's hash in four."""
    tmp = f"_{fingerprint}"
    words, triples, numbered, least = f"{tmp}_words", f"{tmp}_triples", f"{tmp}_numbered", f"{tmp}_least"
    # One column after another, so that each array is computed once and only looked up afterwards.
    whole = F.trim(F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")))
    # Splitting is several times faster than matching words, and gives the same where all are short.
    split = F.when(whole.rlike(LONG_WORD), F.regexp_extract_all(whole, F.lit(WORD), F.lit(0))).otherwise(
        F.split(whole, r"\s+")
    )
    out = docs.withColumn(words, F.transform(split, lambda w: F.xxhash64(w)))
    w = F.col(words)
    out = out.withColumn(
        triples,
        F.transform(
            F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.least(F.size(w), F.lit(1)))),
            lambda x, i: F.xxhash64(x, _at(w, i + 1), _at(w, i + 2)),
        ),
    )
    out = out.withColumn(numbered, F.sort_array(F.transform(F.col(triples), lambda x, i: _pack(x, i))))
    n = F.col(numbered)
    out = out.withColumn(
        least,
        F.sort_array(
            F.transform(n, lambda x, i: _pack(F.xxhash64(_hash_part(x), _occurrence(x, i, n)), _position(x)))
        ),
    )
    ranked = F.col(least)
    out = out.withColumn(
        least,
        F.filter(ranked, lambda x, i: (i < 2) | (_bin(_at(ranked, i - 2)) != _bin(x))),
    )
    kept, t = F.col(least), F.col(triples)

    def pair(x: Column, i: Column) -> Column:
        a, b = _position(x), _position(_at(kept, i + 1))
        both = F.xxhash64(_at(t, F.least(a, b)), _at(t, F.greatest(a, b)))
        alone = F.xxhash64(_at(t, a))
        hashed = F.when(_bin(_at(kept, i + 1)) == _bin(x), both).otherwise(alone)
        return F.when(
            (i == 0) | (_bin(_at(kept, i - 1)) != _bin(x)),
            F.concat(F.lpad(F.hex(_bin(x)), 2, "0"), F.lpad(F.hex(hashed.bitwiseAND(F.lit(0xFFFF))), 4, "0")),
        )

    return out.withColumn(fingerprint, F.array_compact(F.transform(kept, pair))).drop(words, triples, numbered, least)


def likeness(a: Column, b: Column) -> Column:
    """Share of bins with equal hashes, of those that either fingerprint fills; 1 if neither fills any."""

    def bins(fingerprint: Column) -> Column:
        return F.transform(fingerprint, lambda x: F.substring(x, 1, 2))

    filled = F.size(F.array_union(bins(a), bins(b)))
    return F.when(filled == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / filled)
