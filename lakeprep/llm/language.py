"""Language identification by Bayesian fusion of independent evidence.

For each document and language the log probabilities of four kinds of evidence are added:

* the text: byte trigrams under a model counted from all documents that declare a language;
* the declared markup language: how often documents whose text reads as language *l* declare *d*;
* the address suffix (``de`` in ``shop.example.de``): how often texts in *l* stand under it;
* the host: a prior counted per host, smoothed towards its parent domain, and that towards the
  whole corpus, so that hosts with few documents follow their neighbours.

All counts are grouped aggregations over all documents. Only the trigram model, the counts of
declared languages and those of suffixes are broadcast: their sizes depend on the number of
languages, not of documents. Host priors are joined, salted where a host is hot.

A further hypothesis is a language that no document declares: each trigram is then as likely as
``UNKNOWN_LEVEL`` says, between its usual likelihood in declared texts and that of random bytes. So
random letters and long texts in other languages are not identified. Digits and signs say nothing.

Defined results: missing evidence (a NULL address or declaration) adds nothing. Texts without a
letter, NULL and empty ones included, have no language. Where no document declares a language there
is nothing to learn from, and no text has one. Every input row and column stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprep.llm.batches import small_batches
from lakeprep.operators.joins import balanced_lookup
from lakeprep.session import WorkTable

# Trigrams are hashed into this many counters per language.
BUCKETS = 1 << 14

# Neighbouring trigrams share bytes and say the same thing three times over.
TEXT_WEIGHT = 1 / 3

# How far the trigrams of an unknown language lie from those of declared texts (0) to random ones (1),
# and the share of texts expected in such languages.
UNKNOWN_LEVEL = 1 / 3
UNKNOWN_SHARE = 0.001

# Pseudo-documents with which a host follows its parent domain, and a domain the corpus.
PRIOR_DOCS = 20.0

# Bytes of text that pass through numpy at a time.
SLICE_BYTES = 1_000_000


# Each byte in lower case, or a space if it is neither a letter nor part of a character beyond ASCII.
LETTERS = np.array([ord(chr(b).lower()) if b < 128 and chr(b).isalpha() else b if b > 127 else 32 for b in range(256)], np.uint32)


def language_code(declared: Column) -> Column:
    """The language of a declaration such as ``en-US``: lower case, without region."""
    code = F.lower(F.regexp_extract(F.coalesce(declared.cast("string"), F.lit("")), r"^\s*([A-Za-z]{2,3})\b", 1))
    return F.when(code != "", code)


def _trigrams(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For runs of rows: first and last row, their trigram buckets, and where each row's begin.

    All that isn't a letter counts as a space. Trigrams with two spaces in a row have the bucket ``BUCKETS``.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    start = 0
    while start < len(texts):
        stop = min(len(texts), max(start + 1, int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES))))
        chars = np.frombuffer(data, np.uint8)[offsets[start] : offsets[stop]] if data else np.empty(0, np.uint8)
        chars = np.concatenate([chars, np.full(2, 32, np.uint8)])
        lowered = LETTERS[chars]
        mixed = (lowered[:-2] * 0x9E3779B1 ^ lowered[1:-1] * 0x85EBCA77 ^ lowered[2:] * 0xC2B2AE3D).astype(np.uint32)
        blank = lowered == 32
        empty = blank[1:-1] & (blank[:-2] | blank[2:])
        yield start, stop, np.where(empty, BUCKETS, (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(18)), offsets[start : stop + 1] - offsets[start]
        start = stop


def trigram_model(docs: DataFrame, text: Column, declared: Column) -> tuple[list[str], np.ndarray]:
    """Languages, and for each the log probability of every trigram bucket, from all declared texts.

    Probabilities are relative to an unknown language's, so a sum below 0 speaks for that one.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = np.array(batch.column(1).to_pylist(), object)
            for start, stop, buckets, begins in _trigrams(batch.column(0)):
                rows = np.repeat(languages[start:stop], np.diff(begins))
                for language in set(languages[start:stop]):
                    counts.setdefault(language, np.zeros(BUCKETS, np.int64))
                    counts[language] += np.bincount(buckets[rows == language], minlength=BUCKETS + 1)[:BUCKETS]
        for language, n in counts.items():
            filled = np.flatnonzero(n)
            yield pa.record_batch(
                [pa.array([language] * len(filled), pa.string()), pa.array(filled, pa.int32()), pa.array(n[filled])],
                ["language", "bucket", "n"],
            )

    known = docs.select(F.coalesce(text.cast("string"), F.lit("")).alias("text"), language_code(declared).alias("language"))
    counted = known.where("language is not null").mapInArrow(count, "language string, bucket int, n long")
    table = counted.groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["language"].unique())
    if not languages:
        return [], np.zeros((0, BUCKETS + 1), np.float32)
    counts = np.zeros((len(languages), BUCKETS))
    counts[np.searchsorted(languages, table["language"]), table["bucket"]] += table["n"]
    # A tenth of the probability follows all languages together, so that trigrams which none of them
    # has, or only a larger one, say nothing or little.
    common = (counts.sum(0) + 0.5) / (counts.sum() + BUCKETS / 2)
    logs = np.log(0.9 * counts / np.maximum(counts.sum(1, keepdims=True), 1) + 0.1 * common)
    usual = (counts * logs).sum() / max(counts.sum(), 1)
    unknown = usual + UNKNOWN_LEVEL * (logs.mean() - usual)
    return languages, np.pad(logs - unknown, ((0, 0), (0, 1))).astype(np.float32)


def text_evidence(text: Column, model: np.ndarray) -> Column:
    """The weighed log likelihood of a text under each language of ``model``."""

    @F.arrow_udf("array<float>")
    def evidence(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sums = np.zeros((len(texts), len(model)), np.float32)
            for start, stop, buckets, begins in _trigrams(texts):
                filled = np.flatnonzero(np.diff(begins))
                for i, row in enumerate(model):
                    if len(filled):
                        sums[start + filled, i] = np.add.reduceat(row[buckets], begins[filled]) * TEXT_WEIGHT
            steps = pa.array(np.arange(len(texts) + 1) * len(model), pa.int32())
            yield pa.ListArray.from_arrays(steps, pa.array(sums.ravel()))

    return evidence(F.coalesce(text.cast("string"), F.lit("")))


def _shares(counts: DataFrame, key: str, languages: list[str]) -> dict[str, list[float]]:
    """For each value of ``key`` the log of P(value | language), with one pseudo-document per value."""
    rows = counts.where(F.col(key).isNotNull()).groupBy(key, "best").agg(F.sum("n").alias("n")).collect()
    values = sorted({r[key] for r in rows})
    table = np.ones((len(values), len(languages)))
    for r in rows:
        table[values.index(r[key]), r["best"]] += r["n"]
    return dict(zip(values, np.log(table / table.sum(0)).tolist()))


def _lookup(table: dict[str, list[float]], key: Column) -> Column:
    if not table:
        return F.lit(None).cast("array<double>")
    return F.element_at(F.create_map(*(x for k, v in table.items() for x in (F.lit(k), F.lit(v)))), key)


def identify(
    docs: DataFrame, text: str = "text", declared: str | None = None, host: Column | None = None, least: float = 0.5
) -> DataFrame:
    """``docs`` with ``language`` (its code, or NULL), ``confidence`` (0 to 1) and ``identified``.

    ``identified`` is whether the best language reaches the probability ``least``. ``declared`` names
    the column with the declared language, ``host`` the document's host name.
    """
    small_batches(docs.sparkSession)
    body = F.col(f"`{text}`")
    stated = F.col(f"`{declared}`") if declared else F.lit(None).cast("string")
    languages, model = trigram_model(docs, body, stated)
    if not languages:
        nothing = {"language": F.lit(None).cast("string"), "confidence": F.lit(0.0), "identified": F.lit(False)}
        return docs.withColumns(nothing)
    address = F.lower(host if host is not None else F.lit(None).cast("string"))
    parts = F.split(address, r"\.")
    suffix = F.when(F.size(parts) > 1, F.element_at(parts, -1))
    domain = F.when(F.size(parts) > 2, F.concat_ws(".", F.slice(parts, -2, 2)))
    first = docs.withColumn("_text", text_evidence(body, model)).select(
        F.when(body.rlike(r"\p{L}"), F.array_position("_text", F.array_max("_text")).cast("int") - 1).alias("best"),
        language_code(stated).alias("declared"),
        address.alias("host"),
        suffix.alias("suffix"),
        domain.alias("domain"),
    )
    counts = WorkTable(
        first.where("best is not null").groupBy(*first.columns).agg(F.count(F.lit(1)).alias("n")), "language-counts"
    ).df

    def prior(*keys: str) -> DataFrame:
        each = [F.sum(F.when(F.col("best") == i, F.col("n")).otherwise(0)).cast("double") for i in range(len(languages))]
        return counts.groupBy(*keys).agg(F.array(*each).alias("seen"))

    def smoothed(seen: Column, parent: Column) -> Column:
        total = F.aggregate(seen, F.lit(0.0), lambda a, n: a + n)
        return F.zip_with(seen, parent, lambda n, p: (n + PRIOR_DOCS * p) / (total + PRIOR_DOCS))

    overall = np.array(prior().first()["seen"] or [0.0] * len(languages)) + 1
    overall = F.array(*(F.lit(float(p)) for p in overall / overall.sum()))
    domains = prior("domain").where("domain is not null").select(
        F.col("domain").alias("_domain"), smoothed(F.col("seen"), overall).alias("above")
    )
    hosts = balanced_lookup(prior("host", "domain").where("host is not null"), domains, "domain", "_domain").select(
        F.col("host").alias("_host"), smoothed(F.col("seen"), F.coalesce("above", overall)).alias("_prior")
    )
    stated_as, under = _shares(counts, "declared", languages), _shares(counts, "suffix", languages)

    extra = ["_text", "_address", "_host", "_prior", "_log", "_best"]
    joined = balanced_lookup(docs.withColumn("_address", address), WorkTable(hosts, "language-hosts").df, "_address", "_host")
    evidence = [
        _lookup(stated_as, language_code(stated)),
        _lookup(under, suffix),
        F.transform(F.coalesce("_prior", overall), lambda p: F.log(p)),
    ]
    total = F.col("_text").cast("array<double>")
    for kind in evidence:
        total = F.zip_with(total, F.coalesce(kind, F.array_repeat(F.lit(0.0), len(languages))), lambda a, b: a + b)
    best = F.array_max("_log")
    # An unknown language would explain all but the text as well as the best one does.
    unknown = F.exp(F.lit(float(np.log(UNKNOWN_SHARE))) - F.element_at("_text", F.col("_best")))
    readable = F.coalesce(body.rlike(r"\p{L}"), F.lit(False))
    return (
        joined.withColumn("_text", text_evidence(body, model))
        .withColumn("_log", total)
        .withColumn("_best", F.array_position("_log", best).cast("int"))
        .withColumn("language", F.when(readable, F.element_at(F.array(*map(F.lit, languages)), F.col("_best"))))
        .withColumn(
            "confidence",
            F.when(readable, 1 / F.aggregate("_log", unknown, lambda a, x: a + F.exp(x - best))).otherwise(0.0),
        )
        .withColumn("identified", F.col("confidence") >= least)
        .drop(*extra)
    )
