"""From raw documents to a tokenized training corpus, in five stages.

Each stage takes the documents that the one before it kept, and is written as Parquet before the next
one reads it, so a lost executor or a stopped run costs one stage at most:

1. ``language``: documents whose language cannot be told go.
2. ``near_duplicates``: of each group of near-duplicate documents, one stays.
3. ``secrets``: passwords, keys and random-looking strings are replaced by ``[secret]``.
4. ``mixing``: documents are repeated or left out until their sources have their target weights.
5. ``tokens``: every document as token ids, checked by decoding them.

Run it with ``run(spark, folder)``, where ``folder`` holds ``documents.parquet`` (doc_id, text, lang,
source, n_chars).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.llm import bpe, language, mixing, near_duplicates, secrets
from lakeprep.llm.jobs import tokenizer_json
from lakeprep.session import WorkTable


COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def own_columns(stage: Callable) -> Callable:
    """``stage``, but whatever other columns ``docs`` has pass through it under names that clash with nothing."""

    @wraps(stage)
    def apart(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        aside = {c: c if c in COLUMNS else f"_other{i}" for i, c in enumerate(docs.columns)}
        return stage(spark, docs.toDF(*aside.values()), folder).toDF(*aside)

    return apart


@own_columns
def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a language; ``lang`` is filled with it where it was NULL."""
    found = language.identify(docs, declared="lang", host=F.col("source")).where("identified")
    return found.withColumn("lang", F.coalesce("lang", "language")).select(docs.columns)


@own_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates; rows without an id stay."""
    repeated = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(WorkTable(repeated, "pipeline-repeated").df, "doc_id", "left_anti").select(docs.columns)


@own_columns
def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets replaced; ``n_chars`` follows the text."""
    clean = secrets.redact(secrets.find_secrets(docs))
    n_chars = F.when(F.size("secrets") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", n_chars).select(docs.columns)


@own_columns
def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix takes it; a repeated document is a repeated row."""
    return mixing.repeat(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with ``token_ids``, and whether decoding them gives the text back."""
    tokenizer = tokenizer_json()
    decoded = bpe.decode(bpe.encode(docs, tokenizer), tokenizer)
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded.withColumn("round_trip", same).select("doc_id", "lang", "source", "token_ids", "round_trip")


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``<sf_dir>/documents.parquet``; returns the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    before = None
    for name, stage in STAGES:
        table = WorkTable(stage(spark, docs, sf_dir), f"pipeline-{name}")
        if before:
            before.drop()
        docs, before = table.df, table
    return docs
