"""One function ``(spark, folder) -> DataFrame`` per operator, over ``<folder>/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.llm import alignment, bpe, embeddings, exact_duplicates, language, mixing, near_duplicates, quality, secrets, warc
from lakeprep.session import WorkTable, new_work_dir


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_json(path: str | None = None) -> str:
    """The byte-level BPE file at ``path``, or the one that the folder in ``TOKENIZER_DIR`` holds."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def piece_model(path: str | None = None) -> bytes:
    """The SentencePiece model at ``path``, or the one that the folder in ``TOKENIZER_DIR`` holds."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's token count, and digests of its ids and of the text decoded from them."""
    tokenizer = tokenizer_json()
    encoded = bpe.encode(_read(spark, folder, "documents").select("doc_id", "text"), tokenizer)
    return bpe.decode(encoded, tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets: counts by kind, and the spans as ``kind:start:end`` text."""
    found = secrets.find_secrets(_read(spark, folder, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == secrets.KINDS.index(kind))).cast("long")

    def listed(spans: Column) -> Column:
        names = F.array(*map(F.lit, secrets.KINDS))
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s.kind + 1), s.start, s.end)), ","
        )

    known = F.filter("secrets", lambda s: s.kind != secrets.KINDS.index("entropy"))
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in secrets.KINDS[:3]),
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that weighs its sources 5, 2, 1 in turn."""
    sizes = mixing.sized(_read(spark, folder, "documents"), "doc_id", "source")
    return mixing.mix(sizes).select("doc_id", "size", "source_size", "target", "taken", "source")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language from its text, its declared language and its source."""
    docs = _read(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    found = language.identify(docs, declared="lang", host=F.col("source"))
    return found.select("doc_id", "language", "confidence", "identified", "lang", "source")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages with repeated payloads stored once, and list what the archives hold."""
    records = warc.with_headers(_read(spark, folder, "pages"), "page_id", "url", "html")
    archives = new_work_dir(spark, "archives") + "/warc"
    warc.write(warc.deduplicate(records), archives)
    # Parsed once; headers and sizes are small next to the payloads.
    held = WorkTable(warc.read(spark, archives).drop("payload"), "records").df
    return warc.resolve(held).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "address"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality; rows whose crc32 leaves 1 after division by 3 are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = _read(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    # The sample is bounded, so it is broadcast and the texts stay where they are.
    sample = quality.fitting_sample(labels.where(~held_out & F.col("label").isNotNull()))
    model = quality.fit(docs.join(F.broadcast(sample), "doc_id"))
    return quality.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near-duplicates, of which the smallest id is kept."""
    return near_duplicates.near_duplicates(_read(spark, folder, "documents").select("doc_id", "text"))


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's links at a cosine of 0.9, and the group that links lead to."""
    return embeddings.near_embeddings(_read(spark, folder, "embeddings"))


def repeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's exact duplicates: which one stays, and how many there are."""
    return exact_duplicates.exact_duplicates(_read(spark, folder, "documents"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How each document's tokens by two tokenizers line up, with a digest of the groups."""
    aligned = alignment.align(_read(spark, folder, "documents"), tokenizer_json(), piece_model())
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256))
    return aligned.select("doc_id", *alignment.COUNTS, digest.alias("groups_sha256"))
