"""Web archives in which repeated payloads are stored once.

``deduplicate`` looks at records' headers alone: it groups them by payload digest, keeps one record
of each large payload as the response, and turns the others into revisits of it. ``write`` gives
every record fresh headers and writes archives; ``read`` parses them; ``resolve`` joins revisits to
their responses again, so that each record knows its whole payload's size.

Archives are plain WARC 1.1. A record is one row of Spark's text writer, whose line separator is the
two empty lines that end a record, so executors write and commit the files like any other table.

Defined results: a NULL payload is an empty one, and a NULL address is written as ``urn:unknown``.
White space and control characters in an address become ``%20``. Rows with equal ids are
separate records; of equal large payloads the largest id is the response, and of rows equal in that
too, each is.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.operators.joins import balanced_lookup

# Smaller payloads are stored again: a revisit record would hardly be shorter.
LEAST_REVISIT_BYTES = 1000

RECORD_END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Records per archive; keeps a file within the memory of the task that reads it.
ARCHIVE_RECORDS = 2_000


def with_headers(pages: DataFrame, key: str, address: str, payload: str) -> DataFrame:
    """Records (``record_id``, ``address``, ``payload``, ``payload_bytes``, ``payload_digest``) of ``pages``."""
    body = F.coalesce(F.col(f"`{payload}`").cast("string"), F.lit(""))
    return pages.select(
        F.col(f"`{key}`").cast("long").alias("record_id"),
        F.coalesce(F.col(f"`{address}`").cast("string"), F.lit("urn:unknown")).alias("address"),
        body.alias("payload"),
        F.octet_length(body).cast("long").alias("payload_bytes"),
        F.sha1(body.cast("binary")).alias("payload_digest"),
    )


def deduplicate(records: DataFrame) -> DataFrame:
    """``records`` with ``refers_to``: the id of the response that holds a repeated payload, else NULL.

    Only digests that occur on several records reach the join; a digest that many records share is
    counted before the shuffle, and salted in the join if the repeated digests are many.
    """
    large = records.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES)
    repeated = (
        large.groupBy(F.col("payload_digest").alias("_digest"))
        .agg(F.max("record_id").alias("_response"), F.count(F.lit(1)).alias("_records"))
        .where("_records > 1")
        .drop("_records")
    )
    joined = balanced_lookup(records, repeated, "payload_digest", "_digest")
    revisit = (F.col("payload_bytes") >= LEAST_REVISIT_BYTES) & (F.col("_response") != F.col("record_id"))
    return joined.withColumn("refers_to", F.when(revisit, F.col("_response"))).drop("_digest", "_response")


def _header(name: str, value: Column | str) -> Column:
    return F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit("\r\n"))


def _urn(record_id: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), F.coalesce(record_id.cast("string"), F.lit("none")), F.lit(">"))


def write(records: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``records`` (with ``refers_to``) as gzipped archives to the new folder ``path``.

    ``date`` is the capture time that all records state.
    """
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("payload_bytes").cast("string"),
        F.lit("\r\n\r\n"),
    )
    length = F.length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    address = F.regexp_replace("address", r"[\s\p{Cntrl}]", "%20")
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        F.when(revisit, _header("WARC-Type", "revisit")).otherwise(_header("WARC-Type", "response")),
        _header("WARC-Record-ID", _urn(F.col("record_id"))),
        _header("WARC-Date", date),
        _header("WARC-Target-URI", address),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.when(revisit, F.concat(_header("WARC-Refers-To", _urn(F.col("refers_to"))), _header("WARC-Profile", PROFILE)))
        .otherwise(F.lit("")),
        _header("Content-Type", "application/http; msgtype=response"),
        _header("Content-Length", length.cast("string")),
        F.lit("\r\n"),
        http,
        F.when(revisit, F.lit("")).otherwise(F.col("payload")),
    )
    records.select(record.alias("value")).write.option("lineSep", RECORD_END).option("compression", "gzip").option(
        "maxRecordsPerFile", ARCHIVE_RECORDS
    ).text(path)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in head.split(b"\r\n")[1:] if line)
    return {name.decode().lower(): value.strip().decode() for name, _, value in pairs}


def parse(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and payload of each record of a gzipped archive."""
    data = zlib.decompress(archive, wbits=47)
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at) + 4
        fields = _fields(data[at:end])
        stop = end + int(fields["content-length"])
        body = data.index(b"\r\n\r\n", end, stop) + 4
        yield fields, data[body:stop]
        at = stop + len(RECORD_END)


def read(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in ``path``: ``record_id``, ``record_type``, ``refers_to``,
    ``address``, ``payload_digest``, and ``payload`` with ``payload_bytes`` (NULL for revisits)."""
    schema = pa.schema(
        [("record_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("address", pa.string())]
        + [("payload_digest", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64())]
    )

    def number(urn: str | None) -> int | None:
        digits = (urn or "none").strip("<>").rpartition(":")[2]
        return None if digits == "none" else int(digits)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows = [
                    {
                        "record_id": number(f["warc-record-id"]),
                        "record_type": f["warc-type"],
                        "refers_to": number(f.get("warc-refers-to")),
                        "address": f["warc-target-uri"],
                        "payload_digest": f["warc-payload-digest"].removeprefix("sha1:"),
                        "payload": None if f["warc-type"] == "revisit" else payload,
                        "payload_bytes": None if f["warc-type"] == "revisit" else len(payload),
                    }
                    for f, payload in parse(archive.as_py())
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)

    types = "record_id long, record_type string, refers_to long, address string, payload_digest string"
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(records, f"{types}, payload binary, payload_bytes long")


def resolve(records: DataFrame) -> DataFrame:
    """``records`` as read, revisits with the ``payload_bytes`` of their response. Payloads are dropped."""
    sizes = records.drop("payload")
    revisits = sizes.where("record_type = 'revisit'").drop("payload_bytes")
    wanted = revisits.select(F.col("refers_to").alias("_id")).distinct()
    originals = (
        sizes.where("record_type = 'response'")
        .join(wanted, F.col("record_id") == F.col("_id"))
        .groupBy("_id")
        .agg(F.max("payload_bytes").alias("payload_bytes"))
    )
    found = balanced_lookup(revisits, originals, "refers_to", "_id").drop("_id")
    return sizes.where("record_type <> 'revisit'").unionByName(found)
