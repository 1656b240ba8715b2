"""Landing an export that has damaged records: sound ones reach the raw layer, the others a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeprep.operators.columns import qcol
from lakeprep.sources.csv import dealt_evenly, read_csv, write_csv
from lakeprep.sources.parquet import read_parquet, write_parquet
from lakeprep.streaming.land import string_schema

TOO_FEW, TOO_MANY, WRONG_TYPE = "faltan campos", "sobran campos", "tipo"

# A quoted field whose quotes are written twice.
QUOTED = '"[^"]*+"'


def checked_records(spark: SparkSession, export: str, schema: T.StructType, sep: str = ";") -> DataFrame:
    """The export's records as text columns, with ``_motivo``, ``_columna`` and ``_registro``.

    ``_motivo`` is NULL for a sound record: one with as many fields as ``schema``, each of them empty
    or of its column's type. ``_columna`` is the first column whose value doesn't fit. ``_registro`` is
    a damaged record's text; if only a value doesn't fit, it is written anew from its fields, so quotes
    that it doesn't need are gone.

    Quotes inside texts are doubled in the export. Quoted texts may hold line breaks, so each file is
    read in one task: deliver a large export as many files.
    """
    texts = string_schema(schema.names).add("_text", "string")
    options = {"multiLine": "true", "escape": '"', "columnNameOfCorruptRecord": "_text", "columnPruning": "false"}
    records = read_csv(spark, export, sep=sep, schema=texts, **options)
    bare = F.regexp_replace("_text", QUOTED, "")
    fields = F.length(bare) - F.length(F.replace(bare, F.lit(sep), F.lit(""))) + 1
    unfit = [
        F.when((qcol(f.name) != "") & qcol(f.name).try_cast(f.dataType).isNull(), F.lit(f.name))
        for f in schema
        if not isinstance(f.dataType, T.StringType)
    ]
    column = F.when(F.col("_text").isNull(), F.coalesce(*unfit, F.lit(None).cast("string")))
    anew = F.to_csv(F.struct(*[qcol(c) for c in schema.names]), {"sep": sep, "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
    return records.select(
        *[qcol(c) for c in schema.names],
        F.when(F.col("_text").isNotNull(), F.when(fields < len(schema), TOO_FEW).otherwise(TOO_MANY))
        .when(column.isNotNull(), WRONG_TYPE)
        .alias("_motivo"),
        column.alias("_columna"),
        F.coalesce("_text", F.when(column.isNotNull(), anew)).alias("_registro"),
    )


def land_with_quarantine(
    spark: SparkSession, export: str, raw: str, quarantine: str, schema: T.StructType, sep: str = ";", key: str = "id"
) -> DataFrame:
    """Replace ``raw`` with the sound records as headed, comma-separated CSV and ``quarantine`` with the
    damaged ones as Parquet; returns the quarantine.

    Its columns are ``key`` (NULL if it can't be read), ``motivo``, ``columna`` and ``registro``, the
    record's text. Running it again, after a stop too, leaves the same two tables.
    """
    records = checked_records(spark, export, schema, sep)
    spaces = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    write_csv(dealt_evenly(records.where("_motivo IS NULL").select([qcol(c) for c in schema.names])), raw, **spaces)
    damaged = records.where("_motivo IS NOT NULL").select(
        qcol(key).try_cast(schema[key].dataType).alias(key),
        F.col("_motivo").alias("motivo"),
        F.col("_columna").alias("columna"),
        F.col("_registro").alias("registro"),
    )
    write_parquet(damaged, quarantine)
    return read_parquet(spark, quarantine)
