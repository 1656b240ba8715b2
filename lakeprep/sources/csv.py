"""Headed CSV in and out.

Spark's CSV defaults shape the data and are kept on purpose: the writer strips leading and
trailing white space from every value, an empty field reads back as NULL, and the text ``NULL``
stays text. Floating-point columns are written as plain decimal text (no exponent). Extra reader
and writer options pass straight through (for example ``multiLine="true"`` to read quoted
values that span lines, at the cost of reading each file in one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeprep.functions.numeric import plain_number_text


def read_csv(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    infer: bool = False,
    schema: T.StructType | str | None = None,
    widen: bool = True,
    **options: str,
) -> DataFrame:
    """Read a headed CSV file or directory.

    Without ``infer`` or ``schema`` every column is a string. With ``infer`` Spark samples the
    text to choose types (an extra pass over the data; give a ``schema`` to skip it), and
    ``widen`` turns the inferred 32-bit and smaller integers into ``bigint`` so a column's type
    does not depend on the size of the values that happened to be in the file.
    """
    reader = spark.read.option("header", "true").option("sep", sep)
    for key, value in options.items():
        reader = reader.option(key, value)
    if schema is not None:
        return reader.schema(schema).csv(path)
    if infer:
        df = reader.option("inferSchema", "true").csv(path)
        return widen_integers(df) if widen else df
    return reader.csv(path)


def dealt_evenly(df: DataFrame) -> DataFrame:
    """Rows of files that are each read in one task, dealt over even parts if the files are too few to keep every core busy."""
    few = len(df.inputFiles()) < df.sparkSession.sparkContext.defaultParallelism
    return df.hint("rebalance") if few else df


def widen_integers(df: DataFrame) -> DataFrame:
    """Cast byte, short and int columns to bigint, leaving every other column untouched."""
    narrow = (T.ByteType, T.ShortType, T.IntegerType)
    changes = {
        f.name: F.col(f"`{f.name}`").cast("bigint") for f in df.schema.fields if isinstance(f.dataType, narrow)
    }
    return df.withColumns(changes) if changes else df


def write_csv(df: DataFrame, path: str, sep: str = ",", plain_numbers: bool = True, **options: str) -> None:
    """Replace ``path`` with a headed CSV directory of ``df`` (one file per partition)."""
    if plain_numbers:
        floats = {
            f.name: plain_number_text(F.col(f"`{f.name}`"))
            for f in df.schema.fields
            if isinstance(f.dataType, (T.DoubleType, T.FloatType))
        }
        df = df.withColumns(floats) if floats else df
    writer = df.write.mode("overwrite").option("header", "true").option("sep", sep)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.csv(path)
