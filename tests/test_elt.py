"""The three stages through real files: origin CSV -> raw CSV -> trusted Parquet -> reports."""

from __future__ import annotations

import os
from lakeprep.plans.shop import CARTS, ORIGIN_DELIMITERS, TABLES
from lakeprep.session import new_work_dir
from lakeprep.sources.csv import read_csv, write_csv


def _export_origin(spark, folder, layout):
    for t in TABLES:
        df = spark.read.parquet(os.path.join(folder, f"{t}.parquet")).coalesce(1)
        write_csv(df, layout.origin(t), sep=ORIGIN_DELIMITERS[t], ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")


def test_inferred_raw_types_are_widened(spark, small_folder):
    path = new_work_dir(spark, "test-infer")
    carts = spark.read.parquet(os.path.join(small_folder, f"{CARTS}.parquet"))
    write_csv(carts, path)
    inferred = dict(read_csv(spark, path, infer=True).dtypes)
    assert inferred["id"] == "bigint" and inferred["monto"] == "double"
    assert inferred["fecha"] == "string" and inferred["telefono"] == "string"


def test_inference_reads_leading_zeros_as_numbers_and_keeps_commas_as_text(spark):
    path = f"{new_work_dir(spark, 'test-infer-edges')}/codes"
    lines = ["code,amount,day", '007,"1,5",2020-01-02', "010,2,2020-01-03"]
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(path)
    df = read_csv(spark, path, infer=True)
    types = dict(df.dtypes)
    assert types["code"] == "bigint" and types["amount"] == "string" and types["day"] == "date"
    assert sorted(r["code"] for r in df.collect()) == [7, 10]
