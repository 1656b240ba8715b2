"""Column expressions on hand-made values, including the awkward ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakeprep.functions import (
    email_status,
    epoch_seconds_to_date,
    exact_sum,
    normalize_email,
    percent,
    round_half_up,
    title_case,
    upper_case,
    upper_trim,
)
from lakeprep.functions.numeric import plain_number_text


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_upper_trim_strips_spaces_only_and_keeps_accents(spark):
    df = one_column(spark, [" córdoba ", "\trío seco ", None, "OCA"])
    got = [r[0] for r in df.select(upper_trim("v")).collect()]
    assert got == ["CÓRDOBA", "\tRÍO SECO", None, "OCA"]
    again = [r[0] for r in df.select(upper_trim(upper_trim("v"))).collect()]
    assert again == got


def test_upper_case_keeps_padding(spark):
    got = [r[0] for r in one_column(spark, [" costa sur", "Río  ", None]).select(upper_case("v")).collect()]
    assert got == [" COSTA SUR", "RÍO  ", None]


def test_title_case_splits_on_spaces_only(spark):
    df = one_column(spark, ["mARÍA josé", "o'BRIEN ana-maría", " abril", None])
    got = [r[0] for r in df.select(title_case("v")).collect()]
    assert got == ["María José", "O'brien Ana-maría", " Abril", None]


def test_normalize_email_cases(spark):
    values = ["Ab@Ex.COM", "x", "A@B@C", "A@", "@B", None, "a at b.test", " Lead@Space.Org"]
    got = [r[0] for r in one_column(spark, values).select(normalize_email("v")).collect()]
    assert got == ["Ab@ex.com", None, "A@b", "A@", "@b", None, None, " Lead@space.org"]
    twice = [r[0] for r in one_column(spark, got).select(normalize_email("v")).collect()]
    assert twice == got


def test_email_status(spark):
    got = [r[0] for r in one_column(spark, [None, "x", "a@b@c", "a@b", " A@B "]).select(email_status("v")).collect()]
    assert got == ["null", "no_at", "multi_at", "ok", "ok"]


def test_epoch_to_date_is_utc_whatever_the_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        longs = one_column(spark, [0, -1, 86399, 86400, None], "long")
        got = [r[0] for r in longs.select(epoch_seconds_to_date(F.col("v"))).collect()]
        texts = one_column(spark, ["86400", "abc", None])
        got_text = [r[0] for r in texts.select(epoch_seconds_to_date(F.col("v"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    day = dt.date(1970, 1, 1)
    assert got == [day, dt.date(1969, 12, 31), day, dt.date(1970, 1, 2), None]
    assert got_text == [dt.date(1970, 1, 2), None, None]


def test_round_half_up_uses_the_decimal_text(spark):
    got = [r[0] for r in one_column(spark, [0.5005, -0.5005, 2.675, None], "double").select(round_half_up("v")).collect()]
    assert got == [0.501, -0.501, 2.675, None]


def test_exact_sum_rounds_and_keeps_all_null_groups_null(spark):
    df = spark.createDataFrame([("a", 0.5005), ("b", None), ("b", None), ("c", 0.1), ("c", 0.2)], "k string, v double")
    got = {r["k"]: r["s"] for r in df.groupBy("k").agg(exact_sum("v").alias("s")).collect()}
    assert got == {"a": 0.501, "b": None, "c": 0.3}


def test_percent_of_zero_is_null(spark):
    df = spark.createDataFrame([(1, 3), (1, 0)], "p long, w long")
    assert [r[0] for r in df.select(percent("p", "w")).collect()] == [33.333, None]


def test_plain_number_text_never_uses_an_exponent_for_large_values(spark):
    from lakeprep.functions.numeric import plain_number_text

    values = [12099853.33, 10000000.0, 9723.8, 100.0, 0.0, -25000000.5, 1.5e30, float("nan"), None]
    got = [r[0] for r in one_column(spark, values, "double").select(plain_number_text("v")).collect()]
    assert got == ["12099853.33", "10000000.0", "9723.8", "100.0", "0.0", "-25000000.5", "1.5E30", "NaN", None]


def test_small_amounts_are_written_without_an_exponent(spark):
    values = [0.0005, -0.00012, 0.001, 0.0, 1e-10, 12099853.33]
    got = spark.createDataFrame([(v,) for v in values], "v double").select(plain_number_text(F.col("v")).alias("t"))
    assert [r.t for r in got.collect()] == ["0.0005", "-0.00012", "0.001", "0.0", "0.0000000001", "12099853.33"]
