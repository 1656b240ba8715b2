"""Paid carts per province for the coming weeks, by exponential smoothing.

A province's forecast is the average of its past weeks, where each week back weighs less by a constant
factor. The factor is the one that would have forecast the last weeks best from what was known before. A
factor of 0 repeats the last known week, so the forecast never does worse there than repeating it.
Everything is computed from one small table, the carts per province and week.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.session import WorkTable

# How much of its weight a week keeps for every week back.
FACTORS = (0.0, 0.2, 0.4, 0.6, 0.7, 0.8, 0.9, 0.95)


@dataclass(frozen=True)
class WeeklyForecast:
    carts: DataFrame
    factor: float
    error: float
    repeating_error: float


def _forecasts(weekly: DataFrame, weeks: int, origins: list[int]) -> DataFrame:
    """For every province, last known week ``origin`` and place of :data:`FACTORS`: what is expected after it.

    Weeks are numbered from 0. A week without a row had no carts.
    """
    known = weekly.withColumn("origin", F.explode(F.array(*map(F.lit, origins)))).where("week <= origin")
    age = F.col("origin") - F.col("week")
    sums = [F.sum(F.col("carts") * F.pow(F.lit(f), age)).alias(f"_{i}") for i, f in enumerate(FACTORS)]
    found = known.groupBy("provincia", "origin").agg(*sums)
    # The weights of all weeks up to the origin, with or without carts.
    whole = [F.lit(1.0) if f == 0 else (1 - F.pow(F.lit(f), F.col("origin") + 1)) / (1 - f) for f in FACTORS]
    return found.select("provincia", "origin", F.array(*[F.col(f"_{i}") / w for i, w in enumerate(whole)]).alias("expected"))


def weekly_cart_forecast(facts: DataFrame, ahead: int = 4, tested: int = 8) -> WeeklyForecast:
    """Expected paid carts of every province in each of the ``ahead`` weeks after the last full one.

    The errors are root mean squares over all provinces and the last ``tested`` full weeks, each forecast from
    one to ``ahead`` weeks before. Weeks begin on Monday. Without a full week there is no forecast.
    """
    spark = facts.sparkSession
    paid = facts.where("pagado and fecha is not null and provincia is not null")
    monday = F.date_trunc("week", "fecha").cast("date")
    counted = WorkTable(paid.groupBy("provincia", monday.alias("monday")).agg(F.count(F.lit(1)).alias("carts")), "weekly-carts").df
    first, latest = counted.agg(F.min("monday")).first()[0], paid.agg(F.max("fecha")).first()[0]
    schema = "provincia string, semana date, carritos_est double"
    weeks = 0 if latest is None else ((latest - first).days + 1) // 7  # full ones
    if not weeks:
        return WeeklyForecast(spark.createDataFrame([], schema), 0.0, 0.0, 0.0)
    week = (F.datediff("monday", F.lit(first)) / 7).cast("int")
    weekly = counted.select("provincia", week.alias("week"), "carts").where(F.col("week") < weeks)
    provinces = counted.select("provincia").distinct()

    targets = [(t, t - h) for t in range(max(1, weeks - tested), weeks) for h in range(1, ahead + 1) if t >= h]
    best, errors = 0, [0.0] * len(FACTORS)
    if targets:
        pairs = F.explode(F.array(*[F.struct(F.lit(t).alias("week"), F.lit(o).alias("origin")) for t, o in targets]))
        asked = provinces.select("provincia", pairs.alias("p")).select("provincia", "p.*")
        known = _forecasts(weekly, weeks, sorted({o for _, o in targets}))
        compared = asked.join(weekly, ["provincia", "week"], "left").join(known, ["provincia", "origin"], "left")
        happened = F.coalesce("carts", F.lit(0))
        squares = [F.avg(F.pow(F.coalesce(F.col("expected")[i], F.lit(0.0)) - happened, 2)) for i in range(len(FACTORS))]
        errors = [e**0.5 for e in compared.agg(*squares).first()]
        best = min(range(len(FACTORS)), key=errors.__getitem__)
    expected = _forecasts(weekly, weeks, [weeks - 1]).select("provincia", F.col("expected")[best].alias("carritos_est"))
    coming = F.explode(F.array(*[F.date_add(F.lit(first), 7 * (weeks + i)) for i in range(ahead)]))
    carts = provinces.join(expected, "provincia", "left").select(
        "provincia", coming.alias("semana"), F.coalesce("carritos_est", F.lit(0.0)).alias("carritos_est")
    )
    return WeeklyForecast(carts, FACTORS[best], errors[best], errors[0])
