"""Missing USD amounts, estimated from the local amount and the day's exchange rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeprep.functions.dates import epoch_seconds_to_date
from lakeprep.operators.joins import balanced_lookup
from lakeprep.plans.facts import CART_ROW
from lakeprep.plans.latest import latest_per_key
from lakeprep.session import WorkTable


def complete_usd_amounts(carts: DataFrame) -> DataFrame:
    """Every cart that has a local amount but no USD amount, with an estimate of it.

    A day's rate is the median of local by USD amount over its carts with both amounts. A day without such
    carts takes the rate of the latest day before that has one. Each cart counts once, by its latest version.
    """
    latest = latest_per_key(carts, CART_ROW).select("id", epoch_seconds_to_date("fecha_unix").alias("fecha"), "monto", "monto_DLS")
    latest = WorkTable(latest, "cart-amounts").df
    usable = [(F.col(c) > 0) & (F.col(c) < float("inf")) for c in ("monto", "monto_DLS")]
    rate = F.percentile(F.when(usable[0] & usable[1], F.col("monto") / F.col("monto_DLS")), 0.5)
    # One row per day, so a single task can carry rates forward.
    days = latest.where("fecha is not null").groupBy(F.col("fecha").alias("_day")).agg(rate.alias("rate"))
    days = days.select("_day", F.last("rate", ignorenulls=True).over(Window.orderBy("_day")).alias("cambio"))
    missing = latest.where("monto_DLS is null and monto is not null")
    return balanced_lookup(missing, WorkTable(days, "exchange-rates").df, "fecha", "_day").select(
        "id", "fecha", "monto", "cambio", (F.col("monto") / F.col("cambio")).alias("usd_est")
    )
