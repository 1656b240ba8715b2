"""Reports over the wide cart table.

Every function takes the wide table (normally the published trusted Parquet table, so filters on
the payment status are pushed into the scan) and returns a small DataFrame. "Paid" means the
decoded payment status ``estado_ShEstp`` equals ``'Pago'`` exactly. NULL is its own group
throughout. Amounts are summed as exact decimals and rounded half up to three places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeprep.functions.dates import epoch_seconds_to_date, month_start
from lakeprep.functions.numeric import SUM_TYPE, exact_avg, exact_sum, percent, round_half_up
from lakeprep.operators.aggregates import group_count, group_sum, rank_top_k, share_of_total, top_k
from lakeprep.functions.text import upper_trim
from lakeprep.operators.columns import filter_equals
from lakeprep.operators.joins import lookup_join
from lakeprep.plans.shop import PAID_LABEL, PAYMENT_STATUS_LABEL
from lakeprep.sources.sql import run_sql


def paid(wide: DataFrame) -> DataFrame:
    """Rows whose payment status label is exactly ``'Pago'``."""
    return filter_equals(wide, PAYMENT_STATUS_LABEL, PAID_LABEL)


def _is_paid() -> Column:
    return F.coalesce(F.col(PAYMENT_STATUS_LABEL) == F.lit(PAID_LABEL), F.lit(False))


def payment_status_share(wide: DataFrame) -> DataFrame:
    """Carts per payment status and their percentage of all carts."""
    return share_of_total(wide, PAYMENT_STATUS_LABEL, "count", "porcentaje").withColumnRenamed(
        PAYMENT_STATUS_LABEL, "estado_compras"
    )


def top_purchases(wide: DataFrame, measure: str, k: int = 10) -> DataFrame:
    """The k largest single paid purchases by ``measure`` (ties by cart id), with the buyer's name."""
    ranked = rank_top_k(paid(wide).select("id", "nombre", "apellido", measure), measure, k, tie_break=["id"])
    return ranked.select("rank", "nombre", "apellido", measure)


def top_purchases_by_amount(wide: DataFrame, k: int = 10) -> DataFrame:
    return top_purchases(wide, "monto", k)


def top_purchases_by_quantity(wide: DataFrame, k: int = 10) -> DataFrame:
    return top_purchases(wide, "cantidad", k)


def top_payment_methods(wide: DataFrame, k: int = 5) -> DataFrame:
    """The k payment methods on most cart rows (ties by name, NULL last)."""
    return top_k(group_count(wide, "formapago", "Usos"), "Usos", k, tie_break=["formapago"])


TOP_PAYMENT_METHODS_SQL = """
SELECT formapago, count(1) AS Usos
FROM shop_carrito
GROUP BY formapago
ORDER BY Usos DESC, formapago ASC NULLS LAST
LIMIT 5
"""


def top_payment_methods_sql(spark: SparkSession, wide: DataFrame) -> DataFrame:
    """The payment-method report written as SQL over the wide table registered as ``shop_carrito``."""
    return run_sql(spark, TOP_PAYMENT_METHODS_SQL, shop_carrito=wide)


def top_campaigns(wide: DataFrame, k: int = 10) -> DataFrame:
    """The k campaigns with the most paid USD."""
    sums = group_sum(paid(wide), "campania", "monto_DLS", "monto_por_campania")
    return top_k(sums, "monto_por_campania", k, tie_break=["campania"])


def top_provinces(wide: DataFrame, k: int = 10) -> DataFrame:
    """The k delivery provinces with the most USD over all carts, paid or not."""
    return top_k(group_sum(wide, "provincia", "monto_DLS", "USD"), "USD", k, tie_break=["provincia"])


def carts_by_gender(wide: DataFrame) -> DataFrame:
    """Cart rows per customer gender value as stored (unmatched carts fall in NULL)."""
    return group_count(wide, "sexo", "cant")


def top_customers(wide: DataFrame, measure: str, k: int = 10) -> DataFrame:
    """Matched customers ranked by their total paid ``measure`` (ties by customer id).

    The guest customer is one customer among others; its many carts are pre-aggregated on each
    executor before the shuffle, so it does not load one task.
    """
    buyers = paid(wide).where(F.col("id_ShCli").isNotNull())
    fractional = dict(wide.dtypes)[measure] in ("double", "float") or dict(wide.dtypes)[measure].startswith("decimal")
    total = exact_sum(measure) if fractional else F.sum(measure)
    per_customer = buyers.groupBy("id_cliente").agg(
        F.min("nombre").alias("nombre"), F.min("apellido").alias("apellido"), total.alias("total")
    )
    ranked = rank_top_k(per_customer, "total", k, tie_break=["id_cliente"])
    return ranked.select("rank", "id_cliente", "nombre", "apellido", "total")


def top_customers_by_amount(wide: DataFrame, k: int = 10) -> DataFrame:
    return top_customers(wide, "monto", k)


def top_customers_by_quantity(wide: DataFrame, k: int = 10) -> DataFrame:
    return top_customers(wide, "cantidad", k)


# ---------------------------------------------------------------------------------------------
# Further analyses of revenue, campaigns, payment methods, provinces and customers.
# ---------------------------------------------------------------------------------------------


def daily_paid_revenue(wide: DataFrame) -> DataFrame:
    """Paid carts and paid USD per creation date."""
    return paid(wide).groupBy("fecha").agg(F.count(F.lit(1)).alias("carts"), exact_sum("monto_DLS").alias("usd"))


def monthly_revenue_by_campaign(wide: DataFrame) -> DataFrame:
    """Paid carts and paid USD per calendar month and campaign."""
    return (
        paid(wide)
        .groupBy(month_start("fecha").alias("month"), "campania")
        .agg(F.count(F.lit(1)).alias("carts"), exact_sum("monto_DLS").alias("usd"))
    )


def campaign_conversion(wide: DataFrame) -> DataFrame:
    """Per campaign: carts, paid carts, the paid share and the paid USD."""
    is_paid = _is_paid()
    return (
        wide.groupBy("campania")
        .agg(
            F.count(F.lit(1)).alias("carts"),
            F.count_if(is_paid).alias("paid"),
            exact_sum(F.when(is_paid, F.col("monto_DLS"))).alias("paid_usd"),
        )
        .select("campania", "carts", "paid", percent("paid", "carts").alias("paid_pct"), "paid_usd")
    )


def payment_method_by_province(wide: DataFrame) -> DataFrame:
    """Cart rows and paid cart rows per province and payment method."""
    return wide.groupBy("provincia", "formapago").agg(
        F.count(F.lit(1)).alias("carts"), F.count_if(_is_paid()).alias("paid")
    )


def courier_share_by_province(wide: DataFrame) -> DataFrame:
    """Each courier's share of the cart rows of its province."""
    return share_of_total(wide, ["provincia", "courier"], "carts", "pct", within=["provincia"])


def average_ticket_by_payment_method(wide: DataFrame) -> DataFrame:
    """Paid carts, mean paid USD and mean units per payment method."""
    return paid(wide).groupBy("formapago").agg(
        F.count(F.lit(1)).alias("carts"),
        exact_avg("monto_DLS").alias("avg_usd"),
        round_half_up(F.avg("cantidad")).alias("avg_units"),
    )


def repeat_customer_rate(wide: DataFrame) -> DataFrame:
    """Matched customers bucketed by their number of distinct paid carts, with their paid USD."""
    per_customer = (
        paid(wide)
        .where(F.col("id_ShCli").isNotNull())
        .groupBy("id_cliente")
        .agg(F.count_distinct("id").alias("n"), F.sum(F.col("monto_DLS").cast(SUM_TYPE)).alias("usd"))
    )
    bucket = (
        F.when(F.col("n") == 1, F.lit("1"))
        .when(F.col("n") == 2, F.lit("2"))
        .when(F.col("n") <= 5, F.lit("3-5"))
        .otherwise(F.lit("6+"))
    )
    return per_customer.groupBy(bucket.alias("paid_carts")).agg(
        F.count(F.lit(1)).alias("customers"), F.round(F.sum("usd"), 3).cast("double").alias("usd")
    )


def status_funnel(wide: DataFrame) -> DataFrame:
    """Cart rows per order status and payment status pair, with their share of all rows."""
    return share_of_total(wide, ["estado_ShEst", PAYMENT_STATUS_LABEL], "carts", "pct")


def top_products_by_revenue(wide: DataFrame, k: int = 20) -> DataFrame:
    """The k matched main products with the most paid USD."""
    per_product = (
        paid(wide)
        .where(F.col("id_ShArt").isNotNull())
        .groupBy("id_articulo_ppal")
        .agg(F.min("articulo").alias("articulo"), F.count(F.lit(1)).alias("carts"), exact_sum("monto_DLS").alias("usd"))
    )
    ranked = rank_top_k(per_product, "usd", k, tie_break=["id_articulo_ppal"])
    return ranked.select("rank", "id_articulo_ppal", "articulo", "carts", "usd")


def monthly_customer_cohorts(wide: DataFrame) -> DataFrame:
    """Customers by month of first paid cart, and how many buy in each later month.

    Paid rows are first reduced to distinct (customer, month) pairs, at most one per month per
    customer, so the per-customer window that finds the first month never holds a hot group.
    """
    months = (
        paid(wide)
        .where(F.col("id_ShCli").isNotNull() & F.col("fecha").isNotNull())
        .select("id_cliente", month_start("fecha").alias("month"))
        .distinct()
    )
    first = F.min("month").over(Window.partitionBy("id_cliente"))
    with_cohort = months.withColumn("cohort", first)
    offset = F.months_between("month", "cohort").cast("long")
    return with_cohort.groupBy("cohort", offset.alias("months_after")).agg(F.count(F.lit(1)).alias("customers"))


def paid_amount_by_gender(wide: DataFrame) -> DataFrame:
    """Paid carts, distinct matched customers and paid USD per gender value."""
    return paid(wide).groupBy("sexo").agg(
        F.count(F.lit(1)).alias("carts"),
        F.count_distinct("id_ShCli").alias("customers"),
        exact_sum("monto_DLS").alias("usd"),
    )


def customers_by_province(customers: DataFrame) -> DataFrame:
    """Cleaned customers per province: distinct ids and rows."""
    return customers.groupBy("provincia").agg(
        F.count_distinct("id").alias("customers"), F.count(F.lit(1)).alias("rows")
    )


# ---------------------------------------------------------------------------------------------
# Approximate aggregates: bounded-memory sketches that merge across partitions.
# ---------------------------------------------------------------------------------------------


def approx_distinct_customers_by_campaign(wide: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buying customers per campaign, with exact cart counts."""
    return paid(wide).groupBy("campania").agg(
        F.approx_count_distinct("id_cliente", relative_sd).alias("customers_est"),
        F.count(F.lit(1)).alias("carts"),
    )


def approx_amount_quantiles_by_province(wide: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of USD amounts per province.

    ``percentile_approx`` keeps a mergeable summary per group whose rank error is at most
    ``n / accuracy``, well inside one percent of the group size.
    """
    q = F.percentile_approx("monto_DLS", [0.5, 0.9, 0.99], accuracy)
    return (
        wide.where(F.col("monto_DLS").isNotNull())
        .groupBy("provincia")
        .agg(F.count(F.lit(1)).alias("carts"), q.alias("q"))
        .select("provincia", "carts", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def _one_per_cart(carts: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of one row per cart id: the largest, compared column by column, NULL lowest."""
    return carts.groupBy("id").agg(F.max(F.struct(*columns)).alias("_row")).select("id", "_row.*")


def payment_delay_by_method(wide: DataFrame) -> DataFrame:
    """Days from a paid cart's creation to its payment, per payment method.

    Shows which payment methods settle slowly; only paid carts with both dates count. A cart on
    several rows (versions, repeated dimension keys) counts once, by its latest payment.
    """
    days = F.datediff("fecha_pago", "fecha")
    dated = paid(wide).where(F.col("fecha").isNotNull() & F.col("fecha_pago").isNotNull())
    return (
        _one_per_cart(dated, "fecha_pago", "fecha", "formapago")
        .groupBy("formapago")
        .agg(
            F.count(F.lit(1)).alias("carts"),
            round_half_up(F.avg(days)).alias("avg_days"),
            F.min(days).cast("bigint").alias("min_days"),
            F.max(days).cast("bigint").alias("max_days"),
        )
    )


def delivery_lead_time(carts: DataFrame) -> DataFrame:
    """Days from payment to delivery of delivered carts, per cleaned courier and province.

    Works on the distinct rows of the stored cart export, because the delivery time is not kept
    in the wide table. Dates are UTC calendar dates of the epoch columns.
    """
    paid_on = epoch_seconds_to_date("fecha_pago")
    delivered_on = epoch_seconds_to_date("fecha_entrega")
    days = F.datediff(delivered_on, paid_on)
    return (
        carts.select("courier", "provincia", "fecha_pago", "fecha_entrega")
        .where(F.col("fecha_pago").isNotNull() & F.col("fecha_entrega").isNotNull())
        .groupBy(upper_trim("courier").alias("courier"), upper_trim("provincia").alias("provincia"))
        .agg(
            F.count(F.lit(1)).alias("carts"),
            round_half_up(F.avg(days)).alias("avg_days"),
            F.max(days).cast("bigint").alias("max_days"),
        )
    )


def coupon_effect(carts: DataFrame, statuses: DataFrame) -> DataFrame:
    """Paid share and mean paid USD ticket of carts with and without a coupon code.

    Each cart counts once, as its latest version has it.

    The coupon column is mostly empty, so cleaning drops it from the wide table; this report reads
    the stored export, decodes the payment status through a broadcast of the (size-checked)
    status table and compares the two groups.
    """
    labels = statuses.select(F.col("id").alias("_status"), F.col("estado").alias("_label"))
    decoded = lookup_join(
        _one_per_cart(carts, "estado_fecha", "estado_pago", "estado", "fecha_pago", "codigo_cupon", "monto_DLS"),
        labels,
        "estado_pago",
        "",
        key="_status",
    )
    is_paid = F.coalesce(F.col("_label") == F.lit(PAID_LABEL), F.lit(False))
    return decoded.groupBy(F.col("codigo_cupon").isNotNull().alias("with_coupon")).agg(
        F.count(F.lit(1)).alias("carts"),
        F.count_if(is_paid).alias("paid"),
        exact_avg(F.when(is_paid, F.col("monto_DLS"))).alias("avg_paid_usd"),
    ).select("with_coupon", "carts", "paid", percent("paid", "carts").alias("paid_pct"), "avg_paid_usd")


def payment_status_transitions(carts: DataFrame, statuses: DataFrame) -> DataFrame:
    """Carts whose payment status changed between their first and their latest version.

    Versions of a cart share its id; they are ordered like the latest-version table orders them
    (status-change time, then payment status, order status, payment time and amount, NULL lowest).
    Per (first status, latest status) pair: the number of carts and the mean and longest hours
    between the two versions. One grouped aggregate per cart id (a hot id is pre-aggregated before
    the shuffle), then a small grouping of the changed carts.
    """
    labels = statuses.select(F.col("id").alias("_status"), F.col("estado").alias("_label"))
    decoded = lookup_join(
        carts.select("id", "estado_fecha", "estado_pago", "estado", "fecha_pago", "monto"),
        labels,
        "estado_pago",
        "",
        key="_status",
    )
    version = F.struct("estado_fecha", "estado_pago", "estado", "fecha_pago", "monto", "_label")
    per_cart = decoded.groupBy("id").agg(F.min(version).alias("first"), F.max(version).alias("last"))
    changed = per_cart.where(~F.col("first._label").eqNullSafe(F.col("last._label")))
    hours = (F.col("last.estado_fecha") - F.col("first.estado_fecha")) / F.lit(3600.0)
    return changed.groupBy(F.col("first._label").alias("from_status"), F.col("last._label").alias("to_status")).agg(
        F.count(F.lit(1)).alias("carts"),
        round_half_up(F.avg(hours)).alias("avg_hours"),
        round_half_up(F.max(hours)).alias("max_hours"),
    )


def customer_lifetime_value(wide: DataFrame, customers: DataFrame, months: int = 12) -> DataFrame:
    """Paid USD of matched customers in their first ``months`` months, by sign-up month.

    Sign-up is each customer id's earliest ``created`` time (UTC). Paid carts count when their
    creation date falls in ``[sign-up date, sign-up date + months)``. Per sign-up month: customers
    (ids signed up), buyers (ids with such a paid cart), usd (their paid USD, exact decimals
    rounded half up) and usd_per_customer. Paid rows are first summed per customer and month of
    purchase (partial aggregation absorbs the guest account), then joined to one sign-up row per
    customer. A cart on several rows counts once.
    """
    first_seen = F.min(F.unix_seconds(F.col("created").cast("timestamp")))
    signup = customers.where(F.col("created").isNotNull()).groupBy("id").agg(
        epoch_seconds_to_date(first_seen).alias("signup")
    )
    bought = paid(wide).where(F.col("id_ShCli").isNotNull() & F.col("fecha").isNotNull())
    spend = (
        _one_per_cart(bought, "fecha", "id_cliente", "monto_DLS")
        .groupBy("id_cliente", "fecha")
        .agg(F.sum(F.col("monto_DLS").cast(SUM_TYPE)).alias("usd"))
    )
    joined = spend.join(signup, spend["id_cliente"] == signup["id"])
    window = (F.col("fecha") >= F.col("signup")) & (F.col("fecha") < F.add_months("signup", months))
    per_customer = joined.where(window).groupBy("id").agg(F.sum("usd").alias("usd"))
    cohorts = signup.join(per_customer, "id", "left").groupBy(month_start("signup").alias("signup_month"))
    return cohorts.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("usd").alias("buyers"),
        F.round(F.sum("usd"), 3).cast("double").alias("usd"),
        F.round(F.coalesce(F.sum("usd"), F.lit(0)) / F.count(F.lit(1)), 3).cast("double").alias("usd_per_customer"),
    )
