"""One clean, decoded row per cart, and what the shop learns from it and from the cart lines.

Carts repeat in the export (copies and later versions), and dimension ids may repeat too. The wide
table keeps such rows; here each cart counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeprep.functions.dates import epoch_seconds_to_date
from lakeprep.functions.numeric import SUM_TYPE
from lakeprep.functions.text import upper_trim
from lakeprep.operators.joins import balanced_lookup
from lakeprep.operators.rows import distinct_rows
from lakeprep.plans.latest import CART_VERSION_SPEC, VersionSpec, latest_per_key
from lakeprep.plans.shop import PAID_LABEL
from lakeprep.session import WorkTable

# The latest version wins; of versions that are equal in that, the one with the greatest values.
_TIES = (
    "id_cliente", "id_articulo_ppal", "id_campania", "id_fpago", "monto_DLS", "cantidad", "fecha_unix",
    "provincia", "courier",
)
CART_ROW = VersionSpec(("id",), CART_VERSION_SPEC.order + _TIES, ("id", *CART_VERSION_SPEC.order, *_TIES))

GUEST = 1
SCORES = 5


def _one_per_id(table: DataFrame, value: Column, name: str) -> DataFrame:
    return table.where("id is not null").groupBy(F.col("id").alias("_id")).agg(F.min(value).alias(name))


def cart_facts(
    carts: DataFrame,
    customers: DataFrame,
    campaigns: DataFrame,
    payment_methods: DataFrame,
    order_statuses: DataFrame,
    payment_statuses: DataFrame,
) -> DataFrame:
    """One row per cart id, from its latest version, with labels instead of lookup ids.

    A missing province is filled from the customer. ``pagado`` tells whether the cart is paid.
    """
    latest = WorkTable(latest_per_key(carts, CART_ROW), "carts-latest").df
    out = latest.select(
        "id", "id_cliente", "id_articulo_ppal", "id_campania", "id_fpago", "monto_DLS", "cantidad",
        F.col("estado").alias("_estado"),
        F.col("estado_pago").alias("_estado_pago"),
        epoch_seconds_to_date("fecha_unix").alias("fecha"),
        epoch_seconds_to_date("fecha_pago").alias("fecha_pago"),
        upper_trim("provincia").alias("provincia"),
        upper_trim("courier").alias("courier"),
    )
    lookups = (
        (_one_per_id(customers, upper_trim("localidad"), "_home"), "id_cliente"),
        (_one_per_id(campaigns, F.col("campania"), "campania"), "id_campania"),
        (_one_per_id(payment_methods, F.col("formapago"), "formapago"), "id_fpago"),
        (_one_per_id(order_statuses, F.col("estado"), "estado"), "_estado"),
        (_one_per_id(payment_statuses, F.col("estado"), "estado_pago"), "_estado_pago"),
    )
    for table, key in lookups:
        out = balanced_lookup(out, table, key, "_id").drop("_id")
    return out.withColumn("provincia", F.coalesce("provincia", "_home")).select(
        "id", "id_cliente", "id_articulo_ppal", "monto_DLS", "cantidad", "fecha", "fecha_pago", "provincia", "courier",
        "campania", "formapago", "estado", "estado_pago",
        F.coalesce(F.col("estado_pago") == PAID_LABEL, F.lit(False)).alias("pagado"),
    )


def _paid_lines(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Lines of paid carts, with the cart's creation date."""
    carts = facts.where("pagado").select(F.col("id").alias("id_carrito"), "fecha")
    return lines.where("id_articulo is not null").join(carts, "id_carrito")


def products_bought_together(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Ordered pairs of products that share a paid cart, with support, confidence and lift."""
    baskets = WorkTable(_paid_lines(lines, facts).select("id_carrito", "id_articulo").distinct(), "baskets").df
    total = F.lit(baskets.select("id_carrito").distinct().count()).cast("double")
    sold = WorkTable(baskets.groupBy("id_articulo").agg(F.count(F.lit(1)).cast("double").alias("n")), "sold").df
    # Each pair is counted in one direction and then stated in both.
    other = baskets.select("id_carrito", F.col("id_articulo").alias("b"))
    pairs = baskets.withColumnRenamed("id_articulo", "a").join(other, "id_carrito").where("a < b")
    pairs = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("carritos"))
    both = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    pairs = pairs.select("carritos", F.inline(both))
    joined = pairs.join(sold.select(F.col("id_articulo").alias("a"), F.col("n").alias("n_a")), "a").join(
        sold.select(F.col("id_articulo").alias("b"), F.col("n").alias("n_b")), "b"
    )
    return joined.select(
        F.col("a").alias("id_articulo"),
        F.col("b").alias("id_articulo_junto"),
        "carritos",
        (F.col("carritos") / total).alias("soporte"),
        (F.col("carritos") / F.col("n_a")).alias("confianza"),
        (F.col("carritos") * total / (F.col("n_a") * F.col("n_b"))).alias("lift"),
    )


def product_sales_and_stock(lines: DataFrame, facts: DataFrame, products: DataFrame, days: int = 90) -> DataFrame:
    """Paid carts, units and USD of every product, and for how many days its stock lasts.

    The pace of sales is that of the ``days`` days up to the latest paid cart.
    """
    latest = facts.where("pagado").agg(F.max("fecha")).first()[0]
    recent = F.col("fecha") > F.date_sub(F.lit(latest).cast("date"), days)
    # Lines are summed per product and cart first, so that a best-seller's carts are counted in parts.
    per_cart = _paid_lines(distinct_rows(lines), facts).groupBy("id_articulo", "id_carrito").agg(
        F.sum("cantidad").alias("units"),
        F.sum(F.col("importe_DLS").cast(SUM_TYPE)).alias("usd"),
        F.sum(F.when(recent, F.col("cantidad"))).alias("recent"),
    )
    sales = per_cart.groupBy("id_articulo").agg(
        F.count(F.lit(1)).alias("carritos"), F.sum("units").alias("unidades"), F.sum("usd").alias("usd"), F.sum("recent").alias("recent")
    )
    known = products.where("id is not null").groupBy(F.col("id").alias("id_articulo")).agg(
        F.min("articulo").alias("articulo"), F.min("stock").alias("stock")
    )
    pace = F.coalesce("recent", F.lit(0).cast("long"))
    return known.join(sales, "id_articulo", "full").select(
        "id_articulo",
        "articulo",
        *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("carritos", "unidades")),
        F.coalesce(F.round("usd", 3).cast("double"), F.lit(0.0)).alias("usd"),
        "stock",
        pace.alias(f"unidades_{days}d"),
        F.try_divide(F.col("stock") * F.lit(float(days)), pace.cast("double")).alias("dias_stock"),
    )


def cart_line_reconciliation(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Carts whose lines do not add up to the cart's own amount or units, and the first reason why."""
    amount = F.sum(F.col("importe_DLS").cast(SUM_TYPE))
    added = distinct_rows(lines).groupBy("id_carrito").agg(
        F.when(F.count_if(F.col("importe_DLS").isNull()) == 0, amount).alias("usd_lineas"),
        F.sum("cantidad").alias("unidades_lineas"),
        F.lit(True).alias("_lines"),
    )
    carts = facts.select(
        F.col("id").alias("id_carrito"), F.col("monto_DLS").alias("usd_carrito"), F.col("cantidad").alias("unidades_carrito"), F.lit(True).alias("_cart")
    )
    finding = (
        F.when(F.col("_cart").isNull(), "sin carrito")
        .when(F.col("_lines").isNull(), "sin lineas")
        .when(F.round(F.col("usd_carrito").cast(SUM_TYPE), 4) != F.round("usd_lineas", 4), "importe")
        .when(F.col("unidades_carrito") != F.col("unidades_lineas"), "unidades")
    )
    return carts.join(added, "id_carrito", "full").withColumn("hallazgo", finding).where("hallazgo is not null").select(
        "id_carrito", "hallazgo", "usd_carrito", F.col("usd_lineas").cast("double").alias("usd_lineas"), "unidades_carrito", "unidades_lineas"
    )


def score_bounds(df: DataFrame, column: str, scores: int = SCORES) -> list:
    """Values above which a row's score rises by one, so that equal shares of the rows get each score.

    Exact order statistics without a global window: counts per value are dealt into ranges, and
    each range starts counting where the ones before it end.
    """
    rows = df.count()
    marks = [-(-k * rows // scores) for k in range(1, scores)]
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    dealt = WorkTable(counts.repartitionByRange("value").withColumn("range", F.spark_partition_id()), "ranges").df
    sums = dealt.groupBy("range").agg(F.sum("n").alias("sum"))
    before = sums.select("range", (F.sum("sum").over(Window.orderBy("range")) - F.col("sum")).alias("before"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("range").orderBy("value"))
    held = F.filter(F.lit(marks).cast("array<bigint>"), lambda m: (m <= F.col("upto")) & (m > F.col("upto") - F.col("n")))
    found = dealt.join(F.broadcast(before), "range").withColumn("upto", upto).select("value", F.explode(held).alias("mark"))
    return [r["value"] for r in found.collect()]


def customer_segments(facts: DataFrame) -> DataFrame:
    """Recency, frequency and spending of every buyer but the guest account, each scored from 1 to 5."""
    bought = facts.where(F.col("pagado") & F.col("fecha").isNotNull() & (F.col("id_cliente") != GUEST))
    latest = F.lit(bought.agg(F.max("fecha")).first()[0]).cast("date")
    usd = F.sum(F.coalesce(F.col("monto_DLS"), F.lit(0.0)).cast(SUM_TYPE))
    buyers = bought.groupBy("id_cliente").agg(
        F.datediff(latest, F.max("fecha")).cast("long").alias("dias"),
        F.count(F.lit(1)).alias("compras"),
        F.round(usd, 3).cast("double").alias("usd"),
    )
    buyers = WorkTable(buyers.withColumn("_recency", -F.col("dias")), "buyers").df

    def score(column: str) -> Column:
        passed = [(F.col(column) > F.lit(b)).cast("long") for b in score_bounds(buyers, column)]
        return sum(passed, F.lit(1).cast("long"))

    return buyers.select(
        "id_cliente", "dias", "compras", "usd", score("_recency").alias("r"), score("compras").alias("f"), score("usd").alias("m")
    )
