"""One function per published result, each taking a session and the folder of stored tables.

The folder holds the shop's seven tables as ``<table>.parquet``. Jobs that need the wide table
share one published copy while the stored files stay the same (see ``published_wide_table``); jobs that write
files write them under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.functions.numeric import round_half_up
from lakeprep.functions import text
from lakeprep.operators import aggregates, columns, joins, profile, rows
from lakeprep.plans import audits, exchange, facts, forecast, history, identity, latest, model, recommend, reports
from lakeprep.plans.shop import (
    ARTICLES,
    CAMPAIGNS,
    CART_DROP,
    CART_EVENTS,
    CART_LINES,
    CARTS,
    CUSTOMER_DROP,
    CUSTOMERS,
    LOOKUP_LABELS,
    LOOKUPS,
    ORDER_STATUSES,
    PAYMENT_METHODS,
    PAYMENT_STATUSES,
    WIDE_JOINS,
)
from lakeprep.plans.wide import ShopLake, published_wide_table, remember_published
from lakeprep.session import WorkTable, files_state, new_work_dir
from lakeprep.sources.csv import read_csv, write_csv
from lakeprep.sources.layout import Layout
from lakeprep.sources.parquet import read_parquet, write_parquet
from lakeprep.sources.sql import run_sql

_LAKES: dict[tuple[str, str, int], ShopLake] = {}
_FACTS: dict[tuple[str, str, int], str] = {}


def shop_lake(spark: SparkSession, folder: str) -> ShopLake:
    """The lake over ``folder``, kept while its files stay the same, so each table is cleaned once."""
    key = (spark.sparkContext.applicationId, folder.rstrip("/"), files_state(spark, folder))
    if key not in _LAKES:
        _LAKES[key] = ShopLake.from_folder(spark, folder)
    return _LAKES[key]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_parquet(spark, f"{folder.rstrip('/')}/{name}.parquet")


def _wide(spark: SparkSession, folder: str) -> DataFrame:
    return published_wide_table(spark, folder, shop_lake(spark, folder))


# --- sources and sinks -----------------------------------------------------------------------


def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the carts as a headed CSV directory (twice: the second write replaces the first)
    and read it back with every column as a string."""
    path = new_work_dir(spark, "csv-sink")
    carts = _table(spark, folder, CARTS)
    write_csv(carts, path)
    write_csv(carts, path)
    return read_csv(spark, path)


def parquet_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the cleaned carts as one Parquet directory (replacing it) and read it back."""
    path = new_work_dir(spark, "parquet-sink")
    cleaned = shop_lake(spark, folder).cleaned(CARTS).df
    write_parquet(cleaned, path)
    write_parquet(cleaned, path)
    return read_parquet(spark, path)


def build_wide_table(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the seven tables, join carts to their six dimensions and publish the wide table."""
    layout = Layout(new_work_dir(spark, "lake"))
    published = shop_lake(spark, folder).publish(layout)
    remember_published(spark, folder, layout.trusted())
    return published


def parquet_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the published wide table and name it ``shop_carrito`` for SQL in this session."""
    _wide(spark, folder).createOrReplaceTempView("shop_carrito")
    return spark.table("shop_carrito")


def sql_view(spark: SparkSession, folder: str) -> DataFrame:
    """The payment-method report as SQL over the wide table named ``shop_carrito``."""
    return reports.top_payment_methods_sql(spark, _wide(spark, folder))


# --- projections, filters and scalar functions -----------------------------------------------


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    return columns.drop_columns(_table(spark, folder, CARTS), CART_DROP)


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    customers = columns.drop_columns(_table(spark, folder, CUSTOMERS), CUSTOMER_DROP)
    return columns.rename_columns(customers, {"localidad": "provincia"})


def select_columns(spark: SparkSession, folder: str) -> DataFrame:
    return columns.select_columns(_table(spark, folder, CARTS), containing="fecha")


def drop_sparse_columns(spark: SparkSession, folder: str) -> DataFrame:
    return profile.drop_sparse_columns(_table(spark, folder, CUSTOMERS), 70.0)


def suffix_collisions(spark: SparkSession, folder: str) -> DataFrame:
    carts = _table(spark, folder, CARTS)
    return columns.suffix_collisions(_table(spark, folder, CUSTOMERS), carts.columns, "_ShCli", always=["id"])


def filter_equals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.paid(_wide(spark, folder))


def epoch_to_date(spark: SparkSession, folder: str) -> DataFrame:
    dates = ["fecha_unix", "fecha_pago", "estado_fecha", "fecha_entrega"]
    return rows.epoch_to_date(_table(spark, folder, CARTS).select("id", *dates), dates)


def upper_trim(spark: SparkSession, folder: str) -> DataFrame:
    carts = _table(spark, folder, CARTS)
    return carts.select("id", text.upper_trim("provincia").alias("provincia"), text.upper_trim("courier").alias("courier"))


def upper_case(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, CUSTOMERS).select("id", text.upper_case("localidad").alias("localidad"))


def title_case(spark: SparkSession, folder: str) -> DataFrame:
    customers = _table(spark, folder, CUSTOMERS)
    return customers.select("id", text.title_case("nombre").alias("nombre"), text.title_case("apellido").alias("apellido"))


def normalize_email(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, CUSTOMERS).select("id", text.normalize_email("email").alias("email"))


def fill_from_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Cart e-mail and province, with the matched customer's values filling the cart's NULLs."""
    lake = shop_lake(spark, folder)
    merged = lake.join_dimension(lake.cleaned(CARTS).df, WIDE_JOINS[0])
    return merged.select("id", "email", "provincia")


def round_measure(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, CARTS).select("id", round_half_up("monto_DLS").alias("monto_DLS"))


# --- joins -----------------------------------------------------------------------------------


def lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    """Raw carts left-joined to raw order statuses, clashing status columns suffixed."""
    return joins.lookup_join(_table(spark, folder, CARTS), _table(spark, folder, ORDER_STATUSES), "estado", "_ShEst")


def _join_one(spark: SparkSession, folder: str, dimension: str) -> DataFrame:
    lake = shop_lake(spark, folder)
    spec = next(s for s in WIDE_JOINS if s.dimension == dimension)
    return lake.join_dimension(lake.cleaned(CARTS).df, spec)


def join_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _join_one(spark, folder, CUSTOMERS)


def join_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    return _join_one(spark, folder, CAMPAIGNS)


def join_articles(spark: SparkSession, folder: str) -> DataFrame:
    return _join_one(spark, folder, ARTICLES)


def join_payment_methods(spark: SparkSession, folder: str) -> DataFrame:
    return _join_one(spark, folder, PAYMENT_METHODS)


def join_order_status(spark: SparkSession, folder: str) -> DataFrame:
    return _join_one(spark, folder, ORDER_STATUSES)


def join_payment_status(spark: SparkSession, folder: str) -> DataFrame:
    return _join_one(spark, folder, PAYMENT_STATUSES)


# --- aggregates, ranking ---------------------------------------------------------------------


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    return rows.distinct_rows(_table(spark, folder, CUSTOMERS))


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    return profile.row_count(_table(spark, folder, CARTS))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.null_counts(_table(spark, folder, CARTS))


def group_count(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.group_count(_table(spark, folder, CARTS), "estado_pago", "count")


def group_sum(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.group_sum(_table(spark, folder, CARTS), "id_fpago", "monto_DLS")


def share_of_total(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.share_of_total(_table(spark, folder, CARTS), "courier", "count", "porcentaje")


def top_k(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.top_k(_table(spark, folder, CARTS).select("id", "monto"), "monto", 10, tie_break=["id"])


def rank_top_k(spark: SparkSession, folder: str) -> DataFrame:
    carts = _table(spark, folder, CARTS).select("id", "cantidad")
    return aggregates.rank_top_k(carts, "cantidad", 10, tie_break=["id"])


# --- cleaning recipes ------------------------------------------------------------------------


def clean_carts(spark: SparkSession, folder: str) -> DataFrame:
    return shop_lake(spark, folder).cleaned(CARTS).df


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    return shop_lake(spark, folder).cleaned(CUSTOMERS).df


def clean_articles(spark: SparkSession, folder: str) -> DataFrame:
    return shop_lake(spark, folder).cleaned(ARTICLES).df


def clean_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """The four cleaned lookup tables as (lookup, id, label) rows."""
    lake = shop_lake(spark, folder)
    parts = [
        lake.cleaned(t).df.select(
            F.lit(t).alias("lookup"), F.col("id").cast("bigint").alias("id"), F.col(LOOKUP_LABELS[t]).cast("string").alias("label")
        )
        for t in LOOKUPS
    ]
    return reduce(DataFrame.unionAll, parts)


# --- reports over the wide table -------------------------------------------------------------


def payment_status_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.payment_status_share(_wide(spark, folder))


def top_purchases_by_amount(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_purchases_by_amount(_wide(spark, folder))


def top_purchases_by_quantity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_purchases_by_quantity(_wide(spark, folder))


def top_payment_methods(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_payment_methods(_wide(spark, folder))


def top_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_campaigns(_wide(spark, folder))


def top_provinces(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_provinces(_wide(spark, folder))


def carts_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    return reports.carts_by_gender(_wide(spark, folder))


def top_customers_by_amount(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_customers_by_amount(_wide(spark, folder))


def top_customers_by_quantity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_customers_by_quantity(_wide(spark, folder))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Matched customers ranked by their total paid amount."""
    return reports.top_customers(_wide(spark, folder), "monto")


def daily_paid_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_paid_revenue(_wide(spark, folder))


def monthly_revenue_by_campaign(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_revenue_by_campaign(_wide(spark, folder))


def campaign_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return reports.campaign_conversion(_wide(spark, folder))


def payment_method_by_province(spark: SparkSession, folder: str) -> DataFrame:
    return reports.payment_method_by_province(_wide(spark, folder))


def courier_share_by_province(spark: SparkSession, folder: str) -> DataFrame:
    return reports.courier_share_by_province(_wide(spark, folder))


def average_ticket_by_payment_method(spark: SparkSession, folder: str) -> DataFrame:
    return reports.average_ticket_by_payment_method(_wide(spark, folder))


def repeat_customer_rate(spark: SparkSession, folder: str) -> DataFrame:
    return reports.repeat_customer_rate(_wide(spark, folder))


def status_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return reports.status_funnel(_wide(spark, folder))


def top_products_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products_by_revenue(_wide(spark, folder))


def monthly_customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_customer_cohorts(_wide(spark, folder))


def paid_amount_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    return reports.paid_amount_by_gender(_wide(spark, folder))


def customers_by_province(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customers_by_province(shop_lake(spark, folder).cleaned(CUSTOMERS).df)


def payment_delay_by_method(spark: SparkSession, folder: str) -> DataFrame:
    return reports.payment_delay_by_method(_wide(spark, folder))


def delivery_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Days from payment to delivery per cleaned courier and province, over distinct carts."""
    return reports.delivery_lead_time(rows.distinct_rows(_table(spark, folder, CARTS)))


def coupon_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Paid share and mean paid ticket of distinct carts with and without a coupon."""
    return reports.coupon_effect(_table(spark, folder, CARTS), _table(spark, folder, PAYMENT_STATUSES))


def payment_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Carts whose payment status changed between first and latest version, per status pair."""
    return reports.payment_status_transitions(_table(spark, folder, CARTS), _table(spark, folder, PAYMENT_STATUSES))


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Paid USD of customers in their first twelve months, by sign-up month."""
    return reports.customer_lifetime_value(_wide(spark, folder), _table(spark, folder, CUSTOMERS))


def courier_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw courier spellings behind each cleaned courier name."""
    return audits.spelling_variants(_table(spark, folder, CARTS), "courier", text.upper_trim)


def approx_distinct_customers_by_campaign(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_customers_by_campaign(_wide(spark, folder))


def approx_amount_quantiles_by_province(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_amount_quantiles_by_province(_wide(spark, folder))


# --- one row per cart, and cart lines ---------------------------------------------------------


def cart_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one clean, decoded row per cart, replacing what was published before."""
    path = new_work_dir(spark, "cart-facts")
    tables = (CARTS, CUSTOMERS, CAMPAIGNS, PAYMENT_METHODS, ORDER_STATUSES, PAYMENT_STATUSES)
    write_parquet(facts.cart_facts(*(_table(spark, folder, t) for t in tables)), path)
    _FACTS[(spark.sparkContext.applicationId, folder.rstrip("/"), files_state(spark, folder))] = path
    return read_parquet(spark, path)


def _facts(spark: SparkSession, folder: str) -> DataFrame:
    """The published carts of ``folder``, published anew when its files have changed."""
    path = _FACTS.get((spark.sparkContext.applicationId, folder.rstrip("/"), files_state(spark, folder)))
    return read_parquet(spark, path) if path else cart_facts(spark, folder)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return facts.products_bought_together(_table(spark, folder, CART_LINES), _facts(spark, folder))


def product_sales_and_stock(spark: SparkSession, folder: str) -> DataFrame:
    lines, products = _table(spark, folder, CART_LINES), _table(spark, folder, ARTICLES)
    return facts.product_sales_and_stock(lines, _facts(spark, folder), products)


def cart_line_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return facts.cart_line_reconciliation(_table(spark, folder, CART_LINES), _facts(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return facts.customer_segments(_facts(spark, folder))


def complete_usd_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return exchange.complete_usd_amounts(_table(spark, folder, CARTS))


def weekly_cart_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected paid carts per province and week; the error on the last weeks goes to the log."""
    found = forecast.weekly_cart_forecast(_facts(spark, folder))
    logging.getLogger(__name__).warning(
        "held-out error %.4f carts, repeating the last known week %.4f", found.error, found.repeating_error
    )
    return found.carts


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Five products for every customer; the share of held-out purchases found goes to the log."""
    found = recommend.recommend_products(recommend.purchases(_table(spark, folder, CART_LINES), _facts(spark, folder)))
    logging.getLogger(__name__).warning(
        "held-out hit rate %.4f, by the most bought products %.4f", found.hit_rate, found.popular_hit_rate
    )
    return found.offers


# --- audits ----------------------------------------------------------------------------------


def null_profile_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    return audits.null_profile_all_tables(shop_lake(spark, folder))


def sparse_column_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.sparse_column_audit(shop_lake(spark, folder))


def orphan_key_report(spark: SparkSession, folder: str) -> DataFrame:
    return audits.orphan_key_report(shop_lake(spark, folder))


def duplicate_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_dimension_keys(shop_lake(spark, folder))


def cart_duplicate_summary(spark: SparkSession, folder: str) -> DataFrame:
    return audits.cart_duplicate_summary(_table(spark, folder, CARTS))


def email_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return audits.email_quality_report({CARTS: _table(spark, folder, CARTS), CUSTOMERS: _table(spark, folder, CUSTOMERS)})


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return audits.frequent_values(_table(spark, folder, CARTS), "id_articulo_ppal", 0.005, "carts_est")


# --- keyed merge, identity resolution, model ------------------------------------------------


def upsert_carts_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the carts into a keyed table in two batches; each id keeps its latest version."""
    table = latest.LatestTable(new_work_dir(spark, "carts-latest"), latest.CART_VERSION_SPEC)
    carts = _table(spark, folder, CARTS)
    for batch in latest.split_batches(carts, 2):
        table.merge(batch)
    return table.read(spark)


def cart_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the carts into the stored history in two batches; each status a cart has had, with its period."""
    table = latest.LatestTable(new_work_dir(spark, "cart-versions"), history.STATUS_VERSION)
    for batch in latest.split_batches(_table(spark, folder, CARTS), 2):
        history.merge_versions(table, batch)
    return history.status_history(table.read(spark))


def events_with_cart_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each cart event with the status that the shop's records held for the cart at that time."""
    periods = WorkTable(cart_status_history(spark, folder), "status-history").df
    return history.events_with_status(_table(spark, folder, CART_EVENTS), periods)


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return identity.customer_identity_clusters(_table(spark, folder, CUSTOMERS), _table(spark, folder, CARTS))


def payment_outcome_model(spark: SparkSession, folder: str) -> DataFrame:
    """Each wide row's chance to end paid; the held-out ROC area goes to the log."""
    result = model.score_carts(_wide(spark, folder), evaluate=True)
    logging.getLogger(__name__).warning(
        "held-out ROC area %.4f, by payment method alone %.4f", result.holdout_auc, result.baseline_auc
    )
    return result.scores


def run_sql_on_wide(spark: SparkSession, folder: str, text: str) -> DataFrame:
    """Any SQL over the wide table, named ``shop_carrito``."""
    return run_sql(spark, text, shop_carrito=_wide(spark, folder))

