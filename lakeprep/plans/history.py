"""Every status a cart has had, with its validity period, and what held when something happened.

Stored are the carts' versions, one row per cart and time of change, appended export by export; the
periods follow from them when they are read. So a later export may bring older versions, and they fall
into place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeprep.operators.joins import balanced_lookup
from lakeprep.plans.latest import CART_VERSION_SPEC, LatestTable, VersionSpec

# Of versions with the same time of change, the one that a cart's latest version would be.
STATUS_VERSION = VersionSpec(("id", "estado_fecha"), CART_VERSION_SPEC.order[1:], CART_VERSION_SPEC.columns)


def merge_versions(table: LatestTable, export: DataFrame) -> None:
    """Add the versions of a cart export to ``table``, a ``LatestTable`` of :data:`STATUS_VERSION`."""
    table.merge(export.where("estado_fecha is not null"))


def status_history(versions: DataFrame) -> DataFrame:
    """One row per period in which a cart kept its order and payment status.

    ``valid_from`` belongs to the period, ``valid_to`` to the next one; the last period is open (NULL).
    ``version`` numbers a cart's periods from 1. ``versions`` has one row per cart and time of change.
    """
    along = Window.partitionBy("id").orderBy("estado_fecha")
    status = F.struct("estado", "estado_pago")
    changes = versions.withColumn("_changed", ~F.lag(status).over(along).eqNullSafe(status)).where("_changed")
    return changes.select(
        "id",
        F.row_number().over(along).cast("long").alias("version"),
        "estado",
        "estado_pago",
        F.col("estado_fecha").alias("valid_from"),
        F.lead("estado_fecha").over(along).alias("valid_to"),
    )


def status_at(history: DataFrame, moment: Column | int) -> DataFrame:
    """The rows of ``history`` that held at ``moment`` (epoch seconds): at most one per cart."""
    at = moment if isinstance(moment, Column) else F.lit(moment)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to"))))


def events_with_status(events: DataFrame, history: DataFrame) -> DataFrame:
    """Each cart event with the status that the cart had then, and when the status next changed.

    Events delivered again count once. A cart's periods are looked up together, as one sorted list, so events
    are not paired with periods, and the events of a very busy cart are spread over several tasks.
    """
    once = events.select("id", "id_carrito", "evento", "fecha_evento").distinct()
    period = F.struct("valid_from", "version", "estado", "estado_pago")
    periods = history.groupBy(F.col("id").alias("_cart")).agg(F.sort_array(F.collect_list(period)).alias("_periods"))
    found = balanced_lookup(once, periods, "id_carrito", "_cart")
    begun = F.size(F.filter("_periods", lambda p: p.valid_from <= F.col("fecha_evento")))
    found = found.withColumn("_now", F.get("_periods", begun - 1)).withColumn("_next", F.get("_periods", begun))
    return found.select(
        "id", "id_carrito", "evento", "fecha_evento",
        "_now.version", "_now.estado", "_now.estado_pago",
        F.col("_next.valid_from").alias("siguiente_desde"),
    )
