"""The payment outcome model: held-out ranking quality against a simple baseline."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakeprep import jobs
from lakeprep.plans.model import score_carts


def test_model_scores_every_row_and_beats_the_baseline(spark, medium_folder):
    wide = jobs.parquet_scan(spark, medium_folder)
    result = score_carts(wide, evaluate=True)
    assert result.scores.count() == wide.count()
    bounds = result.scores.agg(F.min("p_paid"), F.max("p_paid")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
    assert result.holdout_auc >= 0.55
    assert result.holdout_auc >= result.baseline_auc


def test_model_is_fitted_on_every_training_row(spark):
    """A regression with an intercept gives its training rows their own mean, and no other rows'."""
    n = F.xxhash64("id")
    wide = spark.range(1_500_000).select(
        "id",
        F.when(F.pmod(n, F.lit(3)) == 0, "Efectivo").otherwise("Tarjeta").alias("formapago"),
        *[F.lit("x").alias(c) for c in ("courier", "provincia", "campania")],
        F.lit("2023-05-01").cast("date").alias("fecha"),
        F.lit(1).alias("cantidad"),
        F.lit(10.0).alias("monto_DLS"),
        F.when(F.pmod(F.xxhash64("id", F.lit("paid")), F.lit(10)) < F.when(F.pmod(n, F.lit(3)) == 0, 7).otherwise(4), "Pago")
        .otherwise("Pendiente")
        .alias("estado_ShEstp"),
    )
    labels = wide.select("id", (F.col("estado_ShEstp") == "Pago").cast("double").alias("label"))
    training = score_carts(wide).scores.join(labels, "id").where(F.pmod(n, F.lit(5)) != 0)
    given, paid = training.agg(F.avg("p_paid"), F.avg("label")).first()
    assert abs(given - paid) < 1e-5
