"""Payment outcome model: the chance that a cart ends paid, from attributes known at checkout.

Categorical attributes (payment method, courier, province, campaign, month of creation) are
target-encoded: each value is replaced by its paid share in the training rows, shrunk towards
the overall share in proportion to how few rows carry the value (the payment method, a handful
of large groups, keeps its plain share). Together with log-scaled units
and USD amount (and flags for missing values) they feed a logistic regression trained by Spark
ML. Target encoding keeps the model to a dozen weights whatever the number of distinct values,
so rare provinces or campaigns cannot be over-fitted, and each encoding is a grouped aggregate
joined back by value (the encodings are small and broadcast only behind a size check).

Which attributes enter the model is decided on the training rows alone: next to the payment
method, each further attribute is kept only if adding it raises the ROC area by a clear margin
in both of two folds of the training rows (split by a second hash of the cart id).
Attributes that carry no signal therefore cannot add noise to the scores; with the payment
method alone the model ranks carts exactly as the payment method's paid share does.
For these comparisons equal training rows are merged into one row that weighs as much as they do,
which gives the same fits and areas from a fraction of the rows. The model itself is fitted on every
training row.

Status columns (order status, payment date, any decoded status) are never features. Rows whose
cart id hashes into a fixed fifth are held out of training and of the encodings; the held-out
ROC area is reported next to that of the baseline, the payment method's paid share.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.operators.joins import can_broadcast
from lakeprep.plans.shop import PAID_LABEL, PAYMENT_STATUS_LABEL
from lakeprep.session import WorkTable

CATEGORICAL = ("formapago", "courier", "provincia", "campania", "month")
# Candidate attribute groups, in the order they are tried; the payment method always enters.
GROUPS = {
    "formapago": ("formapago_share",),
    "month": ("month_share",),
    "courier": ("courier_share",),
    "provincia": ("provincia_share",),
    "campania": ("campania_share",),
    "units": ("units_log", "units_missing"),
    "usd": ("usd_log", "usd_missing"),
}
HOLDOUT_BUCKETS = 5  # one bucket of five: 20% held out
MIN_GAIN = 0.01  # smallest validation ROC-area gain, in every fold, for which an attribute is kept
SMOOTHING_ROWS = 100.0  # a value seen on this many training rows gets half its own share
UNSMOOTHED = ("formapago",)


@dataclass
class ModelResult:
    scores: DataFrame
    holdout_auc: float | None = None
    baseline_auc: float | None = None


def _features(wide: DataFrame) -> DataFrame:
    label = F.when(F.col(PAYMENT_STATUS_LABEL).isNull(), F.lit(None)).otherwise(
        (F.col(PAYMENT_STATUS_LABEL) == F.lit(PAID_LABEL)).cast("double")
    )
    return wide.select(
        "id",
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in CATEGORICAL if c != "month"],
        F.coalesce(F.month("fecha").cast("string"), F.lit("")).alias("month"),
        F.log1p(F.greatest(F.coalesce(F.col("cantidad").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("units_log"),
        F.col("cantidad").isNull().cast("double").alias("units_missing"),
        F.log1p(F.greatest(F.coalesce(F.col("monto_DLS"), F.lit(0.0)), F.lit(0.0))).alias("usd_log"),
        F.col("monto_DLS").isNull().cast("double").alias("usd_missing"),
        label.alias("label"),
        (F.pmod(F.xxhash64("id"), F.lit(HOLDOUT_BUCKETS)) == 0).alias("held_out"),
        F.lit(1.0).alias("weight"),
    )


def _encode(data: DataFrame, train: DataFrame, column: str, prior: float) -> DataFrame:
    """Replace ``column`` by its smoothed paid share among training rows (``prior`` if unseen)."""
    weight = 0.0 if column in UNSMOOTHED else SMOOTHING_ROWS
    paid, rows = F.sum(F.col("label") * F.col("weight")), F.sum("weight")
    shares = train.groupBy(column).agg(((paid + F.lit(weight * prior)) / (rows + F.lit(weight))).alias(f"{column}_share"))
    right = F.broadcast(shares) if can_broadcast(shares) else shares
    joined = data.join(right, column, "left")
    return joined.withColumn(f"{column}_share", F.coalesce(F.col(f"{column}_share"), F.lit(prior)))


def _fit(rows: DataFrame, columns: list[str]):
    assembler = VectorAssembler(inputCols=columns, outputCol="features")
    regression = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=30)
    return assembler, regression.fit(assembler.transform(rows))


def _auc(assembler: VectorAssembler, model, rows: DataFrame) -> float:
    scored = model.transform(assembler.transform(rows)).withColumn("score", vector_to_array("probability")[1])
    evaluator = BinaryClassificationEvaluator(
        labelCol="label", rawPredictionCol="score", weightCol="weight", metricName="areaUnderROC"
    )
    return evaluator.evaluate(scored.select("label", "score", "weight"))


def _sources(groups: list[str]) -> list[str]:
    """The columns that the features of ``groups`` are made from."""
    return [c.removesuffix("_share") for g in groups for c in GROUPS[g]]


def _encode_all(data: DataFrame, train: DataFrame, groups: list[str]) -> DataFrame:
    prior = float(train.agg(F.sum(F.col("label") * F.col("weight")) / F.sum("weight")).first()[0] or 0.0)
    for c in _sources(groups):
        if c in CATEGORICAL:
            data = _encode(data, train, c, prior)
    return data


def select_groups(train: DataFrame) -> list[str]:
    """Attribute groups that add to the payment method, by two-fold validation ROC area.

    Each fold's encodings come from its fitting half only, so a validation row's own label never
    leaks into its features.
    """
    halves = train.withColumn("half", F.pmod(F.xxhash64(F.col("id"), F.lit("validation")), F.lit(2)))

    def fold_aucs(groups: list[str]) -> list[float]:
        table = WorkTable(halves.groupBy("half", "label", *_sources(groups)).agg(F.sum("weight").alias("weight")), "training")
        merged, columns, areas = table.df, [c for g in groups for c in GROUPS[g]], []
        for fold in (0, 1):
            fitting = F.col("half") == fold
            encoded = _encode_all(merged, merged.where(fitting), groups)
            areas.append(_auc(*_fit(encoded.where(fitting), columns), encoded.where(~fitting)))
        table.drop()
        return areas

    # Each candidate is scored next to the payment method alone; the fits are independent jobs,
    # submitted together so Spark runs them side by side.
    candidates = [g for g in GROUPS if g != "formapago"]
    with ThreadPoolExecutor(max_workers=len(GROUPS)) as pool:
        base, *scored = pool.map(fold_aucs, [["formapago"], *[["formapago", g] for g in candidates]])
    return ["formapago"] + [
        g for g, areas in zip(candidates, scored) if all(a >= b + MIN_GAIN for a, b in zip(areas, base))
    ]


def score_carts(wide: DataFrame, evaluate: bool = False) -> ModelResult:
    """Train on all labelled rows outside the held-out fifth and score every wide row."""
    data = _features(wide)
    labelled = ~F.col("held_out") & F.col("label").isNotNull()
    train = data.where(labelled)
    groups = select_groups(train)
    encoded = _encode_all(data, train, groups)
    assembler, fitted = _fit(encoded.where(labelled), [c for g in groups for c in GROUPS[g]])
    scored = fitted.transform(assembler.transform(encoded)).withColumn("p_paid", vector_to_array("probability")[1])
    result = ModelResult(scored.select("id", "p_paid"))
    if evaluate:
        result.holdout_auc, result.baseline_auc = _holdout_auc(scored)
    return result


def _holdout_auc(scored: DataFrame) -> tuple[float, float]:
    held = scored.where(F.col("held_out") & F.col("label").isNotNull())
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="score", metricName="areaUnderROC")
    model_auc = evaluator.evaluate(held.select("label", F.col("p_paid").alias("score")))
    train = scored.where(~F.col("held_out") & F.col("label").isNotNull())
    share = train.groupBy("formapago").agg(F.avg("label").alias("score"))
    baseline = held.select("formapago", "label").join(share, "formapago", "left")
    return model_auc, evaluator.evaluate(baseline.select("label", F.coalesce("score", F.lit(0.0)).alias("score")))
