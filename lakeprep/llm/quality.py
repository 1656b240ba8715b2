"""A quality classifier made of rules over text statistics.

Small trees, grown on random halves of the features, propose rules: every path from a root is a
conjunction of thresholds on statistics. A logistic regression with an L1 penalty weighs the rules
and sets most weights to zero. What is left compiles into one Spark column expression, so scoring
is a plain projection over all texts.

Fitting uses at most ``FIT_ROWS`` labelled rows, chosen by a hash of the id; scoring uses none but
the text. Defined results: a NULL text scores like an empty one. Rows with a NULL or other label
than 0 and 1 are not learned from. With labels of one kind only, every score is that label.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled rows that the classifier is fitted on at most.
FIT_ROWS = 20_000


def statistics(text: Column) -> dict[str, Column]:
    """Shares and means that describe how a text is written, whatever its language."""
    whole = F.coalesce(text.cast("string"), F.lit(""))
    n = F.greatest(F.length(whole), F.lit(1))

    def share(characters: str) -> Column:
        return 1 - F.length(F.translate(whole, characters, "")) / n

    return {
        "log_length": F.log1p(F.length(whole)),
        "capitals": share("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        "digits": share("0123456789"),
        "stops": share(".,;:"),
        "marks": share("!?*#$%&|<>{}[]=+^~_\\/@"),
        "spaces": share(" "),
        "lines": share("\n"),
        "repeats": 1 - F.size(F.array_distinct(F.split(whole, " "))) / F.size(F.split(whole, " ")),
    }


@dataclass(frozen=True)
class Condition:
    """``feature <= threshold``, or its opposite."""

    feature: str
    threshold: float
    at_most: bool

    def column(self) -> Column:
        value = F.col(self.feature)
        return value <= self.threshold if self.at_most else value > self.threshold


Rule = frozenset[Condition]


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighed rules; the score is the logistic function of their sum."""

    weights: dict[Rule, float]
    intercept: float

    def score(self) -> Column:
        """The score, from columns named as in :func:`statistics`."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + F.when(_holds(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _holds(rule: Rule) -> Column:
    return reduce(and_, (c.column() for c in sorted(rule, key=lambda c: (c.feature, c.threshold, c.at_most))))


def _paths(node, features: list[str], above: Rule = frozenset()) -> list[Rule]:
    """The conjunctions of conditions from the root to every node below ``node``."""
    if node.subtreeDepth() == 0:
        return []
    feature, threshold = features[node.split().featureIndex()], node.split().threshold()
    out = []
    for child, at_most in ((node.leftChild(), True), (node.rightChild(), False)):
        path = above | {Condition(feature, threshold, at_most)}
        out += [path, *_paths(child, features, path)]
    return out


def fit(labelled: DataFrame, text: str = "text", label: str = "label", seed: int = 5) -> RuleEnsemble:
    """Fit on ``labelled``, which has at most about ``FIT_ROWS`` rows (see :func:`fitting_sample`)."""
    features = list(statistics(F.lit("")))
    rows = (
        labelled.where(F.col(label).isin(0, 1))
        .select(F.col(label).cast("double").alias("label"), *(c.alias(k) for k, c in statistics(F.col(f"`{text}`")).items()))
        .persist()
    )
    try:
        share = rows.agg(F.avg("label")).first()[0]
        if share in (None, 0.0, 1.0):
            return RuleEnsemble({}, 0.0 if share is None else 50.0 * (2 * share - 1))
        vectors = VectorAssembler(inputCols=features, outputCol="features").transform(rows)
        forest = RandomForestClassifier(numTrees=12, maxDepth=3, featureSubsetStrategy="0.5", seed=seed).fit(vectors)
        found = {rule for tree in forest.trees for rule in _paths(tree._call_java("rootNode"), features)}
        rules = sorted(found, key=lambda r: sorted((c.feature, c.threshold, c.at_most) for c in r))
        held = rows.select("label", array_to_vector(F.array(*(_holds(r).cast("double") for r in rules))).alias("features"))
        weights = LogisticRegression(regParam=0.002, elasticNetParam=1.0, maxIter=60).fit(held)
        kept = {r: float(w) for r, w in zip(rules, weights.coefficients) if abs(w) > 1e-6}
        return RuleEnsemble(kept, float(weights.intercept))
    finally:
        rows.unpersist()


def fitting_sample(labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """The ``FIT_ROWS`` rows of ``labels`` with the smallest hashes of their id."""
    return labels.orderBy(F.xxhash64(key), key).limit(FIT_ROWS)


def score(docs: DataFrame, model: RuleEnsemble, text: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with each text's score under ``model``."""
    named = {f"_quality_{k}": c for k, c in statistics(F.col(f"`{text}`")).items()}
    renamed = {
        frozenset(Condition(f"_quality_{c.feature}", c.threshold, c.at_most) for c in rule): w
        for rule, w in model.weights.items()
    }
    return docs.withColumns(named).withColumn(out, RuleEnsemble(renamed, model.intercept).score()).drop(*named)
