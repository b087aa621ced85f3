"""Saved linear models (multinomial logistic and all-threshold ordinal) as column expressions.

A model is a handful of rows (one per class and term), read once and turned
into arithmetic over the feature columns, so scoring is a single projection.
Each feature row standardises its input: z = (x - center) / scale, and a
missing input contributes z = 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.operators.tree_ensemble import argmax, softmax


def load_terms(model_rows: DataFrame, model_id: str) -> list:
    rows = model_rows.where(F.col("model_id") == F.lit(model_id)).dropDuplicates(["model_id", "class_index", "term"]).collect()
    if not rows:
        raise ValueError(f"no terms for model {model_id!r}")
    return rows


def _z(term: str, center: float | None, scale: float | None) -> Column:
    x = F.col(f"`{term}`").cast("double")
    x = F.when(F.isnan(x), F.lit(None)).otherwise(x)
    z = x
    if center is not None:
        z = z - F.lit(center)
    if scale is not None and scale != 0:
        z = z / F.lit(scale)
    return F.coalesce(z, F.lit(0.0))


def linear_score(terms: Sequence, special: Sequence[str] = ("intercept", "threshold")) -> Column:
    """Sum of coefficient x z over the feature terms."""
    total = F.lit(0.0)
    for r in terms:
        if r["term"] in special:
            continue
        total = total + F.lit(float(r["coefficient"])) * _z(r["term"], r["center"], r["scale"])
    return total


def score_softmax(features: DataFrame, model_rows: DataFrame, model_id: str, classes: int = 3, keep: Sequence[str] = ("claim_id",)) -> DataFrame:
    """``keep..., p_0..p_{K-1}, prediction`` under a multinomial logistic model."""
    rows = load_terms(model_rows, model_id)
    margins = []
    for k in range(classes):
        terms = [r for r in rows if r["class_index"] == k]
        intercept = sum(float(r["coefficient"]) for r in terms if r["term"] == "intercept")
        margins.append(F.lit(intercept) + linear_score(terms))
    staged = features.select(*keep, *[m.alias(f"margin_{k}") for k, m in enumerate(margins)])
    probs = softmax([F.col(f"margin_{k}") for k in range(classes)])
    staged = staged.select(*keep, *[p.alias(f"p_{k}") for k, p in enumerate(probs)])
    return staged.withColumn("prediction", argmax([F.col(f"p_{k}") for k in range(classes)]))


def score_ordinal(features: DataFrame, model_rows: DataFrame, model_id: str, keep: Sequence[str] = ("claim_id",)) -> DataFrame:
    """``keep..., score, prediction, p_0..p_K`` under an all-threshold ordinal model.

    The prediction counts the thresholds strictly below the score; class
    probabilities are differences of the logistic function at the thresholds.
    """
    rows = load_terms(model_rows, model_id)
    weights = [r for r in rows if r["term"] != "threshold"]
    thresholds = sorted((r["class_index"], float(r["coefficient"])) for r in rows if r["term"] == "threshold")
    cuts = [t for _, t in thresholds]
    staged = features.select(*keep, linear_score(weights).alias("score"))
    s = F.col("score")
    prediction = F.lit(0)
    for t in cuts:
        prediction = prediction + F.when(F.lit(t) < s, 1).otherwise(0)
    cdf = [F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(t) - s))) for t in cuts]
    probs = [cdf[0]] + [cdf[i] - cdf[i - 1] for i in range(1, len(cdf))] + [F.lit(1.0) - cdf[-1]]
    return staged.select(
        *keep, "score", prediction.cast("int").alias("prediction"), *[p.alias(f"p_{k}") for k, p in enumerate(probs)]
    )
