"""Model training jobs: forests, logistic and ordinal regression, and the workflows around them.

Every job that reports held-out results splits the labelled claims with the
seeded stratified split first and fits everything (feature statistics,
encoders, scalers, oversampling, the model) on training claims only, so no
test claim can change a fitted model.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators import smote, splits
from claimlens.operators.deep_forest import ForestShape, fit_forest, score_forest
from claimlens.operators.linear_fit import (
    fit_ordinal,
    fit_softmax,
    ordinal_predict,
    softmax_terms,
    standard_stats,
    standardise,
)
from claimlens.operators.rows import labelled_claims
from claimlens.operators.stages import IndicesAsNumbers
from claimlens.operators.weights import with_class_weights
from claimlens.plans.frames import (
    EXPLAINED_FEATURES,
    FOREST_RAW,
    ORDINAL_FEATURES,
    explained_frame_of,
    forest_feature_pipeline,
    forest_inputs,
    ordinal_frame_of,
)
from claimlens.session import scratch_path, settled
from claimlens.sources import tables

SEED = 42
LABEL = "appealOutcome_encoded"


# ---------------------------------------------------------------- shared steps

def holdout(claims: DataFrame, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Stratified 80/20 assignment of labelled claims, and the claims rows outside the test set.

    The second frame is what feature statistics may be fitted on.
    """
    labelled = settled(labelled_claims(claims, []).select("claim_id", LABEL), "labelled")
    assigned = settled(splits.stratified_split(labelled, LABEL, seed=seed).select("claim_id", "split"), "holdout")
    test_ids = assigned.where(F.col("split") == "test").select("claim_id")
    return assigned, claims.join(test_ids, "claim_id", "left_anti")


def _with_split(frame: DataFrame, assigned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Train and test rows of a frame, which is built once however often a fit reads it."""
    both = settled(frame.join(assigned, "claim_id"), "split-frame")
    return both.where(F.col("split") == "train").drop("split"), both.where(F.col("split") == "test").drop("split")


def predictions_of(scored: DataFrame) -> DataFrame:
    """``claim_id, prediction, probability`` from an MLlib classifier's output."""
    return scored.select(
        "claim_id", F.col("prediction").cast("int").alias("prediction"), vector_to_array("probability").alias("probability")
    )


def _forest(trees: int, depth: int, label: str = LABEL, **params) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol="features", labelCol=label, numTrees=trees, maxDepth=depth, seed=SEED, **params
    )


def _assembled(df: DataFrame, features) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)


# ---------------------------------------------------------------- forests

FOREST_VECTOR = ["insuranceName_index", "initialcarccode_index", "scaled_numeric"]


def fit_forest_job(claims: DataFrame, model_path: str, assigned: DataFrame) -> DataFrame:
    """Fit the feature transforms and the 20-tree forest on training claims, save, reload, score test claims."""
    rows = forest_inputs(labelled_claims(claims, FOREST_RAW)).join(assigned, "claim_id")
    train = rows.where(F.col("split") == "train").withColumn(LABEL, F.col(LABEL).cast("double"))
    test = rows.where(F.col("split") == "test")
    pipeline = Pipeline(
        stages=forest_feature_pipeline().getStages()
        + [IndicesAsNumbers(), VectorAssembler(inputCols=FOREST_VECTOR, outputCol="features"), _forest(20, 5, maxBins=128)]
    )
    pipeline.fit(train).write().save(model_path)
    reloaded = PipelineModel.load(model_path)
    return predictions_of(reloaded.transform(test))


def random_forest(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """The distributed 20-tree forest on indexed and scaled features, scoring held-out claims."""
    claims = tables.claims(spark, data_dir)
    assigned, _ = holdout(claims)
    return fit_forest_job(claims, model_path or scratch_path(spark, "forest"), assigned)


def _explained_split(claims: DataFrame) -> tuple[DataFrame, DataFrame]:
    assigned, fit_claims = holdout(claims)
    frame = explained_frame_of(claims, stats_from=fit_claims).withColumnRenamed("label", LABEL)
    return _with_split(frame, assigned)


def _explained_vector() -> Column:
    return F.array(*[F.col(c).cast("double") for c in EXPLAINED_FEATURES])


def random_forest_deep(spark: SparkSession, data_dir: str) -> DataFrame:
    """500 trees without a depth limit, 2 rows per leaf, sqrt features per split."""
    train, test = _explained_split(tables.claims(spark, data_dir))
    forest = fit_forest(train, _explained_vector(), LABEL, ForestShape(trees=500, min_leaf=2), seed=SEED)
    return score_forest(forest, test, _explained_vector(), ["claim_id"]).select("claim_id", "prediction", "probability")


def random_forest_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """A forest whose rows are weighted so every class carries the same total weight."""
    train, test = _explained_split(tables.claims(spark, data_dir))
    forest = fit_forest(train, _explained_vector(), LABEL, ForestShape(trees=100, balanced=True), seed=SEED)
    return score_forest(forest, test, _explained_vector(), ["claim_id"]).select("claim_id", "prediction", "probability")


# ---------------------------------------------------------------- linear and ordinal models

def logistic_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced multinomial logistic coefficients on the ordinal job's standardised features."""
    frame = ordinal_frame_of(tables.claims(spark, data_dir))
    rows = standardise(frame, ORDINAL_FEATURES, standard_stats(frame, ORDINAL_FEATURES))
    rows = with_class_weights(rows, LABEL, "weight")
    model = fit_softmax(rows, ORDINAL_FEATURES, LABEL, weight="weight", l2=1.0)
    return spark.createDataFrame(softmax_terms(model, ORDINAL_FEATURES), "class_index int, term string, coefficient double")


def ordinal_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights and ordered thresholds of the all-threshold ordinal model (L2 weight 1)."""
    frame = ordinal_frame_of(tables.claims(spark, data_dir))
    rows = standardise(frame, ORDINAL_FEATURES, standard_stats(frame, ORDINAL_FEATURES))
    w, t = fit_ordinal(rows, ORDINAL_FEATURES, LABEL, classes=3, alpha=1.0)
    data = list(zip(ORDINAL_FEATURES, w)) + [(f"threshold_{k}", v) for k, v in enumerate(t)]
    return spark.createDataFrame(data, "term string, value double")


def _ordinal_split(claims: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Train and test ordinal frames, standardised with training statistics."""
    assigned, fit_claims = holdout(claims)
    frame = ordinal_frame_of(claims, stats_from=fit_claims)
    train, test = _with_split(frame, assigned)
    stats = standard_stats(train, ORDINAL_FEATURES)
    return standardise(train, ORDINAL_FEATURES, stats), standardise(test, ORDINAL_FEATURES, stats)


def logistic_smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted multinomial logistic model fitted on oversampled training claims; scores test claims."""
    train, test = _ordinal_split(tables.claims(spark, data_dir))
    grown = settled(smote.oversample(train, LABEL, ORDINAL_FEATURES, seed=SEED), "oversampled")
    model = fit_softmax(grown, ORDINAL_FEATURES, LABEL, l2=1.0)
    return predictions_of(model.transform(_assembled(test, ORDINAL_FEATURES)))


def ordinal_workflow(spark: SparkSession, data_dir: str, claims_table: str | None = None) -> DataFrame:
    """Fit balanced, oversampled and ordinal models on training claims; the ordinal model predicts test claims.

    ``claims_table`` names a catalog table to read instead of the folder's claims.
    """
    claims = tables.claims_from_catalog(spark, claims_table) if claims_table else tables.claims(spark, data_dir)
    train, test = _ordinal_split(claims)
    train = train.cache()
    weighted = with_class_weights(train, LABEL, "weight")
    fit_softmax(weighted, ORDINAL_FEATURES, LABEL, weight="weight", l2=1.0)
    grown = settled(smote.oversample(train, LABEL, ORDINAL_FEATURES, seed=SEED), "oversampled")
    fit_softmax(grown, ORDINAL_FEATURES, LABEL, l2=1.0)
    w, t = fit_ordinal(train, ORDINAL_FEATURES, LABEL, classes=3, alpha=1.0)
    scored = ordinal_predict(test, ORDINAL_FEATURES, w, t)
    return scored.select("claim_id", F.col(LABEL).alias("actual"), F.col("prediction").alias("predicted"))


# ---------------------------------------------------------------- the distributed forest workflow

def forest_workflow(spark: SparkSession, data_dir: str, claims_table: str | None = None) -> DataFrame:
    """70/15/15 split, features fitted on train, 20-tree forest, test accuracy beside the majority baseline."""
    claims = tables.claims_from_catalog(spark, claims_table) if claims_table else tables.claims(spark, data_dir)
    rows = splits.random_split(forest_inputs(labelled_claims(claims, FOREST_RAW)), seed=SEED)
    train = rows.where(F.col("split") == "train").withColumn(LABEL, F.col(LABEL).cast("double"))
    model = Pipeline(
        stages=forest_feature_pipeline().getStages()
        + [IndicesAsNumbers(), VectorAssembler(inputCols=FOREST_VECTOR, outputCol="features"), _forest(20, 5, maxBins=128)]
    ).fit(train)
    scored = model.transform(rows.where(F.col("split") == "test"))
    test_stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("prediction") == F.col(LABEL)).alias("correct"),
    )
    biggest = scored.groupBy(LABEL).count().agg(F.max("count").alias("top"))
    sizes = rows.groupBy("split").count().collect()
    size = {r["split"]: r["count"] for r in sizes}
    t = test_stats.first()
    top = biggest.first()["top"]
    return spark.createDataFrame(
        [
            (
                size.get("train", 0),
                size.get("validation", 0),
                size.get("test", 0),
                t["correct"] / t["n"] if t["n"] else None,
                top / t["n"] if t["n"] else None,
            )
        ],
        "train_rows bigint, validation_rows bigint, test_rows bigint, test_accuracy double, baseline_accuracy double",
    )


# ---------------------------------------------------------------- grid search

# Trees x maximum depth (None: unlimited) x minimum rows to split, in the order ties are broken.
GRID = [(trees, depth, split) for trees in (200, 500) for depth in (10, 20, None) for split in (2, 5)]


def grid_search(spark: SparkSession, data_dir: str, nodes_out: str | None = None) -> DataFrame:
    """Mean five-fold macro F1 of a class-balanced forest over the twelve grid settings; the best is refitted.

    Limits on depth and split size only stop a tree earlier, and the smaller
    forests are the first trees of the larger, so each fold grows 500 full
    trees and scores all twelve settings from them. The refitted forest's trees
    are written to ``nodes_out`` (a new folder under the checkpoint folder by default).
    """
    claims = tables.claims(spark, data_dir)
    train, _ = _explained_split(claims)
    folds = splits.stratified_folds(labelled_claims(claims, []).select("claim_id", LABEL), LABEL, k=5, seed=SEED)
    rows = train.join(folds.select("claim_id", "fold"), "claim_id").select("claim_id", LABEL, "fold", *EXPLAINED_FEATURES).cache()
    shape = ForestShape(trees=max(t for t, _, _ in GRID), balanced=True)
    scores = np.zeros((len(GRID), 5))
    for fold in range(5):
        forest = fit_forest(rows.where(F.col("fold") != fold), _explained_vector(), LABEL, shape, seed=SEED)
        held = score_forest(forest, rows.where(F.col("fold") == fold), _explained_vector(), [LABEL], stops=GRID)
        cells = np.zeros((len(GRID), 3, 3))
        for r in held.groupBy("candidate", LABEL, "prediction").count().collect():
            cells[r["candidate"], r[LABEL], r["prediction"]] = r["count"]
        right = np.diagonal(cells, axis1=1, axis2=2)
        scores[:, fold] = (2 * right / np.maximum(cells.sum(1) + cells.sum(2), 1)).mean(1)
    means = scores.mean(1)
    best = int(means.argmax())
    trees, depth, split = GRID[best]
    refitted = fit_forest(rows, _explained_vector(), LABEL, ForestShape(trees, depth, split, balanced=True), seed=SEED)
    spark.createDataFrame([(i, t) for i, t in enumerate(refitted.trees)], "tree int, nodes binary").write.parquet(nodes_out or scratch_path(spark, "grid-forest"))
    rows.unpersist()
    data = [(t, d, s, float(m), i == best) for i, ((t, d, s), m) in enumerate(zip(GRID, means))]
    return spark.createDataFrame(data, "trees int, max_depth int, min_split int, mean_macro_f1 double, best boolean")
