"""Automatic modelling baseline: column roles, automatic preparation, model comparison,
cross-validation, random tuning, importance and learning curves.

Preparation follows the usual automatic defaults, fitted on training rows
only: numbers mean-filled, text mode-filled, categories one-hot encoded up to
25 levels and target-encoded above, the label as the ordered class code.
Every cross-validation fold refits the preparation and the model on the other
folds. Folds run as concurrent Spark jobs from a thread pool, so the many
small fits share the cluster instead of queueing.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
    NaiveBayes,
    OneVsRest,
    RandomForestClassifier,
)
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, TargetEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.functions import ages
from claimlens.functions.codes import present_number
from claimlens.operators import boosting, splits
from claimlens.operators.deep_forest import ForestShape, fit_forest, score_forest
from claimlens.operators.rows import labelled_claims
from claimlens.plans.boosting_queries import boosted_predictions
from claimlens.sources import tables

SEED = 42
LABEL = "appealOutcome_encoded"
TARGET = "appealOutcome"

# Columns the automatic baseline never uses as features.
IGNORED = [
    "claim_id",
    "facilityId",
    "patientControlNumber",
    "firstName",
    "lastName",
    "gender",
    "dob",
    "facilityState",
    "insuranceName",
    "initialclaimStatus",
]

CATEGORICAL = ["initialcarccode", "documentType"]
NUMERIC = ["totalCharges", "age"]
ONE_HOT_LIMIT = 25
FOLDS = 10
PARALLELISM = 8


# ---------------------------------------------------------------- roles and rows

def column_roles(claims: DataFrame) -> DataFrame:
    """``column_name, role, distinct_values`` for every column."""
    roles = []
    for f in claims.schema.fields:
        if f.name == TARGET:
            role = "target"
        elif f.name in IGNORED:
            role = "ignored"
        elif isinstance(f.dataType, (T.DateType, T.TimestampType)):
            role = "date"
        elif isinstance(f.dataType, T.NumericType):
            role = "numeric"
        else:
            role = "categorical"
        roles.append((f.name, role))
    counts = claims.agg(*[F.count_distinct(F.col(f"`{c}`")).alias(f"d{i}") for i, (c, _) in enumerate(roles)])
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("role"), F.col(f"d{i}").cast("bigint").alias("distinct_values"))
        for i, (c, r) in enumerate(roles)
    ]
    return counts.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def infer_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role of every claims column for automatic modelling, with its distinct count."""
    return column_roles(tables.claims(spark, data_dir))


def baseline_rows(claims: DataFrame) -> DataFrame:
    """Labelled claims with the baseline's raw features: code, document type, charges, age (days / 365)."""
    rows = labelled_claims(claims, ["initialcarccode", "documentType", "totalCharges", "dob"])
    return rows.select(
        "claim_id",
        "initialcarccode",
        "documentType",
        present_number("totalCharges").alias("totalCharges"),
        ages.age_days_365("dob").cast("double").alias("age"),
        F.col(LABEL).cast("int").alias(LABEL),
    )


def split_70_30(rows: DataFrame) -> DataFrame:
    """Stratified 70/30 train/test assignment, seeded."""
    return splits.stratified_split(rows, LABEL, test_share=0.3, seed=SEED)


# ---------------------------------------------------------------- preparation

def fit_preparation(train: DataFrame) -> tuple[PipelineModel, dict[str, str], list[str]]:
    """Fit the automatic preparation on training rows.

    Returns the fitted pipeline, the text fill values (the training mode of
    each category) and the names of the prepared feature columns.
    """
    modes = train.agg(*[F.mode(c, True).alias(c) for c in CATEGORICAL]).first().asDict()
    fills = {c: (modes[c] if modes[c] is not None else "missing") for c in CATEGORICAL}
    filled = train.fillna(fills)
    levels = filled.agg(*[F.count_distinct(c).alias(c) for c in CATEGORICAL]).first().asDict()
    stages = [Imputer(inputCols=NUMERIC, outputCols=[f"{c}_filled" for c in NUMERIC], strategy="mean")]
    feature_cols = [f"{c}_filled" for c in NUMERIC]
    for c in CATEGORICAL:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_index", handleInvalid="keep", stringOrderType="alphabetAsc"))
        if levels[c] <= ONE_HOT_LIMIT:
            stages.append(OneHotEncoder(inputCol=f"{c}_index", outputCol=f"{c}_onehot", dropLast=False, handleInvalid="keep"))
            feature_cols.append(f"{c}_onehot")
        else:
            stages.append(
                TargetEncoder(
                    inputCol=f"{c}_index", outputCol=f"{c}_target", labelCol="_target", targetType="continuous",
                    handleInvalid="keep",
                )
            )
            feature_cols.append(f"{c}_target")
    stages.append(VectorAssembler(inputCols=feature_cols, outputCol="features"))
    model = Pipeline(stages=stages).fit(filled.withColumn("_target", F.col(LABEL).cast("double")))
    return model, fills, feature_cols


def prepare(model: PipelineModel, fills: dict[str, str], rows: DataFrame) -> DataFrame:
    return model.transform(rows.fillna(fills).withColumn("_target", F.col(LABEL).cast("double")))


def auto_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model-ready frame: split, features fitted on train and applied to all rows, label code."""
    rows = split_70_30(baseline_rows(tables.claims(spark, data_dir)))
    model, fills, _ = fit_preparation(rows.where(F.col("split") == "train"))
    out = prepare(model, fills, rows)
    return out.select("claim_id", "split", vector_to_array("features").alias("features"), F.col(LABEL).alias("label"))


# ---------------------------------------------------------------- candidates

def _majority(train: DataFrame, test: DataFrame) -> DataFrame:
    top = train.groupBy(LABEL).count().orderBy(F.desc("count"), LABEL).first()[LABEL]
    return test.select("claim_id", LABEL, F.lit(top).cast("double").alias("prediction"))


def _mllib(estimator_factory: Callable):
    def run(train: DataFrame, test: DataFrame) -> DataFrame:
        model = estimator_factory().fit(train.withColumn("label", F.col(LABEL).cast("double")))
        scored = model.transform(test)
        return scored.select("claim_id", LABEL, "prediction", *(["probability"] if "probability" in scored.columns else []))

    return run


def _boosted(train: DataFrame, test: DataFrame) -> DataFrame:
    cfg = boosting.BoostConfig(mode="gradient", rounds=100, depth=3, learning_rate=0.1, seed=SEED)
    x_train = train.select("claim_id", LABEL, vector_to_array("features").alias("_v"))
    size = len(x_train.first()["_v"])
    names = [f"x{i}" for i in range(size)]

    def expand(df: DataFrame) -> DataFrame:
        return df.select("claim_id", LABEL, *[F.col("_v")[i].alias(n) for i, n in enumerate(names)])

    model = boosting.fit(expand(x_train), names, LABEL, 3, cfg)
    x_test = expand(test.select("claim_id", LABEL, vector_to_array("features").alias("_v")))
    return boosted_predictions(model, x_test).select(
        "claim_id", F.col("prediction").cast("double"), F.col("probability")
    ).join(test.select("claim_id", LABEL), "claim_id")


def _forest(shape: ForestShape) -> Callable:
    def run(train: DataFrame, test: DataFrame) -> DataFrame:
        model = fit_forest(train, vector_to_array("features"), LABEL, shape, seed=SEED)
        return score_forest(model, test, vector_to_array("features"), ["claim_id", LABEL])

    return run


def candidates() -> dict[str, Callable]:
    return {
        "logistic_regression": _mllib(lambda: LogisticRegression(labelCol="label", family="multinomial", maxIter=1000, regParam=0.0)),
        "decision_tree": _mllib(lambda: DecisionTreeClassifier(labelCol="label", maxDepth=30, seed=SEED, maxMemoryInMB=1024, cacheNodeIds=True)),
        "random_forest": _forest(ForestShape()),
        "naive_bayes": _mllib(lambda: NaiveBayes(labelCol="label", modelType="gaussian")),
        "linear_svm": _mllib(
            lambda: OneVsRest(classifier=LinearSVC(maxIter=1000, regParam=1e-4, tol=1e-3), labelCol="label", parallelism=3)
        ),
        "gradient_boosting": _boosted,
        "majority_class": _majority,
    }


# ---------------------------------------------------------------- scoring

def fold_metrics(scored: DataFrame, classes: int = 3, with_auc: bool = False) -> dict[str, float]:
    """Accuracy, macro precision, recall and F1, kappa, MCC and one-vs-rest macro AUC of one fold."""
    cells = scored.groupBy(F.col(LABEL).cast("int").alias("a"), F.col("prediction").cast("int").alias("p")).count().collect()
    cm = np.zeros((classes, classes))
    for r in cells:
        cm[r["a"], r["p"]] = r["count"]
    n = cm.sum()
    tp = np.diag(cm)
    support, predicted = cm.sum(1), cm.sum(0)
    precision = np.divide(tp, predicted, out=np.zeros(classes), where=predicted > 0)
    recall = np.divide(tp, support, out=np.zeros(classes), where=support > 0)
    f1 = np.divide(2 * precision * recall, precision + recall, out=np.zeros(classes), where=precision + recall > 0)
    agree, chance = tp.sum() / n, (support * predicted).sum() / (n * n)
    kappa = (agree - chance) / (1 - chance) if chance < 1 else 0.0
    denom = math.sqrt((n * n - (predicted**2).sum()) * (n * n - (support**2).sum()))
    mcc = (tp.sum() * n - (support * predicted).sum()) / denom if denom > 0 else 0.0
    out = {
        "accuracy": float(agree),
        "precision": float(precision.mean()),
        "recall": float(recall.mean()),
        "f1": float(f1.mean()),
        "kappa": float(kappa),
        "mcc": float(mcc),
        "auc": None,
    }
    if with_auc and "probability" in scored.columns:
        from claimlens.operators.metrics import one_vs_rest_auc

        probs = scored.select(LABEL, *[F.col("probability")[k].alias(f"p{k}") for k in range(classes)]) if isinstance(
            scored.schema["probability"].dataType, T.ArrayType
        ) else scored.select(LABEL, *[vector_to_array("probability")[k].alias(f"p{k}") for k in range(classes)])
        aucs = one_vs_rest_auc(probs, LABEL, [f"p{k}" for k in range(classes)]).where(F.col("class_index").isNull()).first()
        out["auc"] = aucs["auc"]
    return out


def cross_validated(
    train: DataFrame, models: dict[str, Callable], folds: int = FOLDS, parallelism: int = PARALLELISM, with_auc: bool = False
) -> dict[str, list[dict]]:
    """Fold metrics of every candidate; preparation and model are refitted inside every fold."""
    assigned = splits.stratified_folds(train, LABEL, k=folds, seed=SEED).cache()

    def one_fold(f: int) -> dict[str, dict]:
        fit_rows = assigned.where(F.col("fold") != f)
        held = assigned.where(F.col("fold") == f)
        prep, fills, _ = fit_preparation(fit_rows)
        fit_x, held_x = prepare(prep, fills, fit_rows).cache(), prepare(prep, fills, held)
        try:
            return {name: fold_metrics(run(fit_x, held_x), with_auc=with_auc) for name, run in models.items()}
        finally:
            fit_x.unpersist()

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(one_fold, range(folds)))
    assigned.unpersist()
    return {name: [r[name] for r in results] for name in models}


def _train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = split_70_30(baseline_rows(tables.claims(spark, data_dir)))
    return rows.where(F.col("split") == "train").drop("split")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate family scored on the same ten stratified folds of train, ranked by mean accuracy."""
    scores = cross_validated(_train_rows(spark, data_dir), candidates())
    table = []
    for name, folds in scores.items():
        acc = np.array([f["accuracy"] for f in folds])
        table.append((name, float(acc.mean()), float(acc.std(ddof=1)), float(np.mean([f["f1"] for f in folds]))))
    table.sort(key=lambda r: (-r[1], r[0]))
    data = [(n, a, s, f, i + 1) for i, (n, a, s, f) in enumerate(table)]
    return spark.createDataFrame(data, "model string, accuracy_mean double, accuracy_std double, macro_f1_mean double, rank int")


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-fold metrics of the default forest with mean and sample deviation; then a refit on all train rows."""
    train = _train_rows(spark, data_dir)
    folds = cross_validated(train, {"random_forest": _forest(ForestShape())}, with_auc=True)["random_forest"]
    names = ["accuracy", "auc", "recall", "precision", "f1", "kappa", "mcc"]
    rows = [(str(i), *[f[n] for n in names]) for i, f in enumerate(folds)]
    arr = np.array([[f[n] if f[n] is not None else np.nan for n in names] for f in folds], dtype=float)
    rows.append(("Mean", *[float(v) for v in arr.mean(0)]))
    rows.append(("Std", *[float(v) for v in arr.std(0, ddof=1)]))
    prep, fills, _ = fit_preparation(train)
    fit_forest(prepare(prep, fills, train), vector_to_array("features"), LABEL, ForestShape(), seed=SEED)
    schema = "fold string, " + ", ".join(f"{n} double" for n in names)
    return spark.createDataFrame(rows, schema)


def tuning_candidates(n: int = 10, seed: int = SEED) -> list[tuple[str, dict]]:
    """The untuned forest and ``n`` seeded random settings."""
    rng = random.Random(seed)
    out = [("original", {"trees": 100, "depth": None, "min_split": 2, "min_leaf": 1, "subset": "sqrt"})]
    for i in range(n):
        out.append(
            (
                f"tuned_{i + 1}",
                {
                    "trees": rng.choice([10, 50, 100, 150, 200, 300]),
                    "depth": rng.choice([2, 4, 6, 8, 10, 15, 20, 30]),
                    "min_split": rng.choice([2, 5, 7, 9, 10]),
                    "min_leaf": rng.choice([1, 2, 3, 4, 5, 6]),
                    "subset": rng.choice(["sqrt", "log2", "all", "onethird"]),
                },
            )
        )
    return out


def tuned_forests() -> dict[str, Callable]:
    return {name: _forest(ForestShape(**p)) for name, p in tuning_candidates()}


def tune_results(train: DataFrame, scores: dict[str, list[dict]] | None = None) -> list[tuple[str, dict, float]]:
    """Mean accuracy of every tuning candidate, from known fold ``scores`` if given."""
    cands = tuning_candidates()
    scores = scores or cross_validated(train, tuned_forests())
    return [(name, p, float(np.mean([f["accuracy"] for f in scores[name]]))) for name, p in cands]


def _chosen(results: list[tuple[str, dict, float]]) -> str:
    best = max(r[2] for r in results)
    original = next(r for r in results if r[0] == "original")
    if original[2] >= best:
        return "original"
    return next(r[0] for r in results if r[2] == best)


def tune_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten random forest settings and the original, by mean ten-fold accuracy; the original wins ties."""
    results = tune_results(_train_rows(spark, data_dir))
    chosen = _chosen(results)
    data = [(n, ", ".join(f"{k}={v}" for k, v in p.items()), a, n == chosen) for n, p, a in results]
    return spark.createDataFrame(data, "candidate string, params string, accuracy_mean double, chosen boolean")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of each prepared feature column in the tuned forest, ranked."""
    train = _train_rows(spark, data_dir)
    results = tune_results(train)
    params = dict(next(p for n, p, _ in results if n == _chosen(results)))
    return _importance_table(spark, train, params)


def _importance_table(spark: SparkSession, train: DataFrame, params: dict) -> DataFrame:
    prep, fills, feature_cols = fit_preparation(train)
    prepared = prepare(prep, fills, train)
    model = fit_forest(prepared, vector_to_array("features"), LABEL, ForestShape(**params), seed=SEED)
    attrs = prepared.schema["features"].metadata.get("ml_attr", {}).get("attrs", {})
    names = {}
    for group in attrs.values():
        for a in group:
            names[a["idx"]] = a.get("name", f"feature_{a['idx']}")
    rows = sorted(((names.get(i, f"feature_{i}"), float(v)) for i, v in enumerate(model.importance)), key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(n, v, i + 1) for i, (n, v) in enumerate(rows)], "feature string, importance double, rank int")


def learning_curves(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Mean training and validation accuracy of a forest on nested 10..100% samples of each fold.

    Every size is fitted on all of its rows, so this is MLlib's forest of 20
    trees of depth 5, not the deep one that learns from a bounded sample.
    """
    train = _train_rows(spark, data_dir)
    shares = [0.1, 0.325, 0.55, 0.775, 1.0]
    assigned = splits.stratified_folds(train, LABEL, k=folds, seed=SEED).withColumn(
        "_u", splits.hash_unit("claim_id", SEED, "learning_curve")
    ).cache()

    def one(args):
        f, share = args
        fit_rows = assigned.where((F.col("fold") != f) & (F.col("_u") < share))
        prep, fills, _ = fit_preparation(fit_rows)
        fit_x = prepare(prep, fills, fit_rows).cache()
        forest = _mllib(lambda: RandomForestClassifier(labelCol="label", numTrees=20, maxDepth=5, maxBins=128, seed=SEED))
        both = prepare(prep, fills, assigned.where((F.col("fold") == f) | (F.col("_u") < share)))
        scored = forest(fit_x, both).join(assigned.select("claim_id", (F.col("fold") == f).alias("_held")), "claim_id").cache()
        tr, va = (fold_metrics(scored.where(part))["accuracy"] for part in ("not _held", "_held"))
        scored.unpersist()
        n = fit_x.count()
        fit_x.unpersist()
        return share, n, tr, va

    with ThreadPoolExecutor(max_workers=PARALLELISM) as pool:
        out = list(pool.map(one, [(f, s) for s in shares for f in range(folds)]))
    assigned.unpersist()
    rows = []
    for s in shares:
        part = [o for o in out if o[0] == s]
        rows.append((s, int(sum(o[1] for o in part) / len(part)), float(np.mean([o[2] for o in part])), float(np.mean([o[3] for o in part]))))
    return spark.createDataFrame(rows, "size_share double, rows bigint, train_accuracy double, validation_accuracy double")


def baseline_workflow(spark: SparkSession, data_dir: str, claims_table: str | None = None, reports_out: str | None = "") -> DataFrame:
    """Profile, prepare, compare candidate families by ten-fold accuracy, tune the forest; the ranked leaderboard.

    With ``reports_out`` the profile tables (nulls, summary, schema, distinct
    counts), the tuning results, score curves and feature importance of the
    chosen forest are written there.
    """
    from claimlens.operators import profiling
    from claimlens.operators.metrics import roc_points

    from claimlens.session import scratch_path

    claims = tables.claims_from_catalog(spark, claims_table) if claims_table else tables.claims(spark, data_dir)
    if reports_out == "":
        reports_out = scratch_path(spark, "baseline-reports")
    rows = split_70_30(baseline_rows(claims))
    train = rows.where(F.col("split") == "train").drop("split")
    test = rows.where(F.col("split") == "test").drop("split")
    # One cross-validation serves the comparison and the tuning, so every fold is prepared once.
    scores = cross_validated(train, candidates() | (tuned_forests() if reports_out else {}))
    board = []
    for name in candidates():
        folds = scores[name]
        board.append(
            (name, float(np.mean([f["accuracy"] for f in folds])), float(np.mean([f["f1"] for f in folds])),
             float(np.mean([f["kappa"] for f in folds])))
        )
    board.sort(key=lambda r: (-r[1], r[0]))
    if reports_out:
        profiling.null_counts(claims).write.parquet(f"{reports_out}/nulls")
        profiling.describe_numeric(claims, ["claim_id", "totalCharges"]).write.parquet(f"{reports_out}/summary")
        profiling.schema_info(claims).write.parquet(f"{reports_out}/schema")
        column_roles(claims).write.parquet(f"{reports_out}/distinct_counts")
        results = tune_results(train, scores)
        params = dict(next(p for n, p, _ in results if n == _chosen(results)))
        _importance_table(spark, train, params).write.parquet(f"{reports_out}/feature_importance")
        prep, fills, _ = fit_preparation(train)
        vector = vector_to_array("features")
        model = fit_forest(prepare(prep, fills, train), vector, LABEL, ForestShape(**params), seed=SEED)
        scored = score_forest(model, prepare(prep, fills, test), vector, [LABEL]).select(
            LABEL, *[F.col("probability")[k].alias(f"p{k}") for k in range(3)]
        )
        roc_points(scored, LABEL, ["p0", "p1", "p2"]).write.parquet(f"{reports_out}/score_curves")
    return spark.createDataFrame(board, "model string, accuracy double, macro_f1 double, kappa double")
