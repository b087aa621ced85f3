"""Classification metrics as Spark aggregates.

Everything starts from the confusion counts (one aggregate over the scored
rows); precision, recall, F1, kappa and the averages are then derived from a
K x K table, so no per-row data reaches the driver.

Curves need running totals over distinct scores, which
:func:`claimlens.operators.running.running_sums` takes without ordering a whole
class in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.codes import OUTCOME_CLASSES
from claimlens.operators.lookup import attach
from claimlens.operators.running import running_sums


def _grid(spark, classes: int) -> DataFrame:
    """Every (actual, predicted) cell of a K x K table."""
    cells = spark.range(classes * classes)
    return cells.select(
        (F.col("id") / classes).cast("int").alias("actual"), (F.col("id") % classes).cast("int").alias("predicted")
    )


def confusion_counts(
    scored: DataFrame, actual: str, predicted: str, classes: int = 3, weight: str | None = None
) -> DataFrame:
    """``actual, predicted, n`` for all K x K cells (zeros included); ``n`` sums weights when given."""
    w = F.col(weight).cast("double") if weight else F.lit(1)
    counts = scored.groupBy(F.col(actual).cast("int").alias("actual"), F.col(predicted).cast("int").alias("predicted")).agg(
        F.sum(w).alias("n")
    )
    grid = _grid(scored.sparkSession, classes)
    n = F.coalesce(F.col("n"), F.lit(0.0 if weight else 0))
    return attach(grid, counts, ["actual", "predicted"], lookup_rows=classes * classes).select(
        "actual", "predicted", (n if weight else n.cast("bigint")).alias("n")
    )


def per_class(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``by..., class_index, tp, predicted, support, precision, recall, f1`` (0/0 is 0)."""
    by = list(by)
    by_actual = confusion.groupBy(*by, F.col("actual").alias("class_index")).agg(
        F.sum("n").alias("support"), F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n"))).alias("tp")
    )
    by_pred = confusion.groupBy(*by, F.col("predicted").alias("class_index")).agg(F.sum("n").alias("predicted"))
    t = by_actual.join(by_pred, by + ["class_index"])
    precision = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(F.lit(0.0))
    recall = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(F.lit(0.0))
    t = t.withColumn("precision", precision).withColumn("recall", recall)
    f1 = F.when(
        F.col("precision") + F.col("recall") > 0,
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    ).otherwise(F.lit(0.0))
    return t.withColumn("f1", f1)


def classification_report(confusion: DataFrame, names: Sequence[str] = OUTCOME_CLASSES) -> DataFrame:
    """Per-class rows plus ``macro avg`` and ``weighted avg``: label, precision, recall, f1, support."""
    pc = per_class(confusion)
    name = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("class_index") + 1)
    rows = pc.select(name.alias("label"), "precision", "recall", "f1", F.col("support").cast("bigint"))
    total = F.sum("support")
    macro = pc.agg(
        F.lit("macro avg").alias("label"),
        F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"),
        total.cast("bigint").alias("support"),
    )
    weighted = pc.agg(
        F.lit("weighted avg").alias("label"),
        (F.sum(F.col("precision") * F.col("support")) / total).alias("precision"),
        (F.sum(F.col("recall") * F.col("support")) / total).alias("recall"),
        (F.sum(F.col("f1") * F.col("support")) / total).alias("f1"),
        total.cast("bigint").alias("support"),
    )
    return rows.unionByName(macro).unionByName(weighted)


def accuracy(confusion: DataFrame) -> DataFrame:
    """``n, correct, accuracy``."""
    return confusion.agg(
        F.sum("n").cast("bigint").alias("n"),
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)).cast("bigint").alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("n"))


def macro_f1(confusion: DataFrame) -> DataFrame:
    return per_class(confusion).agg(F.avg("f1").alias("macro_f1"))


def weighted_f1_value(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Support-weighted mean of per-class F1 (per ``by`` group)."""
    pc = per_class(confusion, by)
    return pc.groupBy(*by).agg((F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("weighted_f1"))


def cohen_kappa(confusion: DataFrame) -> DataFrame:
    """Cohen's kappa from the confusion table."""
    pc = per_class(confusion)
    return pc.agg(
        F.sum("tp").alias("agree"), F.sum(F.col("support") * F.col("predicted")).alias("chance"), F.sum("support").alias("total")
    ).select(
        (
            (F.col("agree") / F.col("total") - F.col("chance") / (F.col("total") * F.col("total")))
            / (F.lit(1.0) - F.col("chance") / (F.col("total") * F.col("total")))
        ).alias("kappa")
    )


def _by_class(scored: DataFrame, label: str, scores: Sequence[Column], keep: Sequence[str] = ()) -> DataFrame:
    """A row per scored row and class: ``class_index``, ``score`` and ``positive`` (1 if the row is of the class)."""
    long = scored.select(F.col(label).cast("int").alias("_y"), *keep, F.posexplode(F.array(*scores)).alias("class_index", "score"))
    return long.select(F.col("class_index").cast("int"), "score", *keep, (F.col("_y") == F.col("class_index")).cast("int").alias("positive"))


def roc_points(scored: DataFrame, label: str, scores: Sequence[str | Column]) -> DataFrame:
    """One-vs-rest ROC points: ``class_index, threshold, tp, fp, tpr, fpr``.

    For class k and every distinct score t of class k, tp and fp count
    positives and negatives scoring at least t.
    """
    scores = [F.col(s) if isinstance(s, str) else s for s in scores]
    per_t = _by_class(scored, label, scores).groupBy("class_index", F.col("score").alias("threshold")).agg(
        F.sum("positive").alias("pos"), F.sum(1 - F.col("positive")).alias("neg")
    )
    pts = running_sums(per_t, ["class_index"], [F.col("threshold").desc()], {"tp": F.col("pos"), "fp": F.col("neg")})
    totals = pts.groupBy("class_index").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    pts = attach(pts, totals, "class_index", how="inner", lookup_rows=len(scores))
    return pts.select(
        "class_index",
        "threshold",
        F.col("tp").cast("bigint"),
        F.col("fp").cast("bigint"),
        F.try_divide("tp", "P").alias("tpr"),
        F.try_divide("fp", "N").alias("fpr"),
        "pos",
        "neg",
        "P",
        "N",
    )


def precision_recall_points(scored: DataFrame, label: str, scores: Sequence[str]) -> DataFrame:
    """Precision and recall per class at every distinct score, rounded to six decimals, and the average precision.

    The average weighs each threshold's precision by the recall gained there.
    Recall and average are null for a class without rows.
    """
    pts = roc_points(scored, label, [F.col(s).cast("decimal(7,6)") for s in scores])
    pts = pts.withColumn("precision", F.col("tp") / (F.col("tp") + F.col("fp")))
    average = pts.groupBy("class_index").agg(F.sum(F.try_divide("pos", "P") * F.col("precision")).alias("average_precision"))
    return attach(pts, average, "class_index", lookup_rows=len(scores)).select(
        "class_index", "threshold", "tp", "fp", "precision", F.col("tpr").alias("recall"), "average_precision"
    )


def gain_and_lift(scored: DataFrame, label: str, scores: Sequence[str], key: str, parts: int = 10) -> DataFrame:
    """Positives that the best-scored tenths of all rows catch, per class.

    Rows are ranked by score (six decimals), ties by the smaller ``key``. Gain
    is the share of the class's rows caught so far, lift that gain over the
    share of rows looked at; both are null for a class without rows.
    """
    long = _by_class(scored, label, [F.col(s).cast("decimal(7,6)") for s in scores], keep=[key])
    ranked = running_sums(long, ["class_index"], [F.col("score").desc(), F.col(key)], {"rank": F.lit(1)})
    sizes = ranked.groupBy("class_index").agg(F.count(F.lit(1)).alias("n"), F.sum("positive").alias("P"))
    ranked = attach(ranked, sizes, "class_index", how="inner", lookup_rows=len(scores))
    tenth = F.ceil(F.lit(parts) * F.col("rank") / F.col("n")).cast("int").alias("decile")
    cells = ranked.groupBy("class_index", tenth, "n", "P").agg(F.count(F.lit(1)).alias("claims"), F.sum("positive").alias("positives"))
    so_far = Window.partitionBy("class_index").orderBy("decile")
    gain = F.try_divide(F.sum("positives").over(so_far), F.col("P"))
    return cells.select(
        "class_index", "decile", "claims", "positives", gain.alias("gain"), (gain / (F.sum("claims").over(so_far) / F.col("n"))).alias("lift")
    )


def calibration(scored: DataFrame, label: str, scores: Sequence[str], bins: int = 10) -> DataFrame:
    """Mean predicted probability and observed share per class and equal-width bin (from 1; the last includes 1)."""
    reached = [(F.col("score") >= F.lit(i / bins)).cast("int") for i in range(1, bins)]
    long = _by_class(scored, label, [F.col(s) for s in scores])
    return long.groupBy("class_index", (F.lit(1) + sum(reached)).alias("bin")).agg(
        F.count(F.lit(1)).alias("claims"), F.avg("score").alias("mean_probability"), F.avg("positive").alias("observed_share")
    )


def one_vs_rest_auc(scored: DataFrame, label: str, prob_cols: Sequence[str]) -> DataFrame:
    """Per-class AUC (ties count one half) and a null-class row with their plain mean."""
    pts = roc_points(scored, label, prob_cols)
    # Negatives strictly below t are N - fp(t); those tied at t count one half.
    per_class_auc = pts.groupBy("class_index").agg(
        F.sum(F.col("pos") * (F.col("N") - F.col("fp") + 0.5 * F.col("neg"))).alias("_u"),
        F.first("P").alias("P"),
        F.first("N").alias("N"),
    ).select(
        "class_index",
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_u") / (F.col("P") * F.col("N"))).alias("auc"),
    )
    mean = per_class_auc.agg(F.lit(None).cast("int").alias("class_index"), F.avg("auc").alias("auc"))
    return per_class_auc.unionByName(mean)
