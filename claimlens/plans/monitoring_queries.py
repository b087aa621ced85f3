"""Watching the saved tree model: its quality per class and group, drift of its inputs, and the work it orders."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions import ages
from claimlens.functions.codes import present_number
from claimlens.operators import metrics, tree_ensemble
from claimlens.operators.lookup import attach
from claimlens.operators.rows import one_per_claim
from claimlens.operators.running import running_sums
from claimlens.plans.frames import fixed_features_of
from claimlens.plans.scoring_queries import LABELLED_SCORED_SQL, PROBABILITY_NAMES, TREE_MODEL_ID, TREE_WALK_SQL, labelled_scores
from claimlens.sources import tables

_BY_CLASS_SQL = LABELLED_SCORED_SQL + """,
lp AS (SELECT claim_id, 0 AS k, actual = 0 AS pos, p_denied AS p FROM ls
       UNION ALL SELECT claim_id, 1, actual = 1, p_document_request FROM ls
       UNION ALL SELECT claim_id, 2, actual = 2, p_paid FROM ls)
"""


def precision_recall_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the saved tree model per class at every threshold, to choose a cut-off for flagging claims."""
    return metrics.precision_recall_points(labelled_scores(spark, data_dir), "actual", PROBABILITY_NAMES)


PRECISION_RECALL_CURVES_SQL = _BY_CLASS_SQL + """,
per_t AS (SELECT k, p::DECIMAL(7,6) AS t, count_if(pos) AS pos, count_if(NOT pos) AS neg FROM lp GROUP BY ALL),
c AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER (PARTITION BY k) AS all_pos
      FROM per_t WINDOW w AS (PARTITION BY k ORDER BY t DESC))
SELECT k::INTEGER AS class_index, t AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, tp / (tp + fp) AS precision,
       CASE WHEN all_pos > 0 THEN tp / all_pos END AS recall,
       sum(CASE WHEN all_pos > 0 THEN pos / all_pos * tp / (tp + fp) END) OVER (PARTITION BY k) AS average_precision
FROM c
"""


def gain_lift_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative gain and lift of the saved tree model per class and score decile."""
    return metrics.gain_and_lift(labelled_scores(spark, data_dir), "actual", PROBABILITY_NAMES, "claim_id")


GAIN_LIFT_TABLE_SQL = _BY_CLASS_SQL + """,
r AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY p::DECIMAL(7,6) DESC, claim_id) AS rank, count(*) OVER (PARTITION BY k) AS n FROM lp),
tenths AS (SELECT k, n, (10 * rank + n - 1) // n AS decile, count(*) AS claims, count_if(pos) AS positives FROM r GROUP BY ALL),
g AS (SELECT *, sum(positives) OVER w AS caught, sum(claims) OVER w AS seen, sum(positives) OVER (PARTITION BY k) AS all_pos
      FROM tenths WINDOW w AS (PARTITION BY k ORDER BY decile))
SELECT k::INTEGER AS class_index, decile::INTEGER AS decile, claims::BIGINT AS claims, positives::BIGINT AS positives,
       CASE WHEN all_pos > 0 THEN caught / all_pos END AS gain, CASE WHEN all_pos > 0 THEN caught / all_pos / (seen / n) END AS lift
FROM g
"""


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted probabilities of the saved tree model against observed outcome shares, per class and probability bin."""
    return metrics.calibration(labelled_scores(spark, data_dir), "actual", PROBABILITY_NAMES)


CALIBRATION_TABLE_SQL = _BY_CLASS_SQL + """
SELECT k::INTEGER AS class_index, (1 + len(list_filter(range(1, 10), lambda i: p >= i / 10)))::INTEGER AS bin,
       count(*)::BIGINT AS claims, avg(p) AS mean_probability, avg(pos::INTEGER) AS observed_share
FROM lp GROUP BY ALL
"""


def subgroup_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, and precision and recall on denials, per payer, state, gender and age decade, to audit the saved tree model."""
    scored = labelled_scores(spark, data_dir, keep=("insuranceName", "facilityState", "gender", "dob"))
    groupings = {
        "insuranceName": F.col("insuranceName"),
        "facilityState": F.translate("facilityState", string.ascii_lowercase, string.ascii_uppercase),
        "gender": F.col("gender"),
        "age_decade": (F.floor(ages.age_floor("dob") / 10) * 10).cast("string"),
    }
    each = F.array(*[F.struct(F.lit(name).alias("grouping"), value.alias("value")) for name, value in groupings.items()])
    right, called, denied = F.col("actual") == F.col("prediction"), F.col("prediction") == 0, F.col("actual") == 0
    return scored.select("actual", "prediction", F.inline(each)).groupBy("grouping", "value").agg(
        F.count(F.lit(1)).alias("claims"),
        F.avg(right.cast("int")).alias("accuracy"),
        F.try_divide(F.count_if(called & denied), F.count_if(called)).alias("denied_precision"),
        F.try_divide(F.count_if(called & denied), F.count_if(denied)).alias("denied_recall"),
    )


SUBGROUP_PERFORMANCE_SQL = LABELLED_SCORED_SQL + """,
c AS (SELECT DISTINCT ON (claim_id) claim_id, insuranceName, upper(facilityState) AS state, gender,
             (10 * floor(floor((DATE '2026-01-01' - dob) / 365.25) / 10))::BIGINT::VARCHAR AS decade FROM claims ORDER BY claim_id),
x AS (SELECT ls.actual, ls.prediction, c.* FROM ls JOIN c USING (claim_id)),
g AS (SELECT 'insuranceName' AS grouping, insuranceName AS value, actual, prediction FROM x
      UNION ALL SELECT 'facilityState', state, actual, prediction FROM x
      UNION ALL SELECT 'gender', gender, actual, prediction FROM x
      UNION ALL SELECT 'age_decade', decade, actual, prediction FROM x)
SELECT grouping, value, count(*)::BIGINT AS claims, avg((actual = prediction)::INTEGER) AS accuracy,
       count_if(actual = 0 AND prediction = 0) / nullif(count_if(prediction = 0), 0) AS denied_precision,
       count_if(actual = 0 AND prediction = 0) / nullif(count_if(actual = 0), 0) AS denied_recall
FROM g GROUP BY ALL
"""

DRIFT_TEXTS = ["insuranceName", "initialcarccode", "documentType"]
DRIFT_NUMBERS = ["totalCharges", "age"]
LEAST_SHARE = 0.0001  # a rarer group counts as this common, so that its logarithm stays finite


def _drift_inputs(claims: DataFrame) -> DataFrame:
    return claims.select(*DRIFT_TEXTS, present_number("totalCharges").alias("totalCharges"), ages.age_floor("dob").cast("double").alias("age"))


def _decile_edges(rows: DataFrame) -> dict[str, list[float]]:
    """Per number column, the distinct smallest values that at least 1/10, 2/10 ... 9/10 of the present values do not exceed."""
    named = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("v")) for c in DRIFT_NUMBERS])
    counts = rows.select(F.inline(named)).where("v is not null").groupBy("feature", "v").agg(F.count(F.lit(1)).alias("n"))
    reached = running_sums(counts, ["feature"], [F.col("v")], {"upto": F.col("n")})
    total = reached.groupBy("feature").agg(F.sum("n").alias("total"))
    reached = attach(reached, total, "feature", how="inner", lookup_rows=len(DRIFT_NUMBERS))
    edges = [F.min(F.when(F.col("upto") * 10 >= F.col("total") * i, F.col("v"))) for i in range(1, 10)]
    found = reached.groupBy("feature").agg(F.array_distinct(F.array(*edges)).alias("edges")).collect()  # a row per number column
    return {c: [] for c in DRIFT_NUMBERS} | {r["feature"]: r["edges"] for r in found}


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability of open claims against past claims, feature by feature.

    Texts are compared value by value, numbers in bands cut at the deciles of
    past claims; missing values are a group of their own. ``unseen_open`` is
    the share of open claims whose text no past claim has.
    """
    past = _drift_inputs(one_per_claim(tables.claims(spark, data_dir)))
    edges = _decile_edges(past)

    def band(c: str) -> Column:
        below = [(F.col(c) > F.lit(edge)).cast("int") for edge in edges[c]]
        return sum(below, F.when(F.col(c).isNotNull(), F.lit(0))).cast("string")

    values = {c: F.col(c) for c in DRIFT_TEXTS} | {c: band(c) for c in DRIFT_NUMBERS}
    each = F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), v.alias("value")) for c, v in values.items()]))
    both = past.select(each, F.lit(1).alias("past"), F.lit(0).alias("open")).unionByName(
        _drift_inputs(tables.open_claims(spark, data_dir)).select(each, F.lit(0).alias("past"), F.lit(1).alias("open"))
    )
    groups = both.groupBy("feature", "value").agg(F.sum("past").alias("past"), F.sum("open").alias("open")).checkpoint()
    totals = groups.groupBy("feature").agg(F.sum("past").alias("all_past"), F.sum("open").alias("all_open"))
    shares = attach(groups, totals, "feature", how="inner", lookup_rows=len(values)).select(
        "feature", "value", "past", F.try_divide("past", "all_past").alias("p"), F.try_divide("open", "all_open").alias("q")
    )
    p, q = (F.greatest(F.coalesce(c, F.lit(0.0)), F.lit(LEAST_SHARE)) for c in ("p", "q"))
    missing = F.col("value").isNull()
    unseen = F.sum(F.when((F.col("past") == 0) & ~missing, F.col("q")).otherwise(0.0))
    return shares.groupBy("feature").agg(
        F.sum((q - p) * F.log(q / p)).alias("psi"),
        F.sum(F.when(missing, F.col("p")).otherwise(0.0)).alias("missing_past"),
        F.sum(F.when(missing, F.col("q")).otherwise(0.0)).alias("missing_open"),
        F.when(F.col("feature").isin(DRIFT_TEXTS), unseen).alias("unseen_open"),
    )


_DRIFT_ROWS_SQL = """SELECT insuranceName, initialcarccode, documentType, CASE WHEN NOT isnan(totalCharges) THEN totalCharges END AS totalCharges,
       floor((DATE '2026-01-01' - dob) / 365.25)::DOUBLE AS age"""

FEATURE_DRIFT_SQL = f"""
WITH past AS ({_DRIFT_ROWS_SQL} FROM (SELECT DISTINCT ON (claim_id) * FROM claims ORDER BY claim_id)),
opened AS ({_DRIFT_ROWS_SQL} FROM open_claims),
e AS (SELECT list_distinct(quantile_disc(totalCharges, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])) AS ce,
             list_distinct(quantile_disc(age, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])) AS ae FROM past),
r AS (SELECT 1 AS is_past, * FROM past UNION ALL SELECT 0, * FROM opened),
l AS (SELECT is_past, 'insuranceName' AS feature, insuranceName AS value FROM r
      UNION ALL SELECT is_past, 'initialcarccode', initialcarccode FROM r
      UNION ALL SELECT is_past, 'documentType', documentType FROM r
      UNION ALL SELECT is_past, 'totalCharges', CASE WHEN totalCharges IS NOT NULL THEN len(list_filter(ce, lambda x: x < totalCharges))::VARCHAR END FROM r, e
      UNION ALL SELECT is_past, 'age', CASE WHEN age IS NOT NULL THEN len(list_filter(ae, lambda x: x < age))::VARCHAR END FROM r, e),
g AS (SELECT feature, value, sum(is_past) / (SELECT count(*) FROM past) AS p, sum(1 - is_past) / (SELECT count(*) FROM opened) AS q FROM l GROUP BY ALL),
s AS (SELECT *, greatest(p, 0.0001) AS pp, greatest(q, 0.0001) AS qq FROM g)
SELECT feature, sum((qq - pp) * ln(qq / pp)) AS psi, coalesce(sum(p) FILTER (WHERE value IS NULL), 0) AS missing_past,
       coalesce(sum(q) FILTER (WHERE value IS NULL), 0) AS missing_open,
       CASE WHEN feature NOT IN ('totalCharges', 'age') THEN coalesce(sum(q) FILTER (WHERE value IS NOT NULL AND p = 0), 0) END AS unseen_open
FROM s GROUP BY feature
"""


def appeal_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every facility's open claims by the payment that the saved tree model expects, the most valuable first.

    A claim without charges expects 0. One facility can hold a large share of
    all claims, so ranks are running sums over slices of it.
    """
    features = fixed_features_of(
        tables.open_claims(spark, data_dir), keep=("facilityId",), stats_from=tables.claims(spark, data_dir), copies=False
    )
    trees = tree_ensemble.load_ensemble(tables.tree_models(spark, data_dir), TREE_MODEL_ID)
    scored = tree_ensemble.score(features, trees, classes=3, keep=["claim_id", "facilityId", "totalCharges"])
    # Adding zero turns a negative zero, which a tiny reversal rounds to, into plain zero.
    payment = F.round(F.col("p_2") * F.coalesce("totalCharges", F.lit(0.0)), 2) + F.lit(0.0)
    expected = scored.select("claim_id", "facilityId", F.col("p_2").alias("p_paid"), payment.alias("expected_payment"))
    ranked = running_sums(expected, ["facilityId"], [F.col("expected_payment").desc(), F.col("claim_id")], {"priority": F.lit(1)})
    return ranked.withColumn("priority", F.col("priority").cast("int"))


# The saved model's walk over open claims: the same statement with open claims as the rows to score.
_OPEN_WALK_SQL = TREE_WALK_SQL.replace("(SELECT DISTINCT ON (claim_id) * FROM claims ORDER BY claim_id)", "open_claims")

APPEAL_WORKLIST_SQL = _OPEN_WALK_SQL + """,
e AS (SELECT o.claim_id, o.facilityId, s.p_paid,
             round(s.p_paid * CASE WHEN o.totalCharges IS NULL OR isnan(o.totalCharges) THEN 0.0 ELSE o.totalCharges END, 2) + 0.0 AS expected_payment
      FROM open_claims o JOIN scored s USING (claim_id))
SELECT *, (row_number() OVER (PARTITION BY facilityId ORDER BY expected_payment DESC, claim_id))::INTEGER AS priority FROM e
"""
