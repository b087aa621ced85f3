"""Scoring claims with the saved models, explaining the tree model, and evaluating it.

The saved models are small fixed tables; the claims are scored by column
expressions built from them, so scoring is a single projection over the
claims and scales with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions.codes import OUTCOME_CLASSES, decode_outcome, encode_outcome
from claimlens.operators import metrics, tree_ensemble
from claimlens.operators.linear_scoring import score_ordinal, score_softmax
from claimlens.plans.frames import FIXED_FEATURES, FIXED_MODEL_FEATURES_SQL, fixed_features_of
from claimlens.session import scratch_path
from claimlens.sources import tables

TREE_MODEL_ID = "appeal_gbt_v1"
ORDINAL_MODEL_ID = "appeal_ordinal_v1"
SOFTMAX_MODEL_ID = "appeal_softmax_v1"

PROBABILITY_NAMES = ["p_denied", "p_document_request", "p_paid"]


def tree_scores(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    """Margins, probabilities and prediction of the saved tree model for every claim."""
    claims = tables.claims(spark, data_dir)
    features = fixed_features_of(claims, keep=keep)
    trees = tree_ensemble.load_ensemble(tables.tree_models(spark, data_dir), TREE_MODEL_ID)
    scored = tree_ensemble.score(features, trees, classes=3, keep=["claim_id", *keep])
    return scored.select(
        "claim_id",
        *keep,
        "margin_0",
        "margin_1",
        "margin_2",
        *[F.col(f"p_{k}").alias(n) for k, n in enumerate(PROBABILITY_NAMES)],
        "prediction",
    )


def predict_fixed_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class margins, softmax probabilities and most probable class under the saved tree model."""
    return tree_scores(spark, data_dir)


_FEATURES_CTE = FIXED_MODEL_FEATURES_SQL.strip().replace("WITH p AS", "p AS", 1)

TREE_WALK_SQL = f"""
WITH RECURSIVE {_FEATURES_CTE.replace(chr(10) + 'SELECT c.claim_id', ', f AS (SELECT c.claim_id', 1)}),
fl AS ({" UNION ALL ".join(f"SELECT claim_id, '{t}' AS feature, CAST({t} AS DOUBLE) AS v FROM f" for t in FIXED_FEATURES)}),
t AS (SELECT DISTINCT * FROM tree_models WHERE model_id = 'appeal_gbt_v1'),
walk(claim_id, tree_id, class_index, node_id) AS (
  SELECT f.claim_id, r.tree_id, r.class_index, 0 FROM f CROSS JOIN (SELECT DISTINCT tree_id, class_index FROM t) r
  UNION ALL
  SELECT w.claim_id, w.tree_id, w.class_index,
         CASE WHEN x.v IS NULL THEN CASE WHEN n.missing_left THEN n.left_child ELSE n.right_child END
              WHEN x.v < n.threshold THEN n.left_child ELSE n.right_child END
  FROM walk w JOIN t n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
  JOIN fl x ON x.claim_id = w.claim_id AND x.feature = n.feature
  WHERE n.leaf_value IS NULL),
m AS (SELECT w.claim_id,
             coalesce(sum(n.leaf_value ORDER BY w.tree_id) FILTER (WHERE w.class_index = 0), 0) AS margin_0,
             coalesce(sum(n.leaf_value ORDER BY w.tree_id) FILTER (WHERE w.class_index = 1), 0) AS margin_1,
             coalesce(sum(n.leaf_value ORDER BY w.tree_id) FILTER (WHERE w.class_index = 2), 0) AS margin_2
      FROM walk w JOIN t n ON n.tree_id = w.tree_id AND n.node_id = w.node_id
      WHERE n.leaf_value IS NOT NULL GROUP BY w.claim_id),
shifted AS (SELECT *, greatest(margin_0, margin_1, margin_2) AS mx FROM m),
probs AS (SELECT claim_id, margin_0, margin_1, margin_2,
             exp(margin_0 - mx) / (exp(margin_0 - mx) + exp(margin_1 - mx) + exp(margin_2 - mx)) AS p_denied,
             exp(margin_1 - mx) / (exp(margin_0 - mx) + exp(margin_1 - mx) + exp(margin_2 - mx)) AS p_document_request,
             exp(margin_2 - mx) / (exp(margin_0 - mx) + exp(margin_1 - mx) + exp(margin_2 - mx)) AS p_paid
      FROM shifted),
scored AS (SELECT *, (CASE WHEN p_denied >= p_document_request AND p_denied >= p_paid THEN 0
                           WHEN p_document_request >= p_paid THEN 1 ELSE 2 END)::INTEGER AS prediction FROM probs)
"""

PREDICT_FIXED_TREES_SQL = TREE_WALK_SQL + "SELECT * FROM scored"

LABELLED_SCORED_SQL = (
    TREE_WALK_SQL
    + """,
labelled AS (SELECT DISTINCT ON (claim_id) claim_id,
                    (CASE appealOutcome WHEN 'Denied' THEN 0 WHEN 'Document Request' THEN 1 WHEN 'Paid' THEN 2 END)::INTEGER AS actual
             FROM claims WHERE appealOutcome IN ('Denied', 'Document Request', 'Paid') ORDER BY claim_id),
ls AS (SELECT l.actual, s.* FROM labelled l JOIN scored s USING (claim_id)),
grid AS (SELECT a.range::INTEGER AS actual, b.range::INTEGER AS predicted FROM range(3) a, range(3) b),
cm AS (SELECT g.actual, g.predicted, count(ls.claim_id) AS n FROM grid g LEFT JOIN ls ON ls.actual = g.actual AND ls.prediction = g.predicted GROUP BY 1, 2),
pc AS (SELECT k.range::INTEGER AS c,
              (SELECT sum(n) FROM cm WHERE actual = k.range AND predicted = k.range) AS tp,
              (SELECT sum(n) FROM cm WHERE predicted = k.range) AS pred,
              (SELECT sum(n) FROM cm WHERE actual = k.range) AS support
       FROM range(3) k),
pr AS (SELECT c, support, CASE WHEN pred > 0 THEN tp / pred ELSE 0.0 END AS precision,
              CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall FROM pc),
f1 AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM pr)
"""
)


def labelled_scores(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    """Saved-tree scores of labelled claims, with their actual class code."""
    scored = tree_scores(spark, data_dir, keep=("appealOutcome", *keep))
    return scored.withColumn("actual", encode_outcome("appealOutcome")).where(F.col("actual").isNotNull())


def _confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(labelled_scores(spark, data_dir), "actual", "prediction")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims, correct predictions and accuracy of the saved tree model on labelled claims."""
    return metrics.accuracy(_confusion(spark, data_dir))


ACCURACY_SQL = LABELLED_SCORED_SQL + """
SELECT sum(n)::BIGINT AS n, sum(n) FILTER (WHERE actual = predicted)::BIGINT AS correct,
       sum(n) FILTER (WHERE actual = predicted) / sum(n) AS accuracy FROM cm
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All nine actual-by-predicted counts of the saved tree model, by class name."""
    cm = _confusion(spark, data_dir)
    return cm.select(decode_outcome("actual").alias("actual"), decode_outcome("predicted").alias("predicted"), "n")


_NAME_SQL = "CASE {0} WHEN 0 THEN 'Denied' WHEN 1 THEN 'Document Request' ELSE 'Paid' END"
CONFUSION_MATRIX_SQL = LABELLED_SCORED_SQL + f"""
SELECT {_NAME_SQL.format('actual')} AS actual, {_NAME_SQL.format('predicted')} AS predicted, n::BIGINT AS n FROM cm
"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class, with macro and weighted averages."""
    return metrics.classification_report(_confusion(spark, data_dir), OUTCOME_CLASSES)


CLASSIFICATION_REPORT_SQL = LABELLED_SCORED_SQL + f"""
SELECT {_NAME_SQL.format('c')} AS label, precision, recall, f1, support::BIGINT AS support FROM f1
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM f1
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support)::BIGINT FROM f1
"""


def macro_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean of the per-class F1 of the saved tree model."""
    return metrics.macro_f1(_confusion(spark, data_dir))


MACRO_F1_SQL = LABELLED_SCORED_SQL + "SELECT avg(f1) AS macro_f1 FROM f1"


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-weighted F1, plain and with balanced class weights on the claims."""
    from claimlens.operators.weights import with_class_weights

    scored = with_class_weights(labelled_scores(spark, data_dir), "actual", "_w")
    plain = metrics.confusion_counts(scored, "actual", "prediction").withColumn("kind", F.lit("weighted_f1"))
    balanced = metrics.confusion_counts(scored, "actual", "prediction", weight="_w").withColumn(
        "kind", F.lit("class_weighted_f1")
    )
    both = plain.withColumn("n", F.col("n").cast("double")).unionByName(balanced)
    values = metrics.weighted_f1_value(both, by=["kind"])
    return values.groupBy().pivot("kind", ["weighted_f1", "class_weighted_f1"]).agg(F.first("weighted_f1"))


WEIGHTED_F1_SQL = LABELLED_SCORED_SQL + """,
w AS (SELECT actual, (SELECT count(*) FROM ls) / (3.0 * count(*)) AS wt FROM ls GROUP BY actual),
wcm AS (SELECT cm.actual, cm.predicted, cm.n * coalesce(w.wt, 0) AS n FROM cm LEFT JOIN w USING (actual)),
wpc AS (SELECT k.range AS c,
               (SELECT sum(n) FROM wcm WHERE actual = k.range AND predicted = k.range) AS tp,
               (SELECT sum(n) FROM wcm WHERE predicted = k.range) AS pred,
               (SELECT sum(n) FROM wcm WHERE actual = k.range) AS support FROM range(3) k),
wpr AS (SELECT support, CASE WHEN pred > 0 THEN tp / pred ELSE 0.0 END AS p, CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS r FROM wpc),
wf AS (SELECT support, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0.0 END AS f FROM wpr)
SELECT (SELECT sum(f1 * support) / sum(support) FROM f1) AS weighted_f1,
       (SELECT sum(f * support) / sum(support) FROM wf) AS class_weighted_f1
"""


def one_vs_rest_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest AUC of the saved tree model per class, and their mean."""
    return metrics.one_vs_rest_auc(labelled_scores(spark, data_dir), "actual", PROBABILITY_NAMES)


ONE_VS_REST_AUC_SQL = LABELLED_SCORED_SQL + """,
lp AS (SELECT actual, 0 AS k, p_denied AS s FROM ls UNION ALL SELECT actual, 1, p_document_request FROM ls
       UNION ALL SELECT actual, 2, p_paid FROM ls),
rk AS (SELECT k, actual = k AS pos, rank() OVER (PARTITION BY k ORDER BY s) AS r,
              count(*) OVER (PARTITION BY k, s) AS ties FROM lp),
a AS (SELECT k, count_if(pos) AS P, count_if(NOT pos) AS N,
             sum(CASE WHEN pos THEN r + (ties - 1) / 2.0 ELSE 0 END) AS rank_sum FROM rk GROUP BY k),
auc AS (SELECT k::INTEGER AS class_index,
               CASE WHEN P > 0 AND N > 0 THEN (rank_sum - P * (P + 1) / 2.0) / (P * N) END AS auc FROM a)
SELECT * FROM auc UNION ALL SELECT NULL, avg(auc) FROM auc
"""


def score_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest ROC points of the saved tree model: tp, fp and rates at every distinct probability."""
    pts = metrics.roc_points(labelled_scores(spark, data_dir), "actual", PROBABILITY_NAMES)
    return pts.select("class_index", "threshold", "tp", "fp", "tpr", "fpr")


SCORE_CURVES_SQL = LABELLED_SCORED_SQL + """,
lp AS (SELECT actual, 0 AS k, p_denied AS s FROM ls UNION ALL SELECT actual, 1, p_document_request FROM ls
       UNION ALL SELECT actual, 2, p_paid FROM ls),
per_t AS (SELECT k, s, count_if(actual = k) AS pos, count_if(actual <> k) AS neg FROM lp GROUP BY k, s),
tot AS (SELECT k, sum(pos) AS P, sum(neg) AS N FROM per_t GROUP BY k),
c AS (SELECT k, s, sum(pos) OVER (PARTITION BY k ORDER BY s DESC) AS tp, sum(neg) OVER (PARTITION BY k ORDER BY s DESC) AS fp FROM per_t)
SELECT c.k::INTEGER AS class_index, c.s AS threshold, c.tp::BIGINT AS tp, c.fp::BIGINT AS fp,
       CASE WHEN tot.P > 0 THEN c.tp / tot.P END AS tpr, CASE WHEN tot.N > 0 THEN c.fp / tot.N END AS fpr
FROM c JOIN tot USING (k)
"""


def explain_predictions(spark: SparkSession, data_dir: str, attributions_out: str | None = None) -> DataFrame:
    """Exact tree Shapley attributions of every claim's three class margins to the eight features.

    They are written as a long table to ``attributions_out`` (by default a new
    folder under the checkpoint folder) and read from there.
    """
    claims = tables.claims(spark, data_dir)
    features = fixed_features_of(claims)
    trees = tree_ensemble.load_ensemble(tables.tree_models(spark, data_dir), TREE_MODEL_ID)
    path = attributions_out or scratch_path(spark, "attributions")
    explained = tree_ensemble.explain(features, trees, FIXED_FEATURES, classes=3)
    explained.write.parquet(path)
    return spark.read.schema(explained.schema).parquet(path)


def open_claim_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved models' eight features for every open claim, shares counted over the claims table.

    Open claims are stored once each (claim_id is their key), so no de-duplication is planned.
    """
    return fixed_features_of(tables.open_claims(spark, data_dir), stats_from=tables.claims(spark, data_dir), copies=False)


# Column names of the outcome report, as the appeal team reads it.
REPORT_COLUMNS = ["Predicted Outcome", "Prob: Denied", "Prob: Document Request", "Prob: Paid"]


def report_of(scored: DataFrame) -> DataFrame:
    """``claim_id`` and the report columns from scored rows (``prediction``, ``p_0`` .. ``p_2``)."""
    return scored.select(
        "claim_id",
        decode_outcome("prediction").alias(REPORT_COLUMNS[0]),
        *[F.format_number(F.col(f"p_{k}"), 3).alias(name) for k, name in enumerate(REPORT_COLUMNS[1:])],
    )


def outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every open claim: the saved tree model's predicted outcome by name and the three class
    probabilities as text with three decimals, ready to hand to the appeal team."""
    trees = tree_ensemble.load_ensemble(tables.tree_models(spark, data_dir), TREE_MODEL_ID)
    return report_of(tree_ensemble.score(open_claim_features(spark, data_dir), trees, classes=3))


def open_claims_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every open claim: the saved tree model's probabilities and prediction, and the feature
    that pushes the predicted class's margin up the most, with its Shapley value.

    The margins are rebuilt from the attributions (base plus the feature
    values add up to each class margin), so probabilities, prediction and
    top feature come out of one pass over the claims, one row per claim,
    with no shuffle of the attributions.
    """
    trees = tree_ensemble.load_ensemble(tables.tree_models(spark, data_dir), TREE_MODEL_ID)
    margins = tree_ensemble.explain_top(open_claim_features(spark, data_dir), trees, FIXED_FEATURES, classes=3)
    probs = tree_ensemble.softmax([F.col(f"margin_{k}") for k in range(3)])
    scored = margins.select("*", *[p.alias(n) for p, n in zip(probs, PROBABILITY_NAMES)])
    scored = scored.withColumn("prediction", tree_ensemble.argmax([F.col(n) for n in PROBABILITY_NAMES]))

    def pick(prefix: str):
        return F.element_at(F.array(*[F.col(f"{prefix}_{k}") for k in range(3)]), F.col("prediction") + 1)

    return scored.select(
        "claim_id", *PROBABILITY_NAMES, "prediction", pick("top").alias("top_feature"), pick("top_value").alias("top_attribution")
    )


def predict_ordinal_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score, ordinal class and class probabilities under the saved ordinal model."""
    features = fixed_features_of(tables.claims(spark, data_dir))
    scored = score_ordinal(features, tables.linear_models(spark, data_dir), ORDINAL_MODEL_ID)
    return scored.select(
        "claim_id", "score", "prediction", *[F.col(f"p_{k}").alias(n) for k, n in enumerate(PROBABILITY_NAMES)]
    )


_Z_SQL = "coalesce((CAST(f.{t} AS DOUBLE) - m.center) / m.scale, 0.0)"
_LINEAR_BASE_SQL = FIXED_MODEL_FEATURES_SQL.strip().replace(chr(10) + "SELECT c.claim_id", ", f AS (SELECT c.claim_id", 1) + ")"
_FEATURE_TERMS = ["totalCharges", "age", "documentType_freq", "carc_category_Contractual_Obligations",
                  "carc_category_Patient_Responsibility", "carc_category_Payer_Initiated_Adjustments",
                  "carc_category_Other_Adjustments", "insurance_freq_enc"]
_FEATURE_LONG_SQL = " UNION ALL ".join(
    f"SELECT claim_id, '{t}' AS term, CAST({t} AS DOUBLE) AS x FROM f" for t in _FEATURE_TERMS
)

PREDICT_ORDINAL_FIXED_SQL = _LINEAR_BASE_SQL + f""",
fl AS ({_FEATURE_LONG_SQL}),
m AS (SELECT DISTINCT * FROM linear_models WHERE model_id = 'appeal_ordinal_v1'),
s AS (SELECT fl.claim_id, sum(m.coefficient * coalesce((fl.x - m.center) / m.scale, 0.0)) AS score
      FROM fl JOIN m ON m.term = fl.term GROUP BY fl.claim_id),
th AS (SELECT max(coefficient) FILTER (WHERE class_index = 0) AS t0, max(coefficient) FILTER (WHERE class_index = 1) AS t1
       FROM m WHERE term = 'threshold')
SELECT s.claim_id, s.score, ((th.t0 < s.score)::INTEGER + (th.t1 < s.score)::INTEGER)::INTEGER AS prediction,
       1 / (1 + exp(-(th.t0 - s.score))) AS p_denied,
       1 / (1 + exp(-(th.t1 - s.score))) - 1 / (1 + exp(-(th.t0 - s.score))) AS p_document_request,
       1 - 1 / (1 + exp(-(th.t1 - s.score))) AS p_paid
FROM s, th
"""


def predict_softmax_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities and most probable class under the saved multinomial logistic model."""
    features = fixed_features_of(tables.claims(spark, data_dir))
    scored = score_softmax(features, tables.linear_models(spark, data_dir), SOFTMAX_MODEL_ID)
    return scored.select(
        "claim_id", *[F.col(f"p_{k}").alias(n) for k, n in enumerate(PROBABILITY_NAMES)], "prediction"
    )


PREDICT_SOFTMAX_FIXED_SQL = _LINEAR_BASE_SQL + f""",
fl AS ({_FEATURE_LONG_SQL}),
m AS (SELECT DISTINCT * FROM linear_models WHERE model_id = 'appeal_softmax_v1'),
mg AS (SELECT fl.claim_id, m.class_index, sum(m.coefficient * coalesce((fl.x - m.center) / m.scale, 0.0)) AS lin
       FROM fl JOIN m ON m.term = fl.term GROUP BY 1, 2),
b AS (SELECT class_index, coefficient AS b FROM m WHERE term = 'intercept'),
w AS (SELECT claim_id,
             max(lin + b) FILTER (WHERE class_index = 0) AS m0, max(lin + b) FILTER (WHERE class_index = 1) AS m1,
             max(lin + b) FILTER (WHERE class_index = 2) AS m2
      FROM mg JOIN b USING (class_index) GROUP BY claim_id),
x AS (SELECT *, greatest(m0, m1, m2) AS mx FROM w),
probs AS (SELECT claim_id, exp(m0 - mx) / (exp(m0 - mx) + exp(m1 - mx) + exp(m2 - mx)) AS p_denied,
             exp(m1 - mx) / (exp(m0 - mx) + exp(m1 - mx) + exp(m2 - mx)) AS p_document_request,
             exp(m2 - mx) / (exp(m0 - mx) + exp(m1 - mx) + exp(m2 - mx)) AS p_paid FROM x)
SELECT *, (CASE WHEN p_denied >= p_document_request AND p_denied >= p_paid THEN 0
               WHEN p_document_request >= p_paid THEN 1 ELSE 2 END)::INTEGER AS prediction FROM probs
"""
