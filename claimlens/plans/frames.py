"""Model frames: the feature sets each modelling job reads, one row per claim.

The builders take the claims DataFrame so workflows can reuse them on any
table; the ``(spark, data_dir)`` jobs read the claims table of a folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions import ages
from claimlens.functions.codes import (
    MODEL_FLAG_CATEGORIES,
    UNKNOWN,
    carc_category_basic,
    category_indicators,
    indicator_name,
    present_number,
)
from claimlens.operators.encoding import category_shares, fill_with, frequency_encode, mean_std, zscore
from claimlens.operators.rows import labelled_claims, one_per_claim
from claimlens.operators.stages import UnitDeviationScaler
from claimlens.sources import tables

FLAG_COLUMNS = [indicator_name(c) for c in MODEL_FLAG_CATEGORIES]

# Feature order of the saved tree and linear models.
FIXED_FEATURES = ["totalCharges", "age", "insurance_freq_enc", "documentType_freq"] + FLAG_COLUMNS

# Feature order of the ordinal job (no payer frequency).
ORDINAL_FEATURES = ["totalCharges", "age", "documentType_freq"] + FLAG_COLUMNS

BOOSTING_FEATURES = ["totalCharges", "age", "insurance_freq_enc"]

EXPLAINED_FEATURES = ["insuranceName_freq", "initialcarccode_freq", "totalCharges", "age"]

# Raw claims columns the forest features are built from.
FOREST_RAW = ["insuranceName", "initialcarccode", "dob", "totalCharges"]


def _flags() -> list:
    return [c.alias(n) for n, c in category_indicators(carc_category_basic("initialcarccode"), MODEL_FLAG_CATEGORIES).items()]


def fixed_features_of(
    claims: DataFrame, keep: Sequence[str] = (), stats_from: DataFrame | None = None, copies: bool = True,
    shares: dict[str, tuple[DataFrame, int]] | None = None,
) -> DataFrame:
    """The eight features read by the saved models, one row per claim (plus ``keep`` columns).

    Payer and document shares are counted over ``stats_from`` (default: the
    given claims), so claims still waiting for an outcome can be encoded with
    the shares of the claims table the models learned from. ``copies=False``
    states that no claim is stored twice, which saves the de-duplicating shuffle.
    ``shares`` are those of :func:`fixed_shares`, for frames encoded again and again.
    """
    shares = shares or {}
    counted = claims if stats_from is None else stats_from
    needed = ["claim_id", "totalCharges", "dob", "insuranceName", "documentType", "initialcarccode", *keep]
    rows = claims.select(*dict.fromkeys(needed))
    rows = one_per_claim(rows) if copies else rows
    rows = frequency_encode(rows, "insuranceName", "insurance_freq_enc", counted=counted, missing_value=0.0, shares=shares.get("insuranceName"))
    rows = frequency_encode(rows, "documentType", "documentType_freq", counted=counted, missing_value=0.0, shares=shares.get("documentType"))
    return rows.select(
        "claim_id",
        present_number("totalCharges").alias("totalCharges"),
        ages.age_floor("dob").alias("age"),
        "insurance_freq_enc",
        "documentType_freq",
        *_flags(),
        *keep,
    )


def fixed_shares(counted: DataFrame) -> dict[str, tuple[DataFrame, int]]:
    """Payer and document shares for :func:`fixed_features_of`, counted over all rows of ``counted``."""
    names = {"insuranceName": "insurance_freq_enc", "documentType": "documentType_freq"}
    return {column: category_shares(counted.select(column), column, out) for column, out in names.items()}


def fixed_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charges, age, payer and document frequency, and four reason-category flags per claim."""
    return fixed_features_of(tables.claims(spark, data_dir))


_PREFIX_SQL = "CASE WHEN initialcarccode IS NULL OR initialcarccode IN ('', '-') THEN 'Unknown' ELSE split_part(initialcarccode, '-', 1) END"
_FLAGS_SQL = ", ".join(
    f"(CASE WHEN ({_PREFIX_SQL}) = '{p}' THEN 1 ELSE 0 END)::INTEGER AS carc_category_{name.replace(' ', '_')}"
    for p, name in [("CO", "Contractual Obligations"), ("PR", "Patient Responsibility"), ("PI", "Payer Initiated Adjustments"), ("OA", "Other Adjustments")]
)
_CLAIMS_ONCE = "(SELECT DISTINCT ON (claim_id) * FROM claims ORDER BY claim_id)"
_CODE_SQL = "(CASE appealOutcome WHEN 'Denied' THEN 0 WHEN 'Document Request' THEN 1 WHEN 'Paid' THEN 2 END)::INTEGER"

FIXED_MODEL_FEATURES_SQL = f"""
WITH p AS (SELECT insuranceName, count(*) / (SELECT count(*) FROM claims) AS v FROM claims WHERE insuranceName IS NOT NULL GROUP BY 1),
     d AS (SELECT documentType, count(*) / (SELECT count(*) FROM claims) AS v FROM claims WHERE documentType IS NOT NULL GROUP BY 1)
SELECT c.claim_id, CASE WHEN isnan(c.totalCharges) THEN NULL ELSE c.totalCharges END AS totalCharges,
       floor((DATE '2026-01-01' - c.dob) / 365.25)::BIGINT AS age,
       coalesce(p.v, 0.0) AS insurance_freq_enc, coalesce(d.v, 0.0) AS documentType_freq, {_FLAGS_SQL}
FROM {_CLAIMS_ONCE} c LEFT JOIN p USING (insuranceName) LEFT JOIN d USING (documentType)
"""


def boosting_frame_of(claims: DataFrame, stats_from: DataFrame | None = None) -> DataFrame:
    """Charges (missing 0), age (missing 0), payer share of all rows (null 0) and class code.

    Shares are counted over ``stats_from`` (default: all claims rows), so a
    model can take them from its training claims only.
    """
    rows = labelled_claims(claims, ["totalCharges", "dob", "insuranceName"])
    counted = claims if stats_from is None else stats_from
    rows = frequency_encode(rows, "insuranceName", "insurance_freq_enc", counted=counted, missing_value=0.0)
    return rows.select(
        "claim_id",
        fill_with(F.col("totalCharges"), 0.0).alias("totalCharges"),
        F.coalesce(ages.age_floor("dob"), F.lit(0)).cast("bigint").alias("age"),
        "insurance_freq_enc",
        "appealOutcome_encoded",
    )


def boosting_model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The oversampled boosting job's frame: charges, age, payer frequency and class code."""
    return boosting_frame_of(tables.claims(spark, data_dir))


BOOSTING_MODEL_FRAME_SQL = f"""
WITH p AS (SELECT insuranceName, count(*) / (SELECT count(*) FROM claims) AS v FROM claims WHERE insuranceName IS NOT NULL GROUP BY 1)
SELECT c.claim_id, CASE WHEN c.totalCharges IS NULL OR isnan(c.totalCharges) THEN 0.0 ELSE c.totalCharges END AS totalCharges,
       coalesce(floor((DATE '2026-01-01' - c.dob) / 365.25), 0)::BIGINT AS age,
       coalesce(p.v, 0.0) AS insurance_freq_enc, {_CODE_SQL} AS appealOutcome_encoded
FROM {_CLAIMS_ONCE} c LEFT JOIN p USING (insuranceName)
WHERE c.appealOutcome IN ('Denied', 'Document Request', 'Paid')
"""


def ordinal_frame_of(claims: DataFrame, stats_from: DataFrame | None = None) -> DataFrame:
    """Charges and age (missing stays null), document share (null 0), four flags and class code."""
    rows = labelled_claims(claims, ["totalCharges", "dob", "documentType", "initialcarccode"])
    counted = claims if stats_from is None else stats_from
    rows = frequency_encode(rows, "documentType", "documentType_freq", counted=counted, missing_value=0.0)
    return rows.select(
        "claim_id",
        present_number("totalCharges").alias("totalCharges"),
        ages.age_floor("dob").alias("age"),
        "documentType_freq",
        *_flags(),
        "appealOutcome_encoded",
    )


def ordinal_model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordinal job's frame: charges, age, document frequency, four flags and class code."""
    return ordinal_frame_of(tables.claims(spark, data_dir))


ORDINAL_MODEL_FRAME_SQL = f"""
WITH d AS (SELECT documentType, count(*) / (SELECT count(*) FROM claims) AS v FROM claims WHERE documentType IS NOT NULL GROUP BY 1)
SELECT c.claim_id, CASE WHEN isnan(c.totalCharges) THEN NULL ELSE c.totalCharges END AS totalCharges,
       floor((DATE '2026-01-01' - c.dob) / 365.25)::BIGINT AS age,
       coalesce(d.v, 0.0) AS documentType_freq, {_FLAGS_SQL}, {_CODE_SQL} AS appealOutcome_encoded
FROM {_CLAIMS_ONCE} c LEFT JOIN d USING (documentType)
WHERE c.appealOutcome IN ('Denied', 'Document Request', 'Paid')
"""


@dataclass
class ExplainedStatistics:
    """What the explained job's features take from the claims a model is fitted on."""

    shares: dict[str, tuple[DataFrame, int]]  # per category column, see category_shares
    scales: dict[str, tuple[float | None, float | None]]  # mean and deviation per number


EXPLAINED_CATEGORIES = {"insuranceName": "insuranceName_freq", "initialcarccode": "initialcarccode_freq"}


def explained_statistics(fit: DataFrame) -> ExplainedStatistics:
    """Payer and code shares among present values, and the scales of charges and age."""
    shares = {column: category_shares(fit.select(column), column, out, over="non_null") for column, out in EXPLAINED_CATEGORIES.items()}
    numbers = fit.withColumn("age", ages.age_year_or_zero("dob").cast("double"))
    return ExplainedStatistics(shares, mean_std(numbers, ["totalCharges", "age"], ddof=0))


def explained_features_of(rows: DataFrame, statistics: ExplainedStatistics, keep: Sequence[str] = ()) -> DataFrame:
    """The explained job's four features for any claims, under the statistics of a model's training claims."""
    for column, out in EXPLAINED_CATEGORIES.items():
        rows = frequency_encode(rows, column, out, missing_value=0.0, shares=statistics.shares[column])
    numbers = {"totalCharges": F.col("totalCharges"), "age": ages.age_year_or_zero("dob").cast("double")}
    scaled = [F.coalesce(zscore(value, *statistics.scales[name]), F.lit(0.0)).alias(name) for name, value in numbers.items()]
    return rows.select("claim_id", *EXPLAINED_CATEGORIES.values(), *scaled, *keep)


def explained_frame_of(claims: DataFrame, stats_from: DataFrame | None = None) -> DataFrame:
    """Payer and code shares among present values, z-scored charges and age, and label.

    Every statistic is taken over the labelled claims themselves, or over the
    labelled claims of ``stats_from`` when given (a model's training claims).
    """
    needed = ["insuranceName", "initialcarccode", "totalCharges", "dob"]
    rows = labelled_claims(claims, needed)
    fit = rows if stats_from is None else labelled_claims(stats_from, needed)
    features = explained_features_of(rows, explained_statistics(fit), keep=["appealOutcome_encoded"])
    return features.withColumnRenamed("appealOutcome_encoded", "label")


def explained_model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The explained boosting job's frame: payer and code frequency, z-scored charges and age, label."""
    return explained_frame_of(tables.claims(spark, data_dir))


EXPLAINED_MODEL_FRAME_SQL = f"""
WITH l AS (SELECT *, CASE WHEN isnan(totalCharges) THEN NULL ELSE totalCharges END AS ch,
                  coalesce(2026 - year(dob), 0)::DOUBLE AS a, {_CODE_SQL} AS label
           FROM {_CLAIMS_ONCE} WHERE appealOutcome IN ('Denied', 'Document Request', 'Paid')),
     p AS (SELECT insuranceName, count(*) / (SELECT count(insuranceName) FROM l) AS v FROM l WHERE insuranceName IS NOT NULL GROUP BY 1),
     k AS (SELECT initialcarccode, count(*) / (SELECT count(initialcarccode) FROM l) AS v FROM l WHERE initialcarccode IS NOT NULL GROUP BY 1),
     s AS (SELECT avg(ch) AS mc, stddev_pop(ch) AS sc, avg(a) AS ma, stddev_pop(a) AS sa FROM l)
SELECT l.claim_id, coalesce(p.v, 0.0) AS insuranceName_freq, coalesce(k.v, 0.0) AS initialcarccode_freq,
       CASE WHEN l.ch IS NULL THEN 0.0 WHEN s.sc = 0 THEN 0.0 ELSE (l.ch - s.mc) / s.sc END AS totalCharges,
       CASE WHEN s.sa = 0 THEN 0.0 ELSE (l.a - s.ma) / s.sa END AS age, l.label
FROM l CROSS JOIN s LEFT JOIN p USING (insuranceName) LEFT JOIN k USING (initialcarccode)
"""


# ---------------------------------------------------------------- distributed forest features

def forest_feature_pipeline() -> Pipeline:
    """Index payer and code by count, mean-fill and scale age and charges, assemble the vector.

    Expects columns insuranceName, initialcarccode (nulls already read as
    'Unknown'), age and totalCharges as doubles; produces ``features``.
    """
    return Pipeline(
        stages=[
            StringIndexer(
                inputCols=["insuranceName", "initialcarccode"],
                outputCols=["insuranceName_index", "initialcarccode_index"],
                handleInvalid="keep",
                stringOrderType="frequencyDesc",
            ),
            Imputer(inputCols=["age", "totalCharges"], outputCols=["age_filled", "totalCharges_filled"], strategy="mean"),
            UnitDeviationScaler(inputCols=["age_filled", "totalCharges_filled"], outputCols=["age_scaled", "totalCharges_scaled"]),
            VectorAssembler(inputCols=["age_scaled", "totalCharges_scaled"], outputCol="scaled_numeric"),
            VectorAssembler(
                inputCols=["insuranceName_index", "initialcarccode_index", "scaled_numeric"], outputCol="features"
            ),
        ]
    )


def forest_inputs(claims: DataFrame) -> DataFrame:
    """Raw forest inputs per claim: payer, code ('Unknown' when null), calendar-year age, charges."""
    return claims.select(
        "claim_id",
        "insuranceName",
        F.coalesce("initialcarccode", F.lit(UNKNOWN)).alias("initialcarccode"),
        ages.age_calendar_year("dob").cast("double").alias("age"),
        present_number("totalCharges").alias("totalCharges"),
        *[c for c in claims.columns if c in ("appealOutcome", "appealOutcome_encoded")],
    )


def forest_vectors_of(claims: DataFrame) -> tuple[DataFrame, PipelineModel]:
    """Fitted feature vectors and frequency-ordered labels of labelled claims."""
    rows = forest_inputs(labelled_claims(claims, FOREST_RAW))
    model = Pipeline(
        stages=forest_feature_pipeline().getStages()
        + [StringIndexer(inputCol="appealOutcome", outputCol="label", stringOrderType="frequencyDesc")]
    ).fit(rows)
    return model.transform(rows), model


def forest_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vector and frequency-ordered label of every labelled claim."""
    out, _ = forest_vectors_of(tables.claims(spark, data_dir))
    return out.select("claim_id", vector_to_array("features").alias("features"), F.col("label").cast("double"))


FOREST_FEATURE_VECTORS_SQL = f"""
WITH l AS (SELECT claim_id, insuranceName, coalesce(initialcarccode, 'Unknown') AS code,
                  (2026 - year(dob))::DOUBLE AS age, CASE WHEN isnan(totalCharges) THEN NULL ELSE totalCharges END AS ch,
                  appealOutcome
           FROM {_CLAIMS_ONCE} WHERE appealOutcome IN ('Denied', 'Document Request', 'Paid')),
     p AS (SELECT insuranceName, (row_number() OVER (ORDER BY count(*) DESC, insuranceName) - 1)::DOUBLE AS i FROM l WHERE insuranceName IS NOT NULL GROUP BY 1),
     k AS (SELECT code, (row_number() OVER (ORDER BY count(*) DESC, code) - 1)::DOUBLE AS i FROM l GROUP BY 1),
     y AS (SELECT appealOutcome, (row_number() OVER (ORDER BY count(*) DESC, appealOutcome) - 1)::DOUBLE AS label FROM l GROUP BY 1),
     m AS (SELECT avg(age) AS ma, avg(ch) AS mc FROM l),
     f AS (SELECT l.*, coalesce(l.age, m.ma) AS af, coalesce(l.ch, m.mc) AS cf FROM l, m),
     s AS (SELECT stddev_samp(af) AS sa, stddev_samp(cf) AS sc FROM f)
SELECT f.claim_id,
       [coalesce(p.i, (SELECT count(*) FROM p)), k.i,
        CASE WHEN s.sa = 0 THEN f.af ELSE f.af / s.sa END, CASE WHEN s.sc = 0 THEN f.cf ELSE f.cf / s.sc END] AS features,
       y.label
FROM f CROSS JOIN s LEFT JOIN p USING (insuranceName) JOIN k USING (code) JOIN y USING (appealOutcome)
"""


def feature_transform_replay(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit the forest feature transforms on labelled claims, save them, reload and score open claims.

    Open claims never influence the fit: unseen payers and codes get the
    extra index, missing numbers the fitted means.
    """
    from claimlens.session import scratch_path

    labelled = forest_inputs(labelled_claims(tables.claims(spark, data_dir), FOREST_RAW))
    fitted = forest_feature_pipeline().fit(labelled)
    path = model_path or scratch_path(spark, "forest-features")
    fitted.write().save(path)
    reloaded = PipelineModel.load(path)
    opened = tables.open_claims(spark, data_dir).select("claim_id", *FOREST_RAW)
    scored = reloaded.transform(forest_inputs(one_per_claim(opened)))
    return scored.select("claim_id", vector_to_array("features").alias("features"))


FEATURE_TRANSFORM_REPLAY_SQL = f"""
WITH l AS (SELECT claim_id, insuranceName, coalesce(initialcarccode, 'Unknown') AS code,
                  (2026 - year(dob))::DOUBLE AS age, CASE WHEN isnan(totalCharges) THEN NULL ELSE totalCharges END AS ch
           FROM {_CLAIMS_ONCE} WHERE appealOutcome IN ('Denied', 'Document Request', 'Paid')),
     p AS (SELECT insuranceName, (row_number() OVER (ORDER BY count(*) DESC, insuranceName) - 1)::DOUBLE AS i FROM l WHERE insuranceName IS NOT NULL GROUP BY 1),
     k AS (SELECT code, (row_number() OVER (ORDER BY count(*) DESC, code) - 1)::DOUBLE AS i FROM l GROUP BY 1),
     m AS (SELECT avg(age) AS ma, avg(ch) AS mc FROM l),
     s AS (SELECT stddev_samp(coalesce(l.age, m.ma)) AS sa, stddev_samp(coalesce(l.ch, m.mc)) AS sc FROM l, m),
     o AS (SELECT claim_id, insuranceName, coalesce(initialcarccode, 'Unknown') AS code,
                  (2026 - year(dob))::DOUBLE AS age, CASE WHEN isnan(totalCharges) THEN NULL ELSE totalCharges END AS ch
           FROM open_claims)
SELECT o.claim_id,
       [coalesce(p.i, (SELECT count(*) FROM p)), coalesce(k.i, (SELECT count(*) FROM k)),
        coalesce(o.age, m.ma) / CASE WHEN s.sa = 0 THEN 1.0 ELSE s.sa END,
        coalesce(o.ch, m.mc) / CASE WHEN s.sc = 0 THEN 1.0 ELSE s.sc END] AS features
FROM o CROSS JOIN s CROSS JOIN m LEFT JOIN p USING (insuranceName) LEFT JOIN k USING (code)
"""
