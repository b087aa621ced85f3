"""Feature-engineering jobs: reason codes, outcome codes, ages, fills,
frequency encodings, category indices, scaling and class weights.

Each job returns one row per claim (repeated rows collapse to one) unless it
says otherwise; statistics are taken over every stored claims row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.functions import ages
from claimlens.functions.codes import (
    ALL_CATEGORIES,
    UNKNOWN,
    carc_category,
    carc_category_basic,
    carc_prefix,
    category_indicators,
    code_missing,
    decode_outcome,
    encode_outcome,
    present_number,
)
from claimlens.functions.intake_text import parse_date_text
from claimlens.operators.encoding import fill_with, frequency_encode, mean_std, unit_scale, zscore
from claimlens.operators.lookup import attach
from claimlens.operators.rows import labelled_claims, one_per_claim
from claimlens.sources import tables

# Identifiers and personal data that no model may read.
NON_MODEL_COLUMNS = [
    "facilityId",
    "patientControlNumber",
    "firstName",
    "lastName",
    "gender",
    "facilityState",
    "initialclaimStatus",
]

_PREFIX_SQL = "CASE WHEN initialcarccode IS NULL OR initialcarccode IN ('', '-') THEN 'Unknown' ELSE split_part(initialcarccode, '-', 1) END"
_CATEGORY_SQL = f"""CASE ({_PREFIX_SQL}) WHEN 'CO' THEN 'Contractual Obligations' WHEN 'PR' THEN 'Patient Responsibility'
  WHEN 'PI' THEN 'Payer Initiated Adjustments' WHEN 'OA' THEN 'Other Adjustments'
  WHEN 'CR' THEN 'Correction and Reversal' ELSE 'Unknown' END"""
_CATEGORY_BASIC_SQL = f"""CASE ({_PREFIX_SQL}) WHEN 'CO' THEN 'Contractual Obligations' WHEN 'PR' THEN 'Patient Responsibility'
  WHEN 'PI' THEN 'Payer Initiated Adjustments' WHEN 'OA' THEN 'Other Adjustments' ELSE 'Unknown' END"""
_CODE_SQL = "(CASE appealOutcome WHEN 'Denied' THEN 0 WHEN 'Document Request' THEN 1 WHEN 'Paid' THEN 2 END)::INTEGER"
_CLAIMS_ONCE = "(SELECT DISTINCT ON (claim_id) * FROM claims ORDER BY claim_id)"


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns by name ignoring case; names absent from the frame are ignored."""
    wanted = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in wanted])


def model_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims rows without identifiers and personal data."""
    return drop_columns(tables.claims(spark, data_dir), NON_MODEL_COLUMNS)


MODEL_COLUMNS_SQL = "SELECT claim_id, dob, insuranceName, initialcarccode, documentType, totalCharges, appealOutcome FROM claims"


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payer null -> 'unknown', code null -> 'Unknown', charges null or NaN -> 0."""
    cols = ["claim_id", "insuranceName", "initialcarccode", "documentType", "totalCharges", "appealOutcome"]
    df = one_per_claim(tables.claims(spark, data_dir).select(*cols))
    return df.select(
        "claim_id",
        F.coalesce("insuranceName", F.lit("unknown")).alias("insuranceName"),
        F.coalesce("initialcarccode", F.lit(UNKNOWN)).alias("initialcarccode"),
        "documentType",
        fill_with(F.col("totalCharges"), 0.0).alias("totalCharges"),
        "appealOutcome",
    )


FILL_MISSING_SQL = f"""
SELECT claim_id, coalesce(insuranceName, 'unknown') AS insuranceName, coalesce(initialcarccode, 'Unknown') AS initialcarccode,
       documentType, CASE WHEN totalCharges IS NULL OR isnan(totalCharges) THEN 0.0 ELSE totalCharges END AS totalCharges,
       appealOutcome
FROM {_CLAIMS_ONCE}
"""


def carc_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reason-code missing flag, prefix, and five- and four-category variants."""
    df = one_per_claim(tables.claims(spark, data_dir).select("claim_id", "initialcarccode"))
    return df.select(
        "claim_id",
        code_missing("initialcarccode").alias("code_missing"),
        carc_prefix("initialcarccode").alias("carc_prefix"),
        carc_category("initialcarccode").alias("carc_category"),
        carc_category_basic("initialcarccode").alias("carc_category_basic"),
    )


CARC_FEATURES_SQL = f"""
SELECT claim_id, (initialcarccode IS NULL OR initialcarccode IN ('', '-')) AS code_missing,
       {_PREFIX_SQL} AS carc_prefix, {_CATEGORY_SQL} AS carc_category, {_CATEGORY_BASIC_SQL} AS carc_category_basic
FROM {_CLAIMS_ONCE}
"""


def carc_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six 0/1 category indicators per claim; exactly one is 1."""
    df = one_per_claim(tables.claims(spark, data_dir).select("claim_id", "initialcarccode"))
    flags = category_indicators(carc_category("initialcarccode"), ALL_CATEGORIES)
    return df.select("claim_id", *[c.alias(n) for n, c in flags.items()])


CARC_ONE_HOT_SQL = (
    "SELECT claim_id, "
    + ", ".join(
        f"(CASE WHEN ({_CATEGORY_SQL}) = '{c}' THEN 1 ELSE 0 END)::INTEGER AS carc_category_{c.replace(' ', '_')}"
        for c in ALL_CATEGORIES
    )
    + f" FROM {_CLAIMS_ONCE}"
)


def outcome_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome class code (exact names only) and the name decoded back from it."""
    df = one_per_claim(tables.claims(spark, data_dir).select("claim_id", "appealOutcome"))
    code = encode_outcome("appealOutcome")
    return df.select("claim_id", code.alias("appealOutcome_encoded"), decode_outcome(code).alias("outcome_name"))


OUTCOME_CODES_SQL = f"""
SELECT claim_id, {_CODE_SQL} AS appealOutcome_encoded,
       CASE WHEN appealOutcome IN ('Denied', 'Document Request', 'Paid') THEN appealOutcome END AS outcome_name
FROM {_CLAIMS_ONCE}
"""


def age_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age on the reference date by all five formulas."""
    df = one_per_claim(tables.claims(spark, data_dir).select("claim_id", "dob"))
    return df.select(
        "claim_id",
        ages.age_calendar_year("dob").alias("age_calendar_year"),
        ages.age_floor("dob").alias("age_floor"),
        ages.age_truncated("dob").alias("age_truncated"),
        ages.age_days_365("dob").alias("age_days_365"),
        ages.age_year_or_zero("dob").alias("age_year_or_zero"),
    )


AGE_VARIANTS_SQL = f"""
SELECT claim_id, (2026 - year(dob))::INTEGER AS age_calendar_year,
       floor((DATE '2026-01-01' - dob) / 365.25)::BIGINT AS age_floor,
       trunc((DATE '2026-01-01' - dob) / 365.25)::INTEGER AS age_truncated,
       floor((DATE '2026-01-01' - dob) / 365.0)::BIGINT AS age_days_365,
       coalesce(2026 - year(dob), 0)::INTEGER AS age_year_or_zero
FROM {_CLAIMS_ONCE}
"""


def parse_intake_dob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Birth-date text of every intake record, parsed where it names a real date."""
    df = one_per_claim(tables.intake(spark, data_dir).select("record_id", "dob"), key="record_id")
    return df.select("record_id", "dob", parse_date_text("dob").alias("dob_parsed"))


PARSE_INTAKE_DOB_SQL = """
WITH r AS (SELECT DISTINCT ON (record_id) record_id, dob, trim(dob) AS t FROM claim_intake ORDER BY record_id)
SELECT record_id, dob,
       CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(t, '%Y-%m-%d')::DATE
            WHEN regexp_full_match(t, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(t, '%m/%d/%Y')::DATE
            WHEN regexp_full_match(t, '[0-9]{8}') THEN try_strptime(t, '%Y%m%d')::DATE END AS dob_parsed
FROM r
"""


# ---------------------------------------------------------------- frequency encodings

def freq_encode_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payer and code shares of all rows after nulls become 'unknown'."""
    all_rows = tables.claims(spark, data_dir).select("claim_id", "insuranceName", "initialcarccode")
    df = one_per_claim(all_rows)
    for c in ["insuranceName", "initialcarccode"]:
        df = frequency_encode(df, c, counted=all_rows, over="all", fill_token="unknown")
    return df.select("claim_id", "insuranceName_freq", "initialcarccode_freq")


FREQ_ENCODE_FILLED_SQL = f"""
WITH f AS (SELECT claim_id, coalesce(insuranceName, 'unknown') AS p, coalesce(initialcarccode, 'unknown') AS c FROM claims),
     n AS (SELECT count(*) AS n FROM f),
     pf AS (SELECT p, count(*) / (SELECT n FROM n) AS v FROM f GROUP BY p),
     cf AS (SELECT c, count(*) / (SELECT n FROM n) AS v FROM f GROUP BY c)
SELECT DISTINCT f.claim_id, pf.v AS insuranceName_freq, cf.v AS initialcarccode_freq
FROM f JOIN pf USING (p) JOIN cf USING (c)
"""


def freq_encode_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document-type share of all rows; a null type gets null."""
    all_rows = tables.claims(spark, data_dir).select("claim_id", "documentType")
    df = frequency_encode(one_per_claim(all_rows), "documentType", counted=all_rows, over="all")
    return df.select("claim_id", "documentType_freq")


FREQ_ENCODE_ROWS_SQL = f"""
WITH d AS (SELECT documentType, count(*) / (SELECT count(*) FROM claims) AS v FROM claims WHERE documentType IS NOT NULL GROUP BY 1)
SELECT c.claim_id, d.v AS documentType_freq FROM {_CLAIMS_ONCE} c LEFT JOIN d USING (documentType)
"""


def freq_encode_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payer share of all rows (null rows in the denominator); a null payer gets null."""
    all_rows = tables.claims(spark, data_dir).select("claim_id", "insuranceName")
    df = frequency_encode(one_per_claim(all_rows), "insuranceName", out="insurance_freq_enc", counted=all_rows)
    return df.select("claim_id", "insurance_freq_enc")


FREQ_ENCODE_PAYER_SQL = f"""
WITH d AS (SELECT insuranceName, count(*) / (SELECT count(*) FROM claims) AS v FROM claims WHERE insuranceName IS NOT NULL GROUP BY 1)
SELECT c.claim_id, d.v AS insurance_freq_enc FROM {_CLAIMS_ONCE} c LEFT JOIN d USING (insuranceName)
"""


def freq_encode_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payer and code shares among present values; missing values score 0."""
    all_rows = tables.claims(spark, data_dir).select("claim_id", "insuranceName", "initialcarccode")
    df = one_per_claim(all_rows)
    for c in ["insuranceName", "initialcarccode"]:
        df = frequency_encode(df, c, counted=all_rows, over="non_null", missing_value=0.0)
    return df.select("claim_id", "insuranceName_freq", "initialcarccode_freq")


FREQ_ENCODE_NON_NULL_SQL = f"""
WITH p AS (SELECT insuranceName, count(*) / (SELECT count(insuranceName) FROM claims) AS v FROM claims WHERE insuranceName IS NOT NULL GROUP BY 1),
     k AS (SELECT initialcarccode, count(*) / (SELECT count(initialcarccode) FROM claims) AS v FROM claims WHERE initialcarccode IS NOT NULL GROUP BY 1)
SELECT c.claim_id, coalesce(p.v, 0.0) AS insuranceName_freq, coalesce(k.v, 0.0) AS initialcarccode_freq
FROM {_CLAIMS_ONCE} c LEFT JOIN p USING (insuranceName) LEFT JOIN k USING (initialcarccode)
"""


# ---------------------------------------------------------------- category indices

def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payer and code indices, most frequent first; missing or unseen values get the next index.

    Fitted with MLlib's ``StringIndexer`` (frequency order, ties by value), which
    keeps the learned labels in a model that can be saved and replayed.
    """
    from pyspark.ml.feature import StringIndexer

    all_rows = tables.claims(spark, data_dir).select(
        "claim_id", "insuranceName", F.coalesce("initialcarccode", F.lit(UNKNOWN)).alias("initialcarccode")
    )
    indexer = StringIndexer(
        inputCols=["insuranceName", "initialcarccode"],
        outputCols=["insuranceName_index", "initialcarccode_index"],
        handleInvalid="keep",
        stringOrderType="frequencyDesc",
    ).fit(all_rows)
    return indexer.transform(one_per_claim(all_rows)).select("claim_id", "insuranceName_index", "initialcarccode_index")


INDEX_CATEGORIES_SQL = f"""
WITH p AS (SELECT insuranceName, (row_number() OVER (ORDER BY count(*) DESC, insuranceName) - 1)::DOUBLE AS i
           FROM claims WHERE insuranceName IS NOT NULL GROUP BY 1),
     k AS (SELECT coalesce(initialcarccode, 'Unknown') AS code, (row_number() OVER (ORDER BY count(*) DESC, coalesce(initialcarccode, 'Unknown')) - 1)::DOUBLE AS i
           FROM claims GROUP BY 1)
SELECT c.claim_id, coalesce(p.i, (SELECT count(*) FROM p))::DOUBLE AS insuranceName_index,
       coalesce(k.i, (SELECT count(*) FROM k))::DOUBLE AS initialcarccode_index
FROM {_CLAIMS_ONCE} c LEFT JOIN p USING (insuranceName) LEFT JOIN k ON k.code = coalesce(c.initialcarccode, 'Unknown')
"""


def _rank_labels(all_rows: DataFrame, order: str) -> DataFrame:
    """Distinct non-null outcome values with their index (a window over the label values only)."""
    counts = all_rows.where(F.col("appealOutcome").isNotNull()).groupBy("appealOutcome").agg(F.count(F.lit(1)).alias("n"))
    if order == "frequency":
        w = Window.orderBy(F.col("n").desc(), F.col("appealOutcome").asc())
    else:
        w = Window.orderBy(F.col("appealOutcome").asc())
    return counts.select("appealOutcome", (F.row_number().over(w) - 1).alias("label"))


def index_label_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome index by class size (largest 0), ties by value; null stays null."""
    all_rows = tables.claims(spark, data_dir).select("claim_id", "appealOutcome")
    labels = _rank_labels(all_rows, "frequency")
    df = attach(one_per_claim(all_rows), labels, "appealOutcome")
    return df.select("claim_id", F.col("label").cast("double"))


INDEX_LABEL_BY_FREQUENCY_SQL = f"""
WITH l AS (SELECT appealOutcome, (row_number() OVER (ORDER BY count(*) DESC, appealOutcome) - 1)::DOUBLE AS label
           FROM claims WHERE appealOutcome IS NOT NULL GROUP BY 1)
SELECT c.claim_id, l.label FROM {_CLAIMS_ONCE} c LEFT JOIN l USING (appealOutcome)
"""


def index_label_alphabetical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome index in binary text order; null stays null."""
    all_rows = tables.claims(spark, data_dir).select("claim_id", "appealOutcome")
    labels = _rank_labels(all_rows, "alphabetical")
    df = attach(one_per_claim(all_rows), labels, "appealOutcome")
    return df.select("claim_id", F.col("label").cast("int"))


INDEX_LABEL_ALPHABETICAL_SQL = f"""
WITH l AS (SELECT appealOutcome, (row_number() OVER (ORDER BY appealOutcome) - 1)::INTEGER AS label
           FROM (SELECT DISTINCT appealOutcome FROM claims WHERE appealOutcome IS NOT NULL))
SELECT c.claim_id, l.label FROM {_CLAIMS_ONCE} c LEFT JOIN l USING (appealOutcome)
"""


# ---------------------------------------------------------------- scaling and imputation

def scale_unit_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charges and calendar-year age divided by their sample deviation, uncentred."""
    all_rows = tables.claims(spark, data_dir).select(
        "claim_id", "totalCharges", ages.age_calendar_year("dob").alias("age")
    )
    stats = mean_std(all_rows, ["totalCharges", "age"], ddof=1)
    return one_per_claim(all_rows).select(
        "claim_id",
        unit_scale(F.col("totalCharges"), stats["totalCharges"][1]).alias("totalCharges_scaled"),
        unit_scale(F.col("age"), stats["age"][1]).alias("age_scaled"),
    )


SCALE_UNIT_STD_SQL = f"""
WITH t AS (SELECT claim_id, CASE WHEN isnan(totalCharges) THEN NULL ELSE totalCharges END AS ch, (2026 - year(dob))::DOUBLE AS age FROM claims),
     s AS (SELECT stddev_samp(ch) AS sc, stddev_samp(age) AS sa FROM t)
SELECT DISTINCT claim_id,
       CASE WHEN ch IS NULL THEN NULL WHEN s.sc = 0 THEN 0.0 ELSE ch / s.sc END AS totalCharges_scaled,
       CASE WHEN age IS NULL THEN NULL WHEN s.sa = 0 THEN 0.0 ELSE age / s.sa END AS age_scaled
FROM t, s
"""


def scale_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charges and age (365.25-day years) centred and divided by the population deviation."""
    all_rows = tables.claims(spark, data_dir).select("claim_id", "totalCharges", ages.age_floor("dob").alias("age"))
    stats = mean_std(all_rows, ["totalCharges", "age"], ddof=0)
    return one_per_claim(all_rows).select(
        "claim_id",
        zscore(F.col("totalCharges"), *stats["totalCharges"]).alias("totalCharges_z"),
        zscore(F.col("age"), *stats["age"]).alias("age_z"),
    )


SCALE_ZSCORE_SQL = f"""
WITH t AS (SELECT claim_id, CASE WHEN isnan(totalCharges) THEN NULL ELSE totalCharges END AS ch,
                  floor((DATE '2026-01-01' - dob) / 365.25)::DOUBLE AS age FROM claims),
     s AS (SELECT avg(ch) AS mc, stddev_pop(ch) AS sc, avg(age) AS ma, stddev_pop(age) AS sa FROM t)
SELECT DISTINCT claim_id,
       CASE WHEN ch IS NULL THEN NULL WHEN s.sc = 0 THEN 0.0 ELSE (ch - s.mc) / s.sc END AS totalCharges_z,
       CASE WHEN age IS NULL THEN NULL WHEN s.sa = 0 THEN 0.0 ELSE (age - s.ma) / s.sa END AS age_z
FROM t, s
"""


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing charges and age replaced by the mean of present values."""
    all_rows = tables.claims(spark, data_dir).select("claim_id", "totalCharges", ages.age_floor("dob").alias("age"))
    stats = mean_std(all_rows, ["totalCharges", "age"])
    return one_per_claim(all_rows).select(
        "claim_id",
        fill_with(F.col("totalCharges"), stats["totalCharges"][0]).alias("totalCharges"),
        fill_with(F.col("age"), stats["age"][0]).alias("age"),
    )


IMPUTE_MEAN_SQL = f"""
WITH t AS (SELECT claim_id, CASE WHEN isnan(totalCharges) THEN NULL ELSE totalCharges END AS ch,
                  floor((DATE '2026-01-01' - dob) / 365.25)::DOUBLE AS age FROM claims),
     s AS (SELECT avg(ch) AS mc, avg(age) AS ma FROM t)
SELECT DISTINCT claim_id, coalesce(ch, s.mc) AS totalCharges, coalesce(age, s.ma) AS age FROM t, s
"""


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight N / (K n_c) per class present among labelled claims."""
    from claimlens.operators.weights import class_weights

    return class_weights(labelled_claims(tables.claims(spark, data_dir), []), "appealOutcome_encoded")


BALANCED_CLASS_WEIGHTS_SQL = f"""
WITH l AS (SELECT {_CODE_SQL} AS c FROM {_CLAIMS_ONCE} WHERE appealOutcome IN ('Denied', 'Document Request', 'Paid')),
     g AS (SELECT c, count(*) AS n FROM l GROUP BY c)
SELECT c AS appealOutcome_encoded, n::BIGINT AS n, (SELECT count(*) FROM l) / ((SELECT count(*) FROM g) * n) AS weight FROM g
"""
