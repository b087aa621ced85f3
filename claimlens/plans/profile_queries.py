"""Profiling jobs over the claims table.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Where the
result is exact, a DuckDB statement over the same tables (as views named
after them) states it independently; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.functions import ages
from claimlens.functions.codes import carc_category, carc_prefix, encode_outcome, present_number
from claimlens.operators import profiling
from claimlens.operators.quantiles import approx_percentiles, exact_percentiles
from claimlens.sources import tables

CLAIM_COLUMN_LIST = ", ".join(f.name for f in tables.CLAIMS_SCHEMA.fields)


# ---------------------------------------------------------------- load / inspect

def load_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every claims row as stored, with the declared schema enforced."""
    return tables.claims(spark, data_dir)


LOAD_CLAIMS_SQL = f"SELECT {CLAIM_COLUMN_LIST} FROM claims"


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of claims rows, the denominator of every frequency feature."""
    return tables.claims(spark, data_dir).agg(F.count(F.lit(1)).alias("n"))


ROW_COUNT_SQL = "SELECT count(*)::BIGINT AS n FROM claims"


def distinct_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct reason code as stored (null is one value)."""
    return tables.claims(spark, data_dir).select("initialcarccode").distinct()


DISTINCT_CODES_SQL = "SELECT DISTINCT initialcarccode FROM claims"


# Ad-hoc exploration in SQL: the statement names the table ``claims`` and may spell columns in any case.
EXPLORE_PAYERS_STATEMENT = "select distinct insurancename from claims"


def claims_sql(spark: SparkSession, data_dir: str, statement: str = EXPLORE_PAYERS_STATEMENT) -> DataFrame:
    """Run a SQL statement over the claims table, registered as the session view ``claims``.

    Column names resolve ignoring case, so analysts can write them as they
    read them; result columns take the statement's spelling.
    """
    tables.claims(spark, data_dir).createOrReplaceTempView("claims")
    return spark.sql(statement)


CLAIMS_SQL_SQL = "SELECT DISTINCT insuranceName AS insurancename FROM claims"


def distinct_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct payer name as stored (null is one value)."""
    return tables.claims(spark, data_dir).select("insuranceName").distinct()


DISTINCT_PAYERS_SQL = "SELECT DISTINCT insuranceName FROM claims"


def preview_claims(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` distinct claims in claim_id order.

    ``orderBy(...).limit(n)`` plans as a top-n (per-partition heaps), so no
    full sort happens; repeats are dropped after the top-n of distinct ids.
    """
    df = tables.claims(spark, data_dir)
    first_ids = df.select("claim_id").distinct().orderBy("claim_id").limit(n)
    return df.join(F.broadcast(first_ids), "claim_id").dropDuplicates(["claim_id"]).orderBy("claim_id")


PREVIEW_CLAIMS_SQL = f"SELECT DISTINCT {CLAIM_COLUMN_LIST} FROM claims ORDER BY claim_id LIMIT 10"


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per claims column (NaN charges count as missing)."""
    return profiling.null_counts(tables.claims(spark, data_dir))


NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, "
    + (
        f"count_if({f.name} IS NULL OR isnan({f.name}))::BIGINT"
        if f.dataType.simpleString() == "double"
        else f"count_if({f.name} IS NULL)::BIGINT"
    )
    + " AS missing FROM claims"
    for f in tables.CLAIMS_SCHEMA.fields
)


def schema_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, Spark type name and non-null count of every column."""
    return profiling.schema_info(tables.claims(spark, data_dir))


SCHEMA_INFO_SQL = " UNION ALL ".join(
    f"SELECT {i + 1}::INTEGER AS position, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
    f"count({f.name})::BIGINT AS non_null FROM claims"
    for i, f in enumerate(tables.CLAIMS_SCHEMA.fields)
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct values, missing count and share, and constancy per column."""
    return profiling.column_profile(tables.claims(spark, data_dir))


def _present_sql(f) -> str:
    return f"CASE WHEN isnan({f.name}) THEN NULL ELSE {f.name} END" if f.dataType.simpleString() == "double" else f.name


def _missing_sql(f) -> str:
    return f"({f.name} IS NULL OR isnan({f.name}))" if f.dataType.simpleString() == "double" else f"({f.name} IS NULL)"


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, count(DISTINCT {_present_sql(f)})::BIGINT AS distinct_values, "
    f"count_if({_missing_sql(f)})::BIGINT AS missing, count_if({_missing_sql(f)}) / count(*) AS missing_share, "
    f"count(DISTINCT {_present_sql(f)}) <= 1 AS constant FROM claims"
    for f in tables.CLAIMS_SCHEMA.fields
)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing counts (exact) and HyperLogLog distinct counts per column, for very large tables."""
    return profiling.approx_column_profile(tables.claims(spark, data_dir))


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most frequent values of every text column, with their share of all rows."""
    return profiling.top_values(tables.claims(spark, data_dir), k=5)


TOP_VALUES_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (
      SELECT '{f.name}' AS column_name,
             (row_number() OVER (ORDER BY count(*) DESC, {f.name} ASC))::INTEGER AS rank,
             {f.name} AS value, count(*)::BIGINT AS n,
             count(*) / (SELECT count(*) FROM claims) AS share
      FROM claims WHERE {f.name} IS NOT NULL GROUP BY {f.name}) WHERE rank <= 5"""
    for f in tables.CLAIMS_SCHEMA.fields
    if f.dataType.simpleString() == "string"
)


def charge_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty equal-width bins of total charges between their minimum and maximum."""
    return profiling.histogram(tables.claims(spark, data_dir), "totalCharges", bins=20)


CHARGE_HISTOGRAM_SQL = """
WITH v AS (SELECT totalCharges AS x FROM claims WHERE totalCharges IS NOT NULL AND NOT isnan(totalCharges)),
     e AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 20 AS w FROM v),
     g AS (SELECT range::INTEGER AS bin FROM range(1, 21)),
     b AS (SELECT CASE WHEN e.w = 0 THEN 1
                       ELSE least(20, greatest(1,
                           (SELECT max(g.bin) FROM g WHERE e.lo + (g.bin - 1) * e.w <= v.x))) END AS bin
           FROM v, e)
SELECT g.bin, e.lo + (g.bin - 1) * e.w AS lower, e.lo + g.bin * e.w AS upper,
       (SELECT count(*) FROM b WHERE b.bin = g.bin)::BIGINT AS n
FROM g, e
"""


def numeric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of charges, age (days / 365) and the outcome code."""
    df = tables.claims(spark, data_dir).select(
        present_number("totalCharges").alias("totalCharges"),
        ages.age_days_365("dob").alias("age"),
        encode_outcome("appealOutcome").alias("outcome"),
    )
    return profiling.correlations(df, ["totalCharges", "age", "outcome"])


NUMERIC_CORRELATIONS_SQL = """
WITH t AS (
  SELECT CASE WHEN isnan(totalCharges) THEN NULL ELSE totalCharges END AS totalCharges,
         floor((DATE '2026-01-01' - dob) / 365.0)::DOUBLE AS age,
         (CASE appealOutcome WHEN 'Denied' THEN 0 WHEN 'Document Request' THEN 1 WHEN 'Paid' THEN 2 END)::DOUBLE AS outcome
  FROM claims),
pairs AS (
  SELECT 'totalCharges' AS column_a, 'age' AS column_b, totalCharges AS a, age AS b FROM t
  UNION ALL SELECT 'totalCharges', 'outcome', totalCharges, outcome FROM t
  UNION ALL SELECT 'age', 'outcome', age, outcome FROM t),
both_present AS (SELECT * FROM pairs WHERE a IS NOT NULL AND b IS NOT NULL)
SELECT column_a, column_b, count(*)::BIGINT AS n,
       CASE WHEN count(*) >= 2 AND stddev_pop(a) > 0 AND stddev_pop(b) > 0 THEN corr(a, b) END AS pearson
FROM both_present GROUP BY column_a, column_b
"""


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims rows stored more than once, with their number of copies."""
    return profiling.duplicate_rows(tables.claims(spark, data_dir))


DUPLICATE_ROWS_SQL = f"""
SELECT claim_id, count(*)::BIGINT AS copies FROM claims
GROUP BY {CLAIM_COLUMN_LIST} HAVING count(*) > 1
"""


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles of claim_id and totalCharges."""
    return profiling.describe_numeric(tables.claims(spark, data_dir), ["claim_id", "totalCharges"])


DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(x)::BIGINT AS count, avg(x) AS mean,
        CASE WHEN count(x) > 1 THEN stddev_samp(x) END AS std, min(x) AS min,
        quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
        FROM (SELECT CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END AS x FROM claims)"""
    for c in ["claim_id", "totalCharges"]
)


def infer_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role of every column for automatic modelling, with its distinct count."""
    from claimlens.plans.automl import column_roles

    return column_roles(tables.claims(spark, data_dir))


# ---------------------------------------------------------------- counts by group

def prefix_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims per reason-code prefix."""
    df = tables.claims(spark, data_dir)
    return df.groupBy(carc_prefix("initialcarccode").alias("carc_prefix")).agg(F.count(F.lit(1)).alias("n"))


_PREFIX_SQL = "CASE WHEN initialcarccode IS NULL OR initialcarccode IN ('', '-') THEN 'Unknown' ELSE split_part(initialcarccode, '-', 1) END"
_CATEGORY_SQL = f"""CASE ({_PREFIX_SQL}) WHEN 'CO' THEN 'Contractual Obligations' WHEN 'PR' THEN 'Patient Responsibility'
  WHEN 'PI' THEN 'Payer Initiated Adjustments' WHEN 'OA' THEN 'Other Adjustments'
  WHEN 'CR' THEN 'Correction and Reversal' ELSE 'Unknown' END"""
_CATEGORY_BASIC_SQL = f"""CASE ({_PREFIX_SQL}) WHEN 'CO' THEN 'Contractual Obligations' WHEN 'PR' THEN 'Patient Responsibility'
  WHEN 'PI' THEN 'Payer Initiated Adjustments' WHEN 'OA' THEN 'Other Adjustments' ELSE 'Unknown' END"""

PREFIX_COUNTS_SQL = f"SELECT {_PREFIX_SQL} AS carc_prefix, count(*)::BIGINT AS n FROM claims GROUP BY 1"


def document_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims per supporting document type, null as its own group."""
    return tables.claims(spark, data_dir).groupBy("documentType").agg(F.count(F.lit(1)).alias("n"))


DOCUMENT_TYPE_COUNTS_SQL = "SELECT documentType, count(*)::BIGINT AS n FROM claims GROUP BY 1"


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims per outcome value, largest first.

    The ranking window runs over the aggregated outcome values, one row per
    distinct label, never over claims.
    """
    counts = (
        tables.claims(spark, data_dir)
        .where(F.col("appealOutcome").isNotNull())
        .groupBy("appealOutcome")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.orderBy(F.col("n").desc(), F.col("appealOutcome").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


CLASS_DISTRIBUTION_SQL = """
SELECT appealOutcome, count(*)::BIGINT AS n,
       (row_number() OVER (ORDER BY count(*) DESC, appealOutcome))::INTEGER AS rank
FROM claims WHERE appealOutcome IS NOT NULL GROUP BY appealOutcome
"""


def median_charges_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median charge per outcome value (null when a group has no charges)."""
    df = tables.claims(spark, data_dir).where(F.col("appealOutcome").isNotNull())
    groups = df.select("appealOutcome").distinct()
    med = exact_percentiles(df, "totalCharges", [0.5], ["appealOutcome"])
    return groups.join(med.select("appealOutcome", F.col("value").alias("median_charges")), "appealOutcome", "left")


MEDIAN_CHARGES_BY_OUTCOME_SQL = """
SELECT appealOutcome, quantile_cont(CASE WHEN isnan(totalCharges) THEN NULL ELSE totalCharges END, 0.5) AS median_charges
FROM claims WHERE appealOutcome IS NOT NULL GROUP BY appealOutcome
"""


def charges_by_category_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims and exact median charge per reason-code category and outcome."""
    df = (
        tables.claims(spark, data_dir)
        .where(F.col("appealOutcome").isNotNull())
        .select(carc_category("initialcarccode").alias("carc_category"), "appealOutcome", "totalCharges")
    )
    keys = ["carc_category", "appealOutcome"]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("claims"))
    med = exact_percentiles(df, "totalCharges", [0.5], keys).select(*keys, F.col("value").alias("median_charges"))
    return counts.join(med, keys, "left")


CHARGES_BY_CATEGORY_OUTCOME_SQL = f"""
SELECT {_CATEGORY_SQL} AS carc_category, appealOutcome, count(*)::BIGINT AS claims,
       quantile_cont(CASE WHEN isnan(totalCharges) THEN NULL ELSE totalCharges END, 0.5) AS median_charges
FROM claims WHERE appealOutcome IS NOT NULL GROUP BY 1, 2
"""


def approx_charge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles and quartiles of charges per outcome value, in one sketch pass."""
    df = tables.claims(spark, data_dir).where(F.col("appealOutcome").isNotNull())
    return approx_percentiles(df, "totalCharges", [0.1, 0.25, 0.5, 0.75, 0.9], ["appealOutcome"], 0.001)


def denial_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims, denials and denial rate per reason-code category (every stored row counts)."""
    from claimlens.operators.claims_stats import denial_rate_by_category as rates

    return rates(tables.claims(spark, data_dir))


DENIAL_RATE_BY_CATEGORY_SQL = f"""
SELECT {_CATEGORY_SQL} AS carc_category, count(*)::BIGINT AS claims,
       count_if(appealOutcome = 'Denied')::BIGINT AS denied,
       count_if(appealOutcome = 'Denied') / count(*) AS denial_rate
FROM claims GROUP BY 1
"""


def payer_denial_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payer name: claims, share of all rows, labelled claims, denials and denial rate."""
    df = tables.claims(spark, data_dir)
    code = encode_outcome("appealOutcome")
    total = df.count()
    agg = df.groupBy("insuranceName").agg(
        F.count(F.lit(1)).alias("claims"),
        F.count_if(code.isNotNull()).alias("labelled"),
        F.count_if(code == 0).alias("denied"),
    )
    return agg.select(
        "insuranceName",
        "claims",
        (F.col("claims") / F.lit(float(total))).alias("share"),
        "labelled",
        "denied",
        F.when(F.col("labelled") > 0, F.col("denied") / F.col("labelled")).alias("denial_rate"),
    )


PAYER_DENIAL_RATES_SQL = """
SELECT insuranceName, count(*)::BIGINT AS claims, count(*) / (SELECT count(*) FROM claims) AS share,
       count_if(appealOutcome IN ('Denied', 'Document Request', 'Paid'))::BIGINT AS labelled,
       count_if(appealOutcome = 'Denied')::BIGINT AS denied,
       CASE WHEN count_if(appealOutcome IN ('Denied', 'Document Request', 'Paid')) > 0
            THEN count_if(appealOutcome = 'Denied') / count_if(appealOutcome IN ('Denied', 'Document Request', 'Paid')) END AS denial_rate
FROM claims GROUP BY insuranceName
"""


def payer_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payer names that differ only in letter case or surrounding spaces, with their claim counts.

    One row per stored spelling whose normalised name (trimmed, lower case)
    has more than one spelling: the normalised name, the spelling, its claims
    rows, and the group's spelling count and total rows. Rows are first
    counted per spelling (partial aggregation), so the window runs over the
    small table of distinct spellings, never over claims rows.
    """
    per_name = tables.claims(spark, data_dir).where(F.col("insuranceName").isNotNull()).groupBy("insuranceName").count()
    key = F.lower(F.trim("insuranceName"))
    group = Window.partitionBy("normalized_name")
    named = per_name.select(key.alias("normalized_name"), F.col("insuranceName").alias("payer_name"), F.col("count").alias("claims"))
    return (
        named.withColumn("spellings", F.count(F.lit(1)).over(group))
        .withColumn("group_claims", F.sum("claims").over(group))
        .where(F.col("spellings") > 1)
    )


PAYER_NAME_VARIANTS_SQL = """
WITH n AS (SELECT lower(trim(insuranceName)) AS normalized_name, insuranceName AS payer_name, count(*)::BIGINT AS claims
           FROM claims WHERE insuranceName IS NOT NULL GROUP BY insuranceName),
g AS (SELECT *, count(*) OVER (PARTITION BY normalized_name)::BIGINT AS spellings,
             sum(claims) OVER (PARTITION BY normalized_name)::BIGINT AS group_claims FROM n)
SELECT * FROM g WHERE spellings > 1
"""
