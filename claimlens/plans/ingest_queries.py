"""Intake jobs: quarantine of invalid records and the merge into the claims table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.operators.rows import one_per_claim
from claimlens.session import scratch_path
from claimlens.sources import tables
from claimlens.streaming import ingest


def intake_quarantine(spark: SparkSession, data_dir: str, quarantine_out: str | None = None) -> DataFrame:
    """Invalid intake records with the first rule each breaks, written to their own table."""
    out = quarantine_out or scratch_path(spark, "quarantine")
    ingest.quarantine(tables.intake(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def claims_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The claims table after validating the intake feed and applying its upserts and voids."""
    base = output_dir or scratch_path(spark, "ingest")
    claims_out, quarantine_out = f"{base}/claims", f"{base}/quarantine"
    ingest.run_batch_ingest(tables.claims(spark, data_dir), tables.intake(spark, data_dir), claims_out, quarantine_out)
    return tables.conform(spark.read.parquet(claims_out), tables.CLAIMS_SCHEMA, "claims")


_VALID_SQL = r"""
r AS (SELECT DISTINCT * FROM claim_intake),
v AS (SELECT *, trim(dob) AS dt, regexp_replace(trim(totalCharges), '[$,]', '', 'g') AS ct,
             upper(trim(record_type)) AS rt FROM r),
p AS (SELECT *,
        CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(dt, '%Y-%m-%d')::DATE
             WHEN regexp_full_match(dt, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(dt, '%m/%d/%Y')::DATE
             WHEN regexp_full_match(dt, '[0-9]{8}') THEN try_strptime(dt, '%Y%m%d')::DATE END AS dob_date,
        regexp_full_match(ct, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AS ct_number
      FROM v),
chk AS (SELECT *, CASE WHEN claim_id IS NULL THEN 'missing_claim_id'
                        WHEN received_at IS NULL THEN 'missing_received_at'
                        WHEN rt IS NULL OR rt NOT IN ('NEW', 'CORRECTION', 'VOID') THEN 'bad_record_type'
                        WHEN dt IS NOT NULL AND dt <> '' AND dob_date IS NULL THEN 'bad_dob'
                        WHEN ct IS NOT NULL AND ct <> '' AND NOT ct_number THEN 'bad_charges' END AS reason
        FROM p)
"""

INTAKE_QUARANTINE_SQL = "WITH " + _VALID_SQL + """
SELECT record_id, claim_id, batch_id, reason FROM chk WHERE reason IS NOT NULL
"""

_MERGE_SQL = "WITH " + _VALID_SQL + """,
w AS (SELECT DISTINCT ON (claim_id) * FROM chk WHERE reason IS NULL ORDER BY claim_id, received_at DESC, record_id DESC),
b AS (SELECT DISTINCT ON (claim_id) * FROM claims ORDER BY claim_id),
merged AS (
  SELECT coalesce(w.claim_id, b.claim_id) AS claim_id,
         CASE WHEN w.claim_id IS NOT NULL THEN w.facilityId ELSE b.facilityId END AS facilityId,
         CASE WHEN w.claim_id IS NOT NULL THEN w.patientControlNumber ELSE b.patientControlNumber END AS patientControlNumber,
         CASE WHEN w.claim_id IS NOT NULL THEN w.firstName ELSE b.firstName END AS firstName,
         CASE WHEN w.claim_id IS NOT NULL THEN w.lastName ELSE b.lastName END AS lastName,
         CASE WHEN w.claim_id IS NOT NULL THEN w.gender ELSE b.gender END AS gender,
         CASE WHEN w.claim_id IS NOT NULL THEN w.dob_date ELSE b.dob END AS dob,
         CASE WHEN w.claim_id IS NOT NULL THEN w.facilityState ELSE b.facilityState END AS facilityState,
         CASE WHEN w.claim_id IS NOT NULL THEN w.insuranceName ELSE b.insuranceName END AS insuranceName,
         CASE WHEN w.claim_id IS NOT NULL THEN w.initialclaimStatus ELSE b.initialclaimStatus END AS initialclaimStatus,
         CASE WHEN w.claim_id IS NOT NULL THEN w.initialcarccode ELSE b.initialcarccode END AS initialcarccode,
         CASE WHEN w.claim_id IS NOT NULL THEN w.documentType ELSE b.documentType END AS documentType,
         CASE WHEN w.claim_id IS NOT NULL THEN (CASE WHEN w.ct_number THEN w.ct::DOUBLE END) ELSE b.totalCharges END AS totalCharges,
         CASE WHEN w.claim_id IS NOT NULL THEN w.appealOutcome ELSE b.appealOutcome END AS appealOutcome
  FROM b FULL OUTER JOIN w ON b.claim_id = w.claim_id
  WHERE w.rt IS NULL OR w.rt <> 'VOID')
"""

CLAIMS_INGEST_SQL = _MERGE_SQL + "SELECT * FROM merged"

STREAM_DENIAL_RATE_BY_CATEGORY_SQL = _MERGE_SQL + """,
cat AS (SELECT CASE (CASE WHEN initialcarccode IS NULL OR initialcarccode IN ('', '-') THEN 'Unknown'
                         ELSE split_part(initialcarccode, '-', 1) END)
                 WHEN 'CO' THEN 'Contractual Obligations' WHEN 'PR' THEN 'Patient Responsibility'
                 WHEN 'PI' THEN 'Payer Initiated Adjustments' WHEN 'OA' THEN 'Other Adjustments'
                 WHEN 'CR' THEN 'Correction and Reversal' ELSE 'Unknown' END AS carc_category, appealOutcome FROM merged)
SELECT carc_category, count(*)::BIGINT AS claims, count_if(appealOutcome = 'Denied')::BIGINT AS denied,
       count_if(appealOutcome = 'Denied') / count(*) AS denial_rate
FROM cat GROUP BY 1
"""


def claim_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every claim with the time it was valid, so the table can be restored as of any moment.

    The stored claim comes first, then its valid records by time, wherever in
    the feed they arrived. A void ends the version before it and has no row;
    versions without an end are the merged claims table.
    """
    stored = one_per_claim(tables.claims(spark, data_dir)).select(
        F.lit(None).cast("bigint").alias("record_id"), F.lit(None).cast("timestamp").alias("received_at"), F.lit(False).alias("is_void"), *ingest.CLAIM_FIELDS
    )
    events = stored.unionByName(ingest.valid_typed(tables.intake(spark, data_dir)))
    in_time = Window.partitionBy("claim_id").orderBy(F.col("received_at").asc_nulls_first(), "record_id")
    versions = events.select(
        "*", F.count_if(~F.col("is_void")).over(in_time).cast("int").alias("version"), F.lead("received_at").over(in_time).alias("valid_to")
    )
    fields = [c for c in ingest.CLAIM_FIELDS if c != "claim_id"]
    return versions.where("not is_void").select("claim_id", "version", "record_id", F.col("received_at").alias("valid_from"), "valid_to", *fields)


CLAIM_HISTORY_SQL = "WITH " + _VALID_SQL + """,
e AS (SELECT claim_id, NULL::BIGINT AS record_id, NULL AS received_at, false AS is_void, facilityId, patientControlNumber, firstName, lastName, gender, dob,
             facilityState, insuranceName, initialclaimStatus, initialcarccode, documentType, totalCharges, appealOutcome
      FROM (SELECT DISTINCT ON (claim_id) * FROM claims ORDER BY claim_id)
      UNION ALL
      SELECT claim_id, record_id, received_at, rt = 'VOID', facilityId, patientControlNumber, firstName, lastName, gender, dob_date,
             facilityState, insuranceName, initialclaimStatus, initialcarccode, documentType, CASE WHEN ct_number THEN ct::DOUBLE END, appealOutcome
      FROM chk WHERE reason IS NULL),
t AS (SELECT *, lead(received_at) OVER w AS valid_to FROM e WINDOW w AS (PARTITION BY claim_id ORDER BY received_at NULLS FIRST, record_id))
SELECT claim_id, (row_number() OVER (PARTITION BY claim_id ORDER BY received_at NULLS FIRST, record_id))::INTEGER AS version, record_id,
       received_at AT TIME ZONE 'UTC' AS valid_from, valid_to AT TIME ZONE 'UTC' AS valid_to, facilityId, patientControlNumber, firstName, lastName, gender, dob, facilityState, insuranceName,
       initialclaimStatus, initialcarccode, documentType, totalCharges, appealOutcome
FROM t WHERE NOT is_void
"""


def intake_batch_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery batch: records, how many were produced before the batch date, and by how many days.

    The batch date is the ``yyyyMMdd`` part of ``INB-yyyyMMdd-nn``; a record is
    late when its ``received_at`` day (UTC) falls before it. Copies of a
    record count once. Records without ``received_at`` are counted apart.
    One grouping by batch, partially aggregated before the shuffle, so a
    batch holding a large share of the feed is summed inside each task first.
    """
    records = tables.intake(spark, data_dir).select("record_id", "batch_id", "received_at").distinct()
    digits = F.regexp_extract("batch_id", r"^INB-([0-9]{8})-", 1)
    batch_date = F.try_to_timestamp(F.when(digits != "", digits), F.lit("yyyyMMdd")).cast("date")
    days = F.datediff(batch_date, F.to_date("received_at"))
    late = days > 0
    dated = records.select("batch_id", batch_date.alias("batch_date"), "received_at", days.alias("days"), late.alias("late"))
    return dated.groupBy("batch_id", "batch_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("late")).alias("late_records"),
        F.max(F.when(F.col("late"), F.col("days"))).alias("max_days_late"),
        F.avg(F.when(F.col("late"), F.col("days").cast("double"))).alias("mean_days_late"),
        F.count_if(F.col("received_at").isNull()).alias("missing_received_at"),
    )


INTAKE_BATCH_LATENESS_SQL = r"""
WITH r AS (SELECT DISTINCT record_id, batch_id, received_at FROM claim_intake),
d AS (SELECT batch_id, try_strptime(nullif(regexp_extract(batch_id, '^INB-([0-9]{8})-', 1), ''), '%Y%m%d')::DATE AS batch_date,
             received_at FROM r),
l AS (SELECT *, date_diff('day', received_at::DATE, batch_date) AS days FROM d)
SELECT batch_id, batch_date, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE days > 0)::BIGINT AS late_records,
       max(days) FILTER (WHERE days > 0)::INTEGER AS max_days_late,
       avg(days::DOUBLE) FILTER (WHERE days > 0) AS mean_days_late,
       count(*) FILTER (WHERE received_at IS NULL)::BIGINT AS missing_received_at
FROM l GROUP BY batch_id, batch_date
"""


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered files holding some record more than once, to catch clearinghouses that send a file twice.

    Per such file: the clearinghouse (the folder the file came in), records
    delivered, distinct records, and the surplus copies. Records are first
    counted per (file, record) and then per file, both partially aggregated,
    so a file delivered many times is summed inside each task first.
    """
    per_record = tables.intake(spark, data_dir).groupBy("source_file", "record_id").agg(F.count(F.lit(1)).alias("copies"))
    per_file = per_record.groupBy("source_file").agg(
        F.sum("copies").alias("records_delivered"), F.count(F.lit(1)).alias("distinct_records")
    )
    # A file name without a folder has no clearinghouse (null), rather than failing the job.
    folder = F.try_element_at(F.split("source_file", "/"), F.lit(-2))
    return per_file.where(F.col("records_delivered") > F.col("distinct_records")).select(
        "source_file",
        folder.alias("clearinghouse"),
        "records_delivered",
        "distinct_records",
        (F.col("records_delivered") - F.col("distinct_records")).alias("surplus_copies"),
    )


REDELIVERED_FILES_SQL = """
WITH r AS (SELECT source_file, record_id, count(*)::BIGINT AS copies FROM claim_intake GROUP BY ALL),
f AS (SELECT source_file, sum(copies)::BIGINT AS records_delivered, count(*)::BIGINT AS distinct_records FROM r GROUP BY 1)
SELECT source_file,
       CASE WHEN len(string_split(source_file, '/')) >= 2
            THEN string_split(source_file, '/')[len(string_split(source_file, '/')) - 1] END AS clearinghouse,
       records_delivered, distinct_records, records_delivered - distinct_records AS surplus_copies
FROM f WHERE records_delivered > distinct_records
"""
