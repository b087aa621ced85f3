"""Merging the clearinghouse intake feed into the typed claims table.

The merge is defined record by record but computed as aggregates, which makes
it order-independent and idempotent:

* every record is validated; invalid ones go to a quarantine table with the
  first rule they break;
* repeated deliveries of a record (same record_id) count once;
* per claim, the valid record with the latest ``received_at`` wins (ties to
  the larger record_id), however late it arrived; a winning VOID deletes the
  claim, any other type replaces the whole row;
* claims without a valid record keep their stored row.

Because "latest wins" is a maximum, applying the same records again, in any
order or in any grouping into batches, gives the same table. The batch job
and the streaming job share this logic, so a restart that replays a batch
cannot double-apply a record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions.intake_text import (
    charges_text_ok,
    date_text_ok,
    normalised_record_type,
    parse_charges_text,
    parse_date_text,
    record_type_ok,
)
from claimlens.operators.rows import one_per_claim
from claimlens.sources.tables import CLAIMS_SCHEMA

CLAIM_FIELDS = [f.name for f in CLAIMS_SCHEMA.fields]
TEXT_FIELDS = [n for n in CLAIM_FIELDS if n not in ("claim_id", "dob", "totalCharges")]

def rules() -> list[tuple[str, Column]]:
    """Validation rules in the order they are checked; the first failure names the reason."""
    return [
        ("missing_claim_id", F.col("claim_id").isNotNull()),
        ("missing_received_at", F.col("received_at").isNotNull()),
        ("bad_record_type", record_type_ok("record_type")),
        ("bad_dob", date_text_ok("dob")),
        ("bad_charges", charges_text_ok("totalCharges")),
    ]


def failure_reason() -> Column:
    """Name of the first rule a record breaks, or null for a valid record."""
    expr = None
    for name, ok in rules():
        cond = ~ok
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def with_reason(intake: DataFrame) -> DataFrame:
    """Intake records (each record once) with their failure ``reason``."""
    return one_per_claim(intake, key="record_id").withColumn("reason", failure_reason())


def quarantine(intake: DataFrame) -> DataFrame:
    """Invalid records: ``record_id, claim_id, batch_id, reason``."""
    checked = with_reason(intake)
    return checked.where(F.col("reason").isNotNull()).select("record_id", "claim_id", "batch_id", "reason")


def typed_records(valid: DataFrame) -> DataFrame:
    """Valid records as typed claim rows, with their ordering key and a VOID flag."""
    return valid.select(
        "claim_id",
        "received_at",
        "record_id",
        (normalised_record_type("record_type") == F.lit("VOID")).alias("is_void"),
        *[F.col(n) for n in TEXT_FIELDS],
        parse_date_text("dob").alias("dob"),
        parse_charges_text("totalCharges").alias("totalCharges"),
    )


def latest_per_claim(records: DataFrame) -> DataFrame:
    """The winning record of each claim: latest received_at, then larger record_id.

    One aggregate keyed by claim_id with a map-side partial step, so a claim
    with millions of corrections is reduced inside each task first.
    """
    payload = [c for c in records.columns if c not in ("claim_id",)]
    winner = F.max(F.struct(*[F.col(c) for c in payload])).alias("w")
    return records.groupBy("claim_id").agg(winner).select("claim_id", "w.*")


def apply_winners(claims: DataFrame, winners: DataFrame) -> DataFrame:
    """Claims with each winning record applied: VOID deletes, anything else replaces or inserts."""
    base = one_per_claim(claims).select(*CLAIM_FIELDS)
    w = winners.select(
        "claim_id", "is_void", *[F.col(n).alias(f"_w_{n}") for n in CLAIM_FIELDS if n != "claim_id"]
    )
    joined = base.join(w, "claim_id", "full_outer")
    has_winner = F.col("is_void").isNotNull()
    kept = joined.where(~F.coalesce(F.col("is_void"), F.lit(False)))
    cols = [F.col("claim_id")] + [
        F.when(has_winner, F.col(f"_w_{n}")).otherwise(F.col(n)).alias(n) for n in CLAIM_FIELDS if n != "claim_id"
    ]
    return kept.select(*cols)


def valid_typed(intake: DataFrame) -> DataFrame:
    checked = with_reason(intake)
    return typed_records(checked.where(F.col("reason").isNull()))


def merge_intake(claims: DataFrame, intake: DataFrame) -> DataFrame:
    """The claims table after every valid intake record has been applied."""
    return apply_winners(claims, latest_per_claim(valid_typed(intake)))


def run_batch_ingest(claims: DataFrame, intake: DataFrame, claims_out: str, quarantine_out: str) -> None:
    """Write the quarantined records and the merged claims table.

    Both outputs are pure functions of the inputs, so a job stopped half-way
    is simply run again: nothing is lost and nothing is applied twice.
    """
    quarantine(intake).write.mode("overwrite").parquet(quarantine_out)
    merge_intake(claims, intake).write.mode("overwrite").parquet(claims_out)
