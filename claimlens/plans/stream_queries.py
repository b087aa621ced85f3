"""Streaming jobs: the intake feed applied continuously to the claims table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlens.operators import tree_ensemble
from claimlens.plans.scoring_queries import TREE_MODEL_ID
from claimlens.session import scratch_path
from claimlens.sources import tables
from claimlens.streaming import claims_stream
from claimlens.streaming.pending_scores import PendingScores


def claims_ingest_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the intake feed into the claims table and return the table once the feed is drained."""
    state = state_dir or scratch_path(spark, "ingest-stream")
    claims = tables.claims(spark, data_dir)
    query = claims_stream.start(
        spark, tables.table_path(data_dir, "claim_intake"), claims, f"{state}/state", f"{state}/checkpoint"
    )
    query.awaitTermination()
    return claims_stream.current_claims(spark, claims, f"{state}/state")


def stream_denial_rate_by_category(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Denial counts per reason-code category, kept current while the intake feed streams in."""
    state = state_dir or scratch_path(spark, "denial-stream")
    claims = tables.claims(spark, data_dir)
    query = claims_stream.start(
        spark,
        tables.table_path(data_dir, "claim_intake"),
        claims,
        f"{state}/state",
        f"{state}/checkpoint",
        keep_counts=True,
    )
    query.awaitTermination()
    return claims_stream.current_denial_rates(spark, f"{state}/state", claims)


def score_intake_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None, intake_path: str | None = None) -> DataFrame:
    """Stream the intake feed and return the saved tree model's prediction for every claim still awaiting its outcome.

    Corrections rescore a claim; outcomes and voids take it out. Run again with
    the same ``state_dir``, the job resumes where it stopped.
    """
    state = state_dir or scratch_path(spark, "pending-scores")
    trees = tree_ensemble.load_ensemble(tables.tree_models(spark, data_dir), TREE_MODEL_ID)
    scores = PendingScores(tables.claims(spark, data_dir), trees, state)
    intake = claims_stream.read_intake_stream(spark, intake_path or tables.table_path(data_dir, "claim_intake"))
    scores.start(intake, f"{state}/checkpoint").awaitTermination()
    return scores.current()
