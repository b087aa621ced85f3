"""Predictions for every claim that awaits its outcome, kept current while the intake feed streams in.

A streaming aggregation keeps one entry per claim: its latest valid record. A
micro-batch returns only the claims it changed; these are scored and appended
to a log, so neither the stored claims nor older batches are read again.

Each logged row is one version of a claim, and the latest version counts. A
batch replayed after a stop appends the versions it appended before, which
changes nothing: no folder is overwritten, and no success marker is needed.
The log keeps outcomes and voids as well, as versions that await nothing.

The entries live in Spark's state store, whose partitions are fixed by
``spark.sql.shuffle.partitions`` at the first start. For feeds that touch many
millions of claims, set ``spark.sql.streaming.stateStore.providerClass`` to the
RocksDB provider, which keeps them on disk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimlens.operators import tree_ensemble
from claimlens.operators.rows import one_per_claim
from claimlens.plans.frames import fixed_features_of, fixed_shares
from claimlens.session import scratch_path
from claimlens.streaming import ingest

LOG_SCHEMA = (
    "claim_id long, received_at timestamp, record_id long, pending boolean, "
    "p_denied double, p_document_request double, p_paid double, prediction int"
)
SCORES = ["p_denied", "p_document_request", "p_paid", "prediction"]


def awaits_outcome(outcome: Column) -> Column:
    """A claim awaits its outcome while that is absent or exactly ``Pending``."""
    return outcome.isNull() | (outcome == F.lit("Pending"))


class PendingScores:
    """Scores pending claims with a saved tree model, under the payer and document shares of ``claims``.

    ``claims`` is the table as it was before the stream; its shares are counted
    once, so scores do not depend on the order in which records arrive.
    """

    def __init__(self, claims: DataFrame, trees: list[tree_ensemble.Tree], state_dir: str):
        self.claims, self.trees, self.log = claims, trees, f"{state_dir}/scores"
        self.shares = {}
        for column, (lookup, groups) in fixed_shares(claims).items():
            path = scratch_path(claims.sparkSession, "shares")
            lookup.write.parquet(path)
            self.shares[column] = claims.sparkSession.read.schema(lookup.schema).parquet(path), groups

    def score(self, rows: DataFrame, keep: list[str]) -> DataFrame:
        """``claim_id``, ``keep`` and the scores of claims that are listed once each."""
        features = fixed_features_of(rows, keep=keep, copies=False, shares=self.shares)
        scored = tree_ensemble.score(features, self.trees, classes=3, keep=["claim_id", *keep])
        return scored.select("claim_id", *keep, *[F.col(f"p_{k}").alias(name) for k, name in enumerate(SCORES[:3])], "prediction")

    def start(self, intake: DataFrame, checkpoint_dir: str) -> StreamingQuery:
        """Apply a stream of intake records until all that have arrived are scored."""
        intake.sparkSession.createDataFrame([], LOG_SCHEMA).write.mode("append").parquet(self.log)
        valid = intake.where(ingest.failure_reason().isNull())
        latest = ingest.latest_per_claim(ingest.typed_records(valid))
        pending = (~F.col("is_void") & awaits_outcome(F.col("appealOutcome"))).alias("pending")

        def each(batch: DataFrame, batch_id: int) -> None:
            changed = self.score(batch.select("*", pending), ["received_at", "record_id", "pending"])
            changed.write.mode("append").parquet(self.log)

        writer = latest.writeStream.outputMode("update").foreachBatch(each)
        return writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()

    def current(self) -> DataFrame:
        """A row per claim that awaits its outcome now: ``claim_id``, three probabilities and the prediction."""
        log = self.claims.sparkSession.read.schema(LOG_SCHEMA).parquet(self.log)
        latest = ingest.latest_per_claim(log)
        stored = one_per_claim(self.claims.where(awaits_outcome(F.col("appealOutcome"))))
        untouched = stored.join(log.select("claim_id").distinct(), "claim_id", "left_anti")
        return latest.where("pending").select("claim_id", *SCORES).unionByName(self.score(untouched, []))
