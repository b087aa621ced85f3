"""Streaming merge of the intake feed into the claims table, and live denial counts.

The intake folder is read with Structured Streaming (declared schema, files in
arrival order). Each micro-batch is validated; invalid records are written to
the quarantine log and the batch's winning record per claim to the winners
log, both under ``batch_id=<n>`` folders. Structured Streaming's checkpoint
records which batches are committed; a batch replayed after a stop rewrites
exactly its own folders, so nothing is lost and nothing is applied twice.

The current claims table is the stored claims with the latest winner of
every claim applied (see :mod:`claimlens.streaming.ingest`); because "latest
wins" is a maximum, a late record never overwrites a newer version. For the
same reason the winners log can be compacted: every ``compact_every``
batches the latest winner per claim so far is written as one snapshot under
``compacted/batch_id=<n>``, and readers take the newest snapshot plus the
batches after it instead of the whole log.

Denial counts per reason-code category are kept incrementally: for every
claim a batch touches, the contribution of its previous version (from the
winners log, else the stored claims) is retracted and that of its new
version added. Counts of batch n are counts of batch n - 1 plus that change,
written under ``counts/batch_id=<n>``; a replay recomputes the same numbers.

Every batch costs a fixed time, and one that keeps counts reads the stored
claims. So a batch takes all files that wait, up to ``BATCH_BYTES``: a backlog of
many small files is a few batches, not one for each file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimlens.functions.codes import carc_category
from claimlens.operators.claims_stats import denial_rate_by_category
from claimlens.operators.rows import one_per_claim
from claimlens.sources.tables import INTAKE_SCHEMA, conform
from claimlens.streaming import ingest

# Batches between compacted snapshots of the winners log.
COMPACT_EVERY = 50
# Size of the waiting files that one batch takes at most (or one larger file).
BATCH_BYTES = 1 << 30


def _batch_folders(spark: SparkSession, path: str) -> list[int]:
    """Committed batch numbers present under ``path`` (folder names ``batch_id=<n>``)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    out = []
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def _read_log(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    batches = [b for b in _batch_folders(spark, path) if before is None or b < before]
    if not batches:
        return None
    return spark.read.parquet(*[f"{path}/batch_id={b}" for b in batches])


def winners_log(spark: SparkSession, state_dir: str, before: int | None = None) -> DataFrame | None:
    """Winner rows of every committed batch before ``before`` (all batches when None).

    Reads the newest compacted snapshot older than ``before`` and only the
    batch folders after it, so a long-running stream reads at most
    ``compact_every`` folders plus one snapshot, however many batches it has run.
    """
    snapshots = [b for b in _batch_folders(spark, f"{state_dir}/compacted") if before is None or b < before]
    if not snapshots:
        return _read_log(spark, f"{state_dir}/winners", before)
    last = snapshots[-1]
    snapshot = spark.read.parquet(f"{state_dir}/compacted/batch_id={last}")
    later = [b for b in _batch_folders(spark, f"{state_dir}/winners") if b > last and (before is None or b < before)]
    if not later:
        return snapshot
    return snapshot.unionByName(spark.read.parquet(*[f"{state_dir}/winners/batch_id={b}" for b in later]))


def compact(spark: SparkSession, state_dir: str, batch_id: int) -> None:
    """Write the latest winner of every claim up to and including ``batch_id`` as one snapshot.

    "Latest wins" is a maximum, so the snapshot merged with later batches
    gives the same winners as the whole log. It is built from older
    snapshots and folders only, so replaying the batch rewrites it alike.
    """
    log = winners_log(spark, state_dir, before=batch_id)
    own = spark.read.parquet(f"{state_dir}/winners/batch_id={batch_id}")
    rows = own if log is None else log.unionByName(own)
    ingest.latest_per_claim(rows).write.mode("overwrite").parquet(f"{state_dir}/compacted/batch_id={batch_id}")


def current_claims(spark: SparkSession, claims: DataFrame, state_dir: str) -> DataFrame:
    """The claims table as of the last committed batch."""
    log = winners_log(spark, state_dir)
    if log is None:
        return one_per_claim(claims).select(*ingest.CLAIM_FIELDS)
    return ingest.apply_winners(claims, ingest.latest_per_claim(log))


def quarantined(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """Every quarantined record once."""
    log = _read_log(spark, f"{state_dir}/quarantine")
    return None if log is None else log.distinct()


def _contribution(rows: DataFrame, sign: int) -> DataFrame:
    """Signed (category, claims, denied) contributions of existing claim versions."""
    return rows.select(
        carc_category("initialcarccode").alias("carc_category"),
        F.lit(sign).cast("bigint").alias("claims"),
        F.when(F.col("appealOutcome") == F.lit("Denied"), F.lit(sign)).otherwise(F.lit(0)).cast("bigint").alias("denied"),
    )


def _count_changes(spark: SparkSession, claims: DataFrame, state_dir: str, batch_id: int, batch_winners: DataFrame) -> DataFrame:
    """Change of the category counts caused by one batch's winners."""
    touched = batch_winners.select("claim_id")
    previous_log = winners_log(spark, state_dir, before=batch_id)
    prev_winner = None
    if previous_log is not None:
        prev_winner = ingest.latest_per_claim(previous_log.join(touched, "claim_id", "left_semi"))
    base = one_per_claim(claims.select(*ingest.CLAIM_FIELDS).join(touched, "claim_id", "left_semi"))

    # Previous version: the last logged winner, else the stored row.
    if prev_winner is not None:
        older = base.join(prev_winner.select("claim_id"), "claim_id", "left_anti")
        prev_rows = older.select(*ingest.CLAIM_FIELDS).unionByName(
            prev_winner.where(~F.col("is_void")).select(*ingest.CLAIM_FIELDS)
        )
        combined = ingest.latest_per_claim(prev_winner.unionByName(batch_winners))
    else:
        prev_rows = base
        combined = batch_winners
    new_rows = combined.where(~F.col("is_void")).select(*ingest.CLAIM_FIELDS)
    return _contribution(prev_rows, -1).unionByName(_contribution(new_rows, 1))


def _counts_table(changes: DataFrame) -> DataFrame:
    agg = changes.groupBy("carc_category").agg(F.sum("claims").alias("claims"), F.sum("denied").alias("denied"))
    return agg.where(F.col("claims") != 0)


def process_batch(
    spark: SparkSession, claims: DataFrame, state_dir: str, batch: DataFrame, batch_id: int, keep_counts: bool,
    compact_every: int | None = None,
) -> None:
    """Validate one micro-batch and write its quarantine, winners, (optionally) counts, and every
    ``compact_every`` batches a compacted snapshot of the winners log."""
    checked = batch.withColumn("reason", ingest.failure_reason())
    folder = f"batch_id={batch_id}"
    checked.where(F.col("reason").isNotNull()).select("record_id", "claim_id", "batch_id", "reason").write.mode(
        "overwrite"
    ).parquet(f"{state_dir}/quarantine/{folder}")
    winners = ingest.latest_per_claim(ingest.typed_records(checked.where(F.col("reason").isNull())))
    winners_path = f"{state_dir}/winners/{folder}"
    winners.write.mode("overwrite").parquet(winners_path)
    if keep_counts:
        winners = spark.read.schema(winners.schema).parquet(winners_path)
        previous = [b for b in _batch_folders(spark, f"{state_dir}/counts") if b < batch_id]
        if previous:
            before = spark.read.parquet(f"{state_dir}/counts/batch_id={previous[-1]}")
        else:
            before = denial_rate_by_category(one_per_claim(claims)).select("carc_category", "claims", "denied")
        changes = _count_changes(spark, claims, state_dir, batch_id, winners)
        counts = _counts_table(before.select("carc_category", "claims", "denied").unionByName(changes))
        counts.write.mode("overwrite").parquet(f"{state_dir}/counts/{folder}")
    if compact_every and (batch_id + 1) % compact_every == 0:
        compact(spark, state_dir, batch_id)


def _as_folder(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A stream reads folders: a single file is read as its folder filtered to its name."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile():
        return hadoop_path.getParent().toString(), hadoop_path.getName()
    return path, None


def read_intake_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The intake folder (or one file) as a stream of raw records.

    A batch takes the files that wait, oldest first: ``files_per_trigger`` of
    them, or by default as many as hold ``BATCH_BYTES``.
    """
    reader = spark.readStream.schema(INTAKE_SCHEMA)
    if files_per_trigger is None:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    folder, name = _as_folder(spark, path)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    return conform(reader.parquet(folder), INTAKE_SCHEMA, "claim_intake")


def start(
    spark: SparkSession,
    intake_path: str,
    claims: DataFrame,
    state_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int | None = None,
    keep_counts: bool = False,
    available_now: bool = True,
    compact_every: int | None = COMPACT_EVERY,
) -> StreamingQuery:
    """Start streaming the intake folder into the claims state under ``state_dir``."""
    stream = read_intake_stream(spark, intake_path, files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        process_batch(spark, claims, state_dir, batch, batch_id, keep_counts, compact_every)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_denial_rates(spark: SparkSession, state_dir: str, claims: DataFrame) -> DataFrame:
    """Denial counts per category as of the last committed batch."""
    batches = _batch_folders(spark, f"{state_dir}/counts")
    if not batches:
        return denial_rate_by_category(one_per_claim(claims))
    counts = spark.read.parquet(f"{state_dir}/counts/batch_id={batches[-1]}")
    return counts.select(
        "carc_category", "claims", "denied", (F.col("denied") / F.col("claims")).alias("denial_rate")
    )
