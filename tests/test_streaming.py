"""The streaming merge ends where the batch merge does, across several files, stops and replays."""

import os
import shutil

import pytest

from pyspark.sql import functions as F

from claimlens.operators.claims_stats import denial_rate_by_category
from claimlens.plans import ingest_queries as iq
from claimlens.plans import stream_queries as stq
from claimlens.sources import tables
from claimlens.streaming import claims_stream, ingest
from tests.oracle import assert_same_rows


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_matches_duckdb(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.01")
    assert_same_rows(stq.claims_ingest_stream(spark, d, str(tmp_path / "s")), d, iq.CLAIMS_INGEST_SQL)


def test_stream_counts_match_duckdb(spark, data_root, tmp_path):
    d = os.path.join(data_root, "odd")
    assert_same_rows(
        stq.stream_denial_rate_by_category(spark, d, str(tmp_path / "c")), d, iq.STREAM_DENIAL_RATE_BY_CATEGORY_SQL
    )


@pytest.mark.parametrize("compact_every", [None, 2])
def test_restart_and_replay_over_many_files(spark, data_root, tmp_path, compact_every):
    d = os.path.join(data_root, "odd")
    claims, intake = tables.claims(spark, d), tables.intake(spark, d)
    # Deliver the feed as one file per batch-id group, in batch order.
    feed = tmp_path / "feed_all"
    intake.withColumn("g", F.substring("batch_id", 5, 6)).repartition("g").write.partitionBy("g").parquet(str(feed))
    groups = sorted(p for p in os.listdir(feed) if p.startswith("g="))
    source = tmp_path / "source"
    source.mkdir()
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")

    def deliver(names):
        for i, name in enumerate(names):
            for f in os.listdir(feed / name):
                if f.endswith(".parquet"):
                    shutil.copy(feed / name / f, source / f"{name[2:]}-{i}-{f}")

    half = len(groups) // 2
    deliver(groups[:half])
    claims_stream.start(
        spark, str(source), claims, state, ckpt, files_per_trigger=1, keep_counts=True, compact_every=compact_every
    ).awaitTermination()
    deliver(groups[half:])
    # Forget the last commit: the next run must replay that batch without applying it twice.
    commits = sorted(int(x) for x in os.listdir(os.path.join(ckpt, "commits")) if x.isdigit())
    os.remove(os.path.join(ckpt, "commits", str(commits[-1])))
    crc = os.path.join(ckpt, "commits", f".{commits[-1]}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    claims_stream.start(
        spark, str(source), claims, state, ckpt, files_per_trigger=2, keep_counts=True, compact_every=compact_every
    ).awaitTermination()
    if compact_every:
        assert os.listdir(os.path.join(state, "compacted"))

    expected = ingest.merge_intake(claims, intake)
    _same(claims_stream.current_claims(spark, claims, state), expected)
    _same(claims_stream.current_denial_rates(spark, state, claims), denial_rate_by_category(expected))


def test_a_backlog_of_small_files_is_one_batch(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.001")
    claims, intake = tables.claims(spark, d), tables.intake(spark, d)
    intake.repartition(6).write.parquet(str(tmp_path / "feed"))
    state = str(tmp_path / "state")
    claims_stream.start(spark, str(tmp_path / "feed"), claims, state, str(tmp_path / "checkpoint"), keep_counts=True).awaitTermination()
    assert os.listdir(os.path.join(state, "winners")) == ["batch_id=0"]
    expected = ingest.merge_intake(claims, intake)
    _same(claims_stream.current_claims(spark, claims, state), expected)
    _same(claims_stream.current_denial_rates(spark, state, claims), denial_rate_by_category(expected))
