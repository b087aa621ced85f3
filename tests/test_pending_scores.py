"""Streamed predictions equal those of the merged table, also after a stop and a replay."""

import os
import shutil

from pyspark.sql import functions as F

from claimlens.operators import tree_ensemble
from claimlens.plans import stream_queries as stq
from claimlens.plans.frames import fixed_features_of
from claimlens.plans.scoring_queries import TREE_MODEL_ID
from claimlens.sources import tables
from claimlens.streaming import ingest


def test_scores_survive_a_stop_and_a_replay(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.001")
    claims, intake = tables.claims(spark, d), tables.intake(spark, d)
    feed, source, state = tmp_path / "feed", tmp_path / "source", str(tmp_path / "state")
    source.mkdir()
    intake.withColumn("part", F.pmod(F.hash("record_id"), F.lit(4))).repartition("part").write.partitionBy("part").parquet(str(feed))

    def deliver(parts):
        for part in parts:
            for name in os.listdir(feed / f"part={part}"):
                if name.endswith(".parquet"):
                    shutil.copy(feed / f"part={part}" / name, source / f"{part}-{name}")

    run = lambda: stq.score_intake_stream(spark, d, state, str(source))
    deliver([3, 1])
    run()
    # Forget the last commit, so that its batch is replayed, and the success markers.
    commits = os.path.join(state, "checkpoint", "commits")
    last = max(int(x) for x in os.listdir(commits) if x.isdigit())
    for name in (os.path.join(commits, str(last)), os.path.join(commits, f".{last}.crc"), os.path.join(state, "scores", "_SUCCESS")):
        if os.path.exists(name):
            os.remove(name)
    deliver([0, 2])
    got = {r.claim_id: r for r in run().collect()}

    merged = ingest.merge_intake(claims, intake).where("appealOutcome is null or appealOutcome = 'Pending'")
    trees = tree_ensemble.load_ensemble(tables.tree_models(spark, d), TREE_MODEL_ID)
    expected = tree_ensemble.score(fixed_features_of(merged, stats_from=claims), trees, classes=3).collect()
    assert expected and set(got) == {r.claim_id for r in expected}
    for r in expected:
        mine = got[r.claim_id]
        assert mine.prediction == r.prediction
        assert max(abs(mine.p_denied - r.p_0), abs(mine.p_document_request - r.p_1), abs(mine.p_paid - r.p_2)) < 1e-9
