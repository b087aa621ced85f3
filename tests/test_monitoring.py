"""Monitoring jobs and claim history against independent DuckDB statements, and running sums on a group that spans slices."""

import os

import pytest
from claimlens.operators.tree_ensemble import MalformedModel
from claimlens.plans import ingest_queries as iq
from claimlens.plans import monitoring_queries as mon
from tests.oracle import assert_same_rows

TREE_JOBS = [
    (mon.precision_recall_curves, mon.PRECISION_RECALL_CURVES_SQL),
    (mon.gain_lift_table, mon.GAIN_LIFT_TABLE_SQL),
    (mon.calibration_table, mon.CALIBRATION_TABLE_SQL),
    (mon.subgroup_performance, mon.SUBGROUP_PERFORMANCE_SQL),
    (mon.appeal_worklist, mon.APPEAL_WORKLIST_SQL),
]


@pytest.mark.parametrize("job,sql", TREE_JOBS, ids=[j[0].__name__ for j in TREE_JOBS])
def test_tree_model_jobs_match_duckdb(spark, data_root, job, sql):
    data_dir = os.path.join(data_root, "sf0.01")
    assert_same_rows(job(spark, data_dir), data_dir, sql)
    with pytest.raises(MalformedModel):
        job(spark, os.path.join(data_root, "odd"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(mon.feature_drift, mon.FEATURE_DRIFT_SQL), (iq.claim_history, iq.CLAIM_HISTORY_SQL)], ids=["drift", "history"])
def test_table_jobs_match_duckdb(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_open_versions_are_the_merged_table(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    merged = iq.claims_ingest(spark, data_dir)
    current = iq.claim_history(spark, data_dir).where("valid_to is null").select(*merged.columns)
    assert merged.exceptAll(current).isEmpty() and current.exceptAll(merged).isEmpty()
