"""Intake validation and merge against independent DuckDB statements, plus idempotence."""

import os

import pytest
from pyspark.sql import functions as F

from claimlens.plans import ingest_queries as iq
from claimlens.sources import tables
from claimlens.streaming import ingest
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_matches_duckdb(spark, data_root, folder, tmp_path):
    d = os.path.join(data_root, folder)
    assert_same_rows(iq.intake_quarantine(spark, d, str(tmp_path / "q")), d, iq.INTAKE_QUARANTINE_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merge_matches_duckdb(spark, data_root, folder, tmp_path):
    d = os.path.join(data_root, folder)
    assert_same_rows(iq.claims_ingest(spark, d, str(tmp_path / "m")), d, iq.CLAIMS_INGEST_SQL)


def test_merge_is_idempotent_and_order_free(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    claims, intake = tables.claims(spark, d), tables.intake(spark, d)
    once = ingest.merge_intake(claims, intake)
    # Applying the feed twice, reshuffled, must change nothing.
    twice = ingest.merge_intake(claims, intake.unionByName(intake.orderBy(F.rand(7))).repartition(5))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
