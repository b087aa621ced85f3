"""Exact percentiles against DuckDB, with windows cut over several levels."""

import os

import duckdb
import pytest

from claimlens.operators.quantiles import exact_percentiles
from claimlens.sources import tables

PROBS = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("sort_limit", [3, 1_000_000])
def test_grouped_percentiles_match_duckdb(spark, data_root, folder, sort_limit):
    data_dir = os.path.join(data_root, folder)
    got = {
        (r["appealOutcome"], r["p"]): (r["n"], r["value"])
        for r in exact_percentiles(
            tables.claims(spark, data_dir), "totalCharges", PROBS, ["appealOutcome"], sort_limit=sort_limit
        ).collect()
    }
    con = duckdb.connect()
    path = os.path.join(data_dir, "claims.parquet")
    expected = {}
    for p in PROBS:
        rows = con.execute(
            f"SELECT appealOutcome, count(*), quantile_cont(totalCharges, {p}) FROM read_parquet('{path}') "
            "WHERE totalCharges IS NOT NULL AND NOT isnan(totalCharges) GROUP BY 1"
        ).fetchall()
        for g, n, v in rows:
            expected[(g, p)] = (n, v)
    assert got.keys() == expected.keys()
    for k, (n, v) in expected.items():
        assert got[k][0] == n
        assert got[k][1] == pytest.approx(v, rel=1e-9, abs=1e-9)


def test_ungrouped_percentiles_with_repeated_values(spark):
    # Made-up values: one value repeated many times among a few others.
    values = [5.0] * 500 + [1.0, 2.0, 3.0, 9.0, 10.0] + [None, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = {r["p"]: r["value"] for r in exact_percentiles(df, "x", [0.0, 0.001, 0.5, 0.999, 1.0], sort_limit=2).collect()}
    clean = sorted(v for v in values if v is not None and v == v)
    for p, v in got.items():
        pos = p * (len(clean) - 1)
        lo, hi = int(pos // 1), min(int(pos // 1) + 1, len(clean) - 1)
        assert v == pytest.approx(clean[lo] + (pos - lo) * (clean[hi] - clean[lo]))
