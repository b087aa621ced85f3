"""Scoring the claims that still wait for an outcome: the outcome report and the scores with top attributions."""

import os

import numpy as np

from claimlens.operators import tree_ensemble
from claimlens.plans import scoring_queries as sq
from claimlens.plans.frames import FIXED_FEATURES
from claimlens.sources import tables


def _scores(spark, data_dir):
    trees = tree_ensemble.load_ensemble(tables.tree_models(spark, data_dir), sq.TREE_MODEL_ID)
    features = sq.open_claim_features(spark, data_dir)
    return trees, features, tree_ensemble.score(features, trees, classes=3).toPandas().set_index("claim_id")


def test_outcome_report_names_and_rounds_the_scores(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    _, _, expected = _scores(spark, data_dir)
    report = sq.outcome_report(spark, data_dir).toPandas().set_index("claim_id")
    assert list(report.columns) == sq.REPORT_COLUMNS
    assert report.index.is_unique
    open_ids = {r[0] for r in tables.open_claims(spark, data_dir).select("claim_id").distinct().collect()}
    assert set(report.index) == open_ids
    names = np.array(["Denied", "Document Request", "Paid"])
    assert (report["Predicted Outcome"].to_numpy() == names[expected.loc[report.index, "prediction"].to_numpy()]).all()
    for k, col in enumerate(sq.REPORT_COLUMNS[1:]):
        text = report[col]
        assert text.str.fullmatch(r"[01]\.\d{3}").all()
        assert np.abs(text.astype(float).to_numpy() - expected.loc[report.index, f"p_{k}"].to_numpy()).max() <= 0.0005 + 1e-12


def test_open_claim_scores_match_scoring_and_brute_force_top_feature(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    trees, features, expected = _scores(spark, data_dir)
    got = sq.open_claims_scores(spark, data_dir).toPandas().set_index("claim_id")
    assert len(got) == len(expected) and set(got.index) == set(expected.index)
    e = expected.loc[got.index]
    for k, name in enumerate(sq.PROBABILITY_NAMES):
        assert np.abs(got[name].to_numpy() - e[f"p_{k}"].to_numpy()).max() < 1e-9
    assert (got["prediction"].to_numpy() == e["prediction"].to_numpy()).all()
    # Brute force: the largest attribution of the predicted class, ties to the name that sorts last.
    long = tree_ensemble.explain(features, trees, FIXED_FEATURES, classes=3).toPandas()
    long = long.merge(got[["prediction"]], left_on="claim_id", right_index=True)
    mine = long[long["class_index"] == long["prediction"]].sort_values(["claim_id", "shap_value", "feature"])
    top = mine.groupby("claim_id").tail(1).set_index("claim_id")
    assert (got.loc[top.index, "top_feature"] == top["feature"]).all()
    assert np.allclose(got.loc[top.index, "top_attribution"], top["shap_value"], rtol=0, atol=1e-12)
