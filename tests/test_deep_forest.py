"""Deep forests, and the linear jobs' standardisation, on small made-up rows."""

import numpy as np
import pytest

from claimlens.operators import tree_ensemble
from claimlens.operators.tree_ensemble import Node, Tree


def _rows(n=600, seed=3):
    rng = np.random.default_rng(seed)
    x = np.column_stack([rng.normal(size=(n, 3)), rng.integers(0, 4, n)])
    return x, ((x[:, 0] > 0).astype(int) + (x[:, 3] > 2))


def test_nan_follows_the_missing_branch_in_models_of_any_size(spark, monkeypatch):
    nodes = {0: Node(0, "a", 0.0, True, 1, 2, None, 2.0), 1: Node(1, None, None, None, None, None, -1.0, 1.0), 2: Node(2, None, None, None, None, None, 1.0, 1.0)}
    trees = [Tree(k, k, nodes) for k in range(2)]
    rows = spark.createDataFrame([(1, float("nan")), (2, None), (3, 5.0)], "claim_id long, a double")
    for limit in (0, 256):
        monkeypatch.setattr(tree_ensemble, "EXPRESSION_NODE_LIMIT", limit)
        got = tree_ensemble.score(rows, trees, classes=2).orderBy("claim_id").collect()
        assert [r.margin_0 for r in got] == [-1.0, -1.0, 1.0]
