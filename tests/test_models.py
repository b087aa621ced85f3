"""Model operators against independent NumPy computations, and held-out laws of the model jobs."""

import itertools
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlens.operators import tree_ensemble
from claimlens.operators.tree_ensemble import Node, Tree
from claimlens.plans import model_queries


def _made_up(spark, n=400, seed=1):
    # Made-up rows: three ordered classes driven by two features, plus a noise feature.
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    score = 1.5 * x[:, 0] - x[:, 1] + rng.normal(scale=0.7, size=n)
    y = np.digitize(score, [-0.5, 0.7])
    rows = [(i + 1, int(y[i]), *map(float, x[i])) for i in range(n)]
    return spark.createDataFrame(rows, "claim_id long, label int, a double, b double, c double"), x, y


def _brute_shapley(tree: Tree, xrow: dict, features):
    def value(subset):
        def walk(i):
            n = tree.nodes[i]
            if n.is_leaf:
                return n.leaf_value
            if n.feature in subset:
                v = xrow[n.feature]
                go_left = n.missing_left if v is None else v < n.threshold
                return walk(n.left if go_left else n.right)
            l, r = tree.nodes[n.left], tree.nodes[n.right]
            return (l.cover * walk(n.left) + r.cover * walk(n.right)) / n.cover

        return walk(0)

    m = len(features)
    out = {}
    for j in features:
        others = [f for f in features if f != j]
        total = 0.0
        for size in range(m):
            for s in itertools.combinations(others, size):
                w = math.factorial(size) * math.factorial(m - size - 1) / math.factorial(m)
                total += w * (value(set(s) | {j}) - value(set(s)))
        out[j] = total
    return out, value(set())


def test_shapley_matches_subset_enumeration(spark):
    # A made-up depth-2 tree over three features, with a missing-value rule.
    nodes = {
        0: Node(0, "a", 0.0, True, 1, 2, None, 10.0),
        1: Node(1, "b", 1.0, False, 3, 4, None, 6.0),
        2: Node(2, "c", -1.0, True, 5, 6, None, 4.0),
        3: Node(3, None, None, None, None, None, 0.5, 2.0),
        4: Node(4, None, None, None, None, None, -0.25, 4.0),
        5: Node(5, None, None, None, None, None, 1.0, 1.0),
        6: Node(6, None, None, None, None, None, -1.5, 3.0),
    }
    tree = Tree(0, 0, nodes)
    rows = [(1, -0.5, 2.0, 0.0), (2, 0.3, None, -2.0), (3, None, 0.5, 1.0)]
    df = spark.createDataFrame(rows, "claim_id long, a double, b double, c double")
    got = tree_ensemble.explain(df, [tree], ["a", "b", "c"], classes=1).toPandas()
    for key, a, b, c in rows:
        want, base = _brute_shapley(tree, {"a": a, "b": b, "c": c}, ["a", "b", "c"])
        sub = got[got.claim_id == key].set_index("feature")
        for f in "abc":
            assert math.isclose(sub.loc[f, "shap_value"], want[f], abs_tol=1e-12)
        assert math.isclose(sub["base_value"].iloc[0], base, abs_tol=1e-12)


def test_forest_beats_majority_on_held_out_claims(spark, data_root, tmp_path):
    from claimlens.operators import metrics
    from claimlens.plans import model_queries as mq
    from claimlens.operators.rows import labelled_claims
    from claimlens.sources import tables

    d = os.path.join(data_root, "sf0.01")
    out = mq.random_forest(spark, d, str(tmp_path / "forest")).cache()
    lab = labelled_claims(tables.claims(spark, d)).select("claim_id", "appealOutcome_encoded")
    scored = out.join(lab, "claim_id")
    sums = scored.select(F.aggregate("probability", F.lit(0.0), lambda a, b: a + b).alias("s")).toPandas()["s"]
    assert np.allclose(sums, 1.0, atol=1e-6)
    f1 = metrics.macro_f1(metrics.confusion_counts(scored, "appealOutcome_encoded", "prediction")).first()[0]
    top_share = scored.groupBy("appealOutcome_encoded").count().agg(F.max("count")).first()[0] / scored.count()
    majority_f1 = (2 * top_share / (1 + top_share)) / 3
    assert f1 > majority_f1


def test_split_frames_are_built_once(spark):
    """A fit reads its training rows many times; no read may join or derive them again."""
    claims = spark.range(60).select("id", F.element_at(F.array(F.lit("Denied"), F.lit("Document Request"), F.lit("Paid")), (F.col("id") % 3 + 1).cast("int")).alias("appealOutcome"))
    claims = claims.withColumnRenamed("id", "claim_id")
    assigned, _ = model_queries.holdout(claims)
    train, test = model_queries._with_split(claims, assigned)
    assert (train.count(), test.count()) == (48, 12)
    for part in (assigned, train, test):
        plan = part._jdf.queryExecution().optimizedPlan().toString()
        assert "Join" not in plan and "Aggregate" not in plan and "Window" not in plan
