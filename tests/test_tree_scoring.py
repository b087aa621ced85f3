"""Trees with one split per level are scored without walking their nodes, with the same margins."""

import math

import numpy as np
import pyarrow as pa

from claimlens.operators import tree_ensemble
from claimlens.operators.tree_ensemble import Node, Tree


def made_tree(k: int, splits: list[tuple[str, float]], seed: int) -> Tree:
    """A full tree made up for the test, all nodes of a level sharing one split."""
    rng, inner = np.random.default_rng(seed), (1 << len(splits)) - 1
    tree = Tree(seed, k)
    for n in range(2 * inner + 1):
        if n < inner:
            feature, cut = splits[(n + 1).bit_length() - 1]
            tree.nodes[n] = Node(n, feature, cut, False, 2 * n + 1, 2 * n + 2, None, 1.0)
        else:
            tree.nodes[n] = Node(n, None, None, None, None, None, float(rng.normal()), 1.0)
    return tree


def test_leaf_numbers_spelt_by_comparisons_match_a_walk(monkeypatch):
    trees = [made_tree(k, s, 3 * i + k) for i, s in enumerate([[("a", 0.0), ("b", 0.5)], [("b", -0.5), ("a", math.inf), ("a", 0.2)]]) for k in range(3)]
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=500), rng.normal(size=500)
    a[::7] = np.nan
    batch = pa.record_batch({"id": pa.array(range(500)), "a": pa.array(a), "b": pa.array(b)})
    assert all(tree_ensemble._level_splits(tree_ensemble._flat(t, ["a", "b"])) for t in trees)
    (spelt,) = tree_ensemble._margins_arrow(trees, ["a", "b"], 3, ["id"])(iter([batch]))
    monkeypatch.setattr(tree_ensemble, "_level_splits", lambda flat: None)
    (walked,) = tree_ensemble._margins_arrow(trees, ["a", "b"], 3, ["id"])(iter([batch]))
    assert spelt.equals(walked)


def test_trees_whose_levels_differ_are_walked():
    tree = made_tree(0, [("a", 0.0), ("b", 0.5)], 1)
    tree.nodes[2].threshold = 0.7
    assert tree_ensemble._level_splits(tree_ensemble._flat(tree, ["a", "b"])) is None


def test_attributions_are_worked_out_once_per_combination_of_bins(monkeypatch):
    trees = [made_tree(k, s, 3 * i + k) for i, s in enumerate([[("a", 0.0), ("b", 0.5)], [("b", -0.5), ("a", math.inf), ("a", 0.2)], []]) for k in range(2)]
    trees[1].nodes[0].missing_rule = True
    rng = np.random.default_rng(2)
    x = {f: np.round(rng.normal(size=3_000), 1) for f in "ab"}
    x["a"][::7] = np.nan
    x["b"][::5] = 0.5
    phi, base = np.zeros((2, 2, 3_000)), np.zeros((2, 3_000))
    for t in trees:
        values, empty = tree_ensemble.tree_shapley(t, x)
        base[t.class_index] += empty
        for f, v in values.items():
            phi[t.class_index, "ab".index(f)] += v
    asked, shapley = [], tree_ensemble.tree_shapley
    monkeypatch.setattr(tree_ensemble, "tree_shapley", lambda t, at: asked.append(len(at["a"]) if "a" in at else 0) or shapley(t, at))
    batch = pa.record_batch({"claim_id": pa.array(range(3_000)), **{f: pa.array(v) for f, v in x.items()}})
    (out,) = tree_ensemble.attributions_arrow(trees[:4], ["a", "b"], 2)(iter([batch]))
    assert max(asked) < 50  # combinations, not the 3,000 rows
    got, got_base = tree_ensemble._Attributions(trees, ["a", "b"], 2)(x, 3_000)
    assert (got == phi).all() and (got_base == base).all()
    assert out.column("feature").to_pylist()[::3_000] == ["a", "b", "a", "b"]
