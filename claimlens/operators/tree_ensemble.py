"""Saved boosted-tree ensembles: scoring and exact Shapley attributions.

A model is a small, fixed-size table of nodes (it does not grow with the
claims), so it is read to the driver once and compiled:

* for scoring, every tree becomes a nested ``CASE`` expression and each
  class margin their sum, evaluated by Catalyst inside generated code;
* for attributions, the trees are shipped to ``mapInArrow`` tasks, which
  compute exact path-dependent Shapley values for a whole Arrow batch at a
  time with NumPy.

Traversal rule: at an internal node go left when the feature is strictly
below the threshold, else right; a missing value goes left exactly when
``missing_left``. A node with a leaf value is a leaf.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Node:
    node_id: int
    feature: str | None
    threshold: float | None
    missing_rule: bool | None
    left: int | None
    right: int | None
    leaf_value: float | None
    cover: float

    @property
    def is_leaf(self) -> bool:
        return self.leaf_value is not None

    @property
    def missing_left(self) -> bool:
        return bool(self.missing_rule)


class MalformedModel(ValueError):
    """A saved model's nodes do not form complete trees."""


@dataclass
class Tree:
    tree_id: int
    class_index: int
    nodes: dict[int, Node] = field(default_factory=dict)

    def features(self) -> list[str]:
        return sorted({n.feature for n in self.nodes.values() if not n.is_leaf})


def load_ensemble(model_nodes: DataFrame, model_id: str) -> list[Tree]:
    """Read one model's nodes (a fixed-size table) into trees, ordered by tree id."""
    rows = (
        model_nodes.where(F.col("model_id") == F.lit(model_id))
        .dropDuplicates(["model_id", "tree_id", "node_id"])
        .collect()
    )
    trees: dict[int, Tree] = {}
    for r in rows:
        t = trees.setdefault(r["tree_id"], Tree(r["tree_id"], r["class_index"]))
        t.nodes[r["node_id"]] = Node(
            r["node_id"],
            r["feature"],
            r["threshold"],
            r["missing_left"],
            r["left_child"],
            r["right_child"],
            r["leaf_value"],
            float(r["cover"]),
        )
    if not trees:
        raise MalformedModel(f"no nodes for model {model_id!r}")
    problems = [p for k in sorted(trees) for p in _check(trees[k])]
    if problems:
        raise MalformedModel(f"model {model_id!r}: " + "; ".join(problems[:10]))
    return [trees[k] for k in sorted(trees)]


def _check(tree: Tree) -> list[str]:
    """Every internal node needs a feature, a threshold, a missing rule and both children."""
    problems = []
    if 0 not in tree.nodes:
        return [f"tree {tree.tree_id} has no root"]
    for n in tree.nodes.values():
        where = f"tree {tree.tree_id} node {n.node_id}"
        if n.is_leaf:
            if math.isnan(n.leaf_value):
                problems.append(f"{where}: leaf value is NaN")
            continue
        if n.feature is None:
            problems.append(f"{where}: neither a leaf value nor a feature")
        if n.threshold is None or math.isnan(n.threshold):
            problems.append(f"{where}: no threshold")
        if n.missing_rule is None:
            problems.append(f"{where}: no missing-value rule")
        for child in (n.left, n.right):
            if child is None or child not in tree.nodes:
                problems.append(f"{where}: child {child} is absent")
    return problems


def tree_expression(tree: Tree, node_id: int = 0) -> Column:
    """The tree's leaf value for a row, as a Catalyst expression."""
    node = tree.nodes[node_id]
    if node.is_leaf:
        return F.lit(float(node.leaf_value))
    x = F.col(f"`{node.feature}`")
    left = tree_expression(tree, node.left)
    right = tree_expression(tree, node.right)
    missing = x.isNull() | F.isnan(x.cast("double"))
    return F.when(missing, left if node.missing_left else right).when(x < F.lit(node.threshold), left).otherwise(right)


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum as a balanced tree, so the expression depth grows with log(n), not n."""
    if not terms:
        return F.lit(0.0)
    while len(terms) > 1:
        terms = [terms[i] + terms[i + 1] if i + 1 < len(terms) else terms[i] for i in range(0, len(terms), 2)]
    return terms[0]


def class_margins(trees: Sequence[Tree], classes: int) -> list[Column]:
    """Margin of every class: the sum of its trees' leaf values."""
    per_class: list[list[Column]] = [[] for _ in range(classes)]
    for t in trees:
        per_class[t.class_index].append(tree_expression(t))
    return [_balanced_sum(terms) for terms in per_class]


# Ensembles with more nodes than this are scored in Arrow batches rather than as one expression:
# beyond a few hundred nodes the optimizer and code generation spend more on the expression than
# the batches cost (the 90-tree saved model scores three to five times faster in batches).
EXPRESSION_NODE_LIMIT = 256


def _flat(tree: Tree, features: Sequence[str]):
    """Node arrays of a tree for vectorised traversal."""
    size = max(tree.nodes) + 1
    feat = np.full(size, -1)
    thr = np.zeros(size)
    left = np.zeros(size, dtype=np.int64)
    right = np.zeros(size, dtype=np.int64)
    miss_left = np.zeros(size, dtype=bool)
    value = np.zeros(size)
    index = {f: i for i, f in enumerate(features)}
    for n in tree.nodes.values():
        if n.is_leaf:
            value[n.node_id] = n.leaf_value
        else:
            feat[n.node_id] = index[n.feature]
            thr[n.node_id] = n.threshold
            left[n.node_id], right[n.node_id] = n.left, n.right
            miss_left[n.node_id] = n.missing_left
    return feat, thr, left, right, miss_left, value


def _level_splits(flat) -> list[tuple[int, float]] | None:
    """Feature and threshold of every level, if all nodes of a full binary tree share them by level and missing goes right."""
    feat, thr, left, right, miss_left, _ = flat
    depth = len(feat).bit_length() - 1
    inner = np.arange((1 << depth) - 1)
    if len(feat) != (1 << depth + 1) - 1 or (feat[inner] < 0).any() or (feat[len(inner) :] >= 0).any() or miss_left.any():
        return None
    if (left[inner] != 2 * inner + 1).any() or (right[inner] != 2 * inner + 2).any():
        return None
    levels = [slice((1 << d) - 1, (2 << d) - 1) for d in range(depth)]
    if any((feat[s] != feat[s.start]).any() or (thr[s] != thr[s.start]).any() for s in levels):
        return None
    return [(int(feat[s.start]), float(thr[s.start])) for s in levels]


def _margins_arrow(trees: Sequence[Tree], features: Sequence[str], classes: int, keep: Sequence[str]):
    """mapInArrow: class margins of every row.

    Trees with one split per level need no walk from node to node: a row's leaf
    is the number that its comparisons spell, and trees in a row with the same
    splits share it.
    """
    flats = [(t.class_index, flat := _flat(t, features), _level_splits(flat)) for t in trees]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = np.stack(
                [np.asarray(batch.column(f).cast(pa.float64()).to_numpy(zero_copy_only=False), dtype=float) for f in features],
                axis=1,
            )
            rows = np.arange(len(x))
            margins = np.zeros((len(x), classes))
            columns, spelt = np.ascontiguousarray(x.T), None
            for k, (feat, thr, left, right, miss_left, value), levels in flats:
                if levels is not None:
                    if levels != spelt:
                        spelt, leaf = levels, np.zeros(len(x), np.int64)
                        for f, cut in levels:
                            with np.errstate(invalid="ignore"):
                                leaf = 2 * leaf + ~(columns[f] < cut)
                    margins[:, k] += value[leaf + (1 << len(levels)) - 1]
                    continue
                node = np.zeros(len(x), dtype=np.int64)
                while True:
                    f = feat[node]
                    active = f >= 0
                    if not active.any():
                        break
                    v = x[rows, np.maximum(f, 0)]
                    missing = np.isnan(v)
                    with np.errstate(invalid="ignore"):
                        go_left = np.where(missing, miss_left[node], v < thr[node])
                    node = np.where(active, np.where(go_left, left[node], right[node]), node)
                margins[:, k] += value[node]
            cols = {c: batch.column(c) for c in keep}
            for k in range(classes):
                cols[f"margin_{k}"] = pa.array(margins[:, k])
            yield pa.RecordBatch.from_pydict(cols)

    return run


def softmax(margins: Sequence[Column]) -> list[Column]:
    """Class probabilities from margins, shifted by the largest margin for stability."""
    top = F.greatest(*margins) if len(margins) > 1 else margins[0]
    exps = [F.exp(m - top) for m in margins]
    total = exps[0]
    for e in exps[1:]:
        total = total + e
    return [e / total for e in exps]


def argmax(values: Sequence[Column]) -> Column:
    """Index of the largest value, ties to the lower index."""
    expr = None
    for i, v in enumerate(values[:-1]):
        cond = None
        for j in range(i + 1, len(values)):
            c = v >= values[j]
            cond = c if cond is None else cond & c
        for j in range(i):
            c = v > values[j]
            cond = cond & c
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    last = F.lit(len(values) - 1)
    return (expr.otherwise(last) if expr is not None else last).cast("int")


def score(features: DataFrame, trees: Sequence[Tree], classes: int = 3, keep: Sequence[str] = ("claim_id",)) -> DataFrame:
    """``keep..., margin_k..., p_k..., prediction`` for every row."""
    if sum(len(t.nodes) for t in trees) <= EXPRESSION_NODE_LIMIT:
        margins = class_margins(trees, classes)
        staged = features.select(*keep, *[m.alias(f"margin_{k}") for k, m in enumerate(margins)])
    else:
        used = sorted({n.feature for t in trees for n in t.nodes.values() if not n.is_leaf})
        inputs = features.select(*keep, *[F.col(f"`{f}`").cast("double").alias(f) for f in used if f not in keep])
        fields = [inputs.schema[c].simpleString() for c in keep]
        schema = ", ".join(fields + [f"margin_{k} double" for k in range(classes)])
        staged = inputs.mapInArrow(_margins_arrow(trees, used, classes, keep), schema)
    probs = softmax([F.col(f"margin_{k}") for k in range(classes)])
    staged = staged.select("*", *[p.alias(f"p_{k}") for k, p in enumerate(probs)])
    return staged.withColumn("prediction", argmax([F.col(f"p_{k}") for k in range(classes)]))


# ---------------------------------------------------------------- exact Shapley values


def _shapley_weights(n: int) -> list[float]:
    """Weight of a coalition of size s when n players exist: s! (n - s - 1)! / n!."""
    return [math.factorial(s) * math.factorial(n - s - 1) / math.factorial(n) for s in range(n)]


def _tree_values(tree: Tree, x: dict[str, np.ndarray], used: list[str]) -> np.ndarray:
    """v(S) for every subset S of ``used`` (as bitmasks), for every row: shape (2^|used|, rows).

    v(S) follows the row's branch at nodes whose feature is in S and elsewhere
    averages both children weighted by cover.
    """
    rows = len(next(iter(x.values())))
    pos = {f: i for i, f in enumerate(used)}
    n_sub = 1 << len(used)
    masks = np.arange(n_sub)
    out = np.zeros((n_sub, rows))

    def walk(node_id: int, weight: np.ndarray) -> None:
        node = tree.nodes[node_id]
        if node.is_leaf:
            out[:] += weight * node.leaf_value
            return
        v = x[node.feature]
        missing = np.isnan(v)
        with np.errstate(invalid="ignore"):
            goes_left = np.where(missing, node.missing_left, v < node.threshold)
        in_s = ((masks >> pos[node.feature]) & 1).astype(bool)[:, None]
        left, right = tree.nodes[node.left], tree.nodes[node.right]
        cover = node.cover if node.cover > 0 else 1.0
        wl = np.where(in_s, goes_left[None, :].astype(float), left.cover / cover)
        wr = np.where(in_s, (~goes_left)[None, :].astype(float), right.cover / cover)
        walk(node.left, weight * wl)
        walk(node.right, weight * wr)

    walk(0, np.ones((n_sub, rows)))
    return out


def tree_shapley(tree: Tree, x: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Shapley value of each feature the tree uses, and v(empty), for every row.

    Features the tree never splits on are dummy players: their value is 0 and
    leaving them out of the coalitions does not change anyone else's value.
    """
    used = tree.features()
    values = _tree_values(tree, x, used)
    n = len(used)
    weights = _shapley_weights(n) if n else []
    phi = {}
    for j, f in enumerate(used):
        bit = 1 << j
        total = np.zeros(values.shape[1])
        for s in range(1 << n):
            if s & bit:
                continue
            size = bin(s).count("1")
            total += weights[size] * (values[s | bit] - values[s])
        phi[f] = total
    return phi, values[0]


class _Attributions:
    """Shapley values of an ensemble, looked up by the bins that a row's features fall in.

    What a tree gives a row depends only on the outcomes of its comparisons. So
    every tree's values are worked out once per combination of bins between its
    thresholds, the missing value being a bin of its own. Trees with more than
    ``most`` combinations are worked out row by row.
    """

    def __init__(self, trees: Sequence[Tree], features: Sequence[str], classes: int, most: int = 1 << 14):
        self.features, self.classes = list(features), classes
        cuts = [{f: np.unique([n.threshold for n in t.nodes.values() if n.feature == f and not n.is_leaf]) for f in t.features()} for t in trees]
        self.edges = {f: np.unique(np.concatenate([c[f] for c in cuts if f in c])) for f in features if any(f in c for c in cuts)}
        self.steps = []
        for tree, own in zip(trees, cuts):
            shape = [len(c) + 2 for c in own.values()]
            if not own or math.prod(shape) > most:
                self.steps.append((tree, None, None, None))
                continue
            grid = np.meshgrid(*[np.concatenate([[-np.inf], c, [np.nan]]) for c in own.values()], indexing="ij")
            phi, empty = tree_shapley(tree, {f: g.ravel() for f, g in zip(own, grid)})
            # For every bin of all trees' thresholds, what it adds to the number of the tree's combination.
            places = {}
            for i, (f, c) in enumerate(own.items()):
                bins = np.concatenate([[0], np.searchsorted(c, self.edges[f], side="right"), [len(c) + 1]])
                places[f] = bins * math.prod(shape[i + 1 :])
            self.steps.append((tree, places, phi, empty[0]))

    def __call__(self, x: dict[str, np.ndarray], rows: int) -> tuple[np.ndarray, np.ndarray]:
        """Shapley values (class, feature, row) and base values (class, row) of a batch."""
        phi, base = np.zeros((self.classes, len(self.features), rows)), np.zeros((self.classes, rows))
        index = {f: i for i, f in enumerate(self.features)}
        bins = {f: np.where(np.isnan(x[f]), len(edges) + 1, np.searchsorted(edges, x[f], side="right")) for f, edges in self.edges.items()}
        for tree, places, values, empty in self.steps:
            if places is None:
                values, empty = tree_shapley(tree, x)
            else:
                cell = sum(place.take(bins[f]) for f, place in places.items())
                values = {f: v.take(cell) for f, v in values.items()}
            for f, v in values.items():
                phi[tree.class_index, index[f]] += v
            base[tree.class_index] += empty
        return phi, base


def attributions_arrow(trees: Sequence[Tree], features: Sequence[str], classes: int, key: str = "claim_id"):
    """A ``mapInArrow`` function emitting (key, class_index, feature, shap_value, base_value)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attributions = _Attributions(trees, features, classes)
        for batch in batches:
            if batch.num_rows == 0:
                continue
            keys = batch.column(key).to_numpy(zero_copy_only=False)
            x = {
                f: np.asarray(batch.column(f).cast(pa.float64()).to_numpy(zero_copy_only=False), dtype=float)
                for f in features
            }
            rows = len(keys)
            phi, base = attributions(x, rows)
            out_keys = np.tile(keys, classes * len(features))
            out_class = np.repeat(np.arange(classes, dtype=np.int32), len(features) * rows)
            out_feature = pa.array(features, pa.string()).take(pa.array(np.tile(np.repeat(np.arange(len(features)), rows), classes)))
            out_value = phi.reshape(-1)
            out_base = np.repeat(base, len(features), axis=0).reshape(-1)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(out_keys),
                    pa.array(out_class, pa.int32()),
                    out_feature,
                    pa.array(out_value, pa.float64()),
                    pa.array(out_base, pa.float64()),
                ],
                names=[key, "class_index", "feature", "shap_value", "base_value"],
            )

    return run


def top_attributions_arrow(trees: Sequence[Tree], features: Sequence[str], classes: int, key: str = "claim_id"):
    """A ``mapInArrow`` function emitting, per row, every class margin and the feature with the
    largest Shapley value for every class (equal values: the name that sorts last), with that value.

    Margins are base plus the row's Shapley values, so one pass yields scores
    and explanations together, one output row per input row.
    """
    # Order in which equal values are broken: the feature name sorting last wins.
    by_name = np.argsort(np.array(features, dtype=object))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attributions = _Attributions(trees, features, classes)
        for batch in batches:
            if batch.num_rows == 0:
                continue
            keys = batch.column(key).to_numpy(zero_copy_only=False)
            x = {
                f: np.asarray(batch.column(f).cast(pa.float64()).to_numpy(zero_copy_only=False), dtype=float)
                for f in features
            }
            phi, base = attributions(x, len(keys))
            arrays, names = [pa.array(keys)], [key]
            for k in range(classes):
                ordered = phi[k][by_name]  # (features in name order, rows)
                # argmax over the reversed order picks the last name among equal values.
                pos = len(features) - 1 - np.argmax(ordered[::-1], axis=0)
                best = by_name[pos]
                arrays += [
                    pa.array(base[k] + phi[k].sum(axis=0)),
                    pa.array(np.array(features, dtype=object)[best], pa.string()),
                    pa.array(phi[k][best, np.arange(len(keys))]),
                ]
                names += [f"margin_{k}", f"top_{k}", f"top_value_{k}"]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return run


def explain_top(features: DataFrame, trees: Sequence[Tree], feature_names: Sequence[str], classes: int = 3, key: str = "claim_id") -> DataFrame:
    """Per row: class margins and each class's strongest feature and its Shapley value (no shuffle)."""
    fn = top_attributions_arrow(trees, list(feature_names), classes, key)
    schema = ", ".join([f"{key} bigint"] + [f"margin_{k} double, top_{k} string, top_value_{k} double" for k in range(classes)])
    cols = [key] + [F.col(f"`{f}`").cast("double").alias(f) for f in feature_names]
    return features.select(*cols).mapInArrow(fn, schema)


def explain(features: DataFrame, trees: Sequence[Tree], feature_names: Sequence[str], classes: int = 3, key: str = "claim_id") -> DataFrame:
    """Long table of exact Shapley attributions: one row per row key, class and feature."""
    fn = attributions_arrow(trees, list(feature_names), classes, key)
    schema = f"{key} bigint, class_index int, feature string, shap_value double, base_value double"
    cols = [key] + [F.col(f"`{f}`").cast("double").alias(f) for f in feature_names]
    return features.select(*cols).mapInArrow(fn, schema)
