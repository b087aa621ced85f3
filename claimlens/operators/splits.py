"""Repeatable train/validation/test splits and cross-validation folds.

Every assignment is a function of the seed and the row's key alone, so it is
the same on every run, partitioning and row order. ``randomSplit`` is not:
it samples per partition.

Stratified splits need each row's rank inside its class in a hash order. A
window over the class would put a whole class (half the table) in one task,
so rows are first spread over hash buckets: bucket counts (a table of
classes x buckets) give each bucket's starting rank, and only rows of one
bucket are sorted together.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.operators.lookup import attach

_UNIT = float(1 << 53)

# Rows per hash bucket when ranking inside classes.
ROWS_PER_BUCKET = 4096


def hash_unit(key: str | Column, seed: int, salt: str) -> Column:
    """A uniform number in [0, 1) fixed by seed, purpose and key."""
    k = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), k)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_UNIT)


def random_split(
    df: DataFrame,
    weights: Sequence[float] = (0.7, 0.15, 0.15),
    names: Sequence[str] = ("train", "validation", "test"),
    seed: int = 42,
    key: str = "claim_id",
    out: str = "split",
) -> DataFrame:
    """Add ``out`` naming each row's part, drawn by hash with the given shares."""
    total = float(sum(weights))
    u = hash_unit(key, seed, "random_split")
    expr = None
    edge = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        edge += w / total
        expr = F.when(u < F.lit(edge), F.lit(name)) if expr is None else expr.when(u < F.lit(edge), F.lit(name))
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    return df.withColumn(out, expr)


def class_rank(
    df: DataFrame,
    label: str,
    key: str = "claim_id",
    seed: int = 42,
    salt: str = "rank",
    out: str = "_rank",
    order: Column | None = None,
) -> DataFrame:
    """Add ``out``: the row's 1-based position inside its class, ordered by hash then key.

    ``order`` replaces the hash with any value in [0, 1) (for example a
    monotone map of a score); buckets then follow that value.
    """
    u = hash_unit(key, seed, salt) if order is None else order
    rows = df.withColumn("_u", u)
    counts = rows.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    sizes = {r[label]: r["_n"] for r in counts.collect()}
    largest = max(sizes.values()) if sizes else 0
    buckets = max(1, min(1 << 16, math.ceil(largest / ROWS_PER_BUCKET)))
    rows = rows.withColumn("_b", F.least(F.floor(F.col("_u") * buckets), F.lit(buckets - 1)).cast("int"))
    per_bucket = rows.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    per_bucket = per_bucket.withColumn(
        "_start", F.sum("_bn").over(Window.partitionBy(label).orderBy("_b")) - F.col("_bn")
    ).drop("_bn")
    rows = attach(rows, per_bucket, [label, "_b"], how="inner", lookup_rows=len(sizes) * buckets)
    within = Window.partitionBy(label, "_b").orderBy("_u", key)
    return rows.withColumn(out, F.col("_start") + F.row_number().over(within)).drop("_u", "_b", "_start")


def first_of_class(df: DataFrame, label: str, quotas: dict, key: str = "claim_id", seed: int = 42, salt: str = "rank", out: str = "_first") -> DataFrame:
    """Add ``out``: whether the row is among the first ``quotas[class]`` of its class in the order of :func:`class_rank`.

    Only the hash bucket that holds a class's last row taken is sorted; every
    other row is compared with that row where it lies, without a shuffle.
    """
    sizes = class_sizes(df, label)
    buckets = max(1, min(1 << 16, math.ceil(max(sizes.values(), default=0) / ROWS_PER_BUCKET)))
    rows = df.select(label, key, hash_unit(key, seed, salt).alias("_u"))
    rows = rows.withColumn("_b", F.least(F.floor(F.col("_u") * buckets), F.lit(buckets - 1)).cast("int"))
    reached = F.sum("_n").over(Window.partitionBy(label).orderBy("_b"))
    filled = rows.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n")).withColumn("_reached", reached)
    some = {c: q for c, q in quotas.items() if 0 < q < sizes.get(c, 0)}
    last = F.lit(False)
    for c, q in some.items():
        last = last | ((F.col(label) == F.lit(c)) & (F.col("_reached") >= q) & (F.col("_reached") - F.col("_n") < q))
    last = {r[label]: (r["_b"], some[r[label]] - r["_reached"] + r["_n"]) for r in filled.where(last).collect()}

    near, wanted = F.lit(False), F.lit(False)
    for c, (b, place) in last.items():
        near = near | ((F.col(label) == F.lit(c)) & (F.col("_b") == b))
        wanted = wanted | ((F.col(label) == F.lit(c)) & F.col("_place").between(place, place + 1))
    place = F.row_number().over(Window.partitionBy(label).orderBy("_u", key))
    edges: dict = {}
    for r in rows.where(near).withColumn("_place", place).where(wanted).orderBy("_place").collect() if last else []:
        edges.setdefault(r[label], []).append((r["_u"], r[key]))
    if any(e[0][1] is None or e[0] == e[-1] and len(e) > 1 for e in edges.values()):
        # Rows that share the last key taken differ only in their rank.
        taken = F.lit(False)
        for c, q in quotas.items():
            taken = taken | ((F.col(label) == F.lit(c)) & (F.col("_rank") <= q))
        return class_rank(df, label, key, seed, salt).withColumn(out, taken).drop("_rank")

    u, taken = hash_unit(key, seed, salt), F.lit(False)
    for c, q in quotas.items():
        if c in edges:
            unit, last_key = edges[c][0]
            inside = (u < F.lit(unit)) | ((u == F.lit(unit)) & (F.col(key) <= F.lit(last_key)))
        else:
            inside = F.lit(q > 0)
        taken = taken | ((F.col(label) == F.lit(c)) & inside)
    return df.withColumn(out, F.coalesce(taken, F.lit(False)))


def class_sizes(df: DataFrame, label: str) -> dict:
    """Rows per class: one small aggregate."""
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def holdout_quotas(sizes: dict, share: float) -> dict:
    """Rows to hold out per class: ceil(share * n) in total, shared by largest remainder.

    Each class gets floor(share * n_c); the rest go one each to the classes
    with the largest fractional parts (ties to the larger class, then the
    lower label).
    """
    frac = Fraction(str(share))
    n = sum(sizes.values())
    total = math.ceil(frac * n)
    base = {c: math.floor(frac * m) for c, m in sizes.items()}
    rest = total - sum(base.values())
    order = sorted(sizes, key=lambda c: (-(frac * sizes[c] - base[c]), -sizes[c], c))
    for c in order[:rest]:
        base[c] += 1
    return base


def stratified_split(
    df: DataFrame,
    label: str,
    key: str = "claim_id",
    test_share: float = 0.2,
    seed: int = 42,
    out: str = "split",
    names: tuple[str, str] = ("train", "test"),
) -> DataFrame:
    """Add ``out`` = train or test, holding out each class's quota of lowest-hash rows."""
    quotas = holdout_quotas(class_sizes(df, label), test_share)
    held = first_of_class(df, label, quotas, key, seed, "stratified_split", out="_held")
    return held.withColumn(out, F.when(F.col("_held"), F.lit(names[1])).otherwise(F.lit(names[0]))).drop("_held")


def stratified_folds(df: DataFrame, label: str, key: str = "claim_id", k: int = 5, seed: int = 42, out: str = "fold") -> DataFrame:
    """Add ``out`` in 0..k-1: within each class fold sizes differ by at most one, larger folds first."""
    ranked = class_rank(df, label, key, seed, f"stratified_folds_{k}")
    return ranked.withColumn(out, ((F.col("_rank") - 1) % k).cast("int")).drop("_rank")
