"""Split properties: completeness, exact quotas, fold balance, independence from partitioning."""

import math
import os

from pyspark.sql import functions as F

from claimlens.operators import splits
from claimlens.plans import split_queries


def test_holdout_quotas_largest_remainder():
    # 0.2 * (101, 53, 7) = 20.2, 10.6, 1.4 -> floors 20, 10, 1; total ceil(32.2) = 33
    q = splits.holdout_quotas({0: 101, 1: 53, 2: 7}, 0.2)
    assert q == {0: 20, 1: 11, 2: 2}
    assert sum(q.values()) == math.ceil(0.2 * 161)


def test_stratified_split_quotas(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    out = split_queries.stratified_split(spark, d)
    sizes = {r[0]: r[1] for r in out.groupBy("appealOutcome_encoded").count().collect()}
    quotas = splits.holdout_quotas(sizes, 0.2)
    got = {r[0]: r[1] for r in out.where(F.col("split") == "test").groupBy("appealOutcome_encoded").count().collect()}
    assert got == quotas
    assert out.count() == out.select("claim_id").distinct().count()


def test_folds_balanced_and_ordered(spark, data_root):
    d = os.path.join(data_root, "odd")
    out = split_queries.stratified_folds(spark, d)
    rows = out.groupBy("appealOutcome_encoded", "fold").count().collect()
    by_class = {}
    for c, f, n in rows:
        by_class.setdefault(c, {})[f] = n
    for sizes in by_class.values():
        counts = [sizes.get(f, 0) for f in range(5)]
        assert max(counts) - min(counts) <= 1
        assert counts == sorted(counts, reverse=True)


def test_assignment_ignores_partitioning(spark):
    # Small made-up frame with repeated labels, ranked under two different partitionings.
    rows = [(i, i % 3) for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "claim_id long, label int")
    a = splits.stratified_split(df, "label").select("claim_id", "split")
    b = splits.stratified_split(df.repartition(7, "label").sortWithinPartitions(F.desc("claim_id")), "label").select(
        "claim_id", F.col("split").alias("split_b")
    )
    assert a.join(b, "claim_id").where(F.col("split") != F.col("split_b")).count() == 0
    f1 = splits.stratified_folds(df, "label").select("claim_id", "fold")
    f2 = splits.stratified_folds(df.repartition(5), "label").select("claim_id", F.col("fold").alias("fold_b"))
    assert f1.join(f2, "claim_id").where(F.col("fold") != F.col("fold_b")).count() == 0


def test_random_split_shares(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    out = split_queries.random_split(spark, d)
    n = out.count()
    assert n == out.select("claim_id").distinct().count()
    shares = {r[0]: r[1] / n for r in out.groupBy("split").count().collect()}
    for name, want in [("train", 0.7), ("validation", 0.15), ("test", 0.15)]:
        assert abs(shares[name] - want) < 0.01


def test_first_of_class_takes_the_lowest_ranks(spark, monkeypatch):
    monkeypatch.setattr(splits, "ROWS_PER_BUCKET", 16)
    once = spark.range(500).select((F.col("id") % 3).cast("int").alias("label"), F.col("id").alias("claim_id"))
    quotas = {0: 40, 1: 0, 2: 166}
    ranks = {r["claim_id"]: r["_rank"] for r in splits.class_rank(once, "label", salt="s").collect()}
    for r in splits.first_of_class(once, "label", quotas, salt="s").collect():
        assert r["_first"] == (ranks[r["claim_id"]] <= quotas[r["label"]])
    # Rows that share keys, or have none, still fill the quotas exactly.
    shared = once.withColumn("claim_id", F.when(F.col("claim_id") % 5 > 0, F.floor(F.col("claim_id") / 60)))
    taken = splits.first_of_class(shared, "label", quotas, salt="s").where("_first").groupBy("label").count().collect()
    assert {r["label"]: r["count"] for r in taken} == {0: 40, 2: 166}
