"""Joining lookups too large to broadcast."""

from pyspark.sql import functions as F

from claimlens.operators import lookup


def test_only_hot_keys_of_a_large_lookup_are_copied(spark):
    rows = spark.range(6000).select(F.when(F.col("id") < 3000, 0).otherwise(F.col("id") - 3000).alias("k"), "id")
    names = spark.range(3000).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    spread, copies = lookup.salted(rows, names, ["k"], 64)
    assert spread.where("k = 0").select("_salt").distinct().count() == 64
    assert copies.where("k = 0").count() == 64
    assert copies.count() <= 3000 + 63 / lookup.HOT_SHARE
    joined = lookup.attach(rows, names, "k", limit=10)
    assert joined.where("v = 2 * k").count() == joined.count() == 6000
