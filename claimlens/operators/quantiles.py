"""Exact percentiles that never hold a whole group in one task.

``percentile`` and ``median`` buffer every value of a group in one
aggregation buffer, so the largest appeal outcome (half of all claims) would
land in a single task. Here every wanted rank is narrowed down to a window of
values: a per-window approximate sketch cuts the window into buckets of
roughly equal size, bucket counts give each bucket's starting rank, and the
rank moves into the one bucket that holds it. Windows are cut again until
each holds at most ``sort_limit`` distinct values; only then are they sorted,
so the largest sort is bounded whatever the group size (each level divides a
window by about the bucket count, so 10^11 values need three levels).
Repeated values are collapsed to (value, count) pairs before any sort, so a
value held by a third of all rows costs one row.

Percentiles interpolate linearly at position ``p * (m - 1)`` of the ``m``
sorted values, as pandas does.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.codes import present_number
from claimlens.operators.lookup import attach

# Buckets a window is cut into per level.
DEFAULT_BUCKETS = 64
# Largest number of distinct values one task sorts to settle a rank.
SORT_LIMIT = 1_000_000
# Levels of cutting before the remaining windows are sorted regardless (window ids stay
# below 65^10, inside a long, and 64^9 cuts are far more than any table needs).
MAX_LEVELS = 9


def _in_window(low: str = "_low", high: str = "_high"):
    v = F.col("_v")
    return (F.col(low).isNull() | (v > F.col(low))) & (F.col(high).isNull() | (v <= F.col(high)))


def exact_percentiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    groups: Sequence[str] = (),
    buckets: int = DEFAULT_BUCKETS,
    sort_limit: int = SORT_LIMIT,
) -> DataFrame:
    """One row per group and probability: ``groups..., p, n, value``.

    Null and NaN values are skipped; ``n`` counts the values used. Groups
    with no values produce no rows.
    """
    groups = list(groups)
    # The group columns travel as one struct: never null itself, and equal when all fields are
    # equal, nulls included, so a missing group value is a group like any other.
    x = df.select(F.struct(*[F.col(g) for g in groups]).alias("_k"), present_number(value).alias("_v")).where(
        F.col("_v").isNotNull()
    )
    keys = ["_k"]

    sizes = x.groupBy(*keys).agg(F.count(F.lit(1)).alias("_m")).checkpoint(eager=True)
    groups_count = sizes.count()

    # Wanted ranks: both neighbours of every interpolation position.
    targets = (
        sizes.withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
        .withColumn("_pos", F.col("p") * (F.col("_m") - 1))
        .withColumn("_lo", F.floor("_pos"))
        .withColumn("_hi", F.ceil("_pos"))
    )
    # Every rank starts in window 0, all of its group's values: (low, high] with null for
    # unbounded, and `_below` values ranked before the window.
    ranks = (
        targets.select(*keys, F.explode(F.array("_lo", "_hi")).alias("_r"))
        .distinct()
        .select(*keys, "_r", F.lit(0).cast("bigint").alias("_w"), F.lit(None).cast("double").alias("_low"),
                F.lit(None).cast("double").alias("_high"), F.lit(0).cast("bigint").alias("_below"))
        .checkpoint(eager=True)
    )
    window_rows = groups_count * 2 * len(probs)
    win_keys = keys + ["_w"]

    for level in range(MAX_LEVELS + 1):
        windows = ranks.select(*win_keys, "_low", "_high").distinct()
        # A group has at most two windows per probability and they never overlap, so every value
        # keeps at most one match; the size-checked join salts a hot group when it cannot broadcast.
        inside = attach(x, windows, keys, how="inner", lookup_rows=window_rows).where(_in_window())
        counts = inside.groupBy(*win_keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
        widest = counts.groupBy(*win_keys).count().agg(F.max("count")).first()[0] or 0
        if widest <= sort_limit or level == MAX_LEVELS:
            break
        # Cut every window by a sketch of its distinct values and move each rank into its bucket.
        fracs = [i / buckets for i in range(1, buckets)]
        bounds = counts.groupBy(*win_keys).agg(F.percentile_approx("_v", fracs, 20 * buckets).alias("_bounds"))
        bucketed = counts.join(bounds, win_keys).withColumn("_b", F.size(F.filter("_bounds", lambda b: b < F.col("_v"))))
        per_bucket = bucketed.groupBy(*win_keys, "_b", "_bounds").agg(F.sum("_c").alias("_bn"))
        per_bucket = per_bucket.withColumn(
            "_start", F.sum("_bn").over(Window.partitionBy(*win_keys).orderBy("_b")) - F.col("_bn")
        )
        moved = ranks.join(per_bucket, win_keys).where(
            (F.col("_below") + F.col("_start") <= F.col("_r"))
            & (F.col("_r") < F.col("_below") + F.col("_start") + F.col("_bn"))
        )
        ranks = moved.select(
            *keys,
            "_r",
            (F.col("_w") * (buckets + 1) + F.col("_b") + 1).alias("_w"),
            F.when(F.col("_b") == 0, F.col("_low")).otherwise(F.element_at("_bounds", F.col("_b"))).alias("_low"),
            F.when(F.col("_b") == F.size("_bounds"), F.col("_high"))
            .otherwise(F.element_at("_bounds", F.col("_b") + 1))
            .alias("_high"),
            (F.col("_below") + F.col("_start")).alias("_below"),
        ).checkpoint(eager=True)

    # Sort each remaining window (at most `sort_limit` distinct values) and read off the ranks.
    ordered = counts.withColumn(
        "_end",
        F.sum("_c").over(Window.partitionBy(*win_keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    located = (
        ordered.join(ranks.drop("_low", "_high"), win_keys)
        .where((F.col("_below") + F.col("_end") - F.col("_c") <= F.col("_r")) & (F.col("_r") < F.col("_below") + F.col("_end")))
        .select(*keys, "_r", "_v")
    )

    lo = located.select(*keys, F.col("_r").alias("_lo"), F.col("_v").alias("_vlo"))
    hi = located.select(*keys, F.col("_r").alias("_hi"), F.col("_v").alias("_vhi"))
    return (
        targets.join(lo, keys + ["_lo"])
        .join(hi, keys + ["_hi"])
        .select(
            *[F.col("_k")[g].alias(g) for g in groups],
            F.col("p"),
            F.col("_m").cast("bigint").alias("n"),
            (F.col("_vlo") + (F.col("_pos") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo"))).alias("value"),
        )
    )


def approx_percentiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    groups: Sequence[str] = (),
    relative_rank_error: float = 0.001,
) -> DataFrame:
    """Approximate percentiles from a mergeable sketch: one pass, bounded memory.

    The returned value is an actual data value whose rank is within
    ``relative_rank_error * n`` of ``p * n``. A group without values has
    ``n`` 0 and null percentiles.
    """
    groups = list(groups)
    accuracy = int(math.ceil(1.0 / relative_rank_error))
    x = df.select(*[F.col(g) for g in groups], present_number(value).alias("_v"))
    agg = x.groupBy(*groups).agg(
        F.count("_v").alias("n"),
        F.percentile_approx("_v", [float(p) for p in probs], accuracy).alias("_q"),
    )
    return agg.select(
        *[F.col(g) for g in groups],
        F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("_i", "p"),
        "n",
        "_q",
    ).select(*[F.col(g) for g in groups], "p", "n", F.element_at("_q", F.col("_i") + 1).alias("value"))
