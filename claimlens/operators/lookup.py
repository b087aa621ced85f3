"""Joining per-key lookups (frequencies, indices, statistics) back onto rows.

A lookup is an aggregate of the rows, so its size is only known at run time.
:func:`attach` measures it first and broadcasts it only under a row limit;
above the limit it salts the keys that hold many rows, so that a payer with a
third of all claims is spread over many tasks instead of one. All other keys
of the lookup are shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups up to this many rows are broadcast to every task.
BROADCAST_ROW_LIMIT = 200_000

# Number of salt values of a hot key, and the share of all rows that makes a key hot.
SALT_BUCKETS = 64
HOT_SHARE = 0.01


def attach(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    limit: int = BROADCAST_ROW_LIMIT,
    salt_buckets: int = SALT_BUCKETS,
    lookup_rows: int | None = None,
) -> DataFrame:
    """Equi-join ``lookup`` onto ``rows`` without letting a hot key stall one task.

    ``lookup`` must hold at most one row per key. Pass ``lookup_rows`` when
    its size is already known, to skip the measuring job.
    """
    keys = [on] if isinstance(on, str) else list(on)
    n = lookup_rows if lookup_rows is not None else lookup.limit(limit + 1).count()
    if n <= limit:
        return rows.join(F.broadcast(lookup), keys, how)
    salted_rows, copies = salted(rows, lookup, keys, salt_buckets)
    return salted_rows.join(copies, keys + ["_salt"], how).drop("_salt")


def salted(rows: DataFrame, lookup: DataFrame, keys: Sequence[str], buckets: int) -> tuple[DataFrame, DataFrame]:
    """Both sides with ``_salt``: rows of hot keys are spread over ``buckets`` values, and only those keys are copied."""
    hashed = F.xxhash64(*keys)
    hot = hashed.isin(rows.select(hashed.alias("_key")).stat.freqItems(["_key"], HOT_SHARE).first()[0] or [])
    spread = F.when(hot, F.pmod(F.monotonically_increasing_id(), F.lit(buckets))).otherwise(F.lit(0))
    copies = F.sequence(F.lit(0), F.when(hot, buckets - 1).otherwise(0)).cast("array<bigint>")
    return rows.withColumn("_salt", spread), lookup.withColumn("_salt", F.explode(copies))
