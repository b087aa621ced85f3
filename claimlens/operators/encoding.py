"""Frequency encoding, standardisation and mean imputation.

Statistics are always aggregated first (a few numbers, or one row per
category) and then attached to rows; categories are attached with
:func:`claimlens.operators.lookup.attach`, which broadcasts them only after
checking their size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions.codes import present_number
from claimlens.operators.lookup import attach


def category_shares(counted: DataFrame, column: str, out: str, over: str = "all") -> tuple[DataFrame, int]:
    """Share of rows per non-null category, and the number of categories.

    ``over="all"`` divides by every row (null rows included); ``over="non_null"``
    divides by rows whose category is present, so the shares sum to 1.
    Returns ``(lookup, categories)`` where ``lookup`` has ``column, out``.
    """
    if over not in ("all", "non_null"):
        raise ValueError(f"over must be 'all' or 'non_null', not {over!r}")
    counts = counted.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    stats = counts.agg(
        F.count_if(F.col(column).isNotNull()).alias("groups"),
        F.sum("_n").alias("rows"),
        F.sum(F.when(F.col(column).isNotNull(), F.col("_n"))).alias("present"),
    ).first()
    denominator = stats["rows"] if over == "all" else stats["present"]
    groups = int(stats["groups"] or 0)
    if not denominator:
        lookup = counts.where(F.lit(False)).select(column, F.lit(None).cast("double").alias(out))
        return lookup, 0
    lookup = counts.where(F.col(column).isNotNull()).select(
        column, (F.col("_n") / F.lit(float(denominator))).alias(out)
    )
    return lookup, groups


def frequency_encode(
    rows: DataFrame,
    column: str,
    out: str | None = None,
    counted: DataFrame | None = None,
    over: str = "all",
    fill_token: str | None = None,
    missing_value: float | None = None,
    shares: tuple[DataFrame, int] | None = None,
) -> DataFrame:
    """Add ``out`` = share of ``counted`` rows holding the row's category.

    ``counted`` defaults to ``rows``. With ``fill_token``, nulls in both frames
    first become that token and share its frequency. Rows whose category is
    null (or unseen in ``counted``) get ``missing_value``. An existing ``out``
    column is replaced, so encoding twice gives the same columns. ``shares``
    gives shares counted before (see :func:`category_shares`), so that nothing
    is counted again.
    """
    out = out or f"{column}_freq"
    counted = rows if counted is None else counted
    if fill_token is not None:
        rows = rows.withColumn(column, F.coalesce(F.col(column), F.lit(fill_token)))
        counted = counted.withColumn(column, F.coalesce(F.col(column), F.lit(fill_token)))
    lookup, groups = shares or category_shares(counted.select(column), column, out, over)
    rows = rows.drop(out)
    joined = attach(rows, lookup, column, how="left", lookup_rows=groups)
    if missing_value is not None:
        joined = joined.withColumn(out, F.coalesce(F.col(out), F.lit(float(missing_value))))
    return joined


def mean_std(df: DataFrame, columns: Sequence[str], ddof: int = 0) -> dict[str, tuple[float | None, float | None]]:
    """Mean and deviation (population for ``ddof=0``, sample for 1) of present values."""
    std = F.stddev_pop if ddof == 0 else F.stddev_samp
    aggs = []
    for i, c in enumerate(columns):
        v = present_number(F.col(c).cast("double"))
        aggs += [F.avg(v).alias(f"m{i}"), std(v).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(columns)}


def zscore(value: Column, mean: float | None, std: float | None) -> Column:
    """(value - mean) / std, or 0 for a constant column; missing stays null."""
    v = present_number(value.cast("double"))
    if mean is None:
        return F.lit(None).cast("double")
    if not std:
        return F.when(v.isNotNull(), F.lit(0.0))
    return (v - F.lit(mean)) / F.lit(std)


def unit_scale(value: Column, std: float | None) -> Column:
    """value / std without centring, or 0 for a constant column; missing stays null."""
    v = present_number(value.cast("double"))
    if std is None:
        return F.lit(None).cast("double")
    if std == 0:
        return F.when(v.isNotNull(), F.lit(0.0))
    return v / F.lit(std)


def fill_with(value: Column, fill: float | None) -> Column:
    """The value as a double, missing (null or NaN) replaced by ``fill``."""
    v = present_number(value.cast("double"))
    return F.coalesce(v, F.lit(fill).cast("double"))
