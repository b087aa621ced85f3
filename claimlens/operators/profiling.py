"""Table profiling: missing values, schema, distinct counts, top values,
histograms, correlations and duplicate rows.

Every profile is computed in as few passes as possible: per-column statistics
are gathered by a single aggregate (partial aggregation on the map side) and
only then turned into one row per column, so the driver sees statistics,
never rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.functions.codes import present_number
from claimlens.operators.lookup import attach

FLOAT_TYPES = (T.DoubleType, T.FloatType)
NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _q(name: str) -> str:
    return f"`{name}`"


def is_missing(df: DataFrame, column: str):
    """Null, or NaN for floating-point columns."""
    c = F.col(_q(column))
    if isinstance(df.schema[column].dataType, FLOAT_TYPES):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present(df: DataFrame, column: str):
    """The value, with NaN read as missing for floating-point columns."""
    c = F.col(_q(column))
    if isinstance(df.schema[column].dataType, FLOAT_TYPES):
        return present_number(c)
    return c


def _long_form(row_df: DataFrame, columns: Sequence[str], stats: Sequence[str]) -> DataFrame:
    """Turn one wide row of ``<stat>__<column>`` values into one row per column."""
    structs = [
        F.struct(F.lit(c).alias("column_name"), *[F.col(f"{s}__{i}").alias(s) for s in stats])
        for i, c in enumerate(columns)
    ]
    return row_df.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def null_counts(df: DataFrame) -> DataFrame:
    """``column_name, missing`` for every column; NaN counts as missing in float columns."""
    cols = df.columns
    wide = df.agg(*[F.count_if(is_missing(df, c)).alias(f"missing__{i}") for i, c in enumerate(cols)])
    return _long_form(wide, cols, ["missing"])


def schema_info(df: DataFrame) -> DataFrame:
    """``position, column_name, data_type, non_null`` in table order (NaN counts as present)."""
    cols = df.columns
    wide = df.agg(*[F.count(F.col(_q(c))).alias(f"non_null__{i}") for i, c in enumerate(cols)])
    long = _long_form(wide, cols, ["non_null"])
    types = {c: df.schema[c].dataType.simpleString() for c in cols}
    positions = {c: i + 1 for i, c in enumerate(cols)}
    type_expr = F.element_at(F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(types[c]))]), F.col("column_name"))
    pos_expr = F.element_at(
        F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(positions[c]))]), F.col("column_name")
    )
    return long.select(
        pos_expr.cast("int").alias("position"),
        "column_name",
        type_expr.alias("data_type"),
        F.col("non_null").cast("bigint"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Exact distinct non-missing values, missing count and share, and constancy per column."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_distinct(present(df, c)).alias(f"distinct_values__{i}"))
        aggs.append(F.count_if(is_missing(df, c)).alias(f"missing__{i}"))
    wide = df.agg(*aggs)
    long = _long_form_with(wide, cols, ["distinct_values", "missing"], "rows")
    return long.select(
        "column_name",
        F.col("distinct_values").cast("bigint"),
        F.col("missing").cast("bigint"),
        (F.col("missing") / F.col("rows")).alias("missing_share"),
        (F.col("distinct_values") <= 1).alias("constant"),
    )


def _long_form_with(row_df: DataFrame, columns: Sequence[str], stats: Sequence[str], shared: str) -> DataFrame:
    """As :func:`_long_form`, carrying one table-wide statistic onto every row."""
    structs = [
        F.struct(F.lit(c).alias("column_name"), *[F.col(f"{s}__{i}").alias(s) for s in stats])
        for i, c in enumerate(columns)
    ]
    return row_df.select(F.col(shared), F.explode(F.array(*structs)).alias("r")).select(shared, "r.*")


def approx_column_profile(df: DataFrame, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """``column_name, missing, distinct_values`` with HyperLogLog++ distinct counts.

    One pass estimates every column; a second, cheap pass counts exactly the
    columns whose estimate is under ``exact_below`` (their aggregation state is
    bounded by that many values), so small cardinalities are exact.
    """
    cols = df.columns
    aggs = []
    for i, c in enumerate(cols):
        aggs.append(F.count_if(is_missing(df, c)).alias(f"missing__{i}"))
        aggs.append(F.approx_count_distinct(present(df, c), rsd).alias(f"distinct_values__{i}"))
    estimates = df.agg(*aggs).first()
    small = [i for i, _ in enumerate(cols) if estimates[f"distinct_values__{i}"] < exact_below]
    exact = {}
    if small:
        row = df.agg(*[F.count_distinct(present(df, cols[i])).alias(f"d{i}") for i in small]).first()
        exact = {i: row[f"d{i}"] for i in small}
    spark = df.sparkSession
    data = [
        (c, int(estimates[f"missing__{i}"]), int(exact.get(i, estimates[f"distinct_values__{i}"])))
        for i, c in enumerate(cols)
    ]
    return spark.createDataFrame(data, "column_name string, missing bigint, distinct_values bigint")


def top_values(df: DataFrame, k: int = 5, columns: Sequence[str] | None = None) -> DataFrame:
    """The ``k`` most frequent non-null values of each text column.

    ``column_name, rank, value, n, share``; ties go to the smaller value.
    Each column's counts are reduced with a top-k (per-partition heaps merged
    on the driver), never by sorting a column's whole value set in one task.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    total = df.count()
    parts = []
    for c in columns:
        counts = df.where(F.col(_q(c)).isNotNull()).groupBy(F.col(_q(c)).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        top = counts.orderBy(F.col("n").desc(), F.col("value").asc()).limit(k).collect()
        parts.extend((c, i + 1, r["value"], r["n"], r["n"] / total) for i, r in enumerate(top))
    return df.sparkSession.createDataFrame(parts, "column_name string, rank int, value string, n bigint, share double")


def histogram(df: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of the non-missing values: ``bin, lower, upper, n``.

    Bin b (1-based) holds lo + (b-1)w <= v < lo + b w; the last bin also holds
    the maximum. When all values are equal they all fall in bin 1.
    """
    v = present(df, column)
    vals = df.select(v.alias("v")).where(F.col("v").isNotNull())
    lo, hi = vals.agg(F.min("v"), F.max("v")).first()
    spark = df.sparkSession
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return grid.select("bin", F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"), F.lit(0).cast("bigint").alias("n"))
    width = (hi - lo) / bins
    if width == 0:
        b = F.lit(1)
    else:
        guess = F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).cast("int") + 1
        # Correct the floating-point guess against the exact edge definition.
        lower = F.lit(lo) + (guess - 1) * F.lit(width)
        upper = F.lit(lo) + guess * F.lit(width)
        b = F.when(F.col("v") < lower, guess - 1).when(F.col("v") >= upper, guess + 1).otherwise(guess)
        b = F.least(F.greatest(b, F.lit(1)), F.lit(bins))
    counts = vals.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    return grid.join(F.broadcast(counts), "bin", "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    ).orderBy("bin")


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every unordered pair, over rows where both are present.

    ``column_a, column_b, n, pearson``; pearson is null when n < 2 or a deviation is 0.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1 :]]
    aggs = []
    for k, (a, b) in enumerate(pairs):
        both = F.col(_q(a)).isNotNull() & F.col(_q(b)).isNotNull()
        x = F.when(both, F.col(_q(a)).cast("double"))
        y = F.when(both, F.col(_q(b)).cast("double"))
        aggs += [
            F.count_if(both).alias(f"n__{k}"),
            F.corr(x, y).alias(f"r__{k}"),
            F.stddev_pop(x).alias(f"sx__{k}"),
            F.stddev_pop(y).alias(f"sy__{k}"),
        ]
    wide = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(a).alias("column_a"),
            F.lit(b).alias("column_b"),
            F.col(f"n__{k}").cast("bigint").alias("n"),
            F.when(
                (F.col(f"n__{k}") >= 2) & (F.col(f"sx__{k}") > 0) & (F.col(f"sy__{k}") > 0), F.col(f"r__{k}")
            ).alias("pearson"),
        )
        for k, (a, b) in enumerate(pairs)
    ]
    return wide.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def duplicate_rows(df: DataFrame, key: str = "claim_id") -> DataFrame:
    """Rows stored more than once (equal in every column; null equals null, NaN equals NaN).

    ``<key>, copies`` per distinct repeated row. Grouping on every column is a
    hash aggregate with a map-side partial step, so a row repeated millions of
    times is counted before it is shuffled.
    """
    counted = df.groupBy(*[F.col(_q(c)) for c in df.columns]).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1).select(key, F.col("copies").cast("bigint"))


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample deviation, min, quartiles and max of each column (NaN skipped)."""
    from claimlens.operators.quantiles import exact_percentiles

    spark = df.sparkSession
    out = None
    for c in columns:
        v = present(df, c).cast("double")
        stats = df.agg(
            F.count(v).cast("bigint").alias("count"),
            F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("std"),
            F.min(v).alias("min"),
            F.max(v).alias("max"),
        ).select(F.lit(c).alias("column_name"), "*")
        qs = exact_percentiles(df.select(v.alias("_x")), "_x", [0.25, 0.5, 0.75])
        wide_q = qs.groupBy().pivot("p", [0.25, 0.5, 0.75]).agg(F.first("value"))
        wide_q = wide_q.toDF("q25", "q50", "q75").withColumn("column_name", F.lit(c))
        row = attach(stats, wide_q, "column_name", lookup_rows=1)
        row = row.select(
            "column_name",
            "count",
            "mean",
            F.when(F.col("count") > 1, F.col("std")).alias("std"),
            "min",
            "q25",
            "q50",
            "q75",
            "max",
        )
        out = row if out is None else out.unionByName(row)
    return out
