"""Aggregates over claims shared by batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions.codes import carc_category


def denial_rate_by_category(claims: DataFrame) -> DataFrame:
    """``carc_category, claims, denied, denial_rate`` over every given row.

    A denial is an outcome of exactly ``Denied``; case and spaces matter.
    """
    agg = claims.groupBy(carc_category("initialcarccode").alias("carc_category")).agg(
        F.count(F.lit(1)).alias("claims"),
        F.count_if(F.col("appealOutcome") == F.lit("Denied")).alias("denied"),
    )
    return agg.withColumn("denial_rate", F.col("denied") / F.col("claims"))
