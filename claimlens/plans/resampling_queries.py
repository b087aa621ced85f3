"""Oversampling jobs over the boosting job's model frame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators import smote
from claimlens.operators.splits import class_sizes
from claimlens.plans.frames import BOOSTING_FEATURES, boosting_frame_of
from claimlens.sources import tables

SEED = 42
LABEL = "appealOutcome_encoded"


def smote_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every minority class grown with interpolated synthetic claims to the largest class's size."""
    frame = boosting_frame_of(tables.claims(spark, data_dir))
    return smote.oversample(frame, LABEL, BOOSTING_FEATURES, seed=SEED)


def smote_to_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denied and Paid grown to given final counts (here twice the largest class), others unchanged."""
    frame = boosting_frame_of(tables.claims(spark, data_dir))
    target = 2 * max(class_sizes(frame, LABEL).values())
    return smote.oversample(frame, LABEL, BOOSTING_FEATURES, targets={0: target, 2: target}, seed=SEED)


def smote_balance_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As smote_balance, with neighbours searched in spatial cells instead of whole classes."""
    frame = boosting_frame_of(tables.claims(spark, data_dir))
    return smote.oversample(frame, LABEL, BOOSTING_FEATURES, seed=SEED, approximate=True)
