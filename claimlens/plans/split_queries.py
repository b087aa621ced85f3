"""Split jobs: random 70/15/15 parts, stratified holdout and stratified folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlens.operators import splits
from claimlens.operators.rows import labelled_claims, one_per_claim
from claimlens.sources import tables

SEED = 42


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every claim in train, validation or test (70/15/15), fixed by seed 42 and the claim."""
    df = one_per_claim(tables.claims(spark, data_dir).select("claim_id"))
    return splits.random_split(df, seed=SEED).select("claim_id", "split")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fifth of the labelled claims held out for testing, every class keeping its share."""
    df = labelled_claims(tables.claims(spark, data_dir), []).select("claim_id", "appealOutcome_encoded")
    return splits.stratified_split(df, "appealOutcome_encoded", seed=SEED).select(
        "claim_id", "appealOutcome_encoded", "split"
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five cross-validation folds of the labelled claims that keep class proportions."""
    df = labelled_claims(tables.claims(spark, data_dir), []).select("claim_id", "appealOutcome_encoded")
    return splits.stratified_folds(df, "appealOutcome_encoded", k=5, seed=SEED).select(
        "claim_id", "appealOutcome_encoded", "fold"
    )
