"""Row selection shared by most jobs: one row per claim, labelled claims."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions.codes import encode_outcome


def one_per_claim(df: DataFrame, key: str = "claim_id") -> DataFrame:
    """Keep one row per claim (per ``key``).

    Rows that share a key are exact copies, so dropping repeated rows leaves
    one row per key. ``distinct`` plans as a hash aggregate keyed on the whole
    row with a map-side partial step: a claim stored millions of times is
    collapsed inside each task before anything is shuffled.
    """
    return df.distinct()


def labelled_claims(
    df: DataFrame, columns: Sequence[str] | None = None, outcome: str = "appealOutcome", out: str = "appealOutcome_encoded"
) -> DataFrame:
    """Claims whose outcome is exactly one of the three classes, one per claim, with the class code.

    Pass ``columns`` to keep only those (plus claim_id and the outcome): the
    projection happens before deduplication, so unused columns are neither
    read nor shuffled.
    """
    if columns is not None:
        keep = ["claim_id", outcome] + [c for c in columns if c not in ("claim_id", outcome)]
        df = df.select(*keep)
    return one_per_claim(df.withColumn(out, encode_outcome(outcome)).where(F.col(out).isNotNull()))
