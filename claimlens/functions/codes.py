"""Column expressions for reason codes and appeal outcomes.

All of these are plain Catalyst expressions, so they stay inside whole-stage
code generation and let callers' filters push down to the scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# Claim Adjustment Reason Code group prefix -> industry category.
CARC_CATEGORIES: dict[str, str] = {
    "CO": "Contractual Obligations",
    "PR": "Patient Responsibility",
    "PI": "Payer Initiated Adjustments",
    "OA": "Other Adjustments",
    "CR": "Correction and Reversal",
}

# The four-category variant used by the boosting job: no Correction and Reversal.
CARC_CATEGORIES_BASIC: dict[str, str] = {k: v for k, v in CARC_CATEGORIES.items() if k != "CR"}

# Every category a claim can land in, in the order indicator columns are written.
ALL_CATEGORIES: list[str] = list(CARC_CATEGORIES.values()) + [UNKNOWN]

# The four flags the ordinal and fixed models read.
MODEL_FLAG_CATEGORIES: list[str] = list(CARC_CATEGORIES_BASIC.values())

# Appeal outcomes in their business order: Denied < Document Request < Paid.
OUTCOME_CLASSES: tuple[str, ...] = ("Denied", "Document Request", "Paid")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_missing(code: str | Column = "initialcarccode") -> Column:
    """True when the reason code is null, empty or a lone hyphen (no trimming)."""
    c = _col(code)
    return c.isNull() | c.isin("", "-")


def carc_prefix(code: str | Column = "initialcarccode") -> Column:
    """Text before the first hyphen; the whole code when it has none.

    Missing codes give ``Unknown``. Case and spaces are kept, so ``CO45`` stays
    whole and ``-45`` gives the empty string.
    """
    c = _col(code)
    return F.when(code_missing(c), F.lit(UNKNOWN)).otherwise(F.substring_index(c, "-", 1))


def map_values(key: Column, mapping: Mapping[str, str], default: str | None = UNKNOWN) -> Column:
    """Case-sensitive lookup of ``key`` in a small literal mapping."""
    expr = None
    for k, v in mapping.items():
        expr = F.when(key == F.lit(k), F.lit(v)) if expr is None else expr.when(key == F.lit(k), F.lit(v))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def carc_category(code: str | Column = "initialcarccode", mapping: Mapping[str, str] = CARC_CATEGORIES) -> Column:
    """Industry category of a reason code; anything unmapped is ``Unknown``."""
    return map_values(carc_prefix(code), mapping)


def carc_category_basic(code: str | Column = "initialcarccode") -> Column:
    """The four-category variant: ``CR`` codes fall to ``Unknown``."""
    return carc_category(code, CARC_CATEGORIES_BASIC)


def indicator_name(category: str, prefix: str = "carc_category_") -> str:
    """Column name of a category flag: spaces become underscores."""
    return prefix + category.replace(" ", "_")


def category_indicators(category: str | Column, categories: Sequence[str] = ALL_CATEGORIES) -> dict[str, Column]:
    """One 0/1 int column per category, none dropped."""
    c = _col(category)
    return {indicator_name(v): F.when(c == F.lit(v), 1).otherwise(0).cast("int") for v in categories}


def encode_outcome(outcome: str | Column = "appealOutcome", classes: Sequence[str] = OUTCOME_CLASSES) -> Column:
    """Ordered class code of an outcome; anything not exactly a class name is null."""
    c = _col(outcome)
    expr = None
    for i, name in enumerate(classes):
        expr = F.when(c == F.lit(name), F.lit(i)) if expr is None else expr.when(c == F.lit(name), F.lit(i))
    return expr.cast("int")


def decode_outcome(code: str | Column, classes: Sequence[str] = OUTCOME_CLASSES) -> Column:
    """Class name for a class code; null for null or out-of-range codes."""
    c = _col(code)
    expr = None
    for i, name in enumerate(classes):
        expr = F.when(c == F.lit(i), F.lit(name)) if expr is None else expr.when(c == F.lit(i), F.lit(name))
    return expr


def is_missing_number(value: str | Column) -> Column:
    """Null or NaN: both mean "no value" for charges."""
    c = _col(value)
    return c.isNull() | F.isnan(c)


def present_number(value: str | Column) -> Column:
    """The value, with NaN turned into null."""
    c = _col(value)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
