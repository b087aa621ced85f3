"""Parsing of the free-text fields clearinghouses deliver.

Nothing here raises on bad input: malformed text turns into null, and the
matching ``*_ok`` predicate tells validation whether the text was acceptable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted birth-date layouts: exact digit counts, checked before parsing.
DOB_FORMATS: list[tuple[str, str]] = [
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "MM/dd/yyyy"),
    (r"^[0-9]{8}$", "yyyyMMdd"),
]

# Record types the merge understands.
RECORD_TYPES = ("NEW", "CORRECTION", "VOID")

# A signed decimal number after '$' and ',' are removed.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_text(text: str | Column) -> Column:
    """Date named by trimmed text in one of :data:`DOB_FORMATS`, else null.

    Impossible calendar dates (month 13, February 30) give null, never an error.
    """
    t = F.trim(_col(text))
    expr = None
    for pattern, fmt in DOB_FORMATS:
        parsed = F.to_date(F.try_to_timestamp(t, F.lit(fmt)))
        cond = t.rlike(pattern)
        expr = F.when(cond, parsed) if expr is None else expr.when(cond, parsed)
    return expr.otherwise(F.lit(None).cast("date"))


def date_text_ok(text: str | Column) -> Column:
    """True when the text is null, blank, or a real date in an accepted layout."""
    t = F.trim(_col(text))
    return t.isNull() | (t == "") | parse_date_text(text).isNotNull()


def charges_text(text: str | Column) -> Column:
    """Trimmed charges text with every '$' and ',' removed."""
    return F.regexp_replace(F.trim(_col(text)), r"[$,]", "")


def charges_text_ok(text: str | Column) -> Column:
    """True when the cleaned text is null, empty or a signed decimal number."""
    c = charges_text(text)
    return c.isNull() | (c == "") | c.rlike(DECIMAL_PATTERN)


def parse_charges_text(text: str | Column) -> Column:
    """Charges as a double; empty or malformed text gives null."""
    c = charges_text(text)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double")).otherwise(F.lit(None).cast("double"))


def normalised_record_type(record_type: str | Column) -> Column:
    return F.upper(F.trim(_col(record_type)))


def record_type_ok(record_type: str | Column) -> Column:
    """True for NEW, CORRECTION or VOID after trimming and upper-casing; null fails."""
    return F.coalesce(normalised_record_type(record_type).isin(*RECORD_TYPES), F.lit(False))
