"""Patient age on a fixed date, by the five formulas the modelling jobs use.

Every formula takes ``as_of`` explicitly so results repeat; pass
``F.current_date()`` for "today".
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The date every registered query measures ages on.
REFERENCE_DATE = dt.date(2026, 1, 1)


def _as_of(as_of: dt.date | Column | None) -> Column:
    if as_of is None:
        return F.lit(REFERENCE_DATE)
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_lived(dob: str | Column = "dob", as_of: dt.date | Column | None = None) -> Column:
    """Days from birth to ``as_of``; negative for births after it."""
    return F.datediff(_as_of(as_of), _col(dob))


def age_calendar_year(dob: str | Column = "dob", as_of: dt.date | Column | None = None) -> Column:
    """Year of ``as_of`` minus birth year, ignoring month and day."""
    return (F.year(_as_of(as_of)) - F.year(_col(dob))).cast("int")


def age_floor(dob: str | Column = "dob", as_of: dt.date | Column | None = None) -> Column:
    """Whole years of 365.25 days, rounded down (a future birth gives -1)."""
    return F.floor(days_lived(dob, as_of) / F.lit(365.25)).cast("bigint")


def age_truncated(dob: str | Column = "dob", as_of: dt.date | Column | None = None) -> Column:
    """Years of 365.25 days, rounded toward zero (a future birth gives 0)."""
    return (days_lived(dob, as_of) / F.lit(365.25)).cast("int")


def age_days_365(dob: str | Column = "dob", as_of: dt.date | Column | None = None) -> Column:
    """Whole days floor-divided by 365."""
    return F.floor(days_lived(dob, as_of) / F.lit(365.0)).cast("bigint")


def age_year_or_zero(dob: str | Column = "dob", as_of: dt.date | Column | None = None) -> Column:
    """Calendar-year age, with 0 for a missing birth date."""
    return F.coalesce(age_calendar_year(dob, as_of), F.lit(0)).cast("int")
