"""Date expressions over raw record text.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never cross into Python.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text forms: M/d/yyyy with one- or two-digit month and day, and ISO yyyy-MM-dd.
_SLASHED = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_date(text: Column) -> Column:
    """Parse record text to a date; blanks, junk, two-digit years, year 0000 and
    impossible days such as 2/30/2011 give null.  Never fails the job (ANSI safe).

    The shape is checked first because the pattern parser alone is lenient about
    digit counts (it would read ``001/1/2000`` or a five-digit year).
    """
    slashed = text.rlike(_SLASHED) & ~text.endswith("/0000")
    iso = text.rlike(_ISO) & ~text.startswith("0000-")
    return (
        F.when(slashed, F.try_to_date(text, "M/d/yyyy"))
        .when(iso, F.try_to_date(text, "yyyy-MM-dd"))
        .cast("date")
    )


def is_bad_date_text(text: Column, sentinels: tuple[str, ...] = ()) -> Column:
    """True where the text is not blank, does not parse and is no allowed sentinel."""
    blank = F.coalesce(text, F.lit("")) == ""
    bad = ~blank & parse_date(text).isNull()
    if sentinels:
        bad = bad & ~text.isin(*sentinels)
    return bad


def month_index(date: Column, base_year: int = 2000) -> Column:
    """Month number with January of ``base_year`` as 1; earlier months give 0 or less."""
    return (F.month(date) + F.lit(12) * (F.year(date) - F.lit(base_year))).cast("bigint")


def month_label(date: Column) -> Column:
    """Unpadded month label such as ``3/2018``."""
    return F.date_format(date, "M/yyyy")


def stay_days(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``; null if either is null."""
    return F.datediff(end, start).cast("bigint")


def stay_months(days: Column) -> Column:
    """Days to model months of 365/12 days, rounded up, in exact integer arithmetic.

    30 days give 1, 31 give 2, 365 give 12 and 366 give 13; these are not calendar months.
    """
    d = days.cast("bigint")
    return F.when(d > 0, F.floor((d * 12 + 364) / 365)).otherwise(-F.floor((-d * 12) / 365)).cast("bigint")


def cap(value: Column, limit: int) -> Column:
    """Clip ``value`` at ``limit``; nulls stay null (``least`` would turn them into the cap)."""
    return F.when(value > limit, F.lit(limit)).otherwise(value).cast("bigint")


def date_literal(day: _dt.date) -> Column:
    return F.lit(day).cast("date")
