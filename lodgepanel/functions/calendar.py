"""Calendar expressions derived from the survey period.

Periods arrive as text ``YYYYMM``. Malformed text never raises: every helper returns NULL
instead, so one bad line cannot fail a job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SIX_DIGITS = r"\A[0-9]{6}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_six_digits(period: str | Column) -> Column:
    """True when the text is exactly six ASCII digits (no trimming)."""
    p = _col(period)
    return F.coalesce(p.rlike(_SIX_DIGITS), F.lit(False))


def is_valid_period(period: str | Column) -> Column:
    """True for six ASCII digits whose month part is 01 to 12."""
    p = _col(period)
    return is_six_digits(p) & F.substring(p, 5, 2).between("01", "12")


def period_year(period: str | Column) -> Column:
    """Characters 1-4 as int when the period is six digits, else NULL."""
    p = _col(period)
    return F.when(is_six_digits(p), F.substring(p, 1, 4).cast("int"))


def period_month(period: str | Column) -> Column:
    """Characters 5-6 as int when the period is six digits, else NULL."""
    p = _col(period)
    return F.when(is_six_digits(p), F.substring(p, 5, 2).cast("int"))


def valid_period_int(period: str | Column) -> Column:
    """The period as int ``YYYYMM`` when valid, else NULL."""
    p = _col(period)
    return F.when(is_valid_period(p), p.cast("int"))


def month_start(year: str | Column, month: str | Column) -> Column:
    """First day of the month; NULL unless month is 1 to 12."""
    y, m = _col(year), _col(month)
    return F.when(m.between(1, 12) & y.isNotNull(), F.make_date(y, m, F.lit(1)))


def year_quarter(date: str | Column) -> Column:
    """Year plus quarter / 10 as a double, e.g. 2019.3; NULL for a NULL date."""
    d = _col(date)
    return (F.year(d) * 10 + F.quarter(d)) / F.lit(10.0)


def period_date(period: str | Column) -> Column:
    """First day of the month of an int period ``YYYYMM``."""
    p = _col(period)
    return month_start(F.floor(p / 100).cast("int"), (p % 100).cast("int"))


def period_year_int(period: str | Column) -> Column:
    """Year of an int period ``YYYYMM``."""
    return F.floor(_col(period) / 100).cast("int")


def month_index(period: str | Column) -> Column:
    """Months since year 0 for an int period, so that consecutive months differ by 1."""
    p = _col(period)
    return (F.floor(p / 100) * 12 + p % 100 - 1).cast("int")


def period_add_months(period: str | Column, months: int) -> Column:
    """An int period shifted by a whole number of months."""
    idx = month_index(period) + F.lit(months)
    return (F.floor(idx / 12) * 100 + idx % 12 + 1).cast("int")


def utc_midnight(date: str | Column) -> Column:
    """00:00 UTC of a date, independent of the session time zone."""
    d = _col(date)
    return F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def report_deadline(month_first_day: str | Column, grace_days: int = 10) -> Column:
    """00:00 UTC of day ``grace_days + 1`` of the following month."""
    nxt = F.add_months(_col(month_first_day), 1)
    return utc_midnight(F.date_add(nxt, grace_days))


def month_end_instant(month_first_day: str | Column) -> Column:
    """00:00 UTC of the first day of the following month: the instant the month ends."""
    return utc_midnight(F.add_months(_col(month_first_day), 1))
