"""Column expressions: calendar arithmetic on survey periods and report rounding."""

from lodgepanel.functions.calendar import (
    is_six_digits,
    is_valid_period,
    month_end_instant,
    month_index,
    month_start,
    period_add_months,
    period_date,
    period_month,
    period_year,
    period_year_int,
    report_deadline,
    utc_midnight,
    valid_period_int,
    year_quarter,
)
from lodgepanel.functions.rounding import round_half_even

__all__ = [
    "is_six_digits",
    "is_valid_period",
    "month_end_instant",
    "month_index",
    "month_start",
    "period_add_months",
    "period_date",
    "period_month",
    "period_year",
    "period_year_int",
    "report_deadline",
    "round_half_even",
    "utc_midnight",
    "valid_period_int",
    "year_quarter",
]
