"""Rounding used in reported model errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: str | Column, places: int) -> Column:
    """Banker's rounding to ``places`` decimals, as printed error tables use."""
    return F.bround(F.col(c) if isinstance(c, str) else c, places)
