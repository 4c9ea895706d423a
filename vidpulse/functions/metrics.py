"""Arithmetic and calendar expressions of the gold tables.

Division by zero and overflow give null (``try_*`` functions), so the jobs behave the same
whether or not the session runs in ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half up to a whole number, as a double."""
    return F.round(F.try_divide(numerator.cast("double"), denominator.cast("double")), 0)


def days_between(end: Column, start: Column) -> Column:
    """Calendar days from ``start`` to ``end``."""
    return F.datediff(end, start)


def daily_rate(value: Column, previous: Column, days: Column) -> Column:
    """Change per day, not rounded; null for a missing operand or a zero-day gap."""
    return F.try_divide(F.try_subtract(value, previous).cast("double"), days.cast("double"))


def calendar_parts(ts: Column, iso_year: bool = False) -> dict[str, Column]:
    """Year, month and ISO-8601 week of a timestamp (UTC session).

    ``year`` is the calendar year unless ``iso_year`` asks for the ISO week-numbering year, in
    which case the days of a week never split across two years.
    """
    year = F.extract(F.lit("YEAROFWEEK"), ts) if iso_year else F.year(ts)
    return {"year": year.cast("int"), "month": F.month(ts), "week": F.weekofyear(ts)}
