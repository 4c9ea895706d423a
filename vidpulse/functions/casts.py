"""Strict text-to-value casts for counters, category ids and publish times.

The service sends numbers as text and sometimes sends ``n/a``, an empty string or ``junk``.
Such values become null instead of failing the job, and only whole base-10 integers and ISO-8601
timestamps are accepted, so leading spaces or decimals never slip through as truncated numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_NUMBER = r"^[+-]?[0-9]+$"
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$"


def cast_counter(text: Column, dtype: str = "bigint") -> Column:
    """A whole base-10 integer that fits ``dtype``; null otherwise (overflow included)."""
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast(dtype))


def parse_timestamp(text: Column) -> Column:
    """An ISO-8601 timestamp; without a zone it is read as UTC. Null when unparseable."""
    return F.when(text.rlike(ISO_TIMESTAMP), text.try_cast("timestamp"))


def fails_whole_number(text: Column, dtype: str = "bigint") -> Column:
    """True when non-null text is not a whole integer of ``dtype``."""
    return text.isNotNull() & cast_counter(text, dtype).isNull()


def fails_timestamp(text: Column) -> Column:
    """True when non-null text is not an ISO-8601 timestamp."""
    return text.isNotNull() & parse_timestamp(text).isNull()
