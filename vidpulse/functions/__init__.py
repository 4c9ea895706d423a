"""Column expressions shared by batch and streaming jobs."""

from vidpulse.functions.casts import cast_counter, parse_timestamp
from vidpulse.functions.metrics import calendar_parts, daily_rate, days_between, rounded_ratio
from vidpulse.functions.names import (
    SNAPSHOT_NAME_PATTERN,
    bronze_name,
    file_name_of,
    parse_snapshot_name,
    snapshot_date,
    snapshot_name,
)

__all__ = [
    "SNAPSHOT_NAME_PATTERN",
    "bronze_name",
    "calendar_parts",
    "daily_rate",
    "days_between",
    "file_name_of",
    "parse_timestamp",
    "parse_snapshot_name",
    "rounded_ratio",
    "snapshot_date",
    "snapshot_name",
    "cast_counter",
]
