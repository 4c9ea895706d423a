"""Quarantine report: item fields whose text fails the silver casts and would silently become null.

Each checked field of a bronze item becomes one (field, raw text, ok) row through ``inline`` of a
literal-sized array, in the same projection as the scan, so the check costs one pass over the
items and no shuffle beyond the bronze join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.functions.casts import fails_timestamp, fails_whole_number

# Checked fields per kind: (path inside the item, rule).
CHECKS = {
    "channels": [
        ("statistics.viewCount", "bigint"),
        ("statistics.subscriberCount", "bigint"),
        ("statistics.videoCount", "bigint"),
    ],
    "search": [("snippet.publishedAt", "timestamp"), ("snippet.publishTime", "timestamp")],
    "videos": [("snippet.publishedAt", "timestamp"), ("snippet.categoryId", "int")],
}


def _fails(text: Column, rule: str) -> Column:
    return fails_timestamp(text) if rule == "timestamp" else fails_whole_number(text, rule)


def rejected_values(kind: str, rows: DataFrame) -> DataFrame:
    """Failing fields of ``rows`` (file_name, position, item, dateRead) of ``kind``."""
    checks = []
    for path, rule in CHECKS[kind]:
        text = F.col(f"item.{path}")
        checks.append(F.struct(F.lit(path).alias("field"), text.alias("raw_value"), _fails(text, rule).alias("failed")))
    return (
        rows.select("file_name", "position", "dateRead", F.inline(F.array(*checks)))
        .where("failed")
        .select(F.lit(kind).alias("kind"), "file_name", "position", "field", "raw_value", "dateRead")
    )
