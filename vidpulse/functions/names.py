"""Snapshot file names: ``<kind>-<phrase>-<yyyy-MM-dd>[-<HHmmss>].json``.

A landed capture is named after its kind, the search phrase with spaces as dashes, and the
capture date and time. The bronze copy drops the time, so one day keeps one file per kind and
phrase. Parsing works on any number of dashes in the phrase and rejects dates that are not real.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Groups: kind, phrase, capture date, optional capture time.
SNAPSHOT_NAME_PATTERN = r"^([a-z]+)-(.+)-(\d{4}-\d{2}-\d{2})(?:-(\d{6}))?\.json$"
# The same groups read from a whole path: the optional folder prefix ends at the last slash, and
# no group can contain a slash, so exactly the last segment is matched against the name pattern.
SNAPSHOT_PATH_PATTERN = r"^(?:.*/)?([a-z]+)-([^/]+)-(\d{4}-\d{2}-\d{2})(?:-(\d{6}))?\.json$"


def file_name_of(path: Column | str) -> Column:
    """Last segment of a slash-separated path."""
    return F.substring_index(F.col(path) if isinstance(path, str) else path, "/", -1)


def snapshot_date(text: Column) -> Column:
    """A ``yyyy-MM-dd`` text as a date; null when it is not a real calendar date."""
    return F.try_to_date(text, "yyyy-MM-dd")


def parse_snapshot_name(name: Column, pattern: str = SNAPSHOT_NAME_PATTERN) -> dict[str, Column]:
    """Columns parsed from a file name: valid, kind, phrase, dateRead, capturedAt, bronze_name.

    For names that are not snapshot names every parsed column is null and ``valid`` is false.
    ``capturedAt`` is the capture date plus the time, null when the name carries no time.
    """
    matched = name.rlike(pattern)
    date_text = F.regexp_extract(name, pattern, 3)
    date = F.when(matched, snapshot_date(date_text))
    valid = F.coalesce(date.isNotNull(), F.lit(False))
    time_text = F.regexp_extract(name, pattern, 4)
    kind = F.when(valid, F.regexp_extract(name, pattern, 1))
    phrase = F.when(valid, F.regexp_extract(name, pattern, 2))
    captured = F.when(
        valid & (time_text != ""),
        F.try_to_timestamp(F.concat(date_text, time_text), F.lit("yyyy-MM-ddHHmmss")),
    )
    return {
        "valid": valid,
        "kind": kind,
        "phrase": phrase,
        "dateRead": F.when(valid, date),
        "capturedAt": captured,
        "bronze_name": F.when(valid, F.concat(kind, F.lit("-"), phrase, F.lit("-"), date_text, F.lit(".json"))),
    }


def parse_snapshot_path(path: Column) -> dict[str, Column]:
    """:func:`parse_snapshot_name` applied to the last segment of a path, reading the path itself.

    Parsing the path rather than an extracted file name keeps the name filters expressed on the
    path, so when file lists are joined to item tables on the file name the optimizer does not
    copy the regular expressions onto every item row.
    """
    return parse_snapshot_name(path, SNAPSHOT_PATH_PATTERN)


def snapshot_name(kind: Column, phrase: Column, captured_at: Column) -> Column:
    """Landing name of one capture: spaces in the phrase become dashes; time in UTC."""
    return F.concat(
        kind,
        F.lit("-"),
        F.replace(phrase, F.lit(" "), F.lit("-")),
        F.lit("-"),
        F.date_format(captured_at, "yyyy-MM-dd-HHmmss"),
        F.lit(".json"),
    )


def bronze_name(name: Column) -> Column:
    """Day-level bronze name: the landing name without its ``-HHmmss`` capture time."""
    return F.regexp_replace(name, r"-\d{6}\.json$", ".json")
