"""Hand-worked ingest cases: which landing files are copied, and why not."""

from __future__ import annotations

import datetime as dt

from vidpulse.operators.ingest import advance_watermark, landing_manifest, landing_selection, late_files, read_watermark
from vidpulse.sources.files import publish_table

# Made-up landing names, each with the reason the batch ingest gives for it.
CASES = {
    "watermark.json": "invalid_name",
    "videos-data-engineering-2023-08-20-000005.json": "late",
    "videos-data-engineering-2023-08-21-230000.json": "late",
    "videos-data-engineering-2023-08-22-000007.json": "superseded",
    "videos-data-engineering-2023-08-22-093000.json": "copied",
    "videos-spark-2023-08-23-000001.json": "copied",
    "videos-data-engineering-2023-08-24-000003.json": "copied",
    "videos-data-engineering-2023-13-40-000000.json": "invalid_name",
    "videos-data-engineering-2023-08-24-000003 (1).json": "invalid_name",
    "videos-data-engineering-2023-08-24-000003.json.tmp": "invalid_name",
    "clips-data-engineering-2023-08-25-000003.json": "invalid_name",
    "videos-data-engineering-2023-08-25.json": "superseded",
    "videos-data-engineering-2023-08-25-000000.json": "copied",
}


def listing(spark):
    rows = [(f"landing/videos/{name}", "videos", dt.datetime(2023, 8, 26, 1, 0)) for name in CASES]
    return spark.createDataFrame(rows, "path string, container string, modified_at timestamp")


def watermarks(spark):
    stored = spark.createDataFrame([("videos", "2023-08-21"), ("search", "not a date")], "kind string, watermark string")
    return read_watermark(spark, stored)


def test_selection_reasons(spark):
    got = {r["path"].split("/")[-1]: (r["reason"], r["selected"]) for r in landing_selection(landing_manifest(listing(spark)), watermarks(spark)).collect()}
    assert {name: reason for name, (reason, _) in got.items()} == CASES
    assert all(selected == (reason == "copied") for reason, selected in got.values())


def test_watermark_advance_and_lateness(spark):
    manifest = landing_manifest(listing(spark))
    marks = {r["kind"]: (r["old_watermark"], r["new_watermark"], r["n_new_days"]) for r in advance_watermark(manifest, watermarks(spark)).collect()}
    assert marks["videos"] == (dt.date(2023, 8, 21), dt.date(2023, 8, 25), 4)
    assert marks["search"] == (dt.date(1970, 1, 1), dt.date(1970, 1, 1), 0)
    late = {r["path"].split("/")[-1]: r["days_late"] for r in late_files(manifest, watermarks(spark)).collect()}
    assert late == {"videos-data-engineering-2023-08-20-000005.json": 5, "videos-data-engineering-2023-08-21-230000.json": 4}


def test_publish_over_leftover_files(spark, scratch_dir):
    location = f"{scratch_dir}/aggregates"
    leftover = spark.createDataFrame([("stale",)], "x string")
    leftover.write.parquet(f"{location}/leftover_check")
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "n int, s string")
    name = publish_table(df, "aggregates", "leftover_check", location)
    assert spark.table(name).count() == 3
    assert publish_table(df.limit(1), "aggregates", "leftover_check", location) == name
    assert spark.table(name).count() == 1
