"""Replay-safe merges, restartable streams, landed documents and CSV exports."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of
from vidpulse.schemas import KINDS, POP_CHANNELS, SILVER_CHANNELS, SILVER_SEARCH, SILVER_VIDEOS
from vidpulse.sources.files import csv_export, csv_read, parquet_scan
from vidpulse.streaming.ingest import ingest_available


def test_stream_takes_a_backlog_in_one_batch(spark, scratch_dir):
    # Made-up documents without items.
    os.makedirs(f"{scratch_dir}/backlog")
    for k in range(1001):
        with open(f"{scratch_dir}/backlog/search-p{k}-2024-05-30-000000.json", "w") as out:
            out.write('{"items":[]}')
    assert ingest_available(spark, f"{scratch_dir}/backlog", "search", f"{scratch_dir}/silver", f"{scratch_dir}/checkpoint").count() == 0
    assert len([name for name in os.listdir(f"{scratch_dir}/checkpoint/commits") if name.isdigit()]) == 1


def test_csv_round_trip_keeps_awkward_text(spark, scratch_dir):
    # Made-up titles and descriptions with commas, quotes, newlines, edge spaces and Unicode.
    rows = [
        ('Café, "Bar"', "id1", 2, 10, 5.0, None, "line one\nline two, with \"quotes\"", "  padded  "),
        ("Emoji \U0001f6b2", "id2", None, None, None, 7, "", "x"),
        ("Emoji \U0001f6b2", "id2", None, None, None, 7, "", "x"),
    ]
    df = spark.createDataFrame(rows, POP_CHANNELS)
    path = f"{scratch_dir}/out"
    csv_export(df, path)
    back = csv_read(spark, path, POP_CHANNELS)
    fix_empty = lambda d: d.withColumn("description", F.coalesce("description", F.lit("")))
    assert rows_of(fix_empty(back)) == rows_of(df)


def gold_of(spark, warehouse):
    """The gold tables recomputed from all of a warehouse's silver."""
    from vidpulse.plans.gold import gold_marts

    silver = [parquet_scan(spark, f"{warehouse}/silver/{k}", s) for k, s in zip(KINDS, (SILVER_SEARCH, SILVER_CHANNELS, SILVER_VIDEOS))]
    return {name: rows_of(df) for name, df in gold_marts(*silver).items()}


def files_of(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names if f.startswith("part-")}
