"""Plan shape: pruning and pushdown reach the scans, and no Python runs outside acquisition."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os

from tests.conftest import data_dir
from vidpulse.operators.relational import explode_items, previous_snapshot, union_by_name
from vidpulse.plans.silver import silver_frame


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_scans_read_only_needed_nested_fields(spark):
    root = data_dir("sf0.01")
    text = plan_text(silver_frame(spark, root, "videos"))
    blocks = [b for b in text.split("\n\n") if "video_records.parquet" in b and "ReadSchema" in b]
    assert blocks
    for block in blocks:
        read = block.split("ReadSchema:")[1]
        assert "snippet" in read and "localized:struct<description" in read
        assert "tags" not in read and "etag" not in read and "likeCount" not in read and "duration" not in read


def test_exploded_items_and_unions(spark):
    df = spark.createDataFrame([(1, ["a", "b"]), (2, []), (3, None)], "id int, items array<string>")
    exploded = explode_items(df, "items", position="pos")
    assert sorted((r["id"], r["pos"], r["item"]) for r in exploded.collect()) == [(1, 0, "a"), (1, 1, "b")]
    assert union_by_name(exploded, exploded.select("item", "pos", "id")).count() == 4


def test_previous_snapshot(spark):
    d = dt.date
    daily = spark.createDataFrame([("a", d(2024, 1, 1), 10), ("a", d(2024, 1, 4), 40), ("a", d(2024, 1, 9), 90)], "k string, day date, v int")
    prev = {r["day"]: (r["prev_day"], r["prev_v"]) for r in previous_snapshot(daily, "k", "day", ["day", "v"]).collect()}
    assert prev == {d(2024, 1, 9): (d(2024, 1, 4), 40), d(2024, 1, 4): (d(2024, 1, 1), 10), d(2024, 1, 1): (None, None)}
    top = previous_snapshot(daily, "k", "day", ["day", "v"], newest=1).collect()
    assert [(r["day"], r["prev_v"]) for r in top] == [(d(2024, 1, 9), 40)]


def test_name_parsing_stays_on_the_file_list(spark):
    text = plan_text(silver_frame(spark, data_dir("sf0.01"), "videos"))
    filters = [b for b in text.split("\n\n") if b.startswith("(") and " Filter" in b.splitlines()[0]]
    on_items = [b for b in filters if "item#" in b.split("Condition")[0]]
    assert on_items
    assert all("RLIKE" not in b for b in on_items)
    assert any("RLIKE" in b for b in filters)
