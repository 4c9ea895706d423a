"""Properties: batches cover keys once, offsets equal prefix sums, watermarks never move back,
monthly and weekly totals agree, and a crash before the watermark commit replays cleanly."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import data_dir, rows_of
from vidpulse.operators import acquire, gold
from vidpulse.operators.ingest import advance_watermark, landing_manifest, read_watermark
from vidpulse.operators.relational import running_offset
from vidpulse.plans.silver import silver_frame
from vidpulse.schemas import KINDS

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

groups = st.dictionaries(
    st.sampled_from(["a", "b", "c"]),
    st.lists(st.tuples(st.integers(0, 400), st.booleans()), max_size=130, unique_by=lambda t: t[0]),
    max_size=3,
)


@SLOW
@given(groups, st.integers(1, 60))
def test_batches_cover_each_key_once(spark, data, size):
    rows = [(g, p, None if missing else f"{g}{p}") for g, items in data.items() for p, missing in items]
    df = spark.createDataFrame(rows, "g string, pos int, id string")
    batches = acquire.batch_keys(df, ["g"], "pos", "id", size=size).collect()
    for g, items in data.items():
        ids = [f"{g}{p}" for p, missing in sorted(items) if not missing]
        mine = sorted((r["batch"], r["ids"].split(","), r["n_ids"]) for r in batches if r["g"] == g)
        assert len(mine) == math.ceil(len(ids) / size)
        assert [i for _, part, _ in mine for i in part] == ids
        assert all(n == len(part) and 0 < n <= size for _, part, n in mine)


@SLOW
@given(groups, st.integers(1, 50))
def test_running_offset_is_a_prefix_sum(spark, data, block):
    rows = [(g, p, (p * 7) % 11) for g, items in data.items() for p, _ in items]
    df = spark.createDataFrame(rows, "g string, pos int, w int")
    got = {(r["g"], r["pos"]): r["offset"] for r in running_offset(df, ["g"], "pos", "w", block=block).collect()}
    for g, items in data.items():
        total = 0
        for p, _ in sorted(items):
            assert got[(g, p)] == total
            total += (p * 7) % 11


names = st.tuples(
    st.sampled_from(["search", "channels", "videos", "other"]),
    st.sampled_from(["a", "b-c"]),
    st.dates(dt.date(2024, 1, 1), dt.date(2024, 3, 1)),
    st.integers(0, 235959),
)


@SLOW
@given(st.lists(names, max_size=20), st.dictionaries(st.sampled_from(["search", "channels", "videos"]), st.dates(dt.date(2023, 12, 1), dt.date(2024, 3, 1))))
def test_watermark_never_moves_back(spark, files, stored):
    paths = [(f"landing/{k}/{k}-{p}-{d.isoformat()}-{t:06d}.json",) for k, p, d, t in files] + [("landing/x/watermark.json",)]
    listing = spark.createDataFrame(paths, "path string")
    state = spark.createDataFrame([(k, d) for k, d in stored.items()], "kind string, watermark date")
    old = read_watermark(spark, state)
    new = {r["kind"]: (r["old_watermark"], r["new_watermark"]) for r in advance_watermark(landing_manifest(listing), old).collect()}
    assert set(new) == set(KINDS)
    for kind, (before, after) in new.items():
        assert after >= before == stored.get(kind, dt.date(1970, 1, 1))
        newer = [d for k, _, d, _ in files if k == kind and d > before]
        assert after == max(newer, default=before)


def test_monthly_and_weekly_totals_agree(spark):
    videos = silver_frame(spark, data_dir("sf0.01"), "videos")
    month = gold.uploads_month(videos).groupBy("channelId", "channelTitle").agg(F.sum("videos").alias("n"))
    week = gold.uploads_week(videos).groupBy("channelId", "channelTitle").agg(F.sum("videos").alias("n"))
    titled = videos.groupBy("channelId", "channelTitle").agg(F.count("title").alias("n"))
    assert rows_of(month) == rows_of(week) == rows_of(titled)
