"""Reports on hand-made rows with nulls and ties, and flows that a table comparison does not reach."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import defaultdict

import pytest

from vidpulse.operators import insights
from vidpulse.operators.relational import exact_median, ranked
from vidpulse.plans.extract import extract
from vidpulse.schemas import CHANNEL_ITEM, SILVER_CHANNELS, SILVER_SEARCH, VIDEO_ITEM


def day(d: int) -> dt.date:
    return dt.date(2024, 3, d)


def test_exact_median(spark):
    draw = random.Random(1)
    rows = [(draw.choice("abc"), draw.choice([0, 1, -5, draw.randrange(10**6), 2**62 + draw.randrange(3)])) for _ in range(400)] + [("one", 7), ("two", 1), ("two", 2)]
    groups = defaultdict(list)
    for k, v in rows:
        groups[k].append(v)
    got = {r["k"]: (r["n"], r["median"]) for r in exact_median(spark.createDataFrame(rows, "k string, v long"), ["k"], "v").collect()}
    assert got == {k: (len(v), pytest.approx(statistics.median(v))) for k, v in groups.items()}


def test_leaderboard_ranks_ties_and_unreadable_counts(spark):
    def item(channel, views):
        return {"id": channel, "statistics": {"viewCount": views}}

    rows = [("p", day(1), item("B", "5")), ("p", day(1), item("A", "n/a")), ("p", day(3), item("A", "9")), ("p", day(3), item("B", "9")), ("p", day(3), item("C", "2")), ("p", day(3), item("D", None)), ("p", day(3), item(None, "99"))]
    search = spark.createDataFrame([("A", t, None, None, None, None, None, d) for t, d in (("old", day(1)), (None, day(2)), ("new", day(2)))], SILVER_SEARCH)
    frame = spark.createDataFrame(rows, f"phrase string, dateRead date, item {CHANNEL_ITEM.simpleString()}")
    got = {tuple(r) for r in insights.phrase_leaderboard(frame, search).collect()}
    assert got == {("p", "A", "new", day(3), 9, 1, None), ("p", "B", None, day(3), 9, 1, 1), ("p", "C", None, day(3), 2, 3, None), ("p", "D", None, day(3), None, None, None)}


def test_similar_channels_break_ties_by_id(spark):
    hits = [("f1", "a"), ("f1", "a"), ("f1", "c"), ("f1", "b"), ("f2", "a"), ("f2", "b"), ("f3", "alone"), ("f1", None)]
    got = {tuple(r) for r in insights.similar_channels(spark.createDataFrame(hits, "file_name string, channelId string"), top=1).collect()}
    assert got == {("a", 1, "b", 2, 1.0), ("b", 1, "a", 2, 1.0), ("c", 1, "a", 1, 0.5)}


def test_forecast_of_large_counts_that_differ_little(spark):
    big = 2**62
    rows = [("up", big + d, day(d)) for d in (1, 2, 3)] + [("same", big, day(1)), ("same", big, day(9)), ("once", 4, day(1)), ("once", None, day(2)), (None, 1, day(1))]
    channels = spark.createDataFrame([(c, v, None, None, None, None, None, None, d) for c, v, d in rows], SILVER_CHANNELS)
    got = {r["channelId"]: (r["last_date"], r["n_days"], r["views"], r["forecast_views"]) for r in insights.view_forecast(channels).collect()}
    assert got == {"up": (day(3), 3, big + 3, float(big + 33)), "same": (day(9), 2, big, float(big)), "once": (day(1), 1, 4, None)}


def test_topics_of_channels_with_several_and_with_none(spark):
    rows = [("A", 2**62, ["x", "y"], day(2)), ("B", 2**62, ["x", None], day(2)), ("C", None, None, day(2)), ("A", 0, ["old"], day(1))]
    channels = spark.createDataFrame([(c, v, None, None, None, None, t, None, d) for c, v, t, d in rows], SILVER_CHANNELS)
    got = {r["topic"]: (r["n_channels"], r["views"], r["dailyViewsGrow"]) for r in insights.topic_popularity(channels).collect()}
    assert got == {"x": (2, 2**63, 2.0**62), "y": (1, 2**62, 2.0**62), None: (1, None, None)}


def test_ranks_within_groups(spark):
    draw = random.Random(2)
    rows = [(draw.choice("ab"), draw.choice([None, 0, -3, draw.randrange(50), 2**62 + draw.randrange(4)])) for _ in range(300)]
    got = sorted(map(tuple, ranked(spark.createDataFrame(rows, "k string, v long"), ["k"], "v").select("k", "v", "rank").collect()), key=str)
    want = [(k, v, None if v is None else 1 + sum(o == k and w is not None and w > v for o, w in rows)) for k, v in rows]
    assert got == sorted(want, key=str)


def test_phrases_that_find_channels_first(spark):
    files = [("p", day(1)), ("p", day(2)), ("q", day(1)), ("q", day(3)), ("none", day(2))]
    hits = [("p", day(1), "both"), ("q", day(1), "both"), ("p", day(2), "p-first"), ("p", day(2), "p-first"), ("q", day(3), "p-first"), ("q", day(3), "only-q"), ("q", day(3), None)]
    report = insights.phrase_yield(spark.createDataFrame(files, "phrase string, dateRead date"), spark.createDataFrame(hits, "phrase string, dateRead date, channelId string"))
    assert {tuple(r) for r in report.collect()} == {
        ("p", 2, day(2), 2, 0, 1, day(2)), ("q", 2, day(3), 3, 1, 1, day(3)), ("none", 1, day(2), 0, 0, 0, None),
    }


def test_history_keeps_last_counters_and_titles(spark):
    counts = [("A", 5, day(1)), ("A", 9, day(5)), ("B", 5, day(1)), ("B", None, day(3)), (None, 1, day(4))]
    channels = spark.createDataFrame([(c, v, None, None, None, None, None, None, d) for c, v, d in counts], SILVER_CHANNELS)
    search = spark.createDataFrame([("A", t, None, None, None, None, None, d) for t, d in (("a", day(2)), (None, day(3)), ("b", day(4)), ("later", day(9)))], SILVER_SEARCH)
    got = {tuple(r) for r in insights.popularity_history(channels, search).select("dateRead", "channelId", "channelTitle", "counters_date", "viewCount", "rank").collect()}
    assert got == {
        (day(1), "A", None, day(1), 5, 1), (day(1), "B", None, day(1), 5, 1),
        (day(3), "A", "a", day(1), 5, 1), (day(3), "B", None, day(3), None, None),
        (day(5), "A", "b", day(5), 9, 1), (day(5), "B", None, day(3), None, None),
    }


def test_growth_from_new_and_older_videos(spark):
    def video(d, key, views, published):
        return (day(d), {"id": key, "snippet": {"channelId": "A", "publishedAt": published}, "statistics": {"viewCount": views}})

    rows = [
        video(2, "new", "10", "2024-03-02T00:00:00Z"), video(4, "new", "n/a", None), video(9, "new", "99", None),
        video(2, "same-day", "7", "2024-03-01T23:00:00Z"), video(3, "unseen", None, "2024-03-03T00:00:00Z"), video(3, "undated", "5", "junk"),
    ]
    counts = [("A", 100, day(1)), ("A", 130, day(4)), ("A", None, day(5)), ("once", 1, day(1)), ("flat", 3, day(1)), ("flat", 3, day(2))]
    channels = spark.createDataFrame([(c, v, None, None, None, None, None, None, d) for c, v, d in counts], SILVER_CHANNELS)
    report = insights.growth_sources(channels, spark.createDataFrame(rows, f"dateRead date, item {VIDEO_ITEM.simpleString()}"))
    assert {tuple(r) for r in report.collect()} == {("A", day(1), day(4), 30, 1, 10, 20, 10 / 30), ("flat", day(1), day(2), 0, 0, 0, 0, None)}


def test_factors_of_a_video_count_once(spark):
    def video(key, views, tags, category="10", d=2):
        return (day(d), {"id": key, "snippet": {"channelId": "A", "tags": tags, "categoryId": category, "publishedAt": "2024-03-03T23:30:00Z"}, "statistics": {"viewCount": views}})

    rows = [video("1", "10", [" Go ", "go", None, " "]), video("1", "10", ["GO"], "x"), video("1", "3", ["old"], d=1), video("2", "30", ["go"]), video("3", None, ["lost"])]
    report = insights.success_factors(insights.video_factors(spark.createDataFrame(rows, f"dateRead date, item {VIDEO_ITEM.simpleString()}")))
    assert {tuple(r) for r in report.collect()} == {(f, v, 2, 1, 1.0) for f, v in (("tag", "go"), ("category", "10"), ("weekday", "7"), ("hour", "23"))}


def test_profile_of_filled_empty_and_missing_fields(spark):
    rows = [("f", 0, ("", ["b", "a"], None), day(1)), ("f", 0, ("", ["b", "a"], None), day(1)), ("f", 1, ("x" * 70, ["a", "b"], None), day(2)), ("f", 2, (None, [], None), day(3)), ("g", 0, None, day(4))]
    schema = "file_name string, position int, item struct<t: string, l: array<string>, s: struct<n: long>>, dateRead date"
    want = {("t", 4, 2, 1, 2, day(1), day(2)), ("l", 4, 3, 1, 3, day(1), day(3)), ("s.n", 4, 0, 0, 0, None, None)}
    assert {tuple(r) for r in insights.field_profile(spark.createDataFrame(rows, schema)).collect()} == want
    assert {tuple(r) for r in insights.field_profile(spark.createDataFrame([], schema)).collect()} == {(f, 0, 0, 0, 0, None, None) for f in ("t", "l", "s.n")}


def test_engagement_only_divides_what_both_counts_cover(spark):
    def video(key, views, likes):
        return (day(1), {"id": key, "snippet": {"channelId": "A"}, "statistics": {"viewCount": views, "likeCount": likes}})

    videos = spark.createDataFrame([video("1", "10", "5"), video("2", "90", None), video("3", "n/a", "7")], f"dateRead date, item {VIDEO_ITEM.simpleString()}")
    assert [tuple(r) for r in insights.channel_engagement(videos).collect()] == [("A", 3, 100, 12, None, 0.5, None)]
