"""Gold marts on small hand-worked silver histories (dates in August 2023)."""

from __future__ import annotations

import datetime as dt

import pytest

from vidpulse.operators import gold
from vidpulse.schemas import SILVER_CHANNELS, SILVER_SEARCH, SILVER_VIDEOS


def day(d: int) -> dt.date:
    return dt.date(2023, 8, d)


@pytest.fixture
def channels(spark):
    rows = [
        ("A", 100, 4, day(20)), ("A", 130, 4, day(21)), ("A", 190, 4, day(24)),
        ("B", 5, 2, day(24)),
        ("C", 50, 0, day(20)), ("C", 40, 0, day(21)),
        ("D", 900, 9, day(24)),
        ("E", 10, 1, day(23)), ("E", 17, 1, day(24)),
        ("F", 3000000000, 1000, day(24)),
    ]
    return spark.createDataFrame(
        [(c, v, 1, False, n, None, None, None, d) for c, v, n, d in rows], SILVER_CHANNELS
    )


@pytest.fixture
def search(spark):
    rows = [("A", "a", day(24)), ("B", "b", day(24)), ("C", "c", day(21)), ("E", "old", day(23)), ("E", "new", day(24)), ("G", "g", day(24))]
    return spark.createDataFrame(
        [(c, f"title {c}", desc, "none", f"thumb/{c}", None, None, d) for c, desc, d in rows], SILVER_SEARCH
    )


def test_pop_channels(channels, search):
    got = sorted(
        (r["channelId"], r["description"], r["viewCount"], r["viewCountPerVideo"]) for r in gold.pop_channels(channels, search).collect()
    )
    assert got == [("A", "a", 190, 48.0), ("B", "b", 5, 3.0), ("C", "c", 40, None), ("E", "new", 17, 17.0), ("E", "old", 17, 17.0)]


def test_pop_channels_keeps_big_counts(spark, channels, search):
    with_f = search.unionByName(spark.createDataFrame([("F", "t", "f", "none", "thumb/F", None, None, day(24))], SILVER_SEARCH))
    rows = {r["channelId"]: r for r in gold.pop_channels(channels, with_f).collect()}
    assert rows["F"]["viewCount"] == 3000000000 and rows["F"]["viewCountPerVideo"] == 3000000.0
    assert len(gold.pop_channels(channels, with_f, latest_profile=True).collect()) == 5


def test_growing_channels_order_and_values(spark, channels, search):
    with_f = search.unionByName(spark.createDataFrame([("F", "t", "f", "none", "thumb/F", None, None, day(24))], SILVER_SEARCH))
    rows = gold.growing_channels(channels, with_f).collect()
    order = [r["channelId"] for r in rows]
    assert order[:4] == ["A", "E", "E", "C"] and sorted(order[4:]) == ["B", "F"]
    rate = {}
    for r in rows:
        rate.setdefault(r["channelId"], set()).add(r["dailyViewsGrow"])
    assert rate == {"A": {20.0}, "E": {7.0}, "C": {-10.0}, "B": {None}, "F": {None}}
    newest = gold.growing_channels(channels, with_f, latest_profile=True).collect()
    assert len(newest) == 5 and [r["description"] for r in newest if r["channelId"] == "E"] == ["new"]


@pytest.fixture
def videos(spark):
    rows = [
        ("A", "v0", dt.datetime(2022, 12, 28, 10), day(24)),
        ("A", "v1", dt.datetime(2023, 1, 1, 10), day(21)),
        ("A", "v1", dt.datetime(2023, 1, 1, 10), day(24)),
        ("A", "v2", dt.datetime(2023, 1, 2, 10), day(24)),
        ("B", None, dt.datetime(2023, 3, 15, 10), day(24)),
    ]
    return spark.createDataFrame([(c, f"ch {c}", t, None, None, 1, p, d) for c, t, p, d in rows], SILVER_VIDEOS)


def periods(df, period: str) -> set:
    return {(r["channelId"], r["yearPublished"], r[period], r["videos"]) for r in df.collect()}


def test_uploads(videos):
    assert periods(gold.uploads_month(videos), "monthPublished") == {("A", 2022, 12, 1), ("A", 2023, 1, 3), ("B", 2023, 3, 0)}
    assert periods(gold.uploads_month(videos, distinct_videos=True), "monthPublished") == {
        ("A", 2022, 12, 1), ("A", 2023, 1, 2), ("B", 2023, 3, 0)
    }
    assert periods(gold.uploads_week(videos), "weekPublished") == {
        ("A", 2022, 52, 1), ("A", 2023, 52, 2), ("A", 2023, 1, 1), ("B", 2023, 11, 0)
    }
    assert periods(gold.uploads_week(videos, iso_year=True), "weekPublished") == {
        ("A", 2022, 52, 3), ("A", 2023, 1, 1), ("B", 2023, 11, 0)
    }


def test_series_latest_and_orphans(channels, search):
    series = {(r["channelId"], r["dateRead"]): r for r in gold.channel_growth_series(channels).collect()}
    assert series[("A", day(24))]["days"] == 3 and series[("A", day(24))]["daily_rate"] == 20.0
    assert series[("A", day(20))]["prev_date"] is None
    latest = {r["channelId"]: r["dateRead"] for r in gold.latest_channel_counters(channels).collect()}
    assert latest["C"] == day(21) and latest["A"] == day(24)
    orphans = {(r["channelId"], r["side"], r["last_seen"]) for r in gold.orphan_channels(channels, search).collect()}
    assert orphans == {("D", "counters_only", day(24)), ("F", "counters_only", day(24)), ("G", "profile_only", day(24))}
