"""Snapshot-name parsing, strict casts and the gold arithmetic on small hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from vidpulse.functions.casts import cast_counter, parse_timestamp
from vidpulse.functions.metrics import calendar_parts, daily_rate, rounded_ratio
from vidpulse.functions.names import bronze_name, parse_snapshot_name, snapshot_name


def test_snapshot_names_parse(spark):
    names = [
        "watermark.json",
        "videos-data-engineering-2023-08-20-000005.json",
        "videos-spark-2023-08-23-000001.json",
        "videos-data-engineering-2023-13-40-000000.json",
        "videos-data-engineering-2024-02-30-000000.json",
        "search-espresso-tips-2024-03-22-000809.json.tmp",
        "search-espresso-tips-2024-03-22-000809 (1).json",
        "search-a-b-2024-03-06.json",
        "Search-x-2024-03-06-000001.json",
        "channels-ünï cödé-2024-03-06-235959.json",
    ]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    parsed = parse_snapshot_name(F.col("name"))
    out = {r["name"]: r for r in df.select("name", *[v.alias(k) for k, v in parsed.items()]).collect()}
    assert not out["watermark.json"]["valid"]
    ok = out["videos-data-engineering-2023-08-20-000005.json"]
    assert (ok["kind"], ok["phrase"], ok["dateRead"]) == ("videos", "data-engineering", dt.date(2023, 8, 20))
    assert ok["capturedAt"] == dt.datetime(2023, 8, 20, 0, 0, 5)
    assert ok["bronze_name"] == "videos-data-engineering-2023-08-20.json"
    assert out["videos-spark-2023-08-23-000001.json"]["phrase"] == "spark"
    for bad in [names[3], names[4], names[5], names[6], names[8]]:
        assert not out[bad]["valid"] and out[bad]["kind"] is None and out[bad]["dateRead"] is None
    no_time = out["search-a-b-2024-03-06.json"]
    assert no_time["valid"] and no_time["capturedAt"] is None and no_time["phrase"] == "a-b"
    assert out["channels-ünï cödé-2024-03-06-235959.json"]["phrase"] == "ünï cödé"


def test_snapshot_name_round_trip(spark):
    df = spark.createDataFrame([("videos", "data engineering", dt.datetime(2023, 8, 22, 9, 30))], "k string, p string, t timestamp")
    row = df.select(snapshot_name(F.col("k"), F.col("p"), F.col("t")).alias("n")).select(
        "n", bronze_name(F.col("n")).alias("b")
    ).first()
    assert row["n"] == "videos-data-engineering-2023-08-22-093000.json"
    assert row["b"] == "videos-data-engineering-2023-08-22.json"


def test_strict_casts(spark):
    texts = ["190", "n/a", "", " 5", "12.5", "3000000000", "99999999999999999999", None, "-4", "+7"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: (r["big"], r["small"]) for r in df.select("t", cast_counter(F.col("t")).alias("big"), cast_counter(F.col("t"), "int").alias("small")).collect()}
    assert got["190"] == (190, 190)
    assert got["n/a"] == (None, None) and got[""] == (None, None) and got[" 5"] == (None, None) and got["12.5"] == (None, None)
    assert got["3000000000"] == (3000000000, None)
    assert got["99999999999999999999"] == (None, None)
    assert got["-4"] == (-4, -4) and got["+7"] == (7, 7)

    stamps = ["2020-05-01T08:00:00Z", "junk", "2020-05-01T08:00:00.250Z", "2020-05-01", None]
    ts = {r["t"]: r["v"] for r in spark.createDataFrame([(s,) for s in stamps], "t string").select("t", parse_timestamp(F.col("t")).alias("v")).collect()}
    assert ts["2020-05-01T08:00:00Z"] == dt.datetime(2020, 5, 1, 8, 0)
    assert ts["junk"] is None and ts["2020-05-01"] is None
    assert ts["2020-05-01T08:00:00.250Z"] == dt.datetime(2020, 5, 1, 8, 0, 0, 250000)


def test_ratio_rate_and_calendar(spark):
    df = spark.createDataFrame(
        [(190, 4, 130, 3), (5, 2, None, 1), (50, 0, 40, 0), (3000000000, 1000, 10, 1)], "v long, n long, p long, d int"
    )
    got = df.select(rounded_ratio(F.col("v"), F.col("n")).alias("r"), daily_rate(F.col("v"), F.col("p"), F.col("d")).alias("g")).collect()
    assert [r["r"] for r in got] == [48.0, 3.0, None, 3000000.0]
    assert [r["g"] for r in got] == [20.0, None, None, 2999999990.0]

    ts = spark.createDataFrame([(dt.datetime(2023, 1, 1, 10),), (dt.datetime(2022, 12, 28, 10),)], "t timestamp")
    cal = ts.select(
        calendar_parts(F.col("t"))["year"].alias("y"), calendar_parts(F.col("t"))["week"].alias("w"),
        calendar_parts(F.col("t"), iso_year=True)["year"].alias("iy"),
    ).collect()
    assert (cal[0]["y"], cal[0]["w"], cal[0]["iy"]) == (2023, 52, 2022)
    assert (cal[1]["y"], cal[1]["w"], cal[1]["iy"]) == (2022, 52, 2022)
