"""Request batching, ordered joins and response merging against brute-force Python."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from vidpulse.operators import acquire
from vidpulse.operators.relational import dense_index, ordered_join


def test_batches_cover_each_key_once(spark):
    rows = []
    for group, n in [("zero", 0), ("one", 1), ("fifty", 50), ("fifty-one", 51), ("hundred", 100)]:
        rows += [(group, p * 3, f"{group}-{p}") for p in range(n)]
    rows.append(("one", 999, None))  # null keys are skipped
    df = spark.createDataFrame(rows, "g string, pos int, id string")
    batches = acquire.batch_keys(df, ["g"], "pos", "id", size=50)
    count = {r["g"]: r["n"] for r in batches.groupBy("g").agg(F.count("*").alias("n")).collect()}
    assert count == {"one": 1, "fifty": 1, "fifty-one": 2, "hundred": 2}
    got = {(r["g"], r["batch"]): r["ids"].split(",") for r in batches.collect()}
    assert got[("fifty-one", 1)] == ["fifty-one-50"]
    assert got[("hundred", 0)] == [f"hundred-{p}" for p in range(50)]


def test_blocked_numbering_and_join_match_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for g in range(4):
        positions = rnd.sample(range(10_000), 300 if g else 1)
        rows += [(f"g{g}", p, None if rnd.random() < 0.1 else f"v{p}") for p in positions]
    df = spark.createDataFrame(rows, "g string, pos int, v string")
    numbered = {(r["g"], r["pos"]): r["index"] for r in dense_index(df, ["g"], "pos", block=64).collect()}
    joined = {r["g"]: r["joined"] for r in ordered_join(df, ["g"], "pos", "v", ",", block=64).collect()}
    for g in {r[0] for r in rows}:
        ordered = sorted(r for r in rows if r[0] == g)
        assert [numbered[(g, p)] for _, p, _ in ordered] == list(range(len(ordered)))
        assert joined[g] == ",".join(v for _, _, v in ordered if v is not None)


def test_merge_responses_keeps_order_and_first_header(spark):
    responses = spark.createDataFrame(
        [("f", 2, ("h2",), ["e"]), ("f", 0, ("h0",), ["a", "b"]), ("f", 1, ("h1",), []), ("f", 3, ("h3",), ["f", "g"])],
        "file_name string, batch int, header struct<tag:string>, items array<string>",
    )
    merged = acquire.merge_responses(responses, ["file_name"])
    header = merged.headers.first()
    assert header["header"]["tag"] == "h0" and header["n_batches"] == 4
    items = [r["item"] for r in merged.items.orderBy("position").collect()]
    assert items == ["a", "b", "e", "f", "g"]
    assert [r["position"] for r in merged.items.orderBy("position").collect()] == [0, 1, 2, 3, 4]


def test_playlist_of_a_frequent_channel_is_expanded_by_several_tasks(spark):
    channels = spark.createDataFrame([(f"f{k}", 0, "UCa", "UUa") for k in range(60)] + [("f0", 1, "UCb", "UUb"), ("f1", 1, "UCc", None)], "file_name string, position int, channelId string, uploads string")
    playlists = spark.createDataFrame([(p, k, f"{p}-{k}") for p in ("UUa", "UUb") for k in range(5)], "playlist_id string, position int, videoId string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        rows = acquire.playlist_entries(channels, playlists, 3).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    want = [(f"f{k}", 0, "UCa", e, f"UUa-{e}") for k in range(60) for e in range(3)] + [("f0", 1, "UCb", e, f"UUb-{e}") for e in range(3)]
    assert sorted(tuple(r)[:5] for r in rows) == sorted(want)
    assert len({r["task"] for r in rows if r["channelId"] == "UCa"}) > 2


def test_search_fetch_caps_per_phrase(spark):
    def service(term, limit):  # made-up service yielding 250 hits
        for k in range(250):
            yield {"snippet": {"channelId": f"{term}-{k}"}}

    phrases = spark.createDataFrame([("a", 30), ("b", None), ("c", 230)], "term string, max_channels int")
    from vidpulse.schemas import SEARCH_ITEM

    hits = acquire.search_fetch(phrases, service, SEARCH_ITEM)
    counts = {r["term"]: r["n"] for r in hits.groupBy("term").agg(F.count("*").alias("n")).collect()}
    assert counts == {"a": 30, "b": 200, "c": 230}
    first = hits.where("term = 'a' AND position = 0").first()
    assert first["item"]["snippet"]["channelId"] == "a-0"


def test_extract_asks_for_each_phrase_s_uploads_in_its_region(spark, scratch_dir):
    import datetime as dt

    from vidpulse.plans.extract import Service, extract

    # A made-up service that names the region in its hits.
    def search(term, limit, region_code, relevance_language):
        return [{"snippet": {"channelId": f"UC{term}{region_code}{relevance_language}"}}]

    def channels(ids):
        return [{"id": i, "contentDetails": {"relatedPlaylists": {"uploads": "UU" + i[2:]}}} for i in ids]

    service = Service(search, channels, lambda playlist, limit: [{"contentDetails": {"videoId": f"{playlist}-{k}"}} for k in range(limit)], lambda ids: [{"id": i} for i in ids])
    columns = "term string, max_channels int, max_videos int, region_code string, relevance_language string, enabled boolean"
    terms = spark.createDataFrame([("few", 5, 15, "DE", None, True), ("many", 5, 230, "US", "en", True)], columns)
    landed = {r["path"]: r["n_items"] for r in extract(spark, terms, service, f"{scratch_dir}/landing", dt.datetime(2024, 6, 1)).collect()}
    assert landed["landing/videos/videos-few-2024-06-01-000000.json"] == 15
    assert landed["landing/videos/videos-many-2024-06-01-000000.json"] == 230
    same = spark.createDataFrame([("a b", 5, 5, None, None, True), ("a-b", 5, 5, None, None, True)], columns)
    with pytest.raises(ValueError, match="same file name"):
        extract(spark, same, service, f"{scratch_dir}/other", dt.datetime(2024, 6, 1))


def test_each_answer_is_passed_on_before_the_next_request():
    import pandas as pd

    asked = []
    call = acquire._caller(lambda x: asked.append(x) or [{"x": x}], ["k"], lambda r: (r["k"],), lambda r: None)
    answers = call(iter([pd.DataFrame({"k": ["a", "b", "c"]})]))
    first = next(answers)
    # The response's header comes before its items.
    assert first[["k", "position"]].values.tolist() == [["a", -1], ["a", 0]] and asked == ["a"]
