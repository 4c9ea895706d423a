"""Declared schemas: missing fields read as null, empty item lists give no rows, truncation fails."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from vidpulse.operators.flatten import flatten_channels
from vidpulse.schemas import CHANNEL_ITEM, envelope_schema
from vidpulse.sources.files import json_document_scan
from vidpulse.sources.tables import conform


def write(folder: str, name: str, text: str) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
        out.write(text)


def test_documents_with_missing_fields_and_empty_items(spark, scratch_dir):
    # Made-up channel responses: one without topicDetails and with a counter of 'n/a', one empty.
    full = {
        "kind": "channelListResponse",
        "items": [
            {"id": "A", "contentDetails": {"relatedPlaylists": {"likes": "", "uploads": "up-A"}},
             "statistics": {"viewCount": "190", "subscriberCount": "12", "hiddenSubscriberCount": False, "videoCount": "4"},
             "topicDetails": {"topicIds": ["t1"], "topicCategories": ["tech"]}},
            {"id": "B", "statistics": {"viewCount": "n/a", "hiddenSubscriberCount": True, "videoCount": "2"}},
        ],
    }
    write(scratch_dir, "channels-x-2024-01-02-000000.json", json.dumps(full, indent=2))
    write(scratch_dir, "channels-x-2024-01-03-000000.json", json.dumps({"kind": "channelListResponse", "items": []}))
    write(scratch_dir, "notes.txt", "not a document")
    docs = json_document_scan(spark, scratch_dir, envelope_schema("channels"))
    assert docs.count() == 2
    items = docs.select(F.lit("2024-01-02").cast("date").alias("dateRead"), F.explode("items").alias("item"))
    rows = {r["channelId"]: r for r in flatten_channels(items).collect()}
    assert set(rows) == {"A", "B"}
    assert rows["A"]["viewCount"] == 190 and rows["A"]["topicIds"] == ["t1"]
    assert rows["B"]["viewCount"] is None and rows["B"]["subscriberCount"] is None
    assert rows["B"]["topicIds"] is None and rows["B"]["relatedPlaylists"] is None


def test_truncated_document_fails_the_read(spark, scratch_dir):
    # Made-up truncated document.
    write(scratch_dir, "channels-x-2024-01-02-000000.json", '{"kind": "x", "items": [{"id": "A"')
    with pytest.raises(Exception):
        json_document_scan(spark, scratch_dir, envelope_schema("channels")).collect()


def test_conform_fills_missing_fields_and_keeps_null_structs(spark):
    df = spark.createDataFrame(
        [("A", ("5", None)), ("B", None)], "id string, statistics struct<viewCount:string, extra:string>"
    )
    source = df.select(F.struct("id", "statistics").alias("item"))
    shaped = source.select(conform(F.col("item"), source.schema["item"].dataType, CHANNEL_ITEM).alias("item"))
    assert shaped.schema["item"].dataType == CHANNEL_ITEM
    rows = {r["item"]["id"]: r["item"] for r in shaped.collect()}
    assert rows["A"]["statistics"]["viewCount"] == "5" and rows["A"]["statistics"]["videoCount"] is None
    assert rows["A"]["topicDetails"] is None and rows["B"]["statistics"] is None
