"""Explicit schemas for landed envelopes, their items, and the silver tables.

Envelopes are read with these schemas rather than inferred, so a day with a missing field reads
it as null and an empty ``items`` array gives no rows instead of changing the column types.
Counters and timestamps arrive as text and are typed when silver is built.
"""

from __future__ import annotations

from pyspark.sql import types as T

KINDS = ("search", "channels", "videos")

S = T.StringType()
L = T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


THUMBNAIL = _struct(("url", S), ("width", L), ("height", L))

SEARCH_ITEM = _struct(
    ("kind", S),
    ("etag", S),
    ("id", _struct(("kind", S), ("channelId", S))),
    (
        "snippet",
        _struct(
            ("publishedAt", S),
            ("channelId", S),
            ("title", S),
            ("description", S),
            ("thumbnails", _struct(("default", THUMBNAIL), ("medium", THUMBNAIL), ("high", THUMBNAIL))),
            ("channelTitle", S),
            ("liveBroadcastContent", S),
            ("publishTime", S),
        ),
    ),
)

CHANNEL_ITEM = _struct(
    ("kind", S),
    ("etag", S),
    ("id", S),
    ("contentDetails", _struct(("relatedPlaylists", _struct(("likes", S), ("uploads", S))))),
    (
        "statistics",
        _struct(
            ("viewCount", S),
            ("subscriberCount", S),
            ("hiddenSubscriberCount", T.BooleanType()),
            ("videoCount", S),
        ),
    ),
    ("topicDetails", _struct(("topicIds", T.ArrayType(S)), ("topicCategories", T.ArrayType(S)))),
)

VIDEO_ITEM = _struct(
    ("kind", S),
    ("etag", S),
    ("id", S),
    (
        "snippet",
        _struct(
            ("publishedAt", S),
            ("channelId", S),
            ("title", S),
            ("description", S),
            ("thumbnails", _struct(("medium", THUMBNAIL))),
            ("channelTitle", S),
            ("categoryId", S),
            ("liveBroadcastContent", S),
            ("localized", _struct(("title", S), ("description", S))),
            ("tags", T.ArrayType(S)),
        ),
    ),
    ("contentDetails", _struct(("duration", S), ("definition", S), ("caption", S))),
    ("statistics", _struct(("viewCount", S), ("likeCount", S), ("commentCount", S))),
)

PLAYLIST_ITEM = _struct(
    ("kind", S),
    ("etag", S),
    ("contentDetails", _struct(("videoId", S), ("videoPublishedAt", S))),
)

ITEM_SCHEMAS = {"search": SEARCH_ITEM, "channels": CHANNEL_ITEM, "videos": VIDEO_ITEM}

# Header fields every response envelope carries besides its items.
ENVELOPE_HEADER = _struct(
    ("kind", S),
    ("etag", S),
    ("nextPageToken", S),
    ("regionCode", S),
    ("pageInfo", _struct(("totalResults", L), ("resultsPerPage", L))),
)


def envelope_schema(kind: str) -> T.StructType:
    """Schema of one landed response document of ``kind``."""
    return T.StructType(list(ENVELOPE_HEADER.fields) + [T.StructField("items", T.ArrayType(ITEM_SCHEMAS[kind]), True)])


SILVER_SEARCH = _struct(
    ("channelId", S),
    ("channelTitle", S),
    ("description", S),
    ("liveBroadcastContent", S),
    ("thumbnailUrl", S),
    ("publishedAt", T.TimestampType()),
    ("publishTime", T.TimestampType()),
    ("dateRead", T.DateType()),
)

SILVER_CHANNELS = _struct(
    ("channelId", S),
    ("viewCount", L),
    ("subscriberCount", L),
    ("hiddenSubscriberCount", T.BooleanType()),
    ("videoCount", L),
    ("topicIds", T.ArrayType(S)),
    ("topicCategories", T.ArrayType(S)),
    ("relatedPlaylists", _struct(("likes", S), ("uploads", S))),
    ("dateRead", T.DateType()),
)

SILVER_VIDEOS = _struct(
    ("channelId", S),
    ("channelTitle", S),
    ("title", S),
    ("description", S),
    ("thumbnailUrl", S),
    ("categoryId", T.IntegerType()),
    ("publishedAt", T.TimestampType()),
    ("dateRead", T.DateType()),
)

SILVER_SCHEMAS = {"search": SILVER_SEARCH, "channels": SILVER_CHANNELS, "videos": SILVER_VIDEOS}

POP_CHANNELS = _struct(
    ("channelTitle", S),
    ("channelId", S),
    ("videoCount", L),
    ("viewCount", L),
    ("viewCountPerVideo", T.DoubleType()),
    ("subscriberCount", L),
    ("description", S),
    ("thumbnailUrl", S),
)

GROWING_CHANNELS = _struct(("channelTitle", S), ("channelId", S), ("dailyViewsGrow", T.DoubleType()), ("description", S), ("thumbnailUrl", S))

WATERMARK_STATE = _struct(("kind", S), ("watermark", T.DateType()), ("committed_at", T.TimestampType()))

QUARANTINE = _struct(
    ("kind", S),
    ("file_name", S),
    ("position", T.IntegerType()),
    ("field", S),
    ("raw_value", S),
    ("dateRead", T.DateType()),
)
