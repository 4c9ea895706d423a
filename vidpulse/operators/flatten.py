"""Flatten landed items into the typed silver rows of each kind.

Input rows carry ``item`` (the declared item struct of the kind) and ``dateRead`` (the snapshot
day of the file the item came from). Every flattener is one projection, so it runs inside the
scan's whole-stage-codegen span and shares code between the batch and streaming paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.functions.casts import cast_counter, parse_timestamp


def flatten_search(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per search hit: channel profile fields, default thumbnail, parsed publish times.

    The hit's ``title`` (equal to the channel title) and the thumbnail set are dropped.
    """
    snippet = F.col("item.snippet")
    return rows.select(
        *keep,
        snippet.channelId.alias("channelId"),
        snippet.channelTitle.alias("channelTitle"),
        snippet.description.alias("description"),
        snippet.liveBroadcastContent.alias("liveBroadcastContent"),
        snippet.thumbnails.getField("default").url.alias("thumbnailUrl"),
        parse_timestamp(snippet.publishedAt).alias("publishedAt"),
        parse_timestamp(snippet.publishTime).alias("publishTime"),
        F.col("dateRead"),
    )


def flatten_channels(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per channel state: 64-bit counters, topics and playlists as they arrived."""
    item = F.col("item")
    stats = item.statistics
    return rows.select(
        *keep,
        item.id.alias("channelId"),
        cast_counter(stats.viewCount).alias("viewCount"),
        cast_counter(stats.subscriberCount).alias("subscriberCount"),
        stats.hiddenSubscriberCount.alias("hiddenSubscriberCount"),
        cast_counter(stats.videoCount).alias("videoCount"),
        item.topicDetails.topicIds.alias("topicIds"),
        item.topicDetails.topicCategories.alias("topicCategories"),
        item.contentDetails.relatedPlaylists.alias("relatedPlaylists"),
        F.col("dateRead"),
    )


def flatten_videos(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per video snippet: localized description, medium thumbnail, typed category and time.

    The video id and its counters are not part of the snippet history.
    """
    snippet = F.col("item.snippet")
    return rows.select(
        *keep,
        snippet.channelId.alias("channelId"),
        snippet.channelTitle.alias("channelTitle"),
        snippet.title.alias("title"),
        snippet.localized.description.alias("description"),
        snippet.thumbnails.medium.url.alias("thumbnailUrl"),
        cast_counter(snippet.categoryId, "int").alias("categoryId"),
        parse_timestamp(snippet.publishedAt).alias("publishedAt"),
        F.col("dateRead"),
    )


FLATTENERS = {"search": flatten_search, "channels": flatten_channels, "videos": flatten_videos}


def flatten(kind: str, rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flatten ``rows`` of ``kind`` with that kind's flattener, with the columns ``keep`` in front."""
    return FLATTENERS[kind](rows, keep)


def silver_rows(kind: str, rows: DataFrame) -> DataFrame:
    """The distinct flattened rows: a repeated hit or state on one day collapses to one row."""
    return flatten(kind, rows).distinct()
