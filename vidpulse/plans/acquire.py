"""Request-building jobs over landed responses: channel lookups, video-id batches, playlist pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.operators import acquire
from vidpulse.session import spark_job
from vidpulse.sources.tables import item_rows, playlist_rows


@spark_job
def channel_keys(spark: SparkSession, root: str) -> DataFrame:
    """The channel lookup request of each search response: ids in hit order, comma-joined."""
    hits = item_rows(spark, root, "search").select("file_name", "position", F.col("item.snippet.channelId").alias("channelId"))
    return acquire.channel_keys(hits.dropDuplicates(["file_name", "position"]))


@spark_job
def batch_keys(spark: SparkSession, root: str, size: int = acquire.BATCH_SIZE) -> DataFrame:
    """Each videos response's ids cut into consecutive request batches of at most ``size``."""
    videos = item_rows(spark, root, "videos").select("file_name", "position", F.col("item.id").alias("id"))
    return acquire.batch_keys(videos.dropDuplicates(["file_name", "position"]), ["file_name"], "position", "id", size)


@spark_job
def expand_uploads(spark: SparkSession, root: str, max_results: int = acquire.MAX_RESULTS) -> DataFrame:
    """Each channel of each channels response with the videos of its uploads playlist page."""
    channels = item_rows(spark, root, "channels").select(
        "file_name", "position", F.col("item.id").alias("channelId"), F.col("item.contentDetails.relatedPlaylists.uploads").alias("uploads")
    )
    entries = playlist_rows(spark, root, unique=False).select(
        "playlist_id", "position", F.col("item.contentDetails.videoId").alias("videoId")
    )
    return acquire.playlist_entries(
        channels.dropDuplicates(["file_name", "position"]), entries.dropDuplicates(["playlist_id", "position"]), max_results
    )
