"""Jobs that build gold tables and history reports from the input tables.

Silver is planned lazily from the landing listing and the items (see ``plans.silver``); shared
subplans such as the silver distinct are computed once per job through exchange reuse. The four
gold marts are published the way the daily run publishes them: written once as a Parquet catalog
table in database ``aggregates``, exported from that table as CSV, and returned from the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.operators import gold
from vidpulse.plans.silver import bronze_files, bronze_items, silver_frame
from vidpulse.sources.tables import item_rows
from vidpulse.session import spark_job, work_dir
from vidpulse.sources.files import csv_export, publish_table

GOLD_DATABASE = "aggregates"


def _silver(spark: SparkSession, root: str, *kinds: str) -> list[DataFrame]:
    return [silver_frame(spark, root, kind) for kind in kinds]


def publish_and_export(df: DataFrame, table: str, location: str) -> DataFrame:
    """Publish ``df`` as ``aggregates.<table>``, export it as CSV beside it, return the table."""
    name = publish_table(df, GOLD_DATABASE, table, location)
    published = df.sparkSession.table(name)
    csv_export(published, f"{location.rstrip('/')}/csv/{table}")
    return published


def gold_marts(search: DataFrame, channels: DataFrame, videos: DataFrame) -> dict[str, DataFrame]:
    """The four gold marts with default options over the given silver tables."""
    return {
        "pop_channels": gold.pop_channels(channels, search),
        "growing_channels": gold.growing_channels(channels, search),
        "uploads_month": gold.uploads_month(videos),
        "uploads_week": gold.uploads_week(videos),
    }


@spark_job
def build_gold(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four gold marts with default options, as lazy plans over silver built from the items."""
    return gold_marts(*_silver(spark, root, "search", "channels", "videos"))


@spark_job
def pop_channels(spark: SparkSession, root: str) -> DataFrame:
    """Newest counters and views per video per channel and profile version, published and exported."""
    search, channels = _silver(spark, root, "search", "channels")
    return publish_and_export(gold.pop_channels(channels, search), "pop_channels", work_dir(spark, "gold"))


@spark_job
def growing_channels(spark: SparkSession, root: str) -> DataFrame:
    """Daily view growth between each channel's two newest days, published, fastest first."""
    search, channels = _silver(spark, root, "search", "channels")
    published = publish_and_export(gold.growing_channels(channels, search), "growing_channels", work_dir(spark, "gold"))
    return published.orderBy(F.desc_nulls_last("dailyViewsGrow"))


@spark_job
def uploads_month(spark: SparkSession, root: str) -> DataFrame:
    """Titled video snapshots per channel, title, year and month, published and exported."""
    (videos,) = _silver(spark, root, "videos")
    return publish_and_export(gold.uploads_month(videos), "uploads_month", work_dir(spark, "gold"))


@spark_job
def uploads_week(spark: SparkSession, root: str) -> DataFrame:
    """Titled video snapshots per channel, title, calendar year and ISO week, published and exported."""
    (videos,) = _silver(spark, root, "videos")
    return publish_and_export(gold.uploads_week(videos), "uploads_week", work_dir(spark, "gold"))


@spark_job
def pop_channels_latest_profile(spark: SparkSession, root: str) -> DataFrame:
    """Popularity with only each channel's newest profile version."""
    search, channels = _silver(spark, root, "search", "channels")
    return gold.pop_channels(channels, search, latest_profile=True)


@spark_job
def growing_channels_latest_profile(spark: SparkSession, root: str) -> DataFrame:
    """Growth with only each channel's newest profile version, fastest first."""
    search, channels = _silver(spark, root, "search", "channels")
    return gold.growing_channels(channels, search, latest_profile=True)


@spark_job
def uploads_month_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Monthly uploads counting each (channel, title, video, publish time) once."""
    (videos,) = _silver(spark, root, "videos")
    return gold.uploads_month(videos, distinct_videos=True)


@spark_job
def uploads_week_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Weekly uploads counting each video once, calendar year and ISO week."""
    (videos,) = _silver(spark, root, "videos")
    return gold.uploads_week(videos, distinct_videos=True)


@spark_job
def uploads_week_iso_year(spark: SparkSession, root: str) -> DataFrame:
    """Weekly uploads keyed by ISO week-numbering year and ISO week."""
    (videos,) = _silver(spark, root, "videos")
    return gold.uploads_week(videos, iso_year=True)


@spark_job
def channel_growth_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily view growth of every channel between consecutive snapshot days."""
    (channels,) = _silver(spark, root, "channels")
    return gold.channel_growth_series(channels)


@spark_job
def latest_channel_counters(spark: SparkSession, root: str) -> DataFrame:
    """Each channel's counters on its own newest snapshot day, ties kept."""
    (channels,) = _silver(spark, root, "channels")
    return gold.latest_channel_counters(channels)


@spark_job
def profile_versions(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct profile version with its first and last day seen and its number of days."""
    (search,) = _silver(spark, root, "search")
    return gold.profile_history(search)


@spark_job
def orphan_channels(spark: SparkSession, root: str) -> DataFrame:
    """Channels on only one side of the gold join: counters without profile or the reverse."""
    search, channels = _silver(spark, root, "search", "channels")
    return gold.orphan_channels(channels, search)


@spark_job
def channel_search_rank(spark: SparkSession, root: str) -> DataFrame:
    """How high each channel ranks in each phrase's search on each bronze day."""
    files = bronze_files(spark, root).where(F.col("kind") == "search").select("file_name", "phrase", "dateRead")
    return gold.search_rank(item_rows(spark, root, "search").join(files, "file_name"))


@spark_job
def video_view_history(spark: SparkSession, root: str) -> DataFrame:
    """Per video and bronze day: view, like and comment counts and views gained per day."""
    return gold.video_daily_counters(bronze_items(spark, root, "videos"))


@spark_job
def video_title_history(spark: SparkSession, root: str) -> DataFrame:
    """Each title a video had over the bronze history, with first and last day seen."""
    return gold.video_title_history(bronze_items(spark, root, "videos"))


@spark_job
def stale_channels(spark: SparkSession, root: str) -> DataFrame:
    """Channels a phrase still finds whose counter lookups stopped coming back."""
    files = bronze_files(spark, root).select("kind", "file_name", "phrase", "dateRead")

    def rows(kind: str) -> DataFrame:
        return item_rows(spark, root, kind).join(files.where(F.col("kind") == kind).drop("kind"), "file_name")

    return gold.stale_channels(rows("search"), rows("channels"))
