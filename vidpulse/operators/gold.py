"""Gold marts over the silver history, plus the reports that explain them.

* ``pop_channels``      each channel's newest counters with its profile and views per video.
* ``growing_channels``  views gained per day between each channel's two newest snapshot days.
* ``uploads_month`` / ``uploads_week``  titled video snapshots per channel and period.

A *profile version* is a distinct search row of a channel without its day and live status.
Both channel marts reduce the counters to one small row set per channel (newest day, or a daily
maximum) with partially aggregated group-bys before they meet the profiles, so a channel seen in
every capture never lands its whole history in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.functions.casts import cast_counter
from vidpulse.functions.metrics import calendar_parts, daily_rate, days_between, rounded_ratio
from vidpulse.operators.relational import attach_profile, grouped_count, latest_distinct, previous_snapshot, sort_desc

PROFILE_COLUMNS = ["channelId", "channelTitle", "description", "thumbnailUrl", "publishedAt", "publishTime"]


def distinct_profiles(search: DataFrame) -> DataFrame:
    """Profile versions: distinct search rows without dateRead and liveBroadcastContent."""
    return search.select(*PROFILE_COLUMNS).distinct()


def newest_profiles(search: DataFrame) -> DataFrame:
    """Profile versions seen on each channel's newest search day."""
    return latest_distinct(search, "channelId", "dateRead", PROFILE_COLUMNS)


def profiles(search: DataFrame, latest_profile: bool) -> DataFrame:
    return newest_profiles(search) if latest_profile else distinct_profiles(search)


def pop_channels(channels: DataFrame, search: DataFrame, latest_profile: bool = False) -> DataFrame:
    """Each channel's newest counters paired with every profile version of the channel.

    Counters on the newest day are deduplicated (ties kept) before the join; the result is not
    sorted and keeps pairs that differ only in columns it omits.
    """
    newest = latest_distinct(channels, "channelId", "dateRead", NEWEST_STATE_COLUMNS)
    return pop_channels_from(newest, profiles(search, latest_profile))


def pop_channels_from(newest: DataFrame, profile_versions: DataFrame) -> DataFrame:
    """Join newest counter states to profile versions and add the rounded views per video."""
    joined = attach_profile(newest, profile_versions)
    return joined.select(
        "channelTitle",
        "channelId",
        "videoCount",
        "viewCount",
        rounded_ratio(F.col("viewCount"), F.col("videoCount")).alias("viewCountPerVideo"),
        "subscriberCount",
        "description",
        "thumbnailUrl",
    )


def daily_views(channels: DataFrame) -> DataFrame:
    """Greatest view count per channel and day (null if all are null)."""
    return channels.groupBy("channelId", "dateRead").agg(F.max("viewCount").alias("views"))


def growth_between_newest(channels: DataFrame) -> DataFrame:
    """Per channel: views gained per day from its second-newest to its newest snapshot day."""
    newest = previous_snapshot(daily_views(channels), "channelId", "dateRead", ["dateRead", "views"], newest=1)
    days = days_between(F.col("dateRead"), F.col("prev_dateRead"))
    return newest.select("channelId", daily_rate(F.col("views"), F.col("prev_views"), days).alias("dailyViewsGrow"))


def growing_channels(channels: DataFrame, search: DataFrame, latest_profile: bool = False) -> DataFrame:
    """Views gained per day between each channel's two newest days, with its profiles, fastest first.

    Growth is computed per channel before the profile join, so every profile version of a
    channel carries the same, real rate.
    """
    return growing_channels_from(growth_between_newest(channels), profiles(search, latest_profile))


def growing_channels_from(growth: DataFrame, profile_versions: DataFrame) -> DataFrame:
    """Join per-channel growth to profile versions, fastest first."""
    joined = attach_profile(growth, profile_versions)
    return sort_desc(joined.select("channelTitle", "channelId", "dailyViewsGrow", "description", "thumbnailUrl"), "dailyViewsGrow")


def _uploads(videos: DataFrame, period: str, distinct_videos: bool, iso_year: bool) -> DataFrame:
    rows = videos.select("channelId", "channelTitle", "title", "publishedAt")
    if distinct_videos:
        rows = rows.distinct()
    parts = calendar_parts(F.col("publishedAt"), iso_year=iso_year)
    name = "monthPublished" if period == "month" else "weekPublished"
    keys = ["channelId", "channelTitle", parts["year"].alias("yearPublished"), parts[period].alias(name)]
    return grouped_count(rows, keys, "title", "videos")


def uploads_month(videos: DataFrame, distinct_videos: bool = False) -> DataFrame:
    """Titled video rows per channel id, channel title, calendar year and month of publication.

    By default a video seen on n snapshot days counts n times; ``distinct_videos`` counts each
    (channel, title, publish time) once.
    """
    return _uploads(videos, "month", distinct_videos, False)


def uploads_week(videos: DataFrame, distinct_videos: bool = False, iso_year: bool = False) -> DataFrame:
    """Titled video rows per channel, year and ISO week of publication.

    The year is the calendar year unless ``iso_year`` asks for the ISO week-numbering year.
    """
    return _uploads(videos, "week", distinct_videos, iso_year)


def channel_growth_series(channels: DataFrame) -> DataFrame:
    """Daily view growth between every snapshot day of a channel and its previous one."""
    w = Window.partitionBy("channelId").orderBy("dateRead")
    daily = daily_views(channels)
    with_prev = daily.withColumns(
        {"prev_date": F.lag("dateRead").over(w), "prev_views": F.lag("views").over(w)}
    )
    days = days_between(F.col("dateRead"), F.col("prev_date"))
    return with_prev.select(
        "channelId",
        "dateRead",
        "views",
        "prev_date",
        "prev_views",
        days.alias("days"),
        daily_rate(F.col("views"), F.col("prev_views"), days).alias("daily_rate"),
    )


def latest_channel_counters(channels: DataFrame) -> DataFrame:
    """Each channel's counters on its own newest day, deduplicated, ties kept."""
    states = ["channelId", "viewCount", "subscriberCount", "videoCount", "hiddenSubscriberCount"]
    return latest_distinct(channels, "channelId", "dateRead", states, keep_order=True).select(
        "channelId", "dateRead", "viewCount", "subscriberCount", "videoCount", "hiddenSubscriberCount"
    )


def profile_history(search: DataFrame) -> DataFrame:
    """Each profile version with the first and last day it was seen and its number of days."""
    return search.groupBy(*PROFILE_COLUMNS).agg(
        F.min("dateRead").alias("first_seen"),
        F.max("dateRead").alias("last_seen"),
        F.count_distinct("dateRead").alias("n_days"),
    )


def orphan_channels(channels: DataFrame, search: DataFrame) -> DataFrame:
    """Channel ids present on only one side of the gold join, with their last day on that side.

    Both sides are tagged and unioned, then one partially aggregated group-by per id replaces a
    full outer join of two aggregates.
    """
    tagged = channels.where(F.col("channelId").isNotNull()).select(
        "channelId", F.col("dateRead").alias("c"), F.lit(None).cast("date").alias("s")
    ).unionByName(
        search.where(F.col("channelId").isNotNull()).select(
            "channelId", F.lit(None).cast("date").alias("c"), F.col("dateRead").alias("s")
        )
    )
    per_id = tagged.groupBy("channelId").agg(F.max("c").alias("c"), F.max("s").alias("s"))
    return per_id.where(F.col("c").isNull() != F.col("s").isNull()).select(
        "channelId",
        F.when(F.col("s").isNull(), "counters_only").otherwise("profile_only").alias("side"),
        F.coalesce("c", "s").alias("last_seen"),
    )


def search_rank(hits: DataFrame) -> DataFrame:
    """Best (lowest, 0-based) search position of each channel per phrase and day, and its hit count.

    ``hits`` are search items with ``phrase`` and ``dateRead`` of their file. Copies of one item
    (same file and position) count once.
    """
    channel = F.col("item.snippet.channelId")
    return (
        hits.where(channel.isNotNull())
        .groupBy(channel.alias("channelId"), "phrase", "dateRead")
        .agg(F.min("position").alias("best_position"), F.count_distinct("file_name", "position").alias("n_hits"))
    )


def video_daily_counters(videos: DataFrame) -> DataFrame:
    """Per video and day: the greatest view, like and comment counts, and views gained per day.

    ``videos`` are bronze video items with ``dateRead``. Each video's days form one window
    partition, so a partition never holds more than one video's history.
    """
    item = F.col("item")
    daily = videos.groupBy(
        item.id.alias("videoId"), item.snippet.channelId.alias("channelId"), F.col("dateRead")
    ).agg(
        F.max(cast_counter(item.statistics.viewCount)).alias("views"),
        F.max(cast_counter(item.statistics.likeCount)).alias("likes"),
        F.max(cast_counter(item.statistics.commentCount)).alias("comments"),
    )
    w = Window.partitionBy("videoId", "channelId").orderBy("dateRead")
    with_prev = daily.withColumns({"prev_date": F.lag("dateRead").over(w), "prev_views": F.lag("views").over(w)})
    days = days_between(F.col("dateRead"), F.col("prev_date"))
    return with_prev.select(
        "videoId", "channelId", "dateRead", "views", "likes", "comments", "prev_date",
        daily_rate(F.col("views"), F.col("prev_views"), days).alias("daily_views"),
    )


def video_title_history(videos: DataFrame) -> DataFrame:
    """Each distinct title a video had, with the first and last day it was seen and its days."""
    item = F.col("item")
    return videos.groupBy(item.id.alias("videoId"), item.snippet.channelId.alias("channelId"), item.snippet.title.alias("title")).agg(
        F.min("dateRead").alias("first_seen"), F.max("dateRead").alias("last_seen"), F.count_distinct("dateRead").alias("n_days")
    )


def stale_channels(hits: DataFrame, counters: DataFrame) -> DataFrame:
    """Channels found by a phrase's search later than its lookups last returned their counters.

    ``hits`` are bronze search items and ``counters`` bronze channels items, both with the
    ``phrase`` and ``dateRead`` of their file. Per (channel, phrase): last_found is the newest day
    the search found it, last_counted the newest day its counters came back for that phrase (null
    if never), and days_behind the gap. Both sides are aggregated before the join.
    """
    found = (
        hits.where(F.col("item.snippet.channelId").isNotNull())
        .groupBy(F.col("item.snippet.channelId").alias("channelId"), "phrase")
        .agg(F.max("dateRead").alias("last_found"))
    )
    counted = (
        counters.where(F.col("item.id").isNotNull())
        .groupBy(F.col("item.id").alias("channelId"), "phrase")
        .agg(F.max("dateRead").alias("last_counted"))
    )
    return (
        found.join(counted, ["channelId", "phrase"], "left")
        .where(F.col("last_counted").isNull() | (F.col("last_counted") < F.col("last_found")))
        .select("channelId", "phrase", "last_found", "last_counted", days_between(F.col("last_found"), F.col("last_counted")).alias("days_behind"))
    )


NEWEST_STATE_COLUMNS = ["channelId", "viewCount", "subscriberCount", "videoCount", "topicIds", "topicCategories"]
