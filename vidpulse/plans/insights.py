"""Jobs that answer questions about channels, videos, phrases and topics from the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.operators import insights
from vidpulse.operators.ingest import kinds_frame, landing_manifest, latest_snapshots, snapshot_files
from vidpulse.operators.relational import union_by_name
from vidpulse.plans.gold import publish_and_export
from vidpulse.plans.silver import bronze_files, bronze_items, silver_frame
from vidpulse.schemas import KINDS
from vidpulse.session import spark_job, work_dir
from vidpulse.sources.tables import ITEM_TABLES, item_rows, landing_listing, read_table


@spark_job
def phrase_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Each phrase's channels by views now, and their rank in the capture before."""
    files = bronze_files(spark, root).where("kind = 'channels'").select("file_name", "phrase", "dateRead")
    return insights.phrase_leaderboard(item_rows(spark, root, "channels").join(files, "file_name"), silver_frame(spark, root, "search"))


@spark_job
def similar_channels(spark: SparkSession, root: str) -> DataFrame:
    """For each channel, the ten others that the same searches find most often."""
    return insights.similar_channels(bronze_items(spark, root, "search").select("file_name", F.col("item.snippet.channelId").alias("channelId")))


@spark_job
def breakout_videos(spark: SparkSession, root: str) -> DataFrame:
    """Each video's views against the median of its channel."""
    return insights.breakout_videos(bronze_items(spark, root, "videos"))


@spark_job
def views_by_video_age(spark: SparkSession, root: str) -> DataFrame:
    """Typical views of each channel's videos at each age."""
    return insights.views_by_video_age(bronze_items(spark, root, "videos"))


@spark_job
def view_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each channel's views 30 days ahead by its trend."""
    return insights.view_forecast(silver_frame(spark, root, "channels"))


@spark_job
def topic_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Views and daily growth by topic."""
    return insights.topic_popularity(silver_frame(spark, root, "channels"))


@spark_job
def channel_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Likes and comments per view of each channel."""
    return insights.channel_engagement(bronze_items(spark, root, "videos"))


@spark_job
def reconcile_layers(spark: SparkSession, root: str) -> DataFrame:
    """What landed, reached bronze and reached silver per kind and day, and which phrases lack a file."""
    manifest = landing_manifest(landing_listing(spark, root))
    columns = ["kind", "phrase", "dateRead", "file_name"]
    items = [item_rows(spark, root, kind).groupBy("file_name").agg(F.count_distinct("position").alias("n")).withColumn("kind", F.lit(kind)) for kind in KINDS]
    silver = [silver_frame(spark, root, kind).groupBy("dateRead").agg(F.count("*").alias("silver_rows")).withColumn("kind", F.lit(kind)) for kind in KINDS]
    return insights.reconcile_layers(
        snapshot_files(manifest).select(*columns), latest_snapshots(manifest).select(*columns), union_by_name(*items), union_by_name(*silver), kinds_frame(spark)
    )


@spark_job
def growth_sources(spark: SparkSession, root: str) -> DataFrame:
    """Whether each channel's new views come from new or from older videos."""
    return insights.growth_sources(silver_frame(spark, root, "channels"), bronze_items(spark, root, "videos"))


@spark_job
def phrase_yield(spark: SparkSession, root: str) -> DataFrame:
    """The channels that each search phrase finds, and those that only it finds."""
    files = bronze_files(spark, root).where("kind = 'search'").select("file_name", "phrase", "dateRead")
    hits = item_rows(spark, root, "search").join(files, "file_name").select("phrase", "dateRead", F.col("item.snippet.channelId").alias("channelId"))
    return insights.phrase_yield(files, hits)


@spark_job
def popularity_history(spark: SparkSession, root: str) -> DataFrame:
    """The popularity of all channels as it stood on each snapshot day, published beside the gold tables."""
    history = insights.popularity_history(silver_frame(spark, root, "channels"), silver_frame(spark, root, "search"))
    return publish_and_export(history, "popularity_history", work_dir(spark, "gold"))


@spark_job
def success_factors(spark: SparkSession, root: str) -> DataFrame:
    """How videos of each tag, category, weekday and hour do against their channel's usual."""
    path = work_dir(spark, "video-factors")
    insights.video_factors(bronze_items(spark, root, "videos")).write.parquet(path)
    return insights.success_factors(spark.read.parquet(path))


@spark_job
def field_profile(spark: SparkSession, root: str) -> DataFrame:
    """How often bronze items fill each field that the item tables have, and with how many values."""
    files = bronze_files(spark, root)

    def profile(kind: str) -> DataFrame:
        chosen = files.where(F.col("kind") == kind).select("file_name", "dateRead")
        fields = insights.field_profile(read_table(spark, root, ITEM_TABLES[kind]).join(chosen, "file_name"))
        return fields.select(F.lit(kind).alias("kind"), "*")

    return union_by_name(*map(profile, KINDS))
