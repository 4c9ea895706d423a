"""The daily extract: search phrases, look up the channels found and their uploads, land responses.

Requests are built and responses merged as DataFrame work (see ``operators.acquire``). The answers
come from a :class:`Service`, which calls functions that you supply, or from a
:class:`~vidpulse.operators.recorded.RecordedService`, which finds them in responses landed before.
The three responses of each phrase are landed as JSON documents named
``<kind>-<phrase>-<yyyy-MM-dd-HHmmss>.json`` for one capture time, each with the header of its first
batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidpulse.functions.names import snapshot_name
from vidpulse.operators import acquire
from vidpulse.operators.recorded import RecordedService
from vidpulse.plans.ingest import DEFAULT_CAPTURE
from vidpulse.plans.publish import land_envelopes_to, refresh_from_landing
from vidpulse.schemas import ITEM_SCHEMAS, KINDS
from vidpulse.session import checkpoint_root, spark_job, work_dir
from vidpulse.sources.tables import item_rows, playlist_rows, search_terms


@dataclass(frozen=True)
class Service:
    """The video service's four calls; each must be deterministic and safe to repeat.

    A call gives its records, or the whole response with its header (see ``operators.acquire``).
    """

    search: Callable[..., Iterable[dict] | dict]
    channels: Callable[[list[str]], Iterable[dict] | dict]
    playlist: Callable[[str, int], Iterable[dict] | dict]
    videos: Callable[[list[str]], Iterable[dict] | dict]

    def search_responses(self, phrases: DataFrame) -> DataFrame:
        return acquire.search_responses(phrases, self.search)

    def lookup_responses(self, kind: str, batches: DataFrame, keys: list[str], concurrency: int) -> DataFrame:
        return acquire.lookup_responses(batches, getattr(self, kind), keys, concurrency)

    def playlist_entries(self, channels: DataFrame, concurrency: int) -> DataFrame:
        return acquire.expand_uploads(channels, self.playlist, concurrency=concurrency)


def merged_response(responses: DataFrame, schema: T.StructType) -> acquire.Merged:
    """One response per phrase from its batches, given as (term, batch, position, item) rows."""
    keys = ["term", "batch"]
    items = acquire.response_items(responses, keys, schema).groupBy(*keys).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("position", "item"))), lambda x: x.item).alias("items")
    )
    return acquire.merge_responses(acquire.response_headers(responses, keys).join(items, keys, "left"), ["term"])


def extract(
    spark: SparkSession,
    terms: DataFrame,
    service: Service | RecordedService,
    root: str,
    captured_at: dt.datetime,
    concurrency: int = 8,
) -> DataFrame:
    """Run one capture for every enabled phrase in ``terms`` and land its responses under ``root``.

    Each stage's service responses are checkpointed to the shared checkpoint folder before
    they are reused, so the service is called once per request, and a lost executor never
    re-calls it for data that was already fetched. Returns one row per landed document: path,
    container and n_items.
    """
    checkpoint_root(spark)
    ts = F.lit(captured_at).cast("timestamp")
    enabled = terms.where("enabled")
    same = enabled.groupBy(snapshot_name(F.lit("search"), F.col("term"), ts).alias("name")).agg(F.sort_array(F.collect_set("term")).alias("terms")).where(F.size("terms") > 1).first()
    if same:
        raise ValueError(f"phrases {same['terms']} would land under the same file name {same['name']}")

    found = service.search_responses(enabled).checkpoint()
    hits = acquire.response_items(found, ["term"], ITEM_SCHEMAS["search"])
    requests = acquire.batch_keys(hits.select("term", "position", F.col("item.snippet.channelId").alias("id")), ["term"], "position", "id")
    looked_up = service.lookup_responses("channels", requests, ["term", "batch"], concurrency).checkpoint()
    channels = merged_response(looked_up, ITEM_SCHEMAS["channels"])

    own_name = snapshot_name(F.lit("channels"), F.col("term"), ts).alias("file_name")
    asked = channels.items.select("*", own_name)
    asked = asked.join(enabled.select("term", "max_videos"), "term") if "max_videos" in terms.columns else asked
    uploads = service.playlist_entries(asked, concurrency).checkpoint().join(enabled.select("term", own_name), "file_name")
    video_order = uploads.withColumn("order", F.col("channel_position").cast("long") * 1_000_000 + F.col("entry_position"))
    video_requests = acquire.batch_keys(video_order, ["term"], "order", "videoId")
    responses = service.lookup_responses("videos", video_requests, ["term", "batch"], concurrency).checkpoint()
    videos = merged_response(responses, ITEM_SCHEMAS["videos"])

    headers = {"search": acquire.response_headers(found, ["term"]), "channels": channels.headers, "videos": videos.headers}
    items = {"search": hits, "channels": channels.items, "videos": videos.items}

    def named(df: DataFrame, kind: str) -> DataFrame:
        return df.select(snapshot_name(F.lit(kind), F.col("term"), ts).alias("file_name"), F.col("position").cast("int").alias("position"), "item")

    def listed(kind: str) -> DataFrame:
        # A phrase without requests of a kind still lands a document of it, without header values.
        own = enabled.select("term").join(headers[kind].select("term", "header.*").drop("kind"), "term", "left")
        return own.select(
            F.concat(F.lit(f"landing/{kind}/"), snapshot_name(F.lit(kind), F.col("term"), ts)).alias("path"),
            F.lit(kind).alias("container"),
            "etag",
            F.col("nextPageToken").alias("next_page_token"),
            F.col("regionCode").alias("region_code"),
            F.col("pageInfo.totalResults").alias("total_results"),
            F.col("pageInfo.resultsPerPage").alias("results_per_page"),
        )

    listing = reduce(DataFrame.unionByName, [listed(kind) for kind in KINDS])
    return land_envelopes_to(spark, listing, {kind: named(items[kind], kind) for kind in KINDS}, root).select("path", "container", "n_items")


@spark_job
def phrases_to_gold(spark: SparkSession, root: str, captured_at: dt.datetime = DEFAULT_CAPTURE) -> DataFrame:
    """The whole flow in one run, from the enabled phrases to the uploads per month.

    Answers come from the responses recorded in the item tables. They are landed as documents, read
    from there into empty bronze and silver, and published as gold tables.
    """
    work = work_dir(spark, "phrases")
    service = RecordedService({kind: item_rows(spark, root, kind) for kind in KINDS}, playlist_rows(spark, root))
    extract(spark, search_terms(spark, root), service, f"{work}/landing", captured_at)
    refresh_from_landing(spark, f"{work}/landing", f"{work}/warehouse")
    return spark.read.parquet(f"{work}/warehouse/gold/uploads_month")
