"""Answer service requests from responses that were landed before.

The newest record of each channel, video or search stands for the service's answer, so a whole
extract can be repeated, or tried with other settings, without calling the service. Requests and
records meet in joins; nothing is looked up from within a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.functions.names import parse_snapshot_name
from vidpulse.operators import acquire
from vidpulse.schemas import KINDS


class RecordedService:
    """Answers from landed items.

    ``items`` maps a kind to its ``(file_name, position, item)`` rows, and ``playlists`` has
    ``(playlist_id, position, item)`` entries. Only items of files with a snapshot name count. A file is
    newer than another by its date, then its time (a missing one is earliest), then its name; within
    a file, the first of several records of one id counts. Unknown ids and phrases get an empty answer.
    """

    def __init__(self, items: dict[str, DataFrame], playlists: DataFrame):
        self.playlists = playlists
        self.items = {}
        for kind in KINDS:
            name = parse_snapshot_name(F.col("file_name"))
            age = F.struct(name["dateRead"], name["capturedAt"].isNotNull(), name["capturedAt"], F.col("file_name"))
            self.items[kind] = items[kind].where(name["kind"] == kind).withColumns({"phrase": name["phrase"], "age": age})

    def search_responses(self, phrases: DataFrame) -> DataFrame:
        """The first ``max_channels`` hits of each phrase's newest search."""
        most = F.coalesce("max_channels", F.lit(acquire.MAX_RESULTS)) if "max_channels" in phrases.columns else F.lit(acquire.MAX_RESULTS)
        asked = phrases.select("term", F.replace("term", F.lit(" "), F.lit("-")).alias("phrase"), most.alias("most"))
        hits = self.items["search"].join(asked, "phrase")
        newest = hits.groupBy("term").agg(F.max("age").alias("age"))
        found = hits.join(newest, ["term", "age"]).where(F.col("position") < F.col("most")).dropDuplicates(["term", "position"])
        return _responses("search", phrases.select("term"), found, ["term"], F.col("position"))

    def lookup_responses(self, kind: str, batches: DataFrame, keys: list[str], concurrency: int) -> DataFrame:
        """The newest record of each id in each batch, in the order of the ids."""
        asked = batches.select(*keys, F.posexplode(F.split("ids", ",")).alias("position", "id"))
        records = self.items[kind].withColumn("id", F.col("item.id")).join(asked.select("id").distinct(), "id", "left_semi")
        newest = records.groupBy("id").agg(F.max_by("item", F.struct("age", -F.col("position"))).alias("item"))
        return _responses(kind, batches, asked.join(newest, "id"), keys, F.col("position"))

    def playlist_entries(self, channels: DataFrame, concurrency: int) -> DataFrame:
        """The first ``max_videos`` entries of each channel's uploads playlist."""
        most = F.coalesce("max_videos", F.lit(acquire.MAX_RESULTS)) if "max_videos" in channels.columns else F.lit(acquire.MAX_RESULTS)
        asked = channels.select("file_name", "position", F.col("item.id").alias("channelId"), F.col("item.contentDetails.relatedPlaylists.uploads").alias("uploads"), most.alias("most"))
        entries = self.playlists.select("playlist_id", "position", F.col("item.contentDetails.videoId").alias("videoId"))
        pages = acquire.playlist_entries(asked, entries, max_results=2**31 - 1)
        return pages.join(asked.select("file_name", F.col("position").alias("channel_position"), "most"), ["file_name", "channel_position"]).where(F.col("entry_position") < F.col("most")).drop("most")


def _responses(kind: str, asked: DataFrame, found: DataFrame, keys: list[str], position: Column) -> DataFrame:
    """The found items as responses, each with a header that counts them."""
    counted = asked.select(*keys).join(found.groupBy(*keys).agg(F.count("*").alias("n")), keys, "left")
    n = F.coalesce("n", F.lit(0))
    header = F.to_json(F.struct(F.lit(kind).alias("kind"), F.struct(n.alias("totalResults"), n.alias("resultsPerPage")).alias("pageInfo")))
    headers = counted.select(*keys, F.lit(acquire.HEADER).alias("position"), header.alias("item"))
    return headers.unionByName(found.select(*keys, position.cast("int").alias("position"), F.to_json("item").alias("item")))
