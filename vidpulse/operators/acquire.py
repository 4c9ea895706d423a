"""Acquisition: turn tables of keys into requests, call a caller-supplied service, merge responses.

The service is a plain Python callable passed in by the caller (``fetch``); executors call it
from ``mapInPandas``, one call per request row, so the number of partitions bounds how many calls
run at once. Everything around the calls (ordering hits, cutting id lists into batches, merging
batched responses back into one envelope) is ordinary DataFrame work, done in blocks so a
response with very many items is never gathered by one task.

``fetch`` must be safe to repeat: Spark may re-run a task, and results should be landed before
they are reused. It gives the records of its response, or the whole response as a dictionary whose
``items`` are the records; the other fields are the response's header.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidpulse.operators.relational import dense_index, ordered_join, running_offset
from vidpulse.schemas import ENVELOPE_HEADER

BATCH_SIZE = 50
MAX_RESULTS = 200
#: Position of the row that holds a response's header, before those of its items.
HEADER = -1


def channel_keys(hits: DataFrame) -> DataFrame:
    """Channel lookup request of each search response: its channel ids in hit order, comma-joined.

    ``hits`` are (file_name, position, channelId) rows of search responses. Null ids are
    skipped; a channel found twice is requested twice.
    """
    return ordered_join(hits, ["file_name"], "position", "channelId", ",", "channel_ids").select(
        "file_name", F.coalesce("channel_ids", F.lit("")).alias("channel_ids"), F.col("channel_ids_count").cast("bigint").alias("n_keys")
    )


def batch_keys(keys: DataFrame, group: list[str], order: str, key: str, size: int = BATCH_SIZE) -> DataFrame:
    """Cut each group's non-null keys, in ``order``, into consecutive batches of at most ``size``.

    Returns (group..., batch, ids, n_ids): exactly ceil(n / size) batches numbered from 0, all
    full except the last, never an empty one. Keys are numbered with a blocked prefix count, and
    each batch is gathered on its own, so no task holds more than one block of a group.
    """
    present = keys.where(F.col(key).isNotNull()).select(*group, order, key)
    numbered = dense_index(present, group, order, "__k").withColumn("batch", F.floor(F.col("__k") / size).cast("int"))
    return numbered.groupBy(*group, "batch").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("__k", key))), lambda x: x[key]), ",").alias("ids"),
        F.count("*").cast("int").alias("n_ids"),
    )


def playlist_entries(channels: DataFrame, playlists: DataFrame, max_results: int = MAX_RESULTS, spread: int = 8) -> DataFrame:
    """Videos on each channel's uploads playlist page, up to ``max_results``, in playlist order.

    ``channels`` are (file_name, position, channelId, uploads) rows of channels responses;
    ``playlists`` are (playlist_id, position, videoId) playlist entries. A channel listed in many
    files is expanded once per file; unknown or null playlists give no rows. The position filter
    is pushed into the playlist scan.

    A channel found every day has a row in almost every file, and each becomes a whole page. Its
    files are therefore dealt over ``spread`` tasks, each with its own copy of the page.
    """
    entries = playlists.where(F.col("position") < max_results).select(
        "playlist_id", F.col("position").alias("entry_position"), "videoId", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("part")
    )
    wanted = channels.select(
        "file_name",
        F.col("position").alias("channel_position"),
        "channelId",
        F.col("uploads").alias("playlist_id"),
        F.pmod(F.xxhash64("file_name"), F.lit(spread)).cast("int").alias("part"),
    )
    return wanted.join(entries, ["playlist_id", "part"]).select("file_name", "channel_position", "channelId", "entry_position", "videoId")


class Merged(NamedTuple):
    """A merged response: one header row per group and its items with merged positions."""

    headers: DataFrame
    items: DataFrame


def merge_responses(responses: DataFrame, group: list[str], batch: str = "batch") -> Merged:
    """Merge batched responses back into one envelope per group, keeping item order.

    ``responses`` has (group..., batch, header, items). The merged header is the first batch's;
    items follow in batch order, each batch's items in their own order. Item positions are a
    blocked prefix sum of batch sizes, so a group with very many batches is never gathered whole.
    """
    sizes = responses.select(*group, batch, F.coalesce(F.size("items"), F.lit(0)).alias("__n"))
    offsets = running_offset(sizes, group, batch, "__n").drop("__n")
    headers = responses.groupBy(*group).agg(
        F.min_by("header", batch).alias("header"), F.count("*").cast("int").alias("n_batches")
    )
    items = (
        responses.join(offsets, [*group, batch])
        .select(*group, "offset", F.posexplode("items").alias("pos", "item"))
        .select(*group, (F.col("offset") + F.col("pos")).alias("position"), "item")
    )
    return Merged(headers, items)


def _caller(
    fetch: Callable, key_columns: list[str], arg: Callable[[pd.Series], tuple], limit: Callable[[pd.Series], int | None]
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The per-partition function for ``mapInPandas``: one ``fetch`` call per request row.

    It is built as a closure, so it ships to executors by value and tasks need not import this
    package; records come back as JSON text and are typed in the JVM.
    """

    def call_each(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in rows:
            for _, row in frame.iterrows():
                answer, cap = fetch(*arg(row)), limit(row)
                header = {k: v for k, v in answer.items() if k != "items"} if isinstance(answer, dict) else {}
                records = answer.get("items") or [] if isinstance(answer, dict) else answer
                keys = {c: row[c] for c in key_columns}
                out = [{**keys, "position": -1, "item": json.dumps(header)}]
                for position, record in enumerate(records):
                    if cap is not None and position >= cap:
                        break
                    out.append({**keys, "position": position, "item": json.dumps(record)})
                # Each answer is passed on before the next request is made.
                yield pd.DataFrame(out, columns=[*key_columns, "position", "item"])

    return call_each


def response_items(responses: DataFrame, key_columns: list[str], schema: T.StructType) -> DataFrame:
    """The typed items of some responses as (key_columns..., position, item)."""
    items = responses.where(F.col("position") > HEADER)
    return items.select(*key_columns, F.col("position").cast("int"), F.from_json("item", schema).alias("item"))


def response_headers(responses: DataFrame, key_columns: list[str]) -> DataFrame:
    """The header of each response as (key_columns..., header), also of those without items."""
    return responses.where(F.col("position") == HEADER).select(*key_columns, F.from_json("item", ENVELOPE_HEADER).alias("header"))


def search_fetch(
    phrases: DataFrame,
    fetch: Callable[[str, int], Iterable[dict]],
    schema: T.StructType,
    max_results: int = MAX_RESULTS,
    concurrency: int | None = None,
) -> DataFrame:
    """Search each phrase and return its ranked hits as (term, position, item), capped per phrase.

    Takes the arguments of :func:`search_responses`.
    """
    return response_items(search_responses(phrases, fetch, max_results, concurrency), ["term"], schema)


def search_responses(
    phrases: DataFrame, fetch: Callable[[str, int], Iterable[dict] | dict], max_results: int = MAX_RESULTS, concurrency: int | None = None
) -> DataFrame:
    """Search each phrase: (term, position, item) with JSON items, and the header at :data:`HEADER`.

    ``phrases`` has ``term`` and optionally ``max_channels``, the cap of each phrase; those
    without one take ``max_results``. ``fetch(term, limit)`` yields hit records in rank order. It
    also gets the phrase's ``region_code`` and ``relevance_language`` by name, if ``phrases`` has
    these columns.
    """
    has_cap = "max_channels" in phrases.columns
    scope = [c for c in ("region_code", "relevance_language") if c in phrases.columns]
    calls = phrases.select("term", *(["max_channels"] if has_cap else []), *scope)
    if concurrency:
        calls = calls.repartition(concurrency)

    def limit(row: pd.Series) -> int:
        return int(row["max_channels"] if has_cap and pd.notna(row["max_channels"]) else max_results)

    out_schema = "term string, position int, item string"
    search = (lambda term, cap, *where: fetch(term, cap, **dict(zip(scope, where)))) if scope else fetch
    return calls.mapInPandas(_caller(search, ["term"], lambda r: (r["term"], limit(r), *(r[c] for c in scope)), limit), out_schema)


def batched_lookup(
    batches: DataFrame,
    fetch: Callable[[list[str]], Iterable[dict]],
    schema: T.StructType,
    key_columns: list[str],
    concurrency: int = 8,
) -> DataFrame:
    """One service call per batch row (``ids`` comma-joined), at most ``concurrency`` at once.

    Returns (key_columns..., position, item) with ``position`` the record's place in its response.
    """
    return response_items(lookup_responses(batches, fetch, key_columns, concurrency), key_columns, schema)


def lookup_responses(
    batches: DataFrame, fetch: Callable[[list[str]], Iterable[dict] | dict], key_columns: list[str], concurrency: int = 8
) -> DataFrame:
    """Like :func:`batched_lookup`, with JSON items and each response's header at :data:`HEADER`."""
    calls = batches.select(*key_columns, "ids").repartition(concurrency)
    types = ", ".join(f"{c} {dict(batches.dtypes)[c]}" for c in key_columns)
    return calls.mapInPandas(
        _caller(fetch, key_columns, lambda r: ([i for i in r["ids"].split(",") if i],), lambda r: None),
        f"{types}, position int, item string",
    )


def expand_uploads(
    channels: DataFrame, fetch: Callable[[str, int], Iterable[dict]], max_results: int = MAX_RESULTS, concurrency: int = 8
) -> DataFrame:
    """Call the playlist service for each channel's uploads playlist.

    A channel row may carry ``max_videos``, the uploads to ask for; without it, ``max_results``
    are. Returns (file_name, channel_position, channelId, entry_position, videoId).
    """
    most = F.coalesce("max_videos", F.lit(max_results)) if "max_videos" in channels.columns else F.lit(max_results)
    wanted = channels.select(
        "file_name",
        F.col("position").alias("channel_position"),
        F.col("item.id").alias("channelId"),
        F.col("item.contentDetails.relatedPlaylists.uploads").alias("ids"),
        most.alias("most"),
    ).where(F.col("ids").isNotNull())
    entry = T.StructType([T.StructField("contentDetails", T.StructType([T.StructField("videoId", T.StringType())]))])
    calls = wanted.repartition(concurrency)
    raw = calls.mapInPandas(
        _caller(fetch, ["file_name", "channel_position", "channelId"], lambda r: (r["ids"], int(r["most"])), lambda r: int(r["most"])),
        "file_name string, channel_position int, channelId string, position int, item string",
    )
    return response_items(raw, ["file_name", "channel_position", "channelId"], entry).select(
        "file_name", "channel_position", "channelId", F.col("position").alias("entry_position"), F.col("item.contentDetails.videoId").alias("videoId")
    )
