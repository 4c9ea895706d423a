"""Incremental ingest of landing files: manifest, watermarks, file selection and bronze choice.

The landing container receives one JSON response per kind, phrase and capture. A batch ingest
copies each snapshot dated strictly after its kind's watermark, keeping the last capture of
each (kind, phrase, day), then moves the watermark forward. All of it is expressed over a
manifest DataFrame (one row per landing object), so the file list never reaches the driver.

Watermarks are a tiny state table with at most one row per kind after aggregation; it is the
only side these jobs broadcast, and its size is bounded by the number of kinds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.functions.names import file_name_of, parse_snapshot_path, snapshot_date
from vidpulse.schemas import KINDS

EPOCH = dt.date(1970, 1, 1)

#: Columns of a listing that the manifest and the file selection keep: facts about the object, and
#: the header of the response it holds.
LISTED = ("container", "size_bytes", "modified_at", "etag", "next_page_token", "region_code", "total_results", "results_per_page")


def landing_manifest(listing: DataFrame) -> DataFrame:
    """Parse every landing object's name.

    ``listing`` needs ``path``; the columns of :data:`LISTED` are copied when present. Adds file_name, valid, kind, phrase, dateRead, capturedAt and bronze_name.
    """
    name = file_name_of("path")
    parsed = parse_snapshot_path(F.col("path"))
    extras = [c for c in LISTED if c in listing.columns]
    return listing.select(
        "path",
        name.alias("file_name"),
        *[parsed[c].alias(c) for c in ("valid", "kind", "phrase", "dateRead", "capturedAt", "bronze_name")],
        *extras,
    )


def known_kind(kinds: tuple[str, ...] = KINDS) -> Column:
    return F.col("valid") & F.col("kind").isin(*kinds)


def snapshot_files(manifest: DataFrame, kinds: tuple[str, ...] = KINDS) -> DataFrame:
    """Manifest rows that are snapshot files of a known kind."""
    return manifest.where(known_kind(kinds))


def kinds_frame(spark: SparkSession, kinds: tuple[str, ...] = KINDS, name: str = "kind") -> DataFrame:
    """A one-column table of the known kinds, built in the JVM."""
    return spark.range(1).select(F.explode(F.array(*[F.lit(k) for k in kinds])).alias(name))


def read_watermark(spark: SparkSession, stored: DataFrame | None, kinds: tuple[str, ...] = KINDS) -> DataFrame:
    """Current watermark per kind: the greatest stored date, or 1970-01-01.

    ``stored`` has ``kind`` and ``watermark`` (a ``yyyy-MM-dd`` text or a date). Unparseable
    text counts as absent. Readers take the greatest value per kind, so an appended state table
    never moves a watermark back.
    """
    base = kinds_frame(spark, kinds)
    if stored is None:
        return base.withColumn("watermark", F.lit(EPOCH))
    value = F.col("watermark")
    parsed = snapshot_date(value) if dict(stored.dtypes)["watermark"] == "string" else value.cast("date")
    latest = stored.where(F.col("kind").isin(*kinds)).groupBy("kind").agg(F.max(parsed).alias("stored"))
    return base.join(F.broadcast(latest), "kind", "left").select(
        "kind", F.coalesce("stored", F.lit(EPOCH)).alias("watermark")
    )


def _latest_capture(manifest: DataFrame) -> DataFrame:
    """Per (kind, phrase, dateRead) the path of the latest capture; a missing time counts earliest."""
    order = F.struct(F.col("capturedAt").isNotNull(), F.col("capturedAt"), F.col("path"))
    return manifest.groupBy("kind", "phrase", "dateRead").agg(F.max_by("path", order).alias("winner"))


def landing_selection(manifest: DataFrame, watermarks: DataFrame, kinds: tuple[str, ...] = KINDS) -> DataFrame:
    """Decide for each landing object whether it is copied to bronze, and why not.

    reason: ``invalid_name``, ``late`` (dated on or before the watermark), ``superseded`` (a later
    capture of the same kind, phrase and day exists) or ``copied``.
    """
    snapshots = snapshot_files(manifest, kinds)
    winners = _latest_capture(snapshots)
    joined = (
        manifest.join(F.broadcast(watermarks), "kind", "left")
        .join(winners, ["kind", "phrase", "dateRead"], "left")
    )
    reason = (
        F.when(~known_kind(kinds), "invalid_name")
        .when(F.col("dateRead") <= F.col("watermark"), "late")
        .when(F.col("winner") != F.col("path"), "superseded")
        .otherwise("copied")
    )
    return joined.select(
        "path",
        "file_name",
        "kind",
        "phrase",
        "dateRead",
        "capturedAt",
        "bronze_name",
        "watermark",
        *[c for c in LISTED if c in manifest.columns],
        (reason == "copied").alias("selected"),
        reason.alias("reason"),
    )


def select_new_files(manifest: DataFrame, watermarks: DataFrame, kinds: tuple[str, ...] = KINDS) -> DataFrame:
    """Files the batch ingest copies: past the watermark and the last capture of their day."""
    return landing_selection(manifest, watermarks, kinds).where("selected").drop("selected", "reason")


def latest_snapshots(manifest: DataFrame, kinds: tuple[str, ...] = KINDS) -> DataFrame:
    """Bronze as a full load sees it: the last capture per (kind, phrase, dateRead), no date filter."""
    snapshots = snapshot_files(manifest, kinds)
    winners = _latest_capture(snapshots).withColumnRenamed("winner", "path")
    return snapshots.join(winners, ["kind", "phrase", "dateRead", "path"], "left_semi")


def skipped_snapshots(manifest: DataFrame, watermarks: DataFrame, bronze_paths: DataFrame) -> DataFrame:
    """Snapshots that a daily ingest has passed over for good and bronze lacks.

    They are dated on or before their kind's watermark, and the last capture of their phrase and day.
    ``bronze_paths`` lists the ``path`` of each document in bronze.
    """
    dated = latest_snapshots(manifest).join(F.broadcast(watermarks), "kind").where(F.col("dateRead") <= F.col("watermark"))
    return dated.drop("watermark").join(bronze_paths, "path", "left_anti")


def advance_watermark(manifest: DataFrame, watermarks: DataFrame, kinds: tuple[str, ...] = KINDS) -> DataFrame:
    """New watermark per kind: the greatest of the old one and every newer snapshot date.

    Returns kind, old_watermark, new_watermark and n_new_days (distinct newer dates).
    """
    newer = (
        snapshot_files(manifest, kinds)
        .join(F.broadcast(watermarks), "kind")
        .where(F.col("dateRead") > F.col("watermark"))
        .groupBy("kind")
        .agg(F.max("dateRead").alias("newest"), F.count_distinct("dateRead").alias("n_new_days"))
    )
    return watermarks.join(newer, "kind", "left").select(
        "kind",
        F.col("watermark").alias("old_watermark"),
        F.greatest("watermark", F.coalesce("newest", "watermark")).alias("new_watermark"),
        F.coalesce("n_new_days", F.lit(0)).cast("bigint").alias("n_new_days"),
    )


def late_files(manifest: DataFrame, watermarks: DataFrame, kinds: tuple[str, ...] = KINDS) -> DataFrame:
    """Snapshot files dated on or before their kind's watermark, which the batch never copies.

    days_late: whole days from the end of the snapshot day (UTC) to the upload, at least 0.
    """
    day_end = F.unix_timestamp(F.date_add("dateRead", 1).cast("timestamp"))
    late_seconds = F.unix_timestamp("modified_at") - day_end
    return (
        snapshot_files(manifest, kinds)
        .join(F.broadcast(watermarks), "kind")
        .where(F.col("dateRead") <= F.col("watermark"))
        .select(
            "path",
            "kind",
            "phrase",
            "dateRead",
            "watermark",
            "modified_at",
            F.greatest(F.floor(late_seconds / 86400), F.lit(0)).cast("int").alias("days_late"),
        )
    )


def snapshot_coverage(manifest: DataFrame, kinds: tuple[str, ...] = KINDS) -> DataFrame:
    """Per kind and day: distinct phrases, files, and phrases captured more than once."""
    per_phrase = snapshot_files(manifest, kinds).groupBy("kind", "dateRead", "phrase").agg(F.count("*").alias("files"))
    return per_phrase.groupBy("kind", "dateRead").agg(
        F.count("*").alias("n_phrases"),
        F.sum("files").cast("bigint").alias("n_files"),
        F.count(F.when(F.col("files") > 1, True)).alias("n_recaptured"),
    )
