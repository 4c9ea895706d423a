"""Jobs that build the silver history from the landing listing and the landed items.

Bronze is the last capture per (kind, phrase, day) among the snapshot files of the listing; its
items are flattened, typed and deduplicated into one silver table per kind. The join of items to
bronze files is on the file name: the file list is one row per file, so adaptive execution
broadcasts it when small and otherwise splits a file holding many items over several tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.operators import quality
from vidpulse.operators.flatten import flatten, silver_rows
from vidpulse.operators.ingest import landing_manifest, latest_snapshots
from vidpulse.operators.merge import merge_silver
from vidpulse.schemas import QUARANTINE, SILVER_SCHEMAS
from vidpulse.session import spark_job, work_dir
from vidpulse.sources.files import parquet_overwrite, parquet_scan
from vidpulse.sources.tables import item_rows, landing_listing


@spark_job
def bronze_files(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot files that a full load puts in bronze: the last capture per kind, phrase and day."""
    return latest_snapshots(landing_manifest(landing_listing(spark, root)))


@spark_job
def bronze_items(spark: SparkSession, root: str, kind: str, files: DataFrame | None = None) -> DataFrame:
    """Items of the bronze files of ``kind`` with their file's ``dateRead``."""
    chosen = (files if files is not None else bronze_files(spark, root)).where(F.col("kind") == kind)
    return item_rows(spark, root, kind).join(chosen.select("file_name", "dateRead"), "file_name")


@spark_job
def silver_frame(spark: SparkSession, root: str, kind: str, files: DataFrame | None = None) -> DataFrame:
    """The silver rows of ``kind`` as a lazy plan (distinct flattened bronze items)."""
    return silver_rows(kind, bronze_items(spark, root, kind, files))


@spark_job
def write_silver(spark: SparkSession, root: str, kind: str, path: str) -> DataFrame:
    """Build silver ``kind`` from all bronze files, write it partitioned by day and read it back."""
    parquet_overwrite(silver_frame(spark, root, kind), path, ["dateRead"])
    return parquet_scan(spark, path, SILVER_SCHEMAS[kind])


@spark_job
def silver_search(spark: SparkSession, root: str) -> DataFrame:
    """Full silver search history (one row per distinct hit and day), written by day, read back."""
    return write_silver(spark, root, "search", f"{work_dir(spark, 'silver')}/search")


@spark_job
def silver_channels(spark: SparkSession, root: str) -> DataFrame:
    """Full silver channel-counter history, written by day, read back."""
    return write_silver(spark, root, "channels", f"{work_dir(spark, 'silver')}/channels")


@spark_job
def silver_videos(spark: SparkSession, root: str) -> DataFrame:
    """Full silver video-snippet history, written by day, read back."""
    return write_silver(spark, root, "videos", f"{work_dir(spark, 'silver')}/videos")


@spark_job
def incremental_loads(spark: SparkSession, root: str, kind: str, cutoff: dt.date, path: str) -> DataFrame:
    """Merge bronze ``kind`` into silver in two loads, then replay the second one.

    Load 1 takes the bronze files dated on or before ``cutoff``, load 2 all of them, and the
    replay must add nothing. Returns the final silver table.
    """
    files = bronze_files(spark, root).where(F.col("kind") == kind)
    schema = SILVER_SCHEMAS[kind]
    first = files.where(F.col("dateRead") <= F.lit(cutoff))
    merge_silver(flatten(kind, bronze_items(spark, root, kind, first)), path, schema, days=first)
    for _ in range(2):
        merge_silver(flatten(kind, bronze_items(spark, root, kind, files)), path, schema, days=files)
    return parquet_scan(spark, path, schema)


FIRST_LOAD_CUTOFF = dt.date(2024, 4, 15)


@spark_job
def silver_search_two_loads(spark: SparkSession, root: str) -> DataFrame:
    """Silver search built by two incremental loads and a replay; equals the full load."""
    return incremental_loads(spark, root, "search", FIRST_LOAD_CUTOFF, f"{work_dir(spark, 'silver-loads')}/search")


@spark_job
def silver_channels_two_loads(spark: SparkSession, root: str) -> DataFrame:
    """Silver channels built by two incremental loads and a replay; equals the full load."""
    return incremental_loads(spark, root, "channels", FIRST_LOAD_CUTOFF, f"{work_dir(spark, 'silver-loads')}/channels")


@spark_job
def silver_videos_two_loads(spark: SparkSession, root: str) -> DataFrame:
    """Silver videos built by two incremental loads and a replay; equals the full load."""
    return incremental_loads(spark, root, "videos", FIRST_LOAD_CUTOFF, f"{work_dir(spark, 'silver-loads')}/videos")


@spark_job
def rejected_values(spark: SparkSession, root: str) -> DataFrame:
    """Bronze item fields whose text fails the silver casts, written to a quarantine table beside silver."""
    files = bronze_files(spark, root)
    parts = [quality.rejected_values(kind, bronze_items(spark, root, kind, files)) for kind in ("channels", "search", "videos")]
    report = parts[0].unionByName(parts[1]).unionByName(parts[2]).distinct()
    path = f"{work_dir(spark, 'silver')}/quarantine"
    parquet_overwrite(report, path, ["dateRead"])
    return parquet_scan(spark, path, QUARANTINE)
