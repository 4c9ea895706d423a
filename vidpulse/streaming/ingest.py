"""Structured Streaming ingest of landed snapshot documents into a silver history.

A file stream reads new JSON envelopes of one kind with that kind's explicit schema (FAILFAST,
so a truncated document fails its micro-batch). Each micro-batch keeps documents whose name is a
snapshot name of the kind, explodes their items with the document's day, flattens them and merges
the distinct rows into silver with the same replay-safe merge as the batch path. The checkpoint
records which files were processed; a restart resumes after the last committed batch, and a
replayed batch appends nothing because the merge skips rows silver already holds.

Unlike the batch ingest, the stream takes every file as it lands, late uploads and several
captures of one day included.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.functions.names import parse_snapshot_name
from vidpulse.operators.flatten import flatten
from vidpulse.operators.merge import merge_silver
from vidpulse.operators.relational import explode_items
from vidpulse.schemas import SILVER_SCHEMAS, envelope_schema
from vidpulse.sources.files import parquet_scan
from vidpulse.sources.landing import DOCUMENT_FILES, document_name


def batch_limit(max_files: int | None) -> dict[str, int]:
    """Stream options for micro-batches of at most ``max_files`` files, or of all new ones.

    Each batch is compared with what silver holds of its days, and gold is built from all of silver.
    Cutting a backlog into many batches thus repeats that work for each of them.
    """
    return {} if max_files is None else {"maxFilesPerTrigger": max_files}


def document_stream(spark: SparkSession, source: str, kind: str, max_files: int | None = None) -> DataFrame:
    """New landed documents of ``kind`` under ``source`` as a streaming DataFrame.

    ``source`` holds plain documents or ``file_name=<name>`` folders (see ``sources.landing``). A
    micro-batch takes all new files, or at most ``max_files`` (see :func:`batch_limit`).
    """
    return (
        spark.readStream.schema(envelope_schema(kind))
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", DOCUMENT_FILES)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .options(**batch_limit(max_files))
        .json(source)
        .select("*", document_name().alias("file_name"))
    )


def snapshot_items(documents: DataFrame, kind: str) -> DataFrame:
    """Items of documents named as snapshots of ``kind``, with the document's ``dateRead``."""
    parsed = parse_snapshot_name(F.col("file_name"))
    named = documents.select("file_name", "items", parsed["kind"].alias("__kind"), parsed["dateRead"].alias("dateRead"))
    return explode_items(named.where(F.col("__kind") == kind).drop("__kind"), position="position")


def stream_ingest(
    spark: SparkSession,
    source: str,
    kind: str,
    silver: str,
    checkpoint: str,
    available_now: bool = True,
    max_files: int | None = None,
):
    """Start the ingest stream of ``kind`` from ``source`` into the silver table at ``silver``.

    With ``available_now`` the query processes every file present, in one batch or in batches of at
    most ``max_files`` files, and stops; otherwise it keeps running. Returns the StreamingQuery.
    """
    schema = SILVER_SCHEMAS[kind]

    def merge_batch(batch: DataFrame, _batch_id: int) -> None:
        # The merge reads the batch twice (its days, then its rows); keep the parsed rows so
        # the micro-batch's documents are parsed once. Lost blocks are recomputed from lineage.
        rows = flatten(kind, snapshot_items(batch, kind)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            merge_silver(rows, silver, schema)
        finally:
            rows.unpersist()

    writer = document_stream(spark, source, kind, max_files).writeStream.foreachBatch(merge_batch).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_available(
    spark: SparkSession, source: str, kind: str, silver: str, checkpoint: str, max_files: int | None = None
) -> DataFrame:
    """Process every landed file not yet in the checkpoint, then return the silver table."""
    stream_ingest(spark, source, kind, silver, checkpoint, available_now=True, max_files=max_files).awaitTermination()
    return parquet_scan(spark, silver, SILVER_SCHEMAS[kind])
