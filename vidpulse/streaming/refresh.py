"""Event-driven refresh: each landed document goes through bronze and silver to gold as it arrives.

One file stream takes in the documents of all kinds, each as one text. A micro-batch writes its documents
to a bronze folder of its own, merges their items into silver and rebuilds gold if silver changed. The
folder is named after the documents, so a batch that is run again replaces what it wrote before; the silver
merge skips rows that are there, and gold is built from all of silver. The tables thus depend neither on
the order in which documents land nor on how they are grouped.

Unlike the daily run, the stream needs no watermarks and keeps every capture of a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.functions.names import parse_snapshot_name
from vidpulse.operators.bronze import envelope_rows, read_bronze, write_bronze
from vidpulse.operators.relational import union_by_name
from vidpulse.plans.publish import merge_into_silver, publish_changed_gold
from vidpulse.schemas import GROWING_CHANNELS, KINDS, envelope_schema
from vidpulse.session import spark_job
from vidpulse.sources.files import parquet_scan
from vidpulse.sources.landing import DOCUMENT_FILES, document_name
from vidpulse.streaming.ingest import batch_limit


def landed_texts(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """New documents under ``landing`` as a stream: their names as bronze names them, and their ``text``."""
    files = (
        spark.readStream.option("recursiveFileLookup", True)
        .option("pathGlobFilter", DOCUMENT_FILES)
        .options(**batch_limit(max_files))
        .text(landing, wholetext=True)
        .select(F.col("value").alias("text"), document_name().alias("file_name"), F.col("_metadata.file_path").alias("path"))
    )
    parsed = parse_snapshot_name(F.col("file_name"))
    named = files.select("*", *(parsed[c].alias(c) for c in ("kind", "phrase", "dateRead", "capturedAt")))
    # Every capture of a day is kept, so each goes by its own name.
    return named.where(F.col("kind").isin(*KINDS)).withColumn("bronze_name", F.col("file_name"))


def take_in(documents: DataFrame, warehouse: str) -> None:
    """Carry some documents (see :func:`landed_texts`) through bronze and silver to gold.

    A truncated document fails the run before silver changes.
    """
    spark = documents.sparkSession
    # A digest of all paths in any order, without gathering them.
    names = documents.agg(F.concat_ws("-", *(F.hex(F.bit_xor(F.xxhash64(F.lit(k), "path"))) for k in range(2)), F.count("*"))).first()[0]

    def envelopes(kind: str) -> DataFrame:
        envelope = F.from_json("text", envelope_schema(kind), {"mode": "FAILFAST"})
        of_kind = documents.where(F.col("kind") == kind).withColumn("envelope", envelope)
        return envelope_rows(of_kind.drop("text", "kind").select("*", "envelope.*").drop("envelope"), kind)

    folder = f"{warehouse}/bronze/batch={names}"
    write_bronze(union_by_name(*map(envelopes, KINDS)), folder)
    bronze = read_bronze(spark, folder)
    merge_into_silver(bronze, bronze.select("kind", "dateRead").distinct(), warehouse)
    publish_changed_gold(spark, warehouse)


@spark_job
def stream_refresh(spark: SparkSession, landing: str, warehouse: str, checkpoint: str, available_now: bool = True, max_files: int | None = None):
    """Start the stream from ``landing`` into ``warehouse`` (bronze/, silver/<kind>/, gold/).

    With ``available_now`` it takes in every document present and stops; otherwise it keeps running.
    ``checkpoint`` records what was taken in, and a restart goes on from there. Returns the StreamingQuery.
    """
    writer = landed_texts(spark, landing, max_files).writeStream.option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda documents, _: take_in(documents, warehouse))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


@spark_job
def refresh_available(spark: SparkSession, landing: str, warehouse: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Take in every document that ``checkpoint`` doesn't know yet, then return the growth table."""
    stream_refresh(spark, landing, warehouse, checkpoint, max_files=max_files).awaitTermination()
    return parquet_scan(spark, f"{warehouse}/gold/growing_channels", GROWING_CHANNELS)
