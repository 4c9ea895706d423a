"""Input tables of the daily flow, stored as Parquet under one folder.

``landing_files`` lists the landing container; ``search_hits``, ``channel_stats`` and
``video_records`` hold the items of landed responses, one row per item with the file it came
from and its position; ``upload_playlists`` holds channel upload-playlist pages; ``watermarks``
holds the ingest high-water marks; ``search_terms`` the phrases to search for.

Item rows are read through :func:`conform`, so the jobs always see the declared item schema:
fields the data lacks read as null, extra fields are dropped. Rows that share a file and a
position are copies of one item, and :func:`item_rows` keeps one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidpulse.schemas import ITEM_SCHEMAS, PLAYLIST_ITEM

ITEM_TABLES = {"search": "search_hits", "channels": "channel_stats", "videos": "video_records"}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table, ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def conform(column: Column, source: T.DataType, target: T.DataType) -> Column:
    """Reshape ``column`` of type ``source`` into ``target``, field by field.

    Struct fields are matched by name; missing ones become typed nulls and a null struct stays
    null. Arrays are reshaped element-wise. Leaf values are cast when the types differ.
    """
    if source == target:
        return column
    if isinstance(target, T.StructType):
        if not isinstance(source, T.StructType):
            return F.lit(None).cast(target)
        present = {f.name: f.dataType for f in source.fields}
        fields = [
            (conform(column.getField(f.name), present[f.name], f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in target.fields
        ]
        return F.when(column.isNull(), F.lit(None).cast(target)).otherwise(F.struct(*fields))
    if isinstance(target, T.ArrayType):
        if not isinstance(source, T.ArrayType):
            return F.lit(None).cast(target)
        return F.transform(column, lambda element: conform(element, source.elementType, target.elementType))
    return column.try_cast(target)


def conformed(df: DataFrame, column: str, target: T.DataType) -> Column:
    return conform(F.col(column), df.schema[column].dataType, target).alias(column)


def item_rows(spark: SparkSession, root: str, kind: str, unique: bool = False) -> DataFrame:
    """Items of landed ``kind`` responses as ``(file_name, position, item)`` with the declared schema.

    ``unique`` keeps one row per ``(file_name, position)``. It shuffles the whole item, so jobs
    that need a few fields project them first and deduplicate the projection instead, and jobs
    whose result is already distinct (silver) leave it off.
    """
    df = read_table(spark, root, ITEM_TABLES[kind])
    rows = df.select("file_name", "position", conformed(df, "item", ITEM_SCHEMAS[kind]))
    return rows.dropDuplicates(["file_name", "position"]) if unique else rows


def playlist_rows(spark: SparkSession, root: str, unique: bool = True) -> DataFrame:
    """Upload-playlist entries as ``(playlist_id, position, item)``; ``unique`` drops copies."""
    df = read_table(spark, root, "upload_playlists")
    rows = df.select("playlist_id", "position", conformed(df, "item", PLAYLIST_ITEM))
    return rows.dropDuplicates(["playlist_id", "position"]) if unique else rows


def landing_listing(spark: SparkSession, root: str) -> DataFrame:
    """The landing container listing: path, container, size_bytes, modified_at and envelope header."""
    return read_table(spark, root, "landing_files")


def watermark_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stored ingest high-water marks: kind, watermark text, updated_at."""
    return read_table(spark, root, "watermarks")


def search_terms(spark: SparkSession, root: str) -> DataFrame:
    """Phrases the daily extract searches for, with their request sizes."""
    return read_table(spark, root, "search_terms")
