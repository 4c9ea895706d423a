"""File sources and sinks: JSON envelopes, Parquet history, CSV and catalog tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidpulse.sources.landing import DOCUMENT_FILES, document_name


#: Of the Parquet history, which is mostly text.
COMPRESSION = "zstd"


def json_document_scan(spark: SparkSession, path: str, schema: T.StructType, name_glob: str | None = DOCUMENT_FILES, where: Column | None = None) -> DataFrame:
    """Read multi-line JSON documents (one envelope per file) with an explicit schema.

    Files are found recursively and, when ``name_glob`` is set, only names matching it are read.
    ``where`` may choose among them by their ``_metadata``.
    Adds the landed ``file_name`` and the ``file_path``. A truncated document fails the
    read (FAILFAST) rather than silently turning into a row of nulls.
    """
    reader = spark.read.schema(schema).option("multiLine", True).option("mode", "FAILFAST").option("recursiveFileLookup", True)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    documents = reader.json(path)
    return (documents if where is None else documents.where(where)).select("*", document_name().alias("file_name"), F.col("_metadata.file_path").alias("file_path"))


def parquet_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with ``schema``, columns in schema order; empty if it does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error):
            return spark.createDataFrame([], schema)
        raise


def _balanced(df: DataFrame, partition_by: list[str]) -> DataFrame:
    # Group rows of one partition value into few files; adaptive execution splits a large value
    # over several tasks and merges small ones, so a hot day never lands in a single task.
    return df.hint("rebalance", *partition_by) if partition_by else df


def parquet_overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None, grouped: bool = False) -> None:
    """Replace a Parquet table (only the partitions present in ``df`` when partitioned).

    With ``grouped``, the rows of one partition value already lie in few tasks and aren't moved again.
    """
    parts = partition_by or []
    writer = (df if grouped else _balanced(df, parts)).write.mode("overwrite").option("compression", COMPRESSION).partitionBy(*parts)
    if parts:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def parquet_append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a Parquet table."""
    parts = partition_by or []
    _balanced(df, parts).write.mode("append").option("compression", COMPRESSION).partitionBy(*parts).parquet(path)


# CSV options that survive a round trip of text with commas, quotes, newlines and edge spaces.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def csv_export(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as CSV that reads back intact with :func:`csv_read`."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def csv_read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export written by :func:`csv_export`."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def publish_table(df: DataFrame, database: str, table: str, location: str) -> str:
    """Create ``database`` at ``location`` if missing and overwrite ``table`` in it as Parquet.

    The table gets an explicit path under the location, so leftover files there do not block
    the overwrite. Returns the qualified table name.
    """
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    name = f"`{database}`.`{table}`"
    df.write.mode("overwrite").format("parquet").option("path", f"{location.rstrip('/')}/{table}").saveAsTable(name)
    return name
