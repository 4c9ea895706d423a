"""Helpers shared by the corpus operators: stored intermediate tables and word splitting."""

from __future__ import annotations

import ctypes
import functools
import inspect
from collections.abc import Callable

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.session import work_dir

#: A word: a run of characters other than space, tab, line feed, vertical tab, form feed and
#: carriage return. ``bytes.split()`` cuts UTF-8 text at exactly the same places.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and read it back.

    Later steps then start from files that survive the loss of any executor.
    """
    path = work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def between_tasks(df: DataFrame) -> DataFrame:
    """Let joins with ``df`` shuffle it, so that the driver never holds it.

    Compressed files look small enough to broadcast long after their rows need hundreds of megabytes.
    """
    return df.hint("merge")


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it, for a URI or a plain path."""
    if ":" not in uri.split("/")[0]:
        return fs.LocalFileSystem(), uri
    scheme, path = uri.split(":", 1)
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{path}")


def word_count(text: Column) -> Column:
    """Number of words in a text; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def uniform(*values: Column) -> Column:
    """A repeatable number in [0, 1) drawn from the hash of some columns."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11).cast("double") / F.lit(float(1 << 53))


def block_pairs(group: Column, member: Column, blocks: Column) -> Column:
    """Names of the tasks that compare one member of a large group with all others.

    Members are dealt over ``blocks`` blocks (two at least) by hash, and each task compares two
    blocks, so any two members meet while no task holds the whole group.
    """
    blocks = F.greatest(blocks, F.lit(2))
    own = F.pmod(F.xxhash64(member), blocks)
    others = F.filter(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: other != own)
    return F.transform(others, lambda other: F.concat_ws("-", group.cast("string"), F.least(own, other), F.greatest(own, other)))


def frugal(function: Callable) -> Callable:
    """Let a function of Arrow batches, or of one table, return the memory that it freed once it is done.

    Spark keeps Python workers for later tasks. Without this, each would go on holding the most that any
    task before has needed, and an executor's idle workers could take the memory of its busy ones.
    """

    def release() -> None:
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)

    @functools.wraps(function)
    def batches(rows):
        try:
            yield from function(rows)
        finally:
            release()

    @functools.wraps(function)
    def group(table):
        try:
            return function(table)
        finally:
            release()

    return batches if inspect.isgeneratorfunction(function) else group
