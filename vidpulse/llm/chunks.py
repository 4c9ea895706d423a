"""Documents packed into chunks, and an exchange that tells chunks which of their hashes recur.

Finding what repeats across a corpus compares every position with every other one. Sending each
position as a row would cost more than the text itself. Here a task hashes a few megabytes of
text at once and sends each distinct hash once, packed by hash range. A range then answers which
hashes other chunks hold too, with one bit each. However often something occurs, it is sent once
for each chunk, so no group of copies ends up in one task.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.common import file_system, frugal, stored
from vidpulse.session import work_dir

#: Bytes of text in a chunk, and hashes in a range, about.
CHUNK_BYTES, RANGE_HASHES = 4_000_000, 3_000_000


def parts(batch: pa.RecordBatch, text_at: int, size: int) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch with about ``size`` bytes of text, a longer text on its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text_at)), 0).to_numpy(zero_copy_only=False)) // size
    cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), batch.num_rows]
    return (batch.slice(start, end - start) for start, end in zip(cuts, cuts[1:], strict=False))


def packed(docs: DataFrame, label: str) -> DataFrame:
    """Store documents, all columns, as compressed chunks: ``chunk``, ``docs``, ``n_bytes``.

    ``docs`` only says where a chunk lies in the shared folder. Joins thus move answers about chunks, and
    each task reads the chunks it works on (see :func:`unpacked`). A task writes all of its chunks into one
    file; those of tasks that failed or ran twice are never named by a row.
    """
    text_at, root = docs.columns.index("text"), work_dir(docs.sparkSession, label)
    system, folder = file_system(root)
    system.create_dir(folder, recursive=True)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options, name = pa.ipc.IpcWriteOptions(compression="zstd"), uuid.uuid4().hex
        system, folder = file_system(root)
        with system.open_output_stream(f"{folder}/{name}", compression=None) as file:
            for part in (part for batch in batches for part in parts(batch, text_at, CHUNK_BYTES)):
                start = file.tell()
                with pa.ipc.new_stream(file, part.schema, options=options) as stream:
                    stream.write_batch(part)
                where = f"{root}/{name}|{start}|{file.tell() - start}"
                size = pc.sum(pc.binary_length(part.column(text_at))).as_py() or 0
                yield pa.RecordBatch.from_pydict({"chunk": [f"{name}-{start}"], "docs": [where], "n_bytes": pa.array([size], pa.int64())})

    return stored(docs.mapInArrow(frugal(pack), "chunk string, docs string, n_bytes long"), f"{label}-list")


def unpacked(docs: str) -> tuple[pa.Table, list[str]]:
    """The documents of a chunk and their texts; null texts are empty."""
    path, start, size = docs.rsplit("|", 2)
    system, path = file_system(path)
    with system.open_input_file(path) as file:
        table = pa.ipc.open_stream(file.read_at(int(size), int(start))).read_all().combine_chunks()
    return table, [text or "" for text in table["text"].to_pylist()]


def spread(rows: DataFrame, chunks: DataFrame) -> DataFrame:
    """Deal rows about ``chunks`` over tasks. They are small, so Spark would put far too many into one."""
    count = chunks.count()
    return rows.repartition(max(1, min(count, 48 + count // 32)))


def ranges_for(chunks: DataFrame, hashes_per_byte: float) -> int:
    """How many hash ranges keep each near ``RANGE_HASHES`` hashes."""
    total = chunks.agg(F.sum("n_bytes")).first()[0] or 0
    return int(total * hashes_per_byte / RANGE_HASHES) + 1


def by_range(hashes: np.ndarray, ranges: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes, cut into equal ranges."""
    edges = [(k << 64) // ranges for k in range(1, ranges)]
    return np.split(hashes, np.searchsorted(hashes, np.array(edges, np.uint64)))


def found_elsewhere(chunks: DataFrame, send: Callable, width: int, label: str) -> DataFrame:
    """Which of its hashes each chunk shares with another chunk.

    ``send(row)`` gets a row of ``chunks`` as a dictionary and returns two lists with an array of
    sorted distinct 64-bit hashes per range: those it asks about, and others it holds. ``width``
    bytes of each hash are compared, beside the range. Returns ``chunk, answers``: for each range
    with a shared hash, one bit for each hash asked about.
    """
    kind = np.dtype(f"u{width}")

    def short(hashes: np.ndarray) -> np.ndarray:
        return (hashes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - 8 * width)).astype(kind)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            asked, held = send(row)
            at = [k for k in range(len(asked)) if len(asked[k]) or len(held[k])]
            exact = [short(asked[k]).tobytes() for k in at]
            columns = [pa.array(at, pa.int32()), pa.array([row["chunk"]] * len(at), pa.string()), pa.array(exact, pa.binary()), pa.array([np.unique(short(held[k])).tobytes() for k in at], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["range", "chunk", "asked", "held"])

    def answer(table: pa.Table) -> pa.Table:
        asked = [np.frombuffer(x, kind) for x in table["asked"].to_pylist()]
        held = [np.frombuffer(x, kind) for x in table["held"].to_pylist()]
        every = np.concatenate([*(np.unique(a) for a in asked), *held])
        every.sort()
        shared = every[1:][every[1:] == every[:-1]]
        shared = shared[np.concatenate(([True], shared[1:] != shared[:-1]))] if len(shared) else shared
        rows = []
        for chunk, hashes in zip(table["chunk"].to_pylist(), asked, strict=True):
            at = np.minimum(np.searchsorted(shared, hashes), max(len(shared) - 1, 0))
            hit = shared[at] == hashes if len(shared) else np.zeros(len(hashes), bool)
            if hit.any():
                rows.append({"chunk": chunk, "range": table["range"][0].as_py(), "bits": np.packbits(hit).tobytes()})
        return pa.Table.from_pylist(rows, pa.schema([("chunk", pa.string()), ("range", pa.int32()), ("bits", pa.binary())]))

    sent = spread(chunks, chunks).mapInArrow(frugal(ask), "range int, chunk string, asked binary, held binary")
    answers = sent.groupBy("range").applyInArrow(frugal(answer), "chunk string, range int, bits binary")
    return stored(answers.groupBy("chunk").agg(F.collect_list(F.struct("range", "bits")).alias("answers")), label)


def answered(asked: list[np.ndarray], answers: list[dict] | None) -> np.ndarray:
    """The hashes asked about that another chunk holds too, sorted."""
    hits = [asked[a["range"]][np.unpackbits(np.frombuffer(a["bits"], np.uint8), count=len(asked[a["range"]])).astype(bool)] for a in sorted(answers or [], key=lambda a: a["range"])]
    return np.concatenate(hits) if hits else np.zeros(0, np.uint64)


def is_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted array ``known``."""
    if len(known) == 0:
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values
