"""Drop lines that repeat an earlier line of the corpus, exactly or within a few edits.

Each line is cut into one segment more than the edits allowed. Two lines within that many edits
share a whole segment, at nearly the same place, so the segments of a line are looked up among the
substrings of lines of about its length. Lines that meet are verified by edit distance. Short lines
are only looked up whole, since a few edits would turn many of them into something else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from vidpulse.llm.chunks import answered, by_range, found_elsewhere, is_in, packed, ranges_for, spread, unpacked
from vidpulse.llm.common import block_pairs, frugal, stored
from vidpulse.llm.hashing import ODD, mixed, power_table

#: Lines that share a segment and are compared in one task; longer lists are split.
LIST_LINES = 2000
#: Characters whose segments are hashed at once, about. Hashing takes some forty times as much memory.
SLICE_CHARS = 400_000
#: Stands for a substring that a line is too short for.
NO_KEY = np.uint64((1 << 64) - 1)


def within(a: str, b: str, edits: int) -> bool:
    """Whether at most ``edits`` insertions, deletions and replacements turn ``a`` into ``b``.

    For each number of edits, one integer holds a band of diagonals around the main one: a bit is
    set if some alignment of what was read so far ends on that diagonal. Reading a character
    updates the whole band with a few bit operations.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    start, shorter = 0, min(len(a), len(b))
    while start < shorter and a[start] == b[start]:
        start += 1
    end = 0
    while end < shorter - start and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[start : len(a) - end], b[start : len(b) - end]
    places: dict[str, int] = {}
    for place, char in enumerate(b):
        places[char] = places.get(char, 0) | 1 << place + edits
    band = (1 << 2 * edits + 1) - 1
    reached = [((1 << used + 1) - 1) << edits & band for used in range(edits + 1)]
    for place, char in enumerate(a):
        same = places.get(char, 0) >> place & band
        before, fewer = 0, 0
        for used, now in enumerate(reached):
            fewer = now & same | ((before | before >> 1 | fewer << 1) & band if used else 0)
            before, reached[used] = now, fewer
        if not any(reached):
            return False
    return any(now >> len(b) - len(a) + edits & 1 for now in reached)


def segment_keys(lines: list[str], edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each line's own segments, and of its substrings that may equal a shorter line's.

    Returns the distinct hashes of one line after the other, and how many each line has. Differences
    of running sums give the hash of any substring, so all lines are cut at once.
    """
    parts, base = edits + 1, 0xC2B2AE3D27D4EB4F
    points = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(points * power_table(base, len(points)), dtype=np.uint64)))
    back = power_table(pow(base, -1, 1 << 64), len(sums))
    lengths = np.array([len(line) for line in lines], np.int64)
    first, keys = np.cumsum(lengths) - lengths, []
    for longer in range(parts):
        length = lengths - longer
        short, extra = np.divmod(length, parts)
        for part in range(parts):
            size = short + (part >= parts - extra)
            start = part * short + np.maximum(0, part - parts + extra)
            # Edits before the segment shift it, and so do those after it, seen from the end.
            for shift in range(max(-part, longer - edits + part), min(part, longer + edits - part) + 1):
                inside = (length >= parts) & (start + shift >= 0) & (start + shift + size <= lengths)
                at = first + np.where(inside, start + shift, 0)
                cut = (sums[at + np.where(inside, size, 0)] - sums[at]) * back[at]
                cut = mixed(cut ^ (length * parts + part).astype(np.uint64) * np.uint64(ODD))
                keys.append(np.where(inside, cut, NO_KEY))
    table = np.sort(np.stack(keys, axis=1), axis=1)
    distinct = table != NO_KEY
    distinct[:, 1:] &= table[:, 1:] != table[:, :-1]
    return table[distinct], distinct.sum(axis=1)


def first_places(ids: list, texts: list[str]) -> dict[str, tuple]:
    """Each distinct line that isn't blank, with its first place in corpus order."""
    first: dict[str, tuple] = {}
    for doc_id, text in zip(ids, texts, strict=True):
        for at, line in enumerate(text.split("\n")):
            if line in first:
                if in_order((doc_id, at)) < in_order(first[line]):
                    first[line] = (doc_id, at)
            elif line.strip():
                first[line] = (doc_id, at)
    return first


def in_order(place: tuple) -> tuple:
    """Sort key of a place: by document id, nulls first, then by line."""
    return place[0] is not None, place[0] or 0, place[1]


def line_id(line: str) -> int:
    """A signed 64-bit hash that stands for a line in tables."""
    return xxhash.xxh3_64_intdigest(line.encode()) - (1 << 63)


class Lines:
    """The distinct lines of a chunk, long ones first, with their first place and keys.

    A line of ``least`` characters or more has the keys of its segments, a shorter one a single key.
    """

    def __init__(self, docs: str, edits: int, least: int):
        table, texts = unpacked(docs)
        self.id_type = table["doc_id"].type
        first = first_places(table["doc_id"].to_pylist(), texts)
        long, short = ([line for line in first if (len(line) >= least) == side] for side in (True, False))
        self.first = {line: first[line] for line in long + short}
        slices = np.cumsum([len(line) for line in long], dtype=np.int64) // SLICE_CHARS
        cuts = [0, *(np.flatnonzero(np.diff(slices)) + 1).tolist(), len(long)]
        keys, counts = zip(*(segment_keys(long[a:b], edits) for a, b in zip(cuts, cuts[1:], strict=False)), strict=True)
        whole = mixed(np.array([line_id(line) for line in short], np.int64).view(np.uint64))
        self.keys, self.counts = np.concatenate((*keys, whole)), np.concatenate((*counts, np.ones(len(short), np.int64)))
        self.distinct, self.times = np.unique(self.keys, return_counts=True)


def drop_repeated_lines(docs: DataFrame, edits: int = 2, least: int = 40) -> DataFrame:
    """Keep only the first of all lines that are equal or nearly so.

    A line of ``docs`` with at least ``least`` characters goes if an earlier line of the corpus
    (by ``doc_id``, then place in the text) that is as long is within ``edits`` edits of it. A
    shorter line goes if an earlier one equals it. Blank lines stay. Returns the columns of ``docs`` with the new ``text``, and ``n_lines`` and
    ``n_removed``, which replace columns of those names. Null texts stay null. Rows that share an
    id count as one document, so equal lines at the same place in both stay.
    """
    docs = docs.drop("n_lines", "n_removed")
    kind = docs.schema["doc_id"].dataType.simpleString()
    chunks = packed(docs, "line-chunks")
    ranges = ranges_for(chunks, 0.06)

    def all_keys(row: dict) -> tuple[list[np.ndarray], list[np.ndarray]]:
        asked = by_range(Lines(row["docs"], edits, least).distinct, ranges)
        return asked, [a[:0] for a in asked]

    with_keys = chunks.join(found_elsewhere(chunks, all_keys, 4, "line-segments"), "chunk", "left")

    def meeting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Lines that share a segment with another line, or occur elsewhere."""
        for row in (row for batch in batches for row in batch.to_pylist()):
            lines = Lines(row["docs"], edits, least)
            known = answered(by_range(lines.distinct, ranges), row["answers"])
            shared = is_in(lines.keys, known) | is_in(lines.keys, lines.distinct[lines.times > 1])
            ends = np.cumsum(lines.counts)
            hits = np.diff(np.concatenate(([0], np.cumsum(shared)))[np.concatenate(([0], ends))])
            every = list(lines.first.items())
            found = [(*every[k], lines.keys[ends[k] - lines.counts[k] : ends[k]][shared[ends[k] - lines.counts[k] : ends[k]]].view(np.int64)) for k in np.flatnonzero(hits)]
            columns = [
                pa.array([row["chunk"]] * len(found), pa.string()),
                pa.array([line_id(line) for line, _, _ in found], pa.int64()),
                pa.array([line for line, _, _ in found], pa.string()),
                pa.array([place[0] for _, place, _ in found], lines.id_type),
                pa.array([place[1] for _, place, _ in found], pa.int64()),
                pa.array([keys for _, _, keys in found], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["chunk", "id", "line", "doc_id", "at", "keys"])

    met = spread(with_keys, chunks).mapInArrow(frugal(meeting), f"chunk string, id long, line string, doc_id {kind}, at long, keys array<long>")
    met = stored(met, "meeting-lines")
    firsts = met.groupBy("id").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("chunks"))
    firsts = stored(firsts, "first-lines")

    # Lists of different lines that share a segment. Copies of a line are one entry.
    entries = met.where(F.length("line") >= least).select("id", F.explode("keys").alias("key")).distinct()
    lists = entries.groupBy("key").agg(F.count("*").alias("lines")).where("lines > 1")
    blocks = F.ceil(F.col("lines") * 2 / LIST_LINES)
    tasks = F.when(blocks == 1, F.array(F.col("key").cast("string"))).otherwise(block_pairs(F.col("key"), F.col("id"), blocks))
    tasks = entries.join(lists, "key").select("id", F.explode(tasks).alias("task"))
    texts = met.groupBy("id").agg(F.first("line").alias("line")).join(firsts, "id")

    def compare(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda row: in_order((row["first"]["doc_id"], row["first"]["at"])))
        near = [row["id"] for k, row in enumerate(rows) if any(within(row["line"], rows[j]["line"], edits) for j in range(k))]
        return pa.table({"id": pa.array(near, pa.int64())})

    near = tasks.join(texts, "id").groupBy("task").applyInArrow(frugal(compare), "id long").distinct().withColumn("near", F.lit(True))
    fates = firsts.join(near, "id", "left").select("id", "first", F.coalesce("near", F.lit(False)).alias("near"), "chunks")
    told = met.select("chunk", "id").join(fates.where("near or chunks > 1"), "id").groupBy("chunk").agg(F.collect_list(F.struct("id", "first", "near")).alias("fates"))

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            table, texts = unpacked(row["docs"])
            fates = {f["id"]: None if f["near"] else (f["first"]["doc_id"], f["first"]["at"]) for f in row["fates"] or ()}
            ids = table["doc_id"].to_pylist()
            kept_at = {line: fates.get(line_id(line), place) for line, place in first_places(ids, texts).items()}
            new, n_lines, n_removed = [], [], []
            for doc_id, text, old in zip(ids, texts, table["text"].to_pylist(), strict=True):
                lines = text.split("\n")
                kept = [line for at, line in enumerate(lines) if line not in kept_at or kept_at[line] == (doc_id, at)]
                new.append(None if old is None else "\n".join(kept))
                n_lines.append(len(lines))
                n_removed.append(len(lines) - len(kept))
            table = table.set_column(table.column_names.index("text"), "text", pa.array(new, table["text"].type))
            yield from table.append_column("n_lines", pa.array(n_lines, pa.int64())).append_column("n_removed", pa.array(n_removed, pa.int64())).to_batches()

    schema = StructType([*docs.schema.fields]).add("n_lines", LongType()).add("n_removed", LongType())
    return spread(chunks.join(told, "chunk", "left"), chunks).mapInArrow(frugal(rewrite), schema)
