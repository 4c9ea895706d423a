"""Remove passages that repeat word for word anywhere in a corpus.

Each document is cut into non-overlapping blocks of half a window. Every window covers one whole
block of its own document, so a repeated window needs a block that recurs at some position of a
text. Those blocks are found first, by probing them with every run of as many words. Only the
windows around them are then compared in full, which extends each hit to the whole repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vidpulse.llm.chunks import answered, by_range, found_elsewhere, is_in, packed, ranges_for, spread, unpacked
from vidpulse.llm.common import frugal
from vidpulse.llm.hashing import window_hashes, word_hashes


class Windows:
    """The blocks and windows of a chunk's texts."""

    def __init__(self, docs: str, window: int):
        self.window, self.block = window, (window + 1) // 2
        self.words, self.n_words = word_hashes([text.encode() for text in unpacked(docs)[1]])
        ends = np.repeat(np.cumsum(self.n_words), self.n_words)
        self.place = np.arange(len(self.words)) - np.repeat(np.cumsum(self.n_words) - self.n_words, self.n_words)
        self.left = ends - np.arange(len(self.words))

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Where a run of ``length`` words of one text starts, and its hash."""
        hashes = window_hashes(self.words, length)
        starts = np.flatnonzero(self.left[: len(hashes)] >= length)
        return starts, hashes[starts]

    def blocks(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Starts and hashes of the fixed blocks; hashes of all runs, and those found twice."""
        starts, hashes = self.runs(self.block)
        fixed = self.place[starts] % self.block == 0
        every, counts = np.unique(hashes, return_counts=True)
        return starts[fixed], hashes[fixed], every, every[counts > 1]

    def near(self, starts: np.ndarray, recurring: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the windows whose own block recurs."""
        hit = np.zeros(len(self.words) + self.block, bool)
        hit[starts[recurring]] = True
        at, hashes = self.runs(self.window)
        own = at + -self.place[at] % self.block
        return at[hit[own]], hashes[hit[own]]


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove each word covered by a window that also starts anywhere else.

    A window is ``window`` consecutive words of one text of ``docs(doc_id, text)``. The same
    sequence elsewhere counts, be it in another document, another row of the same id or the same
    text. Windows are judged on the input, so of a repeated passage no copy stays. Returns
    ``doc_id, n_words, n_removed`` and ``text`` (the kept words, joined by single spaces), one row
    per input row. Null and empty texts have no words.
    """
    chunks = packed(docs.select("doc_id", "text"), "repeat-chunks")
    ranges = ranges_for(chunks, 0.17)

    def block_hashes(row: dict) -> tuple[list[np.ndarray], list[np.ndarray]]:
        _, fixed, every, _ = Windows(row["docs"], window).blocks()
        fixed = np.unique(fixed)
        return by_range(fixed, ranges), by_range(every[~is_in(every, fixed)], ranges)

    recurring = found_elsewhere(chunks, block_hashes, 4, "repeat-blocks")
    chunks_with_blocks = chunks.join(recurring.withColumnRenamed("answers", "blocks"), "chunk", "left")

    def near_windows(row: dict) -> tuple[Windows, np.ndarray, np.ndarray, np.ndarray]:
        windows = Windows(row["docs"], window)
        starts, fixed, _, twice = windows.blocks()
        known = answered(by_range(np.unique(fixed), ranges), row["blocks"])
        at, hashes = windows.near(starts, is_in(fixed, known) | is_in(fixed, twice))
        return windows, at, hashes, np.unique(hashes)

    def near_hashes(row: dict) -> tuple[list[np.ndarray], list[np.ndarray]]:
        near = near_windows(row)[3]
        return by_range(near, ranges), [near[:0]] * ranges

    repeated = found_elsewhere(chunks_with_blocks, near_hashes, 8, "repeat-windows")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            table, texts = unpacked(row["docs"])
            windows, at, hashes, near = near_windows(row)
            _, place, counts = np.unique(hashes, return_inverse=True, return_counts=True)
            again = at[(counts[place] > 1) | is_in(hashes, answered(by_range(near, ranges), row["windows"]))]
            steps = np.zeros(len(windows.words) + window + 1, np.int64)
            steps[again] += 1
            steps[again + window] -= 1
            kept = np.split(np.cumsum(steps)[: len(windows.words)] == 0, np.cumsum(windows.n_words)[:-1])
            left = [b" ".join(compress(text.encode().split(), keep)).decode() for text, keep in zip(texts, kept, strict=True)]
            removed = [len(keep) - int(keep.sum()) for keep in kept]
            columns = [table["doc_id"].combine_chunks(), pa.array(windows.n_words, pa.int64()), pa.array(removed, pa.int64()), pa.array(left, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    with_both = chunks_with_blocks.join(repeated.withColumnRenamed("answers", "windows"), "chunk", "left")
    return spread(with_both, chunks).mapInArrow(frugal(remove), f"doc_id {kind}, n_words long, n_removed long, text string")
