"""Language identification by rank-order profiles of character n-grams."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.llm.common import frugal, stored, uniform

#: The prediction for texts without letters.
UNDETERMINED = "und"


@functools.lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space if it is no letter."""
    table = np.full(0x110000, 32, np.uint64)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            table[point] = ord(char.lower()[0])
    return table


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The 1- to 3-grams of letters in a text, as numbers, with how often each occurs.

    Words are padded with one space; no n-gram spans two words. Three code points of 21 bits fit
    into one number, so different n-grams never get the same number.
    """
    points = letters()[np.frombuffer((text or "").encode("utf-32-le"), np.uint32)]
    points = np.concatenate(([32], points, [32])).astype(np.uint64)
    points = points[np.concatenate(([True], (points[1:] != 32) | (points[:-1] != 32)))]
    a, b, c = points[:-2], points[1:-1], points[2:]
    bits = np.uint64(21)
    inner = b != 32
    grams = np.concatenate((b[inner], (points[:-1] << bits | points[1:]), (a << bits | b)[inner] << bits | c[inner]))
    return np.unique(grams, return_counts=True)


def top_ranked(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first; ties by number."""
    if len(grams) > size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        grams, counts = grams[counts >= least], counts[counts >= least]
    return grams[np.lexsort((grams, -counts))][:size]


def learn_profiles(labelled: DataFrame, size: int = 400, per_language: int = 3000) -> dict[str, list[int]]:
    """Each language's most frequent n-grams, in order, from ``labelled(text, lang)``.

    Learns from about ``per_language`` texts of each language, picked by hash. Only ``size``
    n-grams per language come to the driver. Rows without text or language are left out.
    """
    known = labelled.select("text", "lang").where("text is not null and lang is not null")
    totals = stored(known.groupBy("lang").agg(F.count("*").alias("texts")), "language-totals")
    picked = known.join(totals, "lang").where(uniform(F.col("text")) * F.col("texts") < per_language).select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_language: dict[str, list] = {}
            for text, lang in zip(batch.column(0), batch.column(1), strict=True):
                by_language.setdefault(lang.as_py(), []).append(ngrams(text.as_py()))
            for lang, found in by_language.items():
                grams, at = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
                counts = np.bincount(at, np.concatenate([c for _, c in found]), len(grams))
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(counts.astype(np.int64))], ["lang", "gram", "n"])

    grams = picked.mapInArrow(frugal(count), "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list[int]] = {}
    for row in grams.withColumn("rank", rank).where(F.col("rank") <= size).orderBy("lang", "rank").toLocalIterator():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def identify(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, replacing columns of those names.

    A text's most frequent n-grams are compared with each profile by out-of-place distance: how
    far each n-gram's rank is from its rank in the profile, or the profile's full length if it is
    missing there. The nearest profile wins, ties by name. ``score`` is 1 for equal ranks and 0
    if nothing is shared. Texts that are null or hold no letters get ``und`` and 0, and so does
    everything when there are no profiles.
    """
    docs = docs.drop("lang_pred", "score")
    languages = sorted(profiles)
    size = max(map(len, profiles.values()), default=0)
    text_at = docs.columns.index("text")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unique(np.concatenate([np.array(profiles[x], np.uint64) for x in languages] or [np.zeros(0, np.uint64)]))
        ranks = np.full((len(languages), len(known) + 1), -1)
        for row, lang in enumerate(languages):
            ranks[row, np.searchsorted(known, np.array(profiles[lang], np.uint64))] = np.arange(len(profiles[lang]))
        for batch in batches:
            found, scores = [], []
            for value in batch.column(text_at):
                top = top_ranked(*ngrams(value.as_py()), size) if languages else []
                if len(top) == 0:
                    found.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                at = np.searchsorted(known, top)
                at[known[np.minimum(at, len(known) - 1)] != top] = len(known)
                there = ranks[:, at]
                away = np.where(there < 0, size, np.abs(there - np.arange(len(top)))).sum(axis=1)
                best = int(np.argmin(away))
                found.append(languages[best])
                scores.append(float(1 - away[best] / (size * len(top))))
            columns = [*batch.columns, pa.array(found, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "lang_pred", "score"])

    from pyspark.sql.types import DoubleType, StringType, StructType

    return docs.mapInArrow(frugal(predict), StructType([*docs.schema.fields]).add("lang_pred", StringType()).add("score", DoubleType()))
