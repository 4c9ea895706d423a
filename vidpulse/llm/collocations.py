"""Find phrases whose words belong together, by comparing each phrase's count with those of its parts.

Nearly all runs of words are rare, so texts are read for their hashes first. Hashes are counted as packed
numbers, and mark the runs that can be frequent; a longer run can only be so if the shorter ones in it are.
The last reading then counts the marked runs word for word. The counts are put in two orders. Read by
first words, each phrase follows the phrases it starts with; read by last words, those it ends with. One
pass over each order thus tells every phrase the counts of its parts, and of the longer phrases around it,
without looking anything up.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.llm.common import frugal, stored
from vidpulse.llm.hashing import ODD, byte_values, mixed, power_table, window_hashes

#: Bytes of text whose words a task counts at once, about.
COUNTED_BYTES = 2_000_000
#: Bytes of text whose words are hashed at once, about.
HASHED_BYTES = 250_000
#: Frequent phrases are marked among ``2 ** MARK_BITS`` places, so 8 MB go to each task, whatever the
#: input. Where others share their marks, more phrases are counted than needed, with the same result.
MARK_BITS = 26
#: Hashes are dealt by their first bits over ``2 ** BIN_BITS`` bins, and told apart by the next 32.
BIN_BITS = 12
#: Bins over which the marked phrases of each language are dealt by hash.
PHRASE_BINS = 1024

#: A-Z in lower case, a space for a tab, and a line feed for everything that ends a piece of text.
PIECES = bytes(c + 32 if 65 <= c <= 90 else 32 if c == 9 else 10 if c in b".,;:!?\n\v\f\r" else c for c in range(256))
#: The number of the line feed among the words of a slice.
BREAK = 0


def portions(text: bytes | None, portion_bytes: int = 1_000_000) -> Iterator[bytes]:
    """A text with :data:`PIECES` applied, cut between pieces into portions of about the given size."""
    text, start = (text or b"").translate(PIECES) + b"\n", 0
    while start < len(text):
        end = text.find(b"\n", start + portion_bytes) + 1 or len(text)
        yield text[start:end]
        start = end


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list[bytes]]]:
    """The portions of ``text, lang`` rows by language, :data:`COUNTED_BYTES` at a time."""
    texts, held = defaultdict(list), 0
    for batch in batches:
        for text, lang in zip(batch.column(0).cast(pa.binary()), batch.column(1).to_pylist(), strict=True):
            for portion in portions(text.as_py()):
                texts[lang].append(portion)
                held += len(portion)
                if held > COUNTED_BYTES:
                    yield texts
                    texts, held = defaultdict(list), 0
    yield texts


def words_of(text: bytes, lang: str) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of some portions, which differs by language, and the number of its piece."""
    base, start, ended = 0xC2B2AE3D27D4EB4F, 0, 0
    hashes, pieces = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    while start < len(text):
        end = text.find(b" ", start + HASHED_BYTES) + 1 or len(text)
        data = np.frombuffer(text, np.uint8, end - start, start)
        edges = np.flatnonzero(np.diff((data != 32) & (data != 10), prepend=False, append=False))
        first, last, ends = edges[::2], edges[1::2], np.flatnonzero(data == 10)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(byte_values()[data] * power_table(base, len(data)), out=sums[1:])
        hashes.append(mixed((sums[last] - sums[first]) * power_table(pow(base, -1, 1 << 64), len(data))[first]))
        pieces.append(np.searchsorted(ends, first) + ended)
        start, ended = end, ended + len(ends)
    return np.concatenate(hashes) ^ np.uint64(zlib.crc32(lang.encode()) * ODD % (1 << 64)), np.concatenate(pieces)


def are_marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes >> np.uint64(64 - MARK_BITS)
    return (marks[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def packed(data: np.ndarray | pa.Buffer, ends: np.ndarray) -> pa.Array:
    """The bytes between each two of ``ends`` as one value."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])


def unpacked(values: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), np.uint32)


def frequent_marks(docs: DataFrame, sizes: range, least: int, known: int = 0, marks: Broadcast | None = None) -> np.ndarray:
    """Marks for all runs of ``sizes`` words that occur ``least`` times within pieces of a language.

    Where ``marks`` are given, only runs are counted whose runs of ``known`` words are all marked. Runs are
    told apart by hashes, so a few rare ones may be marked as well.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in slices(batches):
            runs = [np.zeros(0, np.uint64)]
            for lang, parts in texts.items():
                words, pieces = words_of(b"".join(parts), lang)
                shorter = are_marked(marks.value, window_hashes(words, known)) if marks else None
                for size in sizes:
                    hashes = window_hashes(words, size)
                    inside = pieces[: len(hashes)] == pieces[size - 1 :]
                    for k in range(size - known + 1 if marks else 0):
                        inside &= shorter[k : k + len(hashes)]
                    runs.append(hashes[inside])
            keys, times = np.unique(np.concatenate(runs) >> np.uint64(32 - BIN_BITS), return_counts=True)
            ends = np.searchsorted(keys, np.arange((1 << BIN_BITS) + 1, dtype=np.uint64) << np.uint64(32))
            bins = pa.array(np.arange(1 << BIN_BITS, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([bins, *(packed(x.astype(np.uint32), 4 * ends) for x in (keys, times))], ["bin", "keys", "times"])

    def mark(counts: pa.Table) -> pa.Table:
        keys, times = (unpacked(counts[c]).astype(np.uint64) for c in ("keys", "times"))
        both = np.sort(keys << np.uint64(32) | times)
        keys = both >> np.uint64(32)
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        often = np.add.reduceat(both & np.uint64(0xFFFFFFFF), first) >= least if len(first) else first
        places = np.zeros(1 << (MARK_BITS - BIN_BITS), bool)
        places[keys[first[often]] >> np.uint64(32 - MARK_BITS + BIN_BITS)] = True
        return pa.table({"bin": counts["bin"][:1], "marks": pa.array([np.packbits(places, bitorder="little").tobytes()], pa.binary())})

    counts = docs.select("text", "lang").mapInArrow(frugal(count), "bin int, keys binary, times binary").where(F.length("keys") > 0)
    found = counts.groupBy("bin").applyInArrow(mark, "bin int, marks binary").toArrow()
    marked = np.zeros((1 << BIN_BITS, 1 << (MARK_BITS - BIN_BITS - 3)), np.uint8)
    for at, bits in zip(found["bin"].to_pylist(), found["marks"].to_pylist(), strict=True):
        marked[at] = np.frombuffer(bits, np.uint8)
    return marked.ravel()


def run_codes(words: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """One number for each run of ``size`` word numbers, equal for equal runs only."""
    width = int(words.max()).bit_length()
    codes, bits = words[at], width
    for k in range(1, size):
        if bits + width > 63:
            codes = np.unique(codes, return_inverse=True)[1]
            bits = int(codes.max()).bit_length()
        codes, bits = codes << width | words[at + k], bits + width
    return codes


def count_phrases(docs: DataFrame, longest: int, least: int, marks: Broadcast) -> DataFrame:
    """Marked runs of up to ``longest`` words that occur ``least`` times within pieces: ``lang, phrase, n``.

    The row of each language with an empty phrase has the number of all its words. Tasks send their counts
    as one row for each bin of phrases, not for each phrase.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in slices(batches):
            for lang, parts in texts.items():
                # The line feed in front is numbered first.
                split = pc.split_pattern(pa.array([b"\n", *(part.replace(b"\n", b" \n ") for part in parts)], pa.binary()), " ").flatten()
                numbered = split.filter(pc.greater(pc.binary_length(split), 0)).dictionary_encode()
                words, names = numbered.indices.to_numpy().astype(np.int64), numbered.dictionary
                if len(names) == 1:
                    continue
                own = np.concatenate((np.zeros(1, np.uint64), words_of(b" ".join(names[1:].to_pylist()), lang)[0]))[words]
                # No phrase has a space before a line feed, so that ends each one.
                phrases, times, bins = [pa.array([b" \n"])], [np.array([np.count_nonzero(words != BREAK)])], [np.zeros(1, np.int64)]
                for size in range(1, longest + 1):
                    hashes = window_hashes(own, size)
                    inside = are_marked(marks.value, hashes)
                    for k in range(size):
                        inside &= words[k : k + len(inside)] != BREAK
                    at = np.flatnonzero(inside)
                    if len(at):
                        _, first, n = np.unique(run_codes(words, at, size), return_index=True, return_counts=True)
                        phrases.append(pc.binary_join_element_wise(*(names.take(pa.array(words[at[first] + k])) for k in range(size)), b"\n", b" "))
                        times.append(n)
                        bins.append((hashes[at[first]] % np.uint64(PHRASE_BINS)).astype(np.int64))
                order = np.argsort(np.concatenate(bins), kind="stable")
                ends = np.searchsorted(np.concatenate(bins)[order], np.arange(PHRASE_BINS + 1))
                in_bins = pa.concat_arrays(phrases).take(pa.array(order))
                _, offsets, text = in_bins.buffers()
                columns = [packed(text, np.frombuffer(offsets, np.int32)[ends]), packed(np.concatenate(times)[order].astype(np.uint32), 4 * ends)]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * PHRASE_BINS), pa.array(np.arange(PHRASE_BINS, dtype=np.int32)), *columns], ["lang", "bin", "phrases", "times"])

    def add_up(counts: pa.Table) -> pa.Table:
        phrases = pc.split_pattern(pa.array([b"".join(counts["phrases"].to_pylist())]), b" \n").flatten()[:-1]
        each = pa.table({"phrase": phrases, "n": unpacked(counts["times"]).astype(np.int64)})
        sums = each.group_by("phrase", use_threads=False).aggregate([("n", "sum")])
        sums = sums.filter(pc.or_(pc.greater_equal(sums["n_sum"], least), pc.equal(sums["phrase"], b"")))
        return pa.table({"lang": pa.array([counts["lang"][0].as_py()] * len(sums), pa.string()), "phrase": sums["phrase"].cast(pa.string()), "n": sums["n_sum"]})

    counts = docs.select("text", "lang").mapInArrow(frugal(count), "lang string, bin int, phrases binary, times binary").where(F.length("times") > 0)
    return counts.groupBy("lang", "bin").applyInArrow(add_up, "lang string, phrase string, n long")


def with_parts(phrases: DataFrame, backwards: bool) -> DataFrame:
    """Each phrase of two words or more with the counts of the phrases it starts with.

    ``phrases(lang, words, n)`` holds every part of each of its phrases. Returns ``lang, words, parts,
    around``: the counts of the first word, the first two and so on, and the highest count of a
    phrase that goes on for one more word, 0 if there is none. If ``backwards``, phrases are read from
    their last word.
    """

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("lang", pa.string()), ("words", pa.list_(pa.string())), ("parts", pa.list_(pa.int64())), ("around", pa.int64())])
        # The phrases that the current one starts with, shortest first: [lang, words, count, highest longer count].
        path: list[list] = []
        rows: list[dict] = []

        def leave(size: int) -> None:
            while len(path) >= size:
                lang, words, n, around = path.pop()
                if path:
                    path[-1][3] = max(path[-1][3], n)
                    rows.append({"lang": lang, "words": words, "parts": [part[2] for part in path], "around": around})

        for batch in batches:
            for lang, words, n in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                leave(len(words))
                path.append([lang, words, n, 0])
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows.clear()
        leave(1)
        yield pa.RecordBatch.from_pylist(rows, schema)

    read = phrases.select("lang", (F.reverse("words") if backwards else F.col("words")).alias("words"), "n")
    ordered = read.repartitionByRange("lang", F.col("words")[0]).sortWithinPartitions("lang", "words")
    found = ordered.mapInArrow(follow, "lang string, words array<string>, parts array<long>, around long")
    return found.withColumn("words", F.reverse("words")) if backwards else found


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, top: int = 2000, absorbed: int = 80) -> DataFrame:
    """The phrases of each language whose words go together most, best first.

    ``docs`` has ``text`` and ``lang``; a null text is empty, and a null language is ``und``. Every row
    counts. Texts, with A-Z in lower case, are cut at punctuation and line ends, and then into words at
    spaces and tabs. Phrases of 2 to ``longest`` words with at least ``least`` occurrences are scored by
    their weakest cut: twice their count over the summed counts of both parts, in millionths. A phrase
    is left out if a longer one around it occurs at least ``absorbed`` hundredths as often.

    Returns at most ``top`` rows per language: ``lang, rank, phrase, a, l, r, n, score``, with the counts
    of the phrase, of its two parts and of all words. Ties go to the more frequent phrase, then to the
    first in byte order. Languages without such a phrase have no rows.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    context, marks, known = docs.sparkSession.sparkContext, None, 0
    for size in range(1, longest + 1, 2):
        sizes = range(size, min(size + 2, longest + 1))
        found = frequent_marks(docs, sizes, least, known, marks)
        marks, known = context.broadcast(marks.value | found if marks else found), sizes[-1]
    counts = stored(count_phrases(docs, longest, least, marks), "phrases")
    phrases = counts.where("phrase != ''")
    phrases = phrases.select("lang", F.split("phrase", " ").alias("words"), "n")

    first = with_parts(phrases, backwards=False).select("lang", "words", F.col("parts").alias("starts"), F.col("around").alias("after"))
    last = with_parts(phrases, backwards=True).select("lang", "words", F.col("parts").alias("ends"), F.col("around").alias("before"))
    both = first.join(last.hint("merge"), ["lang", "words"]).join(phrases.withColumnRenamed("n", "a"), ["lang", "words"])
    both = both.where(100 * F.greatest("after", "before").cast("decimal(20,0)") < absorbed * F.col("a").cast("decimal(20,0)"))
    cuts = """transform(sequence(1, size(words) - 1), k -> named_struct(
        'score', (cast(a as decimal(20,0)) * 2000000) div (starts[k - 1] + ends[size(words) - k - 1]),
        'k', k, 'l', starts[k - 1], 'r', ends[size(words) - k - 1]))"""
    scored = both.withColumn("cut", F.array_min(F.expr(cuts))).select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", "n")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
