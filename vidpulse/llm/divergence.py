"""Compare the sources of each language by how often they use the words that the language shares.

The documents are read twice. First, document frequencies decide which terms are kept. A minimal
perfect hash then numbers the kept terms, and the second reading only counts into the numbered slots
of each group, so no text is shuffled any more.
"""

from __future__ import annotations

import pickle
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from vidpulse.llm.common import frugal, stored
from vidpulse.llm.hashing import word_hashes
from vidpulse.llm.perfect_hash import PerfectHash, key_hashes

#: Counts (terms times sources) that one shard of a language's terms may need.
SHARD_COUNTS = 4_000_000
#: Bytes of perfect hashes sent to the tasks at once. More terms take more readings of the documents.
BROADCAST_BYTES = 128_000_000
#: Distinct terms, or slots, that a task holds before it passes its counts on.
HELD = 1_000_000

#: Letters: A-Z in lower case, and every byte of a character beyond ASCII. All others separate terms.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def terms(text: bytes | None, slice_bytes: int = 1_000_000) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, a slice at a time."""
    letters, start = (text or b"").translate(LETTERS), 0
    while start < len(letters):
        end = letters.find(b" ", start + slice_bytes)
        end = len(letters) if end < 0 else end
        yield letters[start:end].split()
        start = end


def document_frequencies(docs: DataFrame) -> DataFrame:
    """In how many of ``docs(text, lang)`` of its language each term occurs: ``lang, term, docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = defaultdict(Counter)

        def held() -> pa.RecordBatch:
            langs = [lang for lang, own in counts.items() for _ in own]
            found = [term for own in counts.values() for term in own]
            times = [n for own in counts.values() for n in own.values()]
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(found, pa.binary()).cast(pa.string()), pa.array(times, pa.int64())], ["lang", "term", "docs"])

        for batch in batches:
            for text, lang in zip(batch.column(0).cast(pa.binary()), batch.column(1).to_pylist(), strict=True):
                own: set[bytes] = set()
                for some in terms(text.as_py()):
                    own.update(some)
                counts[lang].update(own)
                if len(own) + sum(map(len, counts.values())) > HELD:
                    yield held()
        yield held()

    counted = docs.select("text", "lang").mapInArrow(frugal(count), "lang string, term string, docs long")
    return counted.groupBy("lang", "term").agg(F.sum("docs").alias("docs"))


def hashed_terms(kept: DataFrame, languages: DataFrame) -> DataFrame:
    """The kept terms in shards, each with its perfect hash: ``lang, shard, terms, hash``.

    ``terms`` are in the order of their numbers. ``languages(lang, shards)`` says how many shards
    each language has.
    """

    @F.pandas_udf("long")
    def place(words):
        return type(words)(word_hashes([" ".join(words).encode()])[0] >> np.uint64(33)).astype("int64")

    def build(key: tuple, table: pa.Table) -> pa.Table:
        numbered = PerfectHash(table["term"].combine_chunks().cast(pa.binary()))
        columns = {"lang": [key[0].as_py()], "shard": [key[1].as_py()], "terms": [numbered.keys.cast(pa.string()).to_pylist()], "hash": [pickle.dumps(numbered)]}
        return pa.table(columns, pa.schema([("lang", pa.string()), ("shard", pa.int64()), ("terms", pa.list_(pa.string())), ("hash", pa.binary())]))

    dealt = kept.join(languages, "lang").select("lang", (place("term") % F.col("shards")).alias("shard"), "term")
    return dealt.groupBy("lang", "shard").applyInArrow(build, "lang string, shard long, terms array<string>, hash binary")


def waves(shards: Iterator[Row], most: int) -> Iterator[dict]:
    """Perfect hashes by language and shard, in portions of about ``most`` bytes."""
    portion, held = {}, 0
    for row in shards:
        portion[row["lang"], row["shard"]] = bytes(row["hash"])
        held += len(row["hash"])
        if held >= most:
            yield portion
            portion, held = {}, 0
    if portion:
        yield portion


def recount(docs: DataFrame, hashes: dict, shards: dict[str, int]) -> DataFrame:
    """Occurrences of the terms of some shards in ``docs(text, lang, source)``.

    Returns ``lang, source, shard, slot, n``, where ``slot`` is the term's number in its shard.
    """
    sent = docs.sparkSession.sparkContext.broadcast((hashes, shards))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        portion, n_shards = sent.value
        known: dict[tuple, PerfectHash] = {}
        counts: dict[tuple, Counter] = defaultdict(Counter)

        def slots(lang: str, source: str, own: Counter) -> Iterator[pa.RecordBatch]:
            found, times = pa.array(list(own), pa.binary()), np.fromiter(own.values(), np.int64, len(own))
            where = key_hashes(found)
            shard = (where >> np.uint64(33)).astype(np.int64) % n_shards[lang]
            order = np.argsort(shard, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
                at = (lang, int(shard[rows[0]]))
                if at not in portion:
                    continue
                if at not in known:
                    known[at] = pickle.loads(portion[at])
                slot = known[at].find(found.take(pa.array(rows)), where[rows])
                dense = np.zeros(len(known[at]), np.int64)
                dense[slot[slot >= 0]] = times[rows[slot >= 0]]
                used = np.flatnonzero(dense)
                names = [pa.array([value] * len(used), kind) for value, kind in ((lang, pa.string()), (source, pa.string()), (at[1], pa.int64()))]
                yield pa.RecordBatch.from_arrays([*names, pa.array(used, pa.int64()), pa.array(dense[used])], ["lang", "source", "shard", "slot", "n"])

        def held() -> Iterator[pa.RecordBatch]:
            for (lang, source), own in counts.items():
                if own and lang in n_shards:
                    yield from slots(lang, source, own)
            counts.clear()

        for batch in batches:
            for text, lang, source in zip(batch.column(0).cast(pa.binary()), batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                for some in terms(text.as_py()):
                    counts[lang, source].update(some)
                    if len(some) + sum(map(len, counts.values())) > HELD:
                        yield from held()
        yield from held()

    counted = docs.select("text", "lang", "source").mapInArrow(frugal(count), "lang string, source string, shard long, slot long, n long")
    return counted.groupBy("lang", "source", "shard", "slot").agg(F.sum("n").alias("n"))


def billionths(counts: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """``1 + floor(10**9 * (counts + 2) / total)``, three digits at a time to stay within 64 bits."""
    share, rest = np.zeros_like(counts), counts + 2
    for _ in range(3):
        rest = rest * 1000
        share, rest = share * 1000 + rest // total, rest % total
    return share + 1


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """How far two shares are apart, with more weight on rare terms."""
    return (p - q) ** 2 // (p + q)


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """How far the sources of each language are apart, and which terms set each one off.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls count as empty, and every row as a document.
    Terms are runs of letters, with A-Z in lower case. Those in at least ``least_docs`` documents of
    their language count. With ``p`` the share of a term in one group of documents and ``q`` in
    another, in billionths and slightly smoothed, the two are ``(p - q)**2 / (p + q)`` apart.

    Returns ``lang, source, part, item, value, rank``. Part ``pair`` has a row for each other source
    of the language, with the sum over all terms (0 if the language keeps none). Part ``term`` has
    the ``top`` terms that the source uses more than its language does. A table without rows gives none.
    """
    names = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")]
    docs = docs.select("text", *names)
    kept = stored(document_frequencies(docs).where(F.col("docs") >= least_docs), "kept-terms")
    groups = docs.select("lang", "source").distinct()
    vocabulary = kept.groupBy("lang").agg(F.count("*").alias("kept"))
    languages = groups.groupBy("lang").agg(F.count("*").alias("sources")).join(vocabulary, "lang")
    languages = stored(languages.select("lang", "kept", F.ceil(F.col("kept") * F.col("sources") / SHARD_COUNTS).alias("shards")), "languages")
    shards = stored(hashed_terms(kept, languages), "hashed-terms")

    n_shards = {row["lang"]: row["shards"] for row in languages.collect()}
    counts = shards.select("lang", F.lit("").alias("source"), "shard", F.lit(0).cast("long").alias("slot"), F.lit(0).cast("long").alias("n")).limit(0)
    for portion in waves(shards.select("lang", "shard", "hash").toLocalIterator(), BROADCAST_BYTES):
        counts = counts.unionByName(stored(recount(docs, portion, n_shards), "slot-counts"))

    totals = groups.join(counts.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left")
    totals = totals.join(languages.select("lang", "kept"), "lang", "left").select("lang", "source", (F.coalesce("n", F.lit(0)) + 2 * F.coalesce("kept", F.lit(0))).alias("total"), F.coalesce("kept", F.lit(0)).alias("kept"))
    # A language that keeps no term still has its pairs of sources.
    totals = totals.join(shards.select("lang", "shard"), "lang", "left").withColumn("shard", F.coalesce("shard", F.lit(0)))
    slots = counts.withColumn("term", F.lit(None).cast("string")).unionByName(shards.select("lang", "shard", F.posexplode("terms").alias("slot", "term")), allowMissingColumns=True)

    def compare(key: tuple, slots: pa.Table, totals: pa.Table) -> pa.Table:
        totals = totals.sort_by("source")
        sources, total, kept = totals["source"].combine_chunks(), totals["total"].to_numpy(), totals["kept"][0].as_py() if len(totals) else 0
        named = slots.filter(pa.compute.is_valid(slots["term"])).sort_by("slot")["term"]
        counted = slots.filter(pa.compute.is_null(slots["term"]))
        table = np.zeros((len(sources), len(named)), np.int64)
        table[pa.compute.index_in(counted["source"], sources).to_numpy(), counted["slot"].to_numpy()] = counted["n"].to_numpy()
        rows: list[tuple] = []
        if len(named):
            shares = billionths(table, total[:, None])
            whole = billionths(table.sum(axis=0), int(total.sum()) - 2 * kept * (len(sources) - 1))
            names = sources.to_pylist()
            for k, source in enumerate(names):
                apart = gap(shares[k], shares[k + 1 :]).sum(axis=1).tolist()
                rows += [pair for other, value in zip(names[k + 1 :], apart, strict=True) for pair in ((source, "pair", other, value), (other, "pair", source, value))]
                more = np.flatnonzero((table[k] > 0) & (shares[k] > whole))
                value = gap(shares[k][more], whole[more])
                if len(value) > top:
                    least = np.partition(value, -top)[-top]
                    more, value = more[value >= least], value[value >= least]
                best = sorted(zip((-value).tolist(), named.take(pa.array(more)).cast(pa.binary()).to_pylist(), strict=True))[:top]
                rows += [(source, "term", term.decode(), -less) for less, term in best]
        else:
            rows = [(a, "pair", b, 0) for a in sources.to_pylist() for b in sources.to_pylist() if a != b]
        source, part, item, value = zip(*rows, strict=True) if rows else ([], [], [], [])
        schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("part", pa.string()), ("item", pa.string()), ("value", pa.int64())])
        return pa.table({"lang": [key[0].as_py()] * len(rows), "source": source, "part": part, "item": item, "value": value}, schema)

    by_shard = ["lang", "shard"]
    found = slots.groupBy(*by_shard).cogroup(totals.groupBy(*by_shard)).applyInArrow(compare, "lang string, source string, part string, item string, value long")
    summed = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return summed.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))
