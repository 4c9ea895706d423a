"""Source comparison, phrase mining and archives against brute force on rows that the tests make up."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from vidpulse.llm import collocations as phrases
from vidpulse.llm import divergence, perfect_hash, warc

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def made_docs(seed: int, count: int = 400) -> list[tuple]:
    """Texts of a few words in two languages, with odd rows, repeated rows and one large source."""
    draw = random.Random(seed)
    words = ["the", "of", "New", "York", "Ärger", "é", "don't", "x1y", "\x01z", "tab\tbed", "a", "b", "c", "日本"]
    text = lambda: "".join(draw.choice(words) + draw.choice([" ", " ", " ", ", ", ".\n", "  "]) for _ in range(draw.randint(0, 30)))
    rows = [(text(), draw.choice(["en", "en", "de"]), draw.choice(["s0", "s0", "s1", "Ä"])) for _ in range(count)]
    return rows + [(None, None, None), ("", "en", ""), ("alone", "fr", "s0"), ("", "fr", "s1"), *rows[:5]]


def brute_divergence(rows: list[tuple], least: int, top: int) -> set[tuple]:
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in ((a or "", b or "", c or "") for a, b, c in rows):
        terms = [t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        docs[lang].update(set(terms))
        counts[lang, source].update(terms)
    want = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least]
        sources = [s for own, s in counts if own == lang]

        def shares(own: Counter) -> dict[str, int]:
            total = sum(own[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (own[t] + 2) // total for t in kept}

        apart = lambda p, q: (p - q) ** 2 // (p + q)
        own = {s: shares(counts[lang, s]) for s in sources}
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(o, sum(apart(own[s][t], own[o][t]) for t in kept)) for o in sources if o != s]
            terms = [(t, apart(own[s][t], whole[t])) for t in kept if counts[lang, s][t] and own[s][t] > whole[t]]
            for part, found, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                ordered = sorted(found, key=lambda x: (-x[1], x[0].encode()))[:most]
                want |= {(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ordered, 1)}
    return want


@pytest.mark.parametrize("broadcast_bytes", [128_000_000, 1])
def test_source_divergence_matches_brute_force(spark, monkeypatch, broadcast_bytes):
    # With one byte, every shard of the vocabulary takes a reading of its own.
    monkeypatch.setattr(divergence, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(divergence, "SHARD_COUNTS", 12)
    rows = made_docs(1)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "text string, lang string, source string, term string")
    got = {tuple(r) for r in divergence.source_divergence(docs, 10, 3).select("lang", "source", "part", "item", "value", "rank").collect()}
    assert got == brute_divergence(rows, 10, 3)


def test_shares_are_exact_beyond_64_bits():
    counts, total = np.array([0, 7, 5 * 10**14]), 9 * 10**14
    assert divergence.billionths(counts, total).tolist() == [1 + 10**9 * (int(c) + 2) // total for c in counts]


def test_perfect_hash_numbers_its_keys_and_no_others():
    keys = [f"k{n}".encode() for n in range(5000)]
    numbered = perfect_hash.PerfectHash(pa.array(keys, pa.binary()))
    asked = pa.array([*keys, b"stranger", b"k5000"], pa.binary())
    found = numbered.find(asked, perfect_hash.key_hashes(asked))
    assert sorted(found[:-2]) == list(range(5000)) and found[-2:].tolist() == [-1, -1]
    assert numbered.keys.take(pa.array(found[:-2])).to_pylist() == keys


def test_perfect_hash_lists_keys_whose_hashes_collide(monkeypatch):
    monkeypatch.setattr(perfect_hash, "word_hashes", lambda texts: (np.full(len(texts[0].split()), 7, np.uint64), None))
    keys = pa.array([b"a", b"b", b"c"], pa.binary())
    numbered = perfect_hash.PerfectHash(keys)
    assert sorted(numbered.find(keys, perfect_hash.key_hashes(keys))) == [0, 1, 2]


def brute_collocations(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 5):
                counts["und" if lang is None else lang].update(zip(*(words[k:] for k in range(size))))
    want = set()
    for lang, own in counts.items():
        often = {p: n for p, n in own.items() if len(p) > 1 and n >= least}
        inside = lambda p, q: len(p) < len(q) and any(q[k : k + len(p)] == p for k in range(len(q)))
        scored = []
        for p, a in often.items():
            if not any(inside(p, q) and 100 * n >= 80 * a for q, n in often.items()):
                score, k = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        total = sum(n for p, n in own.items() if len(p) == 1)
        want |= {(lang, rank, p.decode(), -a, left, right, total, -s) for rank, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)}
    return want


@pytest.mark.parametrize("counted_bytes", [2_000_000, 50])
def test_collocations_match_brute_force(spark, monkeypatch, counted_bytes):
    monkeypatch.setattr(phrases, "COUNTED_BYTES", counted_bytes)
    rows = [(text, lang) for text, lang, _ in made_docs(2)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, n long")
    got = {tuple(r) for r in phrases.collocations(docs, least=6, top=40).collect()}
    assert got and got == brute_collocations(rows, 6, 40)


def test_only_frequent_phrases_are_counted_word_for_word(spark):
    # Each of 500 made-up rare words follows a frequent one.
    docs = spark.createDataFrame([(f"so it goes rare{k}. So\tit", "en") for k in range(500)], "text string, lang string")
    marks = phrases.frequent_marks(docs, range(1, 3), 30)
    assert np.unpackbits(marks).sum() == 5  # so, it, goes, so it, it goes
    shared = spark.sparkContext.broadcast(marks)
    both = shared.value | phrases.frequent_marks(docs, range(3, 5), 30, 2, shared)
    assert np.unpackbits(both).sum() == 6
    # Without a lower limit, all that was marked is returned, and the number of all words.
    found = phrases.count_phrases(docs, 4, 1, spark.sparkContext.broadcast(both)).collect()
    assert {(r["phrase"], r["n"]) for r in found} == {("", 3000), ("so", 1000), ("it", 1000), ("goes", 500), ("so it", 1000), ("it goes", 500), ("so it goes", 500)}


def test_mining_takes_empty_tables(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert divergence.source_divergence(docs).count() == phrases.collocations(docs).count() == 0


def pages(spark):
    html = ["<p>one</p>", "<p>ünï</p>\r\n\r\nWARC/1.1", "", None, "x" * 5000]
    rows = [(k * 7 % 101, f"https://example.com/a b/{k}\r\nX: y" if k % 9 else None, html[k % 5] if k % 3 else f"page {k}") for k in range(100)]
    rows += [(None, "https://example.com/", "<p>one</p>"), (None, None, "only here"), rows[0], rows[4]]
    return rows, spark.createDataFrame(rows, "page_id long, url string, html string")


def test_archives_round_trip(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(warc, "RANGE_BYTES", 20_000)
    rows, df = pages(spark)
    warc.write_archives(df, f"file://{scratch_dir}/one", file_bytes=2000)
    warc.write_archives(df.repartition(5), f"{scratch_dir}/two", file_bytes=2000)
    first: dict[str, int] = {}
    for page_id, _, html in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        first.setdefault(html or "", page_id)
    want = Counter()
    for page_id, _, html in rows:
        data, original = (html or "").encode(), first.get(html or "")
        revisit = original is not None and original != page_id
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want[page_id, len(data), digest, "revisit" if revisit else "response", original if revisit else None, None if revisit else html or ""] += 1
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "html"]
    assert Counter(tuple(r) for r in warc.read_archives(spark, f"file://{scratch_dir}/one").select(columns).collect()) == want

    # Equal pages give equal files, and nothing else is left behind.
    one, two = ({name: open(f"{scratch_dir}/{n}/{name}", "rb").read() for name in os.listdir(f"{scratch_dir}/{n}") if name != "manifest"} for n in ("one", "two"))
    assert one == two and len(one) > 3 and all(name.endswith(".warc.gz") for name in one)
    assert all(gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n") for data in one.values())
    with pytest.raises(FileExistsError):
        warc.write_archives(df, f"{scratch_dir}/one")


def test_small_payloads_and_empty_tables(spark, scratch_dir):
    _, df = pages(spark)
    warc.write_archives(df, f"{scratch_dir}/large", least_bytes=1000)
    revisits = warc.read_archives(spark, f"{scratch_dir}/large").where("record_type = 'revisit'")
    assert {r["payload_bytes"] for r in revisits.collect()} == {5000}
    warc.write_archives(df.limit(0), f"{scratch_dir}/none")
    assert warc.read_archives(spark, f"{scratch_dir}/none").count() == 0
