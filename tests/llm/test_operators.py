"""Corpus operators against brute force on small rows that the tests make up."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from vidpulse.llm.decontamination import contaminated
from vidpulse.llm.language import identify, learn_profiles
from vidpulse.llm.lines import drop_repeated_lines, within
from vidpulse.llm.mixing import emit_mix, mix_plan
from vidpulse.llm.neighbours import hilbert_keys, nearest_neighbours
from vidpulse.llm.quotes import link_replies
from vidpulse.llm.repeats import remove_repeats
from vidpulse.llm.secret_scan import scan_secrets
from vidpulse.llm.token_counts import count_tokens

DOCS = "doc_id long, text string, source string, size string"
ODD = [(900, None, None, "x"), (901, "", "a", "x"), (902, " \n\t ", None, None), (903, "é", "a", "x"), (903, "é", "a", "x")]


def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def made_docs(seed: int, count: int = 120) -> list[tuple]:
    """Texts over few words, with copies, edited copies, shared passages and the odd rows."""
    draw = random.Random(seed)
    word = lambda: draw.choice(["the", "of", "and"]) if draw.random() < 0.3 else f"w{draw.randrange(400)}"
    texts = [[word() for _ in range(draw.randint(1, 90))] for _ in range(count)]
    for k in range(count // 3):
        new = list(draw.choice(texts))
        for _ in range(draw.randint(0, 2)):
            new[draw.randrange(len(new))] = word()
        texts[k * 3] = new
    return [(k, draw.choice([" ", "\n", "  "]).join(t), f"s{k % 4}", "x") for k, t in enumerate(texts)] + ODD


def test_repeated_windows_match_brute_force(spark):
    rows = made_docs(1)
    got = Counter((r["doc_id"], r["n_words"], r["n_removed"], r["text"]) for r in remove_repeats(spark.createDataFrame(rows, DOCS).repartition(5), 7).collect())
    words = [(r[0], (r[1] or "").split()) for r in rows]
    starts = Counter(tuple(w[p : p + 7]) for _, w in words for p in range(len(w) - 6))
    want = Counter()
    for doc_id, w in words:
        gone = {p + k for p in range(len(w) - 6) if starts[tuple(w[p : p + 7])] > 1 for k in range(7)}
        want[doc_id, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)] += 1
    assert got == want


def test_banded_edit_distance():
    draw = random.Random(3)
    for _ in range(4000):
        a = "".join(draw.choices("abc", k=draw.randint(0, 10)))
        b = "".join(c for c in a if draw.random() > 0.15) + "".join(draw.choices("abc", k=draw.randint(0, 2)))
        for edits in range(4):
            assert within(a, b, edits) == (edit_distance(a, b) <= edits)


def test_repeated_lines_match_brute_force(spark):
    draw = random.Random(4)
    stock = ["".join(draw.choices("abcdefgh é", k=draw.randint(8, 20))) for _ in range(40)]

    def changed(line: str) -> str:
        for _ in range(draw.choice([0, 0, 1, 2, 3])):
            at = draw.randrange(len(line))
            line = line[:at] + draw.choice(["", "x", "yz"]) + line[at + 1 :]
        return line

    rows = [(k, "\n".join(changed(draw.choice(stock)) for _ in range(draw.randint(0, 5))), "s", "x") for k in range(120)] + ODD
    got = Counter((r["doc_id"], r["text"], r["size"]) for r in drop_repeated_lines(spark.createDataFrame(rows, DOCS).repartition(6), 2, 10).collect())
    seen, want = {}, Counter()
    for doc_id, text, _, size in rows:
        kept = []
        for at, line in enumerate((text or "").split("\n")):
            first = seen.get(line, (doc_id, at)) == (doc_id, at)
            near = len(line) >= 10 and any(len(other) >= 10 and edit_distance(line, other) <= 2 for other in seen)
            if not line.strip() or first and not near:
                kept.append(line)
            seen.setdefault(line, (doc_id, at))
        want[doc_id, None if text is None else "\n".join(kept), size] += 1
    assert got == want


def test_short_lines_go_only_if_they_are_equal(spark):
    rows = [(1, "Home | About\n\nFirst"), (2, "Home | About\n\nHome | Abouts\n}"), (3, "}\n \nFirst\nFirst")]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert {(r["doc_id"], r["text"], r["n_removed"]) for r in got} == {(1, "Home | About\n\nFirst", 0), (2, "\nHome | Abouts\n}", 1), (3, " ", 3)}


def test_language_on_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify(docs.where(held_out), learn_profiles(docs.where(~held_out)))
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    odd = identify(spark.createDataFrame([(1, None), (2, ""), (3, "12 34!")], "doc_id long, text string"), {"en": [1, 2]})
    assert {(r["lang_pred"], r["score"]) for r in odd.collect()} == {("und", 0.0)}


def test_mix_reaches_targets_and_repeats_itself(spark):
    docs = spark.createDataFrame(made_docs(5, 600), DOCS)
    plan = mix_plan(docs)
    rows = plan.collect()
    assert Counter(rows) == Counter(mix_plan(docs.repartition(3)).collect())
    sizes = Counter()
    for r in rows:
        sizes[r["source"]] += len((r["text"] or "").split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}
    target, left, free = {}, 1.5 * sum(sizes.values()), set(order)
    while over := [s for s in free if left * weight[s] / sum(weight[f] for f in free) > 2 * sizes[s]]:
        for s in over:
            target[s] = 2 * sizes[s]
        free -= set(over)
        left = 1.5 * sum(sizes.values()) - sum(target.values())
    target |= {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
    taken = Counter()
    for r in rows:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(target[r["source"]])
        assert r["taken"] == r["size"] * r["copies"] <= 2 * r["size"]
        taken[r["source"]] += r["taken"]
    assert all(abs(taken[s] - target[s]) <= 90 for s in order)
    assert emit_mix(plan).count() == sum(r["copies"] for r in rows)


def test_benchmark_items_with_other_values(spark):
    question = "If Anna buys 12 apples for 3 dollars each and later sells 12 apples again, how much money has she left over now?"
    items = spark.createDataFrame([(1, question), (2, "too short"), (3, None)], "item_id long, text string")
    again = question.replace("12", "15").replace("3 dollars", "4 euros")
    docs = [(1, f"Some words. {again} The end."), (2, again.replace("15 apples again", "99 apples again")), (3, question.upper()), (4, "Nothing of the kind " * 9), *((r[0], r[1]) for r in ODD)]
    found = contaminated(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert {(r["doc_id"], r["item_id"], r["same_values"]) for r in found} == {(1, 1, False), (3, 1, True)}


def test_benchmark_items_of_many_values_or_few_words(spark):
    order = "Order these by size: 12, 45, 7, 88, 3, 19, 54. Which is third, 7, 12, 19 or 45?"
    items = spark.createDataFrame([(1, order), (2, "What is 3.5 times 12?"), (3, "")], "item_id long, text string")
    docs = [(1, f"Now: {order}"), (2, order.replace("7", "6").replace("3", "2")), (3, "So what is 3.5 times 12? Well."), (4, "What is 3.5 times 13?"), (5, "What is 3,5 times 12?")]
    found = contaminated(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert {(r["doc_id"], r["item_id"], r["at"], r["same_values"]) for r in found} == {(1, 1, 1, True), (3, 2, 1, True)}


def test_benchmark_items_with_names_that_open_sentences(spark):
    question = "Anna has 12 red apples. Anna gives 5 apples to Ben. Ben then eats 2 of them. How many are left?"
    items = spark.createDataFrame([(1, question), (2, "Tell me how it is and then the rest")], "item_id long, text string")
    again = question.replace("Anna", "Lucy").replace("Ben", "Tom")
    docs = [(1, again), (2, question), (3, again.replace("Tom then", "How then")), (4, again.replace("Lucy gives", "Mary gives"))]
    found = contaminated(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert {(r["doc_id"], r["same_values"]) for r in found if r["item_id"] == 1} == {(1, False), (2, True)}


def test_neighbours_of_small_tables_are_exact(spark):
    draw = np.random.default_rng(6)
    rows = [(k, [float(x) for x in draw.standard_normal(5).astype(np.float32)]) for k in range(60)]
    rows += [(60 + k, rows[0][1]) for k in range(5)] + [(70, None), (71, [0.0] * 5), (72, [float("nan")] + [1.0] * 4), (73, [None] + [1.0] * 4), (74, [1.0])]
    got = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, 7).collect()
    vectors = {k: np.array(v) for k, v in rows[:65]}
    want = {(q, rank, k) for q in (0, 20, 40, 60) for rank, (_, k) in enumerate(sorted((-float((vectors[q] * v).sum()), k) for k, v in vectors.items() if k != q)[:7], 1)}
    assert {(r["query_id"], r["rank"], r["vec_id"]) for r in got} == want


def test_rows_that_repeat_an_id_are_one_neighbour(spark):
    draw = np.random.default_rng(8)
    rows = [(k, [float(x) for x in draw.standard_normal(5)]) for k in range(40)]
    got = nearest_neighbours(spark.createDataFrame(rows * 3, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, 7).collect()
    vectors = {k: np.array(v) for k, v in rows}
    assert [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"])] == sorted(range(1, 40), key=lambda k: -float(vectors[0] @ vectors[k]))[:7]


def test_hilbert_curve_visits_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = hilbert_keys(cells, 3)
    path = cells[np.argsort(keys)]
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_replies_are_linked_to_what_they_quote(spark):
    # Made-up mail turns.
    turns = [
        (1, 0, "Shall we meet?\nAt noon."), (1, 1, "On Monday Ann wrote:\n> Shall we meet?\n> At noon.\nYes."),
        (1, 2, ">> shall we  meet?\n> Yes.\nFine."), (1, 3, "> never written\nHello"), (1, 4, None), (2, 0, "> At noon.\nOther talk"),
    ]
    got = {(r["conv_id"], r["turn"]): (r["text"], r["parent"], r["thread"], r["depth"]) for r in link_replies(spark.createDataFrame(turns, "conv_id long, turn long, text string")).collect()}
    assert got == {
        (1, 0): ("Shall we meet?\nAt noon.", None, 0, 0), (1, 1): ("Yes.", 0, 0, 1), (1, 2): ("Fine.", 1, 0, 2),
        (1, 3): ("> never written\nHello", None, 3, 0), (1, 4): (None, None, 4, 0), (2, 0): ("> At noon.\nOther talk", None, 0, 0),
    }


def test_replies_quote_messages_that_share_lines(spark):
    # Made-up mail turns.
    end = "Best wishes\nAnn\nSales"
    turns = [(1, 0, f"The first offer\n{end}"), (1, 1, f"The second offer\n{end}"), (1, 2, f"A third\n{end}"), (1, 3, "\n".join(f"> {line}" for line in f"The second offer\n{end}".split("\n")) + "\nAgreed")]
    got = {r["turn"]: (r["text"], r["parent"], r["thread"], r["depth"]) for r in link_replies(spark.createDataFrame(turns, "conv_id long, turn long, text string")).collect()}
    assert got[3] == ("Agreed", 1, 1, 1)


def test_replies_to_a_missing_message(spark):
    # Made-up mail turns.
    turns = [(1, 0, "Shall we meet?"), (1, 2, "Bob wrote\n>> Shall we meet?\n>\n> Only here\n>>> print(1)\nFine.")]
    got = {r["turn"]: (r["text"], r["parent"], r["thread"], r["depth"]) for r in link_replies(spark.createDataFrame(turns, "conv_id long, turn long, text string")).collect()}
    assert got[2] == ("Bob wrote\n>\n> Only here\n>>> print(1)\nFine.", 0, 0, 1)


def test_secrets_and_their_parts(spark):
    # Made-up credentials.
    key = "Zq8" + "aB3xY7" * 5
    texts = [(1, f"password = hunter22, TOKEN:abc AKIA{'A1' * 8} {'0af' * 8}"), (2, f"x {key} y"), (3, f"user=ann {key} https://db.example/x"), (4, f"user=ann {'word ' * 90}{key}"), *((r[0], r[1]) for r in ODD)]
    got = {r["doc_id"]: (r["n_assign"], r["n_access"], r["n_hex"], r["spans"]) for r in scan_secrets(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert got[1] == (1, 1, 1, "assign:0:19,access:31:51,hex:52:76")
    assert got[2] == got[4] == got[900] == (0, 0, 0, "")
    assert got[3] == (0, 0, 0, f"identifier:0:8,key:9:{9 + len(key)},endpoint:{10 + len(key)}:{30 + len(key)}")


def test_hex_secrets_complete_their_other_parts(spark):
    # A made-up credential.
    text = f"login: alice\nhttps://db.example.com\n{'0af1' * 8}"
    assert scan_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()["spans"] == "identifier:0:12,endpoint:13:35,hex:36:68"


def test_token_counts_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer())
    count = lambda text: len(library.encode(text or "", add_special_tokens=False).ids)
    odd = ["It's 3.14 you'll<|endoftext|>see <|startoftext|>", "ΣΑΣ İstanbul é ½ 日本語 🙂", "x" * 300 + "!?" * 80, "a b", "don't 'S"]
    texts = [(k, t) for k, t in enumerate(odd)] + [(r[0] + 10, r[1]) for r in made_docs(7, 40)]
    by_id = dict(texts)
    for r in count_tokens(spark.createDataFrame(texts, "doc_id long, text string"), tokenizer(), 20).collect():
        text = by_id[r["doc_id"]] or ""
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(text.encode()), count(text), count(text) > 20)
        assert r["fits_chars"] == max(k for k in range(len(text) + 1) if count(text[:k]) <= 20)


def test_short_benchmark_items_need_uncommon_words(spark):
    items = [(1, "The"), (2, "It is one of the"), (3, "How many apples are left in a basket of 12?"), (4, "Who wrote it?")]
    filler = [(k, f"It is one of the days. Who wrote it? The end {k}.") for k in range(100, 140)]
    docs = [(1, "He asks how many apples are left in a basket of 15? Well."), (2, "How many apples are left in a basket of 12?"), (3, "How many pears are left in a basket of 12?")]
    found = contaminated(spark.createDataFrame(docs + filler, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    everyday = {(k, item, at, True, False) for k, *_ in filler for item, at in ((1, 4), (2, 0), (4, 6))}
    assert {(r["doc_id"], r["item_id"], r["at"], r["same_values"], r["telling"]) for r in found} == {(1, 3, 2, False, True), (2, 3, 0, True, True)} | everyday


def test_benchmark_items_of_one_word_or_value(spark):
    items = [(1, "Anna"), (2, "42"), (3, "Yes"), (4, "In 7 days")]
    docs = [(1, "They met Anna."), (2, "Anna said yes, 42 times."), (3, "It took 41 days."), (4, "Come back in 7 days"), (5, "They met Ben in 8 days.")]
    found = contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"], r["at"]) for r in found} == {(1, 1, 2), (2, 1, 0), (2, 3, 2), (2, 2, 3), (4, 4, 2)}
    assert all(r["same_values"] and not r["telling"] for r in found)


def test_replies_keep_what_is_no_quote(spark):
    # Made-up mail turns.
    turns = [(1, 0, "    indented code\nShall we?"), (1, 1, "On page 3 the board wrote:\n  it is fine\nOn Monday Ann wrote:\n\n> Shall we?\n\n  Yes.")]
    got = {r["turn"]: r["text"] for r in link_replies(spark.createDataFrame(turns, "conv_id long, turn long, text string")).collect()}
    assert got == {0: turns[0][2], 1: "On page 3 the board wrote:\n  it is fine\n\n\n  Yes."}


def test_secrets_match_brute_force(spark):
    # Made-up credentials between random pieces.
    draw = random.Random(4)
    pieces = ["password=hunter22", "api_key: abc", "AKIA" + "B2" * 9, "AKIA12", "0af1" * 6, "0af1", "user=ann", "https://db.example/x", "Zq8" + "aB3xY7" * 5, "word", "TOKEN='a/b+c=='"]
    texts = [(k, "".join(draw.choice(pieces) + draw.choice([" ", "\n", ",", ""]) for _ in range(draw.randint(0, 12)))) for k in range(60)]
    want = {}
    for k, text in texts:
        spans = [(m.start(), 0, m.end(), "assign") for m in re.finditer(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[1]) >= 6]
        spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        want[k] = ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(spans))
    got = scan_secrets(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["base_spans"] for r in got} == want
    assert all(set(filter(None, r["base_spans"].split(","))) <= set(r["spans"].split(",")) for r in got)


def test_long_texts_without_spaces_take_seconds(spark):
    draw = random.Random(9)
    texts = [",".join(str(draw.random()) for _ in range(50_000)), "".join(draw.choices("ABCDEFabcdefgh0123456789+/", k=1_000_000)), "".join(draw.choices("日本語で文を書くのは楽しい", k=300_000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    start = time.monotonic()
    assert scan_secrets(docs).count() == 3
    scan_secrets(docs).collect()
    assert time.monotonic() - start < 60
    start = time.monotonic()
    assert all(r["over_limit"] and 0 < r["fits_chars"] < 10_000 for r in count_tokens(docs, tokenizer()).collect())
    assert time.monotonic() - start < 120


def test_cuts_of_awkward_words_equal_the_tokenizer():
    from tokenizers import Tokenizer

    from vidpulse.llm.token_counts import PrefixCounter

    library, draw = Tokenizer.from_file(tokenizer()), random.Random(3)
    with open(tokenizer(), encoding="utf-8") as file:
        counter = PrefixCounter(file.read())
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    parts = ["'s", "'ll", "'", "a", "ing", "日本語", "é", "é", "İ", "　", "12", "!", "x̂", "<|endoftext|>", "<|end", "각", "가", "🙂", " "]
    for _ in range(200):
        text = "".join(draw.choices(["日", "é", "a", "é"], k=draw.choice([0, 130]))) + "".join(draw.choices(parts, k=draw.randint(1, 20)))
        limit = draw.randint(0, count(text))
        assert counter.longest_prefix(text, limit) == max(k for k in range(len(text) + 1) if count(text[:k]) <= limit)
