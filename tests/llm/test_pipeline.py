"""Each stage of the corpus pipeline on small documents that the tests make up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 8))) for _ in range(words))


def docs(spark, texts: dict[int, str | None], lang: str | None = "en"):
    return spark.createDataFrame([(k, t, lang, "s", len(t or "")) for k, t in texts.items()], DOCS)


@pytest.fixture
def root(spark, scratch_dir):
    spark.createDataFrame([(1, prose(900, 30))], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    return scratch_dir


def kept(df) -> set[int]:
    assert df.columns == DOCS.replace(" long", "").replace(" string", "").split(", ")
    return {r["doc_id"] for r in df.collect()}


def test_language_drops_texts_without_letters(spark, root):
    table = docs(spark, {**{k: prose(k) for k in range(8)}, 8: "12 34", 9: None})
    assert kept(corpus_pipeline.keep_known_languages(spark, table, root)) == set(range(8))


def test_language_keeps_everything_without_labels(spark, root):
    table = docs(spark, {1: prose(1), 2: "12 34"}, None)
    assert kept(corpus_pipeline.keep_known_languages(spark, table, root)) == {1, 2}


def test_lines_drop_repeats_and_what_they_empty(spark, root):
    line = prose(1, 12)
    got = corpus_pipeline.drop_lines(spark, docs(spark, {1: f"{line}\n{prose(2)}", 2: f"{prose(3)}\n{line}", 3: line}), root)
    assert kept(got) == {1, 2}
    assert {r["doc_id"]: r["n_chars"] for r in got.collect()}[2] == len(prose(3))


def test_one_near_duplicate_of_each_group_stays(spark, root):
    text = prose(1, 200)
    table = docs(spark, {1: text, 2: f"{text} end", 3: text, 4: prose(4), 5: None, 6: ""})
    assert kept(corpus_pipeline.keep_one_of_each(spark, table, root)) == {1, 4, 5, 6}


def test_documents_with_benchmark_items_go(spark, root):
    table = docs(spark, {1: f"{prose(1)} {prose(900, 30)} {prose(2)}", 2: prose(2), 3: None})
    assert kept(corpus_pipeline.drop_contaminated(spark, table, root)) == {2, 3}


def test_whole_pipeline(spark, root):
    texts = {k: prose(k) for k in range(30)} | {30: prose(1) + " x", 31: f"{prose(31)} {prose(900, 30)}"}
    docs(spark, texts).write.parquet(f"{root}/documents.parquet")
    left = {r["doc_id"] for r in corpus_pipeline.run(spark, root).collect()}
    assert left and left <= set(range(30))
