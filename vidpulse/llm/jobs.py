"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm.collocations import collocations
from vidpulse.llm.decontamination import contaminated
from vidpulse.llm.divergence import source_divergence
from vidpulse.llm.language import identify, learn_profiles
from vidpulse.llm.lines import drop_repeated_lines
from vidpulse.llm.mixing import mix_plan
from vidpulse.llm.near_duplicates import near_duplicates
from vidpulse.llm.neighbours import nearest_neighbours
from vidpulse.llm.repeats import remove_repeats
from vidpulse.llm.secret_scan import scan_secrets
from vidpulse.llm.token_counts import count_tokens
from vidpulse.llm.warc import read_archives, write_archives
from vidpulse.session import spark_job, work_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


@spark_job
def predict_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    profiles = learn_profiles(docs.where("not held_out"))
    return identify(docs.select("doc_id", "text", "held_out"), profiles).select("doc_id", "held_out", "lang_pred", "score")


@spark_job
def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How often each document goes into the mix, and the words it adds."""
    plan = mix_plan(table(spark, root, "documents").select("doc_id", "text", "source"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


@spark_job
def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, with a digest of the strong ones."""
    found = scan_secrets(table(spark, root, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


@spark_job
def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document, and where those over the context length must be cut."""
    return count_tokens(table(spark, root, "documents"), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


@spark_job
def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages that occur elsewhere, as a digest."""
    kept = remove_repeats(table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


@spark_job
def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicates(table(spark, root, "documents"), shingle=3, percent=90)


@spark_job
def drop_corpus_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that an earlier line of the corpus already holds."""
    kept = drop_repeated_lines(table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_removed", "text")


@spark_job
def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, also with other numbers or names."""
    return contaminated(table(spark, root, "documents"), table(spark, root, "benchmark"))


@spark_job
def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_neighbours(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


@spark_job
def compare_sources(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set each one off."""
    return source_divergence(table(spark, root, "documents")).select("lang", "source", "part", "item", "value", "rank")


@spark_job
def mine_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words go together most."""
    return collocations(table(spark, root, "documents"))


@spark_job
def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as WARC archives, and report every record as it reads back."""
    archives = f"{work_dir(spark, 'archives')}/warc"
    write_archives(table(spark, root, "pages"), archives)
    return read_archives(spark, archives, with_html=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
