"""Clean a corpus of documents for training, one stage after another.

Each stage takes ``(spark, docs, root)``, where ``docs`` has the columns of the ``documents``
table and ``root`` is the folder of tables, and returns what is left. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm.common import stored
from vidpulse.llm.decontamination import contaminated
from vidpulse.llm.language import UNDETERMINED, identify, learn_profiles
from vidpulse.llm.lines import drop_repeated_lines
from vidpulse.llm.mixing import emit_mix, mix_plan
from vidpulse.llm.near_duplicates import near_duplicates

#: Texts in a known language, even short or noisy ones, score well above this.
LEAST_LANGUAGE_SCORE = 0.25


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without letters, and those that are like no language of the corpus.

    Languages are learned from the labels of the documents. Without any label, all documents stay.
    """
    profiles = learn_profiles(docs)
    if not profiles:
        return docs
    found = identify(docs, profiles)
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop lines that an earlier line repeats, and documents of which nothing is left."""
    left = drop_repeated_lines(docs).where("n_removed = 0 or trim(text) != ''")
    changed = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    copies = near_duplicates(docs).where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(stored(copies, "copies"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold items of the benchmark, other than such as anyone may write."""
    leaks = contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet")).where("telling").select("doc_id").distinct()
    return docs.join(stored(leaks, "leaks"), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or thin out the documents so that each source has its share of words."""
    return emit_mix(mix_plan(docs))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_lines),
    ("near-duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table, each stored before the next one reads it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name}")
    return docs
