"""From raw documents to token ids: select, deduplicate, cut repeats, mix and tokenize.

Each stage takes ``(spark, docs, folder)`` and works on all that the stage
before it kept.  Its result is written as Parquet and read again as the next
stage's input.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlens.llm.bpe import encode_texts
from wagerlens.llm.jaccard_join import group_texts
from wagerlens.llm.mixing import mix_sources
from wagerlens.llm.quality import select_quality
from wagerlens.llm.queries import default_ranks, table
from wagerlens.llm.repeats import remove_repeats
from wagerlens.llm.staging import written


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that read like those marked as good."""
    chosen = select_quality(docs, table(spark, folder, "labels"))
    return chosen.filter("selected").select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates (five-word shingles, Jaccard 0.8 or more).

    Rows that share a doc_id or have none count as documents of their own."""
    if docs.agg(F.count(F.lit(1)) == F.count_distinct("doc_id")).first()[0]:
        numbered = docs.withColumn("__row", F.col("doc_id"))
    else:
        numbered = written(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")
    groups = group_texts(numbered.select(F.col("__row").alias("doc_id"), "text"), width=5, percent=80)
    others = groups.filter("doc_id <> component_id").select(F.col("doc_id").alias("__row"))
    return numbered.join(written(others, "near-duplicates"), "__row", "left_anti").select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without passages that occur more than once; texts of which nothing is left are dropped.

    A character that a cut would leave incomplete is dropped whole."""
    cut = remove_repeats(docs, whole_characters=True)
    return (cut.filter("n_removed < n_bytes or n_bytes = 0")
            .withColumn("text", F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.col("remaining").cast("string")))
            .withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated to a mix that lifts small sources, in random order."""
    return mix_sources(docs).select(*docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, ready for training."""
    return encode_texts(docs, default_ranks()).select("doc_id", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("good documents", good_documents),
    ("one of each", one_of_each),
    ("without repeats", without_repeats),
    ("mixed", mixed),
    ("tokenized", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
