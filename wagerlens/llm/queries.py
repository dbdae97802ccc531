"""Jobs over a folder of Parquet tables; each takes ``(spark, folder)`` and covers whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlens.llm.alignment import align_tokens
from wagerlens.llm.boilerplate import extract_articles
from wagerlens.llm.bpe import encode_texts, read_ranks
from wagerlens.llm.jaccard_join import group_texts
from wagerlens.llm.language_model import score_texts
from wagerlens.llm.mixing import mix_sources
from wagerlens.llm.near_vectors import near_vectors
from wagerlens.llm.quality import select_quality
from wagerlens.llm.repeats import remove_repeats
from wagerlens.llm.topk import top_inner_products
from wagerlens.llm.url_filter import judge_urls
from wagerlens.llm.warc import read_archive, write_archive
from wagerlens.llm.whitening import whiten
from wagerlens.session import run_folder

URL_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def select_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents read like the ones marked as good."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return select_quality(docs, table(spark, folder, "labels")).select("doc_id", "log_weight", "selected")


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of embeddings with equal labels and a cosine of 0.98 or more."""
    return near_vectors(table(spark, folder, "embeddings"), 0.98)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every whole text; one text in seven is left out of training."""
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7, F.lit(0))
    docs = table(spark, folder, "documents").select("doc_id", "text", fold.alias("fold"))
    return score_texts(docs, learn="fold <> 2", deleted="fold = 3").select(
        "doc_id", (F.col("fold") == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others."""
    vectors = table(spark, folder, "embeddings")
    return top_inner_products(vectors, vectors.filter("vec_id % 50 = 0"), 5, 256)


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's URL."""
    return judge_urls(table(spark, folder, "pages").select("page_id", "url", "html"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust")


def cut_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    return remove_repeats(table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("remaining", 256).alias("kept_sha256"))


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by a Jaccard similarity of 0.85 or more of their four-word shingles."""
    return group_texts(table(spark, folder, "documents"), width=4, percent=85)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and read every record back."""
    archive = run_folder(spark, "warc")
    write_archive(table(spark, folder, "pages"), archive)
    return read_archive(spark, archive).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents repeated to a mix that lifts small sources, in random order."""
    return mix_sources(table(spark, folder, "documents"))


def default_ranks() -> dict[bytes, int]:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every whole text, and the text decoded from them, as digests."""
    coded = encode_texts(table(spark, folder, "documents").select("doc_id", "text"), default_ranks(), decoded=True)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenizer_file(name: str) -> bytes:
    """A file of the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def align_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer overlap in every text."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"), digest=True).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four strongest principal components, one row per component."""
    white = whiten(table(spark, folder, "embeddings").select("vec_id", "embedding"))
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part")
    return white.select("vec_id", "n", "deviation", "identity_error", parts).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error")


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_articles(table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")
