"""The text operators applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendsmith.llm import (clustering, decontaminate, divergence, line_dedup, main_text, packing, quality, secrets,
                            simhash, substring_dedup, token_counts, url_filter, warc)
from trendsmith.llm.common import read
from trendsmith.session import new_run_dir


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold secrets, where, and of what kind."""
    found = secrets.secrets_in(read(spark, data_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"),
                        "spans", "n_random")


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and read the records back: payload, type and what a revisit refers to."""
    path = new_run_dir(spark, "archive")
    warc.write_archive(read(spark, data_dir, "pages"), path)
    return warc.read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def line_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of each document repeat an earlier line, and a digest of the text without them."""
    kept = line_dedup.remove_repeated_lines(read(spark, data_dir, "documents"))
    return kept.select("row.doc_id", "n_lines", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document by SimHash."""
    groups = simhash.near_duplicates(read(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in passages of 50 words that an earlier one has."""
    kept = substring_dedup.remove_repeats(read(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def tokens_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document, as the whole document is encoded."""
    return token_counts.section_tokens(read(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of each document and whether it passes the quality rules."""
    docs = read(spark, data_dir, "documents")
    return docs.select("doc_id", quality.quality(F.col("text")).alias("q")).select("doc_id", "q.*").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and of which."""
    found = decontaminate.find_passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to crawl each page, by rules for known hosts and a model of URLs for the rest."""
    pages = read(spark, data_dir, "pages")
    return url_filter.filter_urls(pages, url_filter.fit(url_filter.word_labels(pages)))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token sequences of 1,024 ids: where each piece of a document lies."""
    return packing.pack(read(spark, data_dir, "documents")).drop("ids")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page, without menus, adverts, comments and other surroundings."""
    pages = read(spark, data_dir, "pages").select("page_id", "url", main_text.main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which words set each source apart."""
    return divergence.source_divergence(read(spark, data_dir, "documents"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of each embedding, its distance to the centroid, and how tight the clusters are."""
    return clustering.cluster_vectors(clustering.whole_vectors(read(spark, data_dir, "embeddings")))
