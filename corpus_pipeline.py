"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and works on all that the one before
it kept. ``run`` writes the result of every stage as Parquet and reads it back,
so a lost executor never sends the work further back than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendsmith.llm import decontaminate, line_dedup, packing, quality, simhash
from trendsmith.llm.common import read, small_batches, stored


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return small_batches(docs).filter(quality.quality(F.col("text"))["kept"])


def line_deduplication(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take repeated lines out of the texts; documents with nothing new left go."""
    kept = line_dedup.remove_repeated_lines(docs).filter(~F.col("all_gone"))
    new = {"text": F.when(F.col("n_removed") > 0, F.col("text")).otherwise(F.col("row.text")),
           "n_chars": F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("row.n_chars"))}
    return kept.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def near_deduplication(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_first(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontaminate.remove_contaminated(docs, read(spark, data_dir, "benchmark"))


def sequence_packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_deduplication", line_deduplication),
    ("near_deduplication", near_deduplication),
    ("benchmark_decontamination", benchmark_decontamination),
    ("sequence_packing", sequence_packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order over the documents of a data folder."""
    docs = read(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
