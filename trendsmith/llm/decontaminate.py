"""Benchmark decontamination: find test passages in training documents.

The word sequences of all benchmark items form a hash set. Documents are
scanned once against it; only those with a hash hit are looked at again, window
by window, where the words themselves must agree. The set is broadcast after
its size was measured, and joined by a shuffle if it is too large for that.

The scan need not hash every window: ten words in a row always hold six that
start at a multiple of five, so these are enough to miss no window.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendsmith.llm.common import bind, row_key, shown_id, sized, split_words, stored

WINDOW = 10

# Words are runs of ASCII letters, digits and all characters beyond ASCII; letters A-Z count as a-z.
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    plain = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return split_words(plain, _GAP)


def _windows(words: Column, length: int, step: int = 1) -> Column:
    """Each run of ``length`` words that starts at a multiple of ``step``, as (start, window)."""
    last = F.size(words) - length
    starts = F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(step))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.struct(i.alias("start"), F.slice(words, i + 1, F.lit(length)).alias("window")))


def _hashes(words: Column, length: int, step: int = 1) -> Column:
    return F.transform(_windows(words, length, step), lambda run: F.xxhash64(run["window"]))


def _probe(length: int) -> tuple[int, int]:
    """(words, step) of the runs of which every window of ``length`` words holds one whole."""
    step = max(1, length // 2)
    return length - step + 1, step


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows of the items (item_id, text): hash, length, words and the items that have them."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), _words(F.col("text")).alias("words"))
    length = F.least(F.size("words"), F.lit(WINDOW))
    start = F.explode(F.sequence(F.lit(1), F.size("words") - length + 1))
    windows = (items.filter(F.size("words") > 0).select("item", "words", length.alias("length"), start.alias("start"))
               .select("item", "length", F.slice("words", F.col("start"), F.col("length")).alias("window")))
    return (windows.groupBy("length", "window").agg(F.collect_set("item").alias("items"))
            .withColumn("hash", F.xxhash64("window")))


def _passages(docs: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` by key (doc), and n_hit and items of those that hold a passage."""
    known = stored(benchmark_windows(benchmark))
    # At most ten rows: windows are no longer than that.
    lengths = [row["length"] for row in known.select("length").distinct().collect()]
    rows = docs.select(row_key().alias("doc"), "text")
    lengths = lengths or [WINDOW]
    # Probes of all lengths are looked up in one pass over the texts.
    probes = F.flatten(F.array(*[F.when(F.col("length") == n, _hashes(F.col("window"), _probe(n)[0])).otherwise(
        F.array().cast("array<bigint>")) for n in lengths]))
    runs = bind(_words(F.col("text")), lambda words: F.flatten(F.array(*[
        _hashes(words, *probe) for probe in sorted(set(map(_probe, lengths)))])))
    suspects = (rows.select("doc", F.explode(runs).alias("hash"))
                .join(sized(known.select(F.explode(probes).alias("hash")).distinct()), "hash").select("doc"))
    again = rows.join(sized(suspects.distinct()), "doc").select("doc", _words(F.col("text")).alias("words"))
    windows = F.flatten(F.array(*[_windows(F.col("words"), length) for length in lengths]))
    found = (again.select("doc", F.explode(windows).alias("found")).select("doc", "found.*")
             .withColumn("hash", F.xxhash64("window")).join(sized(known), ["hash", "window"]))
    hits = found.groupBy("doc").agg(
        F.collect_set(F.struct("start", "length")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))
    return rows, sized(hits.select("doc", F.size(F.array_distinct(covered)).cast("long").alias("n_hit"), "items"))


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Search ``docs`` (doc_id, text) for passages of ``benchmark`` (item_id, text).

    A window is ten consecutive words of an item; a shorter item is one window.
    Returns one row per document row: doc_id, n_words, n_hit (words inside any
    occurrence of a window), and items (ids of the items found, sorted as
    strings). Null texts have no words, and an empty benchmark hits nothing.
    Items without an id mark words but are not listed.
    """
    rows, hits = _passages(docs, benchmark)
    return (rows.select("doc", F.size(split_words(F.coalesce("text", F.lit("")), _GAP)).cast("long").alias("n_words"))
            .join(hits, "doc", "left")
            .select(shown_id("doc.id").alias("doc_id"), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a passage of ``benchmark``."""
    _, hits = _passages(docs, benchmark)
    return docs.join(hits.select(F.col("doc").alias("_hit")), row_key() == F.col("_hit"), "left_anti")
