"""How far the vocabularies of text sources lie apart.

Words are counted once per (language, source). Then every pair of sources of a
language is one small piece of work: their sorted (term, count) arrays are
merged by searching the shorter one in the longer, which prices the terms that
both use, those that only one uses and those that neither uses. The arrays are
cut into blocks of terms, so a piece stays small however large the
vocabulary is. All arithmetic is on whole numbers, so results are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendsmith.llm.common import sized, small_batches, stored

MIN_DOCS = 10
TOP = 10
WHOLE = 1_000_000_000
# A pair's work is done in blocks of about this many terms.
BLOCK = 1 << 15
# Counts held in a worker before they are passed on.
HELD = 1 << 19

GROUP = ["lang", "source"]

# Everything up to '@' and the signs between and after the letters part words; only A-Z change case.
_PARTS = bytes(c for c in range(128) if not chr(c).isalpha())
WORDS = bytes.maketrans(_PARTS + b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b" " * len(_PARTS) + b"abcdefghijklmnopqrstuvwxyz")


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORDS).split()


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts and document counts per group and term, summed over many documents.

    Each group also gets a row without a term, so that one without words is not lost.
    """
    counts, docs = {}, {}

    def drain() -> pd.DataFrame:
        rows = [(*group, None, 0, 0) for group in counts]
        rows += [(*group, term.decode(), n, docs[group][term]) for group, found in counts.items() for term, n in found.items()]
        counts.clear()
        docs.clear()
        return pd.DataFrame(rows, columns=["lang", "source", "term", "n", "docs"])

    for batch in batches:
        for text, lang, source in zip(batch["text"], batch["lang"], batch["source"]):
            found = Counter(terms_of(text))
            counts.setdefault((lang, source), Counter()).update(found)
            docs.setdefault((lang, source), Counter()).update(found.keys())
        if sum(map(len, counts.values())) > HELD:
            yield drain()
    if counts:
        yield drain()


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences and documents per group; one row per group has a null term."""
    texts = small_batches(docs).select("text", *[F.coalesce(c, F.lit("")).alias(c) for c in GROUP])
    partial = texts.mapInPandas(_count, "lang string, source string, term string, n long, docs long")
    return partial.groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: Column, total: Column, terms: Column) -> Column:
    """A term's share of all occurrences in billionths: 1 + floor(10^9 * (n + 2) / (total + 2 * terms))."""
    above = (n + 2).cast("decimal(20,0)") * F.lit(WHOLE)
    return 1 + F.call_function("div", above, F.greatest(total + 2 * terms, F.lit(1)).cast("decimal(20,0)"))


def price(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def shares(n: np.ndarray, total: int, terms: int) -> np.ndarray:
    """``share`` for numpy: long division in steps of a thousand, so that no product outgrows a long."""
    below = max(total + 2 * terms, 1)
    whole, rest = np.zeros_like(n), n + 2
    for _ in range(3):
        rest = rest * 1000
        whole, rest = whole * 1000 + rest // below, rest % below
    return whole + 1


def merge(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], totals: tuple[int, int],
          terms: int) -> tuple[int, int]:
    """The price of all terms in at least one of two arrays (sorted ids, counts), and how many those are."""
    if len(a[0]) > len(b[0]):
        a, b, totals = b, a, totals[::-1]
    none = np.zeros(1, np.int64)
    p, q = shares(a[1], totals[0], terms), shares(none, totals[1], terms).repeat(len(a[0]))
    other, alone = shares(b[1], totals[1], terms), shares(none, totals[0], terms)[0]
    at = np.searchsorted(b[0], a[0])
    both = np.flatnonzero(b[0][np.minimum(at, len(b[0]) - 1)] == a[0]) if len(b[0]) else np.empty(0, np.int64)
    q[both] = other[at[both]]
    only = np.ones(len(b[0]), bool)
    only[at[both]] = False
    value = ((p - q) ** 2 // (p + q)).sum() + ((other[only] - alone) ** 2 // (other[only] + alone)).sum()
    return int(value), len(a[0]) + len(b[0]) - len(both)


def _merge_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def array(ids, counts):
        return (np.empty(0, np.int64),) * 2 if ids is None else (np.asarray(ids), np.asarray(counts))

    for batch in batches:
        found = [merge(array(r.ids, r.counts), array(r.ids_b, r.counts_b), (r.total, r.total_b), r.terms)
                 for r in batch.itertuples()]
        keys = batch[["lang", "source", "item"]]
        yield keys.assign(value=[v for v, _ in found], used=[n for _, n in found])


def _pairs(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every two sources of a language, each pair once."""
    entries = F.array_sort(F.collect_list(F.struct("id", "n")))
    arrays = kept.groupBy(*GROUP, "block").agg(entries.alias("e")).select(
        *GROUP, "block", F.col("e.id").alias("ids"), F.col("e.n").alias("counts"))
    arrays = sized(arrays)
    other = groups.select("lang", F.col("source").alias("item"), F.col("total").alias("total_b"))
    pairs = groups.join(other, "lang").filter(F.col("source") < F.col("item"))
    pieces = pairs.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    second = arrays.select("lang", F.col("source").alias("item"), "block", F.col("ids").alias("ids_b"),
                           F.col("counts").alias("counts_b"))
    pieces = pieces.join(arrays, [*GROUP, "block"], "left").join(second, ["lang", "item", "block"], "left")
    merged = pieces.select("lang", "source", "item", "total", "total_b", "terms", "ids", "counts", "ids_b", "counts_b").mapInPandas(
        _merge_pairs, "lang string, source string, item string, value long, used long")
    found = merged.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"), F.sum("used").alias("used"))
    none = F.lit(0).cast("long")
    absent = price(share(none, F.col("total"), F.col("terms")), share(none, F.col("total_b"), F.col("terms")))
    return found.join(pairs, ["lang", "source", "item"]).select(
        "lang", "source", "item", (F.col("value") + (F.col("terms") - F.col("used")) * absent).alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP) -> DataFrame:
    """How far the sources of ``docs`` (text, lang, source) differ in their words, language by language.

    Compared are the terms that at least ``min_docs`` documents of a language
    hold. Returns lang, source, part, item, value and rank. Part 'pair': how far
    the source lies from each other source (item) of the language. Part 'term':
    the ``top`` terms that the source uses more than its language does. Ranks
    start at the greatest value; ties go by item.

    Nulls count as empty strings. A source without words is compared like any
    other. A language with a single source has no pairs, and no rows give no rows.
    """
    counts = stored(term_counts(docs))
    words = counts.filter("term is not null")
    vocabulary = words.groupBy("lang", "term").agg(F.sum("n").alias("all"), F.sum("docs").alias("docs")).filter(
        F.col("docs") >= min_docs)
    vocabulary = sized(vocabulary.select("lang", "term", "all", F.monotonically_increasing_id().alias("id")))
    languages = vocabulary.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all").alias("lang_total"))
    languages = counts.select("lang").distinct().join(languages, "lang", "left").na.fill(0)
    languages = sized(languages.withColumn("blocks", 1 + F.call_function("div", F.col("terms"), F.lit(BLOCK))))
    block = F.pmod(F.xxhash64("term"), F.col("blocks"))
    kept = stored(words.join(vocabulary, ["lang", "term"]).join(languages, "lang").select(
        *GROUP, "term", "id", "n", "all", block.alias("block")))
    totals = kept.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    groups = sized(counts.filter("term is null").select(*GROUP).join(totals, GROUP, "left").na.fill(0, ["total"])
                   .join(languages, "lang"))

    pairs = stored(_pairs(kept, groups))
    pairs = pairs.unionByName(pairs.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    p = share(F.col("n"), F.col("total"), F.col("terms"))
    q = share(F.col("all"), F.col("lang_total"), F.col("terms"))
    terms = (kept.join(groups, GROUP).select(*GROUP, F.col("term").alias("item"), p.alias("p"), q.alias("q"))
             .filter("p > q").select(*GROUP, "item", price(F.col("p"), F.col("q")).alias("value")))
    order = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("rank", order).withColumn("part", F.lit("pair")).select(columns).unionByName(
        terms.withColumn("rank", order).filter(F.col("rank") <= top).withColumn("part", F.lit("term")).select(columns)))
