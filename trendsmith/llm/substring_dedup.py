"""Substring deduplication by Rabin-Karp hashes of all fixed-length windows.

Each window of consecutive words gets a polynomial hash. Spark brings equal
windows of different documents together and finds the first document that has
them; in all later ones the window goes. Overlapping windows merge into
maximal intervals before the words are cut out.

Few windows repeat, so most need no shuffle. The least hash among the shorter
windows inside a window is its anchor. Equal windows have equal anchors, and
neighbouring windows mostly share one, so a document has about sixteen times
fewer anchors than windows. Anchors are counted first, and only windows whose
anchor occurs in several documents go on.

Tasks settle what they can see themselves: of the documents at hand with a
window, all but the first lose it whatever other tasks hold. So only one
document per window and batch is shuffled by hash, and a passage that a third
of all documents share does not pile up in one task. Equal 64-bit hashes count
as equal windows.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendsmith.llm.common import order_id, shown_id, sized, small_batches, stored

WINDOW = 50
# Windows that a task holds before it settles them.
HELD = 1 << 20

# An odd base has an inverse modulo 2**64, so window hashes follow from prefix sums.
BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 1 << 64)


@functools.lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def window_hashes(words: list[bytes], size: int) -> np.ndarray:
    """Rabin-Karp hash of every window of ``size`` words, modulo 2**64."""
    n = len(words) - size + 1
    if n < 1:
        return np.empty(0, np.uint64)
    digest = xxhash.xxh64_intdigest
    values = np.fromiter(map(digest, words), np.uint64, len(words))
    room = 1 << max(16, (len(words) - 1).bit_length())
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * _powers(BASE, room)[:len(words)], dtype=np.uint64)))
    return (sums[size:] - sums[:n]) * _powers(_INVERSE, room)[:n]


def window_anchors(words: list[bytes], size: int) -> np.ndarray:
    """For every window of ``size`` words, the least hash of the shorter windows inside it."""
    short = max(1, 2 * size // 5)
    least, covered, wanted = window_hashes(words, short), 1, size - short + 1
    while covered < wanted and len(least):
        step = min(covered, wanted - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    return least.view(np.int64)


def merge(docs: np.ndarray, digests: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Maximal intervals (doc, digest, start, stop) covered by windows of ``size`` words."""
    order = np.lexsort((starts, digests, docs))
    docs, digests, starts = docs[order], digests[order], starts[order]
    fresh = np.ones(len(docs), bool)
    fresh[1:] = (docs[1:] != docs[:-1]) | (digests[1:] != digests[:-1]) | (starts[1:] > starts[:-1] + size)
    last = np.append(np.flatnonzero(fresh)[1:] - 1, len(docs) - 1)[:np.count_nonzero(fresh)]
    return docs[fresh], digests[fresh], starts[fresh], starts[last] + size


def _settle(hashes: np.ndarray, docs: np.ndarray, digests: np.ndarray, starts: np.ndarray,
            size: int) -> Iterator[pd.DataFrame]:
    order = np.lexsort((docs, hashes))
    hashes, docs, digests, starts = hashes[order], docs[order], digests[order], starts[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = hashes[1:] != hashes[:-1]
    later = docs > docs[np.flatnonzero(fresh)][np.cumsum(fresh) - 1]
    doc, digest, start, stop = merge(docs[later], digests[later], starts[later], size)
    yield pd.DataFrame({"key": digest, "doc": doc, "digest": digest, "start": start, "stop": stop})
    rest = ~later
    yield pd.DataFrame({"key": hashes[rest].view(np.int64), "doc": docs[rest], "digest": digests[rest], "start": starts[rest],
                        "stop": np.zeros(np.count_nonzero(rest), np.int32)})


def _anchors(size: int):
    """Runs of neighbouring windows with the same anchor: the first starts at ``start``, the last before ``stop``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs = []
            for doc, digest, text in zip(batch["doc"], batch["digest"], batch["text"]):
                anchors = window_anchors((text or "").encode().split(), size)
                if len(anchors):
                    edges = np.flatnonzero(np.diff(anchors)) + 1
                    start = np.concatenate(([0], edges))
                    runs.append((anchors[start], np.full(len(start), doc, np.int64), np.full(len(start), digest, np.int64),
                                 start, np.append(edges, len(anchors))))
            if runs:
                yield pd.DataFrame(dict(zip(("anchor", "doc", "digest", "start", "stop"), map(np.concatenate, zip(*runs)))))

    return run


@functools.cache
def _union():
    @F.pandas_udf("start array<int>, stop array<int>")
    def union(starts: pd.Series, stops: pd.Series) -> pd.DataFrame:
        rows = []
        for start, stop in zip(starts, stops):
            order = np.argsort(start, kind="stable")
            start, reach = start[order], np.maximum.accumulate(stop[order])
            first = np.concatenate(([True], start[1:] > reach[:-1]))
            rows.append((start[first], reach[np.append(first[1:], True)]))
        return pd.DataFrame(rows, columns=["start", "stop"])

    return union


def _intervals(rows: DataFrame) -> DataFrame:
    """Per text the maximal intervals that its intervals (doc, digest, start, stop) make up, as two arrays."""
    held = rows.groupBy("doc", "digest").agg(F.collect_list(F.struct("start", "stop")).alias("held"))
    return (held.select("doc", "digest", _union()("held.start", "held.stop").alias("one"))
            .select("doc", "digest", "one.*"))


def _windows(size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple] = []
        total = 0

        def settle():
            return _settle(*(np.concatenate(c) for c in zip(*held)), size)

        for batch in batches:
            for doc, digest, text, first, last in zip(*(batch[c] for c in ("doc", "digest", "text", "start", "stop"))):
                starts = np.concatenate([np.arange(a, b, dtype=np.int32) for a, b in zip(first, last)])
                hashes = window_hashes((text or "").encode().split(), size)[starts]
                held.append((hashes, np.full(len(starts), doc, np.int64), np.full(len(starts), digest, np.int64), starts))
                total += len(starts)
                if total >= HELD:
                    yield from settle()
                    held, total = [], 0
        if held:
            yield from settle()

    return run


@functools.cache
def _cut():
    @F.pandas_udf("n_words long, n_removed long, text string")
    def cut(texts: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.DataFrame:
        rows = []
        for text, start, stop in zip(texts, starts, stops):
            words = (text or "").encode().split()
            if start is None:
                rows.append((len(words), 0, b" ".join(words).decode()))
                continue
            stays = np.ones(len(words), bool)
            for a, b in zip(start, stop):
                stays[a:b] = False
            kept = np.flatnonzero(stays)
            rows.append((len(words), len(words) - len(kept), b" ".join([words[k] for k in kept]).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "text"])

    return cut


def _keyed(docs: DataFrame) -> DataFrame:
    """Texts with their order (doc) and a digest that tells those of equal or no doc_id apart."""
    return docs.select(order_id("doc_id").alias("doc"), F.xxhash64("text").alias("digest"), "text")


def repeated_intervals(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """Per text (doc, digest) the intervals of words [start, stop) that an earlier document has."""
    rows = _keyed(small_batches(docs))
    anchors = stored(rows.mapInPandas(_anchors(size), "anchor long, doc long, digest long, start int, stop int"))
    # Stored before the join, so that Spark can split the join of an anchor that very many documents share.
    shared = sized(anchors.groupBy("anchor").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
                   .filter("first < last").select("anchor"))
    asked = _intervals(anchors.join(shared, "anchor"))
    windows = rows.join(sized(asked), ["doc", "digest"]).mapInPandas(
        _windows(size), "key long, doc long, digest long, start int, stop int")
    settled = F.col("stop") > 0
    same = Window.partitionBy("key", settled)
    gone = (windows.withColumn("first", F.min("doc").over(same)).filter(settled | (F.col("first") < F.col("doc")))
            .select("doc", "digest", "start", F.when(settled, F.col("stop")).otherwise(F.col("start") + size).alias("stop")))
    return _intervals(gone)


def remove_repeats(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """Remove passages of ``size`` words or more that also start in a document with a smaller doc_id.

    Returns one row per row of ``docs`` (doc_id, text): doc_id, n_words,
    n_removed and text, the kept words joined by single spaces. Windows are
    judged on the input, not on what is left. Null texts have no words, and
    texts shorter than a window stay. None of several rows with equal doc_id is
    earlier, so they keep what only they share; a null doc_id counts as the
    greatest.
    """
    gone = sized(repeated_intervals(docs, size))
    rows = _keyed(docs).join(gone, ["doc", "digest"], "left")
    return (rows.select("doc", _cut()("text", "start", "stop").alias("cut"))
            .select(shown_id("doc").alias("doc_id"), "cut.*"))
