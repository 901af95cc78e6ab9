"""SimHash near-duplicates: tiled exact comparison of all fingerprints.

Distinct fingerprints are sorted by the bit counts of their four quarters and
cut into tiles. Two fingerprints differ in at least as many bits as the counts
of their quarters do, so a pair of tiles whose counts lie further apart than
the radius holds no link and is skipped. The remaining pairs are compared
whole, with numpy exclusive-or and bit counts. A group of near copies is
reported as a spanning forest, never as all its pairs.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendsmith.llm.common import order_id, row_key, shown_id, sized, small_batches, stored
from trendsmith.llm.components import components

SHINGLE = 4
RADIUS = 4
SEED = 42
TILE = 16_384
# Within a pair of tiles, runs of this many fingerprints are skipped or compared together.
RUN = 512
QUARTERS = tuple(0xFFFF << shift for shift in (48, 32, 16, 0))


def fingerprint_of(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64-bit fingerprint: a bit is set if over half the shingle hashes have it."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    stops = ends[min(shingle, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, stops)], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


@functools.cache
def _fingerprints(shingle: int):
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle) for t in texts], dtype="int64")

    return fingerprints


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    return _fingerprints(shingle)(text)


def _quarter_counts(prints: np.ndarray) -> np.ndarray:
    return np.stack([np.bitwise_count(prints & np.uint64(q)) for q in QUARTERS], axis=1).astype(np.int16)


def _tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut sorted fingerprints into tiles with the least and greatest counts of each quarter."""
    held = np.empty(0, np.uint64)

    def tile(prints: np.ndarray) -> pd.DataFrame:
        counts = _quarter_counts(prints)
        # A tile is named by its first fingerprint, which no other tile holds.
        return pd.DataFrame({"tile": [int(prints[:1].view(np.int64)[0])], "low": [counts.min(axis=0).tolist()],
                             "high": [counts.max(axis=0).tolist()], "prints": [prints.tobytes()]})

    for batch in batches:
        held = np.concatenate((held, batch["fp"].to_numpy(np.int64).view(np.uint64)))
        while len(held) >= TILE:
            yield tile(held[:TILE])
            held = held[TILE:]
    if len(held):
        yield tile(held)


def _gaps(low: np.ndarray, high: np.ndarray, other_low: np.ndarray, other_high: np.ndarray) -> np.ndarray:
    """Least possible bit difference between each run of one tile and each of the other."""
    apart = np.maximum(other_low[None] - high[:, None], low[:, None] - other_high[None])
    return np.maximum(apart, 0).sum(axis=2)


def _join(root: np.ndarray, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Merge the groups of linked nodes; ``root`` maps each node to the least node of its group."""
    while True:
        ru, rv = root[u], root[v]
        open_ = ru != rv
        if not open_.any():
            return root
        u, v, ru, rv = u[open_], v[open_], ru[open_], rv[open_]
        np.minimum.at(root, np.maximum(ru, rv), np.minimum(ru, rv))
        while not np.array_equal(root[root], root):
            root = root[root]


def links(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links between two tiles (or within one)."""
    nodes, place = np.unique(np.concatenate((a, b)), return_inverse=True)
    place_a, place_b = place[:len(a)], place[len(a):]
    root = np.arange(len(nodes))

    def runs(prints):
        counts, at = _quarter_counts(prints), np.arange(0, len(prints), RUN)
        return np.minimum.reduceat(counts, at), np.maximum.reduceat(counts, at)

    for i, j in zip(*np.nonzero(_gaps(*runs(a), *runs(b)) <= radius)):
        i, j = i * RUN, j * RUN
        near = np.bitwise_count(a[i:i + RUN, None] ^ b[None, j:j + RUN]) <= radius
        row, column = np.nonzero(near)
        if len(row):
            root = _join(root, place_a[i + row], place_b[j + column])
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[moved], nodes[root[moved]]


def _compare(radius: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a, b in zip(batch["a"], batch["b"]):
                u, v = links(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), radius)
                yield pd.DataFrame({"u": u.view(np.int64), "v": v.view(np.int64)})

    return run


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (u, v) that connect all distinct fingerprints (fp: long) within ``radius`` bits."""
    quarters = [F.bit_count(F.shiftrightunsigned("fp", shift).bitwiseAND(0xFFFF)) for shift in (48, 32, 16, 0)]
    ordered = prints.select("fp").repartitionByRange(*quarters, "fp").sortWithinPartitions(*quarters, "fp")
    tiles = stored(ordered.mapInPandas(_tiles, "tile long, low array<int>, high array<int>, prints binary"))
    # Tiles meet on the count of the first quarter, then the other quarters thin them out.
    one = tiles.select(F.col("tile").alias("one"), F.col("low").alias("low1"), F.col("high").alias("high1"),
                       F.explode(F.sequence(F.col("low")[0], F.col("high")[0])).alias("count"))
    other = tiles.select(F.col("tile").alias("other"), "low", "high", F.explode(
        F.sequence(F.col("low")[0] - radius, F.col("high")[0] + radius)).alias("count"))
    apart = sum(F.greatest(F.col("low")[q] - F.col("high1")[q], F.col("low1")[q] - F.col("high")[q], F.lit(0))
                for q in range(len(QUARTERS)))
    pairs = (one.join(other, "count").filter(F.col("one") <= F.col("other")).filter(apart <= radius)
             .select("one", "other").distinct())
    held = (pairs.join(tiles.select(F.col("tile").alias("one"), F.col("prints").alias("a")), "one")
            .join(tiles.select(F.col("tile").alias("other"), F.col("prints").alias("b")), "other"))
    return held.select("a", "b").mapInPandas(_compare(radius), "u long, v long")


def _groups(docs: DataFrame, key: Column, shingle: int, radius: int) -> DataFrame:
    """The key of each row (doc), its fingerprint (fp), and the least key of its group (first)."""
    rows = stored(small_batches(docs).select(key.alias("doc"), fingerprint(F.col("text"), shingle).alias("fp")))
    prints = stored(rows.groupBy("fp").agg(F.min("doc").alias("first")))
    roots = components(near_links(prints, radius)).withColumnRenamed("node", "fp")
    classes = stored(prints.join(roots, "fp", "left").select("fp", "first", F.coalesce("root", "fp").alias("root")))
    # Stored before it is joined, so that Spark can split the join of a very large group.
    smallest = sized(classes.groupBy("root").agg(F.min("first").alias("first")))
    return rows.join(classes.select("fp", "root").join(smallest, "root").select("fp", "first"), "fp")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose fingerprints link up.

    Returns one row per input row: doc_id, fp (the fingerprint as a signed
    long) and component_id, the smallest doc_id that a chain of links reaches.
    A text without words, null included, has fingerprint zero and links like
    any other. A null doc_id counts as the greatest; no rows give no rows.
    """
    groups = _groups(docs, order_id("doc_id"), shingle, radius)
    return groups.select(shown_id("doc").alias("doc_id"), "fp", shown_id("first").alias("component_id"))


def keep_first(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one document, that of the smallest doc_id, left of each group.

    Rows equal in both doc_id and text, null included, stay or go together.
    """
    copies = _groups(docs, row_key(), shingle, radius).filter(F.col("doc") != F.col("first"))
    copies = sized(copies.select(F.col("doc").alias("_copy")).distinct())
    return docs.join(copies, row_key() == F.col("_copy"), "left_anti")
