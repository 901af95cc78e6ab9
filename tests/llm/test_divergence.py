"""Source divergence against sums over every term, and the merge against a dense table."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from trendsmith.llm import divergence

TYPE = "text string, lang string, source string, value long, n long, term string"


def plain_divergence(docs, min_docs, top):
    """All result rows, from whole vocabularies and Python's whole numbers."""
    docs = [tuple(v or "" for v in d) for d in docs]
    rows = []
    for lang in {d[1] for d in docs}:
        found, seen = {}, Counter()
        for text, l, source in docs:
            if l == lang:
                low = "".join(c.lower() if c.isascii() else c for c in text)
                words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", low)
                found.setdefault(source, Counter()).update(words)
                seen.update(set(words))
        kept = [t for t, n in seen.items() if n >= min_docs]

        def share(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def price(p, q):
            return (p - q) ** 2 // (p + q)
        shares, all_ = {s: share(c) for s, c in found.items()}, share(sum(found.values(), Counter()))
        for source, p in shares.items():
            parts = {"pair": [(sum(price(p[t], q[t]) for t in kept), s) for s, q in shares.items() if s != source],
                     "term": [(price(p[t], all_[t]), t) for t in kept if found[source][t] and p[t] > all_[t]]}
            for part, items in parts.items():
                items.sort(key=lambda i: (-i[0], i[1].encode()))
                rows += [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(items, 1)
                         if part == "pair" or rank <= top]
    return sorted(rows)


def invented(n):
    draw = random.Random(2)
    words = ["the", "Öl", "über", "x", "Y", "é t", "don't", "a1b", "日本", "ZU", "zu", "ﬀ", "🙂"] + [f"w{chr(97 + i)}" for i in range(20)]
    docs = [(" ".join(draw.choices(words[:draw.randint(2, 33)], k=draw.randint(0, 60))), draw.choice(["en", "de", None]),
             draw.choice(["a", "a", "a", "b", "ö", "", None, "z"])) for _ in range(n)]
    # A group without words, a language with one source, and one without any kept term.
    return docs + [(None, "en", "empty"), ("12 34", "fr", "one"), ("seldom", "it", "p"), ("rare", "it", "q"), docs[0], docs[0]]


def test_equals_sums_over_all_terms(spark, monkeypatch):
    docs = invented(250)
    table = spark.createDataFrame([(*d, 1, 2, "x") for d in docs], TYPE).repartition(4)
    expected = plain_divergence(docs, 5, 4)
    assert len(expected) > 50
    assert sorted(map(tuple, divergence.source_divergence(table, 5, 4).collect())) == expected
    # Many small blocks, counts passed on early, and no broadcast.
    monkeypatch.setattr(divergence, "BLOCK", 4)
    monkeypatch.setattr("trendsmith.llm.common.BROADCAST_BYTES", 0)
    assert sorted(map(tuple, divergence.source_divergence(table, 5, 4).collect())) == expected


def test_no_rows(spark):
    assert divergence.source_divergence(spark.createDataFrame([], TYPE)).collect() == []


def test_merge_prices_shared_and_single_terms():
    draw = np.random.default_rng(3)
    for size in (0, 1, 40):
        ids = [np.sort(draw.choice(60, n, replace=False)) for n in (size, 20)]
        counts = [draw.integers(1, 9, len(i)) for i in ids]
        dense = np.zeros((2, 60), np.int64)
        for row, i, n in zip(dense, ids, counts):
            row[i] = n
        used = dense.any(axis=0)
        p, q = (divergence.shares(row[used], int(row.sum()), 60) for row in dense)
        expected = int(((p - q) ** 2 // (p + q)).sum()), int(used.sum())
        assert divergence.merge(*zip(ids, counts), tuple(map(int, dense.sum(axis=1))), 60) == expected


def test_shares_of_huge_counts_are_exact(spark):
    n, total, terms = 7 * 10**12 + 1, 9 * 10**15 // 1000, 10**6
    expected = 1 + 10**9 * (n + 2) // (total + 2 * terms)
    assert divergence.shares(np.array([n]), total, terms).tolist() == [expected]
    row = spark.range(1).select(divergence.share(*[F.lit(v).cast("long") for v in (n, total, terms)])).first()
    assert row[0] == expected
