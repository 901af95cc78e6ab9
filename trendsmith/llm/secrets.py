"""Secret scan: fixed formats, and random strings told apart by character models.

Passwords and keys in a known form are found by pattern. Others are long
random strings, which look unlike the names, words and numbers around them.
Two Markov models of adjacent characters, one of random strings and one of
ordinary identifiers, score each candidate by the mean log-likelihood ratio of
its character pairs, in the stretch where it is greatest: a key may be joined
to ordinary text, as in a path.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendsmith.llm.common import small_batches, split_words

# Known formats with the group and the least length that make a match a secret.
FORMATS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
)
KINDS = (*(kind for kind, *_ in FORMATS), "random")
# Runs that contain no match of the hex format long enough are passed over quickly.
_HEX = re.compile(r"[0-9a-f]{24,}")

# Characters of identifiers and keys; a candidate is a long run of them with letters and digits.
ALPHABET = string.ascii_letters + string.digits + "+/_=-"
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
GAP = r"[^A-Za-z0-9+/_=-]+"
# Words that could be keys by their form, as a candidate is.
KEY_LIKE = "^(?=.*[0-9])(?=.*[A-Za-z]).{20,}$"

# Mean log-likelihood ratio per character pair from which a candidate is random.
THRESHOLD = 1.6
# Characters of the stretch that is scored: the least length of a candidate.
STRETCH = 20
# Documents whose words serve as samples of ordinary identifiers, and generated random strings.
SAMPLE_DOCS = 2_000
SAMPLE_STRINGS = 4_000


def random_strings(n: int = SAMPLE_STRINGS, seed: int = 7) -> list[str]:
    """Made-up keys of 20 to 64 characters: hexadecimal of either case, base 62, base 64 and base 32 in turn."""
    draw = random.Random(seed)
    kinds = ("0123456789abcdef", string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/",
             "0123456789ABCDEF", string.ascii_uppercase + "234567")
    return ["".join(draw.choices(kinds[k % len(kinds)], k=draw.randint(20, 64))) for k in range(n)]


def labelled_samples(docs: DataFrame, sample: int = SAMPLE_DOCS) -> DataFrame:
    """Samples (text, label): generated random strings (1), and words and identifiers of about ``sample`` documents (0).

    The documents are chosen by hash, in every part of the table alike, and all
    are taken if there are fewer. Long hexadecimal words, and long words with letters
    and digits, are left out, as they may be secrets themselves. What identifiers of that
    form look like is taught by those built from the plain words.
    """
    spark = docs.sparkSession
    one_of = max(1, docs.count() // sample)
    chosen = docs.select("text").filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(one_of)) == 0)
    words = chosen.select(split_words("text", GAP).alias("words"))
    built = words.select(F.explode(identifiers(F.col("words"))).alias("text"), F.lit(0).alias("label"))
    words = words.select(F.explode("words").alias("text"))
    ordinary = words.filter(~F.col("text").rlike(f"[0-9a-f]{{24,}}|AKIA[A-Z0-9]{{16,}}|{KEY_LIKE}")).withColumn("label", F.lit(0))
    keys = spark.createDataFrame([(s, 1) for s in random_strings()], "text string, label int")
    return ordinary.unionByName(built).unionByName(keys)


def identifiers(words: Column) -> Column:
    """A path, a slug or a class name with a number from every three plain words in a row."""
    plain = F.filter(words, lambda w: w.rlike("^[A-Za-z]{2,12}$"))

    def build(i: Column) -> Column:
        three, number = F.slice(plain, 3 * i + 1, F.lit(3)), (i % 30).cast("string")
        return F.concat(F.when(i % 3 == 0, F.array_join(three, "/")).when(i % 3 == 1, F.concat(F.array_join(three, "-"), F.lit("-")))
                        .otherwise(F.array_join(F.transform(three, F.initcap), "")), number)
    return F.transform(F.sequence(F.lit(0), F.floor(F.size(plain) / 3).cast("int")), build)


def train(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratio (random over ordinary) of each pair of alphabet characters.

    ``samples`` has text and label (1 random, 0 ordinary). Pairs are counted in
    Spark; the counts are at most one row per label and pair. Each pair counts
    half an occurrence more than seen, so unseen ones stay finite.
    """
    pairs = samples.filter(F.length("text") > 1).select("label", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("text") - 1), lambda i: F.substring("text", i, F.lit(2)))).alias("pair"))
    known = pairs.filter(F.col("pair").rlike("^[A-Za-z0-9+/_=-]{2}$"))
    counts = np.full((2, len(ALPHABET), len(ALPHABET)), 0.5)
    for label, pair, n in known.groupBy("label", "pair").count().collect():
        counts[label, ALPHABET.index(pair[0]), ALPHABET.index(pair[1])] += n
    ordinary, keys = np.log(counts / counts.sum(axis=2, keepdims=True))
    return keys - ordinary


def score(text: str, ratios: np.ndarray) -> float:
    """The greatest mean ratio of any ``STRETCH`` characters in a row, or of all if there are fewer."""
    places = [ALPHABET.index(c) for c in text]
    sums = np.concatenate(([0], np.cumsum(ratios[places[:-1], places[1:]])))
    pairs = min(STRETCH, len(text)) - 1
    return float((sums[pairs:] - sums[:-pairs]).max() / pairs)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of secrets in a known format, in order."""
    found = []
    low = text.lower()
    for kind, (name, pattern, group, least) in enumerate(FORMATS):
        if name == "assign" and not any(k in low for k in ("passw", "secret", "token", "api")):
            continue
        if name == "hex" and not _HEX.search(text):
            continue
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if len(m[group]) >= least]
    return sorted(found)


def random_spans(text: str, known: list[tuple[int, int, int]], ratios: np.ndarray,
                 threshold: float = THRESHOLD) -> list[tuple[int, int, int]]:
    """Random-looking strings that do not overlap a known span; ``known`` is in order."""
    found = []
    # ``reach`` is where the known spans that start before the candidate's end have ended.
    passed = reach = 0
    for m in CANDIDATE.finditer(text):
        while passed < len(known) and known[passed][0] < m.end():
            reach = max(reach, known[passed][2])
            passed += 1
        run = m[0]
        if (reach <= m.start() and any(c.isdigit() for c in run) and any(c.isalpha() for c in run)
                and score(run, ratios) >= threshold):
            found.append((m.start(), KINDS.index("random"), m.end()))
    return found


def _join(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def scan(docs: DataFrame, ratios: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """Find secrets in every whole text of ``docs`` (doc_id, text).

    Returns one row per row: doc_id, the number of secrets of each known format
    (n_assign, n_access, n_hex) and of random strings (n_random), and the spans
    in a known format (base) and all spans, each as ``kind:start:end`` in code
    points, joined by commas in order. A null text counts as empty.
    """
    names = [*(f"n_{kind}" for kind in KINDS), "base", "spans"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                text = text or ""
                base = base_spans(text)
                spans = base + random_spans(text, base, ratios, threshold)
                kinds = [kind for _, kind, _ in spans]
                rows.append((*map(kinds.count, range(len(KINDS))), _join(base), _join(spans)))
            out = pd.DataFrame(rows, columns=names)
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64"))
            yield out

    schema = "doc_id long, " + ", ".join(f"n_{kind} long" for kind in KINDS) + ", base string, spans string"
    return small_batches(docs).select(F.col("doc_id").cast("long"), "text").mapInPandas(run, schema)


def secrets_in(docs: DataFrame) -> DataFrame:
    """Fit the character models on samples of ``docs`` and scan all of them."""
    return scan(docs, train(labelled_samples(docs)))
