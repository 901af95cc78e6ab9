"""Quality rules: text statistics and compression bands.

Repetitive text compresses far better than prose, random characters far
worse. Each document is compressed whole and in fixed chunks, and every ratio
(compressed over plain bytes) must lie inside the band for its length: short
texts compress less, so their band lies higher. Chunks catch a repetitive or
incompressible passage that the rest of a long document would hide.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

# Lowest and highest accepted ratio by plain length in bytes: (length below, lowest, highest).
BANDS = ((100, 0.35, 1.40), (200, 0.35, 1.25), (500, 0.35, 0.95), (1_000, 0.35, 0.80),
         (4_000, 0.30, 0.72), (16_000, 0.25, 0.68), (float("inf"), 0.20, 0.68))
CHUNK = 4_096
# Shortest last chunk judged on its own.
CHUNK_LEAST = 1_024
CHUNK_BAND = (0.20, 0.72)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"

RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, ratio double, kept boolean")


def repeated_words(words: list[bytes], size: int = REPEAT_WINDOW) -> int:
    """Number of words inside windows of ``size`` words that occur at least twice."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    windows = ids[:n]
    for k in range(1, size):
        _, windows = np.unique(windows * len(numbers) + ids[k:n + k], return_inverse=True)
    twice = np.bincount(windows)[windows] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += twice
    edges[size:] -= twice
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def in_bands(text: bytes, compress, bands=BANDS, chunk: int = CHUNK) -> tuple[float, bool]:
    """The ratio of the whole text, and whether it and every chunk lie in their bands."""
    if not text:
        return 0.0, False
    ratio = len(compress(text)) / len(text)
    low, high = next((lo, hi) for below, lo, hi in bands if len(text) < below)
    fits = low <= ratio <= high
    for start in range(0, len(text) if fits and len(text) > chunk else 0, chunk):
        part = text[start:start + chunk]
        if len(part) >= CHUNK_LEAST:
            fits = fits and CHUNK_BAND[0] <= len(compress(part)) / len(part) <= CHUNK_BAND[1]
    return ratio, fits


def judge(text: str | None, compress) -> tuple:
    text = text or ""
    plain = text.encode()
    words = plain.split()
    n = len(words)
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    repeats = repeated_words(words)
    failed = n < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * n
    ratio, fits = in_bands(plain, compress)
    return (n, len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeats, failed, ratio, fits and not failed)


@functools.cache
def _verdicts():
    @F.pandas_udf(RESULT)
    def verdicts(texts: pd.Series) -> pd.DataFrame:
        compress = zstandard.ZstdCompressor(level=3).compress
        names = [part.split()[0] for part in RESULT.split(", ")]
        return pd.DataFrame([judge(t, compress) for t in texts], columns=names)

    return verdicts


def quality(text: Column) -> Column:
    """A struct of text statistics and the verdict ``kept`` for each whole text.

    A null text counts as empty. An empty text fails, as does any of fewer
    than ten words. Each row is judged alone, so repeated rows get equal
    results and no other column matters.
    """
    return _verdicts()(text)
