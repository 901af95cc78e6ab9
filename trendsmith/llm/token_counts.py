"""Token counts per section, by offsets of whole encoded documents.

Encoding sections one by one gives other tokens than the document has, since
tokens may span a boundary. Here each document is encoded once, every token
gets its place in the text, and the places are matched with the sections.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendsmith.llm.common import small_batches
from trendsmith.llm.tokenizer import default_folder, load

_SCHEMA = "doc_id long, section int, start long, stop long, n_tokens long, n_crossing long, doc_tokens long"


def line_starts(text: bytes) -> np.ndarray:
    """Byte offsets at which the lines of a text start; a line keeps its line feed."""
    feeds = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return np.concatenate(([0], feeds[feeds < len(text)]))


def attribute(lengths: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens per section, and how many of them reach into a later section.

    A token belongs to the section that holds its first byte.
    """
    stops = np.cumsum(lengths)
    first = np.searchsorted(starts, stops - lengths, "right") - 1
    last = np.searchsorted(starts, stops - 1, "right") - 1
    return np.bincount(first, minlength=len(starts)), np.bincount(first[last > first], minlength=len(starts))


def _count(folder: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, sizes = load(folder)
        for batch in batches:
            parts = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                plain = (text or "").encode()
                tokens = sizes[np.array(encode(text or ""), np.int64)]
                starts = line_starts(plain)
                owned, crossing = attribute(tokens, starts)
                # Places are given in characters: bytes that do not continue a character.
                chars = np.concatenate(([0], np.cumsum((np.frombuffer(plain, np.uint8) & 0xC0) != 0x80)))
                edges = chars[np.append(starts, len(plain))]
                parts.append(pd.DataFrame({
                    "doc_id": pd.array([doc_id] * len(starts), "Int64"), "section": np.arange(len(starts)),
                    "start": edges[:-1], "stop": edges[1:], "n_tokens": owned, "n_crossing": crossing,
                    "doc_tokens": len(tokens)}))
            if parts:
                yield pd.concat(parts)

    return run


def section_tokens(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Tokens of each line of ``docs`` (doc_id, text), as the whole document is encoded.

    One row per line with its place in characters. A token that crosses a
    boundary counts for the line it starts in (``n_crossing`` tells how many
    do), so the lines of a document add up to ``doc_tokens``. A null or empty
    text has one empty line without tokens. Repeated rows are counted each.
    """
    rows = small_batches(docs).select(F.col("doc_id").cast("long"), "text")
    return rows.mapInPandas(_count(folder or default_folder()), _SCHEMA)
