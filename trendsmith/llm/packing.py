"""Packing: concatenate all documents and cut the stream into fixed sequences.

The first pass encodes each document once and notes where it starts within
its partition. Prefix sums over the partition totals, a table of one row per
task, turn these into positions in the whole stream. The second pass cuts
each document where a sequence ends. Only the last sequence needs padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendsmith.llm.common import small_batches, stored
from trendsmith.llm.tokenizer import default_folder, load

SEQUENCE = 1_024
END = 0

_ENCODED = "part int, doc_id long, part_start long, n long, ids binary"
_PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
           "sequence_id long, offset long, ids binary")


def _encode(folder: str, end: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, _ = load(folder)
        part, position = TaskContext.get().partitionId(), 0
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array(encode(text or "") + [end], "<u2")
                rows.append((part, doc_id, position, len(ids), ids.tobytes()))
                position += len(ids)
            out = pd.DataFrame(rows, columns=["part", "doc_id", "part_start", "n", "ids"])
            yield out.astype({"doc_id": "Int64"})

    return run


def _cut(size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, at, n, packed in zip(batch["doc_id"], batch["at"], batch["n"], batch["ids"]):
                ids = np.frombuffer(packed, "<u2").astype("<u4")
                start = 0
                while start < n:
                    sequence, offset = divmod(at + start, size)
                    piece = ids[start:start + size - offset].tobytes()
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), n, sequence, offset, piece))
                    start += len(piece) // 4
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in _PIECES.split(", ")])
            yield out.astype({"doc_id": "Int64"})

    return run


def pack(docs: DataFrame, folder: str | None = None, size: int = SEQUENCE, end: int = END) -> DataFrame:
    """Cut the token stream of ``docs`` (doc_id, text) into sequences of ``size`` ids.

    Returns one row per piece of a document: where it starts in the document,
    its length, its ids (unsigned 32-bit, little-endian) with their CRC-32, and
    its sequence and offset there. Each document ends with the id ``end``, so
    an empty or null text gives one id. Sequences have no gaps; repeated rows
    are packed as often as they occur, null ids stay null, and no rows give no
    pieces. Other columns are ignored.
    """
    rows = small_batches(docs).select(F.col("doc_id").cast("long"), "text")
    encoded = stored(rows.mapInPandas(_encode(folder or default_folder(), end), _ENCODED))
    # One row per task of the first pass, so one window can add them up.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (encoded.groupBy("part").agg(F.sum("n").alias("total"))
             .select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before")))
    placed = encoded.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("at"), "n", "ids")
    return placed.mapInPandas(_cut(size), _PIECES)
