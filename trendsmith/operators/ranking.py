"""Ranks with ties, computed without moving an unbounded group into one task.

``rank = 1 + (rows of the same group with a strictly greater score)``. A
window function partitioned by a low-cardinality column (a horizon, or no
column at all) sorts every row of the group in a single task. The input is
first reduced to its distinct (group, score) values with their multiplicity.
These are cut into ordered slices, so that a large group spreads over many
tasks, and each value's rank follows from the rows before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendsmith.operators.ordered import running_total, sliced
from trendsmith.session import checkpoint_root


def score_ranks(df: DataFrame, score: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Table of (by..., score, rank) over the distinct scores of each group."""
    order = F.col(score).desc()
    values = df.groupBy(*by, score).agg(F.count(F.lit(1)).alias("_c"))
    before = running_total(sliced(values, *by, order), by, order, "_c", "_before", inclusive=False)
    return before.select(*by, score, (F.lit(1) + F.col("_before")).cast("int").alias("rank"))


def rank_desc(df: DataFrame, score: str, by: tuple[str, ...] = (), out: str = "rank") -> DataFrame:
    """Add ``out``: 1 + the number of rows of the same ``by`` group with a greater ``score``.

    Equal scores share a rank and the next rank skips (1, 1, 3). Rows with a
    null score get a null rank.
    The input is checkpointed once, since it is read twice.
    """
    checkpoint_root(df.sparkSession)
    df = df.checkpoint()
    ranks = score_ranks(df, score, by).withColumnRenamed("rank", out)
    return df.join(ranks, [*by, score], "left")
