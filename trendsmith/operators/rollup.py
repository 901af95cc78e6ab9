"""Rolling points up into coarser time tiers.

A tier row sums score, followers and count over one epoch-aligned tumbling
window of one doi and averages the six mean fields (unweighted, over the finer
rows), stamped at the window end. Tiers are built one from the next:
raw points -> today (2 min) -> week (20 min) -> month (2 h) -> year (24 h) ->
history (3 d). Because rows are stamped at the window end, a row at a window
boundary falls into the next coarser window; a cascade therefore differs from
a direct rollup of the raw points, and that is intended.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendsmith import schemas
from trendsmith.config import CASCADE, micros
from trendsmith.functions.timefn import bucket, bucket_end, minus


def downsample(rows: DataFrame, every: timedelta, keys: tuple[str, ...] = ("doi",)) -> DataFrame:
    """One row per key and non-empty window of length ``every``; ts = window end."""
    return sum_windows(rows.withColumn("_b", bucket(F.col("ts"), every)), every, keys)


def next_tier(rows: DataFrame, every: timedelta) -> DataFrame:
    """The tier of windows of length ``every`` from the stored rows of the tier below.

    The rows of a window are few, so they are brought together first and summed
    then. Summing where they are read would hardly make them fewer, but hold a
    sum for nearly every row of a file in memory.
    """
    return sum_windows(rows.withColumn("_b", bucket(F.col("ts"), every)).repartition("doi", "_b"), every)


def sum_windows(rows: DataFrame, every: timedelta, keys: tuple[str, ...] = ("doi",)) -> DataFrame:
    """One row per key and window, of rows that carry the number of their window in ``_b``; ts = window end."""
    aggs = [F.sum("score").cast("double").alias("score"),
            F.sum("followers").cast("long").alias("followers"),
            F.sum("count").cast("long").alias("count")]
    aggs += [F.avg(F.col(c).cast("double")).alias(c) for c in schemas.MEAN_FIELDS]
    out = rows.groupBy(*keys, "_b").agg(*aggs)
    return out.select(*keys, bucket_end(F.col("_b"), every).alias("ts"),
                      *schemas.TIER_COLUMNS[2:])


def as_tier_rows(points: DataFrame) -> DataFrame:
    """Raw points in the column layout and types of a rolled-up tier."""
    return points.select(*[F.col(f.name).cast(f.dataType) for f in schemas.TIER.fields])


def tier_chain(tier: str) -> list[timedelta]:
    """Window lengths applied from the raw points up to ``tier``."""
    chain = []
    for name, _, every in CASCADE:
        chain.append(every)
        if name == tier:
            return chain
    if tier == "currently":
        return []
    raise ValueError(f"unknown tier {tier!r}")


def build_tier(raw: DataFrame, tier: str, keys: tuple[str, ...] = ("doi",)) -> DataFrame:
    """The rows of ``tier`` built through the cascade from the raw points."""
    rows = raw
    for every in tier_chain(tier):
        rows = downsample(rows, every, keys)
    if not tier_chain(tier):
        rows = rows.select(*keys, *[c for c in rows.columns if c not in keys])
    return rows


def raw_margin(tier: str) -> timedelta:
    """How far before a tier row's time the raw points behind it can lie."""
    return sum(tier_chain(tier), timedelta(0))


def tier_between(raw: DataFrame, tier: str, start: Column, end: Column) -> DataFrame:
    """Rows of ``tier`` with start <= ts < end, built only from the raw points they need.

    Windows are aligned, so a tier row stamped in [start, end) is made of raw
    points in [start - margin, end), where margin is the sum of the window
    lengths of the cascade below the tier. The raw range filter reaches the scan.
    """
    margin = raw_margin(tier)
    src = raw.filter((F.col("ts") >= minus(start, margin)) & (F.col("ts") < end))
    rows = build_tier(src, tier)
    return rows.filter((F.col("ts") >= start) & (F.col("ts") < end))


def late_window_range(as_of_us: int, every: timedelta) -> tuple[int, int]:
    """The last two complete windows before ``as_of``: [E - 2w, E) in microseconds."""
    w = micros(every)
    e = as_of_us - (as_of_us % w)
    return e - 2 * w, e


def recent_windows(raw: DataFrame, as_of_us: int, every: timedelta) -> DataFrame:
    """Rollup of only the last two closed windows, as a periodic task recomputes them."""
    lo, hi = late_window_range(as_of_us, every)
    src = raw.filter((F.col("ts") >= F.timestamp_micros(F.lit(lo)))
                     & (F.col("ts") < F.timestamp_micros(F.lit(hi))))
    return downsample(src, every)

