"""Distinct publications of any period, from sketches of short windows.

Each window keeps a small sketch of the publications seen in it. Sketches merge
without counting a publication twice, so the count of a year needs a few
thousand sketches and no points, but for those in windows that the year cuts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendsmith.config import HOUR, micros
from trendsmith.functions.timefn import bucket

WINDOW = HOUR
# A sketch has 2**14 cells: a relative error of about 0.8%, and 16 kB at most.
CELLS = 14


def window_start(ts: Column) -> Column:
    return F.timestamp_micros(bucket(ts, WINDOW) * F.lit(micros(WINDOW)))


def window_sketches(points: DataFrame) -> DataFrame:
    """One row per window with points: ts, its start, and seen, the sketch of their doi."""
    return points.groupBy(window_start(F.col("ts")).alias("ts")).agg(F.hll_sketch_agg("doi", CELLS).alias("seen"))


def merged_count(sketches: DataFrame, points: DataFrame) -> DataFrame:
    """One row with pub_count: the distinct doi of all ``sketches`` (seen) and ``points`` (doi) together."""
    rest = points.agg(F.hll_sketch_agg("doi", CELLS).alias("seen"))
    seen = sketches.select("seen").unionByName(rest).agg(F.hll_union_agg("seen").alias("seen"))
    return seen.select(F.coalesce(F.hll_sketch_estimate("seen"), F.lit(0)).cast("long").alias("pub_count"))
