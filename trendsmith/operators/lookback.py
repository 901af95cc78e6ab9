"""Range scans over a tier and the eligibility gate of trend metrics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendsmith.functions.timefn import in_lookback


def scan_range(points: DataFrame, as_of: Column, lookback: timedelta, ts: str = "ts") -> DataFrame:
    """Rows with ``as_of - lookback <= ts < as_of``.

    With a literal ``as_of`` both bounds fold to constants, so the filter is
    pushed into the Parquet scan.
    """
    return points.filter(in_lookback(F.col(ts), as_of, lookback))


def eligible_keys(points: DataFrame, min_count: int, keys: tuple[str, ...] = ("doi",)) -> DataFrame:
    """Keys with strictly more than ``min_count`` stored rows (rows, not summed count)."""
    return (points.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_points"))
            .filter(F.col("n_points") > F.lit(min_count)))


def filter_keys(points: DataFrame, keys_df: DataFrame, keys: tuple[str, ...] = ("doi",)) -> DataFrame:
    """Points of the given keys only (a semi join; the key table is not widened into rows)."""
    return points.join(keys_df.select(*keys), list(keys), "left_semi")
