"""The trend table: 17 metrics per eligible key of one horizon.

Point metrics and the series come from one fused aggregation
(``metrics.key_stats``); the slope comes from the ordered points of the same
keys (``theil_sen``). Both are keyed by the same columns and meet in one join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendsmith import schemas
from trendsmith.config import Horizon
from trendsmith.functions import series as S
from trendsmith.functions.timefn import in_lookback
from trendsmith.operators.lookback import filter_keys
from trendsmith.operators.metrics import key_stats
from trendsmith.operators.theil_sen import ARRAY_LIMIT, sens_slopes
from trendsmith.sources.sinks import stage

TREND_COLUMNS = schemas.TREND_COLUMNS


def series_indicators(stats: DataFrame) -> DataFrame:
    """Add ema, stddev, ker, kama and projected_change from the ``series`` column."""
    return stats.select("*", S.ema("series", 60).alias("ema"),
                        S.sample_stddev("series").alias("stddev"),
                        S.efficiency_ratio("series").alias("ker"),
                        S.kama("series").alias("kama"),
                        S.holt_forecast("series")["forecast"].alias("projected_change"))


def trend_table(points: DataFrame, hz: Horizon, as_of: Column, keys: tuple[str, ...] = ("doi",),
                min_count: int | None = None, array_limit: int = ARRAY_LIMIT) -> DataFrame:
    """17 trend metrics of every key with more than ``min_count`` rows in the lookback.

    ``points`` is a tier (raw points or rolled-up rows) with doi, ts, score,
    count, followers and the six mean fields. ``keys`` may add a calculation
    time column for several runs in one job. The statistics are stored: they
    are read three times, this cuts the lineage, and Spark can then split the
    joins of a hot publication, which it can't right after grouping by that key.
    """
    mc = hz.min_count if min_count is None else min_count
    stats = stage(key_stats(points, as_of, hz.lookback, hz.gravity, mc, keys=keys))
    in_range = points.filter(in_lookback(F.col("ts"), as_of, hz.lookback))
    eligible_pts = filter_keys(in_range, stats, keys)
    slopes = sens_slopes(eligible_pts, stats.select(*keys, "n_points"), keys, array_limit=array_limit)
    return metrics_table(stats, slopes, hz, keys)


def metrics_table(stats: DataFrame, slopes: DataFrame, hz: Horizon, keys: tuple[str, ...]) -> DataFrame:
    """The rows of the trend table from the statistics and the slope of each key."""
    table = series_indicators(stats).join(slopes, list(keys), "left")
    extra = [k for k in keys if k != "doi"]
    return table.select(
        F.col("doi").alias("publication_doi"), F.lit(hz.name).alias("duration"),
        *[F.col(c) for c in TREND_COLUMNS[2:]], *extra)
