"""The trend table at many refresh times in one job.

Refreshes that follow each other look back over nearly the same points, so a
point would have to be copied to each of them, up to 365 times. Instead:

- Points that the same refreshes see are summed once. Moving the calculation
  time later by d seconds multiplies their decayed score by exp(gravity * d)
  and adds d to their ages, so each refresh only combines these sums.
- For the slopes, the refreshes are cut into spans of a quarter of the
  lookback. The points of a span are sorted once, and every refresh in it
  takes its own section of them.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from trendsmith import schemas
from trendsmith.config import Horizon, epoch_micros, micros
from trendsmith.functions import slopes
from trendsmith.functions.timefn import bucket_of_micros
from trendsmith.operators.lookback import eligible_keys, filter_keys
from trendsmith.operators.metrics import combine_parts, window_parts
from trendsmith.operators.theil_sen import ARRAY_LIMIT, sens_slopes
from trendsmith.operators.trends import metrics_table
from trendsmith.sources.sinks import stage

KEYS = ("doi", "as_of")
# Shorter spans copy points more often; longer ones leave more slopes to one task.
SPANS_PER_LOOKBACK = 4


@dataclass(frozen=True)
class Ticks:
    """The refresh times start + k * every for k = 1 .. count, whole seconds apart."""

    start: int  # microseconds since the epoch
    every: timedelta
    count: int

    @classmethod
    def between(cls, start: datetime | str, end: datetime | str, every: timedelta) -> Ticks:
        """All refresh times in (start, end]."""
        first, last = epoch_micros(start), epoch_micros(end)
        return cls(first, every, max(0, (last - first) // micros(every)))

    def time(self, k: Column) -> Column:
        return F.timestamp_micros(F.lit(self.start) + k.cast("long") * F.lit(micros(self.every)))

    def seen_by(self, points: DataFrame, lookback: timedelta) -> DataFrame:
        """The points in the lookback of any refresh, with the number of the ``_first`` and the ``_last`` of these."""
        since = F.unix_micros("ts") - F.lit(self.start)
        first = F.greatest(F.lit(1).cast("long"), bucket_of_micros(since, self.every) + 1)
        last = F.least(F.lit(self.count).cast("long"), bucket_of_micros(since + F.lit(micros(lookback)), self.every))
        return points.withColumns({"_first": first, "_last": last}).filter(F.col("_first") <= F.col("_last"))


def refresh_stats(seen: DataFrame, hz: Horizon, ticks: Ticks, min_count: int) -> DataFrame:
    """``metrics.key_stats`` of every publication and refresh time."""
    shared = window_parts(seen, ticks.time(F.col("_first")), hz.window, hz.gravity, ("doi", "_first", "_last"))
    sums = [c for c in shared.columns if c not in ("doi", "_first", "_last", "_b")]
    later = (F.col("_k") - F.col("_first")) * F.lit(micros(ticks.every) // 1_000_000)
    parts = (shared.withColumn("_k", F.explode(F.sequence("_first", "_last")))
             .withColumns({"_decayed": F.col("_decayed") * F.exp(F.lit(hz.gravity) * later),
                           "_age_s": F.col("_age_s") + F.col("_age_n") * later})
             .groupBy("doi", ticks.time(F.col("_k")).alias("as_of"), "_b").agg(*[F.sum(c).alias(c) for c in sums]))
    return combine_parts(parts, F.col("as_of"), hz.window, min_count, KEYS)


def _section_slopes(lookback: int):
    @pandas_udf("array<double>")
    def section_slopes(times: pd.Series, scores: pd.Series, ends: pd.Series) -> pd.Series:
        def of_one(at, values, until):
            edges = np.searchsorted(at, np.stack([until - lookback, until]))
            return [slopes.median_slope(values[low:high]) for low, high in edges.T]

        return pd.Series([of_one(*row) for row in zip(times, scores, ends)], dtype=object)

    return section_slopes


def refresh_slopes(seen: DataFrame, stats: DataFrame, hz: Horizon, ticks: Ticks,
                   array_limit: int = ARRAY_LIMIT) -> DataFrame:
    """The Theil-Sen slope of every publication and refresh time in ``stats``.

    A span lasts no longer than a lookback, so it holds at most about twice the
    points of its largest refresh. Refreshes of more than ``array_limit`` points
    are solved one by one, in blocks.
    """
    length = max(1, hz.lookback // ticks.every // SPANS_PER_LOOKBACK)

    def span(k: Column) -> Column:
        return F.floor((k - 1) / F.lit(length))

    end = F.unix_micros("as_of")
    spans = stage(stats.groupBy("doi", span((end - F.lit(ticks.start)) / F.lit(micros(ticks.every))).alias("_span"))
                  .agg(F.array_sort(F.collect_list(end)).alias("_ends"), F.max("n_points").alias("_most")))
    short = spans.filter(F.col("_most") <= array_limit)
    points = (seen.select("doi", "ts", "score", F.explode(F.sequence(span(F.col("_first")), span(F.col("_last")))).alias("_span"))
              .join(short.select("doi", "_span"), ["doi", "_span"], "left_semi"))
    series = points.groupBy("doi", "_span").agg(
        F.array_sort(F.collect_list(F.struct(F.unix_micros("ts").alias("at"), "score"))).alias("_points"))
    solved = series.join(short, ["doi", "_span"]).select(
        "doi", "_ends", _section_slopes(micros(hz.lookback))("_points.at", "_points.score", "_ends").alias("_slopes"))
    out = (solved.select("doi", F.explode(F.arrays_zip("_ends", "_slopes")).alias("_one"))
           .select("doi", F.timestamp_micros("_one._ends").alias("as_of"), F.col("_one._slopes").alias("trending")))
    long = spans.filter(F.col("_most") > array_limit)
    if long.isEmpty():
        return out
    sizes = stage(long.select("doi", F.explode(F.transform("_ends", F.timestamp_micros)).alias("as_of"))
                  .join(stats.select(*KEYS, "n_points"), list(KEYS)))
    each = (seen.join(long.select("doi").distinct(), "doi", "left_semi")
            .select("doi", "ts", "score", F.explode(F.transform(F.sequence("_first", "_last"), ticks.time)).alias("as_of")))
    return out.unionByName(sens_slopes(each, sizes, KEYS, array_limit=array_limit))


def trend_tables(points: DataFrame, hz: Horizon, ticks: Ticks, min_count: int | None = None,
                 array_limit: int = ARRAY_LIMIT) -> DataFrame:
    """``trends.trend_table`` at every refresh time, with that time in the column ``as_of``.

    A publication with too few points over all refresh times together has too
    few at each, so most are left out before anything is copied.
    """
    least = hz.min_count if min_count is None else min_count
    seen = ticks.seen_by(points, hz.lookback).select(*schemas.TIER_COLUMNS, "_first", "_last")
    # Both are stored: the points are read several times, and Spark can split the join of a hot publication.
    seen = stage(seen)
    seen = filter_keys(seen, stage(eligible_keys(seen, least)))
    stats = stage(refresh_stats(seen, hz, ticks, least))
    return metrics_table(stats, refresh_slopes(seen, stats, hz, ticks, array_limit), hz, KEYS)
