"""Per-key point metrics and the dense score series of a horizon, in one pass.

The points of a lookback are first summed per (key, series window): the map
side keeps one partial row per key and window, so even a publication with a
third of all points reaches the shuffle as at most 61 rows per task. A second
aggregation per key combines the partial sums into every point metric and the
60-value series. All metrics are decomposable sums and counts, so nothing
holds a key's points in memory.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendsmith.config import SERIES_LENGTH
from trendsmith.functions.timefn import age_seconds, bucket, bucket_end, bucket_of_micros, in_lookback

# Point fields whose plain mean is reported, and the name of the mean.
MEANS = (
    ("sentiment_raw", "mean_sentiment"),
    ("contains_abstract_raw", "abstract_difference"),
    ("questions", "mean_questions"),
    ("exclamations", "mean_exclamations"),
    ("length", "mean_length"),
    ("bot_rating", "mean_bot_rating"),
)


def key_stats(points: DataFrame, as_of: Column, lookback: timedelta, gravity: float,
              min_count: int | None, keys: tuple[str, ...] = ("doi",),
              series: bool = True, n: int = SERIES_LENGTH) -> DataFrame:
    """Point metrics and series of every key with more than ``min_count`` rows.

    ``as_of`` may be a literal or a column that is part of ``keys`` (several
    calculation times in one job). Returns keys and: n_points, count, score
    (time-decayed), sum_followers, the six means, mean_age, mean_score and,
    if ``series``, the ``n`` window sums of score, oldest first.
    """
    part = window_parts(points.filter(in_lookback(F.col("ts"), as_of, lookback)), as_of, lookback / n, gravity, keys)
    return combine_parts(part, as_of, lookback / n, min_count, keys, series, n)


def window_parts(points: DataFrame, as_of: Column, window: timedelta, gravity: float,
                 keys: tuple[str, ...]) -> DataFrame:
    """The sums and counts behind all metrics, per key and series window ``_b``; ages are taken at ``as_of``."""
    age = age_seconds(F.col("ts"), as_of)
    ratio = F.try_divide(F.col("score"), F.col("count"))
    rounded_age = F.when(F.col("length").isNotNull(), F.round(age))
    part_aggs = [
        F.count(F.lit(1)).alias("_n"),
        F.sum("count").alias("_count"),
        F.sum("score").alias("_score"),
        F.sum(F.col("score") * F.exp(F.lit(gravity) * age)).alias("_decayed"),
        F.sum("followers").alias("_followers"),
        F.sum(rounded_age).alias("_age_s"), F.count(rounded_age).alias("_age_n"),
        F.sum(ratio).alias("_ratio_s"), F.count(ratio).alias("_ratio_n"),
    ]
    for field, _ in MEANS:
        part_aggs += [F.sum(field).alias(f"_{field}_s"), F.count(field).alias(f"_{field}_n")]
    return points.groupBy(*keys, bucket(F.col("ts"), window).alias("_b")).agg(*part_aggs)


def combine_parts(part: DataFrame, as_of: Column, window: timedelta, min_count: int | None,
                  keys: tuple[str, ...], series: bool = True, n: int = SERIES_LENGTH) -> DataFrame:
    """The result of ``key_stats`` from the partial sums of each key, one row per series window."""
    def total(c: str) -> Column:
        return F.sum(c)

    def mean_of(c: str) -> Column:
        return F.try_divide(total(f"{c}_s"), total(f"{c}_n").cast("double"))

    aggs = [
        total("_n").alias("n_points"),
        total("_count").cast("long").alias("count"),
        total("_decayed").alias("score"),
        total("_followers").cast("double").alias("sum_followers"),
        mean_of("_age").alias("mean_age"),
        mean_of("_ratio").alias("mean_score"),
    ] + [mean_of(f"_{field}").alias(name) for field, name in MEANS]
    last = bucket_of_micros(F.unix_micros(as_of) - F.lit(1), window)
    if series:
        in_series = F.col("_b") > last - F.lit(n)
        aggs.append(F.collect_list(F.when(in_series, F.struct("_b", "_score"))).alias("_windows"))
    stats = part.groupBy(*keys).agg(*aggs)
    if min_count is not None:
        stats = stats.filter(F.col("n_points") > F.lit(min_count))
    if series:
        sums = F.map_from_entries("_windows")
        first = last - F.lit(n - 1)
        stats = stats.withColumn("series", F.transform(
            F.sequence(F.lit(0), F.lit(n - 1)),
            lambda i: F.coalesce(F.try_element_at(sums, first + i.cast("long")), F.lit(0.0)),
        )).drop("_windows")
    return stats


def decayed_score(points: DataFrame, as_of: Column, gravity: float) -> Column:
    """The ranking score term of one point: score * exp(gravity * age_seconds)."""
    return F.col("score") * F.exp(F.lit(gravity) * age_seconds(F.col("ts"), as_of))


def window_sums(points: DataFrame, every: timedelta, keys: tuple[str, ...] = ("doi",)) -> DataFrame:
    """Score sums per key and epoch-aligned window; ts = window end; no empty windows."""
    b = bucket(F.col("ts"), every)
    return (points.groupBy(*keys, b.alias("_b")).agg(F.sum("score").alias("score"))
            .select(*keys, bucket_end(F.col("_b"), every).alias("ts"), "score"))
