"""Ordered views of each key's points: time-ordered arrays, newest windows and
running totals."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendsmith.operators.metrics import window_sums
from trendsmith.operators.ordered import running_sum


def collect_series(points: DataFrame, keys_df: DataFrame, keys: tuple[str, ...] = ("doi",)) -> DataFrame:
    """Per key of ``keys_df``: n_points and its times and scores in time order.

    The result holds each key's whole series in one row, so it is meant for
    export and inspection; slope calculations use ``theil_sen`` instead,
    which never gathers a long series in one place.
    """
    pts = points.join(keys_df.select(*keys), list(keys), "left_semi")
    pairs = F.array_sort(F.collect_list(F.struct("ts", "score")))
    return (pts.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_points"), pairs.alias("_p"))
            .select(*keys, "n_points", F.transform("_p", lambda s: s["ts"]).alias("times"),
                    F.transform("_p", lambda s: s["score"]).alias("scores")))


def latest_windows(points: DataFrame, every: timedelta, n: int,
                   keys: tuple[str, ...] = ("doi",)) -> DataFrame:
    """The newest ``n`` non-empty windows of each key, with position 1 for the oldest kept.

    Windows are summed first (map-side partial sums), and the newest-n filter
    becomes a group limit that Spark also applies before the shuffle.
    """
    sums = window_sums(points, every, keys)
    newest = Window.partitionBy(*keys).orderBy(F.col("ts").desc())
    kept = sums.withColumn("_rn", F.row_number().over(newest)).filter(F.col("_rn") <= n)
    oldest = Window.partitionBy(*keys).orderBy("ts")
    return kept.select(*keys, "ts", "score", F.row_number().over(oldest).cast("int").alias("position"))


def running_total(points: DataFrame, value: str, out: str, keys: tuple[str, ...] = ("doi",)) -> DataFrame:
    """Per point, the cumulative ``value`` of its key up to and including its time."""
    return running_sum(points.select(*keys, "ts", value), keys, "ts", value, out).select(*keys, "ts", out)
