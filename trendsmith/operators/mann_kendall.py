"""Mann-Kendall trend test per key, without comparing all pairs of points.

The test counts, over all pairs of a series, how many rise and how many fall.
Every value gets a rank, and two different ranks part at exactly one binary
digit: the highest in which they differ. So each point is listed once per digit,
grouped by the digits above it. Within a group, a pair falls if the earlier
point has a one and the later a zero, which a running count of ones finds. A
series of n points costs n log n rows, and a long one spreads over many tasks.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from trendsmith.operators.ordered import SLICE, running_total, sliced
from trendsmith.sources.sinks import stage

SIGNIFICANT = 0.05


def _two_sided_p():
    """A pandas UDF: the chance that a standard normal value lies at least as far from zero as z.

    Built in a closure, so that it is shipped to the Python workers by value.
    """
    @F.pandas_udf(DoubleType())
    def two_sided_p(z: pd.Series) -> pd.Series:
        return z.map(lambda v: math.erfc(abs(v) / math.sqrt(2)))

    return two_sided_p


two_sided_p = _two_sided_p()


def _ranks(points: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Each distinct value (_v) of a key with its number of points (_ties) and of points below it (_rank)."""
    values = points.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_ties"))
    return running_total(sliced(values, *keys, "_v"), keys, F.col("_v"), "_ties", "_rank", inclusive=False).drop(SLICE)


def _pair_signs(ranked: DataFrame, keys: tuple[str, ...], order: str) -> DataFrame:
    """Per key, the number of rising minus the number of falling pairs (s)."""
    digits = ranked.select(*keys, order, "_rank", F.explode(
        F.sequence(F.lit(0), F.length(F.bin("_n")) - 1)).alias("_digit"))
    group = (*keys, "_digit", "_above")
    digits = digits.select(*keys, order, "_digit", F.expr("shiftright(_rank, _digit + 1)").alias("_above"),
                           F.expr("shiftright(_rank, _digit) & 1").alias("_one"))
    within = Window.partitionBy(SLICE, *group).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    # A point with a zero falls below all ones so far; the ones of earlier slices are added afterwards.
    falls = F.when(F.col("_one") == 0, F.sum("_one").over(within)).otherwise(0)
    parts = (sliced(digits, *group, order).withColumn("_falls", falls).groupBy(*group, SLICE)
             .agg(F.sum("_one").alias("_ones"), F.sum(1 - F.col("_one")).alias("_zeros"), F.sum("_falls").alias("_falls")))
    earlier = Window.partitionBy(*group).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_ones").over(earlier), F.lit(0))
    groups = (parts.withColumn("_falls", F.col("_falls") + F.col("_zeros") * before).groupBy(*group)
              .agg(F.sum("_ones").alias("_ones"), F.sum("_zeros").alias("_zeros"), F.sum("_falls").alias("_falls")))
    return groups.groupBy(*keys).agg(F.sum(F.col("_ones") * F.col("_zeros") - 2 * F.col("_falls")).alias("s"))


def mann_kendall(points: DataFrame, keys: tuple[str, ...] = ("doi",), order: str = "ts",
                 value: str | Column = "score") -> DataFrame:
    """Test whether the ``value`` of each key rises or falls over ``order`` by more than chance.

    ``(keys, order)`` must be unique. Values are compared at six decimals.
    Returns keys, n (points), s (rising minus falling pairs), z (its standard
    score, corrected for ties and continuity), p_value (two-sided, four
    decimals) and trend: "increasing", "decreasing" or "no trend". A series
    whose values are all equal has no trend.
    """
    value = F.col(value) if isinstance(value, str) else value
    # Adding zero turns a negative zero into a plain one.
    rows = points.select(*keys, order, (F.round(value, 6) + F.lit(0.0)).alias("_v"))
    # Grouped sides are stored, so that Spark can split their joins with the points of a hot key.
    ranks = stage(_ranks(rows, keys))
    g, n = F.col("_ties"), F.col("n")
    def spread(m: Column) -> Column:
        return m.cast("double") * (m - 1) * (2 * m + 5)
    sizes = stage(ranks.groupBy(*keys).agg(F.sum(g).alias("n"), F.sum(spread(g)).alias("_tied")))
    ranked = rows.join(ranks, [*keys, "_v"]).join(sizes.select(*keys, F.col("n").alias("_n")), list(keys))
    s = F.col("s")
    z = F.when(s == 0, 0.0).otherwise((s - F.signum(s)) / F.sqrt((spread(n) - F.col("_tied")) / 18))
    tested = _pair_signs(ranked, keys, order).join(sizes, list(keys)).withColumn("z", z).withColumn("_p", two_sided_p("z"))
    trend = F.when((F.col("_p") >= SIGNIFICANT) | (F.col("z") == 0), "no trend").when(
        F.col("z") > 0, "increasing").otherwise("decreasing")
    return tested.select(*keys, "n", "s", "z", F.round("_p", 4).alias("p_value"), trend.alias("trend"))
