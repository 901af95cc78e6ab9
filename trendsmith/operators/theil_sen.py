"""Theil-Sen slope per key: the median of the pair slopes (y_j - y_i) / (j - i).

Positions, not elapsed times, are the x values. Fewer than two points give 0.

The slopes are found by counting inversions, in n log n steps (see
``functions.slopes``). A series of up to ``array_limit`` points is sorted and
solved in one task. A longer one is never collected: its blocks of that size
are counted in pairs, and the counts are summed (see ``theil_sen_blocks``).
"""

from __future__ import annotations

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from trendsmith.functions import slopes
from trendsmith.operators import theil_sen_blocks
from trendsmith.operators.theil_sen_blocks import large_slopes, sampled_slopes, samples_for

# The worker code is shipped with the query, so workers need nothing but numpy and pandas.
cloudpickle.register_pickle_by_value(slopes)
cloudpickle.register_pickle_by_value(theil_sen_blocks)

# Most points of a series, or of a block of a longer one, in one task: about a megabyte.
ARRAY_LIMIT = 1 << 17


def _slope_udf():
    @pandas_udf(DoubleType())
    def array_slope(scores: pd.Series) -> pd.Series:
        return scores.map(slopes.median_slope)

    return array_slope


_array_slope = _slope_udf()


def ordered_values(points: DataFrame, keys: tuple[str, ...], order: str, value: str) -> DataFrame:
    """Per key, the values sorted by ``order`` (a bounded group: callers check its size)."""
    pairs = F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).alias("v"))))
    return (points.groupBy(*keys).agg(pairs.alias("_p"))
            .select(*keys, F.transform("_p", lambda s: s["v"]).alias("_values")))


def sens_slopes(points: DataFrame, sizes: DataFrame, keys: tuple[str, ...] = ("doi",),
                order: str = "ts", value: str = "score", out: str = "trending",
                array_limit: int = ARRAY_LIMIT, tolerance: float | None = None) -> DataFrame:
    """Theil-Sen slope of every key in ``sizes`` (keys and ``n_points``).

    ``points`` must hold exactly the rows of those keys that the slope is
    over. Returns keys and ``out``. Exact, unless ``tolerance`` allows the
    long series a rank error: they then take the median of uniformly sampled
    pair slopes, sized so that the error bound holds by eight standard
    deviations. ``sizes`` is read more than once, so callers pass a
    checkpointed table.
    """
    pts = points.join(sizes.select(*keys, "n_points"), list(keys), "inner")
    small = ordered_values(pts.filter(F.col("n_points") <= array_limit), keys, order, value)
    small = small.select(*keys, _array_slope("_values").alias(out))
    big_keys = sizes.filter(F.col("n_points") > array_limit)
    if big_keys.isEmpty():
        return small
    long_pts = pts.filter(F.col("n_points") > array_limit)
    if tolerance is None:
        big = large_slopes(long_pts, big_keys, keys, order, value, out, block=array_limit)
    else:
        big = sampled_slopes(long_pts, big_keys, keys, order, value, out, samples_for(tolerance))
    return small.unionByName(big)
