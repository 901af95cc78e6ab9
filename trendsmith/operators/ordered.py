"""Order-dependent running values per key without a task per key.

A window partitioned by key alone would sort every row of a hot key in one
task. Here the rows are range-partitioned on (key, order), so a long key
spreads over many tasks; each task computes running values of its own slice,
and a small table of per-slice totals (at most slices + keys rows) supplies the
offsets of earlier slices.

The slices are fixed by a reliable checkpoint before they are used: range
bounds come from a sample, so partitioning the same rows once for the values
and once for the totals could cut them differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendsmith.session import checkpoint_root

# Names the slice of a row.
SLICE = "_slice"


def sliced(df: DataFrame, *order: Column | str) -> DataFrame:
    """``df`` cut into ordered slices, numbered in the column ``_slice``."""
    checkpoint_root(df.sparkSession)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *order).withColumn(SLICE, F.spark_partition_id()).checkpoint()


def running_total(slices: DataFrame, keys: tuple[str, ...], order: Column, value: str, out: str,
                  inclusive: bool = True) -> DataFrame:
    """Add ``out`` to ``slices``: the sum of ``value`` over the key's rows before this one, and its own if ``inclusive``."""
    last = 0 if inclusive else -1
    within = Window.partitionBy(SLICE, *keys).orderBy(order).rowsBetween(Window.unboundedPreceding, last)
    earlier = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    totals = slices.groupBy(*keys, SLICE).agg(F.sum(value).alias("_total"))
    keyed = [slices[c].eqNullSafe(F.col(f"_{n}")) for n, c in enumerate((*keys, SLICE))]
    offsets = totals.select(*[F.col(c).alias(f"_{n}") for n, c in enumerate((*keys, SLICE))],
                            F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    condition = keyed[0]
    for equal in keyed[1:]:
        condition = condition & equal
    placed = slices.join(offsets, condition).withColumn(
        out, F.col("_before") + F.coalesce(F.sum(value).over(within), F.lit(0)))
    return placed.select(*slices.columns, out)


def running_sum(df: DataFrame, keys: tuple[str, ...], order: str, value: Column | str,
                out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows with ``order`` at or before this row's.

    ``(keys, order)`` must be unique.
    """
    v = F.col(value) if isinstance(value, str) else value
    slices = sliced(df.withColumn("_v", v), *keys, order)
    return running_total(slices, keys, F.col(order), "_v", out).drop("_v", SLICE)
