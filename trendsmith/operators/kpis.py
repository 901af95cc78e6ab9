"""Global KPIs of a horizon: sums and unweighted means over all publications,
and the number of distinct publications, over one lookback or a series of them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendsmith import schemas
from trendsmith.config import micros


def kpi_aggregates(weighted: bool = False) -> dict[str, Column]:
    """The KPI aggregates by name: three sums, six means and the distinct publications.

    Means are over rows, or over mentions if ``weighted``: each row then counts
    as often as the mentions it stands for.
    """
    aggs = {"score": F.sum("score").cast("double"),
            "followers": F.sum("followers").cast("long"),
            "count": F.sum("count").cast("long")}
    def mean(name: str) -> Column:
        value = F.col(name).cast("double")
        return F.try_divide(F.sum(value * F.col("count")), F.sum("count")) if weighted else F.avg(value)
    aggs.update({c: mean(c) for c in schemas.MEAN_FIELDS})
    aggs["pub_count"] = F.count_distinct("doi")
    return aggs


def summarize(rows: DataFrame, aggregates: dict[str, Column]) -> DataFrame:
    """One ungrouped aggregation of named aggregate columns, plus the row count ``_n``.

    The aggregates are a parameter, so a KPI set can be extended or swapped
    (for example for count-weighted means) without a new job.
    """
    return rows.agg(F.count(F.lit(1)).alias("_n"), *[c.alias(n) for n, c in aggregates.items()])


def kpi_row(rows: DataFrame, duration: str, as_of: Column,
            aggregates: dict[str, Column] | None = None) -> DataFrame:
    """KPIs of one horizon over rows already cut to its lookback; no row if empty."""
    out = summarize(rows, aggregates or kpi_aggregates())
    return (out.filter(F.col("_n") > 0)
            .select(F.lit(duration).alias("duration"), as_of.alias("ts"), *schemas.KPI_COLUMNS[2:]))


def kpi_series(rows: DataFrame, duration: str, start_us: int, every: timedelta,
               lookback: timedelta, n_ticks: int) -> DataFrame:
    """KPIs at ticks t_k = start + k * every (k = 1..n_ticks) over [t_k - lookback, t_k).

    Rows are bucketed by tick interval; tick k covers buckets k - m .. k - 1
    (m = lookback / every). With blocks of m buckets, that is the end of one
    block and the start of the next, so sums and means come from running sums
    within blocks, in both directions. Nothing is subtracted: a value that is
    not a number spoils only the ticks that see it. The distinct-publication
    count comes from per-publication runs of buckets turned into +1/-1 events.
    No row is copied into every tick that sees it. The tables are bounded by
    the number of buckets, a parameter, not by the data.
    """
    w = micros(every)
    L = micros(lookback)
    if L % w:
        raise ValueError("the lookback must be a whole number of tick intervals")
    m = L // w
    rel = F.unix_micros("ts") - F.lit(start_us)
    b = ((rel - F.pmod(rel, F.lit(w))) / F.lit(w)).cast("long")
    rows = rows.withColumn("_b", b).filter((F.col("_b") >= 1 - m) & (F.col("_b") <= n_ticks - 1))

    per_bucket = rows.groupBy("_b").agg(
        F.count(F.lit(1)).alias("n"), F.sum("score").alias("score"),
        F.sum("followers").alias("followers"), F.sum("count").alias("count"),
        *[F.sum(F.col(c).cast("double")).alias(f"{c}_s") for c in schemas.MEAN_FIELDS],
        *[F.count(c).alias(f"{c}_n") for c in schemas.MEAN_FIELDS])
    spark = rows.sparkSession
    tick_df = spark.range(1, n_ticks + 1).withColumnRenamed("id", "k")
    value_cols = ["n", "score", "followers", "count"] + [
        f"{c}_{s}" for c in schemas.MEAN_FIELDS for s in ("s", "n")]
    dense = (spark.range(-m, n_ticks).withColumnRenamed("id", "_b").join(per_bucket, "_b", "left")
             .withColumns({c: F.coalesce(c, F.lit(0)) for c in value_cols}))
    block = Window.partitionBy(F.floor(F.col("_b") / m)).rowsBetween(Window.unboundedPreceding, 0)

    def running(order: Column, shift: int, prefix: str) -> DataFrame:
        return dense.select((F.col("_b") + shift).alias("k"), *[
            F.sum(c).over(block.orderBy(order)).alias(f"{prefix}_{c}") for c in value_cols])
    win = tick_df.join(running(F.desc("_b"), m, "end"), "k").join(running(F.asc("_b"), 1, "start"), "k")

    def span(c: str) -> Column:
        # A tick at the edge of a block sees just that block.
        return F.col(f"end_{c}") + F.when(F.col("k") % m == 0, F.lit(0)).otherwise(F.col(f"start_{c}"))

    sums = win.select(
        "k", span("n").alias("_n"), span("score").cast("double").alias("score"),
        span("followers").cast("long").alias("followers"), span("count").cast("long").alias("count"),
        *[F.try_divide(span(f"{c}_s"), span(f"{c}_n").cast("double")).alias(c) for c in schemas.MEAN_FIELDS])

    # Distinct publications: per doi, its occupied buckets merge into runs; a run
    # of buckets [s, e] is seen by ticks s + 1 .. e + m.
    occ = rows.select("doi", "_b").distinct()
    by_doi = Window.partitionBy("doi").orderBy("_b")
    occ = occ.withColumn("_gap", F.when(
        F.lag("_b").over(by_doi).isNull() | (F.col("_b") - F.lag("_b").over(by_doi) > m), 1).otherwise(0))
    occ = occ.withColumn("_run", F.sum("_gap").over(by_doi.rowsBetween(Window.unboundedPreceding, 0)))
    runs = occ.groupBy("doi", "_run").agg(F.min("_b").alias("s"), F.max("_b").alias("e"))
    # Events before the first tick count from the first tick on.
    events = (runs.select(F.greatest(F.col("s") + 1, F.lit(1)).alias("k"), F.lit(1).alias("d"))
              .unionByName(runs.select(F.greatest(F.col("e") + m + 1, F.lit(1)).alias("k"),
                                       F.lit(-1).alias("d"))))
    deltas = events.groupBy("k").agg(F.sum("d").alias("d"))
    pubs = (tick_df.join(deltas, "k", "left").fillna(0, ["d"])
            .withColumn("pub_count", F.sum("d").over(Window.orderBy("k").rowsBetween(Window.unboundedPreceding, 0)))
            .select("k", F.col("pub_count").cast("long")))
    out = sums.filter(F.col("_n") > 0).join(pubs, "k")
    return out.select(F.lit(duration).alias("duration"),
                      F.timestamp_micros(F.lit(start_us) + F.col("k") * F.lit(w)).alias("ts"),
                      *schemas.KPI_COLUMNS[2:])
