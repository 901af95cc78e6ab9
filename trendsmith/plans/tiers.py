"""Tier and KPI jobs: rollups, the tier cascade, retention, global KPIs and
publication counts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendsmith import schemas
from trendsmith.config import (CASCADE, DEFAULT_AS_OF, HORIZON_NAMES, HORIZONS, MINUTE, TIER_ORDER,
                               TIER_SPANS, epoch_micros, horizon, micros)
from trendsmith.functions.timefn import minus, to_col
from trendsmith.operators import kpis as K
from trendsmith.operators import rollup as R
from trendsmith.plans.common import TimeLike, horizon_rows, job, points
from trendsmith.session import new_run_dir
from trendsmith.sources.sinks import apply_retention, read_tier, upsert_tier, upsert_timed, write_tier
from trendsmith.sql import RAW_POINTS_SQL, ts_sql
from trendsmith.streaming.sketches import stored_counts
from trendsmith.streaming.store import StreamStore


@job
def downsample(spark: SparkSession, data_dir: str, every: timedelta = timedelta(hours=1)) -> DataFrame:
    """Raw points rolled directly into tumbling windows of length ``every``."""
    return R.downsample(points(spark, data_dir), every)


@job
def rollup_cascade(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Roll the raw points up through all five coarser tiers.

    Each tier is written to ``<store>/<tier>`` and the
    next tier is built by reading it back, so every tier is computed once and
    a lost executor only repeats the tier in progress.
    """
    store = store or new_run_dir(spark, "rollup_cascade")
    rows = R.as_tier_rows(points(spark, data_dir))
    out = None
    for name, _, every in CASCADE:
        write_tier(R.next_tier(rows, every), f"{store}/{name}", TIER_SPANS[name])
        rows = read_tier(spark, f"{store}/{name}")
        tagged = rows.select(F.lit(name).alias("tier"), *schemas.TIER_COLUMNS)
        out = tagged if out is None else out.unionByName(tagged)
    return out


@job
def rollup_late_windows(spark: SparkSession, data_dir: str, as_of: TimeLike = DEFAULT_AS_OF,
                        every: timedelta = 2 * MINUTE, store: str | None = None) -> DataFrame:
    """Recompute only the last two closed windows before ``as_of`` and replace them in the tier."""
    store = store or new_run_dir(spark, "rollup_late_windows")
    lo, hi = R.late_window_range(epoch_micros(as_of), every)
    upsert_tier(R.recent_windows(points(spark, data_dir), epoch_micros(as_of), every), f"{store}/tier")
    return read_tier(spark, f"{store}/tier").filter(
        (F.col("ts") > F.timestamp_micros(F.lit(lo))) & (F.col("ts") <= F.timestamp_micros(F.lit(hi))))


def _kpi_rows(spark, data_dir, as_of, aggregates=None, tiers=None):
    t = to_col(as_of)
    out = None
    for name in HORIZON_NAMES:
        # Each horizon reads only the raw range its own tier needs.
        row = K.kpi_row(horizon_rows(spark, data_dir, HORIZONS[name], t, tiers=tiers), name, t, aggregates)
        out = row if out is None else out.unionByName(row)
    return out


@job
def kpi_snapshot(spark: SparkSession, data_dir: str, as_of: TimeLike = DEFAULT_AS_OF,
                 store: str | None = None, tiers: str | None = None) -> DataFrame:
    """Global KPIs of each horizon at ``as_of``, stored in the KPI table at ``<store>/kpis`` in place of older ones.

    ``tiers`` names a store of maintained tiers to read; without it they are built from the events.
    """
    store = store or new_run_dir(spark, "kpi_snapshot")
    return upsert_timed(_kpi_rows(spark, data_dir, as_of, tiers=tiers), f"{store}/kpis", ("duration", "ts"), "month")


@job
def kpi_snapshot_weighted(spark: SparkSession, data_dir: str, as_of: TimeLike = DEFAULT_AS_OF) -> DataFrame:
    """Global KPIs of each horizon with means weighted by mentions, so that a busy window counts more than a quiet one."""
    return _kpi_rows(spark, data_dir, as_of, K.kpi_aggregates(weighted=True))


def _pub_counts(spark, data_dir, as_of, count):
    raw = points(spark, data_dir)
    t = to_col(as_of)
    longest = max(h.lookback for h in HORIZONS.values())
    rows = raw.filter((F.col("ts") >= minus(t, longest)) & (F.col("ts") < t)).select("doi", "ts")
    # One pass over the longest lookback: each horizon counts the rows inside its own range.
    aggs = [count(F.when(F.col("ts") >= minus(t, HORIZONS[h].lookback), F.col("doi"))).alias(h)
            for h in HORIZON_NAMES]
    wide = rows.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(h).alias("duration"), F.coalesce(F.col(h), F.lit(0)).cast("long").alias("pub_count"))
        for h in HORIZON_NAMES])).alias("r")).select("r.*")


@job
def publication_count(spark: SparkSession, data_dir: str, as_of: TimeLike = DEFAULT_AS_OF) -> DataFrame:
    """Exact number of distinct publications (doi strings) in each horizon's lookback of raw points."""
    return _pub_counts(spark, data_dir, as_of, F.count_distinct)


@job
def publication_count_approx(spark: SparkSession, data_dir: str, as_of: TimeLike = DEFAULT_AS_OF,
                             rsd: float = 0.01, tiers: str | None = None) -> DataFrame:
    """Approximate distinct publications per horizon (HyperLogLog++, relative error ``rsd``).

    The sketch needs constant memory per horizon however many publications
    there are; an empty range gives exactly 0. ``tiers`` names a store with
    maintained hourly sketches: they are merged instead of reading the points,
    with a relative error of about 1%.
    """
    if tiers:
        return stored_counts(spark, StreamStore(tiers), as_of)
    return _pub_counts(spark, data_dir, as_of, lambda c: F.approx_count_distinct(c, rsd))


@job
def eligible_key_counts(spark: SparkSession, data_dir: str, as_of: TimeLike = DEFAULT_AS_OF) -> DataFrame:
    """Per horizon: rows in the lookback, distinct publications and publications eligible for trends."""
    t = to_col(as_of)
    out = None
    for name in HORIZON_NAMES:
        hz = HORIZONS[name]
        rows = horizon_rows(spark, data_dir, hz, t)
        per_key = rows.groupBy("doi").agg(F.count(F.lit(1)).alias("n"))
        row = per_key.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
                          F.count(F.lit(1)).cast("long").alias("pubs"),
                          F.count(F.when(F.col("n") > hz.min_count, 1)).cast("long").alias("eligible"))
        row = row.select(F.lit(name).alias("duration"), "rows", "pubs", "eligible")
        out = row if out is None else out.unionByName(row)
    return out


@job
def kpi_backfill(spark: SparkSession, data_dir: str, name: str = "currently",
                 start: TimeLike = datetime(2025, 6, 30, 18), end: TimeLike = DEFAULT_AS_OF,
                 store: str | None = None) -> DataFrame:
    """The KPIs of one horizon at every KPI interval in (start, end], stored in the KPI table."""
    hz = horizon(name)
    every = hz.kpi_every
    s_us, e_us = epoch_micros(start), epoch_micros(end)
    n_ticks = (e_us - s_us) // micros(every)
    rows = horizon_rows(spark, data_dir, hz, to_col(end),
                        start=minus(to_col(start), hz.lookback))
    series = K.kpi_series(rows, name, s_us, every, hz.lookback, int(n_ticks))
    store = store or new_run_dir(spark, "kpi_backfill")
    return upsert_timed(series, f"{store}/kpis", ("duration", "ts"), "month")


RETENTION = {name: (HORIZONS[name].retention if name in HORIZONS else None) for name in TIER_ORDER}


@job
def retention_sweep(spark: SparkSession, data_dir: str, as_of: TimeLike = DEFAULT_AS_OF,
                    store: str | None = None) -> DataFrame:
    """Build and store every tier, then expire points older than each tier's retention.

    Reports per tier the points kept and removed. Expired partitions leave the
    tier without being rewritten; history is kept forever.
    """
    store = store or new_run_dir(spark, "retention_sweep")
    raw = points(spark, data_dir)
    write_tier(R.as_tier_rows(raw), f"{store}/currently")
    rows = read_tier(spark, f"{store}/currently")
    for name, _, every in CASCADE:
        write_tier(R.next_tier(rows, every), f"{store}/{name}", TIER_SPANS[name])
        rows = read_tier(spark, f"{store}/{name}")
    t = to_col(as_of)
    out = None
    for name in TIER_ORDER:
        kept, removed = apply_retention(spark, f"{store}/{name}", t, RETENTION[name])
        row = spark.range(1).select(F.lit(name).alias("tier"),
                                    F.lit(kept).cast("long").alias("points_kept"),
                                    F.lit(removed).cast("long").alias("points_removed"))
        out = row if out is None else out.unionByName(row)
    return out


_A = ts_sql(DEFAULT_AS_OF)

PUBLICATION_COUNT_SQL = f"""
WITH raw AS ({RAW_POINTS_SQL}),
h(duration, secs) AS (VALUES ('currently', 21600), ('today', 86400), ('week', 604800),
                             ('month', 2592000), ('year', 31536000))
SELECT h.duration, CAST(count(DISTINCT raw.doi) AS BIGINT) AS pub_count
FROM h LEFT JOIN raw ON raw.ts >= {_A} - to_seconds(h.secs) AND raw.ts < {_A}
GROUP BY h.duration
"""

DOWNSAMPLE_SQL = f"""
WITH raw AS ({RAW_POINTS_SQL})
SELECT doi, make_timestamptz((epoch_us(ts) // 3600000000 + 1) * 3600000000) AS ts,
       sum(score) AS score, CAST(sum(followers) AS BIGINT) AS followers, CAST(sum(count) AS BIGINT) AS count,
       avg(sentiment_raw) AS sentiment_raw, avg(contains_abstract_raw) AS contains_abstract_raw,
       avg(questions) AS questions, avg(exclamations) AS exclamations, avg(length) AS length,
       avg(bot_rating) AS bot_rating
FROM raw GROUP BY doi, epoch_us(ts) // 3600000000
"""


def _tier_sql(src: str, every_us: int) -> str:
    return (f"SELECT doi, make_timestamptz((epoch_us(ts) // {every_us} + 1) * {every_us}) AS ts, "
            "sum(score) AS score, CAST(sum(followers) AS BIGINT) AS followers, "
            "CAST(sum(count) AS BIGINT) AS count, avg(sentiment_raw) AS sentiment_raw, "
            "avg(contains_abstract_raw) AS contains_abstract_raw, avg(questions) AS questions, "
            "avg(exclamations) AS exclamations, avg(length) AS length, avg(bot_rating) AS bot_rating "
            f"FROM {src} GROUP BY doi, epoch_us(ts) // {every_us}")


# The tier cascade as common table expressions: raw -> today -> week -> month -> year -> history.
_CASCADE_CTES = ", ".join(
    [f"currently AS ({RAW_POINTS_SQL})"]
    + [f"{name} AS ({_tier_sql(prev, micros(every))})" for name, prev, every in CASCADE])

ROLLUP_CASCADE_SQL = f"""
WITH {_CASCADE_CTES}
""" + " UNION ALL ".join(f"SELECT '{name}' AS tier, * FROM {name}" for name, _, _ in CASCADE)


def _in_lookback_sql(name: str) -> str:
    secs = int(HORIZONS[name].lookback.total_seconds())
    return f"ts >= {_A} - to_seconds({secs}) AND ts < {_A}"


KPI_SNAPSHOT_SQL = f"""
WITH {_CASCADE_CTES}
""" + " UNION ALL ".join(
    f"SELECT '{h}' AS duration, {_A} AS ts, sum(score) AS score, CAST(sum(followers) AS BIGINT) AS followers, "
    f"CAST(sum(count) AS BIGINT) AS count, avg(sentiment_raw) AS sentiment_raw, "
    f"avg(contains_abstract_raw) AS contains_abstract_raw, avg(questions) AS questions, "
    f"avg(exclamations) AS exclamations, avg(length) AS length, avg(bot_rating) AS bot_rating, "
    f"count(DISTINCT doi) AS pub_count FROM {h} WHERE {_in_lookback_sql(h)} HAVING count(*) > 0"
    for h in HORIZON_NAMES)

ELIGIBLE_KEY_COUNTS_SQL = f"""
WITH {_CASCADE_CTES}
""" + " UNION ALL ".join(
    f"SELECT '{h}' AS duration, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS pubs, "
    f"CAST(count(*) FILTER (WHERE n > {HORIZONS[h].min_count}) AS BIGINT) AS eligible "
    f"FROM (SELECT doi, count(*) AS n FROM {h} WHERE {_in_lookback_sql(h)} GROUP BY doi)"
    for h in HORIZON_NAMES)

ROLLUP_LATE_WINDOWS_SQL = f"""
WITH raw AS ({RAW_POINTS_SQL})
{_tier_sql(f"(SELECT * FROM raw WHERE ts >= {_A} - INTERVAL 4 MINUTE AND ts < {_A})", 120_000_000)}
"""
