"""Per-publication trend jobs: eligibility, point metrics, series, slopes and
the 17-metric trend table of each horizon."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendsmith.config import DEFAULT_AS_OF, HORIZON_NAMES, SERIES_LENGTH, epoch_micros, horizon, micros
from trendsmith.functions import series as S
from trendsmith.functions.timefn import bucket, to_col
from trendsmith.operators.lookback import eligible_keys as eligible
from trendsmith.operators.lookback import filter_keys
from trendsmith.operators.mann_kendall import mann_kendall
from trendsmith.operators.metrics import key_stats
from trendsmith.operators.ranking import rank_desc
from trendsmith.operators.series import collect_series as collect
from trendsmith.operators.series import latest_windows as latest
from trendsmith.operators.series import running_total
from trendsmith.operators.theil_sen import ARRAY_LIMIT, sens_slopes
from trendsmith.operators.trends import trend_table
from trendsmith.plans.common import TimeLike, horizon_rows, job, lookback_points, points
from trendsmith.sources.sinks import stage
from trendsmith.sql import RAW_POINTS_SQL, ts_sql

_AS_OF_SQL = ts_sql(DEFAULT_AS_OF)

# Reference statement of trending_this_month at the default calculation time.
TRENDING_THIS_MONTH_SQL = f"""
WITH raw AS ({RAW_POINTS_SQL}),
pts AS (SELECT * FROM raw WHERE ts >= {_AS_OF_SQL} - INTERVAL 30 DAY AND ts < {_AS_OF_SQL}),
s AS (SELECT doi, sum(score * exp(-0.000000833333333::DOUBLE
                  * (epoch_us({_AS_OF_SQL}) - epoch_us(ts)) / 1e6)) AS score
      FROM pts GROUP BY doi HAVING count(*) > 30)
SELECT doi, score, CAST(rank() OVER (ORDER BY score DESC) AS INTEGER) AS rank FROM s
"""

MONTH = horizon("month")
CURRENTLY = horizon("currently")


def _stats(spark, data_dir, as_of, lookback, min_count, gravity=MONTH.gravity, series=False):
    rows = lookback_points(spark, data_dir, as_of, lookback)
    return key_stats(rows, to_col(as_of), lookback, gravity, min_count, series=series)


@job
def eligible_keys(spark: SparkSession, data_dir: str, as_of: TimeLike = DEFAULT_AS_OF,
                  lookback: timedelta = MONTH.lookback, min_count: int = MONTH.min_count) -> DataFrame:
    """Publications with more than ``min_count`` raw points in the lookback."""
    return eligible(lookback_points(spark, data_dir, as_of, lookback), min_count)


@job
def key_totals(spark: SparkSession, data_dir: str, as_of: TimeLike = DEFAULT_AS_OF,
               lookback: timedelta = MONTH.lookback, min_count: int = MONTH.min_count) -> DataFrame:
    """Followers reached and number of mentions per eligible publication."""
    return _stats(spark, data_dir, as_of, lookback, min_count).select("doi", "sum_followers", "count")


@job
def key_means(spark: SparkSession, data_dir: str, as_of: TimeLike = DEFAULT_AS_OF,
              lookback: timedelta = MONTH.lookback, min_count: int = MONTH.min_count) -> DataFrame:
    """Mean sentiment, abstract share, punctuation, length and bot rating per eligible publication."""
    return _stats(spark, data_dir, as_of, lookback, min_count).select(
        "doi", "mean_sentiment", "abstract_difference", "mean_questions", "mean_exclamations",
        "mean_length", "mean_bot_rating")


@job
def mean_age(spark: SparkSession, data_dir: str, as_of: TimeLike = DEFAULT_AS_OF,
             lookback: timedelta = MONTH.lookback, min_count: int = MONTH.min_count) -> DataFrame:
    """Mean age in whole seconds (each age rounded half away from zero) per eligible publication."""
    return _stats(spark, data_dir, as_of, lookback, min_count).select("doi", "mean_age")


@job
def mean_score(spark: SparkSession, data_dir: str, as_of: TimeLike = DEFAULT_AS_OF,
               lookback: timedelta = MONTH.lookback, min_count: int = MONTH.min_count) -> DataFrame:
    """Mean of score / count over the points of each eligible publication."""
    return _stats(spark, data_dir, as_of, lookback, min_count).select("doi", "mean_score")


@job
def decayed_score(spark: SparkSession, data_dir: str, as_of: TimeLike = DEFAULT_AS_OF,
                  lookback: timedelta = MONTH.lookback, min_count: int = MONTH.min_count,
                  gravity: float = MONTH.gravity) -> DataFrame:
    """Sum of score * exp(gravity * age) per eligible publication."""
    return _stats(spark, data_dir, as_of, lookback, min_count, gravity).select("doi", "score")


@job
def trending_this_month(spark: SparkSession, data_dir: str, as_of: TimeLike = DEFAULT_AS_OF) -> DataFrame:
    """Eligible publications of the month lookback ranked by time-decayed score."""
    scores = decayed_score(spark, data_dir, as_of)
    return rank_desc(scores, "score").select("doi", "score", "rank")


@job
def collect_series(spark: SparkSession, data_dir: str, as_of: TimeLike = DEFAULT_AS_OF,
                   lookback: timedelta = MONTH.lookback, min_count: int = MONTH.min_count) -> DataFrame:
    """Each eligible publication's point times and scores in time order."""
    rows = lookback_points(spark, data_dir, as_of, lookback)
    return collect(rows, eligible(rows, min_count))


@job
def dense_series(spark: SparkSession, data_dir: str, as_of: TimeLike = DEFAULT_AS_OF,
                 lookback: timedelta = CURRENTLY.lookback, min_count: int = CURRENTLY.min_count) -> DataFrame:
    """Score sums of the latest 60 windows of each eligible publication, zero-filled."""
    return _stats(spark, data_dir, as_of, lookback, min_count, series=True).select("doi", "series")


def _indicator(spark, data_dir, as_of, lookback, min_count, name, expr):
    s = dense_series(spark, data_dir, as_of, lookback, min_count)
    return s.select("doi", expr("series").alias(name))


@job
def series_stddev(spark: SparkSession, data_dir: str, as_of: TimeLike = DEFAULT_AS_OF,
                  lookback: timedelta = CURRENTLY.lookback, min_count: int = CURRENTLY.min_count) -> DataFrame:
    """Sample standard deviation of each eligible publication's series."""
    return _indicator(spark, data_dir, as_of, lookback, min_count, "stddev", S.sample_stddev)


@job
def series_ema(spark: SparkSession, data_dir: str, as_of: TimeLike = DEFAULT_AS_OF,
               lookback: timedelta = CURRENTLY.lookback, min_count: int = CURRENTLY.min_count,
               n: int = SERIES_LENGTH) -> DataFrame:
    """Exponential moving average of each eligible publication's series."""
    if not 1 <= n <= SERIES_LENGTH:
        raise ValueError("n must be between 1 and the series length")
    return _indicator(spark, data_dir, as_of, lookback, min_count, "ema", lambda x: S.ema(x, n))


@job
def efficiency_ratio(spark: SparkSession, data_dir: str, as_of: TimeLike = DEFAULT_AS_OF,
                     lookback: timedelta = CURRENTLY.lookback, min_count: int = CURRENTLY.min_count) -> DataFrame:
    """Kaufman efficiency ratio of each eligible publication's series."""
    return _indicator(spark, data_dir, as_of, lookback, min_count, "ker", S.efficiency_ratio)


@job
def kama(spark: SparkSession, data_dir: str, as_of: TimeLike = DEFAULT_AS_OF,
         lookback: timedelta = CURRENTLY.lookback, min_count: int = CURRENTLY.min_count) -> DataFrame:
    """Kaufman adaptive moving average of each eligible publication's series."""
    return _indicator(spark, data_dir, as_of, lookback, min_count, "kama", S.kama)


@job
def holt_forecast(spark: SparkSession, data_dir: str, as_of: TimeLike = DEFAULT_AS_OF,
                  lookback: timedelta = CURRENTLY.lookback, min_count: int = CURRENTLY.min_count) -> DataFrame:
    """One-step Holt forecast of each eligible publication's series, best grid parameters."""
    s = dense_series(spark, data_dir, as_of, lookback, min_count)
    fit = S.holt_forecast("series")
    return s.select("doi", fit["forecast"].alias("projected_change"),
                    fit["alpha"].alias("alpha"), fit["beta"].alias("beta"))


@job
def sens_slope(spark: SparkSession, data_dir: str, as_of: TimeLike = DEFAULT_AS_OF,
               lookback: timedelta = CURRENTLY.lookback, min_count: int = CURRENTLY.min_count,
               array_limit: int = ARRAY_LIMIT) -> DataFrame:
    """Exact Theil-Sen slope of each eligible publication's point scores in time order."""
    rows = lookback_points(spark, data_dir, as_of, lookback)
    sizes = eligible(rows, min_count).checkpoint()
    return sens_slopes(rows.join(sizes.select("doi"), "doi", "left_semi"), sizes,
                       array_limit=array_limit)


@job
def sens_slope_approx(spark: SparkSession, data_dir: str, as_of: TimeLike = DEFAULT_AS_OF,
                      lookback: timedelta = horizon("year").lookback, min_count: int = 30,
                      tolerance: float = 0.01, array_limit: int = ARRAY_LIMIT) -> DataFrame:
    """Theil-Sen slopes with a rank error within ``tolerance`` x pairs for long series.

    Series that fit the exact in-task solver are solved exactly; longer ones
    take the median of uniformly sampled pair slopes, with enough samples for
    the bound to hold by eight standard deviations. The cost is linear in the
    points instead of quadratic.
    """
    rows = lookback_points(spark, data_dir, as_of, lookback)
    sizes = eligible(rows, min_count).checkpoint()
    return sens_slopes(rows.join(sizes.select("doi"), "doi", "left_semi"), sizes,
                       array_limit=array_limit, tolerance=tolerance)


@job
def running_score_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative score of each publication up to each of its points."""
    return running_total(points(spark, data_dir), "score", "running_score")


@job
def latest_windows(spark: SparkSession, data_dir: str, n: int = SERIES_LENGTH,
                   as_of: TimeLike = DEFAULT_AS_OF, every: timedelta = timedelta(hours=1)) -> DataFrame:
    """The newest ``n`` non-empty windows of each publication, oldest first."""
    rows = points(spark, data_dir).filter(F.col("ts") < to_col(as_of))
    return latest(rows, every, n)


@job
def trend_rows(spark: SparkSession, data_dir: str, name: str, as_of: TimeLike = DEFAULT_AS_OF,
               array_limit: int = ARRAY_LIMIT, tiers: str | None = None) -> DataFrame:
    """The 17 trend metrics of horizon ``name`` at ``as_of``, from its own tier.

    The tier is read from the store ``tiers`` or built once, for metrics and slopes alike.
    """
    hz = horizon(name)
    t = to_col(as_of)
    rows = horizon_rows(spark, data_dir, hz, t, tiers=tiers)
    return trend_table(rows if tiers else stage(rows), hz, t, array_limit=array_limit)


@job
def trend_leaders_all_horizons(spark: SparkSession, data_dir: str, as_of: TimeLike = DEFAULT_AS_OF,
                               k: int = 10) -> DataFrame:
    """The top ``k`` ranks (ties kept) of every horizon from a fresh calculation."""
    allh = None
    for name in HORIZON_NAMES:
        t = trend_rows(spark, data_dir, name, as_of).select(
            "duration", "publication_doi", "score", "count", "trending")
        allh = t if allh is None else allh.unionByName(t)
    ranked = rank_desc(allh, "score", ("duration",))
    return ranked.filter(F.col("rank") <= k).select(
        "duration", "publication_doi", "rank", "score", "count", "trending")


@job
def trend_significance(spark: SparkSession, data_dir: str, name: str = "month", as_of: TimeLike = DEFAULT_AS_OF,
                       tiers: str | None = None) -> DataFrame:
    """Which publications' scores rise or fall by more than chance within a horizon, so that noise isn't taken for a trend.

    Tests the same stored scores, of the same publications, as the slope in the trend table of the horizon.
    """
    hz = horizon(name)
    rows = stage(horizon_rows(spark, data_dir, hz, to_col(as_of), tiers=tiers).select("doi", "ts", "score"))
    tested = mann_kendall(filter_keys(rows, eligible(rows, hz.min_count)))
    return tested.withColumnRenamed("doi", "publication_doi")


@job
def forecast_backtest(spark: SparkSession, data_dir: str, start: TimeLike = datetime(2025, 6, 30),
                      end: TimeLike = DEFAULT_AS_OF, lookback: timedelta = CURRENTLY.lookback,
                      min_count: int = CURRENTLY.min_count) -> DataFrame:
    """How far the projected change was off over a past period, beside a forecast that repeats the last value.

    A forecast is made at each series window's start in the period and compared with the score of that window.
    Points are summed per window once; each forecast then reads a slice of these sums.
    """
    window = lookback / SERIES_LENGTH
    first, after = -(-epoch_micros(start) // micros(window)), epoch_micros(end) // micros(window)
    ticks, earliest = max(after - first, 0), first - SERIES_LENGTH
    def at(number: int) -> Column:
        return F.timestamp_micros(F.lit(number * micros(window)))
    rows = points(spark, data_dir).filter((F.col("ts") >= at(earliest)) & (F.col("ts") < at(first + ticks)))
    sums = rows.groupBy("doi", (bucket(F.col("ts"), window) - earliest).cast("int").alias("window")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("score").alias("score"))
    held = (sums.groupBy("doi").agg(F.map_from_entries(F.collect_list(F.struct("window", F.struct("n", "score")))).alias("held"),
                                    F.sum("n").alias("n")).filter(F.col("n") > min_count))
    every = F.transform(F.sequence(F.lit(0), F.lit(ticks + SERIES_LENGTH - 1)), lambda i: F.try_element_at("held", i))
    # Staged, so that the sums are laid out once and not again for every expression that reads them.
    dense = stage(held.select("doi", F.transform(every, lambda w: F.coalesce(w["n"], F.lit(0))).alias("counts"),
                              F.transform(every, lambda w: F.coalesce(w["score"], F.lit(0.0))).alias("scores")))
    due = F.filter(F.sequence(F.lit(0), F.lit(ticks)), lambda i: (i < ticks) & (F.aggregate(
        F.slice("counts", i + 1, SERIES_LENGTH), F.lit(0).cast("long"), lambda total, n: total + n) > min_count))
    made = dense.select("doi", "scores", F.explode(due).alias("tick")).select(
        "doi", F.slice("scores", F.col("tick") + 1, SERIES_LENGTH).alias("series"),
        F.col("scores")[F.col("tick") + SERIES_LENGTH].alias("actual"))
    off = made.select("doi", (S.holt_forecast("series")["forecast"] - F.col("actual")).alias("off"),
                      F.abs(F.element_at("series", -1) - F.col("actual")).alias("naive"))
    return off.groupBy("doi").agg(F.count(F.lit(1)).alias("n_forecasts"), F.avg(F.abs("off")).alias("mae"),
                                  F.avg("off").alias("bias"), F.avg("naive").alias("naive_mae"))


_CUR_W_US = 360_000_000  # 6 min series window of the 6 h lookback
_CUR_LAST = (1751328000000000 - 1) // _CUR_W_US  # last series window before the default time


def _lookback_sql(interval: str) -> str:
    return (f"WITH raw AS ({RAW_POINTS_SQL}), pts AS (SELECT * FROM raw WHERE ts >= {_AS_OF_SQL} - "
            f"INTERVAL {interval} AND ts < {_AS_OF_SQL})")


_MONTH_PTS = _lookback_sql("30 DAY")
_MONTH_ELIGIBLE = "SELECT doi FROM pts GROUP BY doi HAVING count(*) > 30"
_CUR_PTS = _lookback_sql("6 HOUR")
_CUR_ELIGIBLE = "SELECT doi FROM pts GROUP BY doi HAVING count(*) > 10"

# Reference statements of the per-publication jobs at their default parameters.
ELIGIBLE_KEYS_SQL = f"{_MONTH_PTS} SELECT doi, count(*) AS n_points FROM pts GROUP BY doi HAVING count(*) > 30"

KEY_TOTALS_SQL = f"""{_MONTH_PTS}
SELECT doi, CAST(sum(followers) AS DOUBLE) AS sum_followers, CAST(sum(count) AS BIGINT) AS count
FROM pts GROUP BY doi HAVING count(*) > 30"""

KEY_MEANS_SQL = f"""{_MONTH_PTS}
SELECT doi, avg(sentiment_raw) AS mean_sentiment, avg(contains_abstract_raw) AS abstract_difference,
       avg(questions) AS mean_questions, avg(exclamations) AS mean_exclamations,
       avg(length) AS mean_length, avg(bot_rating) AS mean_bot_rating
FROM pts GROUP BY doi HAVING count(*) > 30"""

MEAN_AGE_SQL = f"""{_MONTH_PTS}
SELECT doi, avg(round((epoch_us({_AS_OF_SQL}) - epoch_us(ts)) / 1e6)) AS mean_age
FROM pts GROUP BY doi HAVING count(*) > 30"""

MEAN_SCORE_SQL = f"""{_MONTH_PTS}
SELECT doi, avg(score / count) AS mean_score FROM pts GROUP BY doi HAVING count(*) > 30"""

DECAYED_SCORE_SQL = f"""{_MONTH_PTS}
SELECT doi, sum(score * exp(-0.000000833333333::DOUBLE * (epoch_us({_AS_OF_SQL}) - epoch_us(ts)) / 1e6)) AS score
FROM pts GROUP BY doi HAVING count(*) > 30"""

COLLECT_SERIES_SQL = f"""{_MONTH_PTS}
SELECT doi, count(*) AS n_points, list(ts ORDER BY ts) AS times, list(score ORDER BY ts) AS scores
FROM pts GROUP BY doi HAVING count(*) > 30"""

DENSE_SERIES_SQL = f"""{_CUR_PTS},
w AS (SELECT doi, epoch_us(ts) // {_CUR_W_US} AS b, sum(score) AS s FROM pts
      WHERE doi IN ({_CUR_ELIGIBLE}) GROUP BY 1, 2),
grid AS (SELECT e.doi, g.b FROM ({_CUR_ELIGIBLE}) e, range({_CUR_LAST - 59}, {_CUR_LAST + 1}) g(b))
SELECT grid.doi, list(coalesce(w.s, 0.0::DOUBLE) ORDER BY grid.b) AS series
FROM grid LEFT JOIN w ON w.doi = grid.doi AND w.b = grid.b GROUP BY grid.doi"""

SERIES_STDDEV_SQL = f"""
SELECT doi, stddev_samp(v) AS stddev FROM (SELECT doi, unnest(series) AS v FROM ({DENSE_SERIES_SQL}))
GROUP BY doi"""

SENS_SLOPE_SQL = f"""{_CUR_PTS},
e AS (SELECT doi, score, row_number() OVER (PARTITION BY doi ORDER BY ts) AS i FROM pts
      WHERE doi IN ({_CUR_ELIGIBLE}))
SELECT a.doi, median((b.score - a.score) / (b.i - a.i)) AS trending
FROM e a JOIN e b ON a.doi = b.doi AND a.i < b.i GROUP BY a.doi"""

RUNNING_SCORE_TOTAL_SQL = f"""
SELECT doi, ts, sum(score) OVER (PARTITION BY doi ORDER BY ts ROWS UNBOUNDED PRECEDING) AS running_score
FROM ({RAW_POINTS_SQL})"""

LATEST_WINDOWS_SQL = f"""
WITH raw AS ({RAW_POINTS_SQL}),
w AS (SELECT doi, epoch_us(ts) // 3600000000 AS b, sum(score) AS score FROM raw
      WHERE ts < {_AS_OF_SQL} GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY doi ORDER BY b DESC) AS rn FROM w)
SELECT doi, make_timestamptz((b + 1) * 3600000000) AS ts, score,
       CAST(row_number() OVER (PARTITION BY doi ORDER BY b) AS INTEGER) AS position
FROM r WHERE rn <= 60"""

SERIES_EMA_SQL = f"""
SELECT doi, avg(v) AS ema FROM (SELECT doi, unnest(series) AS v FROM ({DENSE_SERIES_SQL})) GROUP BY doi"""

EFFICIENCY_RATIO_SQL = f"""
WITH u AS (SELECT doi, unnest(series) AS v, unnest(range(60)) AS i FROM ({DENSE_SERIES_SQL})),
d AS (SELECT doi, i, v, v - lag(v) OVER (PARTITION BY doi ORDER BY i) AS dv FROM u)
SELECT doi, CASE WHEN sum(abs(dv)) = 0 THEN 0.0::DOUBLE
                 ELSE abs(max(v) FILTER (WHERE i = 59) - max(v) FILTER (WHERE i = 0)) / sum(abs(dv)) END AS ker
FROM d GROUP BY doi"""

KAMA_SQL = f"""
SELECT k.doi, s.series[59] + pow(k.ker * (2.0::DOUBLE / 3 - 2.0::DOUBLE / 31) + 2.0::DOUBLE / 31, 2)
       * (s.series[60] - s.series[59]) AS kama
FROM ({EFFICIENCY_RATIO_SQL}) k JOIN ({DENSE_SERIES_SQL}) s ON s.doi = k.doi"""
