"""Jobs over the stored trend history and over publications that no ranking can show."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendsmith import schemas
from trendsmith.config import DEFAULT_AS_OF
from trendsmith.functions.timefn import to_col
from trendsmith.operators.ranking import rank_desc
from trendsmith.plans.common import TimeLike, job, points
from trendsmith.sources.sinks import read_range
from trendsmith.sources.tables import read_table
from trendsmith.streaming.store import StreamStore


@job
def trend_history_range(spark: SparkSession, data_dir: str, doi: str = "10.5555/rx.2025.06.27.h000001",
                        start: TimeLike = datetime(2025, 6, 1), end: TimeLike = DEFAULT_AS_OF,
                        store: str | None = None) -> DataFrame:
    """The stored trend history of one publication in [start, end), for the charts on its page.

    All horizons are included. A row that was appended twice comes once, and
    times at which the publication had no row are not filled in. ``store``
    names a store whose history the refreshes append to: only the days in
    question are read, and of their files, which are sorted by publication,
    only the parts that can hold this one.
    """
    at = F.col("computed_at")
    if store:
        rows = read_range(spark, StreamStore(store).history, to_col(start), to_col(end), schemas.TREND_HISTORY, "computed_at")
    else:
        rows = read_table(spark, data_dir, "trend_history").filter((at >= to_col(start)) & (at < to_col(end)))
    rows = rows.filter(F.col("publication_doi") == doi)
    metrics = [c for c in schemas.TREND_COLUMNS if c not in ("publication_doi", "duration")]
    return rows.select("publication_doi", "duration", "computed_at", *metrics).distinct()


@job
def trend_development(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the trend of each publication and horizon developed over the stored history.

    When it appeared, peaked and ranked best, how often it was in the top ten,
    and the longest run of successive calculations that all include it. A
    calculation that gave no row at all left no trace and breaks no run.
    """
    columns = ("publication_doi", "duration", "computed_at", "score")
    # Only whole repeats are copies, so all columns take part before the few needed ones are chosen.
    rows = read_table(spark, data_dir, "trend_history").distinct().select(*columns)
    ranked = rank_desc(rows, "score", ("duration", "computed_at"))
    in_order = Window.partitionBy("duration").orderBy("computed_at")
    # One row per calculation: their number follows from the refresh interval, not from the publications.
    calculations = (ranked.select("duration", "computed_at").distinct()
                    .withColumn("number", F.row_number().over(in_order)))
    own = Window.partitionBy("publication_doi", "duration").orderBy("number")
    runs = (ranked.join(calculations, ["duration", "computed_at"])
            .withColumn("run", F.col("number") - F.row_number().over(own)))
    at, score, keys = F.col("computed_at"), F.col("score"), ("publication_doi", "duration")
    # Runs are summed up first, then the runs of each publication.
    parts = runs.groupBy(*keys, "run").agg(
        F.count("*").alias("n"), F.min(F.struct(at, score)).alias("first"), F.max(F.struct(at, score)).alias("last"),
        F.min(F.struct((-score).alias("down"), at)).alias("peak"), F.min("rank").alias("best"),
        F.count_if(F.col("rank") <= 10).alias("top10"))
    whole = parts.groupBy(*keys).agg(
        F.sum("n").alias("n_calculations"), F.min("first").alias("first"), F.max("last").alias("last"), F.min("peak").alias("peak"),
        F.min("best").alias("best_rank"), F.sum("top10").alias("top10"), F.max("n").alias("longest_run"))
    return whole.select(
        *keys, "n_calculations", F.col("first.computed_at").alias("first_at"), F.col("last.computed_at").alias("last_at"),
        F.col("first.score").alias("first_score"), F.col("last.score").alias("last_score"), (-F.col("peak.down")).alias("peak_score"),
        F.col("peak.computed_at").alias("peak_at"), "best_rank", "top10", "longest_run")


def plain_doi(doi: Column) -> Column:
    """A DOI without outer spaces, in lower case (A-Z only) and without the resolver's address."""
    low = F.translate(F.trim(doi), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_replace(low, "^https://doi\\.org/", "")


@job
def unmatched_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discussed DOIs without a publication record, the attention they get, and the known DOI they may mean.

    A known DOI is suggested if it differs only in case, outer spaces or the
    resolver's address; of several, the smallest.
    """
    known = read_table(spark, data_dir, "publications").select("doi")
    # Points are summed per DOI first, so a hot DOI is one row in the joins.
    discussed = points(spark, data_dir).groupBy("doi").agg(
        F.count("*").alias("n_points"), F.sum("score").alias("score"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    suggested = known.groupBy(plain_doi(F.col("doi")).alias("plain")).agg(F.min("doi").alias("suggested_doi"))
    return (discussed.join(known, "doi", "left_anti").withColumn("plain", plain_doi(F.col("doi")))
            .join(suggested, "plain", "left").drop("plain"))
