"""Trend snapshot maintenance: per-horizon refresh jobs, merges, replacements,
history and backfills."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendsmith import schemas
from trendsmith.config import DEFAULT_AS_OF, HORIZON_NAMES, horizon
from trendsmith.functions.timefn import minus, to_col
from trendsmith.operators.ranking import rank_desc
from trendsmith.operators.refreshes import Ticks, trend_tables
from trendsmith.operators.rollup import tier_between
from trendsmith.operators.topics import top_entities
from trendsmith.plans.common import TimeLike, job, points
from trendsmith.plans.ranking import DEFAULT_TOPIC, entity_table, ranked_snapshot, topic_filtered
from trendsmith.plans.trends import trend_rows
from trendsmith.session import new_run_dir
from trendsmith.sources.sinks import (append_history, read_snapshot, refresh_ranking, replace_snapshot, seed_snapshot,
                                      stage, upsert_rows, with_computed_at, write_snapshot)
from trendsmith.sources.tables import read_table


def _init_snapshot(spark: SparkSession, data_dir: str, store: str) -> str:
    """The stored snapshot; a new store starts with the earlier snapshot in the inputs."""
    path = f"{store}/trending"
    seed_snapshot(read_table(spark, data_dir, "prior_trends"), path)
    return path


def refresh_horizon(spark: SparkSession, data_dir: str, name: str, as_of: TimeLike,
                    snapshot_path: str, history_path: str, tiers: str | None = None) -> DataFrame:
    """Compute one horizon, then replace its snapshot rows and append them to the history.

    The result is staged (fully computed) before anything is written, so a
    failing calculation leaves the snapshot and history untouched; an empty
    result keeps the old rows of the horizon.
    """
    rows = stage(trend_rows(spark, data_dir, name, as_of, tiers=tiers))
    if replace_snapshot(rows, snapshot_path, name, staged=True):
        append_history(rows, history_path, to_col(as_of))
    return rows


def _trend_job(name: str):
    def run(spark: SparkSession, data_dir: str, as_of: TimeLike = DEFAULT_AS_OF,
            store: str | None = None, tiers: str | None = None) -> DataFrame:
        store = store or new_run_dir(spark, f"trend_{name}")
        snap = _init_snapshot(spark, data_dir, store)
        return refresh_horizon(spark, data_dir, name, as_of, snap, f"{store}/history", tiers)
    run.__name__ = f"trend_{name}"
    hz = horizon(name)
    source = "raw points" if name == "currently" else f"'{name}' tier"
    run.__doc__ = (f"Trend metrics of every publication with more than {hz.min_count} rows of the "
                   f"{source} in the last {hz.lookback}; replaces the '{name}' rows of the stored "
                   f"snapshot (unless empty) and appends them to the history. A store of "
                   f"maintained tiers can be given as ``tiers``.")
    return job(run)


trend_currently = _trend_job("currently")
trend_today = _trend_job("today")
trend_week = _trend_job("week")
trend_month = _trend_job("month")
trend_year = _trend_job("year")


@job
def trend_snapshot_merge(spark: SparkSession, data_dir: str, name: str = "month",
                         as_of: TimeLike = DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """Upsert fresh trend rows into the snapshot on (publication_doi, duration).

    Old rows without a fresh row stay, including those of publications that
    are no longer eligible. The merged snapshot is checked for unique keys
    and written in place of the old one.
    """
    store = store or new_run_dir(spark, "trend_snapshot_merge")
    path = _init_snapshot(spark, data_dir, store)
    new = stage(trend_rows(spark, data_dir, name, as_of))
    write_snapshot(stage(upsert_rows(read_snapshot(spark, path), new, ("publication_doi", "duration"))), path)
    return read_snapshot(spark, path)


@job
def trend_snapshot_replace(spark: SparkSession, data_dir: str, name: str = "today",
                           as_of: TimeLike = DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """Replace one horizon's rows of the snapshot; other horizons stay and an empty result changes nothing."""
    store = store or new_run_dir(spark, "trend_snapshot_replace")
    path = _init_snapshot(spark, data_dir, store)
    new = trend_rows(spark, data_dir, name, as_of)
    replace_snapshot(new, path, name)
    return read_snapshot(spark, path)


@job
def trend_history_append(spark: SparkSession, data_dir: str, name: str = "month",
                         as_of: TimeLike = DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """Append one horizon's fresh trend rows, stamped with the calculation time, to the history."""
    store = store or new_run_dir(spark, "trend_history_append")
    rows = stage(with_computed_at(trend_rows(spark, data_dir, name, as_of), to_col(as_of)))
    append_history(rows, f"{store}/history")
    return rows


@job
def trend_refresh_cycle(spark: SparkSession, data_dir: str, as_of: TimeLike = DEFAULT_AS_OF,
                        topic: str = DEFAULT_TOPIC, store: str | None = None) -> DataFrame:
    """One scheduled cycle: all five horizons into the snapshot, then the topic ranking.

    Every horizon is computed and staged before the first write, so a failing
    horizon leaves the stored snapshot intact. Horizons with an empty result
    keep their old rows.
    """
    store = store or new_run_dir(spark, "trend_refresh_cycle")
    path = _init_snapshot(spark, data_dir, store)
    fresh = {name: stage(trend_rows(spark, data_dir, name, as_of)) for name in HORIZON_NAMES}
    for name, rows in fresh.items():
        if replace_snapshot(rows, path, name, staged=True):
            append_history(rows, f"{store}/history", to_col(as_of))
    snapshot = read_snapshot(spark, path)
    pubs = read_table(spark, data_dir, "publications")
    ranking = topic_filtered(ranked_snapshot(snapshot, pubs), top_entities(entity_table(spark, data_dir)), topic)
    refresh_ranking(ranking, f"{store}/ranking")
    return snapshot


@job
def trend_backfill(spark: SparkSession, data_dir: str, name: str = "month",
                   start: TimeLike = datetime(2025, 6, 30), end: TimeLike = DEFAULT_AS_OF,
                   store: str | None = None) -> DataFrame:
    """Rebuild a horizon's trend history at every scheduled refresh time in (start, end].

    All refresh times are computed in one job, which sums the rows that the same
    refreshes see only once (see ``operators.refreshes``). The rows are appended
    to the history.
    """
    hz = horizon(name)
    ticks = Ticks.between(start, end, hz.refresh_every)
    rows = tier_between(points(spark, data_dir), name, minus(ticks.time(F.lit(1)), hz.lookback),
                        ticks.time(F.lit(ticks.count)))
    table = trend_tables(rows, hz, ticks)
    out = stage(table.withColumn("computed_at", F.col("as_of")).select(*schemas.TREND_COLUMNS, "computed_at"))
    store = store or new_run_dir(spark, "trend_backfill")
    append_history(out, f"{store}/history")
    return out


@job
def trend_rank_changes(spark: SparkSession, data_dir: str, name: str = "month",
                       as_of: TimeLike = DEFAULT_AS_OF) -> DataFrame:
    """How each publication's rank in one horizon moved between the stored snapshot and now.

    Both rankings give ties a shared rank (1, 1, 3). A publication present on
    only one side has a null rank on the other side and a null change;
    ``rank_change`` is positive when the publication climbed.
    """
    old = read_table(spark, data_dir, "prior_trends").filter(F.col("duration") == F.lit(name))
    old = rank_desc(old.select("publication_doi", "score"), "score").select(
        "publication_doi", F.col("score").alias("old_score"), F.col("rank").alias("old_rank"))
    new = rank_desc(trend_rows(spark, data_dir, name, as_of).select("publication_doi", "score"), "score").select(
        "publication_doi", F.col("score").alias("new_score"), F.col("rank").alias("new_rank"))
    both = old.join(new, "publication_doi", "full")
    return both.select("publication_doi", F.lit(name).alias("duration"), "old_rank", "new_rank",
                       (F.col("old_rank") - F.col("new_rank")).alias("rank_change"), "old_score", "new_score")
