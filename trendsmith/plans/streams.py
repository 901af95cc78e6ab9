"""Streaming jobs run to completion over an input table (available-now triggers).

In production the same queries run on processing-time triggers against a
growing source; here each job drains its input, as a replay or catch-up
does, and returns the resulting stored table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendsmith.config import DEFAULT_AS_OF, HORIZON_NAMES
from trendsmith.functions.timefn import to_col
from trendsmith.operators.topics import entity_counts, top_entities
from trendsmith.plans.common import TimeLike, job
from trendsmith.session import new_run_dir
from trendsmith.sources import sinks
from trendsmith.sources.raw_tier import event_points, read_raw, unseen_points
from trendsmith.sources.tables import read_events, read_table
from trendsmith.sources.versions import Table
from trendsmith.streaming import corrections
from trendsmith.streaming import jobs as S
from trendsmith.streaming.store import StreamStore

TIER_NAMES = ("today", "week", "month", "year", "history")


def _store(spark: SparkSession, name: str, store: str | None) -> StreamStore:
    return StreamStore(store or new_run_dir(spark, name))


@job
def ingest_event_stream(spark: SparkSession, data_dir: str, store: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Raw topic messages streamed into the raw tier, bad messages quarantined."""
    st = _store(spark, "ingest_event_stream", store)
    S.start_message_ingest(spark, data_dir, st, max_files=max_files)
    return read_raw(spark, st.raw)


@job
def rollup_stream_tier(spark: SparkSession, data_dir: str, store: str | None = None,
                       max_files: int | None = None) -> DataFrame:
    """Delivered events streamed into the raw tier and rolled up into 2-minute windows."""
    st = _store(spark, "rollup_stream_tier", store)
    S.start_event_ingest(spark, data_dir, st, max_files=max_files)
    S.run_cascade(spark, st, tiers=("today",))
    return sinks.read_tier(spark, st.tier("today"))


@job
def rollup_cascade_stream(spark: SparkSession, data_dir: str, store: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """The whole tier cascade as chained streaming queries, one per tier."""
    st = _store(spark, "rollup_cascade_stream", store)
    S.start_event_ingest(spark, data_dir, st, max_files=max_files)
    S.run_cascade(spark, st)
    return S.read_tiers(spark, st, TIER_NAMES)


@job
def kpi_refresh_stream(spark: SparkSession, data_dir: str, as_of: TimeLike = DEFAULT_AS_OF,
                       store: str | None = None, max_files: int | None = None) -> DataFrame:
    """Events streamed into the tiers, then the KPI refresh of every due horizon at ``as_of``.

    Returns the newest KPI snapshot. ``streaming.jobs.start_ticker`` runs the
    same refresh on a fixed trigger when the job runs continuously.
    """
    st = _store(spark, "kpi_refresh_stream", store)
    S.start_event_ingest(spark, data_dir, st, max_files=max_files)
    S.run_cascade(spark, st, tiers=("today", "week", "month", "year"))
    return S.refresh_kpis(spark, st, as_of)


@job
def trend_refresh_stream(spark: SparkSession, data_dir: str, as_of: TimeLike = DEFAULT_AS_OF,
                         store: str | None = None, max_files: int | None = None) -> DataFrame:
    """Events streamed into the raw tier, then the 'currently' trend refresh at ``as_of``.

    The snapshot (seeded from the earlier snapshot) gets its 'currently'
    rows replaced, the history an appended copy, and the topic ranking is
    refreshed. Returns the snapshot's 'currently' rows.
    """
    st = _store(spark, "trend_refresh_stream", store)
    sinks.seed_snapshot(read_table(spark, data_dir, "prior_trends"), st.snapshot)
    S.start_event_ingest(spark, data_dir, st, max_files=max_files)
    top = top_entities(entity_counts(read_table(spark, data_dir, "discussion_counts"),
                                     read_table(spark, data_dir, "discussion_terms")))
    S.refresh_trends(spark, st, as_of, "currently", read_table(spark, data_dir, "publications"), top)
    return sinks.read_snapshot(spark, st.snapshot).filter(F.col("duration") == "currently")


def merge_events(spark: SparkSession, store: StreamStore, events: DataFrame) -> DataFrame:
    """Merge events into the stored raw tier and correct the windows they touch in all coarser tiers.

    Returns one row per corrected window with its score and count before (null
    if the window is new) and after. Events that are stored already change
    nothing. An interrupted merge is completed on the way.
    """
    corrections.resume(spark, store)
    return corrections.correct(spark, store, unseen_points(event_points(events), store.raw))


@job
def catch_up_run(spark: SparkSession, data_dir: str, cut: TimeLike = datetime(2025, 6, 30),
                 as_of: TimeLike = DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """Catch up after an outage at ``cut``: merge the events received since, then refresh KPIs and trends.

    A new store is first filled with the events received before. Only windows
    that the pending events touch are computed again; the refreshes read the
    stored tiers. Returns the corrected windows of all tiers with their old and
    new values. A second run finds nothing pending and changes no tier. A run after
    an interrupted one completes it and returns what that one would have.
    """
    st = _store(spark, "catch_up_run", store)
    events = read_events(spark, data_dir)
    if corrections.resume(spark, st) or not Table(spark, st.raw).exists():
        merge_events(spark, st, events.filter(F.col("received_at") < to_col(cut)))
    corrected = merge_events(spark, st, events.filter(F.col("received_at") >= to_col(cut)))
    if Table(spark, st.raw).exists():
        S.refresh_kpis(spark, st, as_of)
        for name in HORIZON_NAMES:
            S.refresh_trends(spark, st, as_of, name)
    return corrected
