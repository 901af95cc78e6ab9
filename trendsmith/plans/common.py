"""Inputs shared by the jobs."""

from __future__ import annotations

import functools
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession

from trendsmith.config import DEFAULT_AS_OF, Horizon, horizon
from trendsmith.functions.timefn import minus, to_col
from trendsmith.operators.ingest import raw_points
from trendsmith.operators.lookback import scan_range
from trendsmith.operators.rollup import tier_between
from trendsmith.session import configure
from trendsmith.sources.tables import read_events
from trendsmith.streaming.jobs import tier_range
from trendsmith.streaming.store import StreamStore

TimeLike = datetime | str


def job(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Mark a function of (spark, data_dir, ...) as a job: apply the job settings first."""
    @functools.wraps(fn)
    def run(spark: SparkSession, *args, **kwargs) -> DataFrame:
        configure(spark)
        return fn(spark, *args, **kwargs)
    return run


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw tier derived from the delivered events."""
    return raw_points(read_events(spark, data_dir))


def lookback_points(spark: SparkSession, data_dir: str, as_of: TimeLike = DEFAULT_AS_OF,
                    lookback: timedelta = horizon("currently").lookback) -> DataFrame:
    """Raw points of one lookback; the time range reaches the event scan."""
    return scan_range(points(spark, data_dir), to_col(as_of), lookback)


def horizon_rows(spark: SparkSession, data_dir: str, hz: Horizon, as_of: Column,
                 start: Column | None = None, tiers: str | None = None) -> DataFrame:
    """The rows a horizon reads in its lookback: raw points for 'currently', else its own tier of the cascade.

    ``tiers`` names a store whose tiers the streaming jobs maintain; they are
    read as they are. Without it the tier is built from the raw range it needs.
    """
    start = minus(as_of, hz.lookback) if start is None else start
    if tiers:
        return tier_range(spark, StreamStore(tiers), hz.name, start, as_of)
    return tier_between(points(spark, data_dir), hz.name, start, as_of)

