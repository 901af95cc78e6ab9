"""The timetable of the periodic refreshes, and running whatever is due.

Each horizon has its own interval for trends and for KPIs, and the digest comes
once a day. Trend refreshes start at different minutes, so they do not pile up.
All of them run one after the other, in the order in which they are due. The
last finished due time is kept in the store: a restart goes on after it, so no
due time is skipped or repeated.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendsmith.config import DAY, HORIZONS, HOUR, MINUTE, as_utc
from trendsmith.operators import digest as D
from trendsmith.sources import sinks
from trendsmith.sources.versions import Ledger, Table
from trendsmith.streaming.jobs import refresh_kpis, refresh_trends, start_ticker
from trendsmith.streaming.store import StreamStore

# How long after midnight (UTC) the first trend refresh of each horizon is due; the others follow at its interval.
FIRST_REFRESH = {"currently": timedelta(0), "today": MINUTE, "week": 25 * MINUTE, "month": 5 * MINUTE, "year": 2 * HOUR + 4 * MINUTE}
FIRST_DIGEST = 5 * HOUR + 59 * MINUTE
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


@dataclass(frozen=True, order=True)
class Due:
    """One refresh: when it is due, what it is (its place in the order of work) and for which horizon."""

    time: datetime
    order: int
    kind: str
    name: str


def _times(since: datetime, until: datetime, first: timedelta, every: timedelta) -> list[datetime]:
    """The times first + k * every after the epoch with since < time <= until."""
    start = EPOCH + first
    return [start + k * every for k in range((since - start) // every + 1, (until - start) // every + 1)]


def due_between(since: datetime, until: datetime) -> list[Due]:
    """All refreshes with since < due time <= until, in the order in which they run."""
    since, until = as_utc(since), as_utc(until)
    found = [Due(t, 2, "digest", "today") for t in _times(since, until, FIRST_DIGEST, DAY)]
    for name, hz in HORIZONS.items():
        found += [Due(t, 0, "kpis", name) for t in _times(since, until, timedelta(0), hz.kpi_every)]
        found += [Due(t, 1, "trends", name) for t in _times(since, until, FIRST_REFRESH[name], hz.refresh_every)]
    return sorted(found)


@dataclass(frozen=True)
class Listings:
    """What rankings and digests need beside the trends: publications, their top entities and their authors."""

    publications: DataFrame
    top: DataFrame
    publication_authors: DataFrame
    authors: DataFrame
    topic: str = "COVID-19"


def refresh_digest(spark: SparkSession, store: StreamStore, when: datetime, listings: Listings) -> DataFrame:
    """Write the digest of the day from the stored ranking, in place of an earlier one of that day."""
    ranking = Table(spark, store.ranking).read().filter(F.col("duration") == "today")
    best = D.top_distinct_ranks(ranking, listings.publication_authors, listings.authors)
    day = F.lit(as_utc(when).date())
    row = sinks.stage(D.daily_digest(best).select(day.alias("day"), "*"))
    Table(spark, store.digests).write(row, F.col("day").cast("string"))
    return row


def _run(spark: SparkSession, store: StreamStore, due: Due, listings: Listings | None) -> None:
    if due.kind == "kpis":
        refresh_kpis(spark, store, due.time, (due.name,))
    elif due.kind == "trends":
        more = (listings.publications, listings.top, listings.topic) if listings else ()
        refresh_trends(spark, store, due.time, due.name, *more)
    elif listings and Table(spark, store.ranking).exists():
        refresh_digest(spark, store, due.time, listings)


def run_due(spark: SparkSession, store: StreamStore, now: datetime, listings: Listings | None = None,
            before: Callable[[datetime], None] | None = None) -> list[Due]:
    """Run every refresh that fell due since the last call, up to ``now``; returns them.

    The first call on a store starts the timetable: it runs what is due in the
    minute before ``now``. ``before`` is called ahead of each due time, for
    example to merge the events that have arrived by then. Each due time is
    noted once all its refreshes are done; one that was cut short is repeated
    and stores nothing twice.
    """
    done = Ledger(spark, store.timetable)
    number, last = done.latest()
    since = datetime.fromisoformat(last["done"]) if last else as_utc(now) - MINUTE
    found = due_between(since, now)
    for time in sorted({d.time for d in found}):
        if before:
            before(time)
        for due in found:
            if due.time == time:
                _run(spark, store, due, listings)
        number = done.add({"done": time.isoformat()}, number)
    return found


def start_refreshes(spark: SparkSession, store: StreamStore, listings: Listings | None = None, every: timedelta = MINUTE):
    """Keep KPIs, trends, rankings and digests current on their timetable, whether events arrive or not."""
    return start_ticker(spark, every, lambda now: run_due(spark, store, now, listings), store.checkpoint("timetable"))
