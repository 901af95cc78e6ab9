"""Horizon settings and other fixed parameters of the trend engine."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Default calculation time of the jobs: the end of the covered event period.
DEFAULT_AS_OF = datetime(2025, 7, 1, tzinfo=timezone.utc)

# Each horizon looks back over exactly this many series windows.
SERIES_LENGTH = 60


@dataclass(frozen=True)
class Horizon:
    """One trend horizon and the tier that stores its points."""

    name: str
    lookback: timedelta
    gravity: float  # decay rate of the ranking score, per second (negative)
    min_count: int  # a key needs strictly more points than this to be ranked
    retention: timedelta  # how long the tier of this horizon keeps points
    rollup_window: timedelta | None  # window of the next coarser tier built from this one
    refresh_every: timedelta  # how often the trend job of this horizon runs
    kpi_every: timedelta  # how often the KPI snapshot of this horizon is taken

    @property
    def window(self) -> timedelta:
        """Length of one series window: the lookback split into 60 windows."""
        return self.lookback / SERIES_LENGTH


# The five horizons: lookback, gravity per second, minimum point count, retention,
# the window of the tier rolled up from it, trend refresh interval and KPI interval.
HORIZONS: dict[str, Horizon] = {
    "currently": Horizon("currently", 6 * HOUR, -0.00036, 10, 7 * HOUR,
                         2 * MINUTE, 3 * MINUTE, 1 * MINUTE),
    "today": Horizon("today", 24 * HOUR, -0.000025, 30, 25 * HOUR,
                     20 * MINUTE, 10 * MINUTE, 4 * MINUTE),
    "week": Horizon("week", 7 * DAY, -0.00000357142857, 30, 7 * DAY + HOUR,
                    2 * HOUR, 1 * HOUR, 1 * HOUR),
    "month": Horizon("month", 30 * DAY, -0.000000833333333, 30, 30 * DAY + HOUR,
                     24 * HOUR, 3 * HOUR, 3 * HOUR),
    "year": Horizon("year", 365 * DAY, -0.000000833333333, 30, 365 * DAY + HOUR,
                    3 * DAY, 1 * DAY, 1 * DAY),
}

HORIZON_NAMES = tuple(HORIZONS)

# Tier cascade: each tier is rolled up from the one before it. The raw points
# form the tier of the "currently" horizon; "history" is kept forever.
TIER_ORDER = ("currently", "today", "week", "month", "year", "history")
CASCADE = (
    ("today", "currently", 2 * MINUTE),
    ("week", "today", 20 * MINUTE),
    ("month", "week", 2 * HOUR),
    ("year", "month", 24 * HOUR),
    ("history", "year", 3 * DAY),
)

# The span of a stored partition. Fine tiers have many rows a day and keep few days; coarse tiers are the other way round.
TIER_SPANS = {"currently": "day", "today": "day", "week": "month", "month": "month", "year": "year", "history": "year"}


def horizon(name: str) -> Horizon:
    try:
        return HORIZONS[name]
    except KeyError:
        raise ValueError(f"unknown horizon {name!r}; expected one of {HORIZON_NAMES}") from None


def micros(d: timedelta) -> int:
    """A duration in whole microseconds."""
    return (d.days * 86_400 + d.seconds) * 1_000_000 + d.microseconds


def as_utc(t: datetime | str) -> datetime:
    """Normalise a calculation time to an aware UTC datetime."""
    if isinstance(t, str):
        t = datetime.fromisoformat(t.replace("Z", "+00:00"))
    if t.tzinfo is None:
        t = t.replace(tzinfo=timezone.utc)
    return t.astimezone(timezone.utc)


def epoch_micros(t: datetime | str) -> int:
    t = as_utc(t)
    return micros(t - datetime(1970, 1, 1, tzinfo=timezone.utc))
