"""Time arithmetic on timestamp columns, in exact integer microseconds."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendsmith.config import as_utc, micros

DAY_US = 86_400 * 1_000_000


def ts_lit(t: datetime | str) -> Column:
    """A calculation time as a timestamp literal (UTC)."""
    return F.lit(as_utc(t)).cast("timestamp")


def to_col(t: datetime | str | Column) -> Column:
    return t if isinstance(t, Column) else ts_lit(t)


def interval(d: timedelta) -> Column:
    """A day-time interval literal; with a literal time it folds to a constant,
    so range filters built from it still reach the Parquet scan."""
    return F.make_dt_interval(days=F.lit(d.days), secs=F.lit(d.seconds + d.microseconds / 1e6))


def minus(t: Column, d: timedelta) -> Column:
    return t - interval(d)


def plus(t: Column, d: timedelta) -> Column:
    return t + interval(d)


def in_lookback(ts: Column, as_of: Column, lookback: timedelta) -> Column:
    """Half-open range ``as_of - lookback <= ts < as_of``."""
    return (ts >= minus(as_of, lookback)) & (ts < as_of)


def bucket_of_micros(us: Column, every: timedelta) -> Column:
    """Floor of ``us / every``: the epoch-aligned window number, exact for any sign."""
    w = F.lit(micros(every))
    return ((us - F.pmod(us, w)) / w).cast("long")


def bucket(ts: Column, every: timedelta) -> Column:
    """Number of the epoch-aligned tumbling window of length ``every`` holding ``ts``."""
    return bucket_of_micros(F.unix_micros(ts), every)


def bucket_end(b: Column, every: timedelta) -> Column:
    """End time of window number ``b``: the stamp of a rolled-up row."""
    return F.timestamp_micros((b + F.lit(1)) * F.lit(micros(every)))


def age_seconds(ts: Column, as_of: Column) -> Column:
    """Fractional seconds from ``ts`` to the calculation time."""
    return (F.unix_micros(as_of) - F.unix_micros(ts)) / F.lit(1_000_000.0)


def utc_date(ts: Column) -> Column:
    """Calendar date of ``ts`` in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_US)).cast("int"))


def snapshot_time(as_of: Column) -> Column:
    """Calculation time truncated to whole seconds, as stamped on history rows."""
    return F.date_trunc("second", as_of)
