"""Stored sketches of the publications discussed: merging, lost points, and the streaming query."""

from datetime import datetime, timezone

import pytest

from trendsmith.config import DEFAULT_AS_OF
from trendsmith.plans import tiers
from trendsmith.streaming import jobs as S
from trendsmith.streaming.sketches import start_sketches
from trendsmith.streaming.store import StreamStore


def counts(df):
    return {r.duration: r.pub_count for r in df.collect()}


def test_streamed_sketches_count_like_the_points(spark, last_days, tmp_path):
    store = StreamStore(str(tmp_path / "s"))
    S.start_event_ingest(spark, last_days, store)
    start_sketches(spark, store)
    # A calculation time within an hour cuts a window at both ends of each lookback.
    for as_of in (DEFAULT_AS_OF, datetime(2025, 6, 29, 13, 37, 5, tzinfo=timezone.utc)):
        exact = counts(tiers.publication_count(spark, last_days, as_of))
        assert exact == pytest.approx(counts(tiers.publication_count_approx(spark, last_days, as_of, tiers=store.root)), rel=0.04)
    early = datetime(2020, 1, 1, tzinfo=timezone.utc)
    assert set(counts(tiers.publication_count_approx(spark, last_days, early, tiers=store.root)).values()) == {0}
