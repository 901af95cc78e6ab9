"""Catching up after an outage ends with the tables that an uninterrupted run has."""

from datetime import datetime

import duckdb
import pytest

from tests.compare import assert_matches
from trendsmith.operators.rollup import downsample
from trendsmith.plans import streams, tiers
from trendsmith.sources import sinks
from trendsmith.sources.sinks import read_tier
from trendsmith.sources.tables import read_events
from trendsmith.streaming.jobs import read_tiers
from trendsmith.streaming.store import StreamStore


class Stopped(Exception):
    """Stands for a crash of the job."""


def test_a_new_store_is_filled_without_looking_up_old_windows(spark, last_days, tmp_path, monkeypatch):
    looked_up = []
    monkeypatch.setattr(sinks, "rows_near", lambda rows, path, *_, **__: looked_up.append(path) or read_tier(spark, path))
    store = StreamStore(str(tmp_path / "store"))
    filled = streams.merge_events(spark, store, read_events(spark, last_days))
    assert not [path for path in looked_up if "/tiers/" in path]
    assert_matches(filled.select("tier", "doi", "ts", "score", "count"), last_days,
                   f"SELECT tier, doi, ts, score, count FROM ({tiers.ROLLUP_CASCADE_SQL})", ["tier", "doi", "ts"])
    assert filled.filter("old_score IS NOT NULL OR old_count IS NOT NULL").isEmpty()
