"""Streams equal batch runs, whatever the batch boundaries and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import _close, _norm
from trendsmith.plans import streams, tiers
from trendsmith.sources.tables import read_table
from trendsmith.streaming import jobs as S


def _rows(df, key):
    return {tuple(_norm(r[k]) for k in key): r.asDict() for r in df.collect()}


def _same(a, b, key):
    ra, rb = _rows(a, key), _rows(b, key)
    assert ra.keys() == rb.keys()
    for k in ra:
        for c in ra[k]:
            assert _close(_norm(ra[k][c]), _norm(rb[k][c]), 1e-9), (k, c)


@pytest.fixture(scope="module")
def split_events(spark, sf0001, tmp_path_factory):
    """The smallest events table cut into three files in topic_offset order."""
    d = str(tmp_path_factory.mktemp("split"))
    work = str(tmp_path_factory.mktemp("split_work"))
    ev = read_table(spark, sf0001, "discussion_events")
    cuts = ev.approxQuantile("topic_offset", [1 / 3, 2 / 3], 0.0)
    bounds = [(None, cuts[0]), (cuts[0], cuts[1]), (cuts[1], None)]
    for i, (lo, hi) in enumerate(bounds):
        part = ev
        if lo is not None:
            part = part.filter(F.col("topic_offset") >= lo)
        if hi is not None:
            part = part.filter(F.col("topic_offset") < hi)
        out = os.path.join(work, str(i))
        part.coalesce(1).write.parquet(out)
        (name,) = [f for f in os.listdir(out) if f.endswith(".parquet")]
        os.rename(os.path.join(out, name), os.path.join(d, f"discussion_events-{i}.parquet"))
    for t in ("publications", "prior_trends", "discussion_counts", "discussion_terms"):
        os.symlink(os.path.join(sf0001, f"{t}.parquet"), os.path.join(d, f"{t}.parquet"))
    return d


def test_cascade_stream_equals_batch(spark, sf0001, split_events, tmp_path):
    got = streams.rollup_cascade_stream(spark, split_events, store=str(tmp_path / "s"), max_files=1)
    want = tiers.rollup_cascade(spark, sf0001, store=str(tmp_path / "b"))
    _same(got, want, ["tier", "doi", "ts"])


@pytest.fixture(scope="module")
def events_folder(spark, sf0001, tmp_path_factory):
    """A data folder whose events table is a folder of files, as Spark writes tables."""
    d = str(tmp_path_factory.mktemp("folder"))
    events = read_table(spark, sf0001, "discussion_events").filter("timestamp >= '2025-06-24'")
    events.repartition(3).write.parquet(f"{d}/discussion_events.parquet")
    return d


def test_stream_tier_of_a_table_in_a_folder(spark, events_folder, tmp_path):
    got = streams.rollup_stream_tier(spark, events_folder, store=str(tmp_path / "s"))
    want = tiers.rollup_cascade(spark, events_folder, store=str(tmp_path / "b")).filter("tier = 'today'").drop("tier")
    assert want.count()
    _same(got, want, ["doi", "ts"])


def test_cascade_stream_without_points_is_empty(spark, sf0001, tmp_path):
    read_table(spark, sf0001, "discussion_events").filter("timestamp IS NULL").write.parquet(f"{tmp_path}/discussion_events.parquet")
    assert streams.rollup_cascade_stream(spark, str(tmp_path), store=str(tmp_path / "s")).isEmpty()


def test_stream_kpis_of_a_table_in_a_folder(spark, events_folder, tmp_path):
    got = streams.kpi_refresh_stream(spark, events_folder, store=str(tmp_path / "s"))
    want = tiers.kpi_snapshot(spark, events_folder, store=str(tmp_path / "b"))
    assert want.count() >= 3
    _same(got, want, ["duration"])


def test_streaming_refreshes_equal_batch_jobs(spark, sf0001, split_events, tmp_path):
    from trendsmith.plans import maintenance
    kpis = streams.kpi_refresh_stream(spark, split_events, store=str(tmp_path / "k"), max_files=1)
    want = tiers.kpi_snapshot(spark, sf0001, store=str(tmp_path / "kb"))
    _same(kpis, want, ["duration"])
    snap = streams.trend_refresh_stream(spark, split_events, store=str(tmp_path / "t"), max_files=1)
    fresh = maintenance.trend_currently(spark, sf0001, store=str(tmp_path / "tb"))
    if fresh.count():
        _same(snap, fresh, ["publication_doi", "duration"])
    else:
        _same(snap, read_table(spark, sf0001, "prior_trends").filter("duration = 'currently'"), ["publication_doi", "duration"])
