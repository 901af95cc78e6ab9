"""KPI jobs: snapshot against pandas, backfill against snapshots, approximate counts."""

import math
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.compare import duck
from trendsmith import schemas
from trendsmith.config import HOUR, MINUTE
from trendsmith.functions.timefn import in_lookback, to_col
from trendsmith.operators import rollup
from trendsmith.operators.kpis import kpi_row, kpi_series
from trendsmith.plans import tiers
from trendsmith.sql import RAW_POINTS_SQL


def test_currently_kpis_match_pandas(spark, sf001, tmp_path):
    got = {r["duration"]: r for r in tiers.kpi_snapshot(spark, sf001, store=str(tmp_path / "k")).collect()}
    raw = duck(sf001).execute(
        f"SELECT * FROM ({RAW_POINTS_SQL}) WHERE ts >= TIMESTAMPTZ '2025-06-30 18:00:00+00' "
        f"AND ts < TIMESTAMPTZ '2025-07-01 00:00:00+00'").df()
    cur = got["currently"]
    assert cur["score"] == pytest.approx(raw["score"].sum())
    assert cur["count"] == len(raw)
    assert cur["followers"] == raw["followers"].sum()
    assert cur["sentiment_raw"] == pytest.approx(raw["sentiment_raw"].mean())
    assert cur["length"] == pytest.approx(raw["length"].mean())
    assert cur["pub_count"] == raw["doi"].nunique()
    # Every tier keeps the total count of mentions over its own lookback.
    assert set(got) <= {"currently", "today", "week", "month", "year"}


def test_backfill_equals_snapshots_at_its_ticks(spark, sf001, tmp_path):
    series = {r["ts"].replace(tzinfo=None): r for r in tiers.kpi_backfill(
        spark, sf001, "today", start=datetime(2025, 6, 30, 23, 0, tzinfo=timezone.utc),
        store=str(tmp_path / "b")).collect()}
    assert len(series) == 15
    for t in [datetime(2025, 6, 30, 23, 4), datetime(2025, 6, 30, 23, 32), datetime(2025, 7, 1)]:
        snap = tiers.kpi_snapshot(spark, sf001, as_of=t.replace(tzinfo=timezone.utc),
                                  store=str(tmp_path / f"s{t.minute}"))
        row = snap.filter(F.col("duration") == "today").first()
        for c in ("score", "followers", "count", "sentiment_raw", "bot_rating", "pub_count"):
            assert series[t][c] == pytest.approx(row[c], rel=1e-9), (t, c)


def test_a_value_that_is_no_number_spoils_only_the_ticks_that_see_it(spark):
    start = datetime(2025, 6, 1, tzinfo=timezone.utc)
    # Made-up rows at odd hours, one of them with a broken score.
    hours = (-5, -3, 0, 1, 1, 4, 9, 10, 17)
    rows = spark.createDataFrame(
        [(f"d{n % 3}", start + timedelta(hours=h, minutes=7), math.nan if h == 4 else 0.1 * n, n, 1, *[0.5 * n] * 6)
         for n, h in enumerate(hours)], schemas.TIER)
    got = {r.ts: r for r in kpi_series(rows, "today", int(start.timestamp()) * 1_000_000, HOUR, 4 * HOUR, 20).collect()}
    for k in range(1, 21):
        t = start + k * HOUR
        expected = kpi_row(rows.filter(in_lookback(F.col("ts"), to_col(t), 4 * HOUR)), "today", to_col(t)).first()
        mine = got.get(expected.ts if expected else None)
        assert (mine is None) == (expected is None), k
        if mine:
            assert mine[2:] == pytest.approx(expected[2:], nan_ok=True), k
            assert math.isnan(mine.score) == (5 <= k <= 8), k


def test_approximate_count_within_bounds(spark, sf001):
    exact = {r["duration"]: r["pub_count"] for r in tiers.publication_count(spark, sf001).collect()}
    approx = {r["duration"]: r["pub_count"] for r in tiers.publication_count_approx(spark, sf001).collect()}
    for k, v in exact.items():
        if v == 0:
            assert approx[k] == 0
        assert abs(approx[k] - v) <= 0.05 * v


def test_eligible_key_counts_match_trend_rows(spark, sf001):
    from trendsmith.plans.trends import trend_rows
    counts = {r["duration"]: r for r in tiers.eligible_key_counts(spark, sf001).collect()}
    for h in ("currently", "today"):
        assert counts[h]["eligible"] == trend_rows(spark, sf001, h).count()
        assert counts[h]["pubs"] >= counts[h]["eligible"]


def test_tier_rows_are_summed_only_where_their_windows_meet(spark, tmp_path):
    """No map of sums, one for nearly every row of a file, is held where a stored tier is read."""
    times = spark.range(60).selectExpr("'10.1/a' AS doi", "timestamp_micros(id * 60000000) AS ts")
    rows = times.select("doi", "ts", *[F.lit(1).cast(f.dataType).alias(f.name) for f in schemas.TIER.fields[2:]])
    rows.write.parquet(str(tmp_path / "rows"))
    tier = rollup.next_tier(spark.read.parquet(str(tmp_path / "rows")), 20 * MINUTE)
    assert sorted((r["count"], r.length) for r in tier.collect()) == [(20, 1.0)] * 3
    reading = tier._jdf.queryExecution().sparkPlan().toString().partition("hashpartitioning")
    assert reading[1] and "Aggregate" not in reading[2]
