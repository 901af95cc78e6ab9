"""Stored-table semantics: snapshot replace and merge, history, rankings, retention."""

import pytest
from pyspark.sql import functions as F

from trendsmith import schemas
from trendsmith.sources import sinks
from trendsmith.sources.tables import read_table


def _trend_row(doi, duration, score):
    vals = {c: 0.0 for c, _ in schemas.TREND_METRICS}
    vals["count"] = 1
    vals["score"] = score
    return (doi, duration, *[vals[c] for c, _ in schemas.TREND_METRICS])


def _frame(spark, rows):
    return spark.createDataFrame(rows, schemas.TRENDS)


def _scores(df):
    return {(r["publication_doi"], r["duration"]): r["score"] for r in df.collect()}


def test_replace_snapshot_touches_one_horizon_and_keeps_old_rows_on_empty(spark, tmp_path):
    path = str(tmp_path / "trending")
    sinks.write_snapshot(_frame(spark, [_trend_row("a", "today", 1.0), _trend_row("b", "today", 2.0),
                                        _trend_row("a", "month", 3.0)]), path)
    assert sinks.replace_snapshot(_frame(spark, [_trend_row("c", "today", 9.0)]), path, "today")
    assert _scores(sinks.read_snapshot(spark, path)) == {("c", "today"): 9.0, ("a", "month"): 3.0}
    assert not sinks.replace_snapshot(_frame(spark, []), path, "today")
    assert _scores(sinks.read_snapshot(spark, path)) == {("c", "today"): 9.0, ("a", "month"): 3.0}
    with pytest.raises(ValueError):
        sinks.replace_snapshot(_frame(spark, [_trend_row("x", "week", 1.0)]), path, "today")


def test_upsert_rows_is_delete_then_insert(spark):
    old = _frame(spark, [_trend_row("a", "month", 1.0), _trend_row("b", "month", 2.0)])
    new = _frame(spark, [_trend_row("b", "month", 5.0), _trend_row("c", "month", 6.0)])
    got = _scores(sinks.upsert_rows(old, new, ("publication_doi", "duration")))
    assert got == {("a", "month"): 1.0, ("b", "month"): 5.0, ("c", "month"): 6.0}


def test_history_append_is_idempotent_per_calculation_time(spark, tmp_path):
    path = str(tmp_path / "history")
    rows = _frame(spark, [_trend_row("a", "month", 1.0)])
    t1, t2 = F.lit("2025-07-01 00:00:00.700").cast("timestamp"), F.lit("2025-07-01 03:00:00").cast("timestamp")
    sinks.append_history(rows, path, t1)
    sinks.append_history(rows, path, t1)
    sinks.append_history(rows, path, t2)
    hist = sinks.read_history(spark, path)
    assert hist.count() == 2
    assert "sum_followers" in hist.columns
    stamps = sorted(str(r[0]) for r in hist.select("computed_at").collect())
    assert stamps == ["2025-07-01 00:00:00", "2025-07-01 03:00:00"]


def test_ranking_refresh_rejects_duplicate_keys(spark, tmp_path):
    dup = _frame(spark, [_trend_row("a", "today", 1.0), _trend_row("a", "today", 2.0)])
    with pytest.raises(ValueError):
        sinks.refresh_ranking(dup, str(tmp_path / "ranking"))


def test_snapshot_merge_and_replace_laws(spark, sf001, tmp_path):
    from trendsmith.plans import maintenance
    prior = read_table(spark, sf001, "prior_trends")
    merged = maintenance.trend_snapshot_merge(spark, sf001, store=str(tmp_path / "m"))
    keys = ["publication_doi", "duration"]
    assert merged.groupBy(*keys).count().filter("count > 1").count() == 0
    # Every prior key stays (updated or unchanged).
    assert prior.select(*keys).join(merged.select(*keys), keys, "left_anti").count() == 0
    replaced = maintenance.trend_snapshot_replace(spark, sf001, store=str(tmp_path / "r"))
    others = prior.filter("duration != 'today'")
    assert others.join(replaced, keys, "left_anti").count() == 0


def test_retention_counts_add_up(spark, sf0001, tmp_path):
    from trendsmith.plans.tiers import retention_sweep
    rows = {r["tier"]: r for r in retention_sweep(spark, sf0001, store=str(tmp_path / "t")).collect()}
    assert set(rows) == {"currently", "today", "week", "month", "year", "history"}
    assert rows["history"]["points_removed"] == 0
    assert rows["currently"]["points_removed"] > 0
    raw = read_table(spark, sf0001, "discussion_events")
    from trendsmith.operators.ingest import raw_points
    assert rows["currently"]["points_kept"] + rows["currently"]["points_removed"] == raw_points(raw).count()


def _points(spark, times, score=1.0):
    """Made-up tier rows of one publication."""
    rows = [("a", t, score, 1, 1, *[0.0] * 6) for t in times]
    return spark.createDataFrame(rows, "doi string, ts string, score double, followers long, count long, " + ", ".join(
        f"{c} double" for c in schemas.MEAN_FIELDS)).withColumn("ts", F.col("ts").cast("timestamp")).select(*schemas.TIER_COLUMNS)
