"""Laws of the multi-time jobs: backfills equal fresh calculations, cycles are idempotent."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from trendsmith.sources.sinks import read_history
from trendsmith.plans import maintenance
from trendsmith.plans.trends import trend_rows


def _by_key(df):
    return {r["publication_doi"]: r.asDict() for r in df.collect()}


@pytest.mark.parametrize("name,start", [("month", datetime(2025, 6, 30, 12, tzinfo=timezone.utc)),
                                        ("today", datetime(2025, 6, 30, 23, 20, tzinfo=timezone.utc))])
def test_backfill_rows_equal_fresh_calculations(spark, sf001, tmp_path, name, start):
    hist = maintenance.trend_backfill(spark, sf001, name, start=start, store=str(tmp_path / "h"))
    stamps = sorted({r[0] for r in hist.select("computed_at").distinct().collect()})
    assert stamps
    for t in (stamps[0], stamps[-1]):
        at = t.replace(tzinfo=timezone.utc) if t.tzinfo is None else t
        got = _by_key(hist.filter(F.col("computed_at") == F.lit(t)))
        want = _by_key(trend_rows(spark, sf001, name, at))
        assert got.keys() == want.keys()
        for k, row in want.items():
            for c, v in row.items():
                if isinstance(v, float):
                    assert got[k][c] == pytest.approx(v, rel=1e-9, abs=1e-9), (t, k, c)
                else:
                    assert got[k][c] == v, (t, k, c)


def test_refresh_cycle_is_idempotent(spark, sf0001, tmp_path):
    store = str(tmp_path / "c")
    first = {(r["publication_doi"], r["duration"]): r["score"]
             for r in maintenance.trend_refresh_cycle(spark, sf0001, store=store).collect()}
    second = {(r["publication_doi"], r["duration"]): r["score"]
              for r in maintenance.trend_refresh_cycle(spark, sf0001, store=store).collect()}
    assert first == second
    history = read_history(spark, f"{store}/history")
    assert history.groupBy("publication_doi", "duration", "computed_at").count().filter("count > 1").count() == 0


def test_rank_changes_match_pandas(spark, sf001):
    from trendsmith.sources.tables import read_table
    got = {r["publication_doi"]: r for r in maintenance.trend_rank_changes(spark, sf001).collect()}
    old = read_table(spark, sf001, "prior_trends").filter("duration = 'month'").toPandas()
    new = trend_rows(spark, sf001, "month").toPandas()
    old["rk"] = old["score"].rank(method="min", ascending=False).astype(int)
    new["rk"] = new["score"].rank(method="min", ascending=False).astype(int)
    keys = set(old["publication_doi"]) | set(new["publication_doi"])
    assert set(got) == keys
    o = dict(zip(old["publication_doi"], old["rk"]))
    n = dict(zip(new["publication_doi"], new["rk"]))
    for k in keys:
        assert got[k]["old_rank"] == o.get(k)
        assert got[k]["new_rank"] == n.get(k)
        if k in o and k in n:
            assert got[k]["rank_change"] == o[k] - n[k]
        else:
            assert got[k]["rank_change"] is None
