"""Stored tables that several runs share, and messages of the wrong kind."""

import json
import time
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from trendsmith.config import horizon
from trendsmith.functions.timefn import to_col
from trendsmith.operators.ingest import parse_messages
from trendsmith.operators.ordered import running_sum
from trendsmith.operators.ranking import score_ranks
from trendsmith.plans import history, maintenance, ranking, streams, tiers
from trendsmith.plans.common import horizon_rows
from trendsmith.plans.trends import trend_leaders_all_horizons, trend_rows
from trendsmith.sources.sinks import read_snapshot, read_tier
from trendsmith.sources.tables import read_table
from trendsmith.streaming.jobs import start_ticker
from trendsmith.streaming.store import StreamStore

LATER, EARLIER = "2025-07-01T00:00:00Z", "2025-06-30T12:00:00Z"


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ranks_and_totals_do_not_depend_on_reused_exchanges(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        n = 60_000
        rows = spark.range(n).select("id", (F.col("id") % 3).alias("g"), (F.xxhash64("id") % 20_000).alias("s"))
        ranks = score_ranks(rows, "s", ("g",)).toPandas()
        local = rows.toPandas()
        local["rank"] = local.groupby("g").s.rank(method="min", ascending=False).astype(int)
        want = local.drop_duplicates(["g", "s"]).set_index(["g", "s"])["rank"].sort_index()
        assert ranks.set_index(["g", "s"])["rank"].sort_index().astype(int).equals(want)
        sums = running_sum(rows, ("g",), "id", "s", "total").toPandas().sort_values("id")
        assert sums.total.tolist() == local.sort_values("id").groupby("g").s.cumsum().tolist()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_snapshot_keeps_other_horizons_and_earlier_runs(spark, sf001, tmp_path):
    store = str(tmp_path / "s")
    week = maintenance.trend_week(spark, sf001, store=store)
    month = maintenance.trend_month(spark, sf001, store=store)
    held = read_snapshot(spark, f"{store}/trending")
    assert week.count() and month.count()
    for name, rows in (("week", week), ("month", month)):
        assert rows.exceptAll(held.filter(F.col("duration") == name)).isEmpty()
    prior = read_table(spark, sf001, "prior_trends").filter("duration = 'year'")
    assert prior.exceptAll(held).isEmpty()
    maintenance.trend_week(spark, sf001, as_of="2020-01-01T00:00:00Z", store=store)
    assert week.exceptAll(read_snapshot(spark, f"{store}/trending")).isEmpty()


def test_weighted_kpis_keep_the_sums(spark, sf0001, tmp_path):
    plain = {r.duration: r for r in tiers.kpi_snapshot(spark, sf0001, store=str(tmp_path / "k")).collect()}
    for row in tiers.kpi_snapshot_weighted(spark, sf0001).collect():
        other = plain.pop(row.duration)
        assert (row["count"], row.followers, row.pub_count) == (other["count"], other.followers, other.pub_count)
        if row.duration == "currently":
            assert row.length == pytest.approx(other.length)
    assert not plain


def test_kpi_refresh_counts_rows_that_came_later(spark, sf0001, tmp_path):
    data, store = tmp_path / "data", str(tmp_path / "s")
    data.mkdir()
    events = read_table(spark, sf0001, "discussion_events")

    def deliver(half):
        events.filter(F.pmod(F.xxhash64("id"), F.lit(2)) == half).coalesce(1).write.parquet(str(tmp_path / f"half{half}"))
        next((tmp_path / f"half{half}").glob("part-*")).rename(data / f"discussion_events-{half}.parquet")

    deliver(0)
    streams.kpi_refresh_stream(spark, str(data), store=store)
    deliver(1)
    got = {r.duration: r["count"] for r in streams.kpi_refresh_stream(spark, str(data), store=store).collect()}
    want = {r.duration: r["count"] for r in tiers.kpi_snapshot(spark, sf0001, store=str(tmp_path / "b")).collect()}
    assert got == want


def test_jobs_read_maintained_tiers(spark, sf001, tmp_path):
    store = str(tmp_path / "s")
    kpis = streams.kpi_refresh_stream(spark, sf001, store=store)
    # No events can be read from this folder, so the tiers must do.
    nowhere = str(tmp_path / "nowhere")
    assert tiers.kpi_snapshot(spark, nowhere, store=str(tmp_path / "k"), tiers=store).exceptAll(kpis).isEmpty()
    for name in ("currently", "week"):
        stored = {r.publication_doi: r.score for r in trend_rows(spark, nowhere, name, tiers=store).collect()}
        built = {r.publication_doi: r.score for r in trend_rows(spark, sf001, name).collect()}
        assert stored == pytest.approx(built)
    rows = horizon_rows(spark, nowhere, horizon("week"), to_col(LATER), tiers=store)
    # Of the stored files, only those of the months in question are read.
    assert 0 < len(rows.inputFiles()) < len(read_tier(spark, StreamStore(store).tier("week")).inputFiles())


def test_ticker_runs_without_new_events(spark, tmp_path):
    seen = []
    query = start_ticker(spark, timedelta(seconds=1), seen.append, str(tmp_path / "c"))
    try:
        for _ in range(60):
            if len(seen) >= 2:
                break
            time.sleep(0.5)
    finally:
        query.stop()
    assert len(seen) >= 2 and seen[0] < seen[1]


def test_leaders_are_the_best_of_each_horizon(spark, sf001):
    leaders = trend_leaders_all_horizons(spark, sf001, k=3).toPandas()
    month = trend_rows(spark, sf001, "month").toPandas().sort_values("score", ascending=False)
    mine = leaders[leaders.duration == "month"].sort_values("score", ascending=False)
    assert mine.score.tolist() == pytest.approx(month.score.tolist()[:len(mine)]) and 3 <= len(mine)
    assert leaders["rank"].max() <= 3 and leaders.duration.nunique() >= 3


def message(**changes):
    """A made-up valid topic message with some values changed."""
    processed = dict(score=1.5, contains_abstract_raw=0.1, sentiment_raw=0.2, followers=3, length=4, question_mark_count=0,
                     exclamation_mark_count=0, bot_rating=0.1, time_score=1, type_factor=1, user_score=1, content_score="2.5")
    outer = {k: changes.pop(k) for k in ("timestamp",) if k in changes}
    doi = changes.pop("doi", "10.1/x")
    return json.dumps({"id": "a", "timestamp": "2025-01-02T03:04:05Z", "obj": {"data": {"doi": doi}},
                       "subj": {"processed": processed | changes}} | outer)


def test_messages_of_the_wrong_kind_are_rejected(spark):
    good = [message(), message(score="7"), message(timestamp="2025-01-02T03:04:05"), message(timestamp="2025-01-02T05:04:05+02:00")]
    json_faults = [message() + message(), message() + " tail", message() + "}", "[" + message() + "]", "", "null", message()[:-5]]
    kind_faults = [message(doi={"a": 1}), message(doi=5), message(doi=True), message(bot_rating="NaN"), message(score="NaN"),
                   message(score="7d"), message(timestamp=2024), message(timestamp="T12:30"), message(timestamp="2025-01-02")]
    payloads = good + json_faults + kind_faults
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        table = spark.createDataFrame(list(enumerate(payloads)), "topic_offset long, payload string").withColumn("received_at", F.now())
        rows = parse_messages(table).select("topic_offset", "reason", F.unix_micros("ts").alias("us"), "doi").orderBy("topic_offset").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r.reason for r in rows] == [None] * len(good) + ["bad_json"] * len(json_faults) + ["missing_field"] * len(kind_faults)
    assert {r.us for r in rows[:len(good)]} == {1735787045000000} and rows[0].doi == "10.1/x"


def test_history_of_one_publication(spark, sf001):
    doi = "10.5555/rx.2025.06.27.h000001"
    whole = history.trend_history_range(spark, sf001)
    parts = [history.trend_history_range(spark, sf001, doi, a, b)
             for a, b in (("2025-06-01T00:00:00Z", "2025-06-20T00:00:00Z"), ("2025-06-20T00:00:00Z", LATER))]
    assert whole.count() and whole.exceptAll(parts[0].unionByName(parts[1])).isEmpty()
    assert whole.count() == whole.select("duration", "computed_at").distinct().count() == sum(p.count() for p in parts)


def test_development_matches_a_plain_computation(spark, sf0001):
    rows = read_table(spark, sf0001, "trend_history").toPandas().drop_duplicates()
    rows["rank"] = rows.groupby(["duration", "computed_at"]).score.rank(method="min", ascending=False).astype(int)
    rows["number"] = rows.groupby("duration").computed_at.rank(method="dense").astype(int)
    got = {(r.publication_doi, r.duration): r for r in history.trend_development(spark, sf0001).collect()}
    groups = dict(list(rows.sort_values("computed_at").groupby(["publication_doi", "duration"])))
    assert got.keys() == groups.keys()
    for key, own in groups.items():
        run = longest = 1
        for step in own.number.diff().iloc[1:]:
            run = run + 1 if step == 1 else 1
            longest = max(longest, run)
        peak = own[own.score == own.score.max()].iloc[0]
        assert tuple(got[key][2:]) == (len(own), own.computed_at.iloc[0], own.computed_at.iloc[-1], own.score.iloc[0], own.score.iloc[-1],
                                       peak.score, peak.computed_at, own["rank"].min(), (own["rank"] <= 10).sum(), longest)


def test_every_point_is_matched_or_listed(spark, sf0001):
    rows = history.unmatched_publications(spark, sf0001).toPandas()
    known = {r.doi for r in read_table(spark, sf0001, "publications").collect()}
    points = history.points(spark, sf0001).groupBy("doi").count().toPandas()
    assert rows.n_points.sum() + points[points.doi.isin(known)]["count"].sum() == points["count"].sum()
    assert not set(rows.doi) & known and set(rows.suggested_doi.dropna()) <= known and rows.suggested_doi.notna().any()
