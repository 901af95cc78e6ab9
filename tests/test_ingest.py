"""Parsing and validation of raw topic messages and delivered events."""

import json

from pyspark.sql import functions as F

from trendsmith import schemas
from trendsmith.operators import ingest as I

PROCESSED = {"score": 6.5, "contains_abstract_raw": 0.25, "sentiment_raw": 0.1, "followers": 690,
             "length": 89, "question_mark_count": 0, "exclamation_mark_count": 1, "bot_rating": 0.9,
             "time_score": 1.0, "type_factor": 1.0, "user_score": 2.0, "content_score": 3.5}


def _msg(ts="2024-06-03T04:10:44Z", doi="10.1/x", **changes):
    p = dict(PROCESSED)
    for k, v in changes.items():
        if v is None:
            p.pop(k)
        else:
            p[k] = v
    return json.dumps({"id": "e1", "timestamp": ts, "obj": {"data": {"doi": doi}},
                       "subj": {"data": {"text": "t", "lang": "en"}, "processed": p}})


def test_message_reasons_and_types(spark):
    # Made-up messages covering each way a message can fail or pass.
    cases = [
        (1, _msg(), None),
        (2, _msg(score="7.25"), None),                       # numeric string accepted
        (3, _msg(contains_abstract_raw=None), None),         # optional field missing -> 0.0
        (4, _msg(ts="2024-06-03T06:10:44+02:00"), None),     # offset converted to UTC
        (5, _msg(followers=None), "missing_field"),
        (6, _msg(followers="12"), "missing_field"),          # count field must be a number
        (7, _msg(score="abc"), "missing_field"),
        (8, _msg(ts="not a time"), "missing_field"),
        (9, _msg()[:60], "bad_json"),                        # truncated
        (10, "", "bad_json"),
        (11, "[1, 2]", "bad_json"),
        (12, _msg(doi=None), "missing_field"),
        (13, _msg(followers=690.0), None),                   # a whole number written as a float
    ]
    msgs = spark.createDataFrame([(o, None, None, p) for o, p, _ in cases], schemas.EVENT_MESSAGES)
    msgs = msgs.withColumn("received_at", F.current_timestamp())
    parsed = {r["topic_offset"]: r for r in I.parse_messages(msgs).collect()}
    for o, _, reason in cases:
        assert parsed[o]["reason"] == reason, o
    assert parsed[2]["score"] == 7.25
    assert parsed[3]["contains_abstract_raw"] == 0.0
    assert parsed[1]["ts"] == parsed[4]["ts"]
    assert parsed[13]["followers"] == 690
    quarantined = {r["topic_offset"] for r in I.quarantined_messages(I.parse_messages(msgs)).collect()}
    valid = {r["topic_offset"] for r in I.message_events(I.parse_messages(msgs)).collect()}
    assert quarantined.isdisjoint(valid) and quarantined | valid == {c[0] for c in cases}


def test_last_write_wins_and_rejects(spark, odd):
    from trendsmith.sources.tables import read_events
    ev = read_events(spark, odd)
    pts = I.raw_points(ev)
    assert pts.groupBy("doi", "ts").count().filter("count > 1").count() == 0
    total = ev.count()
    assert I.flatten_events(ev).count() + I.rejected_events(ev).count() == total
    # The surviving point of each (doi, ts) carries the values of the greatest offset.
    flat = I.flatten_events(ev)
    best = flat.groupBy("doi", "ts").agg(F.max("topic_offset").alias("topic_offset"))
    winners = flat.join(best, ["doi", "ts", "topic_offset"]).dropDuplicates(["doi", "ts"])
    want = {(r["doi"], r["ts"]): tuple(r) for r in winners.select(*schemas.POINT_COLUMNS).collect()}
    got = {(r["doi"], r["ts"]): tuple(r) for r in pts.select(*schemas.POINT_COLUMNS).collect()}
    assert got == want
