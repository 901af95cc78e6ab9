"""Reference SQL shared by the per-query reference statements.

The statements are plain SQL over the input tables registered as views under
their own names; tests run them on an independent engine and compare.
"""

from __future__ import annotations

from trendsmith.config import as_utc


def ts_sql(t) -> str:
    """A UTC time as a SQL timestamp-with-time-zone literal."""
    return f"TIMESTAMPTZ '{as_utc(t).strftime('%Y-%m-%d %H:%M:%S.%f')}+00'"


# Valid events: every required value present; flattened with the producer's defaults.
VALID_EVENTS_SQL = """
SELECT e.topic_offset, e.id, e.obj.data.doi AS doi, e."timestamp" AS ts,
       e.subj.processed.score AS score,
       coalesce(e.subj.processed.contains_abstract_raw, 0.0::DOUBLE) AS contains_abstract_raw,
       e.subj.processed.sentiment_raw AS sentiment_raw,
       e.subj.processed.followers AS followers,
       e.subj.processed.length AS length,
       e.subj.processed.question_mark_count AS questions,
       e.subj.processed.exclamation_mark_count AS exclamations,
       e.subj.processed.bot_rating AS bot_rating,
       e.subj.processed.time_score AS time_score,
       e.subj.processed.type_factor AS type_factor,
       e.subj.processed.user_score AS user_score,
       e.subj.processed.content_score AS content_score,
       1::BIGINT AS count
FROM discussion_events e
WHERE e."timestamp" IS NOT NULL AND e.obj.data.doi IS NOT NULL
  AND e.subj.processed.score IS NOT NULL AND e.subj.processed.sentiment_raw IS NOT NULL
  AND e.subj.processed.followers IS NOT NULL AND e.subj.processed.length IS NOT NULL
  AND e.subj.processed.question_mark_count IS NOT NULL
  AND e.subj.processed.exclamation_mark_count IS NOT NULL
  AND e.subj.processed.bot_rating IS NOT NULL AND e.subj.processed.time_score IS NOT NULL
  AND e.subj.processed.type_factor IS NOT NULL AND e.subj.processed.user_score IS NOT NULL
  AND e.subj.processed.content_score IS NOT NULL
"""

# Raw points: valid events, the greatest topic_offset winning per (doi, ts).
RAW_POINTS_SQL = f"""
SELECT doi, ts, score, contains_abstract_raw, sentiment_raw, followers, length, questions,
       exclamations, bot_rating, time_score, type_factor, user_score, content_score, count
FROM (SELECT *, row_number() OVER (PARTITION BY doi, ts ORDER BY topic_offset DESC) AS rn
      FROM ({VALID_EVENTS_SQL}))
WHERE rn = 1
"""
