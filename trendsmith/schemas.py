"""Declared schemas of every input and stored table.

Inputs are always read with these schemas rather than inferred ones, so that
a changed producer fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I, TS, DT = (T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(),
                      T.TimestampType(), T.DateType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The scored fields of an event, in producer order, with the producer's types.
PROCESSED_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("score", D), ("contains_abstract_raw", D), ("sentiment_raw", D),
    ("followers", L), ("length", L), ("question_mark_count", L),
    ("exclamation_mark_count", L), ("bot_rating", D), ("time_score", D),
    ("type_factor", D), ("user_score", D), ("content_score", D),
)
PROCESSED = _struct(*PROCESSED_FIELDS)
# Every processed field is required except contains_abstract_raw (default 0.0).
REQUIRED_PROCESSED = tuple(n for n, _ in PROCESSED_FIELDS if n != "contains_abstract_raw")

DISCUSSION_EVENTS = _struct(
    ("id", S), ("topic_offset", L), ("received_at", TS), ("timestamp", TS),
    ("obj", _struct(("data", _struct(("doi", S))))),
    ("subj", _struct(("processed", PROCESSED))),
)

EVENT_MESSAGES = _struct(("topic_offset", L), ("received_at", TS), ("msg_key", S), ("payload", S))

# A raw point: one stored mention of a publication at one time.
POINT_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("doi", S), ("ts", TS), ("score", D), ("contains_abstract_raw", D), ("sentiment_raw", D),
    ("followers", L), ("length", L), ("questions", L), ("exclamations", L), ("bot_rating", D),
    ("time_score", D), ("type_factor", D), ("user_score", D), ("content_score", D), ("count", L),
)
POINT_COLUMNS = tuple(n for n, _ in POINT_FIELDS)
POINTS = _struct(*POINT_FIELDS)

# A rolled-up point: sums of score, followers and count, means of six fields.
SUM_FIELDS = ("score", "followers", "count")
MEAN_FIELDS = ("sentiment_raw", "contains_abstract_raw", "questions", "exclamations",
               "length", "bot_rating")
TIER_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("doi", S), ("ts", TS), ("score", D), ("followers", L), ("count", L),
    ("sentiment_raw", D), ("contains_abstract_raw", D), ("questions", D), ("exclamations", D),
    ("length", D), ("bot_rating", D),
)
TIER_COLUMNS = tuple(n for n, _ in TIER_FIELDS)
TIER = _struct(*TIER_FIELDS)

KPI_COLUMNS = ("duration", "ts") + TIER_COLUMNS[2:] + ("pub_count",)

# The 17 trend metrics in snapshot order.
TREND_METRICS: tuple[tuple[str, T.DataType], ...] = (
    ("count", L), ("score", D), ("mean_sentiment", D), ("sum_followers", D), ("mean_age", D),
    ("mean_length", D), ("mean_questions", D), ("mean_exclamations", D),
    ("abstract_difference", D), ("mean_bot_rating", D), ("ema", D), ("kama", D), ("ker", D),
    ("mean_score", D), ("stddev", D), ("trending", D), ("projected_change", D),
)
TREND_FIELDS = (("publication_doi", S), ("duration", S)) + TREND_METRICS
TREND_COLUMNS = tuple(n for n, _ in TREND_FIELDS)
TRENDS = _struct(*TREND_FIELDS)

TREND_HISTORY = _struct(*TREND_FIELDS, ("computed_at", TS))

PUBLICATIONS = _struct(("doi", S), ("title", S), ("pub_date", DT), ("year", I), ("citation_count", I))
AUTHORS = _struct(("id", L), ("name", S))
PUBLICATION_AUTHORS = _struct(("publication_doi", S), ("author_id", L))
DISCUSSION_TERMS = _struct(("id", L), ("value", S), ("type", S))
DISCUSSION_COUNTS = _struct(("publication_doi", S), ("discussion_data_point_id", L), ("count", L))

TABLES: dict[str, T.StructType] = {
    "discussion_events": DISCUSSION_EVENTS,
    "event_messages": EVENT_MESSAGES,
    "publications": PUBLICATIONS,
    "authors": AUTHORS,
    "publication_authors": PUBLICATION_AUTHORS,
    "discussion_terms": DISCUSSION_TERMS,
    "discussion_counts": DISCUSSION_COUNTS,
    "prior_trends": TRENDS,
    "trend_history": TREND_HISTORY,
}

PUBLICATION_COLUMNS = tuple(f.name for f in PUBLICATIONS.fields)
