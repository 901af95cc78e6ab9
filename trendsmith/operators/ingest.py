"""From delivered events and raw topic messages to raw points.

A raw point is one stored mention of a publication (``doi``) at one time
(``ts``). Events that lack a required value are rejected with a reason
instead of being dropped silently. Among valid events with the same
``(doi, ts)`` the one with the greatest ``topic_offset`` wins, which also
removes exact repeats and re-deliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendsmith import schemas

_P = "subj.processed"

# Output order of the flattened point fields after doi and ts.
_VALUE_COLUMNS = schemas.POINT_COLUMNS[2:]


def _processed(name: str) -> Column:
    return F.col(f"{_P}.{name}")


def event_reject_reason(events: DataFrame) -> Column:
    """Why a delivered event cannot become a point, or null if it is valid."""
    checks = [
        (F.col("timestamp").isNull(), "missing_timestamp"),
        (F.col("obj.data.doi").isNull(), "missing_doi"),
        (F.col(_P).isNull(), "missing_processed"),
    ] + [(_processed(n).isNull(), f"missing_{n}") for n in schemas.REQUIRED_PROCESSED]
    reason = F.lit(None).cast("string")
    for cond, label in reversed(checks):
        reason = F.when(cond, F.lit(label)).otherwise(reason)
    return reason


def _point_values(prefix: str = _P) -> list[Column]:
    def p(n: str) -> Column:
        return F.col(f"{prefix}.{n}")

    return [
        p("score").alias("score"),
        F.coalesce(p("contains_abstract_raw"), F.lit(0.0)).alias("contains_abstract_raw"),
        p("sentiment_raw").alias("sentiment_raw"),
        p("followers").alias("followers"),
        p("length").alias("length"),
        p("question_mark_count").alias("questions"),
        p("exclamation_mark_count").alias("exclamations"),
        p("bot_rating").alias("bot_rating"),
        p("time_score").alias("time_score"),
        p("type_factor").alias("type_factor"),
        p("user_score").alias("user_score"),
        p("content_score").alias("content_score"),
        F.lit(1).cast("long").alias("count"),
    ]


def event_is_valid(events: DataFrame) -> Column:
    """True when every required value of a delivered event is present.

    Written as one array test rather than a conjunction of null checks: the
    optimizer would otherwise derive and carry a constraint per checked field
    through every later projection.
    """
    required = ([F.col("timestamp"), F.col("obj.data.doi"), F.col(_P)]
                + [_processed(n) for n in schemas.REQUIRED_PROCESSED])
    return F.array_position(F.array(*[c.isNull() for c in required]), True) == 0


def flatten_events(events: DataFrame) -> DataFrame:
    """Valid delivered events as wide point rows, repeats kept.

    Keeps ``topic_offset`` and ``id`` so that later steps can resolve repeats.
    """
    valid = events.filter(event_is_valid(events))
    return valid.select(
        "topic_offset", "id",
        F.col("obj.data.doi").alias("doi"),
        F.col("timestamp").alias("ts"),
        *_point_values(),
    )


def rejected_events(events: DataFrame) -> DataFrame:
    """Delivered events that cannot become points, with the reason."""
    reason = event_reject_reason(events)
    return (events.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("topic_offset", "id", "received_at", "timestamp",
                    F.col("obj.data.doi").alias("doi"), "reason"))


def last_write_wins(flat: DataFrame, order: str = "topic_offset") -> DataFrame:
    """One point per ``(doi, ts)``: the row with the greatest ``order`` value.

    A hash aggregation on ``(doi, ts)``: a hot publication spreads over its
    many distinct times, and the map side keeps one candidate per key.
    """
    latest = F.max_by(F.struct(*[F.col(c) for c in _VALUE_COLUMNS]), F.col(order))
    return (flat.groupBy("doi", "ts").agg(latest.alias("_v"))
            .select("doi", "ts", *[F.col(f"_v.{c}").alias(c) for c in _VALUE_COLUMNS]))


def raw_points(events: DataFrame) -> DataFrame:
    """The raw tier: valid events, one per ``(doi, ts)``, the last write winning."""
    return last_write_wins(flatten_events(events))


def event_fates(events: DataFrame) -> DataFrame:
    """What became of every delivered event: received_at, score, fate and the number of such rows (n).

    Fates: 'repeated' (a further copy of a delivery), 'rejected' (it cannot
    become a point), 'stored', 'redelivered' (the same event is stored from a
    later delivery) and 'overwritten' (another event has its doi and time).
    """
    one = events.groupBy("topic_offset").agg(F.count(F.lit(1)).alias("copies"), F.first(F.struct(
        "received_at", "id", F.col("obj.data.doi").alias("doi"), F.col("timestamp").alias("ts"),
        F.coalesce(_processed("score"), F.lit(0.0)).alias("score"), event_is_valid(events).alias("valid"))).alias("e"))
    one = one.select("topic_offset", "copies", "e.*")
    # The points of one publication spread over their times, so no group is large.
    same = Window.partitionBy("doi", "ts")
    valid = one.filter("valid").withColumn("winner", F.max(F.struct("topic_offset", "id")).over(same))
    fate = (F.when(F.col("winner.topic_offset") == F.col("topic_offset"), "stored")
            .when(F.col("winner.id") == F.col("id"), "redelivered").otherwise("overwritten"))
    columns = ["received_at", "score"]
    return (valid.select(*columns, fate.alias("fate"), F.lit(1).alias("n"))
            .unionByName(one.filter("NOT valid").select(*columns, F.lit("rejected").alias("fate"), F.lit(1).alias("n")))
            .unionByName(one.filter("copies > 1").select(*columns, F.lit("repeated").alias("fate"),
                                                         (F.col("copies") - 1).alias("n"))))


# ---------------------------------------------------------------------------
# Raw topic messages (JSON text)

# Number-only processed fields, read as JSON numbers (a string holding a number
# is the wrong kind for them). The four counts are stored as integers.
_LONG_FIELDS = ("followers", "length", "question_mark_count", "exclamation_mark_count")
_NUMBER_FIELDS = ("bot_rating",)
# Fields that may also arrive as a string holding a number.
_NUMERIC_TEXT_FIELDS = ("score", "sentiment_raw", "time_score", "type_factor", "user_score",
                        "content_score", "contains_abstract_raw")

_S, _D, _L = T.StringType(), T.DoubleType(), T.LongType()


def _obj(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Declared payload schema. Text-capable fields are read as strings, so that a
# number and a numeric string both arrive as text; number-only fields are read
# with their numeric type and turn null when the JSON holds another kind.
PAYLOAD_SCHEMA = _obj(
    ("id", _S), ("timestamp", _S),
    ("obj", _obj(("data", _obj(("doi", T.VariantType()))))),
    ("subj", _obj(("processed", _obj(
        *[(n, _S) for n in _NUMERIC_TEXT_FIELDS],
        *[(n, _D) for n in _LONG_FIELDS],
        *[(n, _D) for n in _NUMBER_FIELDS],
    )))),
)


# The payload is parsed between two members of a larger object. Anything after
# the payload's own object then breaks the whole, and "end" is not reached.
_FRAME = _obj(("message", PAYLOAD_SCHEMA), ("end", _L))

# Text that is a JSON number, and an ISO 8601 date and time with or without an offset.
_NUMBER = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
_OFFSET = r"(Z|[+-][0-9]{2}(:[0-9]{2})?)"


def _finite(number: Column) -> Column:
    return F.when(F.abs(number) < float("inf"), number)


def _utc_time(text: Column) -> Column:
    """An ISO 8601 time as a timestamp, null if date or time is missing; without an offset it is in UTC."""
    full = F.when(text.rlike(_TIME + _OFFSET + "$"), text).when(text.rlike(_TIME + "$"), F.concat(text, F.lit("Z")))
    return full.try_cast("timestamp")


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse payloads with the declared schema and classify each message.

    Adds ``reason`` ('bad_json', 'missing_field' or null when valid) and the
    typed event fields. A value of the wrong kind counts as missing: a DOI that
    is not a string, a number that is not finite, or a time without a date.
    """
    framed = F.concat(F.lit('{"message":'), "payload", F.lit(',"end":1}'))
    m = messages.select(
        "topic_offset", "received_at", "payload",
        F.json_object_keys("payload").isNotNull().alias("_is_object"),
        F.from_json(framed, _FRAME).alias("_f"),
    ).select("*", F.col("_f.message").alias("_j"))
    p = "_j.subj.processed"
    def number(name: str) -> Column:
        text = F.col(f"{p}.{name}")
        return _finite(F.when(text.rlike(_NUMBER), text).try_cast("double"))
    typed = {n: number(n) for n in _NUMERIC_TEXT_FIELDS}
    typed.update({n: F.col(f"{p}.{n}").try_cast("long") for n in _LONG_FIELDS})
    typed.update({n: _finite(F.col(f"{p}.{n}")) for n in _NUMBER_FIELDS})
    ts = _utc_time(F.col("_j.timestamp"))
    doi = F.when(F.schema_of_variant("_j.obj.data.doi") == "STRING", F.try_variant_get("_j.obj.data.doi", "$", "string"))
    required = [ts, doi] + [typed[n] for n in schemas.REQUIRED_PROCESSED]
    missing = F.lit(False)
    for c in required:
        missing = missing | c.isNull()
    # A present but non-numeric contains_abstract_raw is the wrong kind as well.
    bad_optional = F.col(f"{p}.contains_abstract_raw").isNotNull() & typed["contains_abstract_raw"].isNull()
    reason = (F.when(~F.coalesce(F.col("_is_object") & (F.col("_f.end") == 1), F.lit(False)), F.lit("bad_json"))
              .when(missing | bad_optional, F.lit("missing_field")))
    return m.select(
        "topic_offset", "received_at", "payload", reason.alias("reason"),
        F.col("_j.id").alias("event_id"),
        doi.alias("doi"),
        ts.alias("ts"),
        typed["score"].alias("score"),
        F.coalesce(typed["contains_abstract_raw"], F.lit(0.0)).alias("contains_abstract_raw"),
        typed["sentiment_raw"].alias("sentiment_raw"),
        typed["followers"].alias("followers"),
        typed["length"].alias("length"),
        typed["question_mark_count"].alias("questions"),
        typed["exclamation_mark_count"].alias("exclamations"),
        typed["bot_rating"].alias("bot_rating"),
        typed["time_score"].alias("time_score"),
        typed["type_factor"].alias("type_factor"),
        typed["user_score"].alias("user_score"),
        typed["content_score"].alias("content_score"),
    )


MESSAGE_EVENT_COLUMNS = ("topic_offset", "event_id", "doi", "ts", "score", "contains_abstract_raw",
                         "sentiment_raw", "followers", "length", "questions", "exclamations",
                         "bot_rating", "time_score", "type_factor", "user_score", "content_score")


def message_events(parsed: DataFrame) -> DataFrame:
    """Valid parsed messages as flat event rows, repeats kept."""
    return parsed.filter(F.col("reason").isNull()).select(*MESSAGE_EVENT_COLUMNS)


def quarantined_messages(parsed: DataFrame) -> DataFrame:
    """Messages that cannot become points, with the reason and the payload unchanged."""
    return (parsed.filter(F.col("reason").isNotNull())
            .select("topic_offset", "received_at", "reason", "payload"))


def message_points(parsed: DataFrame) -> DataFrame:
    """Raw points from parsed messages: the last write (greatest offset) wins."""
    flat = message_events(parsed).withColumn("count", F.lit(1).cast("long"))
    return last_write_wins(flat)
