"""The stored raw tier: points keyed by (doi, ts) that keep their topic_offset,
so that later arrivals can be merged with last-write-wins semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendsmith import schemas
from trendsmith.operators import ingest as I
from trendsmith.session import checkpoint_root
from trendsmith.sources.sinks import read_tier, rows_near, write_tier
from trendsmith.sources.versions import Table

RAW_SCHEMA = T.StructType(schemas.POINTS.fields + [T.StructField("topic_offset", T.LongType())])
_VALUES = [c for c in RAW_SCHEMA.fieldNames() if c not in ("doi", "ts")]


def points_with_offset(flat: DataFrame) -> DataFrame:
    """Flat valid events (with topic_offset) reduced to one point per (doi, ts), offset kept."""
    latest = F.max_by(F.struct(*[F.col(c) for c in _VALUES]), F.col("topic_offset"))
    return flat.groupBy("doi", "ts").agg(latest.alias("_v")).select("doi", "ts", "_v.*")


def event_points(events: DataFrame) -> DataFrame:
    """Points of delivered events, offset kept."""
    return points_with_offset(I.flatten_events(events))


def unseen_points(new: DataFrame, path: str) -> DataFrame:
    """The points of ``new`` that a merge would store: those without a stored point of the same or a greater offset."""
    if not Table(new.sparkSession, path).exists():
        return new
    new = new.checkpoint()
    stored = rows_near(new, path, RAW_SCHEMA).select("doi", "ts", F.col("topic_offset").alias("_stored"))
    return (new.join(stored, ["doi", "ts"], "left")
            .filter(F.col("_stored").isNull() | (F.col("_stored") < F.col("topic_offset"))).drop("_stored"))


def merge_points(new: DataFrame, path: str) -> DataFrame:
    """Upsert points on (doi, ts): a stored point is replaced only by a greater topic_offset.

    Only the partitions that the new points touch are read and rewritten.
    Merging is idempotent and order-independent, so a replayed or re-split
    batch leaves the same tier. Returns the batch's points, whose keys are the
    ones that may have changed.
    """
    checkpoint_root(new.sparkSession)
    new = new.select(*RAW_SCHEMA.fieldNames()).checkpoint()
    write_tier(points_with_offset(rows_near(new, path, RAW_SCHEMA).unionByName(new)), path)
    return new


def read_raw(spark, path: str) -> DataFrame:
    """The stored raw points in the point layout."""
    return read_tier(spark, path, RAW_SCHEMA).select(*schemas.POINT_COLUMNS)
