"""Stored hourly sketches of the publications discussed, kept current as points come and go."""

from __future__ import annotations

import functools
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendsmith.config import HORIZONS, epoch_micros, micros
from trendsmith.operators.sketches import WINDOW, merged_count, window_sketches, window_start
from trendsmith.session import configure
from trendsmith.sources import sinks
from trendsmith.sources.raw_tier import RAW_SCHEMA
from trendsmith.streaming.jobs import changes_stream, run_query
from trendsmith.streaming.store import StreamStore

SCHEMA = "ts timestamp, seen binary"


def refresh_sketches(spark: SparkSession, store: StreamStore, changed: DataFrame) -> None:
    """Sketch the windows that hold these changed points (ts) anew from the raw tier.

    A sketch cannot forget, so a window that lost points is not corrected but
    replaced; one without points goes.
    """
    windows = changed.select(window_start(F.col("ts")).alias("ts")).distinct().checkpoint()
    if windows.isEmpty():
        return
    points = sinks.rows_near(windows, store.raw, RAW_SCHEMA).select("doi", "ts")
    asked = points.join(windows.withColumnRenamed("ts", "_window"), window_start(F.col("ts")) == F.col("_window"), "left_semi")
    sinks.replace_rows(windows, window_sketches(asked), store.sketches, on=("ts",), span="month")


def start_sketches(spark: SparkSession, store: StreamStore, available_now: bool = True,
                   processing_time: str | None = None):
    """Keep the sketches current as a streaming query over the change log of the raw tier."""
    configure(spark)
    source = changes_stream(spark, store, "currently")

    def each(batch: DataFrame, batch_id: int) -> None:
        refresh_sketches(spark, store, batch)

    builder = source.writeStream.foreachBatch(each).option("checkpointLocation", store.checkpoint("sketches"))
    return run_query(builder, available_now, processing_time)


def stored_counts(spark: SparkSession, store: StreamStore, as_of: datetime | str) -> DataFrame:
    """Approximate distinct publications in the lookback of each horizon (duration, pub_count).

    Whole windows come from their sketches. Only the two windows that a
    lookback cuts are read from the raw tier.
    """
    end, every = epoch_micros(as_of), micros(WINDOW)

    def at(us: int):
        return F.timestamp_micros(F.lit(us))

    def count(name: str) -> DataFrame:
        start = end - micros(HORIZONS[name].lookback)
        first, last = -(-start // every) * every, end // every * every
        whole = sinks.read_range(spark, store.sketches, at(first), at(last), SCHEMA)
        cut = [sinks.read_range(spark, store.raw, at(a), at(b), RAW_SCHEMA).select("doi") for a, b in ((start, first), (last, end))]
        return merged_count(whole, cut[0].unionByName(cut[1])).select(F.lit(name).alias("duration"), "pub_count")
    return functools.reduce(DataFrame.unionByName, map(count, HORIZONS))
