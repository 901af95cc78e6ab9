"""Streaming ingest, tier maintenance and the periodic KPI and trend refreshes."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendsmith import schemas
from trendsmith.config import CASCADE, HORIZON_NAMES, HORIZONS, TIER_SPANS, as_utc, micros
from trendsmith.functions.timefn import bucket, bucket_end, minus, to_col
from trendsmith.operators import ingest as I
from trendsmith.operators import kpis as K
from trendsmith.operators.rollup import as_tier_rows, sum_windows
from trendsmith.operators.topics import topic_filtered_rows
from trendsmith.operators.trends import trend_table
from trendsmith.session import configure
from trendsmith.sources import sinks
from trendsmith.sources.raw_tier import RAW_SCHEMA, merge_points, points_with_offset
from trendsmith.sources.versions import path_exists
from trendsmith.streaming.store import StreamStore

TIER_PREVIOUS = {name: prev for name, prev, _ in CASCADE}
TIER_WINDOW = {name: every for name, _, every in CASCADE}
CHANGE_SCHEMA = "doi string, ts timestamp"


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """An input table (all that is named ``name``*.parquet in ``data_dir``, files or folders of files) read as a file stream."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}*.parquet")


def run_query(query_builder, available_now: bool, processing_time: str | None):
    if available_now:
        q = query_builder.trigger(availableNow=True).start()
        q.awaitTermination()
        return None
    return query_builder.trigger(processingTime=processing_time or "1 minute").start()


# --- ingest --------------------------------------------------------------------

def _log_changes(rows: DataFrame, store: StreamStore, tier: str, batch_id: int) -> None:
    """Record the (doi, ts) keys a batch changed.

    A replay leaves a finished entry as it is: a later tier may have planned
    its files already.
    """
    path = f"{store.changes(tier)}/batch={batch_id}"
    if not path_exists(rows.sparkSession, f"{path}/_SUCCESS"):
        rows.select("doi", "ts").distinct().write.mode("overwrite").parquet(path)


def changes_stream(spark: SparkSession, store: StreamStore, tier: str) -> DataFrame:
    """The change log of a tier as a stream; it may start before the first change is logged."""
    return spark.readStream.schema(CHANGE_SCHEMA).parquet(f"{store.changes(tier)}/batch=*")


def ingest_batch(points: DataFrame, rejects: DataFrame | None, store: StreamStore, batch_id: int) -> None:
    """Upsert one micro-batch of points (with topic_offset) into the raw tier."""
    if rejects is not None:
        rejects.write.mode("overwrite").parquet(f"{store.rejects}/batch={batch_id}")
    if points.isEmpty():
        return
    winners = merge_points(points, store.raw)
    _log_changes(winners, store, "currently", batch_id)


def start_event_ingest(spark: SparkSession, data_dir: str, store: StreamStore,
                       available_now: bool = True, max_files: int | None = None,
                       processing_time: str | None = None, source: DataFrame | None = None):
    """Delivered events -> validated points -> raw tier, with rejects kept.

    ``source`` is any streaming DataFrame of events, such as one from a message
    topic; without it the event files of ``data_dir`` are the stream.
    """
    configure(spark)
    source = table_stream(spark, data_dir, "discussion_events", max_files) if source is None else source

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        ingest_batch(points_with_offset(I.flatten_events(batch)), I.rejected_events(batch), store, batch_id)
        batch.unpersist()

    builder = (source.writeStream.foreachBatch(each)
               .option("checkpointLocation", store.checkpoint("ingest_events")))
    return run_query(builder, available_now, processing_time)


def start_message_ingest(spark: SparkSession, data_dir: str, store: StreamStore,
                         available_now: bool = True, max_files: int | None = None,
                         processing_time: str | None = None, source: DataFrame | None = None):
    """Raw topic messages -> parsed with a declared schema -> raw tier; bad messages quarantined.

    ``source`` is any streaming DataFrame with topic_offset, received_at and
    payload; without it the message files of ``data_dir`` are the stream.
    """
    configure(spark)
    source = table_stream(spark, data_dir, "event_messages", max_files) if source is None else source

    def each(batch: DataFrame, batch_id: int) -> None:
        parsed = I.parse_messages(batch).persist()
        flat = I.message_events(parsed).withColumn("count", F.lit(1).cast("long"))
        ingest_batch(points_with_offset(flat), I.quarantined_messages(parsed), store, batch_id)
        parsed.unpersist()

    builder = (source.writeStream.foreachBatch(each)
               .option("checkpointLocation", store.checkpoint("ingest_messages")))
    return run_query(builder, available_now, processing_time)


# --- tiers --------------------------------------------------------------------

def touched_windows(changed: DataFrame, tier: str) -> DataFrame:
    """The windows (doi, ts of their end) of ``tier`` that hold these rows of the tier below."""
    every = TIER_WINDOW[tier]
    return changed.select("doi", bucket_end(bucket(F.col("ts"), every), every).alias("ts")).distinct()


def window_rows(spark: SparkSession, store: StreamStore, tier: str, windows: DataFrame) -> DataFrame:
    """These windows of ``tier``, computed anew from the stored tier below; a window without rows there has none."""
    every = TIER_WINDOW[tier]
    # Only the partitions that can hold the windows are read.
    lo, hi = windows.agg(F.min(F.unix_micros("ts")), F.max(F.unix_micros("ts"))).first()
    src = tier_range(spark, store, TIER_PREVIOUS[tier], F.timestamp_micros(F.lit((lo or 0) - micros(every))),
                     F.timestamp_micros(F.lit(hi or 0)))
    # A window is stamped with its end, where the next one starts. The join leaves the rows of a window together.
    wanted = windows.select("doi", (bucket(F.col("ts"), every) - 1).alias("_b"))
    return sum_windows(src.withColumn("_b", bucket(F.col("ts"), every)).join(wanted, ["doi", "_b"], "left_semi"), every)


def refresh_windows(spark: SparkSession, store: StreamStore, tier: str, changed: DataFrame,
                    batch_id: int) -> None:
    """Recompute and store the windows of ``tier`` that hold changed rows of the tier below."""
    windows = touched_windows(changed, tier).checkpoint()
    if not windows.isEmpty():
        sinks.replace_rows(windows, window_rows(spark, store, tier, windows), store.tier(tier), span=TIER_SPANS[tier])
        _log_changes(windows, store, tier, batch_id)


def start_tier(spark: SparkSession, store: StreamStore, tier: str, available_now: bool = True,
               processing_time: str | None = None):
    """One tier of the cascade as its own streaming query over the change log of the tier below."""
    configure(spark)
    source = changes_stream(spark, store, TIER_PREVIOUS[tier])

    def each(batch: DataFrame, batch_id: int) -> None:
        refresh_windows(spark, store, tier, batch, batch_id)

    builder = (source.writeStream.foreachBatch(each)
               .option("checkpointLocation", store.checkpoint(f"tier_{tier}")))
    return run_query(builder, available_now, processing_time)


def run_cascade(spark: SparkSession, store: StreamStore, tiers: tuple[str, ...] | None = None) -> None:
    """Drain the tier queries in cascade order (each reads the previous tier's change log)."""
    for name, _, _ in CASCADE:
        if tiers is None or name in tiers:
            start_tier(spark, store, name, available_now=True)


def read_tiers(spark: SparkSession, store: StreamStore, names: tuple[str, ...]) -> DataFrame:
    out = None
    for name in names:
        rows = sinks.read_tier(spark, store.tier(name)).select(F.lit(name).alias("tier"), *schemas.TIER_COLUMNS)
        out = rows if out is None else out.unionByName(rows)
    return out


# --- periodic refreshes ------------------------------------------------------

def tier_range(spark: SparkSession, store: StreamStore, name: str, start: Column, end: Column) -> DataFrame:
    """Rows of a stored tier, the raw points included, with start <= ts < end."""
    if name == "currently":
        return as_tier_rows(sinks.read_range(spark, store.raw, start, end, RAW_SCHEMA))
    return sinks.read_range(spark, store.tier(name), start, end)


def horizon_rows_from_store(spark: SparkSession, store: StreamStore, name: str, as_of: Column) -> DataFrame:
    hz = HORIZONS[name]
    return tier_range(spark, store, name, minus(as_of, hz.lookback), as_of)


def latest_tick(name: str, when: datetime) -> datetime:
    """The newest KPI time of a horizon at or before ``when``; KPI times are aligned to the epoch."""
    start = datetime(1970, 1, 1, tzinfo=timezone.utc)
    return start + (as_utc(when) - start) // HORIZONS[name].kpi_every * HORIZONS[name].kpi_every


def refresh_kpis(spark: SparkSession, store: StreamStore, when: datetime,
                 names: tuple[str, ...] = HORIZON_NAMES) -> DataFrame:
    """Store and return the KPIs of these horizons, each at its newest KPI time.

    A time that is already stored is computed again, since rows may have come
    in after it was written.
    """
    out = None
    for name in names:
        t = to_col(latest_tick(name, when))
        row = K.kpi_row(horizon_rows_from_store(spark, store, name, t), name, t)
        out = row if out is None else out.unionByName(row)
    return sinks.upsert_timed(out, store.kpis, ("duration", "ts"), "month")


def refresh_trends(spark: SparkSession, store: StreamStore, when: datetime, name: str = "currently",
                   publications: DataFrame | None = None, top: DataFrame | None = None,
                   topic: str = "COVID-19") -> DataFrame:
    """Recompute one horizon from the stored tier at ``when`` and apply it to the snapshot.

    The snapshot rows of the horizon are replaced unless the result is empty,
    the rows are appended to the history (a rerun for the same time appends
    nothing), and the topic ranking is refreshed when its inputs are given.
    """
    hz = HORIZONS[name]
    t = to_col(when)
    rows = sinks.stage(trend_table(horizon_rows_from_store(spark, store, name, t), hz, t))
    if sinks.replace_snapshot(rows, store.snapshot, name):
        sinks.append_history(rows, store.history, t)
    if publications is not None and top is not None:
        sinks.refresh_ranking(topic_filtered_rows(sinks.read_snapshot(spark, store.snapshot),
                                                  publications, top, topic), store.ranking)
    return rows


def start_ticker(spark: SparkSession, every: timedelta, action: Callable[[datetime], None],
                 checkpoint: str):
    """Run ``action(now)`` on a fixed processing-time trigger, also when no events arrive.

    A rate source emits rows on every trigger, so the micro-batch (and the
    refresh inside it) runs even while the event stream is idle.
    """
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()

    def each(batch: DataFrame, batch_id: int) -> None:
        action(datetime.now().astimezone())

    return (ticks.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
            .trigger(processingTime=f"{int(every.total_seconds())} seconds").start())
