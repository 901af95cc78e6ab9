"""Corrections of the raw tier and all tiers above it that survive an interruption.

A correction changes seven tables one after the other. Its raw changes and the
versions of all tables are noted in a journal before the first table changes,
and the entry is closed after the last one. A run that finds an open entry
completes that correction together with its own. Old values come from the noted
versions, so its result is that of a run that was never interrupted.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendsmith.config import CASCADE, TIER_ORDER, TIER_SPANS
from trendsmith.operators.rollup import as_tier_rows, next_tier
from trendsmith.sources import sinks
from trendsmith.sources.raw_tier import RAW_SCHEMA
from trendsmith.sources.versions import Ledger, Table
from trendsmith.streaming.jobs import touched_windows, window_rows
from trendsmith.streaming.sketches import refresh_sketches
from trendsmith.streaming.store import StreamStore

CORRECTED = "tier string, doi string, ts timestamp, old_score double, old_count long, score double, count long"


def _open_entry(spark: SparkSession, store: StreamStore) -> tuple[int, dict | None]:
    number, entry = Ledger(spark, store.journal).latest()
    return number, entry if entry and entry["changes"] else None


def _change_raw(changes: DataFrame, store: StreamStore) -> None:
    sinks.replace_rows(changes, changes.filter("count is not null"), store.raw)


def resume(spark: SparkSession, store: StreamStore) -> bool:
    """Bring the raw tier to where an interrupted correction wanted it; call this before comparing events with it.

    True if that correction was the first one of the store.
    """
    _, entry = _open_entry(spark, store)
    if entry is None:
        return False
    _change_raw(sinks.read_staged(spark, entry["changes"], RAW_SCHEMA), store)
    return not any(entry["before"].values())


def correct(spark: SparkSession, store: StreamStore, changes: DataFrame) -> DataFrame:
    """Apply ``changes`` to the raw tier and correct the windows they touch in all tiers above.

    ``changes`` holds raw points with their topic_offset; one without a count
    removes the stored point of its (doi, ts). Returns one row per corrected
    window with its score and count before (null if the window is new) and
    after (null if it is gone). No changes leave every table as it is.
    """
    changes = changes.select(*RAW_SCHEMA.fieldNames())
    number, entry = _open_entry(spark, store)
    if entry:
        changes = sinks.upsert_rows(sinks.read_staged(spark, entry["changes"], RAW_SCHEMA), changes, ("doi", "ts"))
    path = sinks.write_staged(changes)
    changes = sinks.read_staged(spark, path, RAW_SCHEMA)
    if changes.isEmpty():
        return spark.createDataFrame([], CORRECTED)
    before = entry["before"] if entry else {tier: Table(spark, store.tier(tier)).version() for tier in TIER_ORDER}
    journal = Ledger(spark, store.journal)
    number = journal.add({"changes": path, "before": before}, number)
    _change_raw(changes, store)
    corrected = _correct_tiers(spark, store, changes, before) if any(before.values()) else _fill_tiers(spark, store)
    refresh_sketches(spark, store, changes)
    journal.add({"changes": None, "before": {}}, number)
    return functools.reduce(DataFrame.unionByName, corrected)


def _fill_tiers(spark: SparkSession, store: StreamStore) -> list[DataFrame]:
    """Build all tiers of a store that had none: every window is new, so nothing is looked up or compared."""
    filled, rows = [], as_tier_rows(sinks.read_tier(spark, store.raw, RAW_SCHEMA))
    for tier, _, every in CASCADE:
        sinks.write_tier(next_tier(rows, every), store.tier(tier), TIER_SPANS[tier], whole=True)
        rows = sinks.read_tier(spark, store.tier(tier))
        filled.append(rows.select(F.lit(tier).alias("tier"), "doi", "ts", F.lit(None).cast("double").alias("old_score"),
                                  F.lit(None).cast("long").alias("old_count"), "score", "count"))
    return filled


def _correct_tiers(spark: SparkSession, store: StreamStore, changes: DataFrame, before: dict[str, int]) -> list[DataFrame]:
    """Correct the windows that hold changed raw points, tier by tier."""
    corrected, windows = [], changes
    for tier in TIER_ORDER[1:]:
        windows = touched_windows(windows, tier).checkpoint()
        rows = sinks.stage(window_rows(spark, store, tier, windows))
        sinks.replace_rows(windows, rows, store.tier(tier), span=TIER_SPANS[tier])
        old = sinks.rows_near(windows, store.tier(tier), version=before[tier]).select(
            "doi", "ts", F.col("score").alias("old_score"), F.col("count").alias("old_count"))
        new = rows.select("doi", "ts", "score", "count")
        corrected.append(sinks.stage(windows.join(old, ["doi", "ts"], "left").join(new, ["doi", "ts"], "left").select(
            F.lit(tier).alias("tier"), "doi", "ts", "old_score", "old_count", "score", "count")))
    return corrected
