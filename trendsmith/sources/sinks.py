"""Writers and readers of the stored tables: tiers, trend snapshot, history, KPIs, rankings.

All of them are versioned (see ``versions``): a change shows up in one step,
and readers that started before it finish with the old rows. Tables of rows
with a time are partitioned by UTC day, month or year, whichever suits their
rows: a tier of coarse windows has few rows a day, and a partition costs the
same however small it is.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendsmith import schemas
from trendsmith.functions.timefn import minus, snapshot_time, utc_date
from trendsmith.session import warehouse
from trendsmith.sources.versions import Table

# Partition keys are the first characters of the UTC date.
SPANS = {"day": 10, "month": 7, "year": 4}


def stage(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a fresh staging folder and read it back (cuts the lineage too)."""
    return read_staged(spark or df.sparkSession, write_staged(df), df.schema)


def write_staged(df: DataFrame) -> str:
    path = f"{warehouse(df.sparkSession)}/_staging/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return path


def read_staged(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


# --- tables of rows with a time -----------------------------------------------

def part_of(ts: Column, span: str) -> Column:
    """Partition key of a time: its UTC day, month or year."""
    return F.substring(utc_date(ts).cast("string"), 1, SPANS[span])


def _span(table: Table, span: str) -> str:
    """The partition span of a table: the stored one, or ``span`` for a new table."""
    return table.about()["notes"].get("span", span)


def _order(df: DataFrame, time: str) -> tuple[str, ...]:
    return tuple(c for c in ("doi", "publication_doi", time) if c in df.columns)


def parts_touched(rows: DataFrame, span: str, time: str = "ts") -> set[str]:
    """The partitions that ``rows`` fall into: a few short strings."""
    return {r[0] for r in rows.select(part_of(F.col(time), span)).distinct().collect()}


def rows_near(rows: DataFrame, path: str, schema=schemas.TIER, version: int | None = None) -> DataFrame:
    """The stored rows in the partitions that ``rows`` fall into; none if there is no such table yet."""
    table = Table(rows.sparkSession, path)
    touched = parts_touched(rows, _span(table, "day")) if table.exists() else set()
    return table.read(schema, touched.__contains__, version)


def replace_rows(keys: DataFrame, rows: DataFrame, path: str, on: tuple[str, ...] = ("doi", "ts"), span: str = "day") -> None:
    """Remove the stored rows with these ``keys`` (which hold ``ts``) and insert ``rows``, in one step.

    Each row's key must be among ``keys``; a key without a row only deletes.
    Only the partitions in question are read and rewritten.
    """
    table = Table(rows.sparkSession, path)
    span = _span(table, span)
    touched = parts_touched(keys, span)
    if touched & set(table.about()["parts"]):
        old = table.read(rows.schema, touched.__contains__)
        rows = old.join(keys.select(*on), list(on), "left_anti").select(*rows.columns).unionByName(rows)
    table.write(rows, part_of(F.col("ts"), span), _order(rows, "ts"), replace=touched, notes={"span": span})


def upsert_timed(rows: DataFrame, path: str, keys: tuple[str, ...], span: str = "day") -> DataFrame:
    """Upsert rows with a ``ts`` on ``keys``; only touched partitions are read and rewritten.

    Returns the rows as they were staged, without the rest of the table.
    """
    new = stage(rows)
    replace_rows(new, new, path, keys, span)
    return new


def upsert_tier(rows: DataFrame, path: str, schema=schemas.TIER, span: str = "day") -> None:
    """Upsert rows on (doi, ts) into a tier.

    A recomputed window replaces its earlier row; other rows stay as they are.
    """
    upsert_timed(rows.select(*schema.fieldNames()), path, ("doi", "ts"), span)


def write_tier(rows: DataFrame, path: str, span: str = "day", whole: bool = False) -> None:
    """Write a tier; rerunning replaces the partitions it covers, or all of them if the rows are the ``whole`` tier."""
    Table(rows.sparkSession, path).write(rows, part_of(F.col("ts"), span), _order(rows, "ts"),
                                         replace=None if whole else (), notes={"span": span})


def read_tier(spark: SparkSession, path: str, schema=schemas.TIER, version: int | None = None) -> DataFrame:
    return Table(spark, path).read(schema, version=version)


def read_range(spark: SparkSession, path: str, start: Column, end: Column, schema=schemas.TIER, time: str = "ts") -> DataFrame:
    """Stored rows with start <= ``time`` < end (literal times); only the partitions in between are read."""
    table = Table(spark, path)
    span = _span(table, "day")
    first, last = spark.sql("SELECT 1").select(part_of(start, span), part_of(end, span)).first()
    return table.read(schema, lambda key: first <= key <= last).filter((F.col(time) >= start) & (F.col(time) < end))


def apply_retention(spark: SparkSession, path: str, as_of: Column, keep: timedelta | None,
                    schema=schemas.TIER) -> tuple[int, int]:
    """Remove rows with ts < as_of - keep from a stored tier.

    Expired partitions leave the table without being read, but for a count;
    only the one that holds the cutoff is rewritten. Returns the numbers of
    rows kept and removed. ``keep=None`` keeps everything.
    """
    table = Table(spark, path)
    total = table.read(schema).count()
    if keep is None or not total:
        return total, 0
    span, cutoff = _span(table, "day"), minus(as_of, keep)
    edge = spark.sql("SELECT 1").select(part_of(cutoff, span)).first()[0]
    gone = {key for key in table.about()["parts"] if key <= edge}
    if not gone:
        return total, 0
    inside = table.read(schema, lambda key: key == edge).filter(F.col("ts") >= cutoff)
    if inside.isEmpty():
        table.drop_parts(gone)
    else:
        table.write(inside, part_of(F.col("ts"), span), _order(inside, "ts"), replace=gone)
    kept = table.read(schema).count()
    return kept, total - kept


# --- trend snapshot and history --------------------------------------------

def replace_snapshot(trends: DataFrame, path: str, duration: str, staged: bool = False) -> bool:
    """Replace the rows of one duration in the snapshot; an empty result keeps the old rows.

    ``trends`` is staged first unless ``staged`` says it already is. Returns
    True if the partition was replaced.
    """
    rows = trends.select(*schemas.TREND_COLUMNS)
    if not staged:
        rows = stage(rows)
    check = rows.agg(F.count(F.lit(1)).alias("n"),
                     F.count(F.when(F.col("duration") != F.lit(duration), 1)).alias("other")).first()
    if check["n"] == 0:
        return False
    if check["other"]:
        raise ValueError(f"rows of another duration in the {duration!r} result")
    Table(rows.sparkSession, path).write(rows, F.col("duration"), ("publication_doi",))
    return True


def write_snapshot(snapshot: DataFrame, path: str) -> None:
    """Write a whole snapshot in place of the stored one."""
    rows = snapshot.select(*schemas.TREND_COLUMNS)
    check_unique(rows, ("publication_doi", "duration"))
    Table(rows.sparkSession, path).write(rows, F.col("duration"), ("publication_doi",), replace=None)


def seed_snapshot(snapshot: DataFrame, path: str) -> None:
    """Write an earlier snapshot as the stored one, unless there is one already."""
    if not Table(snapshot.sparkSession, path).exists():
        write_snapshot(snapshot, path)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return Table(spark, path).read(schemas.TRENDS)


def upsert_rows(old: DataFrame, new: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Delete-then-insert on ``keys``: every new row, plus old rows without a new row."""
    return old.join(new.select(*keys), list(keys), "left_anti").unionByName(new.select(*old.columns))


def with_computed_at(trends: DataFrame, as_of: Column) -> DataFrame:
    return trends.select(*schemas.TREND_COLUMNS, snapshot_time(as_of).alias("computed_at"))


def append_history(trends: DataFrame, path: str, as_of: Column | None = None) -> None:
    """Append trend rows with their calculation time; earlier history never changes.

    Rows that already carry ``computed_at`` keep it. A rerun of the same
    calculation time appends nothing new: rows whose (publication_doi,
    duration, computed_at) is already stored are skipped. The history is
    partitioned by calculation date and sorted by publication, so that one
    publication's development is read without the rest.
    """
    rows = trends if as_of is None else with_computed_at(trends, as_of)
    rows = stage(rows.select(*schemas.TREND_HISTORY.fieldNames()))
    table = Table(rows.sparkSession, path)
    day, order = part_of(F.col("computed_at"), "day"), _order(rows, "computed_at")
    if table.exists():
        keys = ["publication_doi", "duration", "computed_at"]
        stored = table.read(schemas.TREND_HISTORY, parts_touched(rows, "day", "computed_at").__contains__)
        rows = rows.join(stored.select(*keys), keys, "left_anti").select(*rows.columns)
    table.write(rows, day, order, append=True)
    table.compact(day, order)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return Table(spark, path).read(schemas.TREND_HISTORY)


# --- rankings, KPIs, digests ---------------------------------------------

def check_unique(df: DataFrame, keys: tuple[str, ...]) -> None:
    """Fail if two rows share ``keys``."""
    dup = df.groupBy(*keys).count().filter(F.col("count") > 1)
    if not dup.isEmpty():
        raise ValueError(f"duplicate rows on {keys}: {dup.limit(5).collect()}")


def refresh_ranking(ranking: DataFrame, path: str, keys=("publication_doi", "duration")) -> DataFrame:
    """Check uniqueness, then replace the stored ranking as a whole; returns the stored table."""
    staged = stage(ranking)
    check_unique(staged, keys)
    table = Table(staged.sparkSession, path)
    return table.read(staged.schema, version=table.write(staged, F.lit("all"), replace=None))


def replace_topics(ranking: DataFrame, path: str, topics: Iterable[str]) -> DataFrame:
    """Replace the stored rankings of these ``topics``, also of those that match nothing now. Returns the new rows."""
    staged = stage(ranking)
    check_unique(staged, ("topic", "publication_doi", "duration"))
    # Topics are free text; their digests make safe folder names.
    Table(staged.sparkSession, path).write(staged, F.md5("topic"), replace=[hashlib.md5(t.encode()).hexdigest() for t in topics])
    return staged


def append_rows(rows: DataFrame, path: str) -> DataFrame:
    """Append rows to a table; returns just these rows."""
    staged = stage(rows)
    Table(rows.sparkSession, path).write(staged, F.lit("all"), append=True)
    return staged
