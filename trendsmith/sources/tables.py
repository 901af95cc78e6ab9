"""Read the input tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendsmith import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table (Parquet) with its declared schema.

    Column pruning and filters applied later reach the Parquet scan.
    """
    try:
        schema = schemas.TABLES[name]
    except KeyError:
        raise ValueError(f"unknown table {name!r}") from None
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered nested events, one row per delivered record."""
    return read_table(spark, data_dir, "discussion_events")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw topic records before parsing."""
    return read_table(spark, data_dir, "event_messages")


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """A stored trend snapshot (a folder or file of Parquet)."""
    return spark.read.schema(schemas.TRENDS).parquet(path)
