"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendsmith.session import checkpoint_root, new_run_dir

# A side is broadcast only if its stored size was measured to be at most this; a larger one is shuffled.
BROADCAST_BYTES = 16 << 20

# Words are runs of anything but ASCII white space.
SPACE = r"[\x20\x09-\x0D]+"

# Stands for a null id while rows are compared: such a row comes after all others.
LAST_ID = (1 << 63) - 1


# Python workers get rows in batches of at most so many bytes; the default suits short rows, not whole texts.
BATCH = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m", "spark.sql.execution.arrow.maxRecordsPerBatch": "2000"}


def small_batches(df: DataFrame) -> DataFrame:
    """Bound what a Python worker holds of ``df`` at a time, however long the texts; returns ``df``."""
    for name, value in BATCH.items():
        df.sparkSession.conf.set(name, value)
    return df


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    checkpoint_root(spark)
    return small_batches(spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet"))


def split_words(text: Column, gap: str = SPACE) -> Column:
    """The words of a text, with ``gap`` between them.

    Splitting at the gaps is linear; extracting the words by pattern copies the
    text for every match.
    """
    return F.array_remove(F.split(text, gap), "")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` and its lambdas read it."""
    return F.transform(F.array(value), lambda bound: use(bound))[0]


def order_id(name: str) -> Column:
    return F.coalesce(F.col(name).cast("long"), F.lit(LAST_ID))


def row_key() -> Column:
    """Tells rows (doc_id, text) apart and orders them by doc_id, a null one last.

    It follows from the row alone, so it is the same however often a row is
    read. Different texts differ in it even if their ids are equal or null.
    """
    return F.struct(order_id("doc_id").alias("id"), F.xxhash64("text").alias("digest"))


def shown_id(name: str) -> Column:
    return F.nullif(F.col(name), F.lit(LAST_ID))


def store(df: DataFrame) -> tuple[DataFrame, int]:
    """Write ``df`` to a fresh shared folder and read it back; also return its size in bytes.

    This cuts the lineage, so a lost executor costs only a read.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "text")
    df.write.parquet(path)
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    size = (where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
            .getContentSummary(where).getLength())
    return spark.read.schema(df.schema).parquet(path), size


def stored(df: DataFrame) -> DataFrame:
    return store(df)[0]


def sized(df: DataFrame) -> DataFrame:
    """Store the side of a join; mark it for broadcast only if its measured size allows that."""
    out, size = store(df)
    return F.broadcast(out) if size <= BROADCAST_BYTES else out
