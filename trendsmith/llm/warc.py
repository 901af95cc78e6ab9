"""Content-addressed web archive.

An archive folder holds two tables: ``payloads``, each payload once under its
SHA-256, and ``records``, the exact header of every WARC record with the digest
of its payload. Original records come back by joining the two; each payload is
hashed again on the way, so a damaged one fails the read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendsmith.llm.common import order_id, shown_id, sized

# Equal payloads of fewer bytes are stored as responses, since a revisit record would not be shorter.
REVISIT_BYTES = 100
# WARC-Date of pages without a known capture time.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = "\r\n\r\n"


def _record_id(page: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(shown_id(page).cast("string"), F.lit("")), F.lit(">"))


def _header(date: str) -> Column:
    """The WARC header and HTTP header of a record, up to its payload."""
    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(name + ": "), value, F.lit("\r\n"))
    revisit = F.col("record_type") == "revisit"
    url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    length = F.when(revisit, F.lit(0)).otherwise(F.col("payload_bytes")) + len(_HTTP)
    return F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.col("record_type")), line("WARC-Record-ID", _record_id("page")),
        F.coalesce(line("WARC-Target-URI", url), F.lit("")), line("WARC-Date", F.lit(date)),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit(_PROFILE)), line("WARC-Refers-To", _record_id("first"))))
        .otherwise(F.lit("")),
        line("Content-Type", F.lit("application/http; msgtype=response")), line("Content-Length", length.cast("string")),
        F.lit("\r\n" + _HTTP))


def write_archive(pages: DataFrame, path: str, date: str = UNKNOWN_DATE) -> None:
    """Archive ``pages`` (page_id, url, html) in a new folder ``path``.

    Of pages with equal payloads of 100 bytes or more, the one with the
    smallest page_id becomes a response and the others revisit it; smaller
    payloads are all responses. A null html is an empty payload. A null url
    has no target line, and a null page_id comes last and stays null.
    Repeated rows give repeated records of the same type.
    """
    rows = (pages.select(order_id("page_id").alias("page"), "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
            .withColumn("digest", F.sha2("payload", 256)).withColumn("payload_bytes", F.octet_length("payload").cast("long")))
    rows.groupBy("digest").agg(F.any_value("payload").alias("payload")).write.parquet(f"{path}/payloads")
    plain = rows.drop("payload")
    # Stored before the join, so that Spark can split the join of a payload that very many pages have.
    firsts = sized(plain.filter(F.col("payload_bytes") >= REVISIT_BYTES).groupBy("digest")
                   .agg(F.min("page").alias("first"), F.max("page").alias("last")).filter("first < last").drop("last"))
    typed = plain.join(firsts, "digest", "left").withColumn(
        "record_type", F.when(F.col("first") < F.col("page"), "revisit").otherwise("response"))
    typed.select("digest", _header(date).alias("header")).write.parquet(f"{path}/records")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive with their payloads, read from headers and payload table.

    Columns: page_id, url, record_type, refers_to (page_id of the response that
    a revisit repeats), payload_digest, payload_bytes, header and payload. Fails
    if a payload does not have its digest.
    """
    payloads = spark.read.parquet(f"{path}/payloads")
    sound = F.when(F.sha2("payload", 256) == F.col("digest"), F.octet_length("payload").cast("long"))
    payloads = payloads.select("digest", "payload", F.coalesce(
        sound, F.raise_error(F.concat(F.lit("damaged payload "), "digest")).cast("long")).alias("payload_bytes"))
    def field(name: str) -> Column:
        return F.nullif(F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r\n", 1), F.lit(""))
    def page(name: str) -> Column:
        return F.regexp_extract(field(name), r"<urn:page:(-?\d+)>", 1).try_cast("long")
    records = spark.read.parquet(f"{path}/records").select(
        page("WARC-Record-ID").alias("page_id"), field("WARC-Target-URI").alias("url"),
        field("WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to"),
        F.regexp_extract(field("WARC-Payload-Digest"), "sha256:(.*)", 1).alias("payload_digest"), "header")
    return records.join(payloads.withColumnRenamed("digest", "payload_digest"), "payload_digest")


def export_warc(records: DataFrame, path: str) -> None:
    """Write records of ``read_archive`` as plain WARC files into a new folder ``path``."""
    body = F.when(F.col("record_type") == "revisit", F.lit("")).otherwise(F.decode("payload", "UTF-8"))
    records.select(F.concat("header", body)).write.option("lineSep", _END).text(path)
