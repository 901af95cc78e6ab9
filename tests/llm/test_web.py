"""Web archive and URL filter."""

import hashlib

import pytest
from pyspark.sql import functions as F

from trendsmith.llm import url_filter, warc


def test_archive_restores_every_page(spark, tmp_path):
    page = "<p>één 🙂</p>" * 20
    pages = {5: page, 3: page, 9: page, 1: "small", 2: "small", 4: None, 6: "", 7: "a\r\n\r\nb" * 40}
    table = spark.createDataFrame([(i, f"http://x.org/{i}\n", h, "x") for i, h in pages.items()] + [(None, None, page, "x")],
                                  "page_id long, url string, html string, digest string")
    warc.write_archive(table, str(tmp_path / "a"))
    assert spark.read.parquet(str(tmp_path / "a/payloads")).count() == 4
    back = warc.read_archive(spark, str(tmp_path / "a"))
    got = {r.page_id: r for r in back.collect()}
    for i, html in pages.items():
        plain = (html or "").encode()
        assert (bytes(got[i].payload), got[i].payload_digest) == (plain, hashlib.sha256(plain).hexdigest())
        revisit = i in (5, 9)
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 3) if revisit else ("response", None))
    assert (got[None].record_type, got[None].refers_to, got[None].url) == ("revisit", 3, None)
    warc.export_warc(back.filter("page_id = 7").coalesce(1), str(tmp_path / "w"))
    record = next((tmp_path / "w").glob("part-*")).read_bytes()
    head, _, block = record.partition(b"\r\n\r\n")
    length = int(head.rpartition(b"Content-Length: ")[2])
    assert block[length:] == b"\r\n\r\n" and block[:length].endswith(pages[7].encode())


def test_damaged_payload_fails_the_read(spark, tmp_path):
    table = spark.createDataFrame([(1, "u", "text")], "page_id long, url string, html string")
    warc.write_archive(table, str(tmp_path / "a"))
    payloads = spark.read.parquet(str(tmp_path / "a/payloads"))
    payloads.withColumn("payload", F.encode(F.lit("other"), "UTF-8")).write.parquet(str(tmp_path / "b/payloads"))
    spark.read.parquet(str(tmp_path / "a/records")).write.parquet(str(tmp_path / "b/records"))
    with pytest.raises(Exception, match="damaged payload"):
        warc.read_archive(spark, str(tmp_path / "b")).collect()


def test_rules_hosts_and_paths(spark):
    urls = ["HTTP://A.Example.NET/en/1?x=1", "http://x.net/", "http://x.net", "http://example.com/de/2#t", "http://a.org/fr/",
            "http://notnet/", None, "no scheme/de/", "http://example.com?q=/de/", "http://h.com/a://b.net/", "http://example.net/enx"]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r[1:] for r in url_filter.filter_urls(table, None).collect()}
    assert got == {
        0: ("a.example.net", "/en/1", "example.net/en/", "allow"), 1: ("x.net", "/", "net/", "block"), 2: ("x.net", "", None, "allow"),
        3: ("example.com", "/de/2", "example.com/de/", "block"), 4: ("a.org", "/fr/", "org/fr/", "allow"), 5: ("notnet", "/", None, "allow"),
        6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("example.com", "", None, "allow"),
        9: ("h.com", "/a://b.net/", None, "allow"), 10: ("example.net", "/enx", "net/", "block")}


def test_trees_judge_unseen_hosts(spark, words):
    # Made-up URLs: bad hosts have hyphens and many parameters, good ones do not.
    def urls(seed):
        names = words(300, seed)
        return ([(f"http://{a}-{b}-win.com/x?a=1&b=2&c={n}", 1) for n, (a, b) in enumerate(zip(names, names[1:]))]
                + [(f"http://{a}.com/{b}/page", 0) for a, b in zip(names, names[2:])] + [(None, None)])
    model = url_filter.fit(spark.createDataFrame(urls(1), "url string, label int"))
    held_out = spark.createDataFrame([(n, *u) for n, u in enumerate(urls(2))], "page_id long, url string, label int")
    judged = url_filter.filter_urls(held_out, model).join(held_out, "page_id").filter("label is not null")
    assert judged.filter((F.col("verdict") == "block") == (F.col("label") == 1)).count() > 0.98 * judged.count()
    assert url_filter.fit(spark.createDataFrame([("http://a.b/", 0)], "url string, label int")) is None
