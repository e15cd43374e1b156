"""Pages written to archives and read back; the pages are made up."""

import gzip
import hashlib

import pytest

from moodgauge.llm import web_archives
from moodgauge.llm.web_archives import archive_pages, parse_record, plan_records, read_archives, write_archives


@pytest.fixture()
def pages(spark):
    long = "é" * 500
    rows = [(1, "http://a/", long), (2, "http://b/ x\r\ny", "short"), (3, None, long), (4, "u", None), (5, "u", "short"), (6, "u", long + "!"), (7, "u", long)]
    rows += [(7, "u", long), (None, "u", "\r\n\r\nWARC/1.1\x00")]
    return spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' AS digest", "'x' AS refers_to")


def test_round_trip(pages, spark):
    found = archive_pages(pages).collect()
    assert len(found) == pages.count()
    texts = {r["page_id"]: r["html"] or "" for r in pages.collect()}
    for r in found:
        payload = texts[r["page_id"]].encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert r["html"] == (texts[r["page_id"]] if r["record_type"] == "response" else None)
    assert {r["page_id"]: r["refers_to"] for r in found if r["record_type"] == "revisit"} == {1: 7, 3: 7}
    assert archive_pages(pages.limit(0)).count() == 0


def test_archives_are_plain_gzip_and_damage_is_found(pages, scratch):
    written = write_archives(plan_records(pages.where("page_id = 2")), scratch)
    path = written.first()["archive"]
    with gzip.open(path) as file:
        record = file.read()
    assert record.startswith(b"WARC/1.1\r\n")
    with pytest.raises(ValueError, match="damaged"):
        parse_record(record.replace(b"short", b"shirt"))
    with open(path, "rb+") as file:
        file.truncate(100)
    with pytest.raises(Exception, match="ends within a record"):
        read_archives(written).collect()


def test_addresses_as_spark_writes_them(monkeypatch):
    class Named:
        from_uri = staticmethod(lambda uri: uri)

    monkeypatch.setattr(web_archives, "FileSystem", Named)
    given = ["s3a://b/k x", "s3n://b/k", "s3://b/k", "hdfs://h:1/s3a", "file:///tmp/a", "/tmp/a"]
    assert list(map(web_archives.open_address, given)) == ["s3://b/k x", "s3://b/k", *given[2:]]
