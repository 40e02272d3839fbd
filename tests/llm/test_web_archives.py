"""Conversion of ARC archives, made up for the test, to WARC."""

from __future__ import annotations

import gzip

from reportflow.llm.web_archives import payload_digest, read_warc, write_warc


def page(number, payload):
    return b"HTTP/1.1 200 OK\r\nX-Record-Number: %d\r\n\r\n" % number + payload


def arc(version, records):
    more = b"" if version == 1 else b" 200 - - 0 a.arc"
    block = b"%d 0 Example\n" % version
    out = b"filedesc://a.arc 0.0.0.0 2026 text/plain%s %d\n" % (more, len(block)) + block + b"\n"
    for url, date, content in records:
        out += b"%s 192.0.2.1 %s text/html%s %d\n" % (url, date, more, len(content)) + content + b"\n"
    return out


def test_records_keep_their_content_and_copies_become_revisits(spark, tmp_path):
    odd = b"\xff\n\r\n\r\nWARC/1.1\r\n http://x 1 2 3 4\n"
    one = arc(1, [(b"http://a b/ c", b"20260302101112", page(1, b"same")), (b"http://b", b"2026", page(5, odd)), (b"dns:b", b"20260302", b"plain")])
    two = arc(2, [(b"http://c", b"20260302101112", page(3, b"same")), (b"http://d", b"20260302101112", page(2, b"")), (b"http://e", b"20260302101112", page(9, b""))])
    archives = spark.createDataFrame([("x/one.arc.gz", gzip.compress(one)), ("x/two.arc", two + b"http://cut 1 2 text/html 200 - - 0 a.arc 99\nabc"), ("x/none", None)], "path string, content binary")
    write_warc(archives, str(tmp_path / "warc"))
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(str(tmp_path / "warc"))
    got = {r.fields["warc-target-uri"]: r for r in read_warc(files).collect()}
    assert set(got) == {"http://a b/ c", "http://b", "dns:b", "http://c", "http://d", "http://e"}
    assert bytes(got["http://b"].block) == page(5, odd) and got["http://b"].fields["warc-date"] == "2026-01-01T00:00:00Z"
    assert bytes(got["dns:b"].block) == b"plain" and got["dns:b"].fields["warc-type"] == "resource"
    for copy, original in (("http://a b/ c", "http://c"), ("http://d", "http://e")):
        fields = got[copy].fields
        assert fields["warc-type"] == "revisit" and fields["warc-refers-to"] == got[original].fields["warc-record-id"]
        assert fields["warc-payload-digest"] == got[original].fields["warc-payload-digest"]
        assert got[original].fields["warc-type"] == "response"
    assert got["http://c"].fields["warc-payload-digest"] == "sha1:" + payload_digest(b"same")


def test_no_archives(spark, tmp_path):
    write_warc(spark.createDataFrame([], "path string, content binary"), str(tmp_path / "none"))
    assert read_warc(spark.createDataFrame([], "path string, content binary")).count() == 0
