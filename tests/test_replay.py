"""Rejected records are repaired and judged again."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from report_rows import crlf, raw_rows

from reportflow.jobs import parsing, quality
from reportflow.sources import tables as tb

REPORT = crlf("", "TESTCODE : A1", "#INIT", "#TEST", "#END")


def test_fixes_work_on_bytes(spark):
    # texts made up for the test, some in code page 949, some broken on purpose
    hangul, rare = "한글\n".encode("cp949"), "똠방각하\r\n".encode("cp949")
    values = [hangul, rare, "한글\n".encode(), b"\x80 a\n", b"a\xff", b"\xc9\xa1", b"\xb0", b"a\r\nb\n\nc", b""]
    df = raw_rows(spark, values)
    got = lambda *fixes: [bytes(r.v) for r in df.orderBy("offset").select(quality.repaired(F.col("value"), fixes).alias("v")).collect()]
    assert got("legacy_encoding") == ["한글\n".encode(), "똠방각하\r\n".encode(), *values[2:]]
    assert got("line_ends") == [hangul.replace(b"\n", b"\r\n"), rare, "한글\r\n".encode(), b"\x80 a\r\n", *values[4:7], b"a\r\nb\r\n\r\nc", b""]
    with pytest.raises(ValueError):
        got("other")


def test_counts_by_reason_and_outcome(spark, tmp_path):
    # reports made up for the test: two that a fix brings back, one that stays broken, one that was never rejected
    values = [REPORT.replace(b"\r\n", b"\n"), REPORT + "측정".encode("cp949"), REPORT + b"\xff", REPORT, crlf("", "TESTCODE : A1", "#INIT"), None]
    raw_rows(spark, values).write.parquet(tb.table_path(str(tmp_path), tb.RAW_TABLE))
    count = lambda fixes: {tuple(r) for r in quality.reject_replay(spark, str(tmp_path), fixes).collect()}
    assert count(quality.FIXES) == {("missing_test_code", "accepted", 1), ("invalid_utf8", "accepted", 1), ("invalid_utf8", "invalid_utf8", 1),
                                    ("missing_marker", "missing_marker", 1)}
    assert count(()) == {("missing_test_code", "missing_test_code", 1), ("invalid_utf8", "invalid_utf8", 2), ("missing_marker", "missing_marker", 1)}


def test_every_reject_is_replayed_once(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.001")
    rejects = Counter(r.reason for r in parsing.reject_reports(spark, tables).select("reason").collect())
    replayed = Counter()
    for r in quality.reject_replay(spark, tables).collect():
        replayed[r.reason] += r.records
    assert replayed == rejects and rejects
