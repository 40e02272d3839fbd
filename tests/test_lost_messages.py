"""Messages that a topic lacks are found by content and sent once."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from report_rows import crlf, raw_rows

from reportflow.jobs import lost_messages, topics
from reportflow.plans import parse as pp
from reportflow.schemas import full_avro_schema, summary_avro_schema
from reportflow.sources import tables as tb


def _report(model: str, extra: str = "") -> bytes:
    return crlf("", "#INIT", "TESTCODE : A1", f"MODEL : {model}", "B KEY : 2", "A KEY : 1", extra, "#TEST", "volt, 1, 0, 2, P, 0.1", "#END", "RESULT : PASS")


@pytest.fixture()
def tables(spark, tmp_path):
    # reports made up for the test: offsets 0, 1 and 4 are equal, 3 is rejected, 5 is far larger than the others
    values = [_report("m1"), _report("m1"), _report("m2"), b"no report", _report("m1"), _report("m3", "NOTE : " + "x" * 5000), None]
    folder = str(tmp_path / "tables")
    raw_rows(spark, values).write.parquet(tb.table_path(folder, tb.RAW_TABLE))
    spark.createDataFrame([], "test_code string, layout string").write.parquet(tb.table_path(folder, tb.ROUTES_TABLE))
    schemas = [(topics.SUMMARY_SCHEMA_ID, "summary-value", json.dumps(summary_avro_schema())), (topics.FULL_SCHEMA_ID, "full-value", json.dumps(full_avro_schema()))]
    spark.createDataFrame(schemas, "schema_id int, subject string, schema_text string").write.parquet(tb.table_path(folder, tb.SCHEMA_TABLE))
    return folder


def _messages(spark, tables, output):
    full = pp.full_messages(tb.read_log(spark, tables), tb.read_table(spark, tables, tb.ROUTES_TABLE))
    rows = topics.framed_messages(full, topics.registry(spark, tables), output).collect()
    return {r.offset: bytes(r.value) for r in rows}


def _topic(spark, folder, values):
    spark.createDataFrame([(None, v) for v in values], "key binary, value binary").write.parquet(str(folder))
    return str(folder)


def _other_map_order(value: bytes) -> bytes:
    """The same message with the two entries of its overflow map the other way round."""
    one, two = (bytes([2 * len(k)]) + k + bytes([2 * len(v)]) + v for k, v in ((b"A_KEY", b"1"), (b"B_KEY", b"2")))
    one, two = (e if e in value else e.replace(b"_KEY", b" KEY") for e in (one, two))
    assert one + two in value
    return value.replace(one + two, two + one)


def test_missing_messages_are_sent_once(spark, tables, tmp_path):
    summary, full = (_messages(spark, tables, o) for o in ("summary", "full"))
    assert summary.keys() == full.keys() == {0, 1, 2, 4, 5} and summary[0] == summary[1] == summary[4]
    folders = {  # one of three equal summaries is there, m2's was written by another encoder, and broken ones match nothing
        "summary": _topic(spark, tmp_path / "summary", [summary[0], _other_map_order(summary[2]), summary[5], summary[5], b"\0\0\0\0\x15\7", b"", None]),
        "full": _topic(spark, tmp_path / "full", [full[0]] * 4 + [full[5]])}
    run = lambda: lost_messages.republish_lost_messages(spark, tables, folders, root=str(tmp_path / "found"))
    got = {(r.source_offset, r.output): bytes(r.value) for r in run().collect()}
    assert got == {(1, "summary"): summary[1], (4, "summary"): summary[4], (2, "full"): full[2]}
    assert spark.read.parquet(folders["summary"]).count() == 9 and spark.read.parquet(folders["full"]).count() == 6
    assert run().count() == 0


def test_messages_over_the_cap_are_not_lost(spark, tables):
    reg = topics.registry(spark, tables)
    empty = spark.createDataFrame([], "value binary")
    lost = lost_messages.lost_messages(tb.read_log(spark, tables), tb.read_table(spark, tables, tb.ROUTES_TABLE), reg,
                                       {"summary": empty, "full": empty}, max_bytes=3000)
    assert {tuple(r) for r in lost.groupBy("output").agg(F.sort_array(F.collect_list("source_offset")).cast("string")).collect()} == {
        ("summary", "[0, 1, 2, 4]"), ("full", "[0, 1, 2, 4]")}
