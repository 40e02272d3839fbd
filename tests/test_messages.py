"""Messages whose measurements are encoded by column equal those encoded one by one."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from report_rows import crlf, raw_rows

from reportflow.jobs import topics
from reportflow.operators import messages as mg
from reportflow.plans import parse as pp
from reportflow.schemas import RECORD_ID, full_avro_schema, summary_avro_schema
from reportflow.sources import tables as tb

REGISTRY = {topics.SUMMARY_SCHEMA_ID: ("summary-value", json.dumps(summary_avro_schema())),
            topics.FULL_SCHEMA_ID: ("full-value", json.dumps(full_avro_schema()))}
# reports made up for the test: retests, radio names of three to seven parts, missing, empty, long and surplus fields, and no measurement at all
LINES = ["LTE_B1_RX_1_M_POWER_X, 1, 0, 2, P", "LTE_B1_tx_1,,　é ,", "LTE_B1_RX", "LTE_B1_ RX_1", "LTE_ B1 _Tx_1_M", " LTE_B1_RX ,2",
         ",", "a,1,2,3,4,5,6,7,8,9,10", "b," + "x" * 70, "c," + "가" * 3000, "__RX_", "a"]
REPORTS = [crlf("boot, 1", "boot , 2", "#INIT", "TESTCODE : A", "B KEY : 2", "A KEY : 1", "#TEST", *LINES, "#END"),
           crlf("", "#INIT", "TESTCODE : B", "MODEL : m", "#TEST", *LINES * 7, "#END", "RESULT : PASS"),
           crlf("", "#INIT", "TESTCODE : A", "#TEST", "#END"), crlf("", "#INIT", "TESTCODE : B", "#TEST", "#END"), b"no report"]


@pytest.fixture()
def tables(spark, tmp_path):
    folder = str(tmp_path / "tables")
    raw_rows(spark, REPORTS).write.parquet(tb.table_path(folder, tb.RAW_TABLE))
    spark.createDataFrame([("A", "rf")], "test_code string, layout string").write.parquet(tb.table_path(folder, tb.ROUTES_TABLE))
    schemas = [(i, *entry) for i, entry in REGISTRY.items()]
    spark.createDataFrame(schemas, "schema_id int, subject string, schema_text string").write.parquet(tb.table_path(folder, tb.SCHEMA_TABLE))
    return folder


def _check(spark, reg):
    raw = raw_rows(spark, REPORTS).coalesce(1)
    one_by_one = pp.full_messages(raw, {"A": "rf"}).select(*RECORD_ID, *(topics.framed_value(reg, o) for o in ("summary", "full")))
    got = [tuple(r) for r in topics.both_messages(raw, {"A": "rf"}, reg).collect()]
    assert sorted(got) == sorted(tuple(r) for r in one_by_one.collect()) and len(got) == 4


def test_messages_are_the_same_bytes(spark, monkeypatch):
    _check(spark, REGISTRY)
    monkeypatch.setattr(mg, "LINES", 5)
    _check(spark, REGISTRY)


def test_summary_schema_of_its_own(spark):
    fewer = summary_avro_schema(["MODEL", "RESULT"])
    _check(spark, REGISTRY | {topics.SUMMARY_SCHEMA_ID: ("summary-value", json.dumps(fewer))})


def test_measurements_are_not_encoded_one_by_one(spark, tables):
    plan = topics._payloads(spark, tables, "full")._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" in plan and "Lower_Limit" not in plan


def test_both_topics_from_one_parse(spark, tables, tmp_path):
    both = topics.publish_topics(spark, tables, root=str(tmp_path / "both"))
    for output, publish in (("summary", topics.publish_summary_topic), ("full", topics.publish_full_topic)):
        rows = lambda df: sorted(tuple(r) for r in df.select(*(f"source_{c}" for c in RECORD_ID), F.sha2("value", 256)).collect())
        assert rows(both[output]) == rows(publish(spark, tables, root=str(tmp_path / output))) != []
