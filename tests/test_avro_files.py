"""Avro files give back what was written, for both message schemas."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reportflow.jobs import topics
from reportflow.plans import parse as pp
from reportflow.schemas import avro_to_spark, full_avro_schema, summary_avro_schema
from reportflow.sources import avro_files
from reportflow.sources import tables as tb


def _entries(value):
    """Rows as plain values; a map becomes its sorted entries."""
    if isinstance(value, dict):
        return ("map", *sorted(value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_entries(v) for v in value)
    return value


def test_null_empty_text_and_empty_map_stay_apart(spark):
    schema = full_avro_schema(["A", "B"])
    detail = {"P_F": "", "RF_INFO": {}}
    rows = [({"A": None, "B": "", "ADDITIONAL_INFO": None}, []),
            ({"A": "한 ✓", "B": None, "ADDITIONAL_INFO": {}}, [detail, {"P_F": None, "RF_INFO": None}]),
            ({"A": "x" * 70000, "B": "b", "ADDITIONAL_INFO": {"": "", "k": "v"}}, [detail])]
    df = spark.createDataFrame(rows, avro_to_spark(schema))
    path = f"{tempfile.mkdtemp(prefix='avro-')}/full"
    avro_files.write(df, json.dumps(schema), path)
    back = avro_files.read(spark, path, json.dumps(schema))
    assert sorted(map(_entries, back.collect()), key=repr) == sorted(map(_entries, df.collect()), key=repr)


def test_reader_schema_adds_fields_that_the_files_lack(spark):
    path = f"{tempfile.mkdtemp(prefix='avro-')}/summary"
    df = spark.createDataFrame([("a", {"k": "v"})], "A string, ADDITIONAL_INFO map<string,string>")
    avro_files.write(df, json.dumps(summary_avro_schema(["A"])), path)
    row = avro_files.read(spark, path, json.dumps(summary_avro_schema(["A"], extra=["FIXTURE_SN"]))).first()
    assert row.asDict() == {"A": "a", "FIXTURE_SN": None, "ADDITIONAL_INFO": {"k": "v"}}


def test_export_holds_every_message_once(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.001")
    root = tempfile.mkdtemp(prefix="avro-")
    got = topics.export_avro_files(spark, tables, root=root).collect()
    assert sorted(map(_entries, topics.export_avro_files(spark, tables, root=root).collect()), key=repr) == sorted(map(_entries, got), key=repr)
    parsed = pp.full_messages(tb.read_log(spark, tables), tb.read_table(spark, tables, tb.ROUTES_TABLE)).select("MASTER", "DETAIL").collect()
    for output, want in (("full", [(r.MASTER, r.DETAIL) for r in parsed]), ("summary", [(r.MASTER, None) for r in parsed])):
        mine = [(r.MASTER, r.DETAIL) for r in got if r.output == output]
        assert len(mine) > 0 and sorted(map(_entries, mine), key=repr) == sorted(map(_entries, want), key=repr)
