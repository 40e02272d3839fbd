"""Avro encoding with Spark expressions, decoding through JSON, and framing."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from reportflow.functions import avro
from reportflow.schemas import avro_to_spark, full_avro_schema, summary_avro_schema
from reportflow.sources import framing

SCHEMA = {"name": "R", "type": "record", "fields": [
    {"name": "a", "type": ["null", "string"]},
    {"name": "b", "type": ["null", "string"]},
    {"name": "m", "type": ["null", {"type": "map", "values": "string"}]},
    {"name": "xs", "type": {"type": "array", "items": {"name": "X", "type": "record", "fields": [
        {"name": "s", "type": ["null", "string"]}]}}},
]}


def test_encode_then_decode_keeps_odd_values(spark):
    dtype = avro_to_spark(SCHEMA)
    rows = [
        ({"a": None, "b": "", "m": {}, "xs": []},),
        ({"a": "한국어 ✓", "b": "x" * 300, "m": {"": "v", "k": ""}, "xs": [{"s": None}, {"s": "y"}]},),
        ({"a": "a", "b": None, "m": None, "xs": [{"s": "z" * 70000}]},),
    ]
    df = spark.createDataFrame(rows, f"r {dtype.simpleString()}")
    decoder = avro.json_decoder({7: json.dumps(SCHEMA)})
    framed = avro.framed(F.col("r"), SCHEMA, 7)
    out = df.select("r", framed.alias("v")).select(
        "r", framing.schema_id(F.col("v")).alias("id"), framing.magic_ok(F.col("v")).alias("ok"),
        F.from_json(decoder(F.substring("v", 6, 2**31 - 1), F.lit(7)), dtype).alias("back"))
    for r in out.collect():
        assert r.id == 7 and r.ok
        assert r.back == r.r


def test_truncated_or_padded_payload_does_not_decode():
    payload = bytes.fromhex("02" + "06" + "616263")  # a union of null and string holding "abc"
    schema = ["null", "string"]
    assert avro.decode_to_json(payload, schema) == '"abc"'
    assert avro.decode_to_json(payload[:-1], schema) is None
    assert avro.decode_to_json(payload + b"\x00", schema) is None
    assert avro.decode_to_json(b"\x04", schema) is None


def test_unframe_signed_ids(spark):
    df = spark.createDataFrame([(bytes.fromhex("00FFFFFFFE01"),), (bytes.fromhex("01000000150000"),),
                                (bytes.fromhex("0000"),)], "value binary")
    rows = framing.unframe(df).collect()
    assert (rows[0].magic_ok, rows[0].schema_id, rows[0].payload) == (True, -2, b"\x01")
    assert (rows[1].magic_ok, rows[1].schema_id) == (False, None)
    assert (rows[2].magic_ok, rows[2].payload) == (False, None)


def test_derived_schemas_have_the_message_layout():
    full = full_avro_schema()
    assert [f["name"] for f in full["fields"]] == ["MASTER", "DETAIL"]
    assert summary_avro_schema()["fields"][-1]["name"] == "ADDITIONAL_INFO"
    assert len(summary_avro_schema()["fields"]) == 33
