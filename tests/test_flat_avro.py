"""Flat Avro records decoded with Spark's functions against a plain reader of single payloads."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from reportflow.functions import avro, flat_avro
from reportflow.schemas import avro_to_spark, summary_avro_schema

MAP = {"type": "map", "values": "string"}
SCHEMA = {"name": "R", "type": "record", "fields": [
    {"name": "a", "type": ["null", "string"]}, {"name": "b", "type": ["null", "string"]}, {"name": "m", "type": ["null", MAP]},
    {"name": "c", "type": "string"}, {"name": "n", "type": MAP}, {"name": "d", "type": ["string", "null"]}]}


def _long(n):
    n, out = n * 2 if n >= 0 else -n * 2 - 1, b""
    while n > 127:
        out, n = out + bytes([n & 127 | 128]), n >> 7
    return out + bytes([n])


def _text(s):
    return _long(len(s.encode())) + s.encode()


def _payload(a, b, m, c, n, d, sized=False):
    def entries(pairs):
        blocks = [pairs[:2], pairs[2:]]  # two blocks, as a writer may choose
        return b"".join((_long(-len(p)) + _long(99) if sized else _long(len(p))) + b"".join(_text(k) + _text(v) for k, v in p) for p in blocks if p) + b"\0"
    null = lambda v, write: b"\0" if v is None else b"\2" + write(v)
    return null(a, _text) + null(b, _text) + null(m, entries) + _text(c) + entries(n) + (b"\2" if d is None else b"\0" + _text(d))


def _decoded(spark, payloads, schema):
    rows = spark.createDataFrame(list(enumerate(payloads)), "i int, p binary")
    reader = avro_to_spark(schema)
    got = rows.select("i", flat_avro.decode(rows.p, F.lit(7), {7: schema}, reader).alias("r")).orderBy("i").collect()
    return [None if r.r is None else r.r.asDict(recursive=True) for r in got]


def test_equals_the_plain_reader_on_whole_and_broken_payloads(spark):
    rnd = random.Random(3)
    pairs = [("k", "v"), ("", ""), ("k", "last counts"), ("한", "x" * 9000)]
    whole = [_payload("x", None, pairs, "", [], "d"), _payload(None, "", None, "한글" * 50, pairs[:1], None), _payload("", "b" * 64, [], "c", pairs, "", sized=True),
             _payload("y" * 70000, "z" * 8191, pairs[1:], "z" * 8192, pairs[:3], "e")]
    broken = [b"", b"\0", whole[0][:-1], whole[1] + b"\0", b"\4" + whole[0][1:], b"\2\xff\xff\xff\xff\xff\xff\xff\xff\xff\xff\1", b"\2\1x", b"\2\2\xff" + whole[1][1:]]
    for p in whole[:3]:
        for _ in range(25):
            at = rnd.randrange(len(p))
            broken.append(p[:at] + bytes([rnd.choice([0, 1, 2, 3, 127, 128, 255])]) + p[at + 1:])
            broken.append(p[:at])
    payloads = [*whole, *broken]
    plain = [avro.decode_to_json(p, SCHEMA) for p in payloads]
    assert None not in plain[:4] and plain.count(None) > 20
    assert _decoded(spark, payloads, SCHEMA) == [None if p is None else json.loads(p) for p in plain]


def test_fields_are_matched_by_name_under_each_schema(spark):
    writers = {1: summary_avro_schema(["A", "B"]), 2: summary_avro_schema(["B"], extra=["FIXTURE_SN"])}
    rows = spark.createDataFrame([(1, b"\2\2a\2\2b\0"), (2, b"\2\2c\2\2d\2\0"), (2, b"\2\2a\2\2b"), (3, b"\2\2a\2\2b\0"), (1, None)], "id int, p binary")
    got = [r.r for r in rows.select(flat_avro.decode(rows.p, rows.id, writers, avro_to_spark(writers[2])).alias("r")).collect()]
    assert [r and r.asDict() for r in got] == [{"B": "b", "FIXTURE_SN": None, "ADDITIONAL_INFO": None}, {"B": "c", "FIXTURE_SN": "d", "ADDITIONAL_INFO": {}}, None, None, None]


def test_which_schemas_are_flat():
    assert flat_avro.is_flat(summary_avro_schema()) and flat_avro.is_flat(SCHEMA)
    assert not flat_avro.is_flat({"fields": [{"name": "x", "type": "long"}]})
    with pytest.raises(ValueError):
        flat_avro.is_flat({"fields": [{"name": "x", "type": ["null", "long", "string"]}]})
