"""Encoding of text at the lengths where its length takes one byte more."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from reportflow.functions import avro


def test_text_is_encoded_as_it_is_stored(spark):
    texts = ["", "a" * 63, "a" * 64, "\u00e9" * 32, "a" * 8191, "a" * 8192]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", F.unhex(avro.encode_hex(F.col("t"), "string")).alias("b"))
    assert "encode(" not in df._jdf.queryExecution().optimizedPlan().toString()
    assert all(json.loads(avro.decode_to_json(r.b, "string")) == r.t for r in df.collect())
