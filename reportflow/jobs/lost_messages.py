"""Find messages that never reached their topic, and publish them again.

A service that skips failed sends loses messages without a trace, and a
message does not name the report that it came from. So the accepted reports
are parsed again and their messages looked for by content. Only digests are
compared. The few reports whose messages are missing are then parsed once more
to build what has to be sent.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportflow.functions import avro
from reportflow.jobs import topics as tp
from reportflow.operators.ordering import cut_lineage, number_within_groups
from reportflow.schemas import RECORD_ID, avro_to_spark
from reportflow.sources import framing, lake
from reportflow.sources import tables as tb
from reportflow.streaming.positions import offset_range

OUTPUTS = {"summary": tp.SUMMARY_SCHEMA_ID, "full": tp.FULL_SCHEMA_ID}
Registry = dict[int, tuple[str, str]]


def _expected(messages: DataFrame, max_bytes: int) -> DataFrame:
    """The messages that records should have on their topics: record, output and digest."""
    told = (F.struct(F.lit(o).alias("output"), F.octet_length(o).alias("bytes"), F.sha2(o, 256).alias("digest")) for o in OUTPUTS)
    rows = messages.select(*RECORD_ID, F.inline_outer(F.array(*told)))
    return rows.where(F.col("bytes") <= max_bytes).drop("bytes")


def _held(topic: DataFrame, expected: DataFrame, reg: Registry, output: str) -> DataFrame:
    """How often a topic holds each message, by digest.

    Equal messages of one encoder have equal bytes. Others, whose maps may be in
    another order, are decoded and encoded anew; undecodable ones match nothing.
    """
    told = topic.where("value is not null").select("value", F.sha2("value", 256).alias("digest"))
    counts = told.groupBy("digest").agg(F.count("*").alias("held"))
    own = expected.where(F.col("output") == output).select("digest")
    strange = cut_lineage(counts.join(own, "digest", "left_anti").select("digest"))
    schema_id, text = OUTPUTS[output], reg[OUTPUTS[output]][1]
    payloads = framing.unframe(told.join(strange, "digest", "left_semi"))
    record = F.from_json(avro.json_decoder({schema_id: text})("payload", "schema_id"), avro_to_spark(json.loads(text)))
    again = payloads.select(F.inline_outer(F.array(F.struct(record.alias("record"))))).where("record is not null")
    again = again.select(F.sha2(avro.framed(F.col("record"), text, schema_id), 256).alias("digest"))
    counts = counts.join(own, "digest", "left_semi").union(again.groupBy("digest").agg(F.count("*").alias("held")))
    return counts.groupBy("digest").agg(F.sum("held").alias("held")).withColumn("output", F.lit(output))


def lost_messages(raw: DataFrame, routes: DataFrame, reg: Registry, topics: dict[str, DataFrame],
                  max_bytes: int = tp.MAX_PAYLOAD_BYTES) -> DataFrame:
    """Messages of accepted reports that their topics lack: source_topic, source_partition, source_offset, output and value.

    ``topics`` holds the messages (column ``value``) of the topics ``summary``
    and ``full``. When several reports have equal messages and the topic holds
    too few of them, the reports latest in the log count as lost. Messages over
    ``max_bytes`` are never published and so never lost; surplus ones do not matter.
    """
    expected = cut_lineage(_expected(tp.both_messages(raw, routes, reg), max_bytes))
    held = _held(topics["summary"], expected, reg, "summary").unionByName(_held(topics["full"], expected, reg, "full"))
    same = ["output", "digest"]
    short = (expected.groupBy(*same).agg(F.count("*").alias("n")).join(held, same, "left")
             .withColumn("held", F.coalesce("held", F.lit(0))).where("n > held").drop("n"))
    rows = expected.join(short, same).withColumn("place", F.struct("topic", "partition", offset_range(F.col("offset")).alias("range")))
    lost = cut_lineage(number_within_groups(rows, same, ["place", "offset"]).where("rank > held").select(*RECORD_ID, "output"))
    again = tp.both_messages(raw.join(lost.select(*RECORD_ID).distinct(), RECORD_ID, "left_semi"), routes, reg)
    messages = F.array(*(F.struct(F.lit(o).alias("output"), F.col(o).alias("value")) for o in OUTPUTS))
    found = again.select(*RECORD_ID, F.inline_outer(messages)).join(lost, [*RECORD_ID, "output"], "left_semi")
    return found.select(*(F.col(c).alias(f"source_{c}") for c in RECORD_ID), "output", "value")


def republish_lost_messages(spark: SparkSession, tables_dir: str, topics: dict[str, str], root: str | None = None) -> DataFrame:
    """Append the messages that the topic folders ``summary`` and ``full`` lack, and return them.

    What is sent is stored under ``root`` first, so both topics get what was
    found before either changed. A run that is cut off between them leaves the
    rest to the next one, and a run after that finds nothing.
    """
    held = {output: spark.read.parquet(folder).select("value") for output, folder in topics.items()}
    raw, routes = tb.read_log(spark, tables_dir), tb.read_table(spark, tables_dir, tb.ROUTES_TABLE)
    found = f"{root or lake.default_root(spark, 'lost-messages', tables_dir)}/{uuid.uuid4().hex}"
    lost_messages(raw, routes, tp.registry(spark, tables_dir), held).write.parquet(found)
    lost = spark.read.parquet(found)
    for output, folder in topics.items():
        messages = lost.where(F.col("output") == output).select(F.lit(None).cast("binary").alias("key"), "value")
        messages.write.mode("append").option("compression", "gzip").parquet(folder)
    return lost
