"""Streams go on after a stop without losing or repeating records."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reportflow.jobs import parsing, streams, topics
from reportflow.schemas import RECORD_ID
from reportflow.sources import tables as tb


@pytest.fixture()
def arriving(spark, tables_root):
    """A copy of the small tables whose log tables are folders, with half of each log still to arrive."""
    source, target = os.path.join(tables_root, "sf0.001"), tempfile.mkdtemp(prefix="tables-")
    for name in (tb.SCHEMA_TABLE, tb.ROUTES_TABLE, tb.OFFSETS_TABLE):
        tb.read_table(spark, source, name).coalesce(1).write.parquet(tb.table_path(target, name))

    def arrive(name: str, half: int) -> None:
        rows = tb.read_table(spark, source, name)
        # one record of the first half lands again in the second
        mine = (F.col("offset") % 2 == half) | (F.col("offset") == 0)
        rows.where(mine).coalesce(1).write.mode("append").parquet(tb.table_path(target, name))

    return target, arrive


def _ids(df, columns=RECORD_ID):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_lake_stream_keeps_its_first_position_and_sets_undecodable_records_aside(spark, arriving):
    tables, arrive = arriving
    offsets = tb.table_path(tables, tb.OFFSETS_TABLE)
    # a commit made up for the test: every partition is read from its start
    commits = (tb.read_table(spark, tables, tb.OFFSETS_TABLE).where("group_id = 'summary-lake'")
               .select("group_id", "topic", "partition").distinct())

    def commit(offset: int, day: int) -> None:
        (commits.withColumn("committed_offset", F.lit(offset).cast("long"))
         .withColumn("commit_time", F.lit(dt.datetime(2030, 1, day))).coalesce(1).write.mode("append").parquet(offsets))

    commit(0, 1)
    root = tempfile.mkdtemp(prefix="stream-")
    arrive(tb.SUMMARY_TABLE, 0)
    first = streams.stream_summary_lake(spark, tables, root=root).count()
    arrive(tb.SUMMARY_TABLE, 1)
    # two broken records made up for the test: a payload cut short and a value without a frame
    record = tb.read_table(spark, tables, tb.SUMMARY_TABLE).limit(1)
    for offset, value in ((10**6, "000000001502"), (10**6 + 1, "7B7D")):
        (record.withColumn("offset", F.lit(offset).cast("long")).withColumn("value", F.unhex(F.lit(value)))
         .write.mode("append").parquet(tb.table_path(tables, tb.SUMMARY_TABLE)))
    commit(10**9, 2)
    landed = _ids(streams.stream_summary_lake(spark, tables, root=root))
    assert landed == _ids(topics.decode_summary_payloads(spark, tables)) and len(landed) > first > 0
    aside = _ids(spark.read.parquet(f"{root}/lake-quarantine"), [*RECORD_ID, "reason"])
    assert aside == _ids(topics.quarantine_summary_records(spark, tables), [*RECORD_ID, "reason"])
    assert {a[3] for a in aside} >= {"bad_payload", "unknown_schema"}
    log = tb.read_log(spark, tables, tb.SUMMARY_TABLE).where("value is not null")
    assert sorted(landed + [a[:3] for a in aside]) == _ids(log)


def test_parsing_stream_publishes_both_messages_once_even_after_a_failed_write(spark, arriving, monkeypatch):
    tables, arrive = arriving
    root = tempfile.mkdtemp(prefix="stream-")
    arrive(tb.RAW_TABLE, 0)
    publish = topics.publish

    def failing(payloads, path, max_bytes):
        if path.endswith("/full"):
            raise OSError("the second write fails, made up for the test")
        return publish(payloads, path, max_bytes)

    with monkeypatch.context() as patch:
        patch.setattr(topics, "publish", failing)
        with pytest.raises(Exception):
            streams.stream_parse_reports(spark, tables, root=root)
    streams.stream_parse_reports(spark, tables, root=root)
    arrive(tb.RAW_TABLE, 1)
    got = streams.stream_parse_reports(spark, tables, root=root)
    accepted = _ids(parsing.master_records(spark, tables))
    for output in ("summary", "full"):
        assert _ids(got.where(F.col("output") == output), [f"source_{c}" for c in RECORD_ID]) == accepted
    rejects = _ids(spark.read.parquet(f"{root}/rejects"), [*RECORD_ID, "reason"])
    assert rejects == _ids(parsing.reject_reports(spark, tables), [*RECORD_ID, "reason"])
