"""The day lake lands idempotently, and streams agree with the batch jobs."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reportflow.jobs import parsing, streams, topics
from reportflow.schemas import RECORD_ID
from reportflow.sources import lake
from reportflow.sources import offsets as off
from reportflow.sources import tables as tb


@pytest.fixture()
def small(tables_root):
    path = os.path.join(tables_root, "sf0.001")
    if not os.path.exists(os.path.join(path, "station_reports.parquet")):
        pytest.skip("no sf0.001 tables")
    return path


def _sorted(df):
    return sorted(df.collect(), key=repr)


def test_landing_twice_changes_nothing(spark, small):
    root = tempfile.mkdtemp(prefix="lake-")
    first = _sorted(topics.land_summary_lake(spark, small, root=root))
    second = _sorted(topics.land_summary_lake(spark, small, root=root))
    assert first == second
    assert len(first) == topics.decode_summary_payloads(spark, small).count()
    days = {(r.year, r.month, r.day) for r in first}
    for r in first:
        ts = r.timestamp
        assert (ts.year, ts.month, ts.day) in days


def test_measurements_of_later_records_join_landed_days(spark, small, tmp_path):
    part, root = str(tmp_path / "part"), str(tmp_path / "lake")
    for name in (tb.RAW_TABLE, tb.ROUTES_TABLE):
        rows = tb.read_table(spark, small, name)
        (rows.where("offset % 3 = 0") if name == tb.RAW_TABLE else rows).write.parquet(tb.table_path(part, name))
    some = topics.land_measurement_lake(spark, part, root=root).count()
    landed = topics.land_measurement_lake(spark, small, root=root)
    want = parsing.measurement_detail(spark, small)
    assert 0 < some < landed.count()
    assert _sorted(landed.select(want.columns)) == _sorted(want)
    master = parsing.master_records(spark, small)
    beside = landed.select(*RECORD_ID, *topics.REPORT_COLUMNS).distinct()
    assert beside.exceptAll(master.select(beside.columns)).count() == 0
    times = landed.select(*RECORD_ID, "timestamp").distinct()
    assert times.exceptAll(tb.read_log(spark, small).select(times.columns)).count() == 0
    assert landed.where("make_date(year, month, day) <> date(timestamp)").count() == 0
    assert _sorted(topics.land_measurement_lake(spark, small, root=root)) == _sorted(landed)


def test_files_respect_the_record_limit(spark, small):
    root = tempfile.mkdtemp(prefix="lake-")
    files = topics.roll_lake_files(spark, small, root=root, max_records=3).collect()
    assert files and all(1 <= f.records <= 3 for f in files)
    assert sum(f.records for f in files) == topics.decode_summary_payloads(spark, small).count()
    assert all(f"year={f.year:04d}/month={f.month:02d}/day={f.day:02d}" in f.file for f in files)


def test_day_range_reads_only_its_folders(spark, small):
    import datetime as dt
    root = tempfile.mkdtemp(prefix="lake-")
    topics.land_summary_lake(spark, small, root=root)
    first = dt.date(2026, 3, 5)
    df = topics.lake_day_results(spark, small, first=first, last=first, root=root)
    assert {(r.year, r.month, r.day) for r in df.collect()} <= {(2026, 3, 5)}
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year" in plan


def test_stream_counts_equal_batch(spark, small):
    root = tempfile.mkdtemp(prefix="stream-")
    got = _sorted(streams.stream_partition_counts(spark, small, root=root, max_files_per_trigger=1))
    assert got == _sorted(parsing.partition_counts(spark, small))
    # A restart from the checkpoint adds nothing.
    again = _sorted(streams.stream_partition_counts(spark, small, root=root))
    assert again == got


def test_stream_reject_counts_equal_batch(spark, small):
    root = tempfile.mkdtemp(prefix="stream-")
    got = _sorted(streams.stream_reject_counts(spark, small, root=root))
    want = (parsing.reject_reports(spark, small).groupBy("reason")
            .agg(F.count(F.lit(1)).alias("rejects")))
    assert got == _sorted(want)


def test_stream_lake_equals_batch_lake_from_the_committed_position(spark, small):
    got = _sorted(streams.stream_summary_lake(spark, small, root=tempfile.mkdtemp(prefix="stream-")))
    batch = topics.land_summary_lake(spark, small, root=tempfile.mkdtemp(prefix="lake-"))
    offsets = tb.read_table(spark, small, tb.OFFSETS_TABLE)
    summary = tb.read_log(spark, small, tb.SUMMARY_TABLE)
    todo = off.unread(summary, offsets, "summary-lake").select("topic", "partition", "offset")
    want = _sorted(batch.join(todo, ["topic", "partition", "offset"], "left_semi"))
    assert got == want and len(got) > 0


def test_publish_diverts_payloads_over_the_cap_and_replays_add_nothing(spark, small):
    payloads = topics._payloads(spark, small, "summary").cache()
    sizes = sorted(r.n for r in payloads.select(F.octet_length("value").alias("n")).collect())
    cap = sizes[len(sizes) // 2]
    root = tempfile.mkdtemp(prefix="topic-")
    first = _sorted(topics.publish(payloads, root, max_bytes=cap))
    second = _sorted(topics.publish(payloads, root, max_bytes=cap))
    assert first == second
    rejects = topics.publish_rejects(spark, root).collect()
    assert len(first) == sum(1 for n in sizes if n <= cap)
    assert len(rejects) == sum(1 for n in sizes if n > cap)
    assert all(r.reason == "too_large" and r.bytes > cap for r in rejects)
    assert all(len(r.value) <= cap and r.key is None for r in first)
    payloads.unpersist()


def test_landing_searches_only_the_days_of_new_records(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="lake-")
    rows = spark.range(6).selectExpr("'t' as topic", "0 as partition", "id as offset", "timestamp_seconds(1772400000 + 86400 * (id % 3)) as timestamp")
    lake.land(rows, root)
    searched = []
    read = lake._read_all

    def watched(spark, root):
        df = read(spark, root)
        searched.append(df)
        return df

    monkeypatch.setattr(lake, "_read_all", watched)
    more = rows.where("offset % 3 = 1").unionByName(rows.where("offset = 1").withColumn("offset", F.lit(7).cast("long")))
    lake.land(more, root)
    assert len(searched) == 1
    assert sorted(r.offset for r in spark.read.parquet(root).collect()) == [0, 1, 2, 3, 4, 5, 7]
