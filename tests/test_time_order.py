"""Dealing out a log by time."""

from __future__ import annotations

from pyspark.sql import functions as F
from report_rows import raw_rows

from reportflow.sources import tables as tb


def test_tasks_stay_small_and_hold_neighbouring_times(spark):
    log = tb.in_time_order(raw_rows(spark, [b"x" * 100] * 200), task_bytes=1000)
    parts = log.groupBy(F.spark_partition_id().alias("p")).agg(F.count("*").alias("n"), F.min("timestamp").alias("a"), F.max("timestamp").alias("b"))
    parts = parts.orderBy("a").collect()
    assert log.rdd.getNumPartitions() >= 15 and sum(p.n for p in parts) == 200
    assert max(p.n for p in parts) <= 40
    assert all(x.b < y.a for x, y in zip(parts, parts[1:]))
