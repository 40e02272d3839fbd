"""Counting streams count each record once, in the batch that brings it first."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from report_rows import raw_rows

from reportflow.jobs import parsing, streams
from reportflow.schemas import RECORD_ID
from reportflow.sources import lake
from reportflow.sources import tables as tb
from reportflow.streaming import pipeline, positions

KEYS = ["topic", "partition"]


@pytest.fixture()
def log(spark):
    """A raw log that grows by one file per call; values are made up for the test."""
    tables = tempfile.mkdtemp(prefix="tables-")

    def arrive(offsets, partition=0):
        rows = raw_rows(spark, [None if o % 3 == 0 else b"%d" % o for o in range(max(offsets) + 1)], partition=partition)
        rows.where(F.col("offset").isin(list(offsets))).coalesce(1).write.mode("append").parquet(tb.table_path(tables, tb.RAW_TABLE))

    return tables, arrive


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_copies_in_later_batches_and_restarts_change_nothing(spark, log):
    tables, arrive = log
    root = tempfile.mkdtemp(prefix="stream-")
    arrive([0, 1, 2, 3, 4])
    arrive([1, 2], partition=1)
    first = streams.stream_partition_counts(spark, tables, root=root)
    assert _rows(first) == _rows(parsing.partition_counts(spark, tables))
    arrive([0, 3, 4, 5, 6])  # three records land again
    arrive([5, 9])
    got = _rows(streams.stream_partition_counts(spark, tables, root=root, max_files_per_trigger=1))
    assert got == _rows(parsing.partition_counts(spark, tables)) == _rows(streams.stream_partition_counts(spark, tables, root=root))
    batches = pipeline.batch_counts(spark, root, KEYS).where("partition = 0 and batch_id > 0").orderBy("batch_id").collect()
    assert sorted((r.records, r.tombstones) for r in batches) in ([(1, 1), (2, 1)], [(1, 0), (2, 1)], [(1, 1), (2, 2)])


def test_failed_write_of_counts_is_made_up_for(spark, log, monkeypatch):
    tables, arrive = log
    root = tempfile.mkdtemp(prefix="stream-")
    arrive([0, 1, 2, 3])
    with monkeypatch.context() as patch:
        def failing(df, path):
            raise OSError("the write fails, made up for the test")
        patch.setattr(lake, "write_once", failing)
        with pytest.raises(Exception):
            streams.stream_partition_counts(spark, tables, root=root)
    assert _rows(streams.stream_partition_counts(spark, tables, root=root)) == _rows(parsing.partition_counts(spark, tables))


def test_a_batch_reads_only_its_own_ranges(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="positions-")
    edge = positions.RANGE
    batches = [[0, 1, 32767, 32768, edge - 1], [edge, edge + 5, 7 * edge], [0, 2, edge - 1, edge + 5, edge + 6, 32768]]
    opened, find = [], positions._earlier

    def watched(spark, root, ranges, batch_id):
        opened.append(set(ranges))
        return find(spark, root, ranges, batch_id)

    monkeypatch.setattr(positions, "_earlier", watched)
    seen = Counter()
    for number, offsets in enumerate(batches):
        rows = spark.createDataFrame([("t", p, o) for o in offsets for p in (0, 1)] * 2, "topic string, partition int, offset long").select(*RECORD_ID)
        for _ in range(2):  # a batch that is handed over again gets the same rows
            fresh = positions.first_seen(rows, root, number).collect()
            assert sorted(fresh) == sorted(("t", p, o) for o in set(offsets) for p in (0, 1) if not seen[o])
        seen.update(offsets)
    assert opened[::2] == [{0}, {1, 7}, {0, 1}]
    assert len(spark.read.parquet(root).inputFiles()) == 10
