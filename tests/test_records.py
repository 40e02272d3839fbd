"""Removing landed copies of log records agrees with dropDuplicates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reportflow.operators.records import distinct_records
from reportflow.schemas import RECORD_ID


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _landed(spark):
    rows = []
    for i in range(400):
        value = None if i % 11 == 0 else (b"" if i % 13 == 0 else f"r{i}".encode())
        row = (f"t{i % 2}", i % 3, i, value)
        # One record landed many times, a few landed twice, the rest once.
        rows.extend([row] * (25 if i == 7 else (2 if i % 17 == 0 else 1)))
    return spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")


def test_copies_are_removed(spark):
    df = _landed(spark).repartition(5)
    want = _rows(df.dropDuplicates(RECORD_ID))
    assert len(want) == 400
    got = distinct_records(df)
    assert got.columns == df.columns and _rows(got) == want


@pytest.mark.parametrize("copies", [1, 2])
def test_records_without_copies_stay_when_they_share_a_mark(spark, copies):
    # 20,000 repeated positions set nearly half of the 32,768 marks, so thousands of single records are marked too
    single = spark.range(20_000, 40_000)
    df = spark.range(20_000).withColumn("n", F.explode(F.array_repeat(F.lit(1), copies))).select("id").union(single)
    df = df.selectExpr("'t' as topic", "cast(id % 4 as int) as partition", "id as offset", "cast(id as string) as value")
    got = distinct_records(df, n_bitmaps=1)
    assert (got.count(), got.distinct().count()) == (40_000, 40_000)
    assert got.exceptAll(df.distinct()).isEmpty()


def test_an_empty_log_stays_empty(spark):
    assert distinct_records(_landed(spark).limit(0)).isEmpty()
