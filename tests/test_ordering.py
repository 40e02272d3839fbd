"""Skew-safe ranking within groups agrees with a window row_number."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from reportflow.operators.ordering import number_within_groups


def test_matches_window_row_number(spark):
    rnd = random.Random(7)
    # One hot group holding most rows, a NULL group and many small groups.
    rows = []
    for i in range(3000):
        g = "hot" if i % 3 else (None if i % 7 == 0 else f"g{i % 41}")
        rows.append((g, rnd.randint(0, 50), i))
    df = spark.createDataFrame(rows, "g string, t int, id int").repartition(6)
    got = number_within_groups(df, ["g"], ["t", "id"], "rank")
    w = Window.partitionBy("g").orderBy("t", "id")
    want = df.withColumn("rank", F.row_number().over(w))
    def key(r):
        return (r.g is None, r.g or "", r.t, r.id, r.rank)

    assert sorted(got.select("g", "t", "id", "rank").collect(), key=key) == sorted(want.collect(), key=key)
