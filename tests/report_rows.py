"""Builders of raw log rows and report texts for tests."""

from __future__ import annotations

import datetime as dt

from reportflow.schemas import RAW_SCHEMA


def raw_rows(spark, values, topic="plant.raw", partition=0, key=b"ST01"):
    """A raw log DataFrame with one record per value, at offsets 0, 1, 2, ..."""
    base = dt.datetime(2026, 3, 2, 8, 0, 0)
    rows = [(key, v, topic, partition, i, base + dt.timedelta(minutes=i), 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def crlf(*lines: str) -> bytes:
    """Lines joined and ended with CR LF, as UTF-8."""
    return "".join(line + "\r\n" for line in lines).encode("utf-8")
