"""Readers for the landed tables a job starts from.

A folder of tables holds one Parquet dataset per table, named ``<name>.parquet``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportflow.operators.records import distinct_records
from reportflow.schemas import RAW_SCHEMA, RECORD_ID

RAW_TABLE = "station_reports"
SUMMARY_TABLE = "summary_messages"
SCHEMA_TABLE = "registered_schemas"
ROUTES_TABLE = "layout_routes"
OFFSETS_TABLE = "consumer_offsets"
#: Report text per task where parsed rows are sorted: some 400,000 measurements.
TASK_BYTES = 32 << 20


def table_path(tables_dir: str, name: str) -> str:
    """Path of a table in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread an input with fewer splits than the session's parallelism over all cores.

    Parsing is CPU-bound and runs where the rows are read, so a table stored
    as one unsplittable file would parse on one core. Large inputs have far
    more splits than cores and pass through unchanged (no shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def in_time_order(log: DataFrame, task_bytes: int = TASK_BYTES) -> DataFrame:
    """The log's records dealt out by time, with about ``task_bytes`` of values in each task.

    What a task makes of its records then stays small, however large the log,
    and falls on few days, so a write by day sorts little and leaves few files.
    """
    held = log.agg(F.sum(F.octet_length("value"))).first()[0] or 0
    tasks = max(log.sparkSession.sparkContext.defaultParallelism, math.ceil(held / task_bytes))
    return log.repartitionByRange(tasks, "timestamp", *RECORD_ID)


def read_log(spark: SparkSession, tables_dir: str, name: str = RAW_TABLE) -> DataFrame:
    """Read a landed message-log table with the Kafka source's columns, each record once."""
    return distinct_records(spread(spark.read.schema(RAW_SCHEMA).parquet(table_path(tables_dir, name))))
