"""Structured Streaming versions of the intake jobs.

The parse is the same narrow plan as in batch. Counting streams keep no state
in memory: every micro-batch stores the counts of the records it is the first
to bring, and totals are their sums. Progress lives in the checkpoint, so a
restart neither loses nor repeats a batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reportflow.schemas import RAW_SCHEMA
from reportflow.sources import lake
from reportflow.streaming import positions

LAKE_TRIGGER = "5 minutes"


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A message-log table (a folder, or a single file) read as a stream, with the Kafka source's columns."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(p):
        # A stream source watches a folder; a single-file table is read from
        # its folder with a filter on its name.
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def start_counts(rows: DataFrame, keys: list[str], aggs: list[Column], root: str) -> StreamingQuery:
    """Count each micro-batch's new records by ``keys`` into a folder of its own, ``root/counts/batch_id=N``.

    ``rows`` has the columns of RECORD_ID and those that are counted. A record
    counts in the batch that brings it first.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        narrow = batch.persist()
        fresh = positions.first_seen(narrow, f"{root}/positions", batch_id)
        lake.write_once(fresh.groupBy(*keys).agg(*aggs), f"{root}/counts/batch_id={batch_id}")
        narrow.unpersist()
    return start_batches(rows, write, f"{root}/checkpoint")


def batch_counts(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """The counts that :func:`start_counts` stored: one row per batch and key."""
    df = spark.read.parquet(f"{root}/counts")
    values = [c for c in df.columns if c not in (*keys, "batch_id", "try")]
    # a batch that was cut off while it was written may have left part of the same counts
    return df.groupBy("batch_id", *keys).agg(*(F.max(v).alias(v) for v in values))


def total_counts(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """The sums of all batches' counts by key."""
    df = batch_counts(spark, root, keys)
    return df.groupBy(*keys).agg(*(F.sum(v).alias(v) for v in df.columns if v not in (*keys, "batch_id")))


def start_batches(records: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Hand each micro-batch to ``write``, every five minutes when not draining what is available.

    Progress is recorded after ``write`` returns, so a batch that failed is
    handed over again; ``write`` must skip what it has already stored.
    """
    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=LAKE_TRIGGER)
    return writer.start()
