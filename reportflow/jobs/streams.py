"""Streaming jobs, run until the available input is drained, returning their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportflow.jobs import topics as tp
from reportflow.operators import reports as rp
from reportflow.plans import parse as pp
from reportflow.schemas import RECORD_ID
from reportflow.sources import lake
from reportflow.sources import offsets as off
from reportflow.sources import tables as tb
from reportflow.streaming import pipeline as sp

SUMMARY_GROUP = "summary-lake"


def _root(spark: SparkSession, tables_dir: str, job: str, root: str | None) -> str:
    return root or lake.default_root(spark, job, tables_dir)


def stream_partition_counts(spark: SparkSession, tables_dir: str, root: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Record and tombstone counts per log partition, each record counted once.

    Every batch's own counts stay readable: ``pipeline.batch_counts(spark, root, ["topic", "partition"])``.
    """
    root = _root(spark, tables_dir, "stream-partition-counts", root)
    raw = sp.read_log_stream(spark, tb.table_path(tables_dir, tb.RAW_TABLE), max_files_per_trigger)
    ids = raw.select(*RECORD_ID, F.col("value").isNull().alias("tombstone"))
    counts = [F.count(F.lit(1)).alias("records"), F.count_if("tombstone").alias("tombstones")]
    sp.start_counts(ids, ["topic", "partition"], counts, root).awaitTermination()
    return sp.total_counts(spark, root, ["topic", "partition"])


def stream_reject_counts(spark: SparkSession, tables_dir: str, root: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Reject counts by reason while the raw log streams through the parser, each record counted once."""
    root = _root(spark, tables_dir, "stream-reject-counts", root)
    raw = sp.read_log_stream(spark, tb.table_path(tables_dir, tb.RAW_TABLE), max_files_per_trigger)
    rejects = rp.keep_rows(pp.classified(raw).select(*RECORD_ID, "reason"), F.col("reason").isNotNull())
    sp.start_counts(rejects, ["reason"], [F.count(F.lit(1)).alias("rejects")], root).awaitTermination()
    return sp.total_counts(spark, root, ["reason"])


def stream_summary_lake(spark: SparkSession, tables_dir: str, root: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Land the summary topic stream into the day lake, from the group's committed position.

    The position is fixed at the first start and stored beside the checkpoint;
    later commits of the group do not move it. Undecodable records go to
    ``lake-quarantine`` beside the lake. Give ``root`` to go on in another
    application.
    """
    root = _root(spark, tables_dir, "stream-summary-lake", root)
    reg = tp.registry(spark, tables_dir)
    offsets = tb.read_table(spark, tables_dir, tb.OFFSETS_TABLE)
    start = lake.write_once(off.positions(offsets, SUMMARY_GROUP), f"{root}/start")

    def write(batch: DataFrame, batch_id: int) -> None:
        todo = off.from_positions(batch.where(F.col("value").isNotNull()), batch.sparkSession.read.parquet(start))
        tp.land_records(tp.decode_records(todo.dropDuplicates(RECORD_ID), reg), f"{root}/lake")

    raw = sp.read_log_stream(spark, tb.table_path(tables_dir, tb.SUMMARY_TABLE), max_files_per_trigger)
    sp.start_batches(raw, write, f"{root}/checkpoint").awaitTermination()
    landed = lake.read(spark, f"{root}/lake")
    return landed.select(*[c for c in landed.columns if c not in lake.PARTITION_COLUMNS], *lake.PARTITION_COLUMNS)


def stream_parse_reports(spark: SparkSession, tables_dir: str, root: str | None = None,
                         max_bytes: int = tp.MAX_PAYLOAD_BYTES, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parse the raw log as it arrives and publish each accepted report's summary and full message.

    Each batch is classified and parsed once: its classified records are kept
    for the rejects and the messages, and its encoded messages while both topics
    are written. Rejected records land in ``rejects`` under ``root`` with their
    reason, messages over ``max_bytes`` in their topic's side output. Every write skips what an earlier try stored, so a failure
    between them loses and repeats nothing. Returns both topics read back.
    """
    root = _root(spark, tables_dir, f"stream-parse-reports-{max_bytes}", root)
    reg = tp.registry(spark, tables_dir)
    outputs = ("summary", "full")

    def write(batch: DataFrame, batch_id: int) -> None:
        records = pp.classified_for_storage(batch.dropDuplicates(RECORD_ID)).persist()
        routes = tb.read_table(batch.sparkSession, tables_dir, tb.ROUTES_TABLE)
        lake.land(pp.rejected(records), f"{root}/rejects")
        messages = tp.both_messages(records, routes, reg).persist()
        for output in outputs:
            tp.publish(messages.select(*RECORD_ID, F.col(output).alias("value")), f"{root}/{output}", max_bytes)
        messages.unpersist()
        records.unpersist()

    raw = sp.read_log_stream(spark, tb.table_path(tables_dir, tb.RAW_TABLE), max_files_per_trigger)
    sp.start_batches(raw, write, f"{root}/checkpoint").awaitTermination()
    summary, full = (tp.published(spark, f"{root}/{o}").withColumn("output", F.lit(o)) for o in outputs)
    return summary.unionByName(full).select(*[f"source_{c}" for c in RECORD_ID], "output", "key", "value")
