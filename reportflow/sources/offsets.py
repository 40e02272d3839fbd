"""Consumer-group positions from a commit log, and the records still to read.

A group's position in a partition is the offset of its latest commit (ties on
commit time go to the larger offset). Partitions without a commit start at
the earliest record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportflow.schemas import RECORD_ID


def positions(offsets: DataFrame, group: str, topic: str | None = None) -> DataFrame:
    """(topic, partition, position) of one consumer group, one row per committed partition."""
    df = offsets.where(F.col("group_id") == group)
    if topic is not None:
        df = df.where(F.col("topic") == topic)
    latest = F.max(F.struct("commit_time", "committed_offset"))
    return (df.groupBy("topic", "partition").agg(latest.alias("c"))
            .select("topic", "partition", F.col("c.committed_offset").alias("position")))


def with_position(log: DataFrame, offsets: DataFrame, group: str) -> DataFrame:
    """The log's rows with ``position``: the group's committed offset, NULL when never committed.

    The positions table has one row per partition, so the optimizer can
    broadcast it when its measured size allows; nothing forces a broadcast.
    """
    return log.join(positions(offsets, group), ["topic", "partition"], "left")


def unread(log: DataFrame, offsets: DataFrame, group: str) -> DataFrame:
    """Rows at or after the group's position (all rows of never-committed partitions)."""
    return from_positions(log, positions(offsets, group))


def from_positions(log: DataFrame, start: DataFrame) -> DataFrame:
    """Rows at or after their partition's ``position`` in ``start``; all rows of partitions it does not list."""
    df = log.join(start, ["topic", "partition"], "left")
    return (df.where(F.col("position").isNull() | (F.col("offset") >= F.col("position")))
              .drop("position"))


def lag(log: DataFrame, offsets: DataFrame, group: str) -> DataFrame:
    """Per partition: position, earliest and latest offsets, and distinct records unread."""
    records = log.select(*RECORD_ID).dropDuplicates(RECORD_ID)
    df = with_position(records, offsets, group)
    behind = F.col("position").isNull() | (F.col("offset") >= F.col("position"))
    return (df.groupBy("topic", "partition")
            .agg(F.first("position").alias("position"), F.min("offset").alias("earliest"),
                 F.max("offset").alias("latest"), F.count_if(behind).alias("lag"))
            .select(F.lit(group).alias("group_id"), "topic", "partition", "position", "earliest",
                    "latest", "lag"))
