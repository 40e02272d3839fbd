"""Which log positions a stream has counted, kept as bitmaps over ranges of offsets.

A log may deliver a record again in a later batch. Remembering every record id
would grow without end, and so would the work to look them up. Here a position
takes one bit. Bitmaps lie in a folder for each range of offsets, and a batch
opens only the folders of its own ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportflow.functions import bitmaps
from reportflow.schemas import RECORD_ID
from reportflow.sources import lake

#: Offsets in each folder: four of Spark's bitmaps, which hold 32,768 bits.
RANGE = 1 << 17
SCHEMA = "topic string, partition int, block long, bits binary, batch long, range long"


def offset_range(offset: Column) -> Column:
    """Number of the range that an offset falls into."""
    return F.floor(offset / RANGE)


def _earlier(spark: SparkSession, root: str, ranges: list[int], batch_id: int) -> DataFrame:
    """Bitmaps of the given ranges, without those of this batch or a later one."""
    folders = [f for f in (f"{root}/range={r}" for r in ranges) if lake.has_data(spark, f)]
    if not folders:
        return spark.createDataFrame([], SCHEMA).select("topic", "partition", "block", "bits")
    stored = spark.read.schema(SCHEMA).option("basePath", root).parquet(*folders).where(F.col("batch") < batch_id)
    return stored.groupBy("topic", "partition", "block").agg(F.bitmap_or_agg("bits").alias("bits"))


def first_seen(batch: DataFrame, root: str, batch_id: int) -> DataFrame:
    """The rows of a batch at positions that no earlier batch held, one for each position.

    The batch's positions are stored under ``root`` at once. A batch that is
    handed over again after a failure ignores what its first try stored, so it
    gets the same rows. ``batch`` is read several times: give narrow, stored rows.
    """
    rows = batch.dropDuplicates(RECORD_ID).withColumns({
        "block": F.bitmap_bucket_number(F.col("offset") + 1), "bit": F.bitmap_bit_position(F.col("offset") + 1), "range": offset_range(F.col("offset"))})
    ranges = [r.range for r in rows.select("range").distinct().collect()]
    known = bitmaps.holds(F.col("bits"), F.col("bit"))
    fresh = rows.join(_earlier(batch.sparkSession, root, ranges, batch_id), ["topic", "partition", "block"], "left").where(~known)
    (rows.groupBy("topic", "partition", "block", "range").agg(F.bitmap_construct_agg("bit").alias("bits")).withColumn("batch", F.lit(batch_id).cast("long"))
     .repartition("range").write.mode("append").partitionBy("range").parquet(root))
    return fresh.select(*batch.columns)
