"""Removing landed copies of log records without shuffling all their payloads.

A log record may be landed more than once; copies are equal in every column
and share their position ``(topic, partition, offset)``. Removing them with
``dropDuplicates`` would shuffle every record's value. Instead only positions
are shuffled, to find those held more than once. Their hashes are marked in a
bitmap of fixed size, which every task gets. Records that are not marked are
passed on where they were read; only marked ones are shuffled.

The plan is the same at every size, and reads the values twice: for the records
that pass and for the marked ones. Two positions can share a mark, so a record
without copies may be shuffled too, but only copies are ever removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportflow.functions import bitmaps
from reportflow.schemas import RECORD_ID

#: Bitmaps of 4 KB that make up the marks: 64 MB at most, for 2^29 different marks.
BITMAPS = 1 << 14


def distinct_records(df: DataFrame, keys: list[str] = RECORD_ID, n_bitmaps: int = BITMAPS) -> DataFrame:
    """``df`` with one row per ``keys``; rows sharing their keys must be copies.

    ``n_bitmaps``, a power of two, sets the number of marks.
    """
    mark = F.xxhash64(*keys)
    bitmap = mark.bitwiseAND(n_bitmaps - 1).alias("_bitmap")
    bit = F.shiftrightunsigned(mark, 32).bitwiseAND(bitmaps.BITS - 1).alias("_bit")
    repeated = df.groupBy(*keys).agg(F.count("*").alias("_copies")).where("_copies > 1")
    marks = repeated.select(bitmap, bit).groupBy("_bitmap").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    looked_up = lambda how: df.select("*", bitmap, bit).join(F.broadcast(marks), "_bitmap", how)
    marked = bitmaps.holds(F.col("_bits"), F.col("_bit"))
    # an inner join, so that Spark drops this half when nothing is marked
    copies = looked_up("inner").where(marked).select(*df.columns).dropDuplicates(keys)
    return looked_up("left").where(~marked).select(*df.columns).union(copies)
