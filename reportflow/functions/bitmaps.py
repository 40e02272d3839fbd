"""Bitmaps in binary columns, as Spark's ``bitmap_construct_agg`` builds them: 32,768 bits each."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BITS = 1 << 15


def holds(bits: Column, position: Column) -> Column:
    """Whether the bit at a position (from 0) is set; False without a bitmap."""
    byte = F.conv(F.hex(F.substring(bits, (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))
