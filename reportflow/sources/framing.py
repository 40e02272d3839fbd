"""Schema-id framing of topic values: byte 0x00, a 4-byte big-endian id, then the payload."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def magic_ok(value: Column) -> Column:
    """True when the value has at least 5 bytes and starts with 0x00."""
    return (F.octet_length(value) >= 5) & (F.hex(F.substring(value, 1, 1)) == F.lit("00"))


def schema_id(value: Column) -> Column:
    """Bytes 2 to 5 as a big-endian signed 32-bit integer."""
    unsigned = F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("long")
    return F.when(unsigned >= 2**31, unsigned - 2**32).otherwise(unsigned).cast("int")


def unframe(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``magic_ok``, ``schema_id`` and ``payload`` (the last two NULL without a valid frame)."""
    v = F.col(value)
    ok = magic_ok(v)
    return df.withColumns({
        "magic_ok": ok,
        "schema_id": F.when(ok, schema_id(v)),
        "payload": F.when(ok, F.substring(v, 6, 2**31 - 1)),
    })
