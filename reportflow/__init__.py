"""reportflow: Spark jobs that turn raw inspection-station reports into analysis tables.

Stations upload one plain-text report per tested phone to a message log. The
jobs in this package decode and clean those reports, split them into sections,
extract a summary record (MASTER) and an ordered list of measurements (DETAIL),
resolve retests, break radio-frequency test names into parts, set malformed
reports aside with a reason, publish framed Avro payloads and land the
summaries in a day-partitioned Parquet lake, in batch or with Structured
Streaming.

Every transformation is a ``DataFrame -> DataFrame`` function built from Spark
built-ins, so the same plan runs on a batch read of a landed table and on a
stream.
"""

__all__ = ["schemas"]
