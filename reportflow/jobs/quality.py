"""Jobs that watch the intake: rejects, warnings, resends and consumer positions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportflow.functions import text as tx
from reportflow.jobs import parsing
from reportflow.operators import reports as rp
from reportflow.plans import parse as pp
from reportflow.schemas import RAW_SCHEMA, RECORD_ID
from reportflow.sources import offsets as off
from reportflow.sources import tables as tb

RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]
REPORT_GROUP = "report-parser"
SUMMARY_GROUP = "summary-lake"
FIXES = ("legacy_encoding", "line_ends")


def _rejects(raw: DataFrame) -> DataFrame:
    df = pp.classified(raw).select(*RECORD_ID, "key", "timestamp", "reason")
    return rp.keep_rows(df, F.col("reason").isNotNull())


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejects per UTC day and reason, with their share of the day's non-tombstone records."""
    raw = tb.read_log(spark, tables_dir)
    day = tx.utc_date(F.col("timestamp")).alias("day")
    per_day = (raw.where(F.col("value").isNotNull()).select(*RECORD_ID, "timestamp")
               .groupBy(day).agg(F.count(F.lit(1)).alias("records")))
    rej = _rejects(raw).groupBy(day, "reason").agg(F.count(F.lit(1)).alias("rejects"))
    return (rej.join(per_day, "day", "inner")
            .select("day", "reason", "rejects", (F.col("rejects") / F.col("records")).alias("share")))


def rejects_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejects per sending station (the record key as UTF-8) and reason."""
    rej = _rejects(tb.read_log(spark, tables_dir))
    return (rej.groupBy(tx.utf8_or_null(F.col("key")).alias("station"), "reason")
            .agg(F.count(F.lit(1)).alias("rejects")))


def warning_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary-line warnings per station and kind, and the reports carrying them."""
    raw = tb.read_log(spark, tables_dir)
    routes = tb.read_table(spark, tables_dir, tb.ROUTES_TABLE)
    df = pp.accepted_reports(raw, routes).select(
        *RECORD_ID, F.col("MASTER.LOG_EQUIP_CODE").alias("LOG_EQUIP_CODE"), "warnings")
    df = pp.explode_entries(df, "warnings", RECORD_ID + ["LOG_EQUIP_CODE"], "pos")
    df = df.select(*RECORD_ID, "LOG_EQUIP_CODE", "section", "pos", "kind")
    per_report = df.groupBy(*RECORD_ID, "LOG_EQUIP_CODE", "kind").agg(F.count(F.lit(1)).alias("n"))
    return (per_report.groupBy("LOG_EQUIP_CODE", "kind")
            .agg(F.sum("n").alias("warnings"), F.count(F.lit(1)).alias("reports")))


def repaired(value: Column, fixes: tuple[str, ...] = FIXES) -> Column:
    """A report's raw bytes after the given fixes, in this order.

    ``legacy_encoding`` reads bytes that are not UTF-8 as code page 949;
    ``line_ends`` puts a CR before every LF that has none.
    """
    unknown = set(fixes) - set(FIXES)
    if unknown:
        raise ValueError(f"unknown fixes: {sorted(unknown)}")
    if "legacy_encoding" in fixes:
        def read_korean(data: bytes | None) -> bytes | None:
            try:
                return None if data is None else bytes(data).decode("cp949").encode()
            except UnicodeDecodeError:
                return data

        @F.pandas_udf("binary")
        def convert(values: pd.Series) -> pd.Series:
            return values.map(read_korean)

        value = F.coalesce(convert(F.when(~F.is_valid_utf8(value.cast("string")), value)), value)
    if "line_ends" in fixes:  # one character for each byte, so that broken text passes unchanged
        value = F.encode(F.regexp_replace(F.decode(value, "ISO-8859-1"), r"(?<!\r)\n", "\r\n"), "ISO-8859-1")
    return value


def reject_replay(spark: SparkSession, tables_dir: str, fixes: tuple[str, ...] = FIXES) -> DataFrame:
    """Judge every rejected record anew after repairing its value: records by first reason and outcome.

    ``outcome`` is ``accepted`` or the reason that is left. It tells which
    fix of the parser would bring how many reports back.
    """
    rejects = pp.rejected(tb.read_log(spark, tables_dir)).select(*RECORD_ID, "timestamp", F.col("reason").alias("first_reason"), "value")
    again = pp.classified(rejects.withColumn("value", repaired(F.col("value"), fixes)))
    return (again.groupBy(F.col("first_reason").alias("reason"), F.coalesce("reason", F.lit("accepted")).alias("outcome"))
            .agg(F.count(F.lit(1)).alias("records")))


def duplicate_resends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose bytes equal an earlier record's, each pointing to the original.

    Values are grouped by SHA-256 digest and length, so only 40 bytes per
    record are shuffled, never the report text. The per-value aggregate
    (original and copy count) is combined map-side, so a value resent very
    often does not load one task.
    """
    raw = tb.read_log(spark, tables_dir)
    df = raw.where(F.col("value").isNotNull() & (F.length("value") > 0)).select(
        *RECORD_ID, "timestamp",
        F.sha2(F.col("value"), 256).alias("digest"), F.length("value").alias("len"))
    groups = (df.groupBy("digest", "len")
              .agg(F.count(F.lit(1)).alias("copies"),
                   F.min(F.struct("timestamp", "partition", "offset", "topic")).alias("orig"))
              .where(F.col("copies") >= 2))
    out = df.join(groups, ["digest", "len"], "inner")
    is_orig = ((F.col("partition") == F.col("orig.partition"))
               & (F.col("offset") == F.col("orig.offset")) & (F.col("topic") == F.col("orig.topic")))
    return out.where(~is_orig).select(*RECORD_ID, F.col("orig.partition").alias("original_partition"),
                                      F.col("orig.offset").alias("original_offset"), "copies")


def resume_from_committed(spark: SparkSession, tables_dir: str,
                          group: str = REPORT_GROUP) -> DataFrame:
    """Records of the raw log the group has not read yet, each once."""
    raw = tb.read_log(spark, tables_dir)
    offsets = tb.read_table(spark, tables_dir, tb.OFFSETS_TABLE)
    return off.unread(raw, offsets, group).select(*RAW_COLUMNS)


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committed position, offsets held and unread records per partition of both groups."""
    offsets = tb.read_table(spark, tables_dir, tb.OFFSETS_TABLE)
    parser = off.lag(tb.read_log(spark, tables_dir), offsets, REPORT_GROUP)
    lake = off.lag(tb.read_log(spark, tables_dir, tb.SUMMARY_TABLE), offsets, SUMMARY_GROUP)
    return parser.unionByName(lake)


# Reference SQL (DuckDB, tables registered as views by name); tests compare the
# jobs above with it.

_LATEST_COMMITS = """
SELECT group_id, topic, "partition", committed_offset AS position FROM (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                               ORDER BY commit_time DESC, committed_offset DESC) AS rn
  FROM consumer_offsets) WHERE rn = 1
"""

RESUME_FROM_COMMITTED_SQL = f"""
WITH pos AS ({_LATEST_COMMITS})
SELECT DISTINCT r.key, r.value, r.topic, r."partition", r."offset", r."timestamp", r."timestampType"
FROM station_reports r
LEFT JOIN (SELECT * FROM pos WHERE group_id = 'report-parser') p
  ON r.topic = p.topic AND r."partition" = p."partition"
WHERE p.position IS NULL OR r."offset" >= p.position
"""

CONSUMER_LAG_SQL = f"""
WITH pos AS ({_LATEST_COMMITS}),
recs AS (
  SELECT DISTINCT 'report-parser' AS group_id, topic, "partition", "offset" FROM station_reports
  UNION ALL
  SELECT DISTINCT 'summary-lake' AS group_id, topic, "partition", "offset" FROM summary_messages)
SELECT r.group_id, r.topic, r."partition", any_value(p.position) AS position,
       min(r."offset") AS earliest, max(r."offset") AS latest,
       count(*) FILTER (WHERE p.position IS NULL OR r."offset" >= p.position) AS lag
FROM recs r LEFT JOIN pos p
  ON r.group_id = p.group_id AND r.topic = p.topic AND r."partition" = p."partition"
GROUP BY r.group_id, r.topic, r."partition"
"""

DUPLICATE_RESENDS_SQL = """
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM station_reports
  WHERE value IS NOT NULL AND octet_length(value) > 0),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY value) AS copies,
         first_value("partition") OVER w AS original_partition,
         first_value("offset") OVER w AS original_offset,
         row_number() OVER w AS rn
  FROM recs WINDOW w AS (PARTITION BY value ORDER BY "timestamp", "partition", "offset"))
SELECT topic, "partition", "offset", original_partition, original_offset, copies
FROM ranked WHERE copies >= 2 AND rn > 1
"""

_REJECTS_WITH_RECORD = f"""
SELECT j.reason, r."timestamp", r.key
FROM ({parsing.REJECT_REPORTS_SQL}) j
JOIN (SELECT DISTINCT topic, "partition", "offset", "timestamp", key FROM station_reports) r
  USING (topic, "partition", "offset")
"""

REJECT_SUMMARY_SQL = f"""
WITH per_day AS (
  SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS total
  FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM station_reports
        WHERE value IS NOT NULL)
  GROUP BY ALL),
rejects AS (
  SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, reason, count(*) AS rejects
  FROM ({_REJECTS_WITH_RECORD}) GROUP BY ALL)
SELECT day, reason, rejects, rejects / total AS share FROM rejects JOIN per_day USING (day)
"""

REJECTS_BY_STATION_SQL = f"""
SELECT try(decode(key)) AS station, reason, count(*) AS rejects
FROM ({_REJECTS_WITH_RECORD}) GROUP BY ALL
"""
