"""Jobs for the steps of report parsing, each as its own table.

Each job reads the raw log (and the routes where the layout matters) and
returns one step's output, with copies of a log record counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportflow.functions import text as tx
from reportflow.operators import measurements as ms
from reportflow.operators import reports as rp
from reportflow.operators import summary as sm
from reportflow.plans import parse as pp
from reportflow.schemas import CSV_FIELDS, RAW_SCHEMA, RECORD_ID, RF_PARTS, SUMMARY_FIELDS
from reportflow.sources import tables as tb

RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tb.read_log(spark, tables_dir)


def _routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tb.read_table(spark, tables_dir, tb.ROUTES_TABLE)


def dedupe_landed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each log record once, all columns; resends at other offsets stay."""
    return _raw(spark, tables_dir).select(*RAW_COLUMNS)


def drop_tombstones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with a value (empty values included), each once."""
    df = rp.drop_tombstones(_raw(spark, tables_dir))
    return df.select(*RECORD_ID, "key", "value", "timestamp")


def decode_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each non-tombstone record's value as strict UTF-8 text, NULL when it does not decode."""
    df = rp.with_text(rp.drop_tombstones(_raw(spark, tables_dir)))
    return df.select(*RECORD_ID, "text")


def extract_test_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each non-tombstone record's test code from its raw bytes, NULL when absent."""
    df = rp.with_test_code(rp.drop_tombstones(_raw(spark, tables_dir)))
    return df.select(*RECORD_ID, "test_code")


def route_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parsing layout of every record with a test code."""
    df = rp.with_test_code(rp.drop_tombstones(_raw(spark, tables_dir)))
    df = df.where(F.col("test_code").isNotNull()).select(*RECORD_ID, "test_code")
    return rp.with_layout(df, _routes(spark, tables_dir))


def strip_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decodable records with their comments removed."""
    df = rp.with_text(rp.drop_tombstones(_raw(spark, tables_dir)))
    df = rp.with_clean(df.where(F.col("text").isNotNull()))
    return df.select(*RECORD_ID, "clean")


def split_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boot, header, body and tail of every decodable record holding all three markers."""
    df = pp.sectioned(_raw(spark, tables_dir))
    return df.select(*RECORD_ID, "boot", "header", "body", "tail")


def _line_arrays(df: DataFrame, sections: list[str]) -> DataFrame:
    """One array of (section, pos, line) entries over the chosen sections, in order."""
    def tag(section: str):
        return lambda line, i: F.struct(F.lit(section).alias("section"), (i + 1).alias("pos"),
                                        line.alias("line"))

    tagged = [F.transform(f"{s}_lines", tag(s)) for s in sections]
    return df.withColumn("_lines", F.concat(*tagged))


def section_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept content lines of every section, with their 1-based rank in the section."""
    df = _line_arrays(pp.sectioned(_raw(spark, tables_dir)), rp.SECTIONS)
    df = pp.explode_entries(df, "_lines", RECORD_ID, "pos")
    return df


def summary_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key/value pairs of header and tail lines by the colon rules, numbered in line order."""
    df = sm.with_pairs(pp.sectioned(_raw(spark, tables_dir)))
    df = pp.explode_entries(df, "pairs", RECORD_ID, "seq")
    return df.select(*RECORD_ID, "seq", "key", "value", "kind")


def _csv_entries(df: DataFrame) -> DataFrame:
    def tag(section: str):
        return lambda r: F.struct(F.lit(section).alias("section"),
                                  *[r[c].alias(c) for c in ["pos"] + CSV_FIELDS])

    both = [F.transform(ms.csv_rows(F.col(f"{s}_lines")), tag(s)) for s in ("boot", "body")]
    return df.withColumn("_rows", F.concat(*both))


def measurement_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boot and body lines mapped by position onto the nine measurement columns."""
    df = _csv_entries(pp.sectioned(_raw(spark, tables_dir)))
    df = pp.explode_entries(df, "_rows", RECORD_ID, "pos")
    return df


def rf_name_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Radio test names of RF-layout reports broken into their six parts."""
    df = pp.sectioned(_raw(spark, tables_dir)).where(F.col("test_code").isNotNull())
    df = rp.with_layout(df, _routes(spark, tables_dir)).where(F.col("layout") == "rf")
    df = pp.explode_entries(_csv_entries(df), "_rows", RECORD_ID, "pos")
    df = df.withColumn("_rf", ms.rf_info(F.col("Test_Conditions"))).where(F.col("_rf").isNotNull())
    df = df.select(*RECORD_ID, "section", "pos",
                   *[F.col("_rf").getItem(p).alias(p) for p in RF_PARTS])
    return df


def master_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary record (32 fields and the overflow map) per accepted report."""
    df = pp.master_records(_raw(spark, tables_dir), _routes(spark, tables_dir))
    return df.select(*RECORD_ID, *SUMMARY_FIELDS, "ADDITIONAL_INFO")


def reject_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record that cannot be parsed, with its first failure reason and raw bytes."""
    return pp.rejected(_raw(spark, tables_dir)).drop("timestamp")


def summary_line_warnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary lines of accepted reports with no colon or unexpected extra colons."""
    df = pp.accepted_reports(_raw(spark, tables_dir), _routes(spark, tables_dir))
    df = pp.explode_entries(df, "warnings", RECORD_ID + ["test_code"], "pos")
    df = df.select(*RECORD_ID, "section", "pos", "test_code", "kind", "line")
    return df


def _measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pp.measurement_rows_long(_raw(spark, tables_dir), _routes(spark, tables_dir))


def sequence_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequence numbers and detail order of every measurement of an accepted report."""
    df = _measurements(spark, tables_dir).select(*RECORD_ID, "section", "pos", "detail_pos",
                                                  "INSP_DTL_SEQ")
    return df


def flag_final_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final-attempt flag of every measurement of an accepted report."""
    df = _measurements(spark, tables_dir).select(*RECORD_ID, "section", "pos", "Test_Conditions",
                                                  "IS_FINAL")
    return df


def measurement_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The long table of measurements with sequence, final flag and RF_INFO."""
    df = pp.measurement_detail(_raw(spark, tables_dir), _routes(spark, tables_dir))
    return df.select(*RECORD_ID, "detail_pos", *CSV_FIELDS, "INSP_DTL_SEQ", "IS_FINAL", "RF_INFO")


def partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and tombstones per log partition, each record once."""
    df = _raw(spark, tables_dir).select(*RECORD_ID, F.col("value").isNull().alias("tomb"))
    return (df.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("tomb")).alias("tombstones")))


def intake_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of each partition counted once as a tombstone, an accepted report or a reject."""
    raw = _raw(spark, tables_dir)
    tombs = raw.where(F.col("value").isNull()).select(*RECORD_ID, F.lit("tombstone").alias("outcome"))
    rest = pp.classified(raw).select(*RECORD_ID, F.coalesce("reason", F.lit("accepted")).alias("outcome"))
    df = tombs.unionByName(rest)
    counts = [F.count_if(F.col("outcome") == o).alias(name) for o, name in [
        ("tombstone", "tombstones"), ("accepted", "accepted")]]
    counts += [F.count_if(F.col("outcome") == r).alias(r) for r in rp.REJECT_REASONS]
    return df.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("records"), *counts)


def model_channel_final_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final radio measurements and failures per phone model and channel."""
    df = pp.measurements_with_master(_raw(spark, tables_dir), _routes(spark, tables_dir), ["MODEL"])
    df = df.where((F.col("IS_FINAL") == "Y") & F.col("RF_INFO").isNotNull())
    df = df.select(*RECORD_ID, "detail_pos", "MODEL",
                   F.col("RF_INFO")["channel"].alias("channel"),
                   (F.col("P_F") == "F").alias("failed"))
    return (df.groupBy("MODEL", "channel")
            .agg(F.count(F.lit(1)).alias("measurements"),
                 F.count_if(F.col("failed")).alias("failures")))


# Reference SQL (DuckDB, tables registered as views by name) for the jobs above
# whose result plain SQL can state; tests compare the jobs with it.

PARTITION_COUNTS_SQL = """
SELECT topic, "partition", count(*) AS records, count(*) FILTER (WHERE tomb) AS tombstones
FROM (SELECT DISTINCT topic, "partition", "offset", value IS NULL AS tomb FROM station_reports)
GROUP BY topic, "partition"
"""

DEDUPE_LANDED_RECORDS_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM station_reports
"""

DROP_TOMBSTONES_SQL = """
SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp"
FROM station_reports WHERE value IS NOT NULL
"""

DECODE_REPORTS_SQL = """
SELECT DISTINCT topic, "partition", "offset", try(decode(value)) AS text
FROM station_reports WHERE value IS NOT NULL
"""

# DuckDB writes a BLOB cast to text with every byte outside printable ASCII (and
# the backslash) as an escape \xHH, so the test-code rule can be stated on bytes:
# CR LF, TESTCODE in any case, white space, ':', white space, the shortest run of
# bytes other than LF, white space, CR LF.
_WS_BYTE = r"(?: |\\x09|\\x0A|\\x0B|\\x0C|\\x0D)"
_NOT_LF_BYTE = r"(?:[^\\]|\\x(?:0[0-9B-F]|[1-9A-F][0-9A-F]))"
_TEST_CODE_BYTES = (rf"\\x0D\\x0A(?i:TESTCODE){_WS_BYTE}*:{_WS_BYTE}*({_NOT_LF_BYTE}*?)"
                    rf"{_WS_BYTE}*\\x0D\\x0A")

EXTRACT_TEST_CODE_SQL = f"""
SELECT topic, "partition", "offset",
       CASE WHEN regexp_matches(escaped, '{_TEST_CODE_BYTES}')
            THEN try(decode(CAST(regexp_extract(escaped, '{_TEST_CODE_BYTES}', 1) AS BLOB)))
       END AS test_code
FROM (SELECT DISTINCT topic, "partition", "offset", CAST(value AS VARCHAR) AS escaped
      FROM station_reports WHERE value IS NOT NULL)
"""

ROUTE_LAYOUTS_SQL = f"""
SELECT c.topic, c."partition", c."offset", c.test_code, coalesce(r.layout, 'default') AS layout
FROM ({EXTRACT_TEST_CODE_SQL}) c LEFT JOIN layout_routes r ON r.test_code = c.test_code
WHERE c.test_code IS NOT NULL
"""

def _strip_comments_sql(text: str) -> str:
    """The four comment passes in order as DuckDB SQL; each removes closed spans,
    then shrinks the openers left without a closer. '/*/' counts as closed."""
    for closed, opener, shrunk in [(r"(?s)/\*(?:/|.*?\*/)", r"/+\*", "*"),
                                   (r"(?s)//.*?\r\n", r"/{2,}", "/"),
                                   (r"(?s)<<.*?>>", r"<{2,}", "<"),
                                   (r"(?s)===.*?\r\n", r"={3,}", "==")]:
        text = (f"regexp_replace(regexp_replace({text}, '{closed}', '', 'g'), "
                f"'{opener}', '{shrunk}', 'g')")
    return text


STRIP_COMMENTS_SQL = f"""
SELECT topic, "partition", "offset", {_strip_comments_sql("text")} AS clean
FROM ({DECODE_REPORTS_SQL}) WHERE text IS NOT NULL
"""

SPLIT_SECTIONS_SQL = f"""
SELECT topic, "partition", "offset",
       substr(clean, 1, i - 1) AS boot,
       CASE WHEN t > i THEN substr(clean, i, t - i) ELSE '' END AS header,
       CASE WHEN e > t THEN substr(clean, t, e - t) ELSE '' END AS body,
       substr(clean, e) AS tail
FROM (SELECT *, strpos(clean, '#INIT') AS i, strpos(clean, '#TEST') AS t, strpos(clean, '#END') AS e
      FROM ({STRIP_COMMENTS_SQL}))
WHERE i > 0 AND t > 0 AND e > 0
"""

# Report white space as a DuckDB string expression.
_WHITESPACE_SQL = " || ".join(f"chr({ord(c)})" for c in tx.WHITESPACE)

SECTION_LINES_SQL = f"""
WITH cut AS (
  SELECT topic, "partition", "offset", section,
         string_split(content, chr(13) || chr(10)) AS parts
  FROM ({SPLIT_SECTIONS_SQL})
  UNPIVOT (content FOR section IN (boot, header, body, tail))),
lines AS (
  SELECT topic, "partition", "offset", section, unnest(parts) AS line,
         generate_subscripts(parts, 1) AS idx
  FROM cut)
SELECT topic, "partition", "offset", section,
       CAST(row_number() OVER (PARTITION BY topic, "partition", "offset", section ORDER BY idx)
            AS INTEGER) AS pos,
       line
FROM lines
WHERE trim(line, {_WHITESPACE_SQL}) <> ''
  AND NOT starts_with(line, '#')
"""

REJECT_REPORTS_SQL = f"""
WITH recs AS (SELECT DISTINCT topic, "partition", "offset", value FROM station_reports
              WHERE value IS NOT NULL),
parsed AS (
  SELECT r.*, c.test_code, d.text, s.clean
  FROM recs r
  JOIN ({EXTRACT_TEST_CODE_SQL}) c USING (topic, "partition", "offset")
  JOIN ({DECODE_REPORTS_SQL}) d USING (topic, "partition", "offset")
  LEFT JOIN ({STRIP_COMMENTS_SQL}) s USING (topic, "partition", "offset")),
missing AS (
  SELECT *, list_filter(['#INIT', '#TEST', '#END'], lambda m: clean IS NOT NULL AND NOT contains(clean, m))
            AS absent
  FROM parsed)
SELECT topic, "partition", "offset", test_code,
       CASE WHEN test_code IS NULL THEN 'missing_test_code'
            WHEN text IS NULL THEN 'invalid_utf8'
            ELSE 'missing_marker' END AS reason,
       CASE WHEN test_code IS NOT NULL AND text IS NOT NULL THEN array_to_string(absent, ',') END
         AS detail,
       value
FROM missing
WHERE test_code IS NULL OR text IS NULL OR len(absent) > 0
"""

INTAKE_RECONCILIATION_SQL = f"""
WITH recs AS (SELECT DISTINCT topic, "partition", "offset", value IS NULL AS tomb FROM station_reports)
SELECT r.topic, r."partition", count(*) AS records,
       count(*) FILTER (WHERE r.tomb) AS tombstones,
       count(*) FILTER (WHERE NOT r.tomb AND j.reason IS NULL) AS accepted,
       count(*) FILTER (WHERE j.reason = 'missing_test_code') AS missing_test_code,
       count(*) FILTER (WHERE j.reason = 'invalid_utf8') AS invalid_utf8,
       count(*) FILTER (WHERE j.reason = 'missing_marker') AS missing_marker
FROM recs r LEFT JOIN ({REJECT_REPORTS_SQL}) j USING (topic, "partition", "offset")
GROUP BY r.topic, r."partition"
"""
