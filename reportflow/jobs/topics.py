"""Jobs for the summary and full-message topics, the schema registry and the lake.

Publishing encodes MASTER (and DETAIL) as framed Avro with built-in
expressions; reading the summary topic unframes each value, checks its id
against the registry and decodes it into the newest summary schema. The lake
jobs land summaries by UTC day and read day ranges back with partition
pruning.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reportflow.functions import avro, flat_avro
from reportflow.functions import text as tx
from reportflow.operators import messages as mg
from reportflow.operators.ordering import cut_lineage
from reportflow.plans import parse as pp
from reportflow.schemas import CSV_FIELDS, RECORD_ID, avro_to_spark
from reportflow.sources import avro_files
from reportflow.sources import framing
from reportflow.sources import lake
from reportflow.sources import tables as tb
from reportflow.streaming.positions import offset_range

SUMMARY_SUBJECT_SUFFIX = "summary-value"
SUMMARY_SCHEMA_ID = 21
FULL_SCHEMA_ID = 22
MAX_PAYLOAD_BYTES = 3 * 1024 * 1024
PUBLISHED = "published"
TOO_LARGE = "too_large"
# What a landed measurement tells about its report, and how many share a file.
REPORT_COLUMNS = ["MODEL", "TESTCODE", "LOG_EQUIP_CODE", "OCTA_CELL_ID", "DATE", "TIME"]
MEASUREMENTS_PER_FILE = 2_000_000
# The registry is configuration, not data; refuse to inline an unexpectedly large one.
MAX_REGISTRY_ROWS = 10_000


def registry(spark: SparkSession, tables_dir: str) -> dict[int, tuple[str, str]]:
    """Schema id -> (subject, schema text) of the registry table."""
    rows = (tb.read_table(spark, tables_dir, tb.SCHEMA_TABLE)
            .select("schema_id", "subject", "schema_text").limit(MAX_REGISTRY_ROWS + 1).collect())
    if len(rows) > MAX_REGISTRY_ROWS:
        raise ValueError("schema registry larger than expected")
    return {r["schema_id"]: (r["subject"], r["schema_text"]) for r in rows}


def newest_summary_id(reg: dict[int, tuple[str, str]]) -> int:
    return max(i for i, (subject, _) in reg.items() if subject.endswith(SUMMARY_SUBJECT_SUFFIX))


def unframe_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each non-tombstone summary-topic record split into frame check, schema id and payload."""
    raw = tb.read_log(spark, tables_dir, tb.SUMMARY_TABLE).where(F.col("value").isNotNull())
    df = framing.unframe(raw.select(*RECORD_ID, "timestamp", "value"))
    ids = F.array(*[F.lit(i) for i in sorted(registry(spark, tables_dir))])
    return df.select(*RECORD_ID, "timestamp", "magic_ok", "schema_id", "payload",
                     F.coalesce(F.array_contains(ids, F.col("schema_id")), F.lit(False))
                     .alias("registered"))


def decode_records(records: DataFrame, reg: dict[int, tuple[str, str]]) -> DataFrame:
    """Summary-topic records (no tombstones) with ``schema_id``, ``reason`` and the decoded ``rec``.

    ``reason`` tells why a record does not decode: ``unknown_schema`` or
    ``bad_payload``; it is NULL for the others.
    """
    writers = {i: json.loads(text) for i, (subject, text) in reg.items() if subject.endswith(SUMMARY_SUBJECT_SUFFIX)}
    reader = avro_to_spark(json.loads(reg[newest_summary_id(reg)][1]))
    df = framing.unframe(records)
    usable = F.coalesce(F.col("magic_ok") & F.col("schema_id").isin(*writers), F.lit(False))
    rec = flat_avro.decode(F.col("payload"), F.col("schema_id"), {i: w for i, w in writers.items() if flat_avro.is_flat(w)}, reader)
    nested = {i: reg[i][1] for i, w in writers.items() if not flat_avro.is_flat(w)}
    if nested:
        rec = F.when(F.col("schema_id").isin(*nested), F.from_json(avro.json_decoder(nested)(F.col("payload"), F.col("schema_id")), reader)).otherwise(rec)
    once = pp.computed_once(df, [*RECORD_ID, "timestamp", "schema_id", "value"], [usable.alias("usable"), F.when(usable, rec).alias("rec")])
    reason = F.when(~F.col("usable"), F.lit("unknown_schema")).when(F.col("rec").isNull(), F.lit("bad_payload"))
    return once.select(*RECORD_ID, "timestamp", "schema_id", reason.alias("reason"), "value", "rec")


def decoded_rows(df: DataFrame) -> DataFrame:
    """The records that :func:`decode_records` could decode, one column per field."""
    return df.where(F.col("reason").isNull()).select(*RECORD_ID, "timestamp", "rec.*")


def undecodable_rows(df: DataFrame) -> DataFrame:
    """The records that :func:`decode_records` could not decode, with the reason and raw value."""
    return df.where(F.col("reason").isNotNull()).select(*RECORD_ID, "timestamp", "schema_id", "reason", "value")


def _summary_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = tb.read_log(spark, tables_dir, tb.SUMMARY_TABLE).where(F.col("value").isNotNull())
    return decode_records(raw, registry(spark, tables_dir))


def decode_summary_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary-topic records decoded into the newest summary schema."""
    return decoded_rows(_summary_records(spark, tables_dir))


def quarantine_summary_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary-topic records that do not decode and so never reach the lake, with reason and raw value."""
    return undecodable_rows(_summary_records(spark, tables_dir))


def land_records(df: DataFrame, root: str, max_records: int = lake.MAX_RECORDS_PER_FILE) -> None:
    """Land the outcome of :func:`decode_records`: decoded rows in ``root``, the others in ``root`` + ``-quarantine``."""
    df = cut_lineage(df)  # both writes read it
    lake.land(undecodable_rows(df), f"{root.rstrip('/')}-quarantine")
    lake.land(decoded_rows(df), root, max_records=max_records)


def schema_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of every registered schema, nested records included, with type and nullability."""
    reg = registry(spark, tables_dir)
    rows = []

    def walk(schema_id: int, record: dict, prefix: str) -> None:
        for pos, f in enumerate(record["fields"], start=1):
            t = f["type"]
            nullable = isinstance(t, list) and "null" in t
            branch = [b for b in t if b != "null"][0] if isinstance(t, list) else t
            kind = branch if isinstance(branch, str) else branch["type"]
            path = f"{prefix}{f['name']}"
            rows.append((schema_id, path, pos, kind, nullable))
            if kind == "record":
                walk(schema_id, branch, path + ".")
            elif kind == "array" and isinstance(branch["items"], dict) \
                    and branch["items"].get("type") == "record":
                walk(schema_id, branch["items"], path + ".")

    for schema_id, (_, text) in sorted(reg.items()):
        walk(schema_id, json.loads(text), "")
    schema = "schema_id int, path string, pos int, field_type string, nullable boolean"
    return spark.createDataFrame(rows, schema)


def schema_version_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary-topic records per UTC day and schema id, and whether the id is registered."""
    df = unframe_payloads(spark, tables_dir)
    return (df.groupBy(tx.utc_date(F.col("timestamp")).alias("day"), "schema_id")
            .agg(F.count(F.lit(1)).alias("records"), F.first("registered").alias("registered")))


def _lake_root(spark, tables_dir, job, root):
    return root or lake.default_root(spark, job, tables_dir)


def land_summary_lake(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Land decoded summary records by UTC day and return the lake read back.

    Undecodable records land beside the lake, in ``root`` + ``-quarantine``.
    """
    root = _lake_root(spark, tables_dir, "summary-lake", root)
    records = _summary_records(spark, tables_dir)
    land_records(records, root)
    return lake.read(spark, root).select(*decoded_rows(records).columns, *lake.PARTITION_COLUMNS)


def roll_lake_files(spark: SparkSession, tables_dir: str, root: str | None = None,
                    max_records: int = lake.MAX_RECORDS_PER_FILE) -> DataFrame:
    """Land decoded summaries with files closed at ``max_records`` and list the files."""
    root = _lake_root(spark, tables_dir, f"summary-lake-{max_records}", root)
    land_records(_summary_records(spark, tables_dir), root, max_records)
    return lake.files(spark, root)


def compact_summary_lake(spark: SparkSession, root: str, target: str | None = None,
                         max_records: int = lake.MAX_RECORDS_PER_FILE) -> DataFrame:
    """Merge the small files of a lake into a new one beside it, and report the files of each day before and after.

    The new lake lies below ``target`` (``root`` + ``-compacted`` by default);
    column ``lake`` names its folder, or ``root`` where nothing had to be merged.
    """
    new = lake.compact(spark, root, target or f"{root.rstrip('/')}-compacted", max_records)
    counted = lambda folder, *counts: lake.files(spark, folder).select(*lake.PARTITION_COLUMNS, *counts)
    both = counted(root, "records", F.lit(1).alias("files_before"), F.lit(0).alias("files_after")).union(counted(new, F.lit(0), F.lit(0), F.lit(1)))
    return (both.groupBy(*lake.PARTITION_COLUMNS).agg(*(F.sum(c).alias(c) for c in ("records", "files_before", "files_after")))
            .withColumn("lake", F.lit(new)))


def lake_day_results(spark: SparkSession, tables_dir: str, first: dt.date | None = None,
                     last: dt.date | None = None, root: str | None = None) -> DataFrame:
    """Records, passes and failures per day and model over a range of lake days.

    Records that the lake does not hold yet are landed first. Results are read
    only from the range's folders.
    """
    root = _lake_root(spark, tables_dir, "summary-lake", root)
    land_records(_summary_records(spark, tables_dir), root)
    df = lake.read(spark, root, first, last)
    return (df.groupBy(*lake.PARTITION_COLUMNS, "MODEL")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("RESULT") == "PASS").alias("passed"),
                 F.count_if(F.col("RESULT") == "FAIL").alias("failed")))


def backfill_report_lake(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Land the MASTER of every accepted raw report straight into the day lake."""
    root = _lake_root(spark, tables_dir, "report-lake", root)
    raw = tb.read_log(spark, tables_dir)
    routes = tb.read_table(spark, tables_dir, tb.ROUTES_TABLE)
    m = pp.master_records(raw, routes).drop("key")
    lake.land(m, root)
    return lake.read(spark, root).select(*m.columns, *lake.PARTITION_COLUMNS)


def land_measurement_lake(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Land every measurement by UTC day with its report's model, station, unit and test time.

    Analyses can then read the days and columns they need and parse nothing.
    A measurement is known by its record and place in the report, so records
    that a broken-off run landed in part are completed by the next one.
    """
    root = _lake_root(spark, tables_dir, "measurement-lake", root)
    raw = tb.read_log(spark, tables_dir)
    routes = tb.read_table(spark, tables_dir, tb.ROUTES_TABLE)
    carried = [*RECORD_ID, "timestamp"]
    rows = pp.measurements_with_master(tb.in_time_order(raw), routes, REPORT_COLUMNS, carried)
    columns = [*carried, *REPORT_COLUMNS, "detail_pos", *CSV_FIELDS, "INSP_DTL_SEQ", "IS_FINAL", "RF_INFO"]
    lake.land(rows.select(*columns), root, max_records=MEASUREMENTS_PER_FILE, keys=[*RECORD_ID, "detail_pos"], source=raw)
    return lake.read(spark, root).select(*columns, *lake.PARTITION_COLUMNS)


def _payloads(spark: SparkSession, tables_dir: str, output: str) -> DataFrame:
    """Accepted records of the landed log with ``value``, see :func:`framed_messages`."""
    raw = tb.read_log(spark, tables_dir)
    routes = tb.read_table(spark, tables_dir, tb.ROUTES_TABLE)
    reg = registry(spark, tables_dir)
    if output == "full":
        return both_messages(raw, routes, reg).select(*RECORD_ID, F.col("full").alias("value"))
    return framed_messages(pp.full_messages(raw, routes), reg, output)


def both_messages(raw: DataFrame, routes: DataFrame, reg: dict[int, tuple[str, str]]) -> DataFrame:
    """Accepted records with their framed messages ``summary`` and ``full``, from one parse."""
    schemas = [(i, reg[i][1]) for i in (SUMMARY_SCHEMA_ID, FULL_SCHEMA_ID)]
    return mg.messages(pp.accepted_reports(raw, routes), *schemas)


def framed_value(reg: dict[int, tuple[str, str]], output: str) -> F.Column:
    """A parsed record's ``summary`` or ``full`` message as framed Avro, from its MASTER and DETAIL."""
    if output == "summary":
        return avro.framed(F.col("MASTER"), reg[SUMMARY_SCHEMA_ID][1], SUMMARY_SCHEMA_ID)
    return avro.framed(F.struct("MASTER", "DETAIL"), reg[FULL_SCHEMA_ID][1], FULL_SCHEMA_ID)


def framed_messages(full: DataFrame, reg: dict[int, tuple[str, str]], output: str) -> DataFrame:
    """Parsed records with ``value``: their ``summary`` or ``full`` message, framed Avro."""
    return full.select(*RECORD_ID, framed_value(reg, output).alias("value"))


def publish(payloads: DataFrame, root: str, max_bytes: int = MAX_PAYLOAD_BYTES) -> DataFrame:
    """Write payloads that fit as keyless gzip-compressed topic records; divert the rest.

    One pass writes both outcomes, so the payloads are built once: records
    land under ``root/outcome=published`` and records over ``max_bytes`` under
    ``root/outcome=too_large`` with their size and no value. The write is an
    idempotent append keyed by the source record, so a replay adds nothing;
    records lie in folders by range of offsets, and only the ranges of the new
    ones are searched for copies. Returns the published records.
    """
    spark = payloads.sparkSession
    size = F.octet_length("value")
    fits = size <= max_bytes
    out = payloads.select(
        *[F.col(c).alias(f"source_{c}") for c in RECORD_ID],
        F.lit(None).cast(T.BinaryType()).alias("key"),
        F.when(fits, F.col("value")).alias("value"),
        size.alias("bytes"),
        F.when(fits, F.lit(PUBLISHED)).otherwise(F.lit(TOO_LARGE)).alias("outcome"),
        offset_range(F.col("offset")).alias("range"))
    keys = [f"source_{c}" for c in RECORD_ID]
    if lake.has_data(spark, root):
        ranges = [r.range for r in out.select("range").distinct().collect()]
        out = out.join(spark.read.parquet(root).where(F.col("range").isin(ranges)).select(*keys), keys, "left_anti")
    out.write.mode("append").option("compression", "gzip").partitionBy("outcome", "range").parquet(root)
    return published(spark, root)


def published(spark: SparkSession, root: str) -> DataFrame:
    """The records of a topic folder written by :func:`publish`."""
    return (spark.read.parquet(root).where(F.col("outcome") == PUBLISHED)
            .select("source_topic", "source_partition", "source_offset", "key", "value"))


def publish_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The side output of :func:`publish`: records not published, with reason and size."""
    return (spark.read.parquet(root).where(F.col("outcome") != PUBLISHED)
            .select("source_topic", "source_partition", "source_offset",
                    F.col("outcome").alias("reason"), "bytes"))


def publish_summary_topic(spark: SparkSession, tables_dir: str, root: str | None = None,
                          max_bytes: int = MAX_PAYLOAD_BYTES) -> DataFrame:
    """Publish each accepted report's MASTER as framed Avro under summary schema 21."""
    root = _lake_root(spark, tables_dir, f"summary-topic-{max_bytes}", root)
    return publish(_payloads(spark, tables_dir, "summary"), root, max_bytes)


def publish_full_topic(spark: SparkSession, tables_dir: str, root: str | None = None,
                       max_bytes: int = MAX_PAYLOAD_BYTES) -> DataFrame:
    """Publish each accepted report's MASTER and DETAIL as framed Avro under schema 22."""
    root = _lake_root(spark, tables_dir, f"full-topic-{max_bytes}", root)
    return publish(_payloads(spark, tables_dir, "full"), root, max_bytes)


def publish_topics(spark: SparkSession, tables_dir: str, root: str | None = None,
                   max_bytes: int = MAX_PAYLOAD_BYTES) -> dict[str, DataFrame]:
    """Publish what :func:`publish_summary_topic` and :func:`publish_full_topic` do, from one parse of the log.

    The encoded messages are stored under ``root`` first, and each topic reads its own.
    """
    root = _lake_root(spark, tables_dir, f"topics-{max_bytes}", root)
    raw, routes = tb.read_log(spark, tables_dir), tb.read_table(spark, tables_dir, tb.ROUTES_TABLE)
    encoded = f"{root}/encoded/{uuid.uuid4().hex}"
    both_messages(raw, routes, registry(spark, tables_dir)).write.parquet(encoded)
    kept = spark.read.parquet(encoded)
    return {output: publish(kept.select(*RECORD_ID, F.col(output).alias("value")), f"{root}/{output}", max_bytes) for output in ("summary", "full")}


def export_avro_files(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write all summaries and full messages as Avro files for readers without a message log, and read them back.

    Files lie in ``full`` and ``summary`` under ``root``, each under its
    registered schema. The log is parsed once: summaries are taken from the
    full messages' files. Running the job again writes nothing. Returns
    output (``summary`` or ``full``), MASTER and DETAIL (NULL for summaries).
    """
    root = _lake_root(spark, tables_dir, "avro-files", root)
    reg = registry(spark, tables_dir)
    schemas = {"full": reg[FULL_SCHEMA_ID][1], "summary": reg[SUMMARY_SCHEMA_ID][1]}
    save = lambda output: lambda df, path: avro_files.write(df, schemas[output], path)
    parsed = pp.full_messages(tb.read_log(spark, tables_dir), tb.read_table(spark, tables_dir, tb.ROUTES_TABLE))
    written = lake.write_once(parsed.select("MASTER", "DETAIL"), f"{root}/full", save("full"))
    full = avro_files.read(spark, written, schemas["full"])
    written = lake.write_once(full.select("MASTER.*"), f"{root}/summary", save("summary"))
    summary = avro_files.read(spark, written, schemas["summary"])
    summary = summary.select(F.lit("summary").alias("output"), F.struct(*summary.columns).alias("MASTER"), F.lit(None).cast(full.schema["DETAIL"].dataType).alias("DETAIL"))
    return summary.union(full.select(F.lit("full").alias("output"), "MASTER", "DETAIL"))


def _comparable(col: F.Column, dtype: T.DataType) -> F.Column:
    """The value with every map turned into its entries sorted by key, so it can be compared."""
    if isinstance(dtype, T.MapType):
        return F.array_sort(F.map_entries(col))
    if isinstance(dtype, T.StructType):
        return F.when(col.isNotNull(), F.struct(*[_comparable(col[f.name], f.dataType).alias(f.name)
                                                  for f in dtype.fields]))
    if isinstance(dtype, T.ArrayType):
        return F.transform(col, lambda e: _comparable(e, dtype.elementType))
    return col


def roundtrip_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each accepted record and output, whether Avro encoding then decoding gives it back.

    Both outputs are checked from one parse of each record.
    """
    reg = registry(spark, tables_dir)
    raw = tb.read_log(spark, tables_dir)
    routes = tb.read_table(spark, tables_dir, tb.ROUTES_TABLE)
    full = pp.full_messages(raw, routes).select(*RECORD_ID, "MASTER", "DETAIL")
    decoder = avro.json_decoder({i: reg[i][1] for i in (SUMMARY_SCHEMA_ID, FULL_SCHEMA_ID)})
    outputs = (("summary", SUMMARY_SCHEMA_ID, F.col("MASTER")), ("full", FULL_SCHEMA_ID, F.struct("MASTER", "DETAIL")))
    types = {output: avro_to_spark(json.loads(reg[sid][1])) for output, sid, _ in outputs}
    decoded = []
    for output, sid, original in outputs:
        payload = F.substring(avro.framed(original, reg[sid][1], sid), 6, 2**31 - 1)
        decoded.append(F.from_json(decoder(payload, F.lit(sid)), types[output]).alias(output))
    # else the comparison would read the JSON text anew for each field
    full = pp.computed_once(full, full.columns, decoded)
    verdicts = []
    for output, _, original in outputs:
        same = _comparable(original, types[output]).eqNullSafe(_comparable(F.col(output), types[output]))
        verdicts.append(F.struct(F.lit(output).alias("output"),
                                 F.coalesce(same, F.lit(False)).alias("matches")))
    # inline_outer: a plain inline would get an inferred size filter that
    # recomputes the whole audit below it.
    return full.select(*RECORD_ID, F.inline_outer(F.array(*verdicts)))


# Reference SQL (DuckDB, tables registered as views by name); tests compare the
# jobs above with it.

UNFRAME_PAYLOADS_SQL = """
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM summary_messages
  WHERE value IS NOT NULL),
framed AS (
  SELECT *, octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00' AS magic_ok FROM recs),
ids AS (
  SELECT *, CASE WHEN magic_ok THEN ('0x' || substr(hex(value), 3, 8))::BIGINT END AS u FROM framed)
SELECT topic, "partition", "offset", "timestamp", magic_ok,
       CAST(CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END AS INTEGER) AS schema_id,
       CASE WHEN magic_ok THEN unhex(substr(hex(value), 11)) END AS payload,
       coalesce(CAST(CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END AS INTEGER)
                IN (SELECT schema_id FROM registered_schemas), false) AS registered
FROM ids
"""

SCHEMA_VERSION_MIX_SQL = f"""
SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, schema_id, count(*) AS records,
       any_value(registered) AS registered
FROM ({UNFRAME_PAYLOADS_SQL})
GROUP BY ALL
"""
