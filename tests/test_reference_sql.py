"""Jobs compared with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from reportflow.jobs import parsing, quality, topics

TABLES = ["station_reports", "summary_messages", "registered_schemas", "layout_routes",
          "consumer_offsets"]

CASES = [
    (parsing.partition_counts, parsing.PARTITION_COUNTS_SQL),
    (parsing.dedupe_landed_records, parsing.DEDUPE_LANDED_RECORDS_SQL),
    (parsing.drop_tombstones, parsing.DROP_TOMBSTONES_SQL),
    (parsing.decode_reports, parsing.DECODE_REPORTS_SQL),
    (parsing.extract_test_code, parsing.EXTRACT_TEST_CODE_SQL),
    (parsing.route_layouts, parsing.ROUTE_LAYOUTS_SQL),
    (parsing.strip_comments, parsing.STRIP_COMMENTS_SQL),
    (parsing.split_sections, parsing.SPLIT_SECTIONS_SQL),
    (parsing.section_lines, parsing.SECTION_LINES_SQL),
    (parsing.reject_reports, parsing.REJECT_REPORTS_SQL),
    (parsing.intake_reconciliation, parsing.INTAKE_RECONCILIATION_SQL),
    (quality.reject_summary, quality.REJECT_SUMMARY_SQL),
    (quality.rejects_by_station, quality.REJECTS_BY_STATION_SQL),
    (quality.resume_from_committed, quality.RESUME_FROM_COMMITTED_SQL),
    (quality.consumer_lag, quality.CONSUMER_LAG_SQL),
    (quality.duplicate_resends, quality.DUPLICATE_RESENDS_SQL),
    (topics.unframe_payloads, topics.UNFRAME_PAYLOADS_SQL),
    (topics.schema_version_mix, topics.SCHEMA_VERSION_MIX_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return _rows(con.sql(sql).fetchall())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, tables_root, folder, job, sql):
    path = os.path.join(tables_root, folder)
    if not os.path.exists(os.path.join(path, "station_reports.parquet")):
        pytest.skip(f"no tables in {path}")
    got = _rows(job(spark, path).collect())
    assert got == duck_rows(path, sql)
