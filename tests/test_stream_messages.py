"""The parsing stream classifies a batch's records and encodes its messages once."""

from __future__ import annotations

from report_rows import crlf, raw_rows

from reportflow.jobs import streams
from reportflow.plans import parse as pp


def test_topics_are_written_from_stored_messages(spark, tables_root, tmp_path, monkeypatch):
    report = crlf("#INIT", "TESTCODE : A", "#TEST", "Volt,1,0,2,P", "#END")
    folder = str(tmp_path / "tables")
    raw_rows(spark, [report, report]).write.parquet(f"{folder}/station_reports.parquet")
    for name in ("layout_routes", "registered_schemas"):
        spark.read.parquet(f"{tables_root}/sf0.001/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    publish, plans = streams.tp.publish, []

    def watched(payloads, *args):
        plans.append(payloads._jdf.queryExecution().withCachedData().toString().split("InMemoryRelation")[0])
        return publish(payloads, *args)

    monkeypatch.setattr(streams.tp, "publish", watched)
    assert streams.stream_parse_reports(spark, folder, root=str(tmp_path / "out")).count() == 4
    assert len(plans) == 2 and not any("unhex(" in p for p in plans)


def test_records_are_classified_once(spark, tables_root, tmp_path, monkeypatch):
    # made up for the test: a report, a tombstone, and records without test code, with broken UTF-8, without markers and without text
    values = [crlf("", "#INIT", "TESTCODE : A", "#TEST", "Volt,1,0,2,P /* note */", "#END"), None, crlf("#INIT", "#TEST", "#END"),
              crlf("", "TESTCODE : A") + b"\xff", crlf("", "TESTCODE : A", "#TEST"), b""]
    folder = str(tmp_path / "tables")
    raw = raw_rows(spark, values)
    raw.union(raw).write.parquet(f"{folder}/station_reports.parquet")
    for name in ("layout_routes", "registered_schemas"):
        spark.read.parquet(f"{tables_root}/sf0.001/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    plans = []

    def watched(step):
        def run(df, *args):
            out = step(df, *args)
            plans.append(out._jdf.queryExecution().withCachedData().toString().split("InMemoryRelation")[0])
            return out
        return run

    monkeypatch.setattr(streams.pp, "rejected", watched(pp.rejected))
    monkeypatch.setattr(streams.tp, "both_messages", watched(streams.tp.both_messages))
    assert streams.stream_parse_reports(spark, folder, root=str(tmp_path / "out")).count() == 2
    assert len(plans) == 2 and not any("regexp_replace(" in p for p in plans)
    monkeypatch.undo()
    rejects = spark.read.parquet(str(tmp_path / "out" / "rejects"))
    expected = pp.rejected(raw)
    rows = lambda df: sorted((r.offset, r.test_code, r.reason, r.detail, bytes(r.value)) for r in df.collect())
    assert rows(rejects) == rows(expected) and len(rows(expected)) == 4
