"""The measurement history parses the log once for units and once for measurements."""

from __future__ import annotations

from report_rows import crlf, raw_rows

from reportflow.jobs import analytics


def test_units_are_parsed_once(spark, tables_root, monkeypatch):
    report = crlf("#INIT", "TESTCODE : A", "OCTA_CELL_ID : U1", "DATE : 2026/03/02", "TIME : 08:00:00", "#TEST", "Volt,1,0,2,P", "#END")
    raw = raw_rows(spark, [report, report])
    monkeypatch.setattr(analytics.tb, "read_log", lambda *_: raw)
    history = analytics.unit_measurement_history(spark, f"{tables_root}/sf0.001")
    assert history._jdf.queryExecution().optimizedPlan().toString().count("tryValidateUTF8String") == 1
    assert sorted(r.attempt_no for r in history.collect()) == [1, 2]
