"""The round-trip audit decodes each message once, a few at a time."""

from __future__ import annotations

from report_rows import crlf, raw_rows

from reportflow.jobs import topics


def test_messages_are_decoded_once_in_small_batches(spark, tables_root, monkeypatch):
    raw = raw_rows(spark, [crlf("#INIT", "TESTCODE : A", "#TEST", "Volt,1,0,2,P", "#END", "RESULT : PASS")])
    monkeypatch.setattr(topics.tb, "read_log", lambda *_: raw)
    audit = topics.roundtrip_audit(spark, f"{tables_root}/sf0.001")
    plan = audit._jdf.queryExecution().optimizedPlan().toString()
    assert "ArrowEvalPython" not in plan
    assert plan.count("from_json(") == 2
    assert [(r.output, r.matches) for r in audit.collect()] == [("summary", True), ("full", True)]
