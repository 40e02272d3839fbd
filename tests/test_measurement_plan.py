"""Measurement rows cut out only the fields that are read."""

from __future__ import annotations

from report_rows import crlf, raw_rows

from reportflow.jobs import analytics
from reportflow.plans import parse as pp


def test_unread_fields_are_not_built(spark):
    raw = raw_rows(spark, [crlf("#INIT", "TESTCODE : A", "#TEST", "LTE_B1_RX_1_M_POWER, 1, 0, 2, P", "#END")])
    rows = pp.measurement_rows_long(raw, {"A": "rf"})
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    assert "map_from_arrays" in plan(rows)
    assert "map_from_arrays" not in plan(rows.select("Test_Conditions", "Measured_Value"))
    assert [r.Measured_Value for r in rows.collect()] == ["1"]


def test_limits_are_compared_from_one_split_of_each_line(spark, tmp_path):
    # report lines made up for the test: retests, missing, empty and non-numeric fields, and marks other than P and F
    lines = ["A,1,0,2,F", "A,3,0,2,P", " B , 1 , 0 , 2 , F ", "C,1,0,2,P", "D,x,0,2,F", "E,3", "F,3,,2,P", "G,3,0,2,p", "H,3,0,2,", "", ",3e0,.5,2.,P"]
    folder = str(tmp_path / "tables")
    raw_rows(spark, [crlf("I,5,0,2,P", "#INIT", "TESTCODE : A", "LOG_EQUIP_CODE : S", "#TEST", *lines, "#END"), b"", None]).write.parquet(f"{folder}/station_reports.parquet")
    spark.createDataFrame([("A", "rf")], "test_code string, layout string").write.parquet(f"{folder}/layout_routes.parquet")
    found = analytics.limit_mismatches(spark, folder)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("split(_line") == 1
    rows = sorted((r.detail_pos, r.Test_Conditions, r.measured, r.lower, r.upper, r.P_F, r.LOG_EQUIP_CODE) for r in found.collect())
    assert rows == [(1, "I", 5, 0, 2, "P", "S"), (3, "A", 3, 0, 2, "P", "S"), (4, "B", 1, 0, 2, "F", "S"), (11, "", 3, 0.5, 2, "P", "S")]
