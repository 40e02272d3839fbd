"""The whole parse of one hand-traced report, and its MASTER, warnings and DETAIL."""

from __future__ import annotations

from report_rows import crlf, raw_rows

from reportflow.plans import parse as pp
from reportflow.schemas import SUMMARY_FIELDS

GOLDEN = crlf(
    "Boot Check,1,1,1,P,0.1",
    "Boot Check,1,1,1,P,0.2",
    "#INIT",
    "/* station",
    "   banner */",
    "MODEL : M100",
    "TESTCODE : TOP41",
    "P/N : PN0001",
    "S/W : 1.0.3",
    "DATE : 2024/01/02",
    "TIME : 10 : 20 : 30",
    "RDMLOT : L1:07",
    "Line Temp(C) : 23.5",
    "INIFILE : C:\\cfg\\a.ini",
    "RESULT : FAIL",
    "operator note",
    "#TEST",
    "// Test Item, Measured, Lower, Upper, P/F, Sec",
    "<< RF >>",
    "NR_n78_TX_636666CH_S1 R2_Tx_Power, 17.9, 18, 22, F, 0.5",
    "=== retry ===",
    "NR_n78_TX_636666CH_S1 R2_Tx_Power, 20.1, 18, 22, P, 0.6, 7, 0, 9, x, y",
    "LTE_B3_rx_1575CH, -101, , -95, P",
    "Boot Check, 3",
    "#END",
    "RESULT : PASS",
    "TEST-TIME : 12.5",
)

ROUTES = {"TOP41": "rf", "TOP42": "rf"}


def test_golden_master(spark):
    m = pp.master_records(raw_rows(spark, [GOLDEN]), ROUTES).collect()
    assert len(m) == 1
    row = m[0].asDict()
    expected = {"MODEL": "M100", "TESTCODE": "TOP41", "P_N": "PN0001", "S_W": "1.0.3",
                "DATE": "2024/01/02", "TIME": "10:20:30", "RDM_LOT": "L1:07",
                "RESULT": "PASS", "TEST_TIME": "12.5"}
    for f in SUMMARY_FIELDS:
        assert row[f] == expected.get(f), f
    assert row["ADDITIONAL_INFO"] == {"Line_Temp_C_": "23.5", "C": "\\cfg\\a.ini"}


def test_golden_warnings(spark):
    df = pp.accepted_reports(raw_rows(spark, [GOLDEN]), ROUTES)
    w = df.select("warnings").first()["warnings"]
    assert [(x["kind"], x["line"]) for x in w] == [
        ("extra_colons", "INIFILE : C:\\cfg\\a.ini"), ("no_colon", "operator note")]


def test_golden_detail(spark):
    rows = (pp.measurement_detail(raw_rows(spark, [GOLDEN]), ROUTES)
            .orderBy("detail_pos").collect())
    a = {"tech": "NR", "band": "n78", "direction": "TX", "channel": "636666CH",
         "sigpath": "S1 R2", "item": "Tx_Power"}
    b = {"tech": "LTE", "band": "B3", "direction": "rx", "channel": "1575CH"}
    got = [(r.Test_Conditions, r.Measured_Value, r.Lower_Limit, r.Upper_Limit, r.P_F, r.Sec,
            r.Code_Value, r.Code_Lower_Limit, r.Code_Upper_Limit, r.INSP_DTL_SEQ, r.IS_FINAL,
            r.RF_INFO, r.detail_pos, r.section) for r in rows]
    name = "NR_n78_TX_636666CH_S1 R2_Tx_Power"
    assert got == [
        ("Boot Check", "1", "1", "1", "P", "0.1", None, None, None, "0", "N", None, 1, "boot"),
        ("Boot Check", "1", "1", "1", "P", "0.2", None, None, None, "0", "Y", None, 2, "boot"),
        (name, "17.9", "18", "22", "F", "0.5", None, None, None, "1", "N", a, 3, "body"),
        (name, "20.1", "18", "22", "P", "0.6", "7", "0", "9", "2", "Y", a, 4, "body"),
        ("LTE_B3_rx_1575CH", "-101", "", "-95", "P", None, None, None, None, "3", "Y", b, 5, "body"),
        ("Boot Check", "3", None, None, None, None, None, None, None, "4", "Y", None, 6, "body"),
    ]


def test_summary_equals_full_master(spark):
    raw = raw_rows(spark, [GOLDEN, GOLDEN.replace(b"M100", b"M200")])
    full = pp.full_messages(raw, ROUTES).select("offset", "MASTER.*").orderBy("offset").collect()
    master = pp.master_records(raw, ROUTES).drop("topic", "partition", "key", "timestamp")
    assert [r.asDict() for r in full] == [r.asDict() for r in master.orderBy("offset").collect()]


def test_default_layout_has_no_rf_info(spark):
    raw = raw_rows(spark, [GOLDEN.replace(b"TESTCODE : TOP41", b"TESTCODE : top41")])
    rows = pp.measurement_detail(raw, ROUTES).collect()
    assert len(rows) == 6 and all(r.RF_INFO is None for r in rows)
