"""Edge cases of each parsing step, one small DataFrame per table of cases."""

from __future__ import annotations

import pytest
from report_rows import crlf, raw_rows
from pyspark.sql import functions as F

from reportflow.functions import text as tx
from reportflow.operators import measurements as ms
from reportflow.operators import reports as rp
from reportflow.plans import parse as pp

ROUTES = {"TOP41": "rf", "TOP42": "rf"}


def one_column(spark, values, fn, type_="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {type_}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_test_code(spark):
    cases = [
        (b"x\r\nTESTCODE : TOP41 \r\n", "TOP41", "rf"),
        (b"x\r\ntestcode:top41\r\n", "top41", "default"),
        (b"x\r\nTESTCODE : TOP41 // c\r\n", "TOP41 // c", "default"),
        (b"x\r\nTESTCODE :\r\nMODEL : M1\r\n", "MODEL : M1", "default"),
        (b"x\r\nTESTCODE :\r\n", "", "default"),
        (b"x\r\nTESTCODE : A\rB\r\n", "A\rB", "default"),
        (b"TESTCODE : A\r\n", None, None),
        (b"x\r\nTESTCODE : A", None, None),
        (b"x\nTESTCODE : A\n", None, None),
    ]
    df = rp.with_layout(rp.with_test_code(raw_rows(spark, [c[0] for c in cases])), ROUTES)
    got = [(r.test_code, r.layout if r.test_code is not None else None)
           for r in df.orderBy("offset").collect()]
    assert got == [(c[1], c[2]) for c in cases]


def test_comments(spark):
    cases = [
        ("a/* x\r\ny */b", "ab"), ("a/*/b", "ab"), ("a<< t >>b", "ab"),
        ("=== t ===\r\nb", "b"), ("A : 1 // c\r\nB : 2", "A : 1 B : 2"),
        ("U : http://h/p\r\nB : 2", "U : http:B : 2"), ("a/*b", "a*b"), ("a//b", "a/b"),
        ("a<<b", "a<b"), ("a=====", "a=="), ("//*** t\r\nb", "*** t\r\nb"),
        # Removals are not rescanned, so a '/*' formed by joining remains stays.
        ("//*x*/*y*/z", "*y*/z"),
    ]
    assert one_column(spark, [c[0] for c in cases], tx.strip_comments) == [c[1] for c in cases]


SUMMARY_CASES = [
    ("JIG :", {"JIG": ""}, {}, None),
    ("\tJIG\t: 4\t", {"JIG": "4"}, {}, None),
    ("model : m", {}, {"model": "m"}, None),
    ("RDMLOT : L1", {}, {"RDMLOT": "L1"}, None),
    ("RDM_LOT : a : b", {"RDM_LOT": "a:b"}, {}, None),
    ("RDM-LOT : a:b", {}, {"a": "b"}, "extra_colons"),
    ("TEST-TIME : 00:01:02", {}, {"01": "02"}, "extra_colons"),
    ("x : MODEL : m", {}, {"MODEL": "m"}, "extra_colons"),
    ("a b/c-d(e)f.g\\h : 1", {}, {"a_b_c_d_e_f_g_h": "1"}, None),
    (": v", {}, {"": "v"}, None),
    ("ADDITIONAL_INFO : x", {}, {}, None),
    ("operator note", {}, {}, "no_colon"),
]


@pytest.mark.parametrize("line,fields,overflow,warning", SUMMARY_CASES)
def test_summary_line(spark, line, fields, overflow, warning):
    report = crlf("#INIT", "TESTCODE : A", line, "#TEST", "#END")
    df = pp.accepted_reports(raw_rows(spark, [report]), ROUTES)
    row = df.select("MASTER", "warnings").first()
    master = row["MASTER"].asDict()
    got_fields = {k: v for k, v in master.items() if v is not None and k not in
                  ("ADDITIONAL_INFO", "TESTCODE")}
    assert got_fields == fields
    assert master["ADDITIONAL_INFO"] == overflow
    assert [w["kind"] for w in row["warnings"]] == ([warning] if warning else [])


def test_later_key_wins(spark):
    report = crlf("#INIT", "TESTCODE : A", "K-1 : a", "K.1 : b", "MODEL : h", "#TEST", "#END",
                  "MODEL : t")
    m = pp.master_records(raw_rows(spark, [report]), ROUTES).first()
    assert m["ADDITIONAL_INFO"] == {"K_1": "b"} and m["MODEL"] == "t"


def test_csv_fields(spark):
    df = spark.createDataFrame([(['"a,b",1', ",,"],)], "lines array<string>")
    rows = df.select(F.inline(ms.csv_rows(F.col("lines")))).collect()
    first, second = rows
    assert (first.Test_Conditions, first.Measured_Value, first.Lower_Limit, first.Upper_Limit) == (
        '"a', 'b"', "1", None)
    assert (second.Test_Conditions, second.Measured_Value, second.Lower_Limit, second.Upper_Limit) == (
        "", "", "", None)


def test_content_lines(spark):
    section = "#TEST\r\n#note\r\n #note\r\n\t\t\r\n　\r\nx,1\r\na\nb\r\n"
    got = one_column(spark, [section], rp.content_lines)[0]
    assert got == [" #note", "x,1", "a\nb"]


@pytest.mark.parametrize("name,info", [
    ("a_b_TX", None),
    ("a_b_ TX_c", None),
    ("a_b_TX_", {"tech": "a", "band": "b", "direction": "TX", "channel": ""}),
    ("a _ b_Rx_ c_d", {"tech": "a", "band": "b", "direction": "Rx", "channel": "c", "sigpath": "d"}),
    ("NR_n78_TX_1CH_S1_a_b", {"tech": "NR", "band": "n78", "direction": "TX", "channel": "1CH",
                              "sigpath": "S1", "item": "a_b"}),
])
def test_rf_names(spark, name, info):
    assert one_column(spark, [name], ms.rf_info) == [info]


def test_whole_reports(spark):
    golden_like = crlf("#INIT", "TESTCODE : TOP41", "MODEL : M", "#TEST", "a,1", "#END", "RESULT : PASS")
    values = [
        None,
        b"",
        b"\xff",
        golden_like + b"\xff",
        golden_like.replace(b"#END", b"//#END"),
        b"#INIT\r\nTESTCODE : A\r\n#TEST\r\n#END",
        b"#INIT\r\nTESTCODE : A\r\n#END\r\n#TEST\r\nx,1\r\n",
        golden_like.replace(b"#INIT", b"#IN/*x*/IT"),
    ]
    raw = raw_rows(spark, values)
    c = {r.offset: (r.reason, r.detail) for r in pp.classified(raw).collect()}
    assert 0 not in c
    assert c[1] == ("missing_test_code", None)
    assert c[2] == ("missing_test_code", None)
    assert c[3] == ("invalid_utf8", None)
    assert c[4] == ("missing_marker", "#END")
    assert c[5] == (None, None)
    assert c[6] == (None, None)
    # Removing the comment joins the marker back together.
    assert c[7] == (None, None)
    acc = {r.offset: r for r in pp.accepted_reports(raw, ROUTES).collect()}
    assert acc[5].DETAIL == [] and acc[5].MASTER["ADDITIONAL_INFO"] == {}
    assert acc[6].DETAIL == [] and [w.kind for w in acc[6].warnings] == ["no_colon"]


def test_final_flags_are_unique_per_name(spark):
    body = ["a,1", "b,1", "a,2", "A,3", "a ,4", ",5", ",6", "b,7"]
    report = crlf("#INIT", "TESTCODE : A", "#TEST", *body, "#END")
    rows = pp.measurement_detail(raw_rows(spark, [report]), ROUTES).orderBy("detail_pos").collect()
    # "a ,4" trims to "a", so the "a" of row 3 is retested.
    assert [r.IS_FINAL for r in rows] == ["N", "N", "N", "Y", "Y", "N", "Y", "Y"]
    assert [r.INSP_DTL_SEQ for r in rows] == [str(i) for i in range(1, 9)]
