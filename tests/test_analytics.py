"""SPC and station drift jobs against brute-force pandas over the parsed rows."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from reportflow.jobs import analytics


def _rows(spark, folder):
    return analytics._final_body_rows(spark, folder, ["TESTCODE", "LOG_EQUIP_CODE"]).toPandas()


def _limits(rows: pd.DataFrame) -> pd.DataFrame:
    g = rows.groupby(["TESTCODE", "Test_Conditions"], dropna=False)["value"]
    lim = g.agg(n="count", mean="mean", sd=lambda v: v.std(ddof=1)).reset_index()
    lim["lcl"] = lim["mean"] - 3 * lim["sd"]
    lim["ucl"] = lim["mean"] + 3 * lim["sd"]
    return lim


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def _key(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_control_limits_match_brute_force(spark, tables_root, folder):
    path = os.path.join(tables_root, folder)
    want = {(_key(r.TESTCODE), r.Test_Conditions): r for r in _limits(_rows(spark, path)).itertuples()}
    got = analytics.spc_control_limits(spark, path).collect()
    assert len(got) == len(want)
    for r in got:
        w = want[(r["TESTCODE"], r["Test_Conditions"])]
        assert r["n"] == w.n
        assert _close(r["mean"], w.mean) and _close(r["sd"], w.sd)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_out_of_control_broadcast_and_shuffle_agree_with_brute_force(spark, tables_root, folder):
    path = os.path.join(tables_root, folder)
    rows = _rows(spark, path)
    lim = _limits(rows).dropna(subset=["lcl"])
    rows["TESTCODE"] = rows["TESTCODE"].fillna("\0null")
    lim["TESTCODE"] = lim["TESTCODE"].fillna("\0null")
    j = rows.merge(lim, on=["TESTCODE", "Test_Conditions"])
    out = j[(j["value"] < j["lcl"]) | (j["value"] > j["ucl"])]
    want = sorted((r.topic, r.partition, r.offset, r.detail_pos) for r in out.itertuples())
    for bound in (analytics.MAX_BROADCAST_ITEMS, 0):
        got = analytics.out_of_control_measurements(spark, path, max_broadcast=bound).collect()
        assert sorted((r["topic"], r["partition"], r["offset"], r["detail_pos"]) for r in got) == want


def test_station_offsets_match_brute_force(spark, tables_root):
    path = os.path.join(tables_root, "sf0.001")
    rows = _rows(spark, path)
    item = ["TESTCODE", "Test_Conditions"]
    got = analytics.station_item_offsets(spark, path).collect()
    assert got
    for r in got:
        same = rows[(rows["Test_Conditions"] == r["Test_Conditions"])
                    & (rows["TESTCODE"].isna() if r["TESTCODE"] is None
                       else rows["TESTCODE"] == r["TESTCODE"])]
        st = same[same["LOG_EQUIP_CODE"] == r["LOG_EQUIP_CODE"]] if r["LOG_EQUIP_CODE"] is not None \
            else same[same["LOG_EQUIP_CODE"].isna()]
        assert r["n"] == len(st)
        assert _close(r["station_mean"], st["value"].mean())
        assert _close(r["fleet_mean"], same["value"].mean())
        sd = same["value"].std(ddof=1) if len(same) > 1 else None
        z = None if sd is None or sd == 0 else (st["value"].mean() - same["value"].mean()) / sd
        if z is None:
            assert r["z"] is None
        else:
            assert math.isclose(r["z"], z, rel_tol=1e-6, abs_tol=1e-6)
    assert {c for c in item} <= set(rows.columns)
