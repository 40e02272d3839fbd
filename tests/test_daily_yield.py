"""The stored daily results after several refreshes equal a count over all reports."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from reportflow.jobs import yields
from reportflow.plans import parse as pp
from reportflow.sources import lake
from reportflow.sources import tables as tb

SCHEMA = "topic string, partition int, offset long, DATE string, TIME string, MODEL string, TESTCODE string, RESULT string, OCTA_CELL_ID string"


def _counted(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r[3].replace("/", "-"), r[5], r[6]].append(r)
    return {k: (len(g), sum(r[7] == "PASS" for r in g), len({r[8] for r in g if r[8]})) for k, g in groups.items()}


def _stored(spark, root):
    rows = yields.daily_yield(spark, root).collect()
    table = {(str(r.test_day), r.MODEL, r.TESTCODE): (r.reports, r.passed, r.units) for r in rows}
    assert len(table) == len(rows)
    return table, {(str(r.test_day), r.MODEL, r.TESTCODE): r.added for r in rows if r.added}


def _reports():
    return [("t", i % 2, i, f"2026/03/0{1 + i % 3}", "10:00:00", "M" if i % 5 else None, "C", ("PASS", "FAIL", None)[i % 3 - i % 2], ("u1", "u2", "", None)[i % 4])
            for i in range(40)]


def test_refreshes_add_up_and_repeats_change_nothing(spark, tmp_path):
    root, rows = str(tmp_path / "store"), _reports()
    one_day = [r for r in rows[30:] if r[3].endswith("1")]
    frame = lambda part: spark.createDataFrame(part, SCHEMA)
    yields.refresh(frame([("t", 0, 99, "no date", "", "M", "C", "PASS", "u")]), root)  # nothing to store yet
    assert yields.daily_yield(spark, root).count() == 0
    yields.refresh(frame(rows[:30]), root)
    assert _stored(spark, root) == (_counted(rows[:30]), {})
    for _ in range(2):
        yields.refresh(frame(one_day + rows[:5]), root)
        table, added = _stored(spark, root)
        assert table == _counted(rows[:30] + one_day)
        assert added == {k: v[0] for k, v in _counted(one_day).items()}
    written = spark.read.parquet(lake.finished(spark, f"{root}/results")[2])
    assert [str(r.test_day) for r in written.select("test_day").distinct().collect()] == ["2026-03-01"]


def test_a_refresh_that_was_cut_off_is_made_up_for(spark, tmp_path, monkeypatch):
    root, rows = str(tmp_path / "store"), _reports()
    yields.refresh(spark.createDataFrame(rows[:20], SCHEMA), root)

    def fail(*_):
        raise OSError("made up for the test")
    with monkeypatch.context() as broken:
        broken.setattr(lake, "write_once", fail)
        with pytest.raises(OSError):
            yields.refresh(spark.createDataFrame(rows[20:30], SCHEMA), root)
    assert _stored(spark, root)[0] == _counted(rows[:20])
    yields.refresh(spark.createDataFrame(rows[30:], SCHEMA), root)
    assert _stored(spark, root)[0] == _counted(rows)


def test_two_refreshes_of_the_log_equal_one_count(spark, tables_root, tmp_path):
    tables = os.path.join(tables_root, "sf0.001")
    masters = pp.master_rows(tb.read_log(spark, tables), tb.read_table(spark, tables, tb.ROUTES_TABLE))
    yields.refresh(masters, str(tmp_path / "once"))
    want = yields.daily_yield(spark, str(tmp_path / "once")).drop("added")
    got = yields.refresh_daily_yield(spark, tables, str(tmp_path / "twice"))
    assert sorted(map(repr, got.drop("added").collect())) == sorted(map(repr, want.collect()))
    assert got.where("added > 0").count() > 0
