"""Report analyses against plain loops over the parsed messages."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
import statistics
from collections import Counter, defaultdict

import pytest

from reportflow.functions.text import NUMBER_PATTERN
from reportflow.jobs import analytics
from reportflow.jobs.quality import duplicate_resends
from reportflow.plans import parse as pp
from reportflow.sources import tables as tb


@pytest.fixture(scope="module")
def tables(tables_root):
    return os.path.join(tables_root, "sf0.001")


@pytest.fixture(scope="module")
def messages(spark, tables):
    return pp.full_messages(tb.read_log(spark, tables), tb.read_table(spark, tables, tb.ROUTES_TABLE)).collect()


def _test_time(m):
    date, time = m.MASTER.DATE or "", (m.MASTER.TIME or "").replace(" ", "")
    if re.fullmatch(r"\d{4}/\d\d/\d\d", date) and re.fullmatch(r"\d\d:\d\d:\d\d", time):
        try:
            return dt.datetime.strptime(f"{date} {time}", "%Y/%m/%d %H:%M:%S")
        except ValueError:
            return None
    return None


def _number(text):
    return float(text) if text is not None and re.match(NUMBER_PATTERN, text) else None


def _place(m):
    return _test_time(m), m.partition, m.offset


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_pass_rates_and_hourly_counts(spark, tables, messages):
    by_model, by_hour = defaultdict(Counter), defaultdict(Counter)
    for m in messages:
        by_model[m.MASTER.MODEL, m.MASTER.TESTCODE][m.MASTER.RESULT] += 1
        by_hour[m.MASTER.LOG_EQUIP_CODE, m.timestamp.replace(minute=0, second=0, microsecond=0)][m.MASTER.RESULT] += 1
    want = [(*k, c.total(), c["PASS"], c["FAIL"], c["PASS"] / c.total()) for k, c in by_model.items()]
    assert _rows(analytics.pass_rate_by_model(spark, tables)) == sorted(want, key=repr) and want
    assert _rows(analytics.station_hourly_counts(spark, tables)) == sorted(((*k, c.total(), c["FAIL"]) for k, c in by_hour.items()), key=repr)


def test_results_of_units(spark, tables, messages):
    units = defaultdict(list)
    for m in sorted((m for m in messages if _test_time(m) and m.MASTER.OCTA_CELL_ID is not None), key=_place):
        units[m.MASTER.OCTA_CELL_ID].append(m)
    latest = [(u, len(ms), ms[-1].MASTER.MODEL, ms[-1].MASTER.RESULT, ms[-1].MASTER.LOG_EQUIP_CODE, _test_time(ms[-1]), len(ms) > 1) for u, ms in units.items()]
    assert _rows(analytics.unit_latest_result(spark, tables)) == sorted(latest, key=repr) and latest
    models = defaultdict(list)
    for ms in units.values():
        models[ms[0].MASTER.MODEL].append((ms[0].MASTER.RESULT == "PASS", ms[-1].MASTER.RESULT == "PASS"))
    want = [(model, len(r), sum(f for f, _ in r), sum(e for _, e in r), sum(f for f, _ in r) / len(r)) for model, r in models.items()]
    assert _rows(analytics.unit_first_pass_yield(spark, tables)) == sorted(want, key=repr)


def test_retests_and_failures_of_items(spark, tables, messages):
    reports, failures = defaultdict(list), defaultdict(Counter)
    for m in messages:
        body = [d for d in m.DETAIL if d.INSP_DTL_SEQ != "0"]
        for item, n in Counter(d.Test_Conditions for d in body).items():
            reports[m.MASTER.TESTCODE, item].append(n)
        failures[m.MASTER.TESTCODE].update(d.Test_Conditions for d in body if d.IS_FINAL == "Y" and d.P_F == "F")
    want = [(*k, sum(n), len(n), sum(x > 1 for x in n), sum(x > 1 for x in n) / len(n)) for k, n in reports.items()]
    assert _rows(analytics.retest_rate_by_item(spark, tables)) == sorted(want, key=repr) and want
    top = [(code, rank, item, n) for code, c in failures.items()
           for rank, (item, n) in enumerate(sorted(c.items(), key=lambda x: (-x[1], x[0] is not None, x[0]))[:3], 1)]
    assert _rows(analytics.top_failing_items(spark, tables, top=3)) == sorted(top, key=repr)


def test_radio_bands(spark, tables, messages):
    bands = defaultdict(list)
    for m in messages:
        for d in m.DETAIL:
            if d.IS_FINAL == "Y" and d.RF_INFO is not None:
                direction = d.RF_INFO.get("direction")
                bands[d.RF_INFO.get("tech"), d.RF_INFO.get("band"), direction and direction.upper()].append(_number(d.Measured_Value))
    got = {tuple(r)[:3]: r for r in analytics.rf_band_stats(spark, tables).collect()}
    assert got.keys() == bands.keys() and got
    for key, values in bands.items():
        numbers = [v for v in values if v is not None]
        assert (got[key].rows, got[key].numeric) == (len(values), len(numbers))
        assert (got[key].min_value, got[key].max_value) == (min(numbers, default=None), max(numbers, default=None))
        assert not numbers or math.isclose(got[key].avg_value, sum(numbers) / len(numbers), rel_tol=1e-9, abs_tol=1e-9)


def test_late_reports_and_failure_streaks(spark, tables, messages):
    timed = sorted((m for m in messages if _test_time(m)), key=_place)
    late = [(m.topic, m.partition, m.offset, int((m.timestamp - _test_time(m)).total_seconds())) for m in timed]
    got = analytics.late_reports(spark, tables, threshold=60).select("topic", "partition", "offset", "lateness_seconds")
    assert _rows(got) == sorted((r for r in late if r[3] > 60), key=repr)
    stations = defaultdict(list)
    for m in timed:
        stations[m.MASTER.LOG_EQUIP_CODE].append(m.MASTER.RESULT == "FAIL")
    longest = {s: max(map(len, "".join("x" if f else " " for f in failed).split()), default=0) for s, failed in stations.items()}
    streaks = analytics.station_failure_streaks(spark, tables).select("LOG_EQUIP_CODE", "reports", "longest_streak")
    assert _rows(streaks) == sorted(((s, len(f), longest[s]) for s, f in stations.items()), key=repr)


def test_overflow_keys(spark, tables, messages):
    values = defaultdict(Counter)
    for m in messages:
        for key, value in (m.MASTER.ADDITIONAL_INFO or {}).items():
            values[key][value] += 1
    want = [(key, c.total(), len(c), min(c, key=lambda v: (-c[v], v))) for key, c in values.items()]
    assert _rows(analytics.overflow_key_catalog(spark, tables)) == sorted(want, key=repr) and want


def test_process_capability(spark, tables, messages):
    items = defaultdict(list)
    for m in messages:
        for d in m.DETAIL:
            row = [_number(x) for x in (d.Measured_Value, d.Lower_Limit, d.Upper_Limit)]
            if d.IS_FINAL == "Y" and d.INSP_DTL_SEQ != "0" and None not in row:
                items[m.MASTER.TESTCODE, d.Test_Conditions, *row[1:]].append(row[0])
    got = {tuple(r)[:4]: tuple(r)[4:] for r in analytics.process_capability(spark, tables).collect()}
    assert got.keys() == items.keys() and got
    for key, values in items.items():
        mean, sd = statistics.fmean(values), statistics.stdev(values) if len(values) > 1 else None
        cp, cpk = ((key[3] - key[2]) / (6 * sd), min(key[3] - mean, mean - key[2]) / (3 * sd)) if sd else (None, None)
        for a, b in zip(got[key], (len(values), mean, sd, cp, cpk), strict=True):
            assert a == b or math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)


@pytest.mark.parametrize("gap", [0, 60, 1800])
def test_station_sessions(spark, tables, messages, gap):
    stations, want = defaultdict(list), []
    for m in sorted((m for m in messages if _test_time(m)), key=_place):
        sessions, at = stations[m.MASTER.LOG_EQUIP_CODE], _test_time(m)
        idle = int((at - sessions[-1][1]).total_seconds()) if sessions else None
        if idle is None or idle > gap:
            sessions.append([at, at, 0, 0, idle])
        sessions[-1][1] = at
        sessions[-1][2] += 1
        sessions[-1][3] += m.MASTER.RESULT == "FAIL"
    want = [(station, *s) for station, sessions in stations.items() for s in sessions]
    assert _rows(analytics.station_sessions(spark, tables, gap)) == sorted(want, key=repr) and want


def test_overturned_failures(spark, tables, messages):
    resent = {(r.topic, r.partition, r.offset) for r in duplicate_resends(spark, tables).collect()}
    units, stations = defaultdict(list), defaultdict(Counter)
    for m in sorted((m for m in messages if _test_time(m) and m.MASTER.OCTA_CELL_ID), key=lambda m: (_test_time(m), m.topic, m.partition, m.offset)):
        if (m.topic, m.partition, m.offset) not in resent:
            units[m.MASTER.OCTA_CELL_ID, m.MASTER.TESTCODE].append(m.MASTER)
    for tests in units.values():
        for one, following in zip(tests, [*tests[1:], None], strict=True):
            if one.RESULT == "FAIL":
                passed = following is not None and following.RESULT == "PASS"
                stations[one.LOG_EQUIP_CODE].update(failures=1, retested=following is not None, overturned=passed,
                                                    elsewhere=passed and following.LOG_EQUIP_CODE != one.LOG_EQUIP_CODE)
    want = [(s, c["failures"], c["retested"], c["overturned"], c["elsewhere"], c["overturned"] / c["retested"] if c["retested"] else None) for s, c in stations.items()]
    assert _rows(analytics.overturned_failures(spark, tables)) == sorted(want, key=repr)
    assert sum(r[3] for r in want)
