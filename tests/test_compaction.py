"""Small lake files are merged without changing a row."""

from __future__ import annotations

import pytest

from reportflow.jobs import topics
from reportflow.sources import lake

DAY = 86400


def _rows(spark, root):
    return sorted(lake.read(spark, root).collect(), key=repr)


@pytest.fixture()
def small_files(spark, tmp_path):
    """Three days with 23, 1 and 40 records in files of up to three, one record of them twice and some without a time."""
    root = str(tmp_path / "lake")
    rows = spark.range(64).selectExpr("'t' as topic", "0 as partition", "id as offset", "map('k', id, '', null) as more", "nullif(cast(id % 3 as string), '0') as text",
                                      f"timestamp_seconds(1772409600 + {DAY} * case when id < 23 then 0 when id = 23 then 1 else 2 end) as timestamp")
    undated = spark.range(100, 105).selectExpr("'t' as topic", "0 as partition", "id as offset", "null as more", "'' as text", "cast(null as timestamp) as timestamp")
    lake.land(rows.union(rows.where("offset = 5")).union(undated).repartition(4), root, max_records=3)
    return root


@pytest.mark.parametrize("most", [10, 7, 1000])
def test_merging_keeps_rows_and_fills_files(spark, small_files, tmp_path, most):
    before = _rows(spark, small_files)
    report = topics.compact_summary_lake(spark, small_files, max_records=most).collect()
    days = {(r.year, r.month, r.day): r for r in report}
    assert {k: r.records for k, r in days.items()} == {(2026, 3, 2): 24, (2026, 3, 3): 1, (2026, 3, 4): 40, (None, None, None): 5}
    assert all(r.files_after == -(-r.records // most) <= r.files_before for r in report)
    new = report[0].lake
    assert new != small_files and _rows(spark, new) == before == _rows(spark, small_files)
    assert max(f.records for f in lake.files(spark, new).collect()) <= most
    assert lake.compact(spark, new, str(tmp_path / "again"), most) == new
    more = topics.compact_summary_lake(spark, new, max_records=most).collect()
    assert all(r.files_before == r.files_after for r in more)


def test_a_merged_lake_takes_new_records(spark, small_files, tmp_path):
    new = lake.compact(spark, small_files, str(tmp_path / "merged"))
    rows = lake.read(spark, new).drop(*lake.PARTITION_COLUMNS)
    later = rows.where("offset = 3").selectExpr("topic", "partition", "offset + 500 as offset", "more", "text", "timestamp")
    lake.land(rows.union(later), new)
    assert lake.read(spark, new).count() == lake.read(spark, small_files).count() + 1


def test_changed_rows_are_refused(spark, small_files, tmp_path, monkeypatch):
    held = lake._contents
    monkeypatch.setattr(lake, "_contents", lambda spark, root: held(spark, root) | ({"lost": 1} if root == small_files else {}))
    with pytest.raises(RuntimeError):
        lake.compact(spark, small_files, str(tmp_path / "merged"))
