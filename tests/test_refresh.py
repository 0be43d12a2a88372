"""A refresh of the marts against a full build over the same arrivals."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.operators.changes import count_changed_rows
from starmart.operators.joins import possibly_among
from starmart.plans import refresh
from starmart.plans.changes import ChangeFeed
from starmart.plans.marts import MART_NAMES, build_marts, current_marts
from starmart.plans.warehouse import TravelWarehouse


def _differences(before, after):
    return tuple(count_changed_rows(before, after).first())


def _start(spark, source, root):
    raw = TravelWarehouse(spark, source).raw
    earlier = {name: refresh.without_latest(raw.table(name)) for name in ("customer_extracts", "hotel_extracts")}
    build_marts(TravelWarehouse(spark, source, f"{root}/refreshed", earlier), run_quality=False)
    return TravelWarehouse(spark, source, f"{root}/refreshed")


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_refresh_equals_a_full_build(spark, request, tmp_path, folder):
    source = request.getfixturevalue(folder)
    w = _start(spark, source, tmp_path)
    before = current_marts(w)
    report = {r.table_name: r for r in refresh.refresh_marts(w).collect()}
    after = current_marts(w)
    merged = {"flight_bookings": ChangeFeed(spark, source).merged()}
    full = TravelWarehouse(spark, source, f"{tmp_path}/full", merged)
    build_marts(full, run_quality=False)
    expected = current_marts(full)
    assert list(report) == MART_NAMES
    for name in MART_NAMES:
        assert after[name].columns == expected[name].columns
        assert _differences(after[name], expected[name]) == (0, 0), name
        removed, added = _differences(before[name], after[name])
        assert report[name][1:] == (before[name].count(), removed, added, after[name].count()), name
    assert report["fct_flight_booking"].rows_added > 0 and report["dim_customer"].rows_added > 0
    again = refresh.refresh_marts(TravelWarehouse(spark, source, f"{tmp_path}/refreshed")).collect()
    assert all((r.rows_removed, r.rows_added, r.row_count) == (0, 0, report[r.table_name].row_count) for r in again)


def test_failed_refresh_leaves_the_marts_and_can_be_repeated(spark, sf_small, tmp_path, monkeypatch):
    w = _start(spark, sf_small, tmp_path)
    before = {name: df.count() for name, df in current_marts(w).items()}

    def stop(*_):
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as patched:
        patched.setattr(refresh, "count_changed_rows", stop)
        with pytest.raises(RuntimeError):
            refresh.refresh_marts(w)
    assert {name: df.count() for name, df in current_marts(w).items()} == before
    report = refresh.refresh_marts(TravelWarehouse(spark, sf_small, f"{tmp_path}/refreshed")).collect()
    assert {r.table_name: r.rows_before for r in report} == before
    assert sum(r.rows_added for r in report) > 0


def test_repeated_and_null_rows_count_by_their_number(spark):
    before = spark.createDataFrame([(1, None), (1, None), (2, "a"), (None, None)], "id long, value string")
    after = spark.createDataFrame([(1, None), (2, "b"), (None, None), (None, None)], "id long, value string")
    assert _differences(before, after) == (2, 2)
    assert _differences(before.where(F.lit(False)), after) == (0, 4)
    assert _differences(before.where(F.lit(False)), after.where(F.lit(False))) == (0, 0)


def test_rows_without_a_match_are_told_apart_without_a_shuffle(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") > 0, F.md5(F.col("id").cast("string"))).alias("key"), "id")
    keys = rows.where("id % 10 = 1").select("key")
    marked = possibly_among(rows, "key", keys, "near")
    assert marked.where("near and id % 10 = 1").count() == 2_000
    assert marked.count() == 20_000 and marked.where("near is null").count() == 0
    assert marked.where("near and id % 10 <> 1").count() < 1_800
    assert "SortMergeJoin" not in marked._jdf.queryExecution().toString()
