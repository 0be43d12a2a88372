"""Write-side guarantees of loads, the full build, merges and the incremental summary."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from starmart.functions.calendar import date_key
from starmart.plans import changes, loads, marts
from starmart.plans.warehouse import TravelWarehouse
from starmart.sources.raw import read_declared
from starmart.sources.storage import NAMESPACE_CONF


@pytest.fixture()
def fresh_state(spark):
    """A separate state namespace for one test."""
    spark.conf.set(NAMESPACE_CONF, f"test-{uuid.uuid4().hex[:10]}")
    yield
    spark.conf.unset(NAMESPACE_CONF)


def _copy_source(sf_small) -> str:
    folder = tempfile.mkdtemp(prefix="source-copy-")
    for name in os.listdir(sf_small):
        if name.endswith(".parquet"):
            src = os.path.join(sf_small, name)
            dst = os.path.join(folder, name)
            (shutil.copytree if os.path.isdir(src) else shutil.copyfile)(src, dst)
    return folder


def test_full_refresh_fails_before_writing_when_a_table_is_missing(spark, sf_small, fresh_state):
    src = _copy_source(sf_small)
    os.remove(os.path.join(src, "hotel_bookings.parquet"))
    with pytest.raises(FileNotFoundError):
        loads.full_refresh_load(spark, src)
    raw_root = f"{TravelWarehouse(spark, src).state_root}/raw"
    assert not os.path.exists(raw_root.replace("file:", ""))


def test_full_refresh_copies_rows_unchanged(spark, sf_small, fresh_state):
    audit = {r.table_name: r.row_count for r in loads.full_refresh_load(spark, sf_small).collect()}
    w = TravelWarehouse(spark, sf_small)
    for name, n in audit.items():
        assert n == w.raw.table(name).count()


def test_replace_takes_the_input_schema(spark, sf_small, fresh_state):
    rows = {r.table_name: (r.row_count, r.column_count) for r in loads.replace_booking_tables(spark, sf_small).collect()}
    w = TravelWarehouse(spark, sf_small)
    assert rows == {
        "flight_bookings": (w.raw.flight_bookings.count(), 13),
        "hotel_bookings": (w.raw.hotel_bookings.count(), 7),
    }


def test_failed_build_leaves_previous_marts_readable(spark, sf_small, fresh_state):
    src = _copy_source(sf_small)
    run_id, counts = marts.build_warehouse(spark, src, run_quality=False)
    before = {name: df.count() for name, df in marts.stored_marts(spark, src).items()}
    assert before == counts
    assert before["fct_flight_booking"] == TravelWarehouse(spark, src).raw.flight_bookings.count()
    os.remove(os.path.join(src, "flight_bookings.parquet"))
    with pytest.raises(Exception):
        marts.build_warehouse(spark, src, run_quality=False)
    after = {name: df.count() for name, df in marts.stored_marts(spark, src).items()}
    assert after == before


def test_merge_rerun_changes_nothing(spark, sf_small, fresh_state):
    first = changes.merge_flight_booking_changes(spark, sf_small)
    second = changes.merge_flight_booking_changes(spark, sf_small)
    assert first.count() == second.count()
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0


def test_incremental_refresh_handles_emptied_dates(spark, sf_small, fresh_state):
    feed = changes.ChangeFeed(spark, sf_small)
    table = tempfile.mkdtemp(prefix="summary-") + "/summary"
    changes.append_summary(feed.w.fct_daily_booking_summary, table, 0)
    files = {f: os.path.getmtime(f) for f in glob.glob(f"{table}/**/*.parquet", recursive=True)}
    # Every line of 2024 and every line without a date goes.
    gone = F.col("departure_date").isNull() | (F.year("departure_date") == 2024)
    dates = feed.base.where(gone).select(date_key("departure_date").alias("date_key")).distinct()
    merged = feed.base.where(~gone)
    changes.refresh_daily_summary(spark, table, merged, dates, 1)
    got = changes.current_summary(spark, table)
    before = feed.w.fct_daily_booking_summary.select(*got.columns)
    flight = F.col("service_type_key") == changes.FLIGHT_SERVICE_KEY
    lost = flight & (F.col("date_key").isNull() | F.floor(F.col("date_key") / 10000).eqNullSafe(2024))
    expected = before.where(~lost)
    assert before.where(lost).count() > 0
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert all(os.path.getmtime(f) == t for f, t in files.items())


def test_incremental_summary_of_empty_tables(spark, sf_small, fresh_state):
    feed = changes.ChangeFeed(spark, sf_small)
    table = tempfile.mkdtemp(prefix="summary-") + "/summary"
    changes.append_summary(feed.w.fct_daily_booking_summary.limit(0), table, 0)
    assert changes.current_summary(spark, table).count() == 0


def test_missing_column_fails_by_name(spark, sf_small, tmp_path):
    spark.read.parquet(f"{sf_small}/airlines.parquet").drop("alias").write.parquet(f"{tmp_path}/airlines.parquet")
    with pytest.raises(ValueError, match="airlines lacks the columns alias"):
        read_declared(spark, f"{tmp_path}/airlines.parquet", "airlines")


def test_replace_keeps_the_schema_of_the_input(spark, sf_small, tmp_path, fresh_state):
    for name in ("flight_bookings", "hotel_bookings"):
        rows = spark.read.parquet(f"{sf_small}/{name}.parquet")
        rows.withColumn("price", F.col("price").cast("string")).withColumn("extra", F.lit(1)).write.parquet(f"{tmp_path}/{name}.parquet")
    counts = {r.table_name: r.column_count for r in loads.replace_booking_tables(spark, str(tmp_path)).collect()}
    assert counts == {"flight_bookings": 14, "hotel_bookings": 8}


def test_second_build_gives_the_same_marts(spark, sf_small, fresh_state):
    marts.build_warehouse(spark, sf_small, run_quality=False)
    first = {name: df.collect() for name, df in marts.stored_marts(spark, sf_small).items()}
    marts.build_warehouse(spark, sf_small, run_quality=False)
    second = marts.stored_marts(spark, sf_small)
    for name, rows in first.items():
        again = second[name].collect()
        assert sorted(map(repr, rows)) == sorted(map(repr, again)), name
