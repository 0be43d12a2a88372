"""Results must not depend on the join strategy Spark picks, nor lose rows or amounts."""

from __future__ import annotations

import pytest

from starmart.operators import graph, joins
from starmart.plans import changes, marts, quality, reports, warehouse
from starmart.plans.warehouse import TravelWarehouse
from tests.oracle import duck

SHUFFLE_JOBS = {
    "fct_flight_booking": marts.fct_flight_booking,
    "fct_hotel_booking": marts.fct_hotel_booking,
    "airline_performance": reports.airline_performance,
    "popular_routes": reports.popular_routes,
    "customer_country_segments": reports.customer_country_segments,
    "hotel_monthly_trend": reports.hotel_monthly_trend,
    "customer_demographics": reports.customer_demographics,
    "monthly_booking_summary": marts.monthly_booking_summary,
    "incremental_daily_summary": changes.incremental_daily_summary,
}


@pytest.fixture()
def no_broadcast(spark, monkeypatch):
    """Every join planned as a shuffle join, as for dimensions too large to broadcast."""
    for module, name in [
        (joins, "BROADCAST_MAX_ROWS"),
        (warehouse, "REFERENCE_DIM_MAX_ROWS"),
        (graph, "EDGE_BROADCAST_MAX_ROWS"),
        (changes, "TOUCHED_DATES_MAX_ROWS"),
    ]:
        monkeypatch.setattr(module, name, -1)
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    yield
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_rows_and_amounts_are_conserved(spark, sf_medium):
    w = TravelWarehouse(spark, sf_medium)
    con = duck(sf_medium)
    lines, line_amount = con.execute("select count(*), sum(coalesce(price, 0)) from flight_bookings").fetchone()
    stays, stay_amount = con.execute("select count(*), sum(coalesce(price, 0)) from hotel_bookings").fetchone()
    fact = w.fct_flight_booking.agg({"booking_count": "sum", "booking_amount": "sum", "*": "count"}).first()
    assert fact["count(1)"] == lines and fact["sum(booking_count)"] == lines
    assert float(fact["sum(booking_amount)"]) == line_amount
    hotel = w.fct_hotel_booking.agg({"booking_amount": "sum", "*": "count"}).first()
    assert hotel["count(1)"] == stays and float(hotel["sum(booking_amount)"]) == stay_amount
    summary = w.fct_daily_booking_summary.agg({"total_bookings": "sum", "total_booking_amount": "sum"}).first()
    assert summary["sum(total_bookings)"] == lines + stays
    assert float(summary["sum(total_booking_amount)"]) == line_amount + stay_amount
    by_service = {r.service_type_name: (r.total_bookings, float(r.total_booking_amount))
                  for r in reports.bookings_by_service(spark, sf_medium).collect()}
    assert by_service == {"flight": (lines, line_amount), "hotel": (stays, stay_amount)}


def test_declared_keys_are_counted_in_small_parts(spark, sf_medium, monkeypatch):
    """A task keeps every key it gets in memory, so its part must not grow with the table."""
    sizes = ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes")
    given = [spark.conf.get(size) for size in sizes]
    whole = quality.raw_constraint_violations(spark, sf_medium)
    assert [int(whole.sparkSession.conf.get(size)) for size in sizes] == [quality.KEY_PART_BYTES] * 2
    monkeypatch.setattr(quality, "KEY_PART_BYTES", 50_000)
    parted = quality.raw_constraint_violations(spark, sf_medium)
    assert parted.sparkSession.read.parquet(f"{sf_medium}/flight_bookings.parquet").rdd.getNumPartitions() > 8
    assert sorted(parted.collect()) == sorted(whole.collect())
    assert [spark.conf.get(size) for size in sizes] == given
