"""Physical-plan properties of the core jobs, read from ``explain`` output."""

from __future__ import annotations

import pytest

from starmart.plans import changes, marts, quality, reports
from starmart.plans.warehouse import TravelWarehouse

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


JOBS = {
    "fct_flight_booking": lambda s, d: TravelWarehouse(s, d).fct_flight_booking,
    "fct_hotel_booking": lambda s, d: TravelWarehouse(s, d).fct_hotel_booking,
    "fct_daily_booking_summary": lambda s, d: TravelWarehouse(s, d).fct_daily_booking_summary,
    "airline_performance": reports.airline_performance,
    "hotel_performance": reports.hotel_performance,
    "popular_routes": reports.popular_routes,
    "customer_country_segments": reports.customer_country_segments,
    "customer_demographics": reports.customer_demographics,
    "merged_lines": lambda s, d: changes.ChangeFeed(s, d).merged(),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_cartesian_or_python_in_core_jobs(spark, sf_small, capsys, name):
    text = plan_text(JOBS[name](spark, sf_small), capsys)
    for node in FORBIDDEN:
        assert node not in text, f"{name} plans {node}"


def test_references_are_counted_before_they_are_shuffled(spark, sf_small, capsys):
    """A join with the masters would be moved below the count, and every booking row be sorted."""
    assert "Join" not in plan_text(quality.check_relationships(spark, sf_small), capsys)


def test_violations_are_summed_before_they_meet_their_constraint(spark, sf_small, capsys):
    """Otherwise all keys of a table go to the one task of their constraint."""
    text = plan_text(quality.raw_constraint_violations(spark, sf_small), capsys)
    assert text.index("Join") < text.index("HashAggregate")


def test_report_reads_only_needed_columns(spark, sf_small, capsys):
    text = plan_text(reports.airline_performance(spark, sf_small), capsys)
    assert "ReadSchema: struct<airline_id:bigint,price:int>" in text


def test_customer_report_aggregates_before_joining_customers(spark, sf_small, capsys):
    text = plan_text(reports.customer_country_segments(spark, sf_small), capsys)
    scan = text.index("flight_bookings.parquet")
    assert "ReadSchema: struct<customer_id:bigint,price:int>" in text[scan:]
    assert "partial_count" in text


def test_constraints_are_counted_in_one_pass_per_booking_table(spark, sf_small, capsys):
    text = plan_text(quality.raw_constraint_violations(spark, sf_small), capsys)
    for table in ("flight_bookings", "hotel_bookings"):
        assert text.count(f"/{table}.parquet]") == 1


def test_previews_choose_their_rows_before_looking_up_keys(spark, sf_small, capsys):
    text = plan_text(marts.preview_flight_facts(spark, sf_small), capsys)
    first = text.split("\n\n")[0]
    assert first.rindex("TakeOrderedAndProject") > first.index("Join")


def test_month_filter_is_pushed_to_the_scan(spark, sf_small, capsys):
    text = plan_text(reports.average_ticket_price(spark, sf_small), capsys)
    assert "PushedFilters: [IsNotNull(price), IsNotNull(departure_date)]" in text


def test_rows_without_an_id_are_split_over_tasks(spark):
    from pyspark.sql import functions as F

    from starmart.operators.joins import lookup_key

    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.shuffle.partitions": "8",
    }
    saved = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        # A made-up fact where most rows carry no customer id.
        fact = spark.range(0, 200_000, numPartitions=8).select(
            F.when(F.col("id") % 10 == 0, F.col("id") % 5000).alias("customer_id"), "id"
        )
        keys = spark.range(0, 5000).select(F.col("id").alias("customer_id"), F.md5(F.col("id").cast("string")).alias("k"))
        out = lookup_key(fact, keys, "customer_id", "customer_key", "unknown")
        without = out.where((F.col("customer_key") == "unknown") | (F.col("id") < 0)).groupBy(F.spark_partition_id()).count().collect()
        assert sum(r["count"] for r in without) == 180_000
        assert len(without) > 1
    finally:
        for k, v in saved.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
