"""Price and return estimates: better than means, blind to later bookings, defined for every row."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from starmart.plans import analytics
from starmart.plans.warehouse import TravelWarehouse

CUTOFF = date(2025, 1, 1)


def _errors(lines, estimates):
    """Mean absolute error of the estimates and of the mean earlier price per class."""
    kind = F.lower(F.trim("travel_class"))
    earlier = lines.where((F.col("departure_date") < F.lit(CUTOFF)) & F.col("price").isNotNull())
    means = earlier.where(kind != "").groupBy(kind.alias("kind")).agg(F.avg("price").alias("mean"))
    overall = earlier.agg(F.avg("price")).first()[0]
    later = lines.where((F.col("departure_date") >= F.lit(CUTOFF)) & F.col("price").isNotNull()).withColumn("kind", kind)
    baseline = later.join(means, "kind", "left").agg(F.avg(F.abs(F.col("price") - F.coalesce("mean", F.lit(overall)))))
    return estimates.agg(F.avg(F.abs(F.col("price") - F.col("predicted_price")))).first()[0], baseline.first()[0]


@pytest.mark.parametrize("folder", ["sf_small", "sf_medium", "odd_dir"])
def test_estimates_beat_class_means(spark, request, folder):
    source = request.getfixturevalue(folder)
    lines = TravelWarehouse(spark, source).raw.flight_bookings
    estimates = analytics.ticket_price_estimates(spark, source)
    error, baseline = _errors(lines, estimates)
    assert error <= 0.9 * baseline
    later = lines.where(F.col("departure_date") >= F.lit(CUTOFF)).select(*estimates.columns[:-1])
    given = estimates.drop("predicted_price")
    assert given.exceptAll(later).count() == 0 and later.exceptAll(given).count() == 0
    assert estimates.where("predicted_price is null or predicted_price < 0 or isnan(predicted_price)").count() == 0


def test_later_prices_change_no_estimate(spark, sf_small, tmp_path):
    lines = TravelWarehouse(spark, sf_small).raw.flight_bookings
    later = F.col("departure_date") >= F.lit(CUTOFF)
    changed = lines.withColumn("price", F.when(later, F.lit(1_000_000)).otherwise(F.col("price")))
    changed.coalesce(1).write.parquet(f"{tmp_path}/flight_bookings.parquet")
    before = analytics.ticket_price_estimates(spark, sf_small).drop("price")
    after = analytics.ticket_price_estimates(spark, str(tmp_path)).drop("price")
    assert before.exceptAll(after).count() == 0 and before.count() == after.count()


def test_few_or_no_earlier_prices(spark, sf_small, tmp_path):
    lines = TravelWarehouse(spark, sf_small).raw.flight_bookings
    first = lines.where("price > 0").agg(F.min("departure_date")).first()[0]
    assert {r[0] for r in analytics.ticket_price_estimates(spark, sf_small, date(1990, 1, 1)).select("predicted_price").distinct().collect()} == {0.0}
    one_day = F.col("departure_date") == F.lit(first)
    lines.where(one_day | (F.col("departure_date") >= F.lit(CUTOFF))).write.parquet(f"{tmp_path}/flight_bookings.parquet")
    low, high = lines.where(one_day).agg(F.min("price"), F.max("price")).first()
    few = analytics.ticket_price_estimates(spark, str(tmp_path))
    assert few.where(f"predicted_price between {low} and {high}").count() == few.count() > 0


@pytest.mark.parametrize("text, minutes", [("2h 05m", 125), ("16h", 960), ("45m", 45), ("", None), ("soon", None), (None, None), ("99999999999h", 9999 * 60)])
def test_flight_minutes(spark, text, minutes):
    row = spark.createDataFrame([(text,)], "d string").select(analytics.flight_minutes(F.col("d"))).first()
    assert row[0] == minutes


def _travel(spark, source):
    raw = TravelWarehouse(spark, source).raw
    flights = raw.flight_bookings.select("customer_id", F.col("departure_date").alias("day"))
    return flights.unionAll(raw.hotel_bookings.select("customer_id", "check_in_date")).where("customer_id is not null and day is not null")


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
@pytest.mark.parametrize("cutoff", [CUTOFF, date(2023, 7, 1)])
def test_return_estimates_beat_the_mean_outcome(spark, request, folder, cutoff):
    source = request.getfixturevalue(folder)
    rows = analytics.customer_return_estimates(spark, source, cutoff).collect()
    travel = _travel(spark, source)
    known = {r[0] for r in travel.where(F.col("day") < F.lit(cutoff)).select("customer_id").distinct().collect()}
    soon = travel.where((F.col("day") >= F.lit(cutoff)) & (F.col("day") < F.lit(cutoff + timedelta(days=90))))
    back = {r[0] for r in soon.select("customer_id").distinct().collect()}
    assert len(rows) == len(known) and {r.customer_id for r in rows} == known
    assert all(0 <= r.return_probability <= 1 for r in rows)
    mean = len(back & known) / len(known)
    error = sum((r.return_probability - (r.customer_id in back)) ** 2 for r in rows) / len(rows)
    assert error <= 0.97 * mean * (1 - mean)


def test_later_bookings_change_no_return_estimate(spark, sf_small, tmp_path):
    raw = TravelWarehouse(spark, sf_small).raw
    for table, day in (("flight_bookings", "departure_date"), ("hotel_bookings", "check_in_date")):
        rows = getattr(raw, table)
        later = rows.where(F.col(day) >= F.lit(CUTOFF)).withColumn("customer_id", F.lit(1).cast("long"))
        rows.where(F.col(day) < F.lit(CUTOFF)).unionAll(later).repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    before, after = (sorted(analytics.customer_return_estimates(spark, s).collect()) for s in (sf_small, str(tmp_path)))
    assert before == after and before


def test_return_estimates_without_anything_to_learn(spark, sf_small):
    assert analytics.customer_return_estimates(spark, sf_small, date(1990, 1, 1)).count() == 0
    first = _travel(spark, sf_small).agg(F.min("day")).first()[0]
    rows = analytics.customer_return_estimates(spark, sf_small, first + timedelta(days=1)).collect()
    assert rows and {r.return_probability for r in rows} == {0.5}
