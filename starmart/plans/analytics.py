"""Analytic jobs beyond the fixed reports: sketches, route network, segments, forecast."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import year_month
from starmart.functions.text import clean_text
from starmart.operators.estimates import (
    category_features,
    estimated,
    estimated_chance,
    magnitude,
    number_features,
    season_features,
)
from starmart.operators.graph import hop_distances
from starmart.operators.sketches import approx_distinct, approx_quantiles, frequent_items
from starmart.plans.warehouse import MONEY, TravelWarehouse
from starmart.session import storage_root

# Routes reported by the approximate top-routes job.
TOP_ROUTES = 100
# Quantile cut points of the segment scores (quintiles).
SCORE_CUTS = [0.2, 0.4, 0.6, 0.8]
# Days forecast after the last booked date.
FORECAST_DAYS = 28
# First departure date whose ticket prices are estimated; earlier ones are learned from.
ESTIMATES_FROM = date(2025, 1, 1)
# Days within which a customer should travel again.
RETURN_DAYS = 90
# Earlier periods of that length from which returning is learned; at 90 days they span a year.
PAST_PERIODS = 4


def approx_distinct_customers_by_airline_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers per airline and departure month (HLL sketches)."""
    lines = TravelWarehouse(spark, source_dir).raw.flight_bookings.where(
        F.col("customer_id").isNotNull() & F.col("airline_id").isNotNull() & F.col("departure_date").isNotNull()
    )
    return lines.groupBy("airline_id", year_month("departure_date").alias("year_month")).agg(
        approx_distinct("customer_id").cast("bigint").alias("distinct_customers")
    )


def approx_price_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile price per staged travel class and year."""
    lines = TravelWarehouse(spark, source_dir).stg_flight_bookings.where(
        F.col("price").isNotNull() & F.col("departure_date").isNotNull()
    )
    q = approx_quantiles(F.col("price").cast("double"), [0.5, 0.9])
    return (
        lines.groupBy("travel_class", F.year("departure_date").cast("int").alias("departure_year"))
        .agg(F.count(F.lit(1)).alias("priced_lines"), q.alias("q"))
        .select(
            "travel_class",
            "departure_year",
            "priced_lines",
            F.col("q")[0].cast("double").alias("p50_price"),
            F.col("q")[1].cast("double").alias("p90_price"),
        )
    )


def approx_top_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hundred most booked directed airport pairs, with counts from a frequent-items sketch."""
    lines = TravelWarehouse(spark, source_dir).raw.flight_bookings.where(
        F.col("airport_src").isNotNull() & F.col("airport_dst").isNotNull()
    )
    storage_root(spark)
    top = frequent_items(lines, ["airport_src", "airport_dst"], TOP_ROUTES)
    return top.select("airport_src", "airport_dst", F.col("count").cast("bigint").alias("bookings"))


def airport_reachability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fewest booked flights from each airport to each airport reachable from it."""
    lines = TravelWarehouse(spark, source_dir).raw.flight_bookings
    return hop_distances(lines, "airport_src", "airport_dst").select(
        "origin", "destination", "min_legs"
    )


def _score(value: F.Column, cuts: list, higher_is_better: bool = True) -> F.Column:
    """1..len(cuts)+1 by how many cut points ``value`` passes; NULL scores lowest."""
    passed = sum((F.when(value > F.lit(c), 1).otherwise(0) for c in cuts), F.lit(0))
    score = passed + 1 if higher_is_better else F.lit(len(cuts) + 1) - passed
    return F.when(value.isNull(), F.lit(1)).otherwise(score).cast("int")


def customer_behaviour(w: TravelWarehouse) -> DataFrame:
    """Per customer id: bookings and amounts per service and the latest service date."""
    flights = w.stg_flight_bookings.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        F.lit(1).alias("flight"),
        F.lit(0).alias("hotel"),
        F.coalesce("price", F.lit(0)).alias("amount"),
        F.col("departure_date").alias("service_date"),
    )
    stays = w.stg_hotel_bookings.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        F.lit(0).alias("flight"),
        F.lit(1).alias("hotel"),
        F.coalesce("price", F.lit(0)).alias("amount"),
        F.col("check_in_date").alias("service_date"),
    )
    return (
        flights.unionByName(stays)
        .groupBy("customer_id")
        .agg(
            F.sum("flight").cast("bigint").alias("flight_bookings"),
            F.sum("hotel").cast("bigint").alias("hotel_bookings"),
            F.count(F.lit(1)).alias("total_bookings"),
            F.sum("amount").cast(MONEY).alias("total_amount"),
            F.max("service_date").alias("last_service_date"),
        )
    )


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary segments of every booking customer.

    Scores 1-5 come from the quintiles of each measure over all customers (one
    approximate-quantile aggregate; the twelve cut points are the only values read
    back to the driver).  Recency counts days before the last service date in the
    data.  Segments follow the usual RFM rules.
    """
    w = TravelWarehouse(spark, source_dir)
    behaviour = customer_behaviour(w)
    last_day = behaviour.agg(F.max("last_service_date")).first()[0] or date(1970, 1, 1)
    scored = behaviour.withColumn(
        "recency_days", F.datediff(F.lit(last_day), F.col("last_service_date"))
    )
    cuts = scored.agg(
        F.percentile_approx("recency_days", SCORE_CUTS, 10_000).alias("r"),
        F.percentile_approx("total_bookings", SCORE_CUTS, 10_000).alias("f"),
        F.percentile_approx(F.col("total_amount").cast("double"), SCORE_CUTS, 10_000).alias("m"),
    ).first()
    r = _score(F.col("recency_days"), list(cuts["r"] or []), higher_is_better=False)
    f = _score(F.col("total_bookings"), list(cuts["f"] or []))
    m = _score(F.col("total_amount").cast("double"), list(cuts["m"] or []))
    scored = scored.withColumns({"r_score": r, "f_score": f, "m_score": m})
    R, Fq, M = F.col("r_score"), F.col("f_score"), F.col("m_score")
    segment = (
        F.when((R >= 4) & (Fq >= 4) & (M >= 4), "champions")
        .when((R >= 3) & (Fq >= 3), "loyal")
        .when((R >= 4) & (Fq <= 2), "new")
        .when((R <= 2) & (Fq >= 3), "at_risk")
        .when((R <= 2) & (Fq <= 2), "hibernating")
        .otherwise("needs_attention")
    )
    return scored.select(
        "customer_id",
        "flight_bookings",
        "hotel_bookings",
        "total_bookings",
        "total_amount",
        "last_service_date",
        "recency_days",
        "r_score",
        "f_score",
        "m_score",
        segment.alias("segment"),
        ((F.col("flight_bookings") > 0) & (F.col("hotel_bookings") > 0)).alias("uses_both_services"),
    )


def daily_service_counts(w: TravelWarehouse) -> DataFrame:
    """(service_type_name, service_date, bookings, amount) from the staged bookings."""
    flights = w.stg_flight_bookings.select(
        F.lit("flight").alias("service_type_name"),
        F.col("departure_date").alias("service_date"),
        F.coalesce("price", F.lit(0)).alias("amount"),
    )
    stays = w.stg_hotel_bookings.select(
        F.lit("hotel").alias("service_type_name"),
        F.col("check_in_date").alias("service_date"),
        F.coalesce("price", F.lit(0)).alias("amount"),
    )
    return (
        flights.unionByName(stays)
        .where(F.col("service_date").isNotNull())
        .groupBy("service_type_name", "service_date")
        .agg(F.count(F.lit(1)).alias("bookings"), F.sum("amount").alias("amount"))
    )


def forecast_daily_bookings(
    daily: DataFrame, cutoff: date, horizon: int = FORECAST_DAYS
) -> DataFrame:
    """Seasonal forecast of daily bookings per service for the ``horizon`` days after ``cutoff``.

    Each weekday's forecast is its mean over all days up to ``cutoff`` (days without
    bookings count as 0), scaled by the ratio of the most recent four weeks to the
    history's mean.  The interval is the forecast plus or minus 1.96 standard deviations of
    that weekday's history, scaled alike.
    """
    daily = daily.where(F.col("service_date") <= F.lit(cutoff))
    first = daily.agg(F.min("service_date")).first()[0] or cutoff
    start = F.lit(first)
    services = daily.select("service_type_name").distinct()
    spine = services.select(
        "service_type_name",
        F.explode(F.sequence(start, F.lit(cutoff))).alias("service_date"),
    )
    hist = (
        spine.join(daily, ["service_type_name", "service_date"], "left")
        .select(
            "service_type_name",
            "service_date",
            F.coalesce("bookings", F.lit(0)).cast("double").alias("bookings"),
            F.coalesce("amount", F.lit(0)).cast("double").alias("amount"),
            F.dayofweek("service_date").alias("dow"),
            (F.col("service_date") > F.date_sub(F.lit(cutoff), 28)).alias("recent"),
        )
    )
    level = hist.groupBy("service_type_name").agg(
        F.avg("bookings").alias("mean_all"),
        F.avg(F.when(F.col("recent"), F.col("bookings"))).alias("mean_recent"),
        (F.sum("amount") / F.greatest(F.sum("bookings"), F.lit(1.0))).alias("amount_per_booking"),
    ).select(
        "service_type_name",
        "amount_per_booking",
        F.when(F.col("mean_all") > 0, F.col("mean_recent") / F.col("mean_all"))
        .otherwise(F.lit(1.0))
        .alias("trend"),
    )
    profile = hist.groupBy("service_type_name", "dow").agg(
        F.avg("bookings").alias("mean"), F.coalesce(F.stddev_samp("bookings"), F.lit(0.0)).alias("sd")
    )
    future = services.select(
        "service_type_name",
        F.explode(F.sequence(F.date_add(F.lit(cutoff), 1), F.date_add(F.lit(cutoff), horizon))).alias("forecast_date"),
    ).withColumn("dow", F.dayofweek("forecast_date"))
    f = future.join(profile, ["service_type_name", "dow"], "left").join(level, "service_type_name", "left")
    point = F.coalesce(F.col("mean"), F.lit(0.0)) * F.coalesce(F.col("trend"), F.lit(1.0))
    spread = 1.96 * F.coalesce(F.col("sd"), F.lit(0.0)) * F.coalesce(F.col("trend"), F.lit(1.0))
    return f.select(
        "service_type_name",
        "forecast_date",
        F.date_format("forecast_date", "EEEE").alias("day_of_week"),
        point.alias("forecast_bookings"),
        F.greatest(point - spread, F.lit(0.0)).alias("lower_bookings"),
        (point + spread).alias("upper_bookings"),
        (point * F.coalesce(F.col("amount_per_booking"), F.lit(0.0))).cast(MONEY).alias("forecast_amount"),
    )


def booking_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily flight and hotel booking forecast for the days after the last booked date."""
    w = TravelWarehouse(spark, source_dir)
    storage_root(spark)
    daily = daily_service_counts(w).checkpoint()
    last = daily.agg(F.max("service_date")).first()[0]
    if last is None:
        last = date(1970, 1, 1)
    return forecast_daily_bookings(daily, last)


def flight_minutes(duration: Column) -> Column:
    """Minutes of a flight duration such as ``2h 05m``; NULL if it has neither hours nor minutes."""
    hours, minutes = (F.regexp_extract(duration, f"(\\d{{1,4}})\\s*{unit}", 1) for unit in "hm")
    parts = [F.when(part != "", part.cast("int")) for part in (hours, minutes)]
    return F.when(F.coalesce(*parts).isNotNull(), F.coalesce(parts[0], F.lit(0)) * 60 + F.coalesce(parts[1], F.lit(0)))


def ticket_price_estimates(spark: SparkSession, source_dir: str, cutoff: date = ESTIMATES_FROM) -> DataFrame:
    """What each flight ticket from ``cutoff`` on should cost, judging by tickets for earlier flights.

    Every line departing on or after ``cutoff`` has an estimate, also one without a price or with
    NULLs.  Prices of these lines play no part, so odd prices stand out beside their estimates.
    """
    lines = TravelWarehouse(spark, source_dir).raw.flight_bookings
    earlier = lines.where((F.col("departure_date") < F.lit(cutoff)) & F.col("price").isNotNull())
    features = {
        **category_features(earlier, "class", F.lower(clean_text("travel_class"))),
        **category_features(earlier, "carrier", F.col("airline_id")),
        **number_features("minutes", flight_minutes(F.col("flight_duration"))),
        **season_features("departure", F.col("departure_date")),
    }
    later = lines.where(F.col("departure_date") >= F.lit(cutoff))
    columns = ["trip_id", "flight_number", "seat_number", "departure_date", "price"]
    return estimated(later, earlier, "price", features, "predicted_price").select(*columns, "predicted_price")


def travel_before(travel: DataFrame, starts: list[date], days: int) -> DataFrame:
    """How each customer had travelled by each of ``starts``, and whether they did in the ``days`` from it.

    ``travel`` holds (customer_id, travel_date).  One row per customer and start that has earlier
    travel: ``period`` (the start's position), ``returned``, and magnitudes of the bookings in all
    and in the last year, and of the days since the first and the last one.
    """
    day = F.col("travel_date")

    def measures(k: int, start: date) -> list[Column]:
        earlier, since = day < F.lit(start), F.datediff(F.lit(start), day)
        return [
            F.count_if(earlier).alias(f"bookings_{k}"),
            F.count_if(earlier & (since <= 365)).alias(f"last_year_{k}"),
            F.max(F.when(earlier, since)).alias(f"known_days_{k}"),
            F.min(F.when(earlier, since)).alias(f"idle_days_{k}"),
            F.coalesce(F.bool_or((since <= 0) & (since > -days)), F.lit(False)).alias(f"returned_{k}"),
        ]

    amounts = ["bookings", "last_year", "known_days", "idle_days"]
    by_customer = travel.groupBy("customer_id").agg(*(m for k, start in enumerate(starts) for m in measures(k, start)))
    periods = F.array(*(
        F.struct(F.lit(k).alias("period"), F.col(f"returned_{k}").alias("returned"), *(F.col(f"{a}_{k}").alias(a) for a in amounts))
        for k in range(len(starts))
    ))
    rows = by_customer.select("customer_id", F.inline(periods)).where("bookings > 0")
    return rows.select("customer_id", "period", "returned", *(magnitude(F.col(a)).alias(a) for a in amounts))


def customer_return_estimates(
    spark: SparkSession, source_dir: str, cutoff: date = ESTIMATES_FROM, days: int = RETURN_DAYS
) -> DataFrame:
    """How likely each customer who travelled before ``cutoff`` is to travel in the ``days`` from it.

    Learned from who came back in the periods of the same length before ``cutoff``; nothing later
    is read.
    """
    raw = TravelWarehouse(spark, source_dir).raw
    flights = raw.flight_bookings.select("customer_id", F.col("departure_date").alias("travel_date"))
    stays = raw.hotel_bookings.select("customer_id", F.col("check_in_date").alias("travel_date"))
    earlier = flights.unionAll(stays).where(F.col("customer_id").isNotNull() & (F.col("travel_date") < F.lit(cutoff)))
    starts = [cutoff - timedelta(days=days * k) for k in range(PAST_PERIODS + 1)]
    storage_root(spark)
    known = travel_before(earlier, starts, days).checkpoint()
    features = ["bookings", "last_year", "known_days", "idle_days"]
    chances = estimated_chance(known.where("period = 0"), known.where("period > 0"), "returned", features, "return_probability")
    return chances.select("customer_id", "return_probability")
