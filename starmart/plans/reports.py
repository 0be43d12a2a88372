"""Booking reports over the star schema.

Reports group by *names*, not keys, so entities sharing a name merge.  Each report
builds only the lookups it needs: a dimension of fixed size (carriers, airports,
service types, calendar days) is broadcast behind a row check, while facts are
first aggregated by the id of a growing dimension (customers, hotels) so the join
with that dimension shuffles one row per entity rather than one per booking, and
reuses the aggregate's hash partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import age_in_years, date_of_key, year_month
from starmart.functions.keys import UNKNOWN_ID_KEY
from starmart.operators.history import current_versions
from starmart.operators.joins import bounded_broadcast, lookup_key
from starmart.plans.warehouse import MONEY, TravelWarehouse

# Age bands of the demographic report: (label, lowest age, highest age or None).
AGE_BANDS = [
    ("0-17", 0, 17),
    ("18-24", 18, 24),
    ("25-34", 25, 34),
    ("35-44", 35, 44),
    ("45-54", 45, 54),
    ("55-64", 55, 64),
    ("65+", 65, None),
]


def _totals(count_name: str = "total_bookings", amount_name: str = "total_booking_amount") -> list[Column]:
    return [
        F.count(F.lit(1)).alias(count_name),
        F.sum(F.coalesce(F.col("price"), F.lit(0))).cast(MONEY).alias(amount_name),
    ]


def _sum_totals(count_col: str, amount_col: str, count_name: str = "total_bookings", amount_name: str = "total_booking_amount") -> list[Column]:
    return [
        F.sum(count_col).cast("bigint").alias(count_name),
        F.sum(amount_col).cast(MONEY).alias(amount_name),
    ]


def _named(dim: DataFrame, key_col: str, name_col: str, out_key: str, out_name: str) -> DataFrame:
    """(out_key, out_name) of a fixed-size dimension, broadcast behind a row check."""
    return bounded_broadcast(dim.select(F.col(key_col).alias(out_key), F.col(name_col).alias(out_name)))


def bookings_by_service(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flight against hotel totals (NULL-date rows included), largest amount first."""
    w = TravelWarehouse(spark, source_dir)
    return (
        w.fct_daily_booking_summary.join(F.broadcast(w.dim_service_type), "service_type_key")
        .groupBy("service_type_name")
        .agg(*_sum_totals("total_bookings", "total_booking_amount"))
        .orderBy(F.col("total_booking_amount").desc_nulls_first())
    )


def daily_booking_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily totals per service, by date then service name; NULL dates drop out."""
    w = TravelWarehouse(spark, source_dir)
    return (
        w.fct_daily_booking_summary.where(F.col("date_key").isNotNull())
        .join(F.broadcast(w.dim_service_type), "service_type_key")
        .select(date_of_key("date_key").alias("full_date"), "service_type_name", "total_bookings", "total_booking_amount")
        .orderBy(F.col("full_date").asc(), F.col("service_type_name").asc())
    )


def _airline_named_lines(w: TravelWarehouse) -> DataFrame:
    lines = lookup_key(w.stg_flight_bookings, w.airline_keys, "airline_id", "airline_key", UNKNOWN_ID_KEY)
    return lines.join(_named(w.dim_airline, "airline_key", "airline_name", "airline_key", "airline_name"), "airline_key")


def airline_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line count and value per airline name, largest amount first."""
    w = TravelWarehouse(spark, source_dir)
    return (
        _airline_named_lines(w)
        .groupBy("airline_name")
        .agg(*_totals())
        .orderBy(F.col("total_booking_amount").desc_nulls_first())
    )


def airline_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line count and value per airline name and departure month."""
    w = TravelWarehouse(spark, source_dir)
    return (
        _airline_named_lines(w)
        .where(F.col("departure_date").isNotNull())
        .groupBy("airline_name", year_month("departure_date").alias("year_month"))
        .agg(*_totals())
    )


def popular_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line count and value per directed pair of airport names, most booked first."""
    w = TravelWarehouse(spark, source_dir)
    keys = w.airport_keys
    lines = lookup_key(w.stg_flight_bookings, keys, "airport_src", "airport_source_key", UNKNOWN_ID_KEY)
    lines = lookup_key(lines, keys, "airport_dst", "airport_destination_key", UNKNOWN_ID_KEY)
    names = w.dim_airport
    lines = lines.join(_named(names, "airport_key", "airport_name", "airport_source_key", "airport_source"), "airport_source_key")
    lines = lines.join(
        _named(names, "airport_key", "airport_name", "airport_destination_key", "airport_destination"), "airport_destination_key"
    )
    return (
        lines.groupBy("airport_source", "airport_destination")
        .agg(*_totals())
        .orderBy(F.col("total_bookings").desc(), F.col("total_booking_amount").desc())
    )


def _open_attributes(dim: DataFrame, id_col: str, cols: list[str]) -> DataFrame:
    """One row per id of the open versions (the unknown member excluded)."""
    return current_versions(dim).where(F.col(id_col) != -1).select(id_col, *cols)


def hotel_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stay count and value per open-version hotel name, largest amount first."""
    w = TravelWarehouse(spark, source_dir)
    per_hotel = w.stg_hotel_bookings.groupBy("hotel_id").agg(*_totals("n", "amount"))
    hotels = _open_attributes(w.dim_hotel, "hotel_id", ["hotel_name"])
    named = per_hotel.join(hotels.withColumn("matched", F.lit(True)), "hotel_id", "left").select(
        F.when(F.col("matched"), F.col("hotel_name")).otherwise(F.lit("Unknown Hotel")).alias("hotel_name"),
        "n",
        "amount",
    )
    return (
        named.groupBy("hotel_name")
        .agg(*_sum_totals("n", "amount"))
        .orderBy(F.col("total_booking_amount").desc_nulls_first())
    )


def hotel_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stay count and value per open-version hotel name and check-in month."""
    w = TravelWarehouse(spark, source_dir)
    per_hotel = (
        w.stg_hotel_bookings.where(F.col("check_in_date").isNotNull())
        .groupBy("hotel_id", year_month("check_in_date").alias("year_month"))
        .agg(*_totals("n", "amount"))
    )
    hotels = _open_attributes(w.dim_hotel, "hotel_id", ["hotel_name"])
    named = per_hotel.join(hotels.withColumn("matched", F.lit(True)), "hotel_id", "left").select(
        F.when(F.col("matched"), F.col("hotel_name")).otherwise(F.lit("Unknown Hotel")).alias("hotel_name"),
        "year_month",
        "n",
        "amount",
    )
    return named.groupBy("hotel_name", "year_month").agg(*_sum_totals("n", "amount"))


def customer_country_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flight line count and value per open-version customer country, largest first."""
    w = TravelWarehouse(spark, source_dir)
    per_customer = w.stg_flight_bookings.groupBy("customer_id").agg(*_totals("n", "amount"))
    customers = _open_attributes(w.dim_customer, "customer_id", ["customer_country"])
    joined = per_customer.join(customers, "customer_id", "left")
    return (
        joined.groupBy("customer_country")
        .agg(
            *_sum_totals(
                "n", "amount", "total_flight_bookings", "total_flight_booking_amount"
            )
        )
        .orderBy(F.col("total_flight_booking_amount").desc_nulls_first())
    )


def average_ticket_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean flight price per departure month over priced lines only."""
    w = TravelWarehouse(spark, source_dir)
    lines = w.stg_flight_bookings.where(
        F.col("price").isNotNull() & F.col("departure_date").isNotNull()
    )
    return lines.groupBy(year_month("departure_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("priced_bookings"),
        F.avg(F.col("price").cast("double")).alias("avg_price"),
    )


def _age_band(age: Column) -> Column:
    band = F.lit(None).cast("string")
    for label, low, high in reversed(AGE_BANDS):
        cond = age >= low if high is None else (age >= low) & (age <= high)
        band = F.when(cond, F.lit(label)).otherwise(band)
    return band


def customer_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booking count and value per service, gender and age band at the service date."""
    w = TravelWarehouse(spark, source_dir)
    customers = _open_attributes(
        w.dim_customer, "customer_id", ["customer_gender", "customer_birth_date"]
    )
    flights = w.stg_flight_bookings.select(
        F.lit("flight").alias("service_type_name"),
        "customer_id",
        F.col("departure_date").alias("service_date"),
        "price",
    )
    stays = w.stg_hotel_bookings.select(
        F.lit("hotel").alias("service_type_name"),
        "customer_id",
        F.col("check_in_date").alias("service_date"),
        "price",
    )
    rows = (
        flights.unionByName(stays)
        .groupBy("service_type_name", "customer_id", "service_date")
        .agg(*_totals("n", "amount"))
    )
    joined = rows.join(customers, "customer_id", "left")
    age = age_in_years("customer_birth_date", "service_date")
    return (
        joined.select(
            "service_type_name", "customer_gender", _age_band(age).alias("age_band"), "n", "amount"
        )
        .groupBy("service_type_name", "customer_gender", "age_band")
        .agg(*_sum_totals("n", "amount"))
    )


def customer_cross_service(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flight and hotel counts and amounts side by side per customer id."""
    w = TravelWarehouse(spark, source_dir)
    flights = (
        w.stg_flight_bookings.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(*_totals("flight_bookings", "flight_amount"))
    )
    stays = (
        w.stg_hotel_bookings.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(*_totals("hotel_bookings", "hotel_amount"))
    )
    zero = F.lit(0).cast(MONEY)
    return flights.join(stays, "customer_id", "full_outer").select(
        "customer_id",
        F.coalesce("flight_bookings", F.lit(0)).cast("bigint").alias("flight_bookings"),
        F.coalesce("flight_amount", zero).alias("flight_amount"),
        F.coalesce("hotel_bookings", F.lit(0)).cast("bigint").alias("hotel_bookings"),
        F.coalesce("hotel_amount", zero).alias("hotel_amount"),
    )


def route_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line count and value per directed pair of airport names and departure month."""
    w = TravelWarehouse(spark, source_dir)
    keys = w.airport_keys
    lines = w.stg_flight_bookings.where(F.col("departure_date").isNotNull())
    lines = lookup_key(lines, keys, "airport_src", "airport_source_key", UNKNOWN_ID_KEY)
    lines = lookup_key(lines, keys, "airport_dst", "airport_destination_key", UNKNOWN_ID_KEY)
    names = w.dim_airport
    lines = lines.join(_named(names, "airport_key", "airport_name", "airport_source_key", "airport_source"), "airport_source_key")
    lines = lines.join(
        _named(names, "airport_key", "airport_name", "airport_destination_key", "airport_destination"),
        "airport_destination_key",
    )
    return lines.groupBy(
        "airport_source", "airport_destination", year_month("departure_date").alias("year_month")
    ).agg(*_totals())


def trip_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per trip id across flight lines and hotel stays.

    The source has no trip header, so the trip is rebuilt from both booking tables:
    the trip's customer (smallest non-NULL id), flight lines, distinct flights and
    seats, stays, amounts per service and the first and last service dates.  Each
    side is aggregated by trip id before a full outer join on it.
    """
    w = TravelWarehouse(spark, source_dir)
    zero = F.lit(0).cast(MONEY)
    flights = (
        w.stg_flight_bookings.where(F.col("trip_id").isNotNull())
        .groupBy("trip_id")
        .agg(
            F.min("customer_id").alias("f_customer"),
            F.count(F.lit(1)).alias("flight_lines"),
            F.count_distinct("flight_number").alias("flights"),
            F.count_distinct("seat_number").alias("seats"),
            F.sum(F.coalesce(F.col("price"), zero)).cast(MONEY).alias("flight_amount"),
            F.min("departure_date").alias("first_departure_date"),
            F.max("departure_date").alias("last_departure_date"),
        )
    )
    stays = (
        w.stg_hotel_bookings.where(F.col("trip_id").isNotNull())
        .groupBy("trip_id")
        .agg(
            F.min("customer_id").alias("h_customer"),
            F.count(F.lit(1)).alias("stays"),
            F.sum(F.coalesce(F.col("price"), zero)).cast(MONEY).alias("hotel_amount"),
            F.min("check_in_date").alias("first_check_in_date"),
            F.max("check_out_date").alias("last_check_out_date"),
        )
    )
    j = flights.join(stays, "trip_id", "full_outer")
    flight_amount = F.coalesce("flight_amount", zero)
    hotel_amount = F.coalesce("hotel_amount", zero)
    return j.select(
        "trip_id",
        F.least("f_customer", "h_customer").alias("customer_id"),
        F.coalesce("flight_lines", F.lit(0)).cast("bigint").alias("flight_lines"),
        F.coalesce("flights", F.lit(0)).cast("bigint").alias("flights"),
        F.coalesce("seats", F.lit(0)).cast("bigint").alias("seats"),
        F.coalesce("stays", F.lit(0)).cast("bigint").alias("stays"),
        flight_amount.alias("flight_amount"),
        hotel_amount.alias("hotel_amount"),
        (flight_amount + hotel_amount).cast(MONEY).alias("total_amount"),
        F.least("first_departure_date", "first_check_in_date").alias("first_service_date"),
        F.greatest("last_departure_date", "last_check_out_date").alias("last_service_date"),
        ((F.coalesce("flight_lines", F.lit(0)) > 0) & (F.coalesce("stays", F.lit(0)) > 0)).alias("has_flights_and_stays"),
    )


def hotel_stay_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stay length and breakfast uptake per open-version hotel name.

    Nights are the fact's floored stay nights.  Stays are aggregated by hotel id
    before the join with the open hotel versions, as in ``hotel_performance``.
    """
    w = TravelWarehouse(spark, source_dir)
    nights = F.coalesce(
        F.greatest(F.datediff("check_out_date", "check_in_date"), F.lit(0)), F.lit(0)
    )
    per_hotel = w.stg_hotel_bookings.groupBy("hotel_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(nights).alias("nights"),
        F.count_if(F.col("breakfast_included")).alias("breakfast"),
        F.sum(F.coalesce(F.col("price"), F.lit(0))).cast(MONEY).alias("amount"),
    )
    hotels = _open_attributes(w.dim_hotel, "hotel_id", ["hotel_name"])
    named = per_hotel.join(hotels.withColumn("matched", F.lit(True)), "hotel_id", "left").select(
        F.when(F.col("matched"), F.col("hotel_name")).otherwise(F.lit("Unknown Hotel")).alias("hotel_name"),
        "n",
        "nights",
        "breakfast",
        "amount",
    )
    totals = named.groupBy("hotel_name").agg(
        F.sum("n").cast("bigint").alias("stays"),
        F.sum("nights").cast("bigint").alias("total_nights"),
        F.sum("breakfast").cast("bigint").alias("breakfast_stays"),
        F.sum("amount").cast(MONEY).alias("total_booking_amount"),
    )
    return totals.select(
        "hotel_name",
        "stays",
        "total_nights",
        (F.col("total_nights") / F.col("stays")).alias("avg_nights"),
        "breakfast_stays",
        (F.col("breakfast_stays") / F.col("stays")).alias("breakfast_share"),
        "total_booking_amount",
    )


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of the customers who first travelled in a month that travel again, per later month.

    A customer travels in every month with a flight or a hotel stay of theirs.
    """
    raw = TravelWarehouse(spark, source_dir).raw
    flights = raw.flight_bookings.select("customer_id", F.trunc("departure_date", "month").alias("month"))
    stays = raw.hotel_bookings.select("customer_id", F.trunc("check_in_date", "month").alias("month"))
    travels = flights.unionByName(stays).where(F.col("customer_id").isNotNull() & F.col("month").isNotNull())
    # A customer's months are as few as the calendar's, and repeats go before the shuffle.
    months = travels.groupBy("customer_id").agg(F.collect_set("month").alias("months"))
    active = months.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
    counts = active.groupBy(
        year_month("first").alias("cohort_month"),
        F.months_between("month", "first").cast("int").alias("months_after"),
    ).agg(F.count(F.lit(1)).alias("active_customers"))
    cohort = F.max(F.when(F.col("months_after") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_customers", cohort).select(
        "cohort_month",
        "months_after",
        "cohort_customers",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"),
    )


def hotel_night_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stays in house and value earned per hotel and night; a stay's price is spread evenly.

    Stays without both dates, or that end on or before their first day, cover no night.
    """
    stays = TravelWarehouse(spark, source_dir).raw.hotel_bookings
    nights = F.date_diff("check_out_date", "check_in_date")
    covered = stays.where(nights > 0).select(
        "hotel_id",
        (F.coalesce("price", F.lit(0)) / nights).alias("amount"),
        F.explode(F.sequence("check_in_date", F.date_sub("check_out_date", 1))).alias("night_date"),
    )
    return covered.groupBy("hotel_id", "night_date").agg(
        F.count(F.lit(1)).alias("occupied_stays"), F.sum("amount").alias("night_amount")
    )


def booked_spells(stays: DataFrame) -> DataFrame:
    """Spells of booked nights per trip, without overlap: ``trip_id``, ``first_night`` and ``end``.

    ``stays`` has check-in and check-out dates; those without a night, or with a NULL date, book none.
    """
    nights = stays.where("check_out_date > check_in_date").groupBy("trip_id", "check_in_date").agg(F.max("check_out_date").alias("end"))
    earlier = Window.partitionBy("trip_id").orderBy("check_in_date")
    reached = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    # Only the nights that no earlier stay has booked count for a stay.
    first = F.greatest("check_in_date", reached)
    return nights.select("trip_id", first.alias("first_night"), "end").where("end > first_night")


def stopover_hotel_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nights between a trip's successive flight dates, and how many of them have no hotel booked.

    ``airport_id`` is where the last flight of the earlier date lands.  Repeated bookings change
    nothing, since lines are first reduced to one row per trip and date.
    """
    w = TravelWarehouse(spark, source_dir)
    lines = w.raw.flight_bookings.where(F.col("departure_date").isNotNull())
    stops = lines.groupBy("trip_id", F.col("departure_date").alias("from_date")).agg(F.max(F.struct("departure_time", "airport_dst")).alias("last"))
    following = F.lead("from_date").over(Window.partitionBy("trip_id").orderBy("from_date"))
    gaps = stops.select("trip_id", "from_date", following.alias("to_date"), F.col("last.airport_dst").alias("airport_id")).where("to_date is not null")
    spells = booked_spells(w.raw.hotel_bookings).withColumnRenamed("trip_id", "of_trip")
    meet = (F.col("trip_id") == F.col("of_trip")) & (F.col("first_night") < F.col("to_date")) & (F.col("end") > F.col("from_date"))
    booked = F.when(F.col("of_trip").isNotNull(), F.datediff(F.least("end", "to_date"), F.greatest("first_night", "from_date")))
    nights = F.datediff("to_date", "from_date")
    gap = ["trip_id", "from_date", "to_date", "airport_id"]
    return gaps.join(spells, meet, "left").groupBy(*gap).agg(F.coalesce(F.sum(booked), F.lit(0)).alias("booked")).select(
        *gap, nights.alias("nights"), (nights - F.col("booked")).cast("int").alias("open_nights")
    )
