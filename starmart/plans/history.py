"""History jobs: customer and hotel versions and views of them at a point in time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.keys import UNKNOWN_VERSION_KEY, composite_key, md5_key
from starmart.operators.history import current_versions, ts_literal, valid_at
from starmart.operators.joins import lookup_as_of
from starmart.plans.warehouse import CUSTOMER_COLUMNS, HOTEL_COLUMNS, TravelWarehouse

# Default point in time for reconstructing the customer and hotel tables.
CUSTOMERS_AS_OF_DEFAULT = datetime(2023, 6, 30)


def snap_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer history from replaying every extract, tracking country and phone."""
    return TravelWarehouse(spark, source_dir).snap_customer


def snap_hotel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hotel history from replaying every extract, tracking name, address, city, country, score."""
    return TravelWarehouse(spark, source_dir).snap_hotel


def snapshot_single_extract(spark: SparkSession, source_dir: str, at: datetime | None = None) -> DataFrame:
    """Versions that the customer extract taken at ``at`` (default: the latest) opened or closed.

    Brings the stored history up to that extract.  One applied before is only reported; one
    that arrives after a later extract was applied is an error.  An empty table gives no rows.
    """
    w = TravelWarehouse(spark, source_dir)
    at = at or w.raw.customer_extracts.agg(F.max("extract_ts")).first()[0]
    history = w.customer_history_until(at)
    if at is None:
        changed = history.where(F.lit(False))
    else:
        opened = (F.col("valid_from") == ts_literal(at)) & F.col("valid_to").isNull()
        changed = history.where(opened | (F.col("valid_to") == ts_literal(at)))
    event = F.when(F.col("valid_to").isNull(), "opened").otherwise("closed")
    return changed.select(event.alias("event"), *CUSTOMER_COLUMNS, "valid_from", "valid_to")


def current_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open customer versions, the rows new bookings are attributed to."""
    return current_versions(TravelWarehouse(spark, source_dir).dim_customer)


def customers_as_of(
    spark: SparkSession, source_dir: str, at: datetime = CUSTOMERS_AS_OF_DEFAULT
) -> DataFrame:
    """The customer table as it stood at ``at``, rebuilt from stored history."""
    history = TravelWarehouse(spark, source_dir).snap_customer
    return valid_at(history, ts_literal(at)).select(*CUSTOMER_COLUMNS, "valid_from")


def hotels_as_of(
    spark: SparkSession, source_dir: str, at: datetime = CUSTOMERS_AS_OF_DEFAULT
) -> DataFrame:
    """The hotel table as it stood at ``at``, rebuilt from stored history."""
    history = TravelWarehouse(spark, source_dir).snap_hotel
    return valid_at(history, ts_literal(at)).select(*HOTEL_COLUMNS, "valid_from")


def as_of_flight_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flight lines attributed to the customer version valid on the departure date."""
    w = TravelWarehouse(spark, source_dir)
    lines = w.stg_flight_bookings
    at = F.col("departure_date").cast("timestamp_ntz")
    f = lookup_as_of(
        lines, w.dim_customer, "customer_id", at, "customer_id", "customer_key",
        "customer_key", UNKNOWN_VERSION_KEY,
    )
    return f.select(
        composite_key("trip_id", "flight_number", "seat_number").alias("flight_booking_line_key"),
        "trip_id",
        "customer_id",
        "departure_date",
        "customer_key",
    )


def as_of_hotel_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hotel stays attributed to the customer and hotel versions valid on check-in."""
    w = TravelWarehouse(spark, source_dir)
    stays = w.stg_hotel_bookings
    at = F.col("check_in_date").cast("timestamp_ntz")
    f = lookup_as_of(
        stays, w.dim_customer, "customer_id", at, "customer_id", "customer_key",
        "customer_key", UNKNOWN_VERSION_KEY,
    )
    f = lookup_as_of(
        f, w.dim_hotel, "hotel_id", at, "hotel_id", "hotel_key", "hotel_key", UNKNOWN_VERSION_KEY
    )
    return f.select(
        md5_key(F.coalesce(F.col("trip_id").cast("string"), F.lit(""))).alias("hotel_booking_key"),
        "trip_id",
        "customer_id",
        "hotel_id",
        "check_in_date",
        "customer_key",
        "hotel_key",
    )
