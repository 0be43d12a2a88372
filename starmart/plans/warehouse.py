"""Staging, history, dimensions and facts of the travel warehouse.

``TravelWarehouse`` builds every model lazily from one raw source folder.  Models
are plain DataFrames: Catalyst inlines staging into the marts, prunes unused columns
down to the Parquet scans and pushes filters into them.  Only customer and hotel
history is stored, because it cannot be rebuilt from the latest tables alone.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import date_key
from starmart.functions.keys import (
    UNKNOWN_ID_KEY,
    UNKNOWN_VERSION_KEY,
    composite_key,
    md5_key,
)
from starmart.functions.text import clean_text
from starmart.operators.cleaning import clean_project
from starmart.operators.dimensions import (
    calendar_dimension,
    constant_dimension,
    type1_dimension,
    type2_dimension,
)
from starmart.operators.history import SnapshotHistory, ts_literal
from starmart.operators.joins import bounded_broadcast, key_per_id, lookup_key
from starmart.sources.raw import RawTables
from starmart.sources.schemas import CUSTOMERS, HOTEL
from starmart.sources.storage import source_fingerprint, state_dir

MONEY = "decimal(18,2)"

# Service types of the booking summary, in the order of the service dimension.
SERVICE_TYPES = ["flight", "hotel"]
# Service-type keys: MD5 of the service name.
FLIGHT_SERVICE_KEY = "e325b16aa10bc2b065742595902073cb"
HOTEL_SERVICE_KEY = "e919c49d5f0cd737285367810a3394d0"

CUSTOMER_COLUMNS = CUSTOMERS.fieldNames()
HOTEL_COLUMNS = HOTEL.fieldNames()
# Columns whose change opens a new history version.
CUSTOMER_TRACKED = ["customer_country", "customer_phone_number"]
HOTEL_TRACKED = ["hotel_name", "hotel_address", "city", "country", "hotel_score"]

# Staging: text columns that are trimmed and blank-to-NULL per raw table.
STAGING_TEXT = {
    "customers": {"customer_first_name", "customer_family_name", "customer_gender", "customer_country"},
    "airlines": {"airline_name", "country", "airline_iata", "airline_icao", "alias"},
    "aircrafts": {"aircraft_id", "aircraft_name", "aircraft_iata", "aircraft_icao"},
    "airports": {"airport_name", "city"},
    "hotel": {"hotel_name", "hotel_address", "city", "country"},
    "flight_bookings": {"flight_number", "aircraft_id", "flight_duration", "travel_class", "seat_number"},
    "hotel_bookings": set(),
}
STAGING_COLUMNS = {
    "customers": CUSTOMER_COLUMNS,
    "airlines": ["airline_id", "airline_name", "country", "airline_iata", "airline_icao", "alias"],
    "aircrafts": ["aircraft_id", "aircraft_name", "aircraft_iata", "aircraft_icao"],
    "airports": ["airport_id", "airport_name", "city", "latitude", "longitude"],
    "hotel": HOTEL_COLUMNS,
    "flight_bookings": [
        "trip_id", "customer_id", "flight_number", "airline_id", "aircraft_id", "airport_src",
        "airport_dst", "departure_time", "departure_date", "flight_duration", "travel_class",
        "seat_number", "price",
    ],
    "hotel_bookings": [
        "trip_id", "customer_id", "hotel_id", "check_in_date", "check_out_date", "price",
        "breakfast_included",
    ],
}
STAGING_TYPES = {"flight_bookings": {"price": MONEY}, "hotel_bookings": {"price": MONEY}}

# Reference tables have a fixed size, so their dimensions are broadcast behind a row check.
REFERENCE_DIM_MAX_ROWS = 200_000
# Customers or hotels whose keys (about 100 bytes each) are broadcast to bookings; beyond that bookings are shuffled.
VERSION_KEYS_MAX_ROWS = 2_000_000


def stage(df: DataFrame, table: str) -> DataFrame:
    """Clean one raw table as staging does: trim, blank-to-NULL, exact money."""
    return clean_project(df, STAGING_COLUMNS[table], STAGING_TEXT[table], STAGING_TYPES.get(table))


def staged_column(table: str, name: str) -> Column:
    """The staging expression of one raw column (as ``stage`` computes it), unaliased."""
    col = clean_text(name) if name in STAGING_TEXT[table] else F.col(name)
    cast = STAGING_TYPES.get(table, {}).get(name)
    return col.cast(cast) if cast else col


class TravelWarehouse:
    """All staging, history, dimension and fact models over one raw source folder.

    Raw tables ``given`` by name stand in for those of the folder.
    """

    def __init__(
        self, spark: SparkSession, source_dir: str, state_root: str | None = None, given: dict[str, DataFrame] | None = None
    ):
        self.spark = spark
        self.raw = RawTables(spark, source_dir, given)
        # Stored marts that replace the lazily built models (used by the full build).
        self.overrides: dict[str, DataFrame] = {}
        self._staged: dict[str, DataFrame] = {}
        self.state_root = state_root or state_dir(
            spark, "warehouse", source_fingerprint(self.raw.source_dir)
        )

    # -- staging -------------------------------------------------------------------
    def staged(self, table: str) -> DataFrame:
        if table not in self._staged:
            self._staged[table] = stage(self.raw.table(table), table)
        return self._staged[table]

    @property
    def stg_customers(self) -> DataFrame:
        return self.staged("customers")

    @property
    def stg_airlines(self) -> DataFrame:
        return self.staged("airlines")

    @property
    def stg_aircrafts(self) -> DataFrame:
        return self.staged("aircrafts")

    @property
    def stg_airports(self) -> DataFrame:
        return self.staged("airports")

    @property
    def stg_hotel(self) -> DataFrame:
        return self.staged("hotel")

    @property
    def stg_flight_bookings(self) -> DataFrame:
        return self.staged("flight_bookings")

    @property
    def stg_hotel_bookings(self) -> DataFrame:
        return self.staged("hotel_bookings")

    # -- history -------------------------------------------------------------------
    def customer_store(self) -> SnapshotHistory:
        return SnapshotHistory(
            self.spark,
            f"{self.state_root}/history/customer",
            "customer_id",
            CUSTOMER_TRACKED,
            CUSTOMERS,
        )

    def hotel_store(self) -> SnapshotHistory:
        return SnapshotHistory(
            self.spark, f"{self.state_root}/history/hotel", "hotel_id", HOTEL_TRACKED, HOTEL
        )

    @cached_property
    def snap_customer(self) -> DataFrame:
        """Customer history after replaying every stored extract in time order."""
        store = self.customer_store()
        extracts = clean_project(
            self.raw.customer_extracts, ["extract_ts", *CUSTOMER_COLUMNS], STAGING_TEXT["customers"]
        )
        store.replay(extracts)
        return store.versions()

    @cached_property
    def snap_hotel(self) -> DataFrame:
        """Hotel history after replaying every stored extract in time order."""
        store = self.hotel_store()
        extracts = clean_project(
            self.raw.hotel_extracts, ["extract_ts", *HOTEL_COLUMNS], STAGING_TEXT["hotel"]
        )
        store.replay(extracts)
        return store.versions()

    def customer_history_until(self, at: datetime | None) -> DataFrame:
        """Customer history as the extract taken at ``at`` left it; later extracts play no part."""
        store = self.customer_store()
        if at is None:
            return store.versions()
        extracts = clean_project(
            self.raw.customer_extracts, ["extract_ts", *CUSTOMER_COLUMNS], STAGING_TEXT["customers"]
        )
        store.replay(extracts.where(F.col("extract_ts") <= ts_literal(at)))
        if at not in store.applied_runs():
            raise ValueError(f"there is no customer extract at {at}")
        return store.versions(at)

    def apply_customer_extract(self, extract: DataFrame, t: datetime) -> dict[str, int]:
        """Apply one newly arrived full customer extract (raw columns) as the run at ``t``."""
        rows = clean_project(extract, CUSTOMER_COLUMNS, STAGING_TEXT["customers"])
        return self.customer_store().apply(rows, t)

    def apply_hotel_extract(self, extract: DataFrame, t: datetime) -> dict[str, int]:
        """Apply one newly arrived full hotel extract (raw columns) as the run at ``t``."""
        rows = clean_project(extract, HOTEL_COLUMNS, STAGING_TEXT["hotel"])
        return self.hotel_store().apply(rows, t)

    def replay_history(self) -> tuple[DataFrame, DataFrame]:
        """Bring the stored customer and hotel history up to the latest extracts.

        Returns both histories (customer, hotel).
        """
        return self.snap_customer, self.snap_hotel

    # -- dimensions ----------------------------------------------------------------
    @property
    def dim_customer(self) -> DataFrame:
        if "dim_customer" in self.overrides:
            return self.overrides["dim_customer"]
        return type2_dimension(
            self.snap_customer,
            "customer_id",
            "customer_key",
            CUSTOMER_COLUMNS,
            unknown={
                "customer_key": UNKNOWN_VERSION_KEY,
                "customer_id": -1,
                "customer_first_name": "Unknown",
                "valid_from": "1900-01-01 00:00:00",
                "is_current": True,
            },
        )

    @property
    def dim_hotel(self) -> DataFrame:
        if "dim_hotel" in self.overrides:
            return self.overrides["dim_hotel"]
        return type2_dimension(
            self.snap_hotel,
            "hotel_id",
            "hotel_key",
            HOTEL_COLUMNS,
            unknown={
                "hotel_key": UNKNOWN_VERSION_KEY,
                "hotel_id": -1,
                "hotel_name": "Unknown Hotel",
                "valid_from": "1900-01-01 00:00:00",
                "is_current": True,
            },
        )

    @property
    def dim_airline(self) -> DataFrame:
        if "dim_airline" in self.overrides:
            return self.overrides["dim_airline"]
        return type1_dimension(
            self.stg_airlines,
            "airline_id",
            "airline_key",
            {"airline_key": UNKNOWN_ID_KEY, "airline_id": -1, "airline_name": "Unknown Airline"},
        )

    @property
    def dim_aircraft(self) -> DataFrame:
        if "dim_aircraft" in self.overrides:
            return self.overrides["dim_aircraft"]
        return type1_dimension(
            self.stg_aircrafts,
            "aircraft_id",
            "aircraft_key",
            {"aircraft_key": UNKNOWN_ID_KEY, "aircraft_id": "-1", "aircraft_name": "Unknown Aircraft"},
        )

    @property
    def dim_airport(self) -> DataFrame:
        if "dim_airport" in self.overrides:
            return self.overrides["dim_airport"]
        return type1_dimension(
            self.stg_airports,
            "airport_id",
            "airport_key",
            {"airport_key": UNKNOWN_ID_KEY, "airport_id": -1, "airport_name": "Unknown Airport"},
        )

    @property
    def dim_date(self) -> DataFrame:
        if "dim_date" in self.overrides:
            return self.overrides["dim_date"]
        flights = self.raw.flight_bookings
        stays = self.raw.hotel_bookings
        return calendar_dimension(
            flights.select("departure_date"),
            stays.select("check_in_date"),
            stays.select("check_out_date"),
        )

    @property
    def dim_service_type(self) -> DataFrame:
        if "dim_service_type" in self.overrides:
            return self.overrides["dim_service_type"]
        return constant_dimension(self.spark, SERVICE_TYPES, "service_type_key", "service_type_name")

    # -- facts ---------------------------------------------------------------------
    def _reference_keys(self, dim: DataFrame, id_col: str, key_col: str) -> DataFrame:
        return bounded_broadcast(key_per_id(dim, id_col, key_col), REFERENCE_DIM_MAX_ROWS)

    def _version_keys(self, name: str, id_col: str, key_col: str) -> DataFrame:
        keys = key_per_id(getattr(self, name).where(F.col("is_current")), id_col, key_col)
        # Only a stored dimension is counted, since any other would be worked out twice.
        return bounded_broadcast(keys, VERSION_KEYS_MAX_ROWS) if name in self.overrides else keys

    def current_customer_keys(self) -> DataFrame:
        return self._version_keys("dim_customer", "customer_id", "customer_key")

    def current_hotel_keys(self) -> DataFrame:
        return self._version_keys("dim_hotel", "hotel_id", "hotel_key")

    @cached_property
    def airline_keys(self) -> DataFrame:
        return self._reference_keys(self.dim_airline, "airline_id", "airline_key")

    @cached_property
    def aircraft_keys(self) -> DataFrame:
        return self._reference_keys(self.dim_aircraft, "aircraft_id", "aircraft_key")

    @cached_property
    def airport_keys(self) -> DataFrame:
        return self._reference_keys(self.dim_airport, "airport_id", "airport_key")

    def flight_lines(self, staged: DataFrame | None = None) -> DataFrame:
        """The flight fact over ``staged`` lines (default: all flight bookings)."""
        s = self.stg_flight_bookings if staged is None else staged
        airport_keys = self.airport_keys
        f = lookup_key(s, self.current_customer_keys(), "customer_id", "customer_key", UNKNOWN_VERSION_KEY)
        f = lookup_key(f, self.airline_keys, "airline_id", "airline_key", UNKNOWN_ID_KEY)
        f = lookup_key(f, self.aircraft_keys, "aircraft_id", "aircraft_key", UNKNOWN_ID_KEY)
        f = lookup_key(f, airport_keys, "airport_src", "airport_src_key", UNKNOWN_ID_KEY)
        f = lookup_key(f, airport_keys, "airport_dst", "airport_dst_key", UNKNOWN_ID_KEY)
        return f.select(
            composite_key("trip_id", "flight_number", "seat_number").alias("flight_booking_line_key"),
            "customer_key",
            "airline_key",
            "aircraft_key",
            "airport_src_key",
            "airport_dst_key",
            date_key("departure_date").alias("departure_date_key"),
            "trip_id",
            "customer_id",
            "flight_number",
            "seat_number",
            "travel_class",
            "departure_time",
            "departure_date",
            "flight_duration",
            F.coalesce(F.col("price"), F.lit(0)).cast(MONEY).alias("booking_amount"),
            F.lit(1).cast("int").alias("booking_count"),
        )

    @property
    def fct_flight_booking(self) -> DataFrame:
        if "fct_flight_booking" in self.overrides:
            return self.overrides["fct_flight_booking"]
        return self.flight_lines()

    @property
    def fct_hotel_booking(self) -> DataFrame:
        if "fct_hotel_booking" in self.overrides:
            return self.overrides["fct_hotel_booking"]
        return self.hotel_stays()

    def hotel_stays(self, staged: DataFrame | None = None) -> DataFrame:
        """The hotel fact over ``staged`` stays (default: all hotel bookings)."""
        s = self.stg_hotel_bookings if staged is None else staged
        f = lookup_key(s, self.current_customer_keys(), "customer_id", "customer_key", UNKNOWN_VERSION_KEY)
        f = lookup_key(f, self.current_hotel_keys(), "hotel_id", "hotel_key", UNKNOWN_VERSION_KEY)
        nights = F.datediff(F.col("check_out_date"), F.col("check_in_date"))
        return f.select(
            md5_key(F.coalesce(F.col("trip_id").cast("string"), F.lit(""))).alias("hotel_booking_key"),
            "customer_key",
            "hotel_key",
            date_key("check_in_date").alias("check_in_date_key"),
            date_key("check_out_date").alias("check_out_date_key"),
            "trip_id",
            "customer_id",
            "hotel_id",
            "check_in_date",
            "check_out_date",
            "breakfast_included",
            F.coalesce(F.col("price"), F.lit(0)).cast(MONEY).alias("booking_amount"),
            F.lit(1).cast("int").alias("booking_count"),
            F.coalesce(F.greatest(nights, F.lit(0)), F.lit(0)).cast("int").alias("stay_nights"),
        )

    @property
    def fct_daily_booking_summary(self) -> DataFrame:
        if "fct_daily_booking_summary" in self.overrides:
            return self.overrides["fct_daily_booking_summary"]
        return daily_summary(
            flight_measures(self.stg_flight_bookings), stay_measures(self.stg_hotel_bookings)
        )


def flight_measures(staged_lines: DataFrame) -> DataFrame:
    """(date_key, booking_count, booking_amount) of staged flight lines, as in the fact."""
    return staged_lines.select(
        date_key("departure_date").alias("date_key"),
        F.lit(1).cast("int").alias("booking_count"),
        F.coalesce(F.col("price"), F.lit(0)).cast(MONEY).alias("booking_amount"),
    )


def stay_measures(staged_stays: DataFrame) -> DataFrame:
    """(date_key, booking_count, booking_amount) of staged stays, dated by check-in."""
    return staged_stays.select(
        date_key("check_in_date").alias("date_key"),
        F.lit(1).cast("int").alias("booking_count"),
        F.coalesce(F.col("price"), F.lit(0)).cast(MONEY).alias("booking_amount"),
    )


def service_totals(measures: DataFrame, service_key: str) -> DataFrame:
    """Daily count and amount of one service from (date_key, booking_count, booking_amount).

    The aggregate is combined map-side, so the shuffle carries one partial row per
    date and task, not one row per booking; a NULL date forms its own group.
    """
    return measures.groupBy("date_key").agg(
        F.sum("booking_count").cast("int").alias("total_bookings"),
        F.sum("booking_amount").cast(MONEY).alias("total_booking_amount"),
    ).select(
        "date_key",
        F.lit(service_key).alias("service_type_key"),
        "total_bookings",
        "total_booking_amount",
    )


def daily_summary(flights: DataFrame, stays: DataFrame) -> DataFrame:
    """Daily count and amount per service: flights by departure, stays by check-in."""
    return service_totals(flights, FLIGHT_SERVICE_KEY).unionByName(service_totals(stays, HOTEL_SERVICE_KEY))
