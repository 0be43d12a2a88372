"""Declared schemas of the raw travel tables, in the source's column order.

Ids are 64-bit integers, prices whole numbers, dates ``date`` and change times
``timestamp_ntz``; departure times stay ``HH:mm:ss`` text and flight durations are
never parsed.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
DT, TS, B = T.DateType(), T.TimestampNTZType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


AIRLINES = _schema(
    ("airline_id", L), ("airline_name", S), ("country", S),
    ("airline_iata", S), ("airline_icao", S), ("alias", S),
)
AIRCRAFTS = _schema(
    ("aircraft_name", S), ("aircraft_iata", S), ("aircraft_icao", S), ("aircraft_id", S),
)
AIRPORTS = _schema(
    ("airport_id", L), ("airport_name", S), ("city", S), ("latitude", D), ("longitude", D),
)
CUSTOMERS = _schema(
    ("customer_id", L), ("customer_first_name", S), ("customer_family_name", S),
    ("customer_gender", S), ("customer_birth_date", DT), ("customer_country", S),
    ("customer_phone_number", L),
)
HOTEL = _schema(
    ("hotel_id", L), ("hotel_name", S), ("hotel_address", S), ("city", S),
    ("country", S), ("hotel_score", D),
)
CUSTOMER_EXTRACTS = T.StructType([T.StructField("extract_ts", TS, True), *CUSTOMERS.fields])
HOTEL_EXTRACTS = T.StructType([T.StructField("extract_ts", TS, True), *HOTEL.fields])
FLIGHT_BOOKINGS = _schema(
    ("trip_id", L), ("customer_id", L), ("flight_number", S), ("airline_id", L),
    ("aircraft_id", S), ("airport_src", L), ("airport_dst", L), ("departure_time", S),
    ("departure_date", DT), ("flight_duration", S), ("travel_class", S),
    ("seat_number", S), ("price", I),
)
HOTEL_BOOKINGS = _schema(
    ("trip_id", L), ("customer_id", L), ("hotel_id", L), ("check_in_date", DT),
    ("check_out_date", DT), ("price", I), ("breakfast_included", B),
)
FLIGHT_BOOKING_CHANGES = _schema(
    ("change_id", L), ("changed_at", TS), ("op", S), ("trip_id", L), ("flight_number", S),
    ("seat_number", S), ("customer_id", L), ("airline_id", L), ("aircraft_id", S),
    ("airport_src", L), ("airport_dst", L), ("departure_time", S), ("departure_date", DT),
    ("flight_duration", S), ("travel_class", S), ("price", I),
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "airlines": AIRLINES,
    "aircrafts": AIRCRAFTS,
    "airports": AIRPORTS,
    "customers": CUSTOMERS,
    "hotel": HOTEL,
    "customer_extracts": CUSTOMER_EXTRACTS,
    "hotel_extracts": HOTEL_EXTRACTS,
    "flight_bookings": FLIGHT_BOOKINGS,
    "hotel_bookings": HOTEL_BOOKINGS,
    "flight_booking_changes": FLIGHT_BOOKING_CHANGES,
}

# Line key of a flight booking: one booked seat on one flight of a trip.
FLIGHT_LINE_KEY = ["trip_id", "flight_number", "seat_number"]
