"""Staging jobs: each raw table cleaned and typed, no row dropped or merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.warehouse import TravelWarehouse


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with names, gender and country trimmed and blanks made NULL."""
    return TravelWarehouse(spark, source_dir).stg_customers


def stg_airlines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airlines with name, country, codes and alias trimmed and blanks made NULL."""
    return TravelWarehouse(spark, source_dir).stg_airlines


def stg_aircrafts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aircraft types cleaned, including the text key, which moves to the front."""
    return TravelWarehouse(spark, source_dir).stg_aircrafts


def stg_airports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airports with name and city trimmed and blanks made NULL."""
    return TravelWarehouse(spark, source_dir).stg_airports


def stg_hotel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hotels with name, address, city and country trimmed and blanks made NULL."""
    return TravelWarehouse(spark, source_dir).stg_hotel


def stg_flight_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flight booking lines: five text columns cleaned, price as decimal(18,2)."""
    return TravelWarehouse(spark, source_dir).stg_flight_bookings


def stg_hotel_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hotel stays typed, price as decimal(18,2); reversed stays kept as they are."""
    return TravelWarehouse(spark, source_dir).stg_hotel_bookings
