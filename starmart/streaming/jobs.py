"""Streaming jobs over one source folder: each runs the feed to its end and returns the result.

The feed is read from ``flight_booking_changes.parquet`` (a file or a folder of
files).  Progress lives under the shared storage folder, so running a job again
resumes where it stopped and, with no new feed files, returns the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.warehouse import TravelWarehouse
from starmart.sources.schemas import FLIGHT_BOOKING_CHANGES
from starmart.streaming.changes import (
    StreamedDailyTotals,
    StreamedFlightTable,
    StreamedHourlyCounts,
    StreamedLateness,
)
from starmart.streaming.feed import read_change_stream

# Micro-batches between foldings of the change log into the winners table.
COMPACT_EVERY = 50
# Feed files per micro-batch, so a large backlog is taken in batches of bounded size.
MAX_FILES_PER_TRIGGER = 64


def _setup(spark: SparkSession, source_dir: str, name: str) -> tuple[TravelWarehouse, str, DataFrame]:
    w = TravelWarehouse(spark, source_dir)
    feed = read_change_stream(spark, w.raw.path("flight_booking_changes"), MAX_FILES_PER_TRIGGER)
    return w, f"{w.state_root}/streams/{name}", feed


def stream_merge_flight_booking_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the feed into the upserted flight table and return the stored table."""
    w, root, feed = _setup(spark, source_dir, "merge")
    table = StreamedFlightTable(spark, w.raw.flight_bookings, root, COMPACT_EVERY)
    table.start(feed)
    return table.table()


def compact_streamed_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the feed into a change log, replace the log by one winning change per line, and return those.

    Winning deletes are kept, so a change that arrives later can still lose against them.
    """
    w, root, feed = _setup(spark, source_dir, "compacted")
    table = StreamedFlightTable(spark, w.raw.flight_bookings, root, COMPACT_EVERY)
    table.start(feed)
    table.compact()
    return table.winners().select(*FLIGHT_BOOKING_CHANGES.fieldNames())


def stream_daily_flight_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily flight totals of the merged lines, maintained while the feed streams in."""
    w, root, feed = _setup(spark, source_dir, "daily_totals")
    totals = StreamedDailyTotals(spark, w.raw.flight_bookings, root, COMPACT_EVERY)
    totals.start(feed)
    return totals.totals()


def stream_hourly_change_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct valid changes per hour of change time and operation."""
    _, root, feed = _setup(spark, source_dir, "hourly_counts")
    counts = StreamedHourlyCounts(spark, root)
    counts.start(feed)
    return counts.counts()


def stream_late_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: changes, changes over an hour behind the newest received, largest lateness."""
    _, root, feed = _setup(spark, source_dir, "late_changes")
    late = StreamedLateness(spark, root)
    late.start(feed)
    return late.days()
