"""Batch jobs over the flight booking change feed: quarantine, merge, incremental summary.

The merged table is computed as (base lines without changed keys) + (winning
inserts and updates), and written as a new committed run, so rerunning with the
same feed writes the same table.  The incremental summary stores new rows only for dates
that changed lines touched, before or after the change; readers take the newest row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import date_key, year_month
from starmart.operators.changes import apply_winners, latest_per_key, split_changes
from starmart.operators.joins import bounded_broadcast
from starmart.plans.warehouse import (
    FLIGHT_SERVICE_KEY,
    MONEY,
    TravelWarehouse,
    flight_measures,
    service_totals,
    stage,
)
from starmart.sources.schemas import FLIGHT_BOOKINGS, FLIGHT_LINE_KEY
from starmart.sources.storage import list_children, new_run_id, publish, read_current

# Distinct dates are bounded by the calendar span of the bookings.
TOUCHED_DATES_MAX_ROWS = 100_000


class ChangeFeed:
    """The flight booking change feed of one source folder and its merge."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.w = TravelWarehouse(spark, source_dir)
        self.root = f"{self.w.state_root}/changes"

    @property
    def base(self) -> DataFrame:
        return self.w.raw.flight_bookings

    def split(self) -> tuple[DataFrame, DataFrame]:
        return split_changes(self.w.raw.flight_booking_changes, FLIGHT_LINE_KEY)

    def winners(self) -> DataFrame:
        valid, _ = self.split()
        return latest_per_key(valid, FLIGHT_LINE_KEY)

    def merged(self) -> DataFrame:
        return apply_winners(self.base, self.winners(), FLIGHT_LINE_KEY).select(
            *FLIGHT_BOOKINGS.fieldNames()
        )


def _quarantine_rows(rejected: DataFrame) -> DataFrame:
    return rejected.select("change_id", "changed_at", "reason")


def quarantine_bad_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return change rows that cannot be applied, one per change id, with the reason."""
    feed = ChangeFeed(spark, source_dir)
    _, rejected = feed.split()
    root = f"{feed.root}/quarantine"
    publish(spark, root, {"quarantine": _quarantine_rows(rejected)})
    return read_current(spark, root, "quarantine")


def merge_flight_booking_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the change feed into the raw flight lines; write merged and quarantined rows."""
    feed = ChangeFeed(spark, source_dir)
    _, rejected = feed.split()
    root = f"{feed.root}/merge"
    publish(
        spark,
        root,
        {"quarantine": _quarantine_rows(rejected), "flight_bookings": feed.merged()},
    )
    return read_current(spark, root, "flight_bookings")


def touched_dates(base: DataFrame, winners: DataFrame) -> DataFrame:
    """Departure date keys of changed lines before (base rows) and after (winning rows)."""
    keys = winners.select(*FLIGHT_LINE_KEY)
    before = base.join(keys, FLIGHT_LINE_KEY, "left_semi").select(date_key("departure_date").alias("date_key"))
    after = winners.where(F.col("op") != "D").select(date_key("departure_date").alias("date_key"))
    return before.unionByName(after).distinct()


SUMMARY_COLUMNS = ["date_key", "service_type_key", "total_bookings", "total_booking_amount"]
SUMMARY_SCHEMA = "date_key int, service_type_key string, total_bookings int, total_booking_amount decimal(18,2)"


def append_summary(summary: DataFrame, table_path: str, version: int) -> None:
    """Add the rows of one refresh to the stored summary; earlier rows keep their files."""
    summary.select(*SUMMARY_COLUMNS).write.parquet(f"{table_path}/version={version}")


def current_summary(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest row per date and service; a date left without bookings has no row."""
    # Each version folder has its own schema, so a version without rows is fine too.
    versions = sorted(int(n[8:]) for n in list_children(spark, table_path) if n.startswith("version="))
    rows = reduce(
        DataFrame.unionByName,
        [
            spark.read.schema(SUMMARY_SCHEMA).parquet(f"{table_path}/version={v}").withColumn("version", F.lit(v))
            for v in versions
        ],
    )
    newest = F.max_by(F.struct("total_bookings", "total_booking_amount"), "version").alias("newest")
    return (
        rows.groupBy("date_key", "service_type_key").agg(newest)
        .select("date_key", "service_type_key", "newest.*")
        .where(F.col("total_bookings") > 0)
    )


def refresh_daily_summary(
    spark: SparkSession, table_path: str, merged: DataFrame, dates: DataFrame, version: int
) -> None:
    """Store new flight rows of ``dates``, recomputed from the ``merged`` lines, as ``version``.

    A date that lost all its flight lines gets a row of zero bookings, which hides its
    earlier row.  Rows of other dates and of hotel stays are neither read nor written.
    NULL dates are matched null-safely.
    """
    touched = bounded_broadcast(dates, TOUCHED_DATES_MAX_ROWS)
    lines = flight_measures(stage(merged, "flight_bookings"))
    lines = lines.join(touched, lines["date_key"].eqNullSafe(touched["date_key"]), "left_semi")
    fresh = service_totals(lines, FLIGHT_SERVICE_KEY)
    emptied = dates.join(fresh, dates["date_key"].eqNullSafe(fresh["date_key"]), "left_anti").select(
        "date_key",
        F.lit(FLIGHT_SERVICE_KEY).alias("service_type_key"),
        F.lit(0).alias("total_bookings"),
        F.lit(0).cast(fresh.schema["total_booking_amount"].dataType).alias("total_booking_amount"),
    )
    append_summary(fresh.select(*SUMMARY_COLUMNS).unionByName(emptied), table_path, version)


def incremental_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily summary refreshed after the merge, recomputing only dates the changes touch."""
    feed = ChangeFeed(spark, source_dir)
    table = f"{feed.root}/incremental/{new_run_id()}/fct_daily_booking_summary"
    append_summary(feed.w.fct_daily_booking_summary, table, 0)
    winners = feed.winners()
    dates = touched_dates(feed.base, winners).checkpoint()
    merged = apply_winners(feed.base, winners, FLIGHT_LINE_KEY)
    refresh_daily_summary(spark, table, merged, dates, 1)
    return current_summary(spark, table)


def value_effects(base: DataFrame, valid: DataFrame) -> DataFrame:
    """What each valid change did to its line key: ``changed_at``, ``op``, and the ``lines`` and
    ``amount`` of the key ``before`` and ``after`` it.

    Changes of a key apply in turn, by ``changed_at`` and then ``change_id``.  They are compared a
    day at a time: each day opens with the state in which the key's last day closed, so a line
    that changes all the time is spread over as many tasks as there are days.
    """
    amount = F.coalesce("price", F.lit(0)).cast("bigint")
    after = F.when(F.col("op") == "D", F.struct(F.lit(0).cast("bigint").alias("lines"), F.lit(0).cast("bigint").alias("amount")))
    after = after.otherwise(F.struct(F.lit(1).cast("bigint").alias("lines"), amount.alias("amount")))
    day = F.to_date("changed_at").alias("day")
    steps = valid.select(*FLIGHT_LINE_KEY, day, "changed_at", "change_id", "op", after.alias("after"))
    closing = steps.groupBy(*FLIGHT_LINE_KEY, "day").agg(F.max_by("after", F.struct("changed_at", "change_id")).alias("after"))
    first = base.join(valid.select(*FLIGHT_LINE_KEY), FLIGHT_LINE_KEY, "left_semi").groupBy(*FLIGHT_LINE_KEY)
    first = first.agg(F.struct(F.count("*").alias("lines"), F.sum(amount).alias("amount")).alias("after"))
    days = closing.unionByName(first.withColumn("day", F.lit(None).cast("date")))
    by_day = Window.partitionBy(*FLIGHT_LINE_KEY).orderBy(F.asc_nulls_first("day"))
    opening = days.withColumn("after", F.lag("after").over(by_day)).where(F.col("day").isNotNull())
    within = Window.partitionBy(*FLIGHT_LINE_KEY, "day").orderBy(F.asc_nulls_first("changed_at"), "change_id")
    states = steps.unionByName(opening, allowMissingColumns=True).withColumn("before", F.lag("after").over(within))
    none = F.struct(F.lit(0).cast("bigint").alias("lines"), F.lit(0).cast("bigint").alias("amount"))
    return states.where(F.col("op").isNotNull()).select("changed_at", "op", F.coalesce("before", none).alias("before"), "after")


def booking_value_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flight booking value per month of change: added, cancelled and changed, and what it comes to.

    The source keeps no record of cancellations; the change feed shows them as deletes.
    """
    feed = ChangeFeed(spark, source_dir)
    valid, _ = feed.split()
    deleted, fresh = F.col("op") == "D", F.col("before.lines") == 0
    before, after = F.col("before.amount"), F.col("after.amount")

    def total(rows, value):
        return F.coalesce(F.sum(F.when(rows, value)), F.lit(0))

    months = value_effects(feed.base, valid).groupBy(year_month("changed_at").alias("year_month")).agg(
        F.count_if(~deleted & fresh).alias("new_lines"),
        total(~deleted & fresh, after).alias("new_amount"),
        total(deleted, F.col("before.lines")).alias("cancelled_lines"),
        total(deleted, before).alias("cancelled_amount"),
        total(~deleted & ~fresh, after - before).alias("changed_amount"),
    )
    start = feed.base.agg(F.coalesce(F.sum("price"), F.lit(0))).first()[0]
    # One row per month, so a window without partitions stays small.
    so_far = F.sum(F.col("new_amount") - F.col("cancelled_amount") + F.col("changed_amount")).over(Window.orderBy("year_month"))
    return months.select(
        "year_month", "new_lines", F.col("new_amount").cast(MONEY).alias("new_amount"),
        "cancelled_lines", F.col("cancelled_amount").cast(MONEY).alias("cancelled_amount"),
        F.col("changed_amount").cast(MONEY).alias("changed_amount"), (so_far + F.lit(start)).cast(MONEY).alias("end_amount"),
    )
