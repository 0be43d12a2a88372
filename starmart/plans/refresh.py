"""Bring built marts up to date with new extracts and booking changes, without a full rebuild.

Stored fact rows that nothing new concerns are copied as they are, and never shuffled.  Two kinds
of rows are worked on:

* rows of a customer or hotel whose open version is another one now take its key;
* changed flight lines are built anew from their raw columns.

The daily summary adds and subtracts these rows' amounts, and the calendar follows from the
summary, so neither reads all flights again.  The refreshed marts become visible together, by one
marker written last; until then readers see the marts as they were.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import date_of_key
from starmart.functions.keys import UNKNOWN_VERSION_KEY, composite_key
from starmart.operators.changes import apply_winners, count_changed_rows, latest_per_key, split_changes
from starmart.operators.dimensions import calendar_dimension
from starmart.operators.history import ts_literal
from starmart.operators.joins import bounded_broadcast, key_per_id, lookup_key, possibly_among
from starmart.plans.marts import MART_NAMES, build_marts, current_marts, write_all
from starmart.plans.warehouse import FLIGHT_SERVICE_KEY, MONEY, VERSION_KEYS_MAX_ROWS, TravelWarehouse, stage, staged_column
from starmart.session import storage_root
from starmart.sources.raw import RawTables
from starmart.sources.schemas import FLIGHT_LINE_KEY
from starmart.sources.storage import new_run_id, remove_own, state_dir, touch

# Marts over tables of which a refresh brings no new rows.
UNTOUCHED_MARTS = ["dim_airline", "dim_aircraft", "dim_airport", "dim_service_type"]
LINE_KEY = "flight_booking_line_key"


def moved_keys(before: DataFrame, after: DataFrame, id_col: str, key_col: str) -> DataFrame:
    """(id, key) of every id whose open version has another key in ``after`` than in ``before``."""
    old, new = (key_per_id(dim.where("is_current"), id_col, key_col) for dim in (before, after))
    both = old.withColumnRenamed(key_col, "old key").join(new, id_col, "full_outer")
    moved = both.where(~F.col("old key").eqNullSafe(F.col(key_col)))
    return moved.select(id_col, F.coalesce(key_col, F.lit(UNKNOWN_VERSION_KEY)).alias(key_col))


def with_moved_keys(fact: DataFrame, moved: list[DataFrame]) -> DataFrame:
    """``fact`` with the keys of ``moved`` (id, key) put in, and ``key moved``: whether the row took one."""
    names = [keys.columns[1] for keys in moved]
    for keys in moved:
        few = bounded_broadcast(keys, VERSION_KEYS_MAX_ROWS)
        fact = lookup_key(fact, few, keys.columns[0], f"new {keys.columns[1]}", None)
    took = reduce(lambda a, b: a | b, (F.col(f"new {n}").isNotNull() for n in names))
    fact = fact.withColumns({"key moved": took, **{n: F.coalesce(f"new {n}", n) for n in names}})
    return fact.drop(*(f"new {n}" for n in names))


def raw_line_key() -> Column:
    """The fact's line key, from the columns of a raw flight line."""
    return composite_key(*(staged_column("flight_bookings", c) for c in FLIGHT_LINE_KEY))


def refreshed_summary(summary: DataFrame, removed: DataFrame, added: DataFrame) -> DataFrame:
    """The daily ``summary`` without the flight rows ``removed`` and with those ``added``."""

    def effect(rows: DataFrame, sign: int) -> DataFrame:
        return rows.select(
            F.col("departure_date_key").alias("date_key"),
            F.lit(FLIGHT_SERVICE_KEY).alias("service_type_key"),
            (sign * F.col("booking_count")).alias("total_bookings"),
            (sign * F.col("booking_amount")).cast(MONEY).alias("total_booking_amount"),
        )

    totals = summary.unionByName(effect(removed, -1)).unionByName(effect(added, 1)).groupBy("date_key", "service_type_key")
    return totals.agg(
        F.sum("total_bookings").cast("int").alias("total_bookings"),
        F.sum("total_booking_amount").cast(MONEY).alias("total_booking_amount"),
    ).where("total_bookings > 0")


def refresh_marts(w: TravelWarehouse) -> DataFrame:
    """Apply the extracts and flight booking changes in ``w`` to its stored marts; report each mart's change.

    The marts must have been built from the flight and hotel bookings of ``w``, with or without
    some of its changes.  What was applied before changes nothing, so a refresh that failed is
    simply run again.  Returns, per mart, its rows before and after, and the rows removed and added.
    """
    spark, old = w.spark, current_marts(w)
    storage_root(spark)
    run_id = new_run_id()
    root = f"{w.state_root}/build"
    base = f"{root}/runs/{run_id}"
    counts: dict[str, int] = {}
    w.replay_history()
    versioned = {"dim_customer": w.dim_customer, "dim_hotel": w.dim_hotel}
    new = write_all(spark, versioned | {name: old[name] for name in UNTOUCHED_MARTS}, base, counts)
    w.overrides.update(new)
    customers = moved_keys(old["dim_customer"], new["dim_customer"], "customer_id", "customer_key").checkpoint()
    hotels = moved_keys(old["dim_hotel"], new["dim_hotel"], "hotel_id", "hotel_key").checkpoint()

    def kept_for_now(df: DataFrame, name: str) -> DataFrame:
        """``df`` stored until the refresh is done, for those who read it more than once."""
        df.write.option("compression", "zstd").parquet(f"{base}/_work/{name}")
        return spark.read.parquet(f"{base}/_work/{name}")

    # Raw lines that differ in white space only share a line key, so all lines of a key go together.
    winners = latest_per_key(split_changes(w.raw.flight_booking_changes, FLIGHT_LINE_KEY)[0], FLIGHT_LINE_KEY)
    winners = kept_for_now(winners, "winners")
    changed = kept_for_now(winners.select(raw_line_key().alias(LINE_KEY)).distinct(), "changed")
    lines = possibly_among(w.raw.flight_bookings.withColumn(LINE_KEY, raw_line_key()), LINE_KEY, changed, "near")
    lines = lines.where("near").join(changed, LINE_KEY, "left_semi").drop(LINE_KEY, "near")
    built = kept_for_now(w.flight_lines(stage(apply_winners(lines, winners, FLIGHT_LINE_KEY), "flight_bookings")), "built")

    # Only stored lines that may have changed are shuffled to meet the changed keys.
    columns = old["fct_flight_booking"].columns
    stored = possibly_among(old["fct_flight_booking"], LINE_KEY, changed, "near")
    near = stored.where("near").join(changed.withColumn("line changed", F.lit(True)), LINE_KEY, "left")
    near = kept_for_now(near.select(*columns, "line changed"), "near")
    before = near.where("`line changed`").select(*columns)
    unchanged = stored.where("not near").select(*columns).unionByName(near.where("`line changed` is null").select(*columns))
    flights = with_moved_keys(unchanged, [customers])
    stays = with_moved_keys(old["fct_hotel_booking"], [customers, hotels])
    facts = {
        "fct_flight_booking": flights.select(*columns).unionByName(built.select(*columns)),
        "fct_hotel_booking": stays.select(*old["fct_hotel_booking"].columns),
        "fct_daily_booking_summary": refreshed_summary(old["fct_daily_booking_summary"], before, built),
    }
    new |= write_all(spark, facts, base, counts)
    days = new["fct_daily_booking_summary"].select(date_of_key("date_key").alias("day"))
    new |= write_all(spark, {"dim_date": calendar_dimension(days, new["fct_hotel_booking"].select("check_out_date"))}, base, counts)

    compared = {name: (old[name], new[name]) for name in ("dim_customer", "dim_hotel", "dim_date", "fct_daily_booking_summary")}
    compared["fct_flight_booking"] = before, built
    differences = reduce(DataFrame.unionByName, (
        count_changed_rows(*pair).withColumn("table_name", F.lit(name)) for name, pair in compared.items()
    ))
    # All rows of an id take its new key together, so each of them leaves and none comes back: they need
    # no comparison.
    for name, rows in (("fct_flight_booking", flights), ("fct_hotel_booking", stays)):
        moved = rows.agg(F.count_if("key moved").alias("rows_removed"), F.count_if("key moved").alias("rows_added"))
        differences = differences.unionByName(moved.withColumn("table_name", F.lit(name)))
    totals = differences.groupBy("table_name").agg(F.sum("rows_removed"), F.sum("rows_added"))
    changes = {name: (removed, added) for name, removed, added in totals.collect()}
    remove_own(spark, f"{base}/_work")
    touch(spark, f"{root}/_commits/{run_id}", run_id)
    report = []
    for name in MART_NAMES:
        removed, added = changes.get(name, (0, 0))
        report.append((name, counts[name] + removed - added, removed, added, counts[name]))
    return spark.createDataFrame(
        report, "table_name string, rows_before bigint, rows_removed bigint, rows_added bigint, row_count bigint"
    )


def without_latest(extracts: DataFrame) -> DataFrame:
    """``extracts`` but for the one taken last."""
    latest = extracts.agg(F.max("extract_ts")).first()[0]
    return extracts if latest is None else extracts.where(F.col("extract_ts") < ts_literal(latest))


def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the latest customer and hotel extracts and the booking changes alter in each built mart.

    Builds the marts as they stood before these arrived, then refreshes them.  Every call starts
    from marts of its own.
    """
    root = state_dir(spark, "refresh", new_run_id())
    raw = RawTables(spark, source_dir)
    earlier = {name: without_latest(raw.table(name)) for name in ("customer_extracts", "hotel_extracts")}
    build_marts(TravelWarehouse(spark, source_dir, root, earlier), run_quality=False)
    return refresh_marts(TravelWarehouse(spark, source_dir, root))
