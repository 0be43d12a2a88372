"""Mart jobs: the ten star-schema tables, their previews, and the full build.

Fact and summary jobs write their mart (a new run folder, committed only after the
write succeeded) and return the stored table.  ``warehouse_build`` writes all ten
marts as one run: dimensions first, then facts from the stored dimensions, then the
summary from the stored facts, then the quality report over the stored marts.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import date_of_key, year_month
from starmart.functions.keys import composite_key, md5_key
from starmart.plans.warehouse import TravelWarehouse, daily_summary
from starmart.sources.storage import (
    committed_runs,
    new_run_id,
    read_current,
    touch,
)

MART_NAMES = [
    "dim_customer",
    "dim_hotel",
    "dim_airline",
    "dim_aircraft",
    "dim_airport",
    "dim_date",
    "dim_service_type",
    "fct_flight_booking",
    "fct_hotel_booking",
    "fct_daily_booking_summary",
]
# Rows that a preview shows.
PREVIEW_ROWS = 10
# Independent mart writes submitted to Spark at once.
WRITE_THREADS = 8


def write_counted(df: DataFrame, path: str) -> int:
    """Write ``df`` as Parquet and return its row count, measured during the write.

    The hex digits of surrogate keys, most of a fact, take half the space with zstd.
    """
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option("compression", "zstd").parquet(path)
    return int(obs.get["rows"])


def _write_single_mart(spark: SparkSession, w: TravelWarehouse, name: str, df: DataFrame) -> DataFrame:
    root = f"{w.state_root}/marts/{name}"
    run_id = new_run_id()
    df.write.mode("overwrite").parquet(f"{root}/runs/{run_id}/{name}")
    touch(spark, f"{root}/_commits/{run_id}", run_id)
    return read_current(spark, root, name)


# -- dimensions (computed on read; cheap and fully lazy) ------------------------------
def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer versions with version key, validity, current flag and unknown member."""
    return TravelWarehouse(spark, source_dir).dim_customer


def dim_hotel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hotel versions with version key, validity, current flag and unknown member."""
    return TravelWarehouse(spark, source_dir).dim_hotel


def dim_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned airlines keyed by MD5 of the id, plus the unknown airline."""
    return TravelWarehouse(spark, source_dir).dim_airline


def dim_aircraft(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned aircraft types keyed by MD5 of the trimmed text id, plus the unknown aircraft."""
    return TravelWarehouse(spark, source_dir).dim_aircraft


def dim_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned airports keyed by MD5 of the id, plus the unknown airport."""
    return TravelWarehouse(spark, source_dir).dim_airport


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar attributes of every date a flight departs or a stay starts or ends."""
    return TravelWarehouse(spark, source_dir).dim_date


def dim_service_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """The two service types, flight and hotel, keyed by MD5 of the name."""
    return TravelWarehouse(spark, source_dir).dim_service_type


# -- facts (written as mart tables) ---------------------------------------------------
def fct_flight_booking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the flight fact: one row per raw line with six resolved keys."""
    w = TravelWarehouse(spark, source_dir)
    return _write_single_mart(spark, w, "fct_flight_booking", w.fct_flight_booking)


def fct_hotel_booking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the hotel fact: one row per raw stay, nights floored at zero."""
    w = TravelWarehouse(spark, source_dir)
    return _write_single_mart(spark, w, "fct_hotel_booking", w.fct_hotel_booking)


def fct_daily_booking_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the daily count and amount per service."""
    w = TravelWarehouse(spark, source_dir)
    return _write_single_mart(spark, w, "fct_daily_booking_summary", w.fct_daily_booking_summary)


# -- previews -------------------------------------------------------------------------
def preview_flight_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """First ten flight fact rows by line key, then amount (a top-k, not a full sort)."""
    w = TravelWarehouse(spark, source_dir)
    # The ten lines are chosen before any key is looked up, by columns, which keeps it a top-k.
    order = {"line key": composite_key("trip_id", "flight_number", "seat_number"), "amount": F.coalesce("price", F.lit(0))}
    first = w.stg_flight_bookings.withColumns(order).orderBy(*order).limit(PREVIEW_ROWS)
    return w.flight_lines(first).orderBy("flight_booking_line_key", "booking_amount").limit(PREVIEW_ROWS)


def preview_hotel_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """First ten hotel fact rows by key, breakfast flag (NULL first), then amount."""
    w = TravelWarehouse(spark, source_dir)
    breakfast = F.asc_nulls_first("breakfast_included")
    order = {"stay key": md5_key(F.coalesce(F.col("trip_id").cast("string"), F.lit(""))), "amount": F.coalesce("price", F.lit(0))}
    first = w.stg_hotel_bookings.withColumns(order).orderBy("stay key", breakfast, "amount")
    return w.hotel_stays(first.limit(PREVIEW_ROWS)).orderBy("hotel_booking_key", breakfast, "booking_amount").limit(PREVIEW_ROWS)


def first_daily_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """First twenty summary rows by date key (NULL last), then service key."""
    summary = TravelWarehouse(spark, source_dir).fct_daily_booking_summary
    return summary.orderBy(
        F.col("date_key").asc_nulls_last(), F.col("service_type_key").asc()
    ).limit(20)


def monthly_booking_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily summary rolled up to calendar month and service; NULL dates left out."""
    w = TravelWarehouse(spark, source_dir)
    summary = w.fct_daily_booking_summary.where(F.col("date_key").isNotNull())
    return (
        summary.join(F.broadcast(w.dim_service_type), "service_type_key")
        .groupBy(year_month(date_of_key("date_key")).alias("year_month"), "service_type_name")
        .agg(
            F.sum("total_bookings").cast("bigint").alias("total_bookings"),
            F.sum("total_booking_amount").cast("decimal(18,2)").alias("total_booking_amount"),
        )
    )


# -- full build -----------------------------------------------------------------------
def write_all(spark: SparkSession, jobs: dict[str, DataFrame], base: str, counts: dict[str, int]) -> dict[str, DataFrame]:
    """Write independent tables concurrently; Spark runs the jobs side by side."""
    with ThreadPoolExecutor(max_workers=max(1, min(len(jobs), WRITE_THREADS))) as pool:
        futures = {name: pool.submit(write_counted, df, f"{base}/{name}") for name, df in jobs.items()}
        for name, fut in futures.items():
            counts[name] = fut.result()
    return {name: spark.read.parquet(f"{base}/{name}") for name in jobs}


def build_warehouse(spark: SparkSession, source_dir: str, run_quality: bool = True) -> tuple[str, dict[str, int]]:
    """Write the ten marts of ``source_dir`` as one committed run; return the run id and row counts."""
    return build_marts(TravelWarehouse(spark, source_dir), run_quality)


def build_marts(w: TravelWarehouse, run_quality: bool = True) -> tuple[str, dict[str, int]]:
    """Write the ten marts of ``w`` as one committed run; return the run id and row counts.

    Dimensions are written first (side by side), then both facts from the stored
    dimensions, then the summary from the stored facts.  The run becomes visible
    only after every mart (and the quality report) is written, so a failed build
    leaves the previous run readable.
    """
    from starmart.plans.quality import quality_report_for

    spark = w.spark
    root = f"{w.state_root}/build"
    run_id = new_run_id()
    base = f"{root}/runs/{run_id}"
    counts: dict[str, int] = {}
    # History is replayed before the concurrent writes, one extract at a time.
    w.replay_history()
    stored = write_all(spark, {name: getattr(w, name) for name in MART_NAMES[:7]}, base, counts)
    w.overrides.update(stored)
    stored.update(
        write_all(
            spark,
            {"fct_flight_booking": w.fct_flight_booking, "fct_hotel_booking": w.fct_hotel_booking},
            base,
            counts,
        )
    )
    f, h = stored["fct_flight_booking"], stored["fct_hotel_booking"]
    summary = daily_summary(
        f.select(F.col("departure_date_key").alias("date_key"), "booking_count", "booking_amount"),
        h.select(F.col("check_in_date_key").alias("date_key"), "booking_count", "booking_amount"),
    )
    stored.update(write_all(spark, {"fct_daily_booking_summary": summary}, base, counts))
    if run_quality:
        w.overrides.update(stored)
        quality_report_for(w).write.mode("overwrite").parquet(f"{base}/quality_report")
    touch(spark, f"{root}/_commits/{run_id}", run_id)
    return run_id, counts


def warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the whole star schema and report each written mart's row count."""
    _, counts = build_warehouse(spark, source_dir)
    rows = [(name, counts[name]) for name in MART_NAMES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def stored_marts(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The marts of the newest committed build run of ``source_dir``."""
    return current_marts(TravelWarehouse(spark, source_dir))


def current_marts(w: TravelWarehouse) -> dict[str, DataFrame]:
    """The marts of the newest committed run of ``w``."""
    spark = w.spark
    root = f"{w.state_root}/build"
    if not committed_runs(spark, root):
        raise FileNotFoundError(f"no committed build under {root}")
    return {name: read_current(spark, root, name) for name in MART_NAMES}
