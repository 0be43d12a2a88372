"""Raw-layer load jobs for the travel source: full refresh, append and replace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.constraints import reject_repeated_keys, with_rejection_reason
from starmart.plans.quality import (
    FLIGHT_TEXT_COLUMNS,
    FLIGHT_TEXT_MAX_LENGTH,
    PRIMARY_KEYS,
    REFERENCES,
    raw_constraint_violations,
)
from starmart.plans.warehouse import TravelWarehouse
from starmart.sources.loads import append_by_name, full_refresh, observed_write, replace_tables, require_paths
from starmart.sources.raw import require_declared
from starmart.sources.storage import new_run_id, path_exists, remove_own, touch

# Raw tables of a full refresh: reference and master tables before bookings.
LOAD_ORDER = [
    "airlines",
    "aircrafts",
    "airports",
    "customers",
    "hotel",
    "flight_bookings",
    "hotel_bookings",
]


def full_refresh_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the seven raw tables as one committed run; report each table's row count.

    The source's key, reference, required-value and length constraints are
    evaluated and stored with the run before any table is written.
    """
    w = TravelWarehouse(spark, source_dir)
    require_paths(spark, {name: w.raw.path(name) for name in LOAD_ORDER})
    sources = {name: w.raw.table(name) for name in LOAD_ORDER}
    _, audit = full_refresh(
        spark,
        f"{w.state_root}/raw",
        sources,
        checks={"constraint_violations": raw_constraint_violations(spark, source_dir)},
    )
    return audit


def load_within_constraints(spark: SparkSession, source_dir: str) -> str:
    """Load the seven raw tables so that the declared constraints hold; returns the run's folder.

    A table with a missing, extra or retyped column stops the load before anything is written.
    Master tables load whole.  Booking rows that break a constraint go, unchanged and with their
    ``reason``, to ``rejected/<table>`` in the same run.  The run replaces the raw layer only when
    every table is written and no row is lost; until then the previous one stays readable.
    """
    w = TravelWarehouse(spark, source_dir)
    require_paths(spark, {name: w.raw.path(name) for name in LOAD_ORDER})
    for name in LOAD_ORDER:
        require_declared(spark, w.raw.path(name), name)
    run_id = new_run_id()
    root = f"{w.state_root}/raw"
    base = f"{root}/runs/{run_id}"
    keys = dict(PRIMARY_KEYS)
    for name in LOAD_ORDER:
        references = [(column, w.raw.table(parent), key) for child, column, parent, key in REFERENCES if child == name]
        if not references:
            observed_write(w.raw.table(name), f"{base}/{name}")
            continue
        # The verdicts are stored once, since accepted and rejected rows both come from them.
        texts = FLIGHT_TEXT_COLUMNS if name == "flight_bookings" else []
        checked = f"{base}/_checked/{name}"
        arrived = observed_write(with_rejection_reason(w.raw.table(name), texts, FLIGHT_TEXT_MAX_LENGTH, references), checked)
        accepted, rejected = reject_repeated_keys(spark.read.parquet(checked), keys[name])
        stored = observed_write(accepted, f"{base}/{name}") + observed_write(rejected, f"{base}/rejected/{name}")
        if stored != arrived:
            raise RuntimeError(f"{name}: {arrived} rows arrived, but {stored} were stored")
    remove_own(spark, f"{base}/_checked")
    touch(spark, f"{root}/_commits/{run_id}", run_id)
    return base


def constrained_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the raw tables within their constraints; report how many booking rows were rejected.

    One row per booking table, key and reason.
    """
    base = load_within_constraints(spark, source_dir)
    report = []
    for name, keys in PRIMARY_KEYS[-2:]:
        rejected = spark.read.parquet(f"{base}/rejected/{name}")
        columns = [F.col(c) if c in keys else F.lit(None).cast("string").alias(c) for c in ("trip_id", "flight_number", "seat_number")]
        report.append(rejected.select(F.lit(name).alias("table_name"), *columns, "reason"))
    rows = report[0].unionByName(report[1])
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("rejected_rows"))


def append_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the flight booking lines to the raw flight table by column name."""
    w = TravelWarehouse(spark, source_dir)
    target = f"{w.state_root}/raw_append/flight_bookings"
    lines = w.raw.flight_bookings
    if not path_exists(spark, f"{target}/_SUCCESS"):
        lines.write.mode("overwrite").parquet(target)
    added = append_by_name(lines, target)
    return spark.createDataFrame(
        [("flight_bookings", added)], "table_name string, rows_appended bigint"
    )


def replace_booking_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rewrite both raw booking tables with the columns and types that the input has."""
    w = TravelWarehouse(spark, source_dir)
    rows = replace_tables(
        spark,
        f"{w.state_root}/raw_replace",
        {name: spark.read.parquet(w.raw.path(name)) for name in ("flight_bookings", "hotel_bookings")},
    )
    return spark.createDataFrame(rows, "table_name string, row_count bigint, column_count int")
