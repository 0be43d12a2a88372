"""Data tests of the travel warehouse: source, staging and mart layers.

Standalone checks compute only what they test (a grain check reads staged key
columns, not the whole fact).  ``quality_report`` evaluates all 110 declared tests
over stored marts and returns one row per test with its failure count.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import quality as q
from starmart.operators.cleaning import clean_project
from starmart.operators.drift import extract_changes
from starmart.operators.history import current_versions
from starmart.plans.warehouse import STAGING_COLUMNS, STAGING_TEXT, TravelWarehouse, staged_column
from starmart.session import with_small_parts
from starmart.sources.raw import RawTables

# Accepted travel classes (exact, case-sensitive).
TRAVEL_CLASSES = ["economy", "business", "first"]
# Accepted service type names.
SERVICE_TYPE_NAMES = ["flight", "hotel"]
# Limit on the source's flight text columns.
FLIGHT_TEXT_MAX_LENGTH = 32

# Required columns per raw table (source layer), as declared by the source.
SOURCE_NOT_NULL = [
    ("customers", "customer_id"),
    ("airlines", "airline_id"),
    ("aircrafts", "aircraft_id"),
    ("airports", "airport_id"),
    ("hotel", "hotel_id"),
    ("flight_bookings", "trip_id"),
    ("flight_bookings", "customer_id"),
    ("flight_bookings", "flight_number"),
    ("flight_bookings", "seat_number"),
    ("hotel_bookings", "trip_id"),
    ("hotel_bookings", "customer_id"),
    ("hotel_bookings", "hotel_id"),
]
# Unique columns per raw table (source layer).
SOURCE_UNIQUE = [
    ("customers", "customer_id"),
    ("airlines", "airline_id"),
    ("aircrafts", "aircraft_id"),
    ("airports", "airport_id"),
    ("hotel", "hotel_id"),
    ("hotel_bookings", "trip_id"),
]
# Booking references to master tables: (child table, column, parent table, parent key).
REFERENCES = [
    ("flight_bookings", "customer_id", "customers", "customer_id"),
    ("flight_bookings", "airline_id", "airlines", "airline_id"),
    ("flight_bookings", "aircraft_id", "aircrafts", "aircraft_id"),
    ("flight_bookings", "airport_src", "airports", "airport_id"),
    ("flight_bookings", "airport_dst", "airports", "airport_id"),
    ("hotel_bookings", "customer_id", "customers", "customer_id"),
    ("hotel_bookings", "hotel_id", "hotel", "hotel_id"),
]
# Declared primary keys of the raw tables.
PRIMARY_KEYS = [
    ("airlines", ["airline_id"]),
    ("aircrafts", ["aircraft_id"]),
    ("airports", ["airport_id"]),
    ("customers", ["customer_id"]),
    ("hotel", ["hotel_id"]),
    ("flight_bookings", ["trip_id", "flight_number", "seat_number"]),
    ("hotel_bookings", ["trip_id"]),
]
FLIGHT_TEXT_COLUMNS = ["flight_number", "aircraft_id", "flight_duration", "travel_class", "seat_number"]
# Bytes of keys that one task counts: those of about a million bookings.
KEY_PART_BYTES = 16 * 1024 * 1024


def _grouped_null_counts(tables: dict[str, DataFrame], pairs: list[tuple[str, str]]) -> DataFrame:
    by_table: dict[str, list[str]] = {}
    for table, col in pairs:
        by_table.setdefault(table, []).append(col)
    parts = [q.null_counts(tables[t], t, cols) for t, cols in by_table.items()]
    return q.union_all(parts)


def _raw_tables(w: TravelWarehouse) -> dict[str, DataFrame]:
    names = ["customers", "airlines", "aircrafts", "airports", "hotel", "flight_bookings", "hotel_bookings"]
    return {n: w.raw.table(n) for n in names}


def source_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL failures of the source layer's 12 required-value tests."""
    tables = _raw_tables(TravelWarehouse(spark, source_dir))
    counts = _grouped_null_counts(tables, SOURCE_NOT_NULL)
    return counts.select("table_name", "column_name", "failures", q.status().alias("status"))


def source_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every value held more than once in the source layer's six unique columns."""
    tables = _raw_tables(TravelWarehouse(spark, source_dir))
    parts = [
        q.repeated_values(tables[t], c).select(
            F.lit(t).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.col("value").cast("string").alias("value"),
            "occurrences",
        )
        for t, c in SOURCE_UNIQUE
    ]
    return q.union_all(parts)


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged travel classes outside economy, business and first, with their line counts."""
    lines = TravelWarehouse(spark, source_dir).stg_flight_bookings
    return q.values_outside(lines, "travel_class", TRAVEL_CLASSES).select(
        F.col("value").alias("travel_class"), "occurrences"
    )


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booking references with no master row, per reference and value."""
    w = TravelWarehouse(spark, source_dir)
    staged = {
        "flight_bookings": w.stg_flight_bookings,
        "hotel_bookings": w.stg_hotel_bookings,
        "customers": w.stg_customers,
        "airlines": w.stg_airlines,
        "aircrafts": w.stg_aircrafts,
        "airports": w.stg_airports,
        "hotel": w.stg_hotel,
    }
    by_child: dict[str, list[tuple[str, DataFrame, str]]] = {}
    for child, col, parent, key in REFERENCES:
        by_child.setdefault(child, []).append((col, staged[parent], key))
    parts = [
        q.orphans_by_column(staged[child], refs).select(
            F.lit(child).alias("child_table"),
            F.col("column_name").alias("child_column"),
            "value",
            "occurrences",
        )
        for child, refs in by_child.items()
    ]
    return q.union_all(parts)


def check_flight_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip, flight and seat combinations held by more than one flight fact row."""
    lines = TravelWarehouse(spark, source_dir).stg_flight_bookings
    return q.repeated_groups(lines, ["trip_id", "flight_number", "seat_number"])


def check_hotel_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip ids held by more than one hotel fact row."""
    stays = TravelWarehouse(spark, source_dir).stg_hotel_bookings
    return q.repeated_groups(stays, ["trip_id"])


def check_daily_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date and service pairs held by more than one summary row."""
    summary = TravelWarehouse(spark, source_dir).fct_daily_booking_summary
    return q.repeated_groups(summary, ["date_key", "service_type_key"])


def check_customer_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer versions whose validity ends after the next version starts."""
    return q.overlapping_versions(TravelWarehouse(spark, source_dir).dim_customer, "customer_id")


def check_hotel_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hotel versions whose validity ends after the next version starts."""
    return q.overlapping_versions(TravelWarehouse(spark, source_dir).dim_hotel, "hotel_id")


def _stay_nights_violations(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("stay_nights") < 0).select(
        "hotel_booking_key", "trip_id", "check_in_date", "check_out_date", "stay_nights"
    )


def check_stay_nights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hotel fact rows with negative nights (none, since the fact floors at zero)."""
    return _stay_nights_violations(TravelWarehouse(spark, source_dir).fct_hotel_booking)


def reversed_stays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw stays whose check-out is before check-in, with the negative night count."""
    stays = TravelWarehouse(spark, source_dir).raw.hotel_bookings
    return stays.where(F.col("check_out_date") < F.col("check_in_date")).select(
        "trip_id",
        "check_in_date",
        "check_out_date",
        F.datediff("check_out_date", "check_in_date").cast("int").alias("nights"),
    )


def duplicate_open_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers and hotels with more than one open version."""
    w = TravelWarehouse(spark, source_dir)
    parts = [
        q.repeated_open_versions(current_versions(dim), id_col).select(
            F.lit(name).alias("dimension"), F.col(id_col).alias("entity_id"), "open_versions"
        )
        for name, dim, id_col in [
            ("dim_customer", w.dim_customer, "customer_id"),
            ("dim_hotel", w.dim_hotel, "hotel_id"),
        ]
    ]
    return q.union_all(parts)


def _exact_text(columns: list[str]) -> Column:
    """Text that is equal only for equal values of ``columns``; NULL equals NULL."""
    values = [F.col(c).cast("string") for c in columns]
    return F.concat(*(F.coalesce(F.concat(F.length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values))


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of the source's primary keys, foreign keys, required columns and limits.

    Values are compared exactly as stored.  One row per constraint, zero counts
    included: (table_name, constraint_type, columns, violations).

    Every table is scanned once for its own constraints, and a master once more for those who
    refer to it.  A row gives one value per key and reference, and one per broken rule; all are
    counted by constraint and value in a single aggregate, together with the masters' keys.
    """
    constraints: list[tuple[int, str, str, str]] = []

    def number(table: str, kind: str, columns: list[str]) -> Column:
        constraints.append((len(constraints), table, kind, ",".join(columns)))
        return F.lit(len(constraints) - 1).alias("constraint")

    def broken(rule: Column) -> Column:
        return F.when(rule, F.lit("")).alias("value")

    found: list[DataFrame] = []
    for table, key in PRIMARY_KEYS:
        values = [F.struct(number(table, "primary_key", key), _exact_text(key).alias("value"))]
        for child, column, parent, parent_key in REFERENCES:
            if child == table:
                reference = number(table, "foreign_key", [column])
                values.append(F.struct(reference, F.col(column).cast("string").alias("value")))
                found.append(tables[parent].select(reference, F.col(parent_key).cast("string").alias("value"), F.lit(0).alias("uses"), F.lit(True).alias("known")))
        values += [F.struct(number(table, "not_null", [c]), broken(F.col(c).isNull())) for c in key]
        if table == "flight_bookings":
            values += [F.struct(number(table, "max_length", [c]), broken(F.length(c) > FLIGHT_TEXT_MAX_LENGTH)) for c in FLIGHT_TEXT_COLUMNS]
        found.append(tables[table].select(F.inline(F.array(*values))).select("*", F.lit(1).alias("uses"), F.lit(False).alias("known")))
    counted = q.union_all(found).where(F.col("value").isNotNull()).groupBy("constraint", "value")
    counted = counted.agg(F.sum("uses").alias("uses"), F.max("known").alias("known"))
    # Summed up before the names are added: a join on the few constraints would send all keys of a table to one task.
    keys = [i for i, _, kind, _ in constraints if kind == "primary_key"]
    allowed = (F.col("constraint").isin(keys) & (F.col("uses") == 1)) | F.col("known")
    broken_by = counted.where(~allowed).groupBy("constraint").agg(F.sum("uses").alias("violations"))
    names = tables["airlines"].sparkSession.createDataFrame(constraints, "number int, table_name string, constraint_type string, columns string")
    return names.join(broken_by, F.col("number") == F.col("constraint"), "left").select(
        "table_name", "constraint_type", "columns", F.coalesce("violations", F.lit(0)).alias("violations")
    )


def raw_constraint_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violation counts of the 28 declared constraints of the raw tables."""
    return constraint_violations(_raw_tables(TravelWarehouse(with_small_parts(spark, KEY_PART_BYTES), source_dir)))


# -- the full report ---------------------------------------------------------------
def _test_rows(layer: str, table: str, test: str, column: str, failures: DataFrame) -> DataFrame:
    return failures.select(
        F.lit(layer).alias("layer"),
        F.lit(table).alias("table_name"),
        F.lit(test).alias("test_name"),
        F.lit(column).alias("column_name"),
        F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"),
    )


def _layer_tests(
    layer: str,
    tables: dict[str, DataFrame],
    not_null: list[tuple[str, str]],
    unique: list[tuple[str, str]],
) -> list[DataFrame]:
    """NULL counts (one aggregate per table) and unique tests (one grouping per table)."""
    parts = []
    counts = _grouped_null_counts(tables, not_null)
    parts.append(
        counts.select(
            F.lit(layer).alias("layer"),
            "table_name",
            F.lit("not_null").alias("test_name"),
            "column_name",
            "failures",
        )
    )
    by_table: dict[str, list[str]] = {}
    for table, col in unique:
        by_table.setdefault(table, []).append(col)
    for table, cols in by_table.items():
        repeated = q.repeated_values_by_column(tables[table], cols)
        parts.append(_per_column_failures(layer, table, "unique", cols, repeated.groupBy("column_name").agg(
            F.count(F.lit(1)).alias("failures"))))
    return parts


def _per_column_failures(layer: str, table: str, test: str, cols: list[str], failures: DataFrame) -> DataFrame:
    """One row per column, with 0 where ``failures`` (column_name, failures) has none."""
    names = failures.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(c) for c in cols])).alias("column_name")
    )
    return names.join(F.broadcast(failures), "column_name", "left").select(
        F.lit(layer).alias("layer"),
        F.lit(table).alias("table_name"),
        F.lit(test).alias("test_name"),
        "column_name",
        F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"),
    )


# Mart tests: (table, column) pairs with not_null, unique, and relationships (to table, field).
MART_NOT_NULL = [
    ("dim_customer", "customer_key"), ("dim_customer", "customer_id"), ("dim_customer", "valid_from"),
    ("dim_hotel", "hotel_key"), ("dim_hotel", "hotel_id"), ("dim_hotel", "valid_from"),
    ("dim_airline", "airline_key"), ("dim_airline", "airline_id"),
    ("dim_aircraft", "aircraft_key"), ("dim_aircraft", "aircraft_id"),
    ("dim_airport", "airport_key"), ("dim_airport", "airport_id"),
    ("dim_date", "date_key"), ("dim_date", "full_date"),
    ("dim_service_type", "service_type_key"), ("dim_service_type", "service_type_name"),
    ("fct_flight_booking", "flight_booking_line_key"), ("fct_flight_booking", "trip_id"),
    ("fct_flight_booking", "flight_number"), ("fct_flight_booking", "seat_number"),
    ("fct_flight_booking", "customer_key"), ("fct_flight_booking", "airline_key"),
    ("fct_flight_booking", "aircraft_key"), ("fct_flight_booking", "airport_src_key"),
    ("fct_flight_booking", "airport_dst_key"), ("fct_flight_booking", "departure_date_key"),
    ("fct_flight_booking", "booking_amount"), ("fct_flight_booking", "booking_count"),
    ("fct_hotel_booking", "hotel_booking_key"), ("fct_hotel_booking", "trip_id"),
    ("fct_hotel_booking", "hotel_key"), ("fct_hotel_booking", "customer_key"),
    ("fct_hotel_booking", "check_in_date_key"), ("fct_hotel_booking", "check_out_date_key"),
    ("fct_hotel_booking", "booking_amount"), ("fct_hotel_booking", "booking_count"),
    ("fct_hotel_booking", "stay_nights"),
    ("fct_daily_booking_summary", "date_key"), ("fct_daily_booking_summary", "service_type_key"),
    ("fct_daily_booking_summary", "total_bookings"), ("fct_daily_booking_summary", "total_booking_amount"),
]
MART_UNIQUE = [
    ("dim_customer", "customer_key"), ("dim_hotel", "hotel_key"),
    ("dim_airline", "airline_key"), ("dim_airline", "airline_id"),
    ("dim_aircraft", "aircraft_key"), ("dim_aircraft", "aircraft_id"),
    ("dim_airport", "airport_key"), ("dim_airport", "airport_id"),
    ("dim_date", "date_key"), ("dim_date", "full_date"),
    ("dim_service_type", "service_type_key"), ("dim_service_type", "service_type_name"),
    ("fct_flight_booking", "flight_booking_line_key"), ("fct_hotel_booking", "hotel_booking_key"),
]
MART_RELATIONSHIPS = [
    ("fct_flight_booking", "customer_key", "dim_customer", "customer_key"),
    ("fct_flight_booking", "airline_key", "dim_airline", "airline_key"),
    ("fct_flight_booking", "aircraft_key", "dim_aircraft", "aircraft_key"),
    ("fct_flight_booking", "airport_src_key", "dim_airport", "airport_key"),
    ("fct_flight_booking", "airport_dst_key", "dim_airport", "airport_key"),
    ("fct_flight_booking", "departure_date_key", "dim_date", "date_key"),
    ("fct_hotel_booking", "hotel_key", "dim_hotel", "hotel_key"),
    ("fct_hotel_booking", "customer_key", "dim_customer", "customer_key"),
    ("fct_hotel_booking", "check_in_date_key", "dim_date", "date_key"),
    ("fct_hotel_booking", "check_out_date_key", "dim_date", "date_key"),
    ("fct_daily_booking_summary", "date_key", "dim_date", "date_key"),
    ("fct_daily_booking_summary", "service_type_key", "dim_service_type", "service_type_key"),
]
STAGING_NAMES = {
    "customers": "stg_customers", "airlines": "stg_airlines", "aircrafts": "stg_aircrafts",
    "airports": "stg_airports", "hotel": "stg_hotel", "flight_bookings": "stg_flight_bookings",
    "hotel_bookings": "stg_hotel_bookings",
}


def _source_and_staging_tests(w: TravelWarehouse) -> list[DataFrame]:
    """Source and staging tests of each raw table from one projection of one scan.

    Staging columns are expressions over the raw columns, so each table yields one
    NULL-count aggregate and one tagged uniqueness grouping for both layers.
    """
    parts = []
    for table in STAGING_NAMES:
        nn = [c for t, c in SOURCE_NOT_NULL if t == table]
        uq = [c for t, c in SOURCE_UNIQUE if t == table]
        cols = sorted(set(nn) | set(uq))
        both = w.raw.table(table).select(
            *[F.col(c).alias(f"source__{c}") for c in cols],
            *[staged_column(table, c).alias(f"staging__{c}") for c in cols],
        )
        tested = [f"{layer}__{c}" for layer in ("source", "staging") for c in nn]
        parts.append(
            q.null_counts(both, table, tested).select(
                F.split("column_name", "__")[0].alias("layer"),
                F.when(F.split("column_name", "__")[0] == "source", F.lit(table))
                .otherwise(F.lit(STAGING_NAMES[table]))
                .alias("table_name"),
                F.lit("not_null").alias("test_name"),
                F.split("column_name", "__")[1].alias("column_name"),
                "failures",
            )
        )
        if uq:
            tagged = [f"{layer}__{c}" for layer in ("source", "staging") for c in uq]
            repeated = q.repeated_values_by_column(both, tagged)
            failures = repeated.groupBy("column_name").agg(F.count(F.lit(1)).alias("failures"))
            for layer, name in (("source", table), ("staging", STAGING_NAMES[table])):
                per_col = failures.where(F.col("column_name").startswith(f"{layer}__")).select(
                    F.split("column_name", "__")[1].alias("column_name"), "failures"
                )
                parts.append(_per_column_failures(layer, name, "unique", uq, per_col))
    return parts


def quality_report_for(w: TravelWarehouse) -> DataFrame:
    """All 110 tests over ``w``'s models: (layer, table_name, test_name, column_name, failures, status)."""
    parts = _source_and_staging_tests(w)
    marts = {name: getattr(w, name) for name in {t for t, _ in MART_NOT_NULL}}
    parts += _layer_tests("marts", marts, MART_NOT_NULL, MART_UNIQUE)
    services = marts["dim_service_type"]
    parts.append(
        _test_rows(
            "marts", "dim_service_type", "accepted_values", "service_type_name",
            q.count_rows(q.values_outside(services, "service_type_name", SERVICE_TYPE_NAMES)),
        )
    )
    by_child: dict[str, list[tuple[str, DataFrame, str]]] = {}
    for child, col, parent, field in MART_RELATIONSHIPS:
        by_child.setdefault(child, []).append((col, marts[parent], field))
    for child, refs in by_child.items():
        missing = q.orphans_by_column(marts[child], refs)
        failures = missing.groupBy("column_name").agg(F.sum("occurrences").alias("failures"))
        parts.append(_per_column_failures("marts", child, "relationships", [c for c, _, _ in refs], failures))
    custom = [
        ("fct_flight_booking", "unique_grain", q.repeated_groups(marts["fct_flight_booking"], ["trip_id", "flight_number", "seat_number"])),
        ("fct_hotel_booking", "unique_trip_id", q.repeated_groups(marts["fct_hotel_booking"], ["trip_id"])),
        ("fct_daily_booking_summary", "unique_grain", q.repeated_groups(marts["fct_daily_booking_summary"], ["date_key", "service_type_key"])),
        ("dim_customer", "no_overlapping_ranges", q.overlapping_versions(marts["dim_customer"], "customer_id")),
        ("dim_hotel", "no_overlapping_ranges", q.overlapping_versions(marts["dim_hotel"], "hotel_id")),
        ("fct_hotel_booking", "valid_stay_nights", _stay_nights_violations(marts["fct_hotel_booking"])),
    ]
    for table, test, rows in custom:
        parts.append(_test_rows("custom", table, test, "", q.count_rows(rows)))
    report = q.union_all(parts)
    return report.withColumn("status", q.status())


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the marts, then run every declared test over the stored tables."""
    from starmart.plans.marts import build_warehouse

    w = TravelWarehouse(spark, source_dir)
    run_id, _ = build_warehouse(spark, source_dir, run_quality=True)
    return spark.read.parquet(f"{w.state_root}/build/runs/{run_id}/quality_report")


def extract_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids and values that changed in each customer and hotel extract since the one before.

    A partial or broken extract stands out here before it closes live history.
    """
    raw = RawTables(spark, source_dir)
    changes = []
    for table, master, key in (("customer_extracts", "customers", "customer_id"), ("hotel_extracts", "hotel", "hotel_id")):
        rows = clean_project(raw.table(table), ["extract_ts", *STAGING_COLUMNS[master]], STAGING_TEXT[master])
        changes.append(extract_changes(rows, key).withColumn("table_name", F.lit(table)))
    return changes[0].unionByName(changes[1]).select(
        "table_name", "extract_ts", "column_name", "ids", "added_ids", "removed_ids", "null_values", "changed_values"
    )
