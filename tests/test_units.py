"""Edge cases of cleaning, keys, calendar, lookups, facts and history on hand-built rows."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from starmart.functions import clean_text, composite_key, versioned_key
from starmart.operators.history import SnapshotHistory
from starmart.plans import history, marts, quality, reports
from starmart.plans.warehouse import TravelWarehouse
from starmart.sources.schemas import CUSTOMERS
from tests.tiny import D, T, write_source


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def test_clean_text_rules(spark):
    rows = [(" a ",), ("  ",), ("",), (None,), ("\ta",), (" a",), ("A b",)]
    df = spark.createDataFrame(rows, "x string").select(clean_text("x").alias("y"))
    assert [r.y for r in df.collect()] == ["a", None, None, None, "\ta", " a", "A b"]


def test_key_vectors(spark):
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 1))], "id bigint, ts timestamp_ntz").select(
        versioned_key("id", "ts").alias("v"),
        composite_key(F.lit(None).cast("bigint"), F.lit("F1"), F.lit(None).cast("string")).alias("c"),
        F.md5(F.lit("-1")).alias("u"),
    )
    row = df.first()
    assert row.v == "8bd6037542377309505ab720e545f24e"
    assert row.c == md5("|F1|")
    assert row.u == "6bb61e3b7bce0931da574d19d1d82c88"


def test_calendar_edges(spark):
    src = write_source(
        {
            "hotel_bookings": [
                {"trip_id": 1, "check_in_date": D(2020, 2, 28), "check_out_date": D(2020, 3, 1), "price": 10},
                {"trip_id": 2, "check_in_date": D(2021, 1, 3), "check_out_date": D(2019, 12, 30)},
            ]
        }
    )
    dates = {r.full_date: r for r in marts.dim_date(spark, src).collect()}
    assert D(2020, 2, 29) not in dates
    sunday = dates[D(2021, 1, 3)]
    assert (sunday.date_key, sunday.year, sunday.week_of_year) == (20210103, 2021, 53)
    assert (sunday.month_name, sunday.day_of_week, sunday.is_weekend, sunday.year_month) == (
        "January", "Sunday", True, "2021-01")
    monday = dates[D(2019, 12, 30)]
    assert (monday.year, monday.week_of_year, monday.is_weekend) == (2019, 1, False)
    stays = {r.trip_id: r.stay_nights for r in marts.fct_hotel_booking(spark, src).collect()}
    assert stays == {1: 2, 2: 0}


def test_fact_lookups_and_unknown_members(spark):
    src = write_source(
        {
            "airlines": [{"airline_id": 5, "airline_name": "Made Up Air"}],
            "aircrafts": [{"aircraft_id": " A1 ", "aircraft_name": "Test Jet"}],
            "airports": [{"airport_id": 1, "airport_name": "North"}, {"airport_id": 2, "airport_name": "South"}],
            "customer_extracts": [
                {"extract_ts": T(2022, 1, 1), "customer_id": 7, "customer_country": "X"},
                {"extract_ts": T(2022, 1, 1), "customer_id": 8, "customer_country": "Y"},
                {"extract_ts": T(2023, 1, 1), "customer_id": 7, "customer_country": "X"},
            ],
            "flight_bookings": [
                {"trip_id": 1, "customer_id": 7, "flight_number": " F1 ", "airline_id": 5, "aircraft_id": "A1",
                 "airport_src": 1, "airport_dst": 2, "departure_date": D(2023, 5, 1), "seat_number": "1A",
                 "travel_class": " business ", "price": None},
                {"trip_id": 1, "customer_id": 8, "flight_number": "F1", "airline_id": None, "aircraft_id": "B2",
                 "airport_src": 1, "airport_dst": 99, "departure_date": None, "seat_number": "1B", "price": 50},
            ],
        }
    )
    rows = {r.seat_number: r for r in marts.fct_flight_booking(spark, src).collect()}
    a, b = rows["1A"], rows["1B"]
    assert a.flight_number == "F1" and a.travel_class == "business"
    assert float(a.booking_amount) == 0.0 and a.booking_count == 1
    assert a.airline_key == md5("5") and a.aircraft_key == md5("A1")
    assert a.customer_key == md5("7|2022-01-01 00:00:00")
    assert b.airline_key == md5("-1") and b.aircraft_key == md5("-1") and b.airport_dst_key == md5("-1")
    # Customer 8 left in the second extract: it has only a closed version.
    assert b.customer_key == md5("-1|unknown") and b.customer_id == 8
    assert b.departure_date_key is None
    perf = {r.airline_name: r.total_bookings for r in reports.airline_performance(spark, src).collect()}
    assert perf == {"Made Up Air": 1, "Unknown Airline": 1}
    by_service = {r.service_type_name: r.total_bookings for r in reports.bookings_by_service(spark, src).collect()}
    assert by_service == {"flight": 2}
    trend = reports.daily_booking_trend(spark, src).collect()
    assert [r.total_bookings for r in trend] == [1]


def test_two_hotels_with_one_name_share_a_report_row(spark):
    src = write_source(
        {
            "hotel_extracts": [
                {"extract_ts": T(2022, 1, 1), "hotel_id": 1, "hotel_name": "Twin Inn"},
                {"extract_ts": T(2022, 1, 1), "hotel_id": 2, "hotel_name": " Twin Inn"},
            ],
            "hotel_bookings": [
                {"trip_id": 1, "hotel_id": 1, "price": 10},
                {"trip_id": 2, "hotel_id": 2, "price": 20},
                {"trip_id": 3, "hotel_id": -7, "price": None},
            ],
        }
    )
    rows = {r.hotel_name: (r.total_bookings, float(r.total_booking_amount))
            for r in reports.hotel_performance(spark, src).collect()}
    assert rows == {"Twin Inn": (2, 30.0), "Unknown Hotel": (1, 0.0)}


def _store(spark, tmp_path) -> SnapshotHistory:
    return SnapshotHistory(
        spark, str(tmp_path / "history"), "customer_id", ["customer_country", "customer_phone_number"], CUSTOMERS
    )


def _extract(spark, rows):
    full = [
        {"customer_id": None, "customer_first_name": None, "customer_family_name": None,
         "customer_gender": None, "customer_birth_date": None, "customer_country": None,
         "customer_phone_number": None, **r}
        for r in rows
    ]
    return spark.createDataFrame(full, CUSTOMERS)


def test_history_versions_follow_the_rules(spark, tmp_path):
    store = _store(spark, tmp_path)
    t1, t2, t3 = dt.datetime(2022, 1, 1), dt.datetime(2023, 1, 1), dt.datetime(2024, 1, 1)
    first_run = store.apply(_extract(spark, [
        {"customer_id": 1, "customer_country": "A"},
        {"customer_id": 2, "customer_family_name": "Old", "customer_country": "B"},
        {"customer_id": 3, "customer_country": "C"},
        {"customer_id": 4, "customer_phone_number": None},
        {"customer_id": 4, "customer_phone_number": None},
    ]), t1)
    assert first_run == {"opened": 4, "closed": 0, "kept": 0}
    second_run = store.apply(_extract(spark, [
        {"customer_id": 1, "customer_country": "MOVED"},
        {"customer_id": 2, "customer_family_name": "New", "customer_country": "B"},
        {"customer_id": 4, "customer_phone_number": 1},
        {"customer_id": 9, "customer_country": "Z"},
    ]), t2)
    # 1 moved, 3 left, 4 got a phone, 9 is new; 2 changed an untracked column only.
    assert second_run == {"opened": 3, "closed": 3, "kept": 1}
    store.apply(_extract(spark, [
        {"customer_id": 1, "customer_country": "MOVED"},
        {"customer_id": 2, "customer_family_name": "Newer", "customer_country": "B"},
        {"customer_id": 3, "customer_country": "C"},
        {"customer_id": 4, "customer_phone_number": 1},
        {"customer_id": 9, "customer_country": "Z"},
    ]), t3)
    got = sorted(
        (r.customer_id, r.valid_from, r.valid_to, r.customer_country, r.customer_family_name)
        for r in store.versions().collect()
    )
    assert got == [
        (1, t1, t2, "A", None), (1, t2, None, "MOVED", None),
        (2, t1, None, "B", "Old"),
        (3, t1, t2, "C", None), (3, t3, None, "C", None),
        (4, t1, t2, None, None), (4, t2, None, None, None),
        (9, t2, None, "Z", None),
    ]
    before = sorted(map(repr, store.versions().collect()))
    with pytest.raises(ValueError):
        store.apply(_extract(spark, [{"customer_id": 1, "customer_country": "A"}]), t3)
    # A new store over the same folder resumes from the stored runs.
    assert sorted(map(repr, _store(spark, tmp_path).versions().collect())) == before
    assert _store(spark, tmp_path).applied_runs() == [t1, t2, t3]


def test_history_rejects_conflicting_rows(spark, tmp_path):
    store = _store(spark, tmp_path)
    bad = _extract(spark, [{"customer_id": 1, "customer_country": "A"}, {"customer_id": 1, "customer_country": "B"}])
    with pytest.raises(ValueError):
        store.apply(bad, dt.datetime(2022, 1, 1))
    assert store.applied_runs() == []


def test_replay_skips_applied_extracts(spark, tmp_path):
    store = _store(spark, tmp_path)
    rows = [
        {"extract_ts": dt.datetime(2022, 1, 1), "customer_id": 1, "customer_country": "A"},
        {"extract_ts": dt.datetime(2023, 1, 1), "customer_id": 1, "customer_country": "B"},
    ]
    schema = "extract_ts timestamp_ntz, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CUSTOMERS.fields)
    full = [{f.name: r.get(f.name) for f in CUSTOMERS.fields} | {"extract_ts": r["extract_ts"]} for r in rows]
    extracts = spark.createDataFrame(full, schema)
    assert len(store.replay(extracts)) == 2
    first = sorted(map(repr, store.versions().collect()))
    assert store.replay(extracts) == []
    assert sorted(map(repr, store.versions().collect())) == first
    late = extracts.limit(1).withColumn("extract_ts", F.lit(dt.datetime(2022, 6, 1)).cast("timestamp_ntz"))
    with pytest.raises(ValueError, match="not later than the last applied run"):
        store.replay(extracts.unionByName(late))


def test_overlap_and_duplicate_checks_catch_planted_defects(spark):
    from starmart.operators import quality as q

    jan, feb, mar = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
    dim = spark.createDataFrame(
        [(1, jan, mar), (1, feb, None), (2, jan, feb), (2, feb, None), (3, jan, None), (3, feb, None)],
        "id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz",
    )
    overlaps = [(r.id, r.valid_from) for r in q.overlapping_versions(dim, "id").collect()]
    assert overlaps == [(1, jan)]
    dup = [(r.id, r.open_versions) for r in q.repeated_open_versions(dim, "id").collect()]
    assert dup == [(3, 2)]


def test_quality_checks_fail_on_planted_defects(spark):
    src = write_source(
        {
            "airlines": [{"airline_id": 1}, {"airline_id": 1}, {"airline_id": -1, "airline_name": "Real"}],
            "aircrafts": [{"aircraft_id": "A1"}],
            "airports": [{"airport_id": 1}],
            "customers": [{"customer_id": 1}],
            "hotel": [{"hotel_id": 1}],
            "flight_bookings": [
                {"trip_id": 1, "flight_number": "F", "seat_number": "1", "customer_id": 2, "airline_id": 3,
                 "aircraft_id": "x" * 40, "travel_class": "Economy"},
                {"trip_id": 1, "flight_number": "F", "seat_number": "1", "customer_id": None},
            ],
            "hotel_bookings": [{"trip_id": 5, "customer_id": None, "hotel_id": 9,
                                "check_in_date": D(2024, 1, 5), "check_out_date": D(2024, 1, 2)}],
        }
    )
    accepted = {r.travel_class: r.occurrences for r in quality.check_accepted_values(spark, src).collect()}
    assert accepted == {"Economy": 1}
    rel = {(r.child_table, r.child_column, r.value) for r in quality.check_relationships(spark, src).collect()}
    assert ("flight_bookings", "customer_id", "2") in rel and ("hotel_bookings", "hotel_id", "9") in rel
    grain = quality.check_flight_grain(spark, src).collect()
    assert [(r.trip_id, r.row_count) for r in grain] == [(1, 2)]
    nulls = {(r.table_name, r.column_name): r.status for r in quality.source_not_null(spark, src).collect()}
    assert nulls[("hotel_bookings", "customer_id")] == "fail" and nulls[("customers", "customer_id")] == "pass"
    uniq = {(r.table_name, r.value) for r in quality.source_unique(spark, src).collect()}
    assert ("airlines", "1") in uniq
    reversed_ = quality.reversed_stays(spark, src).collect()
    assert [(r.trip_id, r.nights) for r in reversed_] == [(5, -3)]
    viol = {(r.table_name, r.constraint_type, r.columns): r.violations
            for r in quality.raw_constraint_violations(spark, src).collect()}
    assert viol[("airlines", "primary_key", "airline_id")] == 2
    assert viol[("flight_bookings", "primary_key", "trip_id,flight_number,seat_number")] == 2
    assert viol[("flight_bookings", "max_length", "aircraft_id")] == 1
    assert viol[("flight_bookings", "foreign_key", "airline_id")] == 1
    assert len(viol) == 28
    report = {(r.layer, r.table_name, r.test_name, r.column_name): r.failures
              for r in quality.quality_report(spark, src).collect()}
    assert len(report) == 110
    # id 1 is repeated and a real id -1 collides with the unknown member.
    assert report[("marts", "dim_airline", "unique", "airline_key")] == 2
    assert report[("source", "airlines", "unique", "airline_id")] == 1


def test_customers_as_of_reads_history(spark):
    src = write_source(
        {
            "customer_extracts": [
                {"extract_ts": T(2022, 1, 1), "customer_id": 1, "customer_country": "A"},
                {"extract_ts": T(2024, 1, 1), "customer_id": 1, "customer_country": "B"},
                {"extract_ts": T(2024, 1, 1), "customer_id": 2, "customer_country": "C"},
            ]
        }
    )
    at_2023 = [(r.customer_id, r.customer_country) for r in history.customers_as_of(spark, src, T(2023, 1, 1)).collect()]
    assert at_2023 == [(1, "A")]
    current = {r.customer_id for r in history.current_customers(spark, src).collect()}
    assert current == {-1, 1, 2}
    w = TravelWarehouse(spark, src)
    assert w.dim_customer.where("customer_id = -1").first().customer_key == md5("-1|unknown")


def test_shuffle_partitions_follow_input_size():
    from starmart.session import PARTITION_BYTES, shuffle_partitions_for

    assert shuffle_partitions_for(0, 8) == 8
    assert shuffle_partitions_for(100 * PARTITION_BYTES + 1, 8) == 101
    assert shuffle_partitions_for(10**15, 8) == 7_450_581


def test_quality_report_source_and_staging_counts(spark, sf_small):
    from starmart.plans.quality import SOURCE_NOT_NULL, SOURCE_UNIQUE, STAGING_NAMES, quality_report
    from tests.oracle import duck

    report = {
        (r.layer, r.table_name, r.test_name, r.column_name): r.failures
        for r in quality_report(spark, sf_small).collect()
    }
    con = duck(sf_small)

    def staged(col: str, table: str) -> str:
        text_cols = {"aircraft_id", "flight_number", "seat_number"}
        return f"nullif(trim({col}, ' '), '')" if col in text_cols and table in ("aircrafts", "flight_bookings") else col

    for table, col in SOURCE_NOT_NULL:
        raw = con.execute(f"select count(*) from {table} where {col} is null").fetchone()[0]
        stg = con.execute(f"select count(*) from {table} where {staged(col, table)} is null").fetchone()[0]
        assert report[("source", table, "not_null", col)] == raw
        assert report[("staging", STAGING_NAMES[table], "not_null", col)] == stg
    for table, col in SOURCE_UNIQUE:
        raw = con.execute(
            f"select count(*) from (select {col} from {table} where {col} is not null group by 1 having count(*) > 1)"
        ).fetchone()[0]
        expr = staged(col, table)
        stg = con.execute(
            f"select count(*) from (select {expr} v from {table} where {expr} is not null group by 1 having count(*) > 1)"
        ).fetchone()[0]
        assert report[("source", table, "unique", col)] == raw
        assert report[("staging", STAGING_NAMES[table], "unique", col)] == stg
    relationships = {k: v for k, v in report.items() if k[2] == "relationships"}
    assert len(relationships) == 12 and all(v == 0 for v in relationships.values())
    grain = con.execute(
        """select count(*) from (select trip_id, nullif(trim(flight_number, ' '), ''), nullif(trim(seat_number, ' '), '')
           from flight_bookings group by 1, 2, 3 having count(*) > 1)"""
    ).fetchone()[0]
    assert report[("custom", "fct_flight_booking", "unique_grain", "")] == grain
    assert report[("custom", "dim_customer", "no_overlapping_ranges", "")] == 0
    assert sum(1 for k in report if k[0] in ("source", "staging")) == 36


def test_history_accepts_an_empty_first_extract(spark, tmp_path):
    store = _store(spark, tmp_path)
    store.apply(_extract(spark, []), dt.datetime(2022, 1, 1))
    assert store.versions().count() == 0
    store.apply(_extract(spark, [{"customer_id": 1, "customer_country": "A"}]), dt.datetime(2023, 1, 1))
    got = [(r.customer_id, r.valid_from, r.valid_to) for r in store.versions().collect()]
    assert got == [(1, dt.datetime(2023, 1, 1), None)]


def test_partial_extracts_leave_missing_ids_open(spark, tmp_path):
    store = SnapshotHistory(
        spark, str(tmp_path / "partial"), "customer_id", ["customer_country", "customer_phone_number"],
        CUSTOMERS, close_missing=False,
    )
    t1, t2 = dt.datetime(2022, 1, 1), dt.datetime(2023, 1, 1)
    store.apply(_extract(spark, [{"customer_id": 1, "customer_country": "A"},
                                 {"customer_id": 2, "customer_country": "B"}]), t1)
    store.apply(_extract(spark, [{"customer_id": 2, "customer_country": "C"}]), t2)
    got = sorted((r.customer_id, r.valid_from, r.valid_to, r.customer_country) for r in store.versions().collect())
    assert got == [(1, t1, None, "A"), (2, t1, t2, "B"), (2, t2, None, "C")]


def test_input_sizing_reads_file_sizes(spark, sf_small):
    import os

    from starmart.session import input_bytes

    expected = sum(
        os.path.getsize(os.path.join(root, f))
        for root, _, files in os.walk(sf_small)
        for f in files
    )
    assert input_bytes(spark, [sf_small]) == expected


def test_a_run_counts_only_with_its_marker(spark, tmp_path, monkeypatch):
    store = _store(spark, tmp_path)
    t1, t2 = dt.datetime(2022, 1, 1), dt.datetime(2023, 1, 1)
    store.apply(_extract(spark, [{"customer_id": 1, "customer_country": "A"}]), t1)
    before = store.versions().collect()

    def stop(*_):
        raise OSError("stopped before the marker")

    later = _extract(spark, [{"customer_id": 1, "customer_country": "B"}])
    with monkeypatch.context() as patched:
        patched.setattr("starmart.operators.history.touch", stop)
        with pytest.raises(OSError):
            store.apply(later, t2)
    assert store.applied_runs() == [t1] and store.versions().collect() == before
    assert store.apply(later, t2) == {"opened": 1, "closed": 1, "kept": 0}
    got = sorted((r.customer_country, r.valid_from, r.valid_to) for r in store.versions().collect())
    assert got == [("A", t1, t2), ("B", t2, None)]


def test_same_extract_at_a_later_time_changes_nothing(spark, tmp_path):
    store = _store(spark, tmp_path)
    rows = [
        {"customer_id": 1, "customer_country": "A", "customer_phone_number": None},
        {"customer_id": 2, "customer_country": None, "customer_phone_number": 5},
        {"customer_id": 3, "customer_country": " padded ", "customer_phone_number": 7},
    ]
    t1, t2 = dt.datetime(2022, 1, 1), dt.datetime(2023, 1, 1)
    store.apply(_extract(spark, rows), t1)
    first = sorted(map(repr, store.versions().collect()))
    store.apply(_extract(spark, rows), t2)
    assert sorted(map(repr, store.versions().collect())) == first
    assert store.applied_runs() == [t1, t2]


def test_new_extract_extends_stored_history(spark):
    src = write_source(
        {"customer_extracts": [{"extract_ts": T(2022, 1, 1), "customer_id": 1, "customer_country": "A"}]}
    )
    w = TravelWarehouse(spark, src)
    w.replay_history()
    # A made-up extract arriving after the stored ones.
    extract = spark.createDataFrame(
        [(1, None, None, None, None, " B ", None), (2, None, None, None, None, "C", None)], CUSTOMERS
    )
    counts = w.apply_customer_extract(extract, T(2023, 1, 1))
    assert counts == {"opened": 2, "closed": 1, "kept": 0}
    current = {r.customer_id: r.customer_country for r in history.current_customers(spark, src).collect()}
    assert current == {-1: None, 1: "B", 2: "C"}
    with pytest.raises(ValueError):
        w.apply_customer_extract(extract, T(2022, 6, 1))
