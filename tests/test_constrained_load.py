"""A load that lets in only rows within the declared constraints."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from starmart.operators import constraints
from starmart.plans import loads, quality, reference_sql
from starmart.plans.warehouse import TravelWarehouse
from starmart.sources.storage import NAMESPACE_CONF, committed_runs, read_current
from tests.oracle import assert_same


@pytest.fixture(autouse=True)
def fresh_state(spark):
    spark.conf.set(NAMESPACE_CONF, f"test-{uuid.uuid4().hex[:10]}")
    yield
    spark.conf.unset(NAMESPACE_CONF)


@pytest.fixture()
def source_copy(sf_small, tmp_path):
    for name in loads.LOAD_ORDER:
        os.symlink(f"{sf_small}/{name}.parquet", tmp_path / f"{name}.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_rejections_match_reference_sql(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert_same(loads.constrained_load(spark, source), source, reference_sql("constrained_load"))


def test_loaded_tables_break_no_constraint_and_no_row_is_lost(spark, odd_dir):
    base = loads.load_within_constraints(spark, odd_dir)
    raw = TravelWarehouse(spark, odd_dir).raw
    loaded = {name: spark.read.parquet(f"{base}/{name}") for name in loads.LOAD_ORDER}
    assert {name: df.columns for name, df in loaded.items()} == {name: raw.table(name).columns for name in loaded}
    broken = quality.constraint_violations(loaded).where("violations > 0 and table_name like '%bookings'").collect()
    assert broken == []
    for name in ("flight_bookings", "hotel_bookings"):
        both = loaded[name].unionByName(spark.read.parquet(f"{base}/rejected/{name}").drop("reason"))
        assert both.exceptAll(raw.table(name)).count() == 0 and raw.table(name).exceptAll(both).count() == 0


@pytest.mark.parametrize(
    "change, message",
    [
        (lambda df: df.drop("price"), "price is missing"),
        (lambda df: df.withColumn("price", F.col("price").cast("string")), "price is string instead of int"),
        (lambda df: df.withColumn("voucher", F.lit(1)), "voucher is not declared"),
    ],
)
def test_a_changed_schema_is_refused_before_any_write(spark, source_copy, sf_small, change, message):
    os.remove(f"{source_copy}/hotel_bookings.parquet")
    change(spark.read.parquet(f"{sf_small}/hotel_bookings.parquet")).write.parquet(f"{source_copy}/hotel_bookings.parquet")
    with pytest.raises(ValueError, match=f"hotel_bookings .*{message}"):
        loads.constrained_load(spark, source_copy)
    assert not os.path.exists(f"{TravelWarehouse(spark, source_copy).state_root}/raw".removeprefix("file:"))


def test_a_failed_load_leaves_the_previous_one_readable(spark, source_copy, monkeypatch):
    loads.load_within_constraints(spark, source_copy)
    root = f"{TravelWarehouse(spark, source_copy).state_root}/raw"
    before = read_current(spark, root, "flight_bookings").count()
    split = loads.reject_repeated_keys
    monkeypatch.setattr(loads, "reject_repeated_keys", lambda rows, keys: (split(rows, keys)[0].limit(5), split(rows, keys)[1]))
    with pytest.raises(RuntimeError, match="flight_bookings: .* rows arrived"):
        loads.load_within_constraints(spark, source_copy)
    assert len(committed_runs(spark, root)) == 1
    assert read_current(spark, root, "flight_bookings").count() == before


def test_a_row_sent_many_times_loads_once(spark, monkeypatch):
    monkeypatch.setattr(constraints, "COPIES_AT_ONCE", 7)
    rows = spark.range(50).select(F.lit(None).cast("long").alias("id"), F.lit(None).cast("string").alias("note"), F.lit(None).cast("string").alias("reason"))
    rows = rows.union(spark.createDataFrame([(1, "a", None), (1, None, None), (2, "b", None), (3, "c", "unknown_x"), (3, "c", None)], "id long, note string, reason string"))
    accepted, rejected = constraints.reject_repeated_keys(rows, ["id"])
    assert sorted(map(tuple, accepted.collect()), key=repr) == [(2, "b"), (3, "c"), (None, None)]
    counts = {tuple(r) for r in rejected.groupBy("id", "note", "reason").count().collect()}
    assert counts == {(None, None, "copy", 49), (1, "a", "conflicting_key", 1), (1, None, "conflicting_key", 1), (3, "c", "unknown_x", 1)}
