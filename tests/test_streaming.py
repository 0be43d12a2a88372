"""Streaming jobs fed in several micro-batches, stopped and restarted midway."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from starmart.plans import reference_sql
from starmart.sources.raw import read_declared
from starmart.streaming.changes import (
    StreamedDailyTotals,
    StreamedHourlyCounts,
    StreamedLateness,
)
from starmart.streaming.feed import read_change_stream
from tests.oracle import assert_same

PARTS = 5


def _split_feed(source_dir: str, folder: str) -> list[str]:
    """Feed files in arrival (change id) order; redelivered copies go to the last file."""
    table = pq.read_table(os.path.join(source_dir, "flight_booking_changes.parquet"))
    table = table.sort_by("change_id")
    ids = table.column("change_id").to_pylist()
    first_seen, originals, copies = set(), [], []
    for i, cid in enumerate(ids):
        (copies if cid in first_seen else originals).append(i)
        first_seen.add(cid)
    chunk = max(1, len(originals) // PARTS + 1)
    paths = []
    for p in range(PARTS):
        rows = originals[p * chunk:(p + 1) * chunk]
        if p == PARTS - 1:
            rows = rows + copies
        path = os.path.join(folder, f"part-{p:02d}.parquet")
        pq.write_table(table.take(pa.array(rows, pa.int64())), path)
        paths.append(path)
    assert sum(pq.read_metadata(p).num_rows for p in paths) == table.num_rows
    return paths


@pytest.fixture()
def feed_parts(sf_small):
    full = tempfile.mkdtemp(prefix="feed-all-")
    paths = _split_feed(sf_small, full)
    live = tempfile.mkdtemp(prefix="feed-live-")
    return paths, live


def _deliver(paths, live, upto):
    """Copy feed files into the watched folder, each arriving after the previous one."""
    for i, path in enumerate(paths[:upto]):
        target = os.path.join(live, os.path.basename(path))
        if not os.path.exists(target):
            with open(path, "rb") as src, open(target, "wb") as dst:
                dst.write(src.read())
            arrival = 1_700_000_000 + 60 * i
            os.utime(target, (arrival, arrival))


def _run_in_two_sessions(spark, job, paths, live):
    """Two stream runs over one checkpoint: the first sees 2 files, the second all."""
    _deliver(paths, live, 2)
    job.start(read_change_stream(spark, live, max_files_per_trigger=1))
    _deliver(paths, live, PARTS)
    job.start(read_change_stream(spark, live, max_files_per_trigger=1))
    job.start(read_change_stream(spark, live, max_files_per_trigger=1))


def test_hourly_counts_survive_restart(spark, sf_small, feed_parts):
    paths, live = feed_parts
    counts = StreamedHourlyCounts(spark, tempfile.mkdtemp(prefix="hourly-"))
    _run_in_two_sessions(spark, counts, paths, live)
    assert_same(counts.counts(), sf_small, reference_sql("stream_hourly_change_counts", "starmart.streaming"))


def test_lateness_survives_restart(spark, sf_small, feed_parts):
    paths, live = feed_parts
    late = StreamedLateness(spark, tempfile.mkdtemp(prefix="late-"))
    _run_in_two_sessions(spark, late, paths, live)
    assert_same(late.days(), sf_small, reference_sql("stream_late_changes", "starmart.streaming"))


def test_lateness_counts_a_delayed_file(spark, sf_small, feed_parts):
    paths, live = feed_parts
    late = StreamedLateness(spark, tempfile.mkdtemp(prefix="delayed-"))
    _run_in_two_sessions(spark, late, paths[::-1], live)
    assert_same(late.days(), sf_small, reference_sql("stream_late_changes", "starmart.streaming"))


def test_feed_split_keeps_every_row(sf_small):
    folder = tempfile.mkdtemp(prefix="feed-check-")
    paths = _split_feed(sf_small, folder)
    total = pq.read_metadata(os.path.join(sf_small, "flight_booking_changes.parquet")).num_rows
    assert sum(pq.read_metadata(p).num_rows for p in paths) == total
    ids = pa.concat_tables([pq.read_table(p) for p in paths]).column("change_id")
    assert pc.count_distinct(ids).as_py() <= total


def _base(spark, source):
    return read_declared(spark, os.path.join(source, "flight_bookings.parquet"), "flight_bookings")


def test_repeating_a_folded_batch_changes_nothing(spark, sf_small, feed_parts):
    paths, live = feed_parts
    totals = StreamedDailyTotals(spark, _base(spark, sf_small), tempfile.mkdtemp(prefix="again-"), compact_every=1)
    _deliver(paths, live, 2)
    totals.start(read_change_stream(spark, live, max_files_per_trigger=1))
    before = sorted(map(repr, totals.totals().collect()))
    totals.write_batch(read_declared(spark, paths[1], "flight_booking_changes"), 1)
    assert sorted(map(repr, totals.totals().collect())) == before


def test_streams_over_an_empty_base(spark, sf_small, feed_parts):
    paths, live = feed_parts
    _deliver(paths, live, PARTS)
    totals = StreamedDailyTotals(spark, _base(spark, sf_small).limit(0), tempfile.mkdtemp(prefix="empty-"))
    totals.start(read_change_stream(spark, live))
    lines = totals.flights.table()
    assert lines.count() == sum(r.total_bookings for r in totals.totals().collect()) > 0
