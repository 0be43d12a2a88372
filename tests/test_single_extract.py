"""Reporting what one customer extract changed in the stored history."""

from __future__ import annotations

import pytest

from starmart.plans import history
from tests.oracle import normalise
from tests.tiny import T, write_source

FIRST, SECOND, THIRD = T(2022, 1, 1), T(2023, 1, 1), T(2024, 1, 1)


def _row(at, customer, country):
    return {"extract_ts": at, "customer_id": customer, "customer_country": country}


def _changes(spark, source, at=None):
    rows = history.snapshot_single_extract(spark, source, at).select("event", "customer_id", "customer_country")
    return sorted(normalise(rows.collect()))


def test_reports_opened_and_closed_versions_each_time(spark):
    source = write_source({"customer_extracts": [
        _row(FIRST, 1, "Peru"), _row(FIRST, 2, "Chad"), _row(FIRST, 3, None),
        _row(SECOND, 1, "Cuba"), _row(SECOND, 3, " "), _row(SECOND, 4, "Fiji"),
        _row(THIRD, 1, "Cuba"), _row(THIRD, 2, "Chad"), _row(THIRD, 3, None), _row(THIRD, 4, "Fiji"),
    ]})
    second = [("closed", 1, "Peru"), ("closed", 2, "Chad"), ("opened", 1, "Cuba"), ("opened", 4, "Fiji")]
    assert _changes(spark, source, SECOND) == second
    assert _changes(spark, source) == [("opened", 2, "Chad")]
    assert _changes(spark, source, SECOND) == second


def test_a_time_without_an_extract_is_an_error(spark):
    source = write_source({"customer_extracts": [_row(FIRST, 1, "Peru")]})
    with pytest.raises(ValueError, match="no customer extract"):
        history.snapshot_single_extract(spark, source, SECOND)


def test_an_empty_table_changes_nothing(spark):
    assert _changes(spark, write_source({})) == []
