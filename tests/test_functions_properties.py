"""Calendar and age expressions agree with Python's calendar on generated dates."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.functions.calendar import age_in_years, calendar_attributes

DATES = st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 12, 31))


@settings(max_examples=5, deadline=None)
@given(st.lists(DATES, min_size=1, max_size=200, unique=True))
def test_calendar_attributes_match_python(spark, dates):
    df = spark.createDataFrame([(d,) for d in dates], "d date").select(*calendar_attributes("d"))
    for r in df.collect():
        d = r.full_date
        assert r.date_key == int(d.strftime("%Y%m%d"))
        assert (r.day, r.month, r.year) == (d.day, d.month, d.year)
        assert r.quarter == (d.month - 1) // 3 + 1
        assert r.week_of_year == d.isocalendar()[1]
        assert r.month_name == d.strftime("%B")
        assert r.day_of_week == d.strftime("%A")
        assert r.is_weekend == (d.isoweekday() >= 6)
        assert r.year_month == d.strftime("%Y-%m")


def _age(birth: dt.date, on: dt.date) -> int:
    return on.year - birth.year - ((on.month, on.day) < (birth.month, birth.day))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(DATES, DATES), min_size=1, max_size=200))
def test_age_is_whole_years_completed(spark, pairs):
    df = spark.createDataFrame(pairs, "b date, o date").select("b", "o", age_in_years("b", "o").alias("age"))
    for r in df.collect():
        assert r.age == _age(r.b, r.o)


TEXT = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("ab Z\t é")), max_size=8))


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=200))
def test_clean_text_trims_ascii_spaces_only(spark, values):
    from starmart.functions.text import clean_text

    df = spark.createDataFrame([(v,) for v in values], "v string").select("v", clean_text("v").alias("c"))
    for r in df.collect():
        expected = None if r.v is None else (r.v.strip(" ") or None)
        assert r.c == expected


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-10**12, 10**12)), TEXT, TEXT), min_size=1, max_size=100))
def test_composite_key_is_md5_of_joined_parts(spark, rows):
    import hashlib

    from starmart.functions.keys import composite_key

    df = spark.createDataFrame(rows, "a bigint, b string, c string").select(
        "a", "b", "c", composite_key("a", "b", "c").alias("k")
    )
    for r in df.collect():
        text = "|".join("" if p is None else str(p) for p in (r.a, r.b, r.c))
        assert r.k == hashlib.md5(text.encode("utf-8")).hexdigest()
