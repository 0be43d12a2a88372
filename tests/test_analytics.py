"""Approximate and analytic jobs checked against exact or brute-force answers."""

from __future__ import annotations

import math
from collections import defaultdict, deque
from datetime import timedelta

from pyspark.sql import functions as F

from starmart.operators.sketches import frequent_items
from starmart.plans import analytics
from starmart.plans.warehouse import TravelWarehouse
from tests.oracle import duck


def test_distinct_customers_within_bounds(spark, sf_medium):
    got = {
        (r.airline_id, r.year_month): r.distinct_customers
        for r in analytics.approx_distinct_customers_by_airline_month(spark, sf_medium).collect()
    }
    exact = dict(
        ((a, ym), n)
        for a, ym, n in duck(sf_medium).execute(
            """select airline_id, strftime(departure_date, '%Y-%m'), count(distinct customer_id)
               from flight_bookings
               where customer_id is not null and airline_id is not null and departure_date is not null
               group by 1, 2"""
        ).fetchall()
    )
    assert set(got) == set(exact)
    for key, n in exact.items():
        if n < 100:
            assert got[key] == n, key
        else:
            assert abs(got[key] - n) <= 0.05 * n, key


def test_price_percentiles_rank_bounds(spark, sf_medium):
    got = analytics.approx_price_percentiles(spark, sf_medium).collect()
    rows = duck(sf_medium).execute(
        """select nullif(trim(travel_class, ' '), '') as c, year(departure_date) as y, price
           from flight_bookings where price is not null and departure_date is not null"""
    ).fetchall()
    groups = defaultdict(list)
    for c, y, p in rows:
        groups[(c, y)].append(p)
    assert {(r.travel_class, r.departure_year) for r in got} == set(groups)
    for r in got:
        prices = sorted(groups[(r.travel_class, r.departure_year)])
        n = len(prices)
        assert r.priced_lines == n
        for q, value in [(0.5, r.p50_price), (0.9, r.p90_price)]:
            target = math.ceil(q * n)
            lo = sum(1 for p in prices if p < value) + 1
            hi = sum(1 for p in prices if p <= value)
            assert value in prices
            distance = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert distance <= 0.01 * n


def test_equally_frequent_items_fill_all_places(spark):
    pairs = spark.range(60_000).select((F.col("id") % 300).alias("a"), F.floor(F.col("id") / 300).alias("b"))
    got = frequent_items(pairs, ["a", "b"], 100, tracked=1000).collect()
    assert len({(r.a, r.b) for r in got}) == 100
    assert all(abs(r["count"] - 1) <= 60 for r in got)
    assert len(frequent_items(pairs.limit(7), ["a", "b"], 100).collect()) == 7


def test_top_routes_bounds(spark, sf_medium):
    got = analytics.approx_top_routes(spark, sf_medium).collect()
    exact = {
        (s, d): n
        for s, d, n in duck(sf_medium).execute(
            """select airport_src, airport_dst, count(*) from flight_bookings
               where airport_src is not null and airport_dst is not null group by 1, 2"""
        ).fetchall()
    }
    total = sum(exact.values())
    counts = sorted(exact.values(), reverse=True)
    c = counts[min(99, len(counts) - 1)]
    reported = {(r.airport_src, r.airport_dst): r.bookings for r in got}
    assert len(reported) == min(100, len(exact))
    for pair, est in reported.items():
        assert abs(est - exact[pair]) <= 0.001 * total
        assert exact[pair] >= c - 0.002 * total
    for pair, n in exact.items():
        if n > c + 0.002 * total:
            assert pair in reported


def test_reachability_matches_breadth_first_search(spark, sf_small):
    edges = duck(sf_small).execute(
        """select distinct airport_src, airport_dst from flight_bookings
           where airport_src is not null and airport_dst is not null and airport_src <> airport_dst"""
    ).fetchall()
    graph = defaultdict(set)
    for s, d in edges:
        graph[s].add(d)
    expected = {}
    for origin in list(graph):
        seen = {origin: 0}
        queue = deque([origin])
        while queue:
            node = queue.popleft()
            for nxt in graph.get(node, ()):
                if nxt not in seen:
                    seen[nxt] = seen[node] + 1
                    queue.append(nxt)
        for dest, legs in seen.items():
            if dest != origin:
                expected[(origin, dest)] = legs
    got = {
        (r.origin, r.destination): r.min_legs
        for r in analytics.airport_reachability(spark, sf_small).collect()
    }
    assert got == expected


def test_segments_conserve_bookings(spark, sf_small):
    seg = analytics.customer_segments(spark, sf_small)
    rows = seg.collect()
    assert len({r.customer_id for r in rows}) == len(rows)
    assert all(1 <= s <= 5 for r in rows for s in (r.r_score, r.f_score, r.m_score))
    flights, stays = duck(sf_small).execute(
        """select (select count(*) from flight_bookings where customer_id is not null),
                  (select count(*) from hotel_bookings where customer_id is not null)"""
    ).fetchone()
    assert sum(r.flight_bookings for r in rows) == flights
    assert sum(r.hotel_bookings for r in rows) == stays
    assert {r.segment for r in rows} <= {
        "champions", "loyal", "new", "at_risk", "hibernating", "needs_attention"
    }


def test_forecast_beats_zero_on_held_out_weeks(spark, sf_medium):
    w = TravelWarehouse(spark, sf_medium)
    daily = analytics.daily_service_counts(w)
    # Hold out four weeks well inside the booked span, where demand is steady.
    span = daily.agg(F.min("service_date"), F.max("service_date")).first()
    cutoff = span[0] + (span[1] - span[0]) // 2
    forecast = analytics.forecast_daily_bookings(daily, cutoff, horizon=28).collect()
    actual = {
        (r.service_type_name, r.service_date): r.bookings
        for r in daily.where(
            (F.col("service_date") > F.lit(cutoff))
            & (F.col("service_date") <= F.lit(cutoff + timedelta(days=28)))
        ).collect()
    }
    assert len(forecast) == 2 * 28
    err_model = sum(abs(r.forecast_bookings - actual.get((r.service_type_name, r.forecast_date), 0)) for r in forecast)
    err_zero = sum(actual.get((r.service_type_name, r.forecast_date), 0) for r in forecast)
    assert err_model < err_zero
    assert all(r.lower_bookings <= r.forecast_bookings <= r.upper_bookings for r in forecast)


def test_demand_forecast_covers_days_after_last_booking(spark, sf_small):
    fc = analytics.booking_demand_forecast(spark, sf_small).collect()
    last = duck(sf_small).execute(
        """select max(d) from (select departure_date d from flight_bookings
           union all select check_in_date from hotel_bookings)"""
    ).fetchone()[0]
    assert {r.service_type_name for r in fc} == {"flight", "hotel"}
    assert min(r.forecast_date for r in fc) == last + timedelta(days=1)
    assert max(r.forecast_date for r in fc) == last + timedelta(days=analytics.FORECAST_DAYS)
