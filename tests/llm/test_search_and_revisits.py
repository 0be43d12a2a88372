"""Exact vector search against brute force, and revisits on small made-up crawls."""

from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from starmart.llm import revisits, vector_search


def test_nearest_equals_brute_force(spark):
    source = np.random.default_rng(2)
    vectors = [source.normal(0, 0.2, 8).tolist() for _ in range(300)]
    vectors[10:40] = [vectors[10]] * 30
    rows = [*enumerate(vectors), (300, None), (301, [None] * 8), (302, [float("nan")] * 8), (303, [float("inf")] * 8)]
    rows = [(i, v, "clash") for i, v in rows]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string").repartition(3)
    steps = np.floor(256 * np.array(vectors)).astype(int)
    expected = []
    for q in range(0, 300, 20):
        scores = steps @ steps[q]
        order = [int(i) for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        expected += [(q, k + 1, i, int(scores[i])) for k, i in enumerate(order)]
    assert sorted(map(tuple, vector_search.nearest(table, F.col("vec_id") % 20 == 0, 5).collect())) == expected
    assert vector_search.nearest(table.where("false"), F.lit(True), 5).count() == 0


def test_revisits(spark):
    def at(day, hour=0):
        return datetime(2024, 1, day, hour)

    def tag(value, *more):
        return [("ETag", value), *more]

    rows = [
        (1, "http://www.A.example/x/#top", at(1), 200, tag("v1", ("Content-Length", "9"), ("Age", "1"))),
        (2, "https://a.example/x", at(1), 304, tag("v1")),
        (3, "https://a.example/x", at(1, 5), 304, tag('W/v1', ("Content-Length", "0"), ("age", "7"))),
        (4, "https://a.example/x", at(9), 304, tag("v2")),
        (5, "https://a.example/x", at(10), 304, None),
        (6, "https://b.example/", at(1), 304, tag("v1")),
        (7, None, at(1), 304, None),
        (8, "https://a.example/x", None, 304, None),
    ]
    records = spark.createDataFrame(rows, f"record_id long, url string, fetched_at timestamp, status int, headers {revisits.HEADERS}")
    found = {r.record_id: r for r in revisits.resolve_revisits(records).collect()}
    assert {i: (r.outcome, r.response_id) for i, r in found.items()} == {
        2: ("missing", None), 3: ("resolved", 1), 4: ("changed", None), 5: ("resolved", 1), 6: ("missing", None), 7: ("missing", None), 8: ("missing", None),
    }
    assert {(h.name, h.value) for h in found[3].headers} == {("ETag", "W/v1"), ("Content-Length", "9"), ("age", "7")}
    assert revisits.resolve_revisits(records.where("false")).count() == 0
