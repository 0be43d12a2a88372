"""Fill-in-the-middle examples and exact duplicates against plain Python on small made-up texts."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starmart.llm import exact_duplicates, fill_in_middle

TAGS = ("<P>", "<S>", "<M>")
ODD_TEXTS = [None, "", " ", "a\x00b", "é", "日本 語", "<P", "x<S>y", "a<", "\U0001f600\U0001f600 ok", "A1b2\r\nC", "word " * 5000, "x" * 200_000, "\t" * 50_000]


@pytest.fixture(scope="module")
def rows():
    random.seed(5)
    made = ["".join(random.choice("ab <é\n>PSM1") for _ in range(random.randrange(60))) for _ in range(300)]
    texts = ODD_TEXTS + made
    return [*enumerate(texts), (None, "no id here"), (None, "no id here"), (7, "a second text"), (8, texts[8]), (8, texts[8])]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, output string")


def example(key, text):
    """The example by slicing a list of units."""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, low), (low, high), (high, None)))
    if not text or any(t in text for t in TAGS) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_slices_of_unit_lists(docs, rows):
    made = fill_in_middle.fill_in_middle(docs)
    found = made.withColumn("restored", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    expected = [(key, *example(key, text or ""), text or "") for key, text in rows]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    assert fill_in_middle.fill_in_middle(docs.where("false")).count() == 0


@pytest.mark.parametrize("partitions", [1, 40])
def test_exact_duplicates_equal_brute_force(spark, docs, rows, partitions):
    # One group holds a third of all rows and spreads over several ranges.
    copies = [(1000 + i, "same  text" + " " * (i % 3)) for i in range(160)]
    table = docs.select("doc_id", "text").union(spark.createDataFrame(copies, "doc_id long, text string"))
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = exact_duplicates.group_duplicates(table).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 4)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    groups = defaultdict(list)
    for key, text in rows + copies:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), key is None, key))
    expected = []
    for text, members in groups.items():
        members.sort(key=lambda m: (m[0], m[1], m[2] or 0))
        for i, (_, _, key) in enumerate(members):
            expected.append((key, members[0][2], len(members), i == 0, hashlib.sha256(text.encode()).hexdigest()))
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_exact_duplicates_of_an_empty_table(docs):
    assert exact_duplicates.group_duplicates(docs.where("false")).count() == 0
