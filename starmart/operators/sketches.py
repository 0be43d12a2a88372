"""Approximate aggregates: distinct counts, quantiles and frequent items.

Distinct counts use Spark's HyperLogLog sketches and quantiles its Greenwald-Khanna
summaries; both aggregate map-side, so a hot group costs one sketch per task.

Frequent items use Spark's mergeable frequent-items sketch, so the input is never grouped
by item as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Items a sketch tracks; the error of a count is about N / (0.75 * TRACKED_ITEMS).
TRACKED_ITEMS = 20_000


def approx_distinct(col: Column | str, lg_config_k: int = 14) -> Column:
    """Estimated number of distinct non-NULL values (HLL sketch, ~0.8% standard error).

    Small sets are held exactly by the sketch's list and set modes.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k))


def approx_quantiles(col: Column | str, probabilities: list[float], accuracy: int = 10_000) -> Column:
    """Array of values at the given ranks; rank error at most n/accuracy."""
    c = F.col(col) if isinstance(col, str) else col
    return F.percentile_approx(c, probabilities, accuracy)


def frequent_items(df: DataFrame, cols: list[str], top: int, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """The ``top`` most frequent combinations of ``cols``, with estimated counts in ``count``.

    Counts come from a mergeable sketch of ``tracked`` items per task.  Where many items are
    about equally frequent the sketch can drop them all; other items of ``df`` then fill the
    places, with exact counts.  Fewer rows than ``top`` mean that no more items exist.
    """
    key = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    schema = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in cols)
    sketch = df.select(key.alias("item")).agg(F.expr(f"approx_top_k(item, {top}, {tracked})").alias("top"))
    found = sketch.select(F.explode("top").alias("t")).select(F.from_json("t.item", schema).alias("item"), F.col("t.count").alias("count"))
    found = found.select("item.*", "count").checkpoint()
    short = top - found.count()
    if short > 0:
        others = df.select(*cols).join(F.broadcast(found), cols, "left_anti").distinct().limit(short).checkpoint()
        counted = df.join(F.broadcast(others), cols, "left_semi").groupBy(*cols).agg(F.count(F.lit(1)).alias("count"))
        found = found.unionByName(counted)
    return found.orderBy(F.col("count").desc(), *[F.col(c).asc() for c in cols])
