"""Shortest path lengths over a directed graph held as an edge DataFrame."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import bounded_broadcast
from starmart.session import storage_root

# Edge lists up to this many rows are broadcast to every task.
EDGE_BROADCAST_MAX_ROWS = 2_000_000
# Reached pairs up to this many rows are broadcast for the per-round anti-join.
REACHED_BROADCAST_MAX_ROWS = 4_000_000


def hop_distances(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    partitions: int | None = None,
) -> DataFrame:
    """(origin, destination, min_legs) for every pair joined by a directed path.

    Breadth-first search from all origins at once.  Round ``n`` extends the pairs
    first reached in round ``n - 1`` by one (broadcast) edge and keeps those not
    reached before.  Frontiers are hash-partitioned by origin and cut with
    ``checkpoint()`` into the shared checkpoint folder, so every candidate of one
    origin is produced in one task: the map-side half of the per-round ``distinct``
    removes all repeats there, and the shuffle carries distinct pairs only.  While
    the reached pairs stay under a row bound, the anti-join against them is a
    broadcast join.  Pairs of a node with itself are left out.
    """
    spark = edges.sparkSession
    storage_root(spark)  # makes sure the checkpoint folder is set
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    e = (
        edges.select(F.col(src).alias("e_src"), F.col(dst).alias("e_dst"))
        .where(F.col("e_src").isNotNull() & F.col("e_dst").isNotNull() & (F.col("e_src") != F.col("e_dst")))
        .distinct()
        .checkpoint()
    )
    e = bounded_broadcast(e, EDGE_BROADCAST_MAX_ROWS)
    frontier = (
        e.select(F.col("e_src").alias("origin"), F.col("e_dst").alias("destination"))
        .repartition(n, "origin")
        .checkpoint()
    )
    rounds = [(1, frontier)]
    reached_rows = frontier.count()
    found = reached_rows
    legs = 1
    while found:
        reached = reduce(DataFrame.unionByName, [f for _, f in rounds])
        if reached_rows <= REACHED_BROADCAST_MAX_ROWS:
            reached = F.broadcast(reached)
        frontier = (
            frontier.join(e, frontier["destination"] == e["e_src"])
            .select("origin", F.col("e_dst").alias("destination"))
            .where(F.col("origin") != F.col("destination"))
            .distinct()
            .join(reached, ["origin", "destination"], "left_anti")
            .checkpoint()
        )
        legs += 1
        found = frontier.count()
        reached_rows += found
        if found:
            rounds.append((legs, frontier))
    return reduce(
        DataFrame.unionByName,
        [f.withColumn("min_legs", F.lit(k).cast("int")) for k, f in rounds],
    ).select("origin", "destination", "min_legs")
