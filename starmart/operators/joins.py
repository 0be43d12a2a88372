"""Dimension lookups for facts: by id, by open version, and as of a date.

Every lookup is a left equi-join, so fact rows are never dropped, and a miss or a
NULL id takes the dimension's unknown key.  The dimension side is first reduced to
one key per id (a small aggregate whose hash partitioning the join then reuses), so
a repeated id in a dimension can never multiply fact rows.

Broadcast is only hinted for a dimension proven small by ``bounded_broadcast``;
otherwise Spark plans a shuffle join, which adaptive execution may still turn into a
broadcast from measured sizes.  In a shuffle join, adaptive skew handling splits the
partition of a hot id (a dominant carrier or customer, or the rows without an id) into
several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Row bound under which a dimension side is broadcast to every executor.
BROADCAST_MAX_ROWS = 200_000
# Bits of one bitmap of ``bitmap_construct_agg``.
BITMAP_BITS = 32_768
# Bits per key of ``possibly_among``: about one row in 32 passes without a match.
BITS_PER_KEY = 32
# Bitmaps broadcast at most (64 MB); with more keys, more rows pass without a match.
MAX_BITMAPS = 16_384


def bounded_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Hint a broadcast only if ``df`` holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows per partition, so it is cheap for
    small tables and bounded for large ones; beyond the bound the plain DataFrame is
    returned and Spark shuffles instead.  ``max_rows`` defaults to
    ``BROADCAST_MAX_ROWS``.
    """
    if max_rows is None:
        max_rows = BROADCAST_MAX_ROWS
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def possibly_among(rows: DataFrame, column: str, keys: DataFrame, output: str) -> DataFrame:
    """``rows`` with the boolean ``output``: false only where ``column`` is surely not in ``keys``.

    ``keys`` has a column of the same name, and is read twice.  Its hashes are broadcast as bitmaps,
    a few bytes per key, so that a join need only shuffle the rows that may find a match.
    """
    bitmaps = min(MAX_BITMAPS, keys.count() * BITS_PER_KEY // BITMAP_BITS + 1)
    slot = F.pmod(F.xxhash64(column), F.lit(bitmaps * BITMAP_BITS))
    number, position = F.floor(slot / BITMAP_BITS), slot % BITMAP_BITS
    sets = keys.groupBy(number.alias("bitmap number")).agg(F.bitmap_construct_agg(position).alias("bitmap"))
    joined = rows.withColumn("number of bitmap", number).join(F.broadcast(sets), F.col("number of bitmap") == F.col("bitmap number"), "left")
    byte = F.conv(F.hex(F.substring("bitmap", F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))
    return joined.select(*rows.columns, held.alias(output))


def key_per_id(dim: DataFrame, id_col: str, key_col: str) -> DataFrame:
    """One ``(id, key)`` row per non-NULL id of a dimension."""
    return (
        dim.where(F.col(id_col).isNotNull())
        .groupBy(id_col)
        .agg(F.max(key_col).alias(key_col))
    )


def lookup_key(
    fact: DataFrame,
    keys: DataFrame,
    fact_col: str,
    out_col: str,
    unknown_key: str,
) -> DataFrame:
    """Add ``out_col``: the key of ``fact_col``'s id in ``keys`` (id, key), else unknown.

    ``keys`` must have one row per id (see ``key_per_id``).
    """
    id_col, k = keys.columns
    tmp_id, tmp_key = f"__{out_col}_id", f"__{out_col}_key"
    side = keys.select(F.col(id_col).alias(tmp_id), F.col(k).alias(tmp_key))
    joined = fact.join(side, fact[fact_col] == side[tmp_id], "left")
    return joined.withColumn(out_col, F.coalesce(F.col(tmp_key), F.lit(unknown_key))).drop(tmp_id, tmp_key)


def lookup_as_of(
    fact: DataFrame,
    versions: DataFrame,
    fact_col: str,
    at: Column,
    id_col: str,
    key_col: str,
    out_col: str,
    unknown_key: str,
) -> DataFrame:
    """Add ``out_col``: the key of the version of ``fact_col``'s id valid at ``at``.

    A version is valid at ``t`` when ``valid_from <= t`` and (``valid_to`` is NULL or
    ``t < valid_to``).  The join is an equi-join on the id with the interval as a
    post-filter, so Spark still hash-partitions on the id.  No valid version, or a
    NULL id or time, gives ``unknown_key``.
    """
    tmp_id, tmp_key = f"__{out_col}_id", f"__{out_col}_key"
    tmp_from, tmp_to, tmp_at = f"__{out_col}_from", f"__{out_col}_to", f"__{out_col}_at"
    side = versions.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias(tmp_id),
        F.col(key_col).alias(tmp_key),
        F.col("valid_from").alias(tmp_from),
        F.col("valid_to").alias(tmp_to),
    )
    f = fact.withColumn(tmp_at, at)
    cond = (
        (f[fact_col] == side[tmp_id])
        & (side[tmp_from] <= f[tmp_at])
        & (side[tmp_to].isNull() | (f[tmp_at] < side[tmp_to]))
    )
    joined = f.join(side, cond, "left")
    return joined.withColumn(out_col, F.coalesce(F.col(tmp_key), F.lit(unknown_key))).drop(
        tmp_id, tmp_key, tmp_from, tmp_to, tmp_at
    )
