"""Split arriving rows into those that meet a table's declared constraints and those that do not.

A row gets the first reason that applies.  Rules that look at one row, or at the masters it
refers to, come first; only rows that pass them compete for a key.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import bounded_broadcast
from starmart.operators.quality import orphans_by_column
from starmart.session import storage_root

# Copies of one row made by a single step, so that a row sent a billion times needs no huge array.
COPIES_AT_ONCE = 10_000
# Broken values or keys that are broadcast; beyond that the whole rows are shuffled to meet them.
MAX_BROADCAST_KEYS = 1_000_000


def with_rejection_reason(
    rows: DataFrame, texts: list[str], max_length: int, references: list[tuple[str, DataFrame, str]]
) -> DataFrame:
    """Add ``reason``: 'too_long', 'unknown_<column>' for the first value without a master row, or NULL.

    ``references`` lists (column, master table, its key).  NULL refers to nothing and passes.
    Values compare exactly as stored.  The values without a master row are found first, from the
    referring columns alone, so that whole rows need not be shuffled to meet a large master table.
    """
    storage_root(rows.sparkSession)
    unknown = orphans_by_column(rows, references).checkpoint()
    too_long = reduce(lambda a, c: a | F.coalesce(F.length(c) > max_length, F.lit(False)), texts, F.lit(False))
    reason, columns = F.when(too_long, "too_long"), rows.columns
    for column, _, _ in references:
        missing = f"unknown {column}"
        values = unknown.where(F.col("column_name") == column).select(F.col("value").alias(missing))
        rows = rows.join(bounded_broadcast(values, MAX_BROADCAST_KEYS), F.col(column).cast("string") == F.col(missing), "left")
        reason = reason.when(F.col(missing).isNotNull(), f"unknown_{column}")
    return rows.select(*columns, reason.alias("reason"))


def _same_key(keys: list[str]) -> Column:
    return reduce(and_, (F.col(k).eqNullSafe(F.col(f"repeated {k}")) for k in keys))


def _repeated(rows: DataFrame, times: Column) -> DataFrame:
    """Every row ``times`` times."""
    chunks = F.explode(F.sequence(F.lit(0).cast("long"), times - 1, F.lit(COPIES_AT_ONCE).cast("long"))).alias("chunk")
    inside = F.explode(F.sequence("chunk", F.least(F.col("chunk") + COPIES_AT_ONCE, times) - 1)).alias("copy")
    return rows.where(times > 0).select("*", chunks).select("*", inside).drop("chunk", "copy")


def reject_repeated_keys(rows: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected rows with their ``reason``) so that ``keys`` are unique.

    ``rows`` has a ``reason``; rows that already have one are rejected with it.  Of the others,
    rows that share a key and are equal in every column load once, and the surplus is rejected as
    'copy'.  Where any column differs, all rows of the key are rejected as 'conflicting_key'.
    NULL equals NULL.

    Keys are counted first, which sends one partial count per key and task; only rows of repeated
    keys are then compared.  Both the repeated keys and their rows are stored, since accepted and
    rejected rows come from them.
    """
    storage_root(rows.sparkSession)
    columns = [c for c in rows.columns if c != "reason"]
    sound = rows.where(F.col("reason").isNull()).select(*columns)
    counted = sound.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1")
    repeated_keys = counted.select(*(F.col(k).alias(f"repeated {k}") for k in keys)).checkpoint()
    repeated_keys = bounded_broadcast(repeated_keys, MAX_BROADCAST_KEYS)
    single = sound.join(repeated_keys, _same_key(keys), "left_anti")
    repeated = sound.join(repeated_keys, _same_key(keys), "left_semi").checkpoint()

    whole = F.struct(*columns)
    groups = repeated.groupBy(*(F.col(k).alias(f"repeated {k}") for k in keys)).agg(
        F.min(whole).alias("lowest"), F.max(whole).alias("highest"), F.count("*").alias("n")
    )
    equal = F.col("lowest").eqNullSafe(F.col("highest"))
    copies = _repeated(groups.where(equal).select("lowest.*", "n"), F.col("n") - 1).select(*columns, F.lit("copy").alias("reason"))
    conflicting = repeated.join(groups.where(~equal), _same_key(keys), "left_semi").select("*", F.lit("conflicting_key").alias("reason"))
    accepted = single.unionByName(groups.where(equal).select("lowest.*"))
    return accepted, rows.where(F.col("reason").isNotNull()).unionByName(copies).unionByName(conflicting)
