"""Change-data-capture operators: validate a change feed and upsert it into a table.

A feed row carries ``change_id``, ``changed_at``, ``op`` ('I' insert, 'U' update,
'D' delete) and the line's columns.  Copies sharing a ``change_id`` are one change.
Per line key the *winning* change has the latest ``changed_at``, ties broken by the
larger ``change_id``, so arrival order never matters and a late change cannot
override a later one.

Winners come from one grouped ``max_by`` per key, which Spark combines map-side
before the shuffle, so a key changed many times costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALID_OPS = ["I", "U", "D"]


def one_per_change(changes: DataFrame, id_col: str = "change_id") -> DataFrame:
    """Collapse redelivered copies: one row per change id."""
    return changes.dropDuplicates([id_col])


def rejection_reason(key_cols: list[str], op_col: str = "op") -> Column:
    """First failing rule: 'null_op', 'unknown_op' (exact, case-sensitive), 'null_key'."""
    op = F.col(op_col)
    null_key = F.lit(False)
    for c in key_cols:
        null_key = null_key | F.col(c).isNull()
    return (
        F.when(op.isNull(), F.lit("null_op"))
        .when(~op.isin(*VALID_OPS), F.lit("unknown_op"))
        .when(null_key, F.lit("null_key"))
    )


def split_changes(changes: DataFrame, key_cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """(valid changes, rejected changes with a ``reason``), copies collapsed."""
    tagged = one_per_change(changes).withColumn("reason", rejection_reason(key_cols))
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    rejected = tagged.where(F.col("reason").isNotNull())
    return valid, rejected


def latest_per_key(
    valid: DataFrame, key_cols: list[str], order_cols: tuple[str, str] = ("changed_at", "change_id")
) -> DataFrame:
    """The winning change per key: latest ``changed_at``, then the larger ``change_id``."""
    payload = [c for c in valid.columns if c not in key_cols]
    order = F.struct(*[F.col(c) for c in order_cols])
    winner = F.max_by(F.struct(*[F.col(c) for c in payload]), order).alias("w")
    return valid.groupBy(*key_cols).agg(winner).select(*key_cols, "w.*")


def apply_winners(
    base: DataFrame, winners: DataFrame, key_cols: list[str], op_col: str = "op"
) -> DataFrame:
    """Upsert: keys with a winner take its row ('I'/'U') or vanish ('D').

    Keys without a change keep their base rows unchanged, repeats included.  The
    result has ``base``'s columns in its order.
    """
    kept = base.join(winners.select(*key_cols), key_cols, "left_anti")
    upserts = winners.where(F.col(op_col) != "D").select(*base.columns)
    return kept.unionByName(upserts)


def count_changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: ``rows_removed``, rows of ``before`` missing in ``after``, and ``rows_added``, the reverse.

    Rows compare on all columns of ``before``, NULL equals NULL, and repeated rows count by their number.
    """
    cols = before.columns
    sides = before.withColumn("side", F.lit(-1)).unionByName(after.select(*cols).withColumn("side", F.lit(1)))
    net = sides.groupBy(*cols).agg(F.sum("side").alias("net"))
    return net.agg(
        F.coalesce(F.sum(F.greatest(-F.col("net"), F.lit(0))), F.lit(0)).alias("rows_removed"),
        F.coalesce(F.sum(F.greatest(F.col("net"), F.lit(0))), F.lit(0)).alias("rows_added"),
    )
