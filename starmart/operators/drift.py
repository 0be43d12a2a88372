"""Compare successive full extracts of one table, column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import bounded_broadcast


def extract_changes(extracts: DataFrame, key: str, ts_col: str = "extract_ts") -> DataFrame:
    """What changed in each extract since the one before it.

    ``extracts`` holds full extracts told apart by ``ts_col``; rows with equal ``key`` and time
    are copies.  One row per extract and value column: ``ids``, ``added_ids`` and ``removed_ids``
    of the extract, ``null_values`` and ``changed_values`` of the column (NULL equals NULL).  The
    first extract only adds ids.
    """
    columns = [c for c in extracts.columns if c not in (key, ts_col)]
    in_time = Window.orderBy(ts_col)
    # One row per extract, so a window without partitions stays small.
    runs = extracts.select(ts_col).distinct().select(
        ts_col, F.lag(ts_col).over(in_time).alias("__before"), F.lead(ts_col).over(in_time).alias("__after")
    )
    per_id = Window.partitionBy(key).orderBy(ts_col)
    rows = extracts.dropDuplicates([key, ts_col]).select(
        ts_col,
        *columns,
        F.lag(ts_col).over(per_id).alias("__seen"),
        F.lead(ts_col).over(per_id).alias("__next"),
        F.lag(F.struct(*columns)).over(per_id).alias("__old"),
    ).join(bounded_broadcast(runs), ts_col)
    stays = F.coalesce(F.col("__seen") == F.col("__before"), F.lit(False))
    leaves = F.col("__after").isNotNull() & ~F.col("__next").eqNullSafe(F.col("__after"))
    counts = rows.groupBy(ts_col).agg(
        F.count(F.lit(1)).alias("ids"),
        F.count_if(~stays).alias("added_ids"),
        F.count_if(leaves).alias("__leaving"),
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.count_if(F.col(c).isNull()).alias("null_values"),
                F.count_if(stays & ~F.col(c).eqNullSafe(F.col("__old")[c])).alias("changed_values"),
            ).alias(f"__of_{c}")
            for c in columns
        ],
    )
    removed = F.coalesce(F.lag("__leaving").over(in_time), F.lit(0))
    return counts.withColumn("removed_ids", removed).select(
        ts_col, "ids", "added_ids", "removed_ids", F.inline(F.array(*[f"__of_{c}" for c in columns]))
    )
