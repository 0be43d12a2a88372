"""Data-quality checks.  Each returns its violations; a check passes when there are none.

Checks that only count share scans: all NULL counts of one table come from a single
aggregate, and every other check reduces its input by key before joining, so no
check ever collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def union_all(parts: list[DataFrame]) -> DataFrame:
    """Union many frames with the same columns, pairing them up level by level.

    A left-deep chain re-analyses the growing plan at every step; pairing keeps the
    work proportional to n log n plan nodes.
    """
    level = list(parts)
    while len(level) > 1:
        level = [
            level[i].unionByName(level[i + 1]) if i + 1 < len(level) else level[i]
            for i in range(0, len(level), 2)
        ]
    return level[0]


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """(table_name, column_name, failures): NULL rows per column, one shared scan."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return agg.unpivot([], columns, "column_name", "failures").select(
        F.lit(table).alias("table_name"), "column_name", F.col("failures").cast("bigint")
    )


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """(value, occurrences) for each non-NULL value held by more than one row."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def values_outside(df: DataFrame, column: str, accepted: list) -> DataFrame:
    """(value, occurrences) of each non-NULL value not in ``accepted`` (exact match)."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*accepted))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def _tagged_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value) for every non-NULL value of ``columns``, values as text."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    )
    return df.select(F.inline(pairs)).where(F.col("value").isNotNull())


def repeated_values_by_column(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, occurrences) of values held more than once, all columns in one pass.

    Values compare as their text, which is exact for integers and strings.
    """
    return (
        _tagged_values(df, columns)
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def orphans_by_column(
    child: DataFrame, references: list[tuple[str, DataFrame, str]]
) -> DataFrame:
    """(column_name, value, occurrences) of child values with no parent, in one pass.

    ``references`` lists (child column, parent frame, parent key column).  The child
    is read once.  Its values and the parents' keys, tagged with the column, are counted
    in one aggregate, so each task sends a value once, however often the child holds it.
    """
    def used(rows: DataFrame, times: int) -> DataFrame:
        return rows.select("column_name", "value", F.lit(times).alias("uses"), F.lit(times == 0).alias("known"))

    found = [used(_tagged_values(child, [c for c, _, _ in references]), 1)]
    for col, parent, key in references:
        keys = parent.select(F.lit(col).alias("column_name"), F.col(key).cast("string").alias("value"))
        found.append(used(keys.where(F.col("value").isNotNull()), 0))
    counted = union_all(found).groupBy("column_name", "value").agg(F.sum("uses").alias("occurrences"), F.max("known").alias("known"))
    return counted.where(~F.col("known")).drop("known")


def repeated_groups(df: DataFrame, keys: list[str]) -> DataFrame:
    """keys + row_count for each key combination held by more than one row (NULLs group)."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def overlapping_versions(dim: DataFrame, id_col: str) -> DataFrame:
    """Closed versions that end after the same id's next version starts.

    Two open versions of one id are not reported (a known blind spot; see
    ``repeated_open_versions``).  The window is partitioned by id.
    """
    w = Window.partitionBy(id_col).orderBy("valid_from")
    with_next = dim.select(
        id_col, "valid_from", "valid_to", F.lead("valid_from").over(w).alias("next_valid_from")
    )
    return with_next.where(
        F.col("valid_to").isNotNull()
        & F.col("next_valid_from").isNotNull()
        & (F.col("valid_to") > F.col("next_valid_from"))
    )


def repeated_open_versions(dim: DataFrame, id_col: str) -> DataFrame:
    """(id, open_versions) for ids with more than one open version."""
    return (
        dim.where(F.col("valid_to").isNull())
        .groupBy(id_col)
        .agg(F.count(F.lit(1)).alias("open_versions"))
        .where(F.col("open_versions") > 1)
    )


def count_rows(df: DataFrame) -> DataFrame:
    """One-row frame holding the row count of ``df`` as ``failures``."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("failures"))


def status(failures: str = "failures") -> F.Column:
    return F.when(F.col(failures) == 0, F.lit("pass")).otherwise(F.lit("fail"))
