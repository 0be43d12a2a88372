"""Dimension builders: id-keyed (type 1), versioned (type 2), calendar and constants."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.calendar import calendar_attributes
from starmart.functions.keys import md5_key, versioned_key


def with_unknown_member(dim: DataFrame, values: dict[str, Any]) -> DataFrame:
    """Append one placeholder row; columns not named in ``values`` are NULL."""
    spark = dim.sparkSession
    row = spark.range(1).select(
        *[F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in dim.schema.fields]
    )
    return dim.unionByName(row)


def type1_dimension(
    df: DataFrame, id_col: str, key_col: str, unknown: dict[str, Any] | None = None
) -> DataFrame:
    """Key each row by the MD5 of its id's text and add the unknown member."""
    dim = df.select(md5_key(id_col).alias(key_col), *df.columns)
    return with_unknown_member(dim, unknown) if unknown is not None else dim


def type2_dimension(
    history: DataFrame,
    id_col: str,
    key_col: str,
    columns: list[str],
    unknown: dict[str, Any] | None = None,
) -> DataFrame:
    """Key each version by MD5 of ``id|valid_from``, flag the open one, add the unknown member."""
    dim = history.select(
        versioned_key(id_col, "valid_from").alias(key_col),
        *columns,
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
    return with_unknown_member(dim, unknown) if unknown is not None else dim


def calendar_dimension(*date_columns: DataFrame) -> DataFrame:
    """One row per distinct non-NULL date among single-column frames; gaps are not filled."""
    dates = None
    for df in date_columns:
        col = df.columns[0]
        d = df.where(F.col(col).isNotNull()).select(F.col(col).alias("full_date"))
        dates = d if dates is None else dates.unionByName(d)
    return dates.distinct().select(*calendar_attributes("full_date"))


def constant_dimension(
    spark: SparkSession, names: list[str], key_col: str, name_col: str
) -> DataFrame:
    """Fixed members keyed by the MD5 of their name."""
    schema = T.StructType([T.StructField(name_col, T.StringType(), False)])
    df = spark.createDataFrame([(n,) for n in names], schema)
    return df.select(md5_key(name_col).alias(key_col), name_col)
