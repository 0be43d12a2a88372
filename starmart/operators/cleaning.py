"""Projection that cleans text columns and types the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import clean_text


def clean_project(df: DataFrame, columns: list[str], text: set[str], types: dict[str, str] | None = None) -> DataFrame:
    """Select ``columns`` in order: text columns cleaned, others cast when typed.

    No row is dropped, merged or deduplicated.
    """
    types = types or {}
    exprs = []
    for name in columns:
        col = clean_text(name) if name in text else F.col(name)
        if name in types:
            col = col.cast(types[name])
        exprs.append(col.alias(name))
    return df.select(*exprs)
