"""Readers for the raw travel tables.

Tables are read with their declared schema, never inferred, so a source whose
columns drift fails at read time instead of producing silently retyped marts.
Parquet scans keep predicate and column pushdown; JDBC sources read in parallel
ranges over a numeric column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.sources.schemas import RAW_SCHEMAS


class RawTables:
    """The raw layer of one source folder holding ``<table>.parquet`` datasets.

    Tables ``given`` by name stand in for those of the folder.
    """

    def __init__(self, spark: SparkSession, source_dir: str, given: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self._frames: dict[str, DataFrame] = dict(given or {})

    def path(self, name: str) -> str:
        return f"{self.source_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """The table as a DataFrame; the same (immutable) frame is reused on every call."""
        if name not in self._frames:
            self._frames[name] = read_declared(self.spark, self.path(name), name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


def schema_faults(found: StructType, declared: StructType) -> list[str]:
    """How ``found`` departs from ``declared``: columns that are missing, of another type, or extra."""
    types = {f.name: f.dataType.simpleString() for f in found.fields}
    faults = []
    for field in declared.fields:
        wanted, kind = field.dataType.simpleString(), types.pop(field.name, None)
        if kind is None:
            faults.append(f"{field.name} is missing")
        elif kind != wanted:
            faults.append(f"{field.name} is {kind} instead of {wanted}")
    return faults + [f"{name} is not declared" for name in types]


def require_declared(spark: SparkSession, path: str, name: str) -> None:
    """Fail, naming every missing, retyped or extra column, unless ``path`` is a table as declared for ``name``."""
    if faults := schema_faults(spark.read.parquet(path).schema, RAW_SCHEMAS[name]):
        raise ValueError(f"{name} does not have its declared columns: {'; '.join(faults)}")


def read_declared(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one raw Parquet table with the schema declared for ``name``.

    A declared column that the files lack is an error; it would otherwise read as NULL.
    """
    schema = RAW_SCHEMAS[name]
    missing = sorted(set(schema.fieldNames()) - set(spark.read.parquet(path).columns))
    if missing:
        raise ValueError(f"{name} lacks the columns {', '.join(missing)}")
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def jdbc_extract(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a whole database table; with a partition column, in parallel ranges.

    Each executor reads one range of ``partition_column`` directly from the database,
    so no table passes through the driver.
    """
    props = dict(properties or {})
    if partition_column is not None:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)
