"""Reading the change feed as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.schemas import FLIGHT_BOOKING_CHANGES
from starmart.sources.storage import is_directory


def read_change_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the change feed from a folder of Parquet files, or from one Parquet file.

    New files dropped into the folder become new micro-batches.  The schema is
    declared, never inferred.
    """
    reader = spark.readStream.schema(FLIGHT_BOOKING_CHANGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)
