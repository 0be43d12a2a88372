"""The travel-booking warehouse composed from starmart's generic operators.

Every public job here takes ``(spark, source_dir)``: the folder holding the raw
tables as ``<name>.parquet``.  Jobs that keep state (history, marts, stream
progress) store it under the session's shared storage folder.
"""

from importlib import resources


def reference_sql(name: str, package: str = "starmart.plans") -> str:
    """DuckDB SQL stating what query ``name`` returns, over views named like the raw tables.

    The SQL is an independent formulation used to test the Spark jobs.
    """
    return resources.files(package).joinpath(f"{name}.sql").read_text()


def has_reference_sql(name: str, package: str = "starmart.plans") -> bool:
    return resources.files(package).joinpath(f"{name}.sql").is_file()
