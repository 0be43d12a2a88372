"""Small hand-built raw tables written as a source folder for unit tests.

All names, ids and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from starmart.sources.schemas import RAW_SCHEMAS

_ARROW = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "boolean": pa.bool_(),
}


def _arrow_schema(name: str) -> pa.Schema:
    return pa.schema([(f.name, _ARROW[f.dataType.simpleString()]) for f in RAW_SCHEMAS[name].fields])


def write_source(tables: dict[str, list[dict]]) -> str:
    """Write every raw table (empty unless given) to a fresh folder; return its path."""
    folder = tempfile.mkdtemp(prefix="tiny-source-")
    for name in RAW_SCHEMAS:
        schema = _arrow_schema(name)
        rows = tables.get(name, [])
        cols = {f.name: [r.get(f.name) for r in rows] for f in schema}
        pq.write_table(pa.table(cols, schema=schema), os.path.join(folder, f"{name}.parquet"))
    return folder


D = dt.date
T = dt.datetime
