"""Run one starmart job from the command line and print its result.

    python -m starmart <job> <source_dir> [rows]

``source_dir`` holds the raw tables as ``<name>.parquet``.  ``list`` prints the job names.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame

from starmart.plans import analytics, changes, history, loads, marts, quality, reports, staging
from starmart.session import build_session, tune_for_input
from starmart.streaming import jobs as stream_jobs

MODULES = [staging, history, marts, reports, quality, loads, changes, analytics, stream_jobs]


def jobs() -> dict:
    """Every public function of the job modules that takes (spark, source_dir)."""
    import inspect

    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            takes_source = list(sig.parameters)[:2] == ["spark", "source_dir"]
            if takes_source and sig.return_annotation in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def main(argv: list[str]) -> int:
    available = jobs()
    if not argv or argv[0] == "list":
        print("\n".join(sorted(available)))
        return 0
    if len(argv) < 2 or argv[0] not in available:
        print(__doc__)
        return 2
    rows = int(argv[2]) if len(argv) > 2 else 20
    spark = build_session("starmart-cli")
    tune_for_input(spark, [argv[1]])
    available[argv[0]](spark, argv[1]).show(rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
