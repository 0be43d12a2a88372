"""Type-2 history kept durably and advanced one full extract at a time.

Each applied extract is one *run* at time ``t``:

* an id with no open version opens ``[t, open)``;
* an open version whose tracked columns differ (NULL equals NULL, NULL differs from
  a value) is closed at ``t`` and a new version ``[t, open)`` holds the extract's row;
* an open version whose tracked columns are equal stays as it is, so untracked
  columns keep the values first seen;
* an open version whose id is missing from the extract is closed at ``t`` (unless
  the store is told that extracts are partial, ``close_missing=False``).

Closed versions never change, so a run writes only what it produced: the versions
it closed and the complete set of open versions.  The layout is

    <root>/run=<run id>/kind=closed/...
    <root>/run=<run id>/kind=open/...
    <root>/_commits/<t as epoch microseconds>_<run id>

and a run counts once its marker stands in ``_commits``, which is written after all data
and its checks.  No folder is ever renamed, so this also holds on object stores.  The
history after run ``K`` is every ``closed`` folder up to ``K`` plus the ``open`` folder of
``K``, so nothing already written is rewritten, and a stop at any moment resumes from the
last committed run.  Each run is a single full outer join of open versions with the
extract, hash-partitioned on the id.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.sources.storage import list_children, new_run_id, remove_own, touch

_EPOCH = datetime(1970, 1, 1)


def _micros(ts: datetime) -> int:
    return (ts - _EPOCH) // timedelta(microseconds=1)


def _from_micros(us: int) -> datetime:
    return _EPOCH + timedelta(microseconds=us)


def ts_literal(ts: datetime) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


class SnapshotHistory:
    """Durable type-2 history of one entity table under ``root``.

    ``columns`` are the entity's columns in output order, ``key`` its id column and
    ``tracked`` the columns whose change opens a new version.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: str,
        tracked: list[str],
        schema: T.StructType,
        validate: bool = True,
        close_missing: bool = True,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.tracked = list(tracked)
        self.schema = schema
        self.columns = schema.fieldNames()
        self.validate = validate
        # A missing id closes its open version (full extracts); with False, a partial
        # extract leaves ids it does not mention untouched.
        self.close_missing = close_missing

    # -- state -----------------------------------------------------------------
    def _commits(self) -> dict[datetime, str]:
        """The committed run folder of every run time, oldest first."""
        marks = [name.split("_", 1) for name in list_children(self.spark, f"{self.root}/_commits") if not name.startswith(".")]
        return {_from_micros(us): run for us, run in sorted((int(us), run) for us, run in marks)}

    def applied_runs(self) -> list[datetime]:
        """Times of the committed runs, oldest first."""
        return list(self._commits())

    def last_applied(self) -> datetime | None:
        runs = self.applied_runs()
        return runs[-1] if runs else None

    def _stored(self) -> DataFrame:
        """Every stored run, read with a declared schema (so runs without rows are fine)."""
        schema = T.StructType(
            [
                *self.schema.fields,
                T.StructField("valid_from", T.TimestampNTZType(), True),
                T.StructField("valid_to", T.TimestampNTZType(), True),
                T.StructField("run", T.StringType(), True),
                T.StructField("kind", T.StringType(), True),
            ]
        )
        return self.spark.read.schema(schema).parquet(self.root)

    def _open_at(self, run: datetime | None) -> DataFrame:
        out_schema = T.StructType(
            [*self.schema.fields, T.StructField("valid_from", T.TimestampNTZType(), True)]
        )
        if run is None:
            return self.spark.createDataFrame([], out_schema)
        stored = self._stored().where((F.col("run") == self._commits()[run]) & (F.col("kind") == "open"))
        return stored.select(*self.columns, "valid_from")

    def versions(self, as_of_run: datetime | None = None) -> DataFrame:
        """Every version after the given (default: last) committed run.

        Columns: the entity columns, ``valid_from`` and ``valid_to`` (NULL while open).
        """
        run = as_of_run or self.last_applied()
        if run is None:
            schema = T.StructType(
                [
                    *self.schema.fields,
                    T.StructField("valid_from", T.TimestampNTZType(), True),
                    T.StructField("valid_to", T.TimestampNTZType(), True),
                ]
            )
            return self.spark.createDataFrame([], schema)
        commits = self._commits()
        run_col, kind = F.col("run"), F.col("kind")
        committed = [folder for t, folder in commits.items() if t <= run]
        keep = (run_col.isin(committed) & (kind == "closed")) | ((run_col == commits[run]) & (kind == "open"))
        return self._stored().where(keep).select(*self.columns, "valid_from", "valid_to")

    # -- runs ------------------------------------------------------------------
    def _one_row_per_key(self, extract: DataFrame) -> DataFrame:
        """Collapse identical copies with one grouped aggregate per id.

        ``__conflict`` is true for an id whose rows differ (or a NULL id); the run
        fails on it after the write, so checking costs no extra pass.  The
        aggregate's hash partitioning on the id is reused by the join that follows.
        """
        k = self.key
        row = F.struct(*[F.col(c) for c in self.columns if c != k])
        agg = extract.groupBy(k).agg(F.min(row).alias("__lo"), F.max(row).alias("__hi"))
        return agg.select(
            k,
            "__lo.*",
            (F.col(k).isNull() | ~F.col("__lo").eqNullSafe(F.col("__hi"))).alias("__conflict"),
        )

    def step(self, open_versions: DataFrame, extract: DataFrame, t: datetime) -> DataFrame:
        """Rows one run writes: ``kind`` 'closed' (closed at ``t``) or 'open'."""
        k = self.key
        o = open_versions.select(
            k, *[F.col(c).alias(f"o__{c}") for c in self.columns if c != k],
            F.col("valid_from").alias("o__valid_from"),
        )
        n = extract.select(
            k, *[F.col(c).alias(f"n__{c}") for c in self.columns if c != k],
            F.lit(True).alias("n__present"),
            *([F.col("__conflict").alias("n__conflict")] if "__conflict" in extract.columns else []),
        )
        j = o.join(n, on=k, how="full_outer")

        def side(prefix: str, c: str) -> Column:
            return F.col(k) if c == k else F.col(f"{prefix}__{c}")

        o_present = F.col("o__valid_from").isNotNull()
        n_present = F.col("n__present").isNotNull()
        same = F.lit(True)
        for c in self.tracked:
            same = same & side("o", c).eqNullSafe(side("n", c))
        changed = ~same
        t_lit = ts_literal(t)
        null_ts = F.lit(None).cast("timestamp_ntz")

        def version(prefix: str, valid_from: Column, valid_to: Column, kind: str) -> Column:
            fields = [side(prefix, c).cast(self.schema[c].dataType).alias(c) for c in self.columns]
            return F.struct(
                *fields,
                valid_from.alias("valid_from"),
                valid_to.alias("valid_to"),
                F.lit(kind).alias("kind"),
            )

        gone = ~n_present if self.close_missing else F.lit(False)
        kept = (n_present & same) if self.close_missing else (~n_present | same)
        closed = F.when(
            o_present & (gone | (n_present & changed)),
            version("o", F.col("o__valid_from"), t_lit, "closed"),
        )
        opened = F.when(
            n_present & (~o_present | changed), version("n", t_lit, null_ts, "open")
        ).when(o_present & kept, version("o", F.col("o__valid_from"), null_ts, "open"))
        conflict = F.coalesce(F.col("n__conflict"), F.lit(False)) if "n__conflict" in j.columns else F.lit(False)
        return (
            j.select(F.explode(F.array(closed, opened)).alias("v"), conflict.alias("__conflict"))
            .where(F.col("v").isNotNull())
            .select("v.*", "__conflict")
        )

    def apply(self, extract: DataFrame, t: datetime) -> dict[str, int]:
        """Apply one complete extract as the run at time ``t`` and store it durably.

        Identical repeated rows count once.  An extract not later than the last applied
        run is rejected, since two versions starting at one time would share a key.
        Returns the run's counts of versions ``opened``, ``closed`` and ``kept`` open,
        measured during the write.
        """
        last = self.last_applied()
        if last is not None and t <= last:
            raise ValueError(f"extract at {t} is not later than the last applied run {last}")
        rows = self._one_row_per_key(extract.select(*self.columns))
        out = self.step(self._open_at(last), rows, t)
        obs = Observation()
        is_open = F.col("kind") == "open"
        out = out.observe(
            obs,
            F.count_if(F.col("__conflict")).alias("conflicts"),
            F.count_if(is_open & (F.col("valid_from") == ts_literal(t))).alias("opened"),
            F.count_if(F.col("kind") == "closed").alias("closed"),
            F.count_if(is_open & (F.col("valid_from") < ts_literal(t))).alias("kept"),
        ).drop("__conflict")
        run_id = new_run_id()
        folder = f"{self.root}/run={run_id}"
        out.write.partitionBy("kind").parquet(folder)
        if self.validate and obs.get["conflicts"]:
            remove_own(self.spark, folder)
            raise ValueError(
                f"extract at {t} has a NULL {self.key} or one {self.key} with differing rows"
            )
        touch(self.spark, f"{self.root}/_commits/{_micros(t)}_{run_id}")
        metrics = obs.get
        return {name: int(metrics[name]) for name in ("opened", "closed", "kept")}

    def replay(self, extracts: DataFrame, ts_col: str = "extract_ts") -> list[datetime]:
        """Apply, in time order, every extract that is not applied yet.

        ``extracts`` holds many full extracts told apart by ``ts_col``.  Returns the run
        times applied now; already applied extracts are skipped, so a rerun or a resume
        after a stop gives the same history.  An extract that arrives after a later one was
        applied is an error, since its changes can no longer take their place in time.
        """
        known = set(self.applied_runs())
        times = sorted(
            r[0] for r in extracts.select(ts_col).distinct().collect() if r[0] is not None and r[0] not in known
        )
        for t in times:
            self.apply(extracts.where(F.col(ts_col) == ts_literal(t)).drop(ts_col), t)
        return times


def valid_at(versions: DataFrame, t: Column) -> DataFrame:
    """Versions valid at time ``t``: ``valid_from <= t`` and (open or ``t < valid_to``)."""
    return versions.where(
        (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))
    )


def current_versions(dim: DataFrame) -> DataFrame:
    """Open versions of a type-2 dimension."""
    return dim.where(F.col("is_current"))
