"""Streaming upsert of the flight booking change feed, and figures derived from it.

The stored flight table is kept *merge-on-read*: lines plus a change log.  The first start
copies the lines into storage of its own, so the table no longer depends on the folder that they
came from.  Each micro-batch appends its valid changes to ``log/batch_id=<n>`` and its rejected
ones to ``quarantine/batch_id=<n>``; reading the table resolves, per line key, the winning change
(latest ``changed_at``, then larger ``change_id``).  A batch therefore writes only its own
changes, never the whole table; a redelivered copy of a change resolves to the same winner, so it
applies once; and a late change never overrides a later one.  Compaction replaces the log by a
table of the winners.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.calendar import date_key
from starmart.operators.changes import VALID_OPS, apply_winners, latest_per_key, one_per_change, split_changes
from starmart.operators.joins import bounded_broadcast
from starmart.plans.warehouse import MONEY
from starmart.session import storage_root
from starmart.sources.schemas import FLIGHT_BOOKING_CHANGES, FLIGHT_BOOKINGS, FLIGHT_LINE_KEY
from starmart.sources.storage import is_complete, list_children, path_exists, remove_own, touch

# Keys of one micro-batch are broadcast when at most this many.
BATCH_KEYS_MAX_ROWS = 1_000_000
# A change is late when it is more than this many seconds behind the newest one with a smaller id.
LATE_AFTER_SECONDS = 3600
# Lines per key bucket of the stored table, so that a bucket is read and written by few tasks.
LINES_PER_BUCKET = 2_000_000


def _read_or_empty(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """The Parquet files under ``path``, which may hold no rows, no files, or not exist."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _content(df: DataFrame) -> list[F.Column]:
    """Aggregates that tell whether two tables hold the same rows, in any order."""
    row = F.xxhash64(*df.columns)
    return [F.count("*").alias("rows"), F.bit_xor(row).alias("mixed"), F.sum(row.cast("decimal(38,0)")).alias("added")]


@contextmanager
def _session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a session setting while a stream starts; the stream keeps its own copy."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def _run(query_builder, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


class StreamedFlightTable:
    """The flight booking table kept upserted from a change stream under ``root``.

    The first start stores the ``base`` lines in folders by hash of their key; later starts, and
    readers, use the stored lines and not ``base``.

    Compaction, every ``compact_every`` batches or on request, replaces the logged changes by a
    *winners* table (``compacted/upto=<batch>``): one row per line key holding its winning change,
    deletes included, with ``changed_at`` and ``change_id`` kept so that a change arriving later
    with an older time still loses.  Reads then resolve the newest compaction plus the batches
    after it, so read cost follows the number of changed keys, not the length of the feed.  A
    compaction counts once its marker stands in ``compacted/_commits``; one that stops before
    that changes nothing for readers.
    """

    def __init__(self, spark: SparkSession, base: DataFrame, root: str, compact_every: int | None = None):
        self.spark = spark
        self.base = base
        self.root = root.rstrip("/")
        self.lines_path = f"{self.root}/lines"
        self.log_path = f"{self.root}/log"
        self.quarantine_path = f"{self.root}/quarantine"
        self.compacted_path = f"{self.root}/compacted"
        self.checkpoint = f"{self.root}/_checkpoint"
        self.compact_every = compact_every
        # Folders of changes written by this object, with the last batch that each holds.
        self._written: dict[str, int] = {}

    # -- stored lines ------------------------------------------------------------------
    def _buckets(self) -> int | None:
        """Number of key buckets of the stored lines; None before they are stored."""
        names = [n for n in list_children(self.spark, self.lines_path) if is_complete(self.spark, f"{self.lines_path}/{n}")]
        return int(names[0].removeprefix("buckets=")) if names else None

    @staticmethod
    def _bucket(buckets: int) -> F.Column:
        return F.pmod(F.xxhash64(*FLIGHT_LINE_KEY), F.lit(buckets)).cast("int")

    def store_lines(self) -> None:
        """Copy the base lines into the table's own storage, unless an earlier start did."""
        if self._buckets() is None:
            buckets = 1 + self.base.count() // LINES_PER_BUCKET
            lines = self.base.withColumn("bucket", self._bucket(buckets))
            # Rebalancing splits a bucket that one often repeated key makes large.
            lines = lines.hint("rebalance", "bucket")
            lines.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.lines_path}/buckets={buckets}")

    def lines(self, keys: DataFrame | None = None) -> DataFrame:
        """The stored lines without any change; with ``keys``, theirs only, from the buckets that hold them."""
        buckets = self._buckets()
        if buckets is None:
            lines = self.base
        else:
            schema = T.StructType([*FLIGHT_BOOKINGS.fields, T.StructField("bucket", T.IntegerType())])
            lines = self.spark.read.schema(schema).parquet(f"{self.lines_path}/buckets={buckets}")
            if keys is not None:
                hit = [r[0] for r in keys.select(self._bucket(buckets)).distinct().collect()]
                lines = lines.where(F.col("bucket").isin(hit))
        lines = lines.select(*FLIGHT_BOOKINGS.fieldNames())
        return lines if keys is None else lines.join(keys, FLIGHT_LINE_KEY, "left_semi")

    # -- writing ---------------------------------------------------------------------
    def log_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store the valid and the rejected changes of one batch."""
        valid, rejected = split_changes(batch, FLIGHT_LINE_KEY)
        rejected.select("change_id", "changed_at", "reason").write.mode("overwrite").parquet(
            f"{self.quarantine_path}/batch_id={batch_id}"
        )
        folder = f"{self.log_path}/batch_id={batch_id}"
        valid.write.mode("overwrite").parquet(folder)
        self._written[folder] = batch_id

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        if not self.is_folded(batch_id):
            self.log_batch(batch, batch_id)
            self.compact_if_due(batch_id)

    def start(self, stream: DataFrame, available_now: bool = True) -> StreamingQuery:
        self.store_lines()
        return _run(stream.writeStream.foreachBatch(self.write_batch), self.checkpoint, available_now)

    # -- compaction --------------------------------------------------------------------
    def _compactions(self) -> list[int]:
        """The last batch of every committed compaction, oldest first."""
        return sorted(int(n) for n in list_children(self.spark, f"{self.compacted_path}/_commits") if n.isdigit())

    def is_folded(self, batch_id: int) -> bool:
        """True if a compaction holds the batch: it was finished, and its repetition adds nothing."""
        return any(upto >= batch_id for upto in self._compactions())

    def compact_if_due(self, batch_id: int) -> None:
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact(batch_id)

    def compact(self, upto_batch: int | None = None) -> None:
        """Replace the changes of every batch up to ``upto_batch`` (default: all) by their winners.

        The stored winners are read back and compared before they take effect.  Of the changes
        that they replace, those written by this object go at the next compaction, so a reader
        that began before this one can finish.
        """
        if upto_batch is None:
            upto_batch = max((int(n[9:]) for n in list_children(self.spark, self.log_path) if n.startswith("batch_id=")), default=-1)
        if upto_batch < 0 or self.is_folded(upto_batch):
            return
        before = max(self._compactions(), default=-1)
        folder = f"{self.compacted_path}/upto={upto_batch}"
        winners, found = self.winners(upto_batch).select(*FLIGHT_BOOKING_CHANGES.fieldNames()), Observation()
        winners.observe(found, *_content(winners)).write.mode("overwrite").parquet(folder)
        stored = self._folded(upto_batch)
        if stored.agg(*_content(stored)).first().asDict() != found.get:
            raise RuntimeError(f"the table would read differently after compaction; {folder} stays unused")
        touch(self.spark, f"{self.compacted_path}/_commits/{upto_batch}")
        for path in [p for p, last in self._written.items() if last <= before and p != f"{self.compacted_path}/upto={before}"]:
            remove_own(self.spark, path)
            del self._written[path]
        self._written[folder] = upto_batch

    def _folded(self, upto_batch: int) -> DataFrame:
        return self.spark.read.schema(FLIGHT_BOOKING_CHANGES).parquet(f"{self.compacted_path}/upto={upto_batch}")

    # -- reading ---------------------------------------------------------------------
    def log(self, upto_batch: int | None = None) -> DataFrame:
        """Changes of the batches that no compaction (of batches up to ``upto_batch``) has replaced."""
        schema = T.StructType([*FLIGHT_BOOKING_CHANGES.fields, T.StructField("batch_id", T.LongType())])
        log = _read_or_empty(self.spark, self.log_path, schema)
        log = log.where(F.col("batch_id") > max(self._compactions_upto(upto_batch), default=-1))
        return log if upto_batch is None else log.where(F.col("batch_id") <= upto_batch)

    def _compactions_upto(self, batch: int | None) -> list[int]:
        return [u for u in self._compactions() if batch is None or u <= batch]

    def quarantine(self) -> DataFrame:
        rows = _read_or_empty(
            self.spark,
            self.quarantine_path,
            "change_id bigint, changed_at timestamp_ntz, reason string, batch_id bigint",
        )
        return one_per_change(rows).select("change_id", "changed_at", "reason")

    def winners(self, upto_batch: int | None = None, keys: DataFrame | None = None) -> DataFrame:
        """Winning change per key over batches up to ``upto_batch`` (default: all)."""
        changes = self.log(upto_batch).drop("batch_id")
        compactions = self._compactions_upto(upto_batch)
        if compactions:
            folded = self._folded(compactions[-1])
            batches = [int(n[9:]) for n in list_children(self.spark, self.log_path) if n.startswith("batch_id=")]
            if keys is None and not any(b > compactions[-1] and (upto_batch is None or b <= upto_batch) for b in batches):
                return folded
            changes = changes.unionByName(folded)
        if keys is not None:
            changes = changes.join(keys, FLIGHT_LINE_KEY, "left_semi")
        return latest_per_key(changes, FLIGHT_LINE_KEY)

    def table(self) -> DataFrame:
        """The upserted flight table: stored lines resolved against every change received."""
        return apply_winners(self.lines(), self.winners(), FLIGHT_LINE_KEY).select(*FLIGHT_BOOKINGS.fieldNames())


def _measures(lines: DataFrame, sign: int) -> DataFrame:
    return lines.select(
        date_key("departure_date").alias("date_key"),
        F.lit(sign).alias("bookings"),
        (F.coalesce(F.col("price"), F.lit(0)).cast(MONEY) * sign).alias("amount"),
    )


# Stored totals and differences, one row per date.
DAILY_SCHEMA = "date_key int, bookings bigint, amount decimal(28,2)"


def _by_date(measures: DataFrame) -> DataFrame:
    """``measures`` summed up per date, typed as ``DAILY_SCHEMA``."""
    amount = F.sum("amount").cast("decimal(28,2)")
    return measures.groupBy("date_key").agg(F.sum("bookings").alias("bookings"), amount.alias("amount"))


class StreamedDailyTotals:
    """Daily flight totals kept up to date while the change stream is merged.

    Each batch logs its changes (as ``StreamedFlightTable``) and stores, per
    departure date, the difference its changes make: the touched keys' lines after
    the batch minus their lines before it.  Totals are the first lines' totals plus every
    stored difference, so a batch never rescans the whole table's totals.  Of the stored
    lines, a batch reads only the buckets that its keys hash to.
    """

    def __init__(self, spark: SparkSession, base: DataFrame, root: str, compact_every: int | None = None):
        self.flights = StreamedFlightTable(spark, base, root, compact_every)
        self.spark = spark
        self.root = root.rstrip("/")
        self.delta_path = f"{self.root}/deltas"
        self.base_totals_path = f"{self.root}/base_totals"

    def _ensure_base_totals(self) -> None:
        if not is_complete(self.spark, self.base_totals_path):
            _by_date(_measures(self.flights.lines(), 1)).write.mode("overwrite").parquet(self.base_totals_path)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.flights.is_folded(batch_id):
            return
        self.flights.log_batch(batch, batch_id)
        keys = self.flights.log(batch_id).where(F.col("batch_id") == batch_id).select(*FLIGHT_LINE_KEY).distinct()
        keys = bounded_broadcast(keys, BATCH_KEYS_MAX_ROWS)
        lines = self.flights.lines(keys)
        before = apply_winners(lines, self.flights.winners(batch_id - 1, keys), FLIGHT_LINE_KEY)
        after = apply_winners(lines, self.flights.winners(batch_id, keys), FLIGHT_LINE_KEY)
        delta = _by_date(_measures(after, 1).unionByName(_measures(before, -1)))
        delta.write.mode("overwrite").parquet(f"{self.delta_path}/batch_id={batch_id}")
        # Last, since the lines before a repeated batch cannot be told once it is folded in.
        self.flights.compact_if_due(batch_id)

    def start(self, stream: DataFrame, available_now: bool = True) -> StreamingQuery:
        self.flights.store_lines()
        self._ensure_base_totals()
        return _run(stream.writeStream.foreachBatch(self.write_batch), f"{self.root}/_checkpoint", available_now)

    def totals(self) -> DataFrame:
        base = self.spark.read.schema(DAILY_SCHEMA).parquet(self.base_totals_path)
        deltas = _read_or_empty(self.spark, self.delta_path, f"{DAILY_SCHEMA}, batch_id bigint").drop("batch_id")
        return (
            _by_date(base.unionByName(deltas))
            .where(F.col("bookings") > 0)
            .select(
                "date_key",
                F.col("bookings").cast("int").alias("total_bookings"),
                F.col("amount").cast(MONEY).alias("total_booking_amount"),
            )
        )


class StreamedHourlyCounts:
    """Distinct valid changes per hour of ``changed_at`` and operation, late ones included.

    A streaming de-duplication on ``change_id`` feeds a streaming aggregate with no
    watermark, so a change counts in its own hour however late it arrives.  Each
    batch stores the rows it updated; the newest value per (hour, op) wins.
    """

    def __init__(self, spark: SparkSession, root: str, state_partitions: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.updates_path = f"{self.root}/updates"
        # State partitions of the de-duplication and aggregate, fixed at the first start.
        self.state_partitions = state_partitions or max(8, spark.sparkContext.defaultParallelism)

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.updates_path}/batch_id={batch_id}")

    def start(self, stream: DataFrame, available_now: bool = True) -> StreamingQuery:
        counts = (
            stream.where(F.col("op").isin(*VALID_OPS))
            .dropDuplicates(["change_id"])
            .groupBy(F.window("changed_at", "1 hour").start.alias("window_start"), "op")
            .agg(F.count(F.lit(1)).alias("changes"))
        )
        writer = counts.writeStream.outputMode("update").foreachBatch(self._write)
        with _session_setting(self.spark, "spark.sql.shuffle.partitions", str(self.state_partitions)):
            return _run(writer, f"{self.root}/_checkpoint", available_now)

    def counts(self) -> DataFrame:
        rows = _read_or_empty(
            self.spark,
            self.updates_path,
            "window_start timestamp_ntz, op string, changes bigint, batch_id bigint",
        )
        return rows.groupBy("window_start", "op").agg(
            F.max_by("changes", "batch_id").cast("bigint").alias("changes")
        )


def lateness_by_day(changes: DataFrame) -> DataFrame:
    """Per day of ``changed_at``: changes, late changes and the largest lateness (seconds).

    ``changes`` has one row per ``change_id``.  Lateness of a change is the newest
    ``changed_at`` among changes with a smaller ``change_id`` minus its own.  The running
    maximum is computed inside even ranges of change ids; each range then takes over one
    maximum from the ranges before it.
    """
    storage_root(changes.sparkSession)
    by_id = F.asc_nulls_last("change_id")
    # Range borders come from a sample, so the ranges are stored before they are read twice.
    rows = changes.repartitionByRange(by_id).withColumn("id_range", F.spark_partition_id()).checkpoint()
    in_range = Window.partitionBy("id_range").orderBy(by_id).rowsBetween(Window.unboundedPreceding, -1)
    over_ranges = Window.orderBy("id_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("id_range").agg(F.max("changed_at").alias("range_max"))
    ranges = ranges.select("id_range", F.max("range_max").over(over_ranges).alias("before_range"))
    rows = rows.withColumn("before_in_range", F.max("changed_at").over(in_range)).join(F.broadcast(ranges), "id_range")
    newest_before = F.greatest("before_in_range", "before_range")
    lateness = F.timestamp_diff("SECOND", F.col("changed_at"), newest_before)
    scored = rows.select(F.to_date("changed_at").alias("change_date"), lateness.alias("lateness"))
    return scored.groupBy("change_date").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("lateness") > LATE_AFTER_SECONDS).alias("late_changes"),
        F.greatest(F.coalesce(F.max("lateness"), F.lit(0)), F.lit(0)).cast("bigint").alias("max_lateness_seconds"),
    )


class StreamedLateness:
    """How late changes arrive, per day, over everything received so far.

    Lateness follows the order of ``change_id``, but files may arrive in any order.  A batch
    therefore only stores its changes; reading the figures removes copies and compares.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.changes_path = f"{self.root}/changes"

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.select("change_id", "changed_at").write.mode("overwrite").parquet(f"{self.changes_path}/batch_id={batch_id}")

    def start(self, stream: DataFrame, available_now: bool = True) -> StreamingQuery:
        return _run(stream.writeStream.foreachBatch(self.write_batch), f"{self.root}/_checkpoint", available_now)

    def days(self) -> DataFrame:
        received = _read_or_empty(self.spark, self.changes_path, "change_id bigint, changed_at timestamp_ntz, batch_id bigint")
        return lateness_by_day(received.groupBy("change_id").agg(F.min("changed_at").alias("changed_at")))
