"""Near-duplicate texts by SimHash, compared bit plane by bit plane.

Equal fingerprints are merged first, so thousands of copies cost one row.  Two fingerprints
that differ in few bits agree on at least two of a few more bands of bits, and every pair of
bands sorts the fingerprints so that such partners lie together.  Runs of equal bands are
compared in blocks: the block's fingerprints are stored as 64 bit planes, and a few bitwise
operations per plane advance the distances of 64 pairs at once.  A block is given up as soon
as all its distances exceed the radius.

A run longer than a block is dealt out as pairs of parts, so no task meets a large run whole.
A block reports who belongs together, not every pair.  Groups then grow across blocks in rounds
of joins, each kept in the shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.words import LOWER_CASE
from starmart.operators.joins import bounded_broadcast
from starmart.session import storage_root

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
# Rows compared with each other at once; longer runs are split into parts of this size.
BLOCK = 2048
# Short runs share a block up to this many rows.
SHARED_BLOCK = 256


def text_fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> bytes:
    """SimHash of the word shingles of ``text``, as eight bytes.

    A bit is set if it is set in over half the 64-bit hashes of all shingles, repeats
    included.  A text with fewer words than a shingle is one shingle; without words it is zero.
    """
    from xxhash import xxh64_digest

    words = text.encode().translate(LOWER_CASE).split()
    if not words:
        return bytes(8)
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[: max(0, len(words) - shingle_words)].tolist()]
    stops = (ends[min(shingle_words, len(words)) - 1 :] - 1).tolist()
    counts = np.zeros(64, np.int64)
    for i in range(0, len(starts), 65_536):
        hashes = [xxh64_digest(joined[a:b], SEED) for a, b in zip(starts[i : i + 65_536], stops[i : i + 65_536])]
        bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8)).reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.int32)
    return np.packbits(2 * counts > len(starts)).tobytes()


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``text_fingerprint`` as a signed 64-bit integer; a null text counts as empty."""

    def marks(texts: pa.Array) -> pa.Array:
        both = b"".join(text_fingerprint(t, shingle_words) for t in texts.to_pylist())
        return pa.array(np.frombuffer(both, ">i8").astype(np.int64))

    return F.arrow_udf(marks, "long")(F.coalesce(text, F.lit("")))


def _planes(marks: np.ndarray) -> np.ndarray:
    """Bit planes: item ``[b, w]`` holds bit ``b`` of 64 fingerprints."""
    padded = np.zeros(-(-len(marks) // 64) * 64, np.uint64)
    padded[: len(marks)] = marks
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(bits.T.copy(), axis=1, bitorder="little").view(np.uint64)


def close_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs, one from each side, that differ in at most ``radius`` bits."""
    planes = _planes(right)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    for start in range(0, len(left), 256):
        rows = np.arange(start, min(start + 256, len(left)))
        # Counters begin so that one step beyond the radius carries out of the top digit.
        digits = max(1, radius.bit_length())
        ahead = (1 << digits) - 1 - radius
        shape = (len(rows), planes.shape[1])
        counter = [np.full(shape, full if ahead >> d & 1 else 0, np.uint64) for d in range(digits)]
        beyond = np.zeros(shape, np.uint64)
        for bit in range(64):
            flip = np.where(left[rows] >> np.uint64(bit) & np.uint64(1), full, np.uint64(0))
            carry = planes[bit] ^ flip[:, None]
            for d in range(digits):
                counter[d], carry = counter[d] ^ carry, counter[d] & carry
            beyond |= carry
            if bit % 8 == 7:
                alive = (beyond != full).any(axis=1)
                if not alive.any():
                    rows = rows[:0]
                    break
                if alive.sum() * 2 < len(rows):
                    rows, beyond, counter = rows[alive], beyond[alive], [c[alive] for c in counter]
        if len(rows):
            near = np.unpackbits((~beyond).view(np.uint8), axis=1, bitorder="little", count=len(right))
            i, j = np.nonzero(near)
            found.append((rows[i], j))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _joined(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` items the smallest position it is linked to, over any number of links."""
    label = np.arange(size)
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    order = np.argsort(a, kind="stable")
    a, b = a[order], b[order]
    nodes, first = np.unique(a, return_index=True)
    while len(nodes):
        new = label.copy()
        new[nodes] = np.minimum(label[nodes], np.minimum.reduceat(label[b], first))
        new = new[new]
        if (new == label).all():
            break
        label = new
    return label


def _block_links(batches: Iterable[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links within blocks of rows that come sorted by run; columns run, part, low, high, mark, id."""
    kept: list[np.ndarray] | None = None

    def linked(rows: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        run, split, mark, name = rows
        order = np.argsort(name, kind="stable")
        split, mark, name = split[order], mark[order].view(np.uint64), name[order]
        # In a pair of parts only partners from different parts are new.
        one, two = (np.flatnonzero(split != 2), np.flatnonzero(split != 1))
        i, j = close_pairs(mark[one], mark[two], radius)
        i, j = one[i], two[j]
        label = _joined(len(name), i[i != j], j[i != j])
        member = np.flatnonzero(label != np.arange(len(name)))
        if len(member):
            a, b = name[member], name[label[member]]
            yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

    def blocks(rows: list[np.ndarray], last: bool) -> Iterator[pa.RecordBatch]:
        nonlocal kept
        cuts = np.flatnonzero(np.diff(rows[0])) + 1
        ends = [*cuts.tolist(), *([len(rows[0])] if last else [])]
        start = previous = 0
        for end in ends:
            # Runs of their own size or pairs of parts stand alone; short ones share a block.
            if end - start > SHARED_BLOCK and previous > start:
                yield from linked([r[start:previous] for r in rows])
                start = previous
            if end - previous > SHARED_BLOCK or rows[1][previous]:
                if previous > start:
                    yield from linked([r[start:previous] for r in rows])
                yield from linked([r[previous:end] for r in rows])
                start = end
            previous = end
        if last and previous > start:
            yield from linked([r[start:previous] for r in rows])
            start = previous
        kept = [r[start:] for r in rows]

    for batch in batches:
        rows = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if kept is not None:
            rows = [np.concatenate([k, r]) for k, r in zip(kept, rows)]
        yield from blocks(rows, last=False)
    if kept is not None and len(kept[0]):
        yield from blocks(kept, last=True)


def near_links(marks: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within ``radius`` bits of each other.

    ``marks`` has one row per distinct ``mark`` with its ``id``, an integer.  The links are
    enough to connect what belongs together; they are not all pairs.
    """
    bands = np.array_split(np.arange(64), radius + 2)
    masks = [sum(1 << int(b) for b in np.concatenate(pair)) for pair in combinations(bands, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    runs = marks.select(
        "mark", "id",
        F.posexplode(F.array(*(F.col("mark").bitwiseAND(F.lit(m)) for m in signed))).alias("table", "bits"),
    ).select("mark", "id", F.xxhash64("table", "bits").alias("run"))
    long_runs = runs.groupBy("run").count().where(F.col("count") > BLOCK)
    long_runs = long_runs.select("run", F.ceil(F.col("count") / BLOCK).cast("int").alias("parts")).checkpoint()
    parted = runs.join(bounded_broadcast(long_runs), "run", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("mark"), F.col("parts")).cast("int")
    dealt = parted.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    side = F.when(low == high, 0).when(F.col("own") == low, 1).otherwise(2).cast("byte")
    dealt = dealt.select(
        F.when(F.col("parts") == 1, F.col("run")).otherwise(F.xxhash64("run", low, high)).alias("run"), side.alias("side"), "mark", "id"
    )
    return (
        dealt.repartition("run").sortWithinPartitions("run")
        .mapInArrow(lambda batches: _block_links(batches, radius), "a long, b long")
        .distinct()
    )


def connected(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: columns ``id`` and ``component``.

    ``links`` has integer columns ``a`` > ``b``.  Each round points every id at the smallest
    neighbour of its neighbours, first across larger ones, then among smaller ones, until
    nothing moves.  All rounds are joins; hot ids are split by adaptive execution.
    """
    links = links.checkpoint()
    seen = None
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")).checkpoint()
        wide = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct().checkpoint()
        lowest = wide.groupBy("a").agg(F.min("b").alias("low")).checkpoint()
        narrow = wide.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b")
        links = narrow.union(lowest).distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        seen = state


def group_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Fingerprint and group of every row: ``id_col``, ``fingerprint`` (signed 64-bit) and
    ``component_id``, the smallest id reachable over fingerprints within ``radius`` bits.

    Texts without words share the fingerprint zero.  Repeated rows give repeated rows.  A row
    with a null id gets its group too, and a group without any id has none.  Other columns are
    not read.
    """
    storage_root(docs.sparkSession)
    marked = docs.select(F.col(id_col).cast("long").alias("id"), fingerprint(F.col(text_col), shingle_words).alias("mark")).checkpoint()
    distinct = marked.groupBy("mark").agg(F.min("id").alias("lowest")).checkpoint()
    # Groups are built over the fingerprints themselves, so rows without an id connect others too.
    groups = connected(near_links(distinct.select("mark", F.col("mark").alias("id")), radius)).withColumnRenamed("id", "mark")
    grouped = distinct.join(groups, "mark", "left").withColumn("component", F.coalesce("component", "mark"))
    lowest = grouped.groupBy("component").agg(F.min("lowest").alias("component_id"))
    named = grouped.join(lowest, "component").select("mark", "component_id").checkpoint()
    return marked.join(named, "mark").select(F.col("id").alias(id_col), F.col("mark").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: that with the smallest id, null ids last.

    Rows that share an id, or have none, are told apart by their text.
    """
    storage_root(docs.sparkSession)
    row_id, text_key = F.col(id_col), F.xxhash64(text_col)
    marked = docs.select(row_id.alias("id"), text_key.alias("text_key"), fingerprint(F.col(text_col), shingle_words).alias("mark")).checkpoint()
    # Groups are built over the fingerprints themselves, which are never null.
    marks = marked.select("mark").distinct().select("mark", F.col("mark").alias("id")).checkpoint()
    groups = connected(near_links(marks, radius)).withColumnRenamed("id", "mark")
    rows = marked.join(groups, "mark", "left").groupBy(F.coalesce("component", "mark").alias("component"))
    first = rows.agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_key")).alias("kept")).select("kept").checkpoint()
    # The columns of ``docs`` stay together, so none of them can clash with ``kept``.
    row = F.col("row")
    same_row = row[id_col].eqNullSafe(F.col("kept.id")) & (F.xxhash64(row[text_col]) == F.col("kept.text_key"))
    return docs.select(F.struct("*").alias("row")).join(first, same_row, "left_semi").select("row.*").dropDuplicates([id_col, text_col])


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document, for removing copies from a corpus."""
    groups = group_near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
