"""Exact nearest vectors by inner product, over vector-approximation files.

Vectors are packed into blocks.  Next to its exact components, a block keeps the coarse cell
that each component falls into.  A search first scans the cells, which bound every inner
product from both sides.  It then reads exact vectors, highest upper bound first, until no
bound left can reach the k-th best product found.  Every block of queries meets every block
of vectors once.  A meeting passes on at most k rows per query, which Spark ranks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

STEPS = 256
# Steps per cell: wider cells are fewer, but leave more exact vectors to read.
CELL = 4
BLOCK = 8192
# Exact vectors read before the first look at the bounds that are left; grows fourfold.
FIRST_READ = 32

_PACKED = "ids binary, width int, exact binary, cells binary"
_FOUND = "query_id long, vec_id long, score long"


def _usable(vector: Column) -> Column:
    """True for vectors whose components are all present and finite."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of up to BLOCK vectors; shorter vectors are filled up with zeros."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            lists = part.column(1)
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
            width = int(sizes.max())
            steps = np.zeros((len(sizes), width))
            steps[np.arange(width) < sizes[:, None]] = np.floor(STEPS * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
            cells = np.floor(steps / CELL)
            small = np.abs(cells).max(initial=0) < 128
            cells = cells.astype(np.int8) if small else cells
            row = [part.column(0).to_numpy().astype(np.int64).tobytes(), width, steps.tobytes(), cells.tobytes()]
            types = [pa.binary(), pa.int32(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], ["ids", "width", "exact", "cells"])


def best_products(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, cells: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple]:
    """(query id, vector id, product) of the k best vectors of one block for each query.

    Equal products go to the smaller id, and a query never finds its own id.
    """
    floors = cells.T.astype(np.float64) * CELL
    spare = (CELL - 1) * np.maximum(queries, 0).sum(axis=1)
    for start in range(0, len(queries), 256):
        upper = queries[start : start + 256] @ floors + spare[start : start + 256, None]
        for bounds, query, name in zip(upper, queries[start : start + 256], query_ids[start : start + 256]):
            bounds[ids == name] = -np.inf
            read = FIRST_READ
            while True:
                if read < len(ids):
                    order = np.argpartition(-bounds, read)
                    near, left = order[:read], bounds[order[read]]
                else:
                    near, left = np.arange(len(ids)), -np.inf
                near = near[bounds[near] > -np.inf]
                products = vectors[near] @ query
                best = np.lexsort((ids[near], -products))[:k]
                if left == -np.inf or len(best) == k and products[best[-1]] > left:
                    break
                read *= 4
            for i in best:
                yield int(name), int(ids[near[i]]), int(products[i])


def nearest(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest integer inner product for each row that ``is_query`` marks.

    Components count as ``floor(256 * x)``.  Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``; equal scores rank by the smaller id, and fewer rows than ``k`` are all
    returned.  Vectors that are null or hold a null or non-finite component take no part, nor do
    rows with a null id.  A shorter vector counts as if filled up with zeros.
    """
    usable = vectors.where(_usable(F.col(vector_col)) & F.col(id_col).isNotNull())
    slim = usable.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    asked = usable.where(is_query).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    rows = slim.mapInArrow(_packed, _PACKED)
    questions = asked.coalesce(max(1, asked.rdd.getNumPartitions() // 16)).mapInArrow(_packed, _PACKED)
    questions = questions.select(F.col("ids").alias("q_ids"), F.col("width").alias("q_width"), F.col("exact").alias("q_exact"))

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["q_ids"], np.int64)
                exact = np.frombuffer(row["exact"]).reshape(len(ids), -1)
                one_byte = len(row["cells"]) * 8 == len(row["exact"])
                cells = np.frombuffer(row["cells"], np.int8 if one_byte else np.float64).reshape(len(ids), -1)
                queries = np.frombuffer(row["q_exact"]).reshape(len(query_ids), -1)
                shared = min(row["width"], row["q_width"])  # beyond it one side is zero
                found = [*zip(*best_products(queries[:, :shared], query_ids, exact[:, :shared], cells[:, :shared], ids, k))]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], ["query_id", "vec_id", "score"])

    met = rows.crossJoin(questions).mapInArrow(meet, _FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five embeddings nearest to every fiftieth one, to judge a collection by its neighbours."""
    table = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return nearest(table, F.col("vec_id") % 50 == 0, 5)
