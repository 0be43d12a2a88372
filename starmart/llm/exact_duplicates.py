"""Find texts that are equal but for their white space, and choose one of each to keep.

The texts are sorted by content over the whole cluster: splitters sampled from the data give
every task a range of about the same size, and each task sorts its range on disk where memory
is short.  Equal texts then stand next to each other, and comparing neighbours in full finds
the groups.  The best row of a group comes first in the order, so it is the one that stays.

A large group spreads over several ranges, because length and id are part of the order.  Only
the first and last group of a range can go on in another one; these are few and are merged
afterwards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import storage_root

WHITE_SPACE = " \t\n\x0b\f\r"
# Splitters hold so many characters of a text, so that their sample stays small; the digest
# orders texts that begin alike.
SPLITTER_CHARS = 64

_GROUPED = "doc long, digest string, range int, keeper long, leads boolean, copies long, at_border boolean"


def without_white_space(text: Column) -> Column:
    """``text`` without ASCII white space; a null text gives an empty one."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _groups(rows: pa.RecordBatch, starts: np.ndarray, at_border: bool) -> pa.RecordBatch:
    """``rows`` with the groups that begin at ``starts``."""
    sizes = np.diff(np.append(starts, rows.num_rows))
    leads = np.zeros(rows.num_rows, bool)
    leads[starts] = True
    columns = [
        *rows.columns, rows.column(0).take(pa.array(np.repeat(starts, sizes))), pa.array(leads),
        pa.array(np.repeat(sizes, sizes)), pa.repeat(pa.scalar(at_border), rows.num_rows),
    ]
    return pa.RecordBatch.from_arrays(columns, ["doc", "digest", "range", "keeper", "leads", "copies", "at_border"])


def _neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of equal neighbours in one sorted range.

    Of the texts only the last one is remembered.  The ids of a group wait for its end, since
    its size is known only then.
    """
    last, waiting, at_border = None, [], True
    for batch in filter(len, batches):
        texts, rows = batch.column(3), batch.select([0, 1, 2])
        starts = np.flatnonzero(pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)) + 1
        if last is not None and texts[0].as_py() != last:
            starts = np.append(0, starts)
        last = texts[-1].as_py()
        if len(starts):
            # The open group ends here; all but the last one of the batch end inside it.
            yield _groups(pa.concat_batches([*waiting, rows.slice(0, starts[0])]), np.array([0]), at_border)
            if len(starts) > 1:
                yield _groups(rows.slice(starts[0], starts[-1] - starts[0]), starts[:-1] - starts[0], False)
            rows, waiting, at_border = rows.slice(starts[-1]), [], False
        waiting.append(rows)
    if waiting:
        yield _groups(pa.concat_batches(waiting), np.array([0]), True)


def group_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when nothing but ASCII white space differs; a null text counts as empty.  Of
    equal texts the longest original stays, then the smallest id; a row without an id comes last
    among those.  Exactly one row of a group is ``kept``, also where rows share an id.  Ids are
    whole numbers.  ``text_sha256`` is the digest of the text without white space.  Other columns
    are not read.
    """
    storage_root(docs.sparkSession)
    text = without_white_space(F.col(text_col))
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc"), text.alias("text"), F.sha2(text, 256).alias("digest"),
        (-F.length(F.coalesce(text_col, F.lit("")))).alias("shortness"),
    )
    order = [F.substring("text", 1, SPLITTER_CHARS), "digest", "shortness", F.asc_nulls_last("doc")]
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranges = ranges.select("doc", "digest", F.spark_partition_id().alias("range"), "text")
    grouped = ranges.mapInArrow(_neighbours, _GROUPED).checkpoint()

    # At most two groups per range reach its border, so this table is small at any input size.
    borders = grouped.where("at_border").groupBy("digest").agg(
        F.min(F.col("range")).alias("range"), F.min_by(F.struct("keeper"), "range").alias("first"), F.count("*").alias("total")
    )
    borders = borders.select(F.col("digest").alias("border"), F.struct("range", "first.keeper", "total").alias("whole"))
    joined = grouped.join(F.broadcast(borders), F.col("at_border") & (F.col("digest") == F.col("border")), "left")
    apart = F.col("whole").isNull()
    return joined.select(
        F.col("doc").alias(id_col), F.when(apart, F.col("keeper")).otherwise(F.col("whole.keeper")).alias("keep_id"),
        F.coalesce("whole.total", "copies").alias("group_size"), (F.col("leads") & (apart | (F.col("range") == F.col("whole.range")))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def document_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return group_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
