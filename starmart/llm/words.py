"""Words of texts as 64-bit hashes, and how often each occurs in a corpus.

Words are runs of anything but ASCII white space, with A-Z in lower case.  Every text is closed
by one more token, its end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words hashed at once.
CHUNK = 1 << 19

LOWER_CASE = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_END = b"\n"


def word_hash(word: str) -> int:
    """The hash under which ``hashed_words`` knows one word."""
    from xxhash import xxh64_digest

    return int.from_bytes(xxh64_digest(word.encode().translate(LOWER_CASE)), "big", signed=True)


def hashed_words(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes of some texts at a time, each text closed by an end: first text, hashes, tokens per text."""
    from xxhash import xxh64_digest

    start, parts, sizes = 0, [], []
    waiting = 0
    for i, text in enumerate(texts):
        words = (text or "").encode().translate(LOWER_CASE).split()
        words.append(_END)
        parts.append(b"".join(map(xxh64_digest, words)))
        sizes.append(len(words))
        waiting += len(words)
        if waiting >= CHUNK or i == len(texts) - 1:
            yield start, np.frombuffer(b"".join(parts), ">i8").astype(np.int64), np.array(sizes)
            start, parts, sizes, waiting = i + 1, [], [], 0


def word_counts(texts: DataFrame) -> DataFrame:
    """Columns ``word`` (hash) and ``n`` over all texts, ends included."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, hashes, _ in hashed_words(batch.column(0).to_pylist()):
                word, n = np.unique(hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(n)], ["word", "n"])

    return texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
