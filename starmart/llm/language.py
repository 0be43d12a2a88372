"""Identify the language of texts with character language models.

One interpolated Kneser-Ney model of four-character sequences is learned per language.
Characters fold to 16 bits, so a sequence is one 64-bit key.  The keys of all languages share
one sorted array, and one binary search per character finds its probability in every
language.  A text goes to the language with the lowest cross-entropy per character.  Texts that
suit even that language far worse than its own texts do are rejected; how badly a good text
may fit is measured on labelled texts that the counts leave out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.workers import return_freed_memory
from starmart.session import storage_root

ORDER = 4
DISCOUNT = 0.75
# About so many labelled texts per language are learned from; a tenth of them calibrates.
SAMPLE_TEXTS = 2000
# A text is rejected if its cross-entropy lies this many times as far above the median of its
# language as the 95th percentile does.
TOLERANCE = 12.0
# Characters that count towards the score; more would make every score 0 or 1.
SCORE_CHARACTERS = 50
UNKNOWN = "und"
# Characters and texts worked on at once, which bounds a worker's memory.
CHUNK = 1 << 18
TEXTS_AT_ONCE = 1000

_START, _SPACE = 0, 32


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """Code point -> 16-bit code of its lower-case letter; anything else is a space."""
    table = np.full(0x110000, _SPACE, np.uint64)
    for code in range(1, 0x110000):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0]) & 0xFFFF
    table[0] = _START
    return table


def _sequences(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all four-character sequences, the text that each belongs to, and letters per text.

    Runs of other characters than letters count as one space.
    """
    gap = "\0" * (ORDER - 1)
    joined = gap + gap.join(t.replace("\0", " ") for t in texts)
    codes = _folded()[np.frombuffer(joined.encode("utf-32-le"), np.uint32)]
    owner = np.repeat(np.arange(len(texts)), [len(t) + ORDER - 1 for t in texts])
    wanted = np.ones(len(codes), bool)
    wanted[1:] = (codes[1:] != _SPACE) | (codes[:-1] != _SPACE)
    codes, owner = codes[wanted], owner[wanted]
    keys = codes.copy()
    for back in range(1, ORDER):
        keys[back:] |= codes[:-back] << np.uint64(16 * back)
    letters = np.bincount(owner[codes > _SPACE], minlength=len(texts))
    real = codes != _START
    return keys[real], owner[real], letters


def _chunks(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` with about CHUNK characters each."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= CHUNK or i == len(texts) - 1:
            yield start, i + 1
            start, size = i + 1, 0


class _Level(NamedTuple):
    """Sequences of one length: log2 probability per language, and the share left to shorter ones."""

    keys: np.ndarray
    logs: np.ndarray
    contexts: np.ndarray
    left: np.ndarray


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


class LanguageModel:
    """``counts`` has columns language (index), key and n of the longest sequences."""

    def __init__(self, languages: list[str], language: np.ndarray, key: np.ndarray, n: np.ndarray):
        self.languages = languages
        self.limits = np.full(len(languages), np.inf)
        counts = []
        for size in range(ORDER, 0, -1):
            keys, row = np.unique(key, return_inverse=True)
            table = np.zeros((len(keys), len(languages)), np.float32)
            np.add.at(table, (row, language), n)
            counts.append((size, keys, table))
            # A shorter sequence counts by how many different characters come before it.
            row, language = np.nonzero(table)
            key = keys[row] & np.uint64((1 << 16 * (size - 1)) - 1)
            n = np.ones(len(key), np.float32)
        self.levels: list[_Level] = []
        lower = np.full((1, len(languages)), 1 / 65536, np.float32)
        lower_keys = np.zeros(1, np.uint64)
        for size, keys, table in reversed(counts):
            contexts, row = np.unique(keys >> np.uint64(16), return_inverse=True)
            total = np.zeros((len(contexts), len(languages)), np.float32)
            kinds = np.zeros_like(total)
            np.add.at(total, row, table)
            np.add.at(kinds, row, table > 0)
            known = np.maximum(total, 1)
            left = np.where(total > 0, DISCOUNT * kinds / known, 1)
            shorter = lower[_find(lower_keys, keys & np.uint64((1 << 16 * (size - 1)) - 1))[0]]
            lower = np.maximum(table - DISCOUNT, 0) / known[row] + left[row] * shorter
            lower_keys = keys
            self.levels.append(_Level(keys, np.log2(lower), contexts, np.log2(left)))

    def _logs(self, keys: np.ndarray, size: int = ORDER) -> np.ndarray:
        """log2 probability of each sequence's last character in every language."""
        if size == 0:
            return np.full((len(keys), len(self.languages)), -16, np.float32)
        level = self.levels[size - 1]
        at, known = _find(level.keys, keys)
        logs = level.logs[at]
        if not known.all():
            new = keys[~known]
            place, seen = _find(level.contexts, new >> np.uint64(16))
            shorter = self._logs(new & np.uint64((1 << 16 * (size - 1)) - 1), size - 1)
            logs[~known] = shorter + np.where(seen[:, None], level.left[place], 0)
        return logs

    def cross_entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character of each text in every language, and the text's letters."""
        bits, letters = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        for start, end in _chunks(texts):
            keys, owner, letters[start:end] = _sequences(texts[start:end])
            if len(keys):
                first = np.flatnonzero(np.diff(owner, prepend=-1))
                sums = np.add.reduceat(self._logs(keys), first, axis=0, dtype=np.float64)
                bits[start + owner[first]] = -sums / np.diff(first, append=len(keys))[:, None]
        return bits, letters

    def predict(self, texts: list[str | None]) -> pa.StructArray:
        bits, letters = self.cross_entropies([t or "" for t in texts])
        best = bits.argmin(axis=1)
        lowest = bits[np.arange(len(best)), best]
        score = 1 / np.exp2((lowest[:, None] - bits) * np.minimum(letters, SCORE_CHARACTERS)[:, None]).sum(axis=1)
        named = letters > 0
        names = [self.languages[b] if ok else UNKNOWN for b, ok in zip(best.tolist(), named.tolist())]
        accepted = named & (lowest <= self.limits[best])
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.where(named, score, 0.0)), pa.array(accepted)], ["language", "score", "accepted"]
        )


def learn(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Learn from the rows of ``labelled`` with a text and a language; None if there are none.

    Of a language with many rows, those with the lowest text hash are used, about
    SAMPLE_TEXTS of them.  The counts of their character sequences are summed by Spark.
    """
    storage_root(labelled.sparkSession)
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    rows = rows.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    share = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    index = F.element_at(F.create_map(*(F.lit(x) for i, name in enumerate(languages) for x in (name, i))), F.col("lang"))
    wanted = F.element_at(F.create_map(*(F.lit(x) for name in languages for x in (name, SAMPLE_TEXTS / sizes[name]))), F.col("lang"))
    sample = rows.where(share < wanted).select("text", index.alias("language"), (share < wanted / 10).alias("calibrates")).checkpoint()

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, owner_language = batch.column(0).to_pylist(), batch.column(1).to_numpy()
            for start, end in _chunks(texts):
                keys, owner, _ = _sequences(texts[start:end])
                spoken = owner_language[start:end][owner]
                for language in np.unique(spoken):
                    key, n = np.unique(keys[spoken == language], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(key), language, np.int32)), pa.array(key.view(np.int64)), pa.array(n)], ["language", "key", "n"]
                    )
            return_freed_memory()

    # Small corpora have too few texts to spare some for calibration alone.
    spared = ~F.col("calibrates") if min(sizes.values()) >= SAMPLE_TEXTS / 10 else F.lit(True)
    counted = sample.where(spared).select("text", "language").mapInArrow(count, "language int, key long, n long")
    counts = counted.groupBy("language", "key").agg(F.sum("n").alias("n")).toArrow()
    if not counts.num_rows:
        return None
    model = LanguageModel(languages, counts["language"].to_numpy(), counts["key"].to_numpy().view(np.uint64), counts["n"].to_numpy())

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits, letters = model.cross_entropies(batch.column(0).to_pylist())
            own = pa.array(bits[np.arange(len(bits)), batch.column(1).to_numpy()])
            yield pa.RecordBatch.from_arrays([batch.column(1), own], ["language", "bits"]).filter(pa.array(letters > 0))
            return_freed_memory()

    fits = sample.where(F.col("calibrates") | ~spared).select("text", "language").mapInArrow(fit, "language int, bits double")
    for row in fits.groupBy("language").agg(F.percentile_approx("bits", [0.5, 0.95]).alias("q")).collect():
        middle, high = row["q"]
        model.limits[row["language"]] = middle + TOLERANCE * max(high - middle, 0.05)
    return model


def identified(model: LanguageModel | None, text: Column, spark: SparkSession) -> Column:
    """Struct of ``language``, ``score`` (0 to 1) and ``accepted`` for whole texts.

    A null text, or one without letters, is ``und`` with score 0 and not accepted.
    """
    if model is None:
        return F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    shared = spark.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        parts = range(0, max(len(texts), 1), TEXTS_AT_ONCE)
        found = pa.concat_arrays([shared.value.predict(texts.slice(i, TEXTS_AT_ONCE).to_pylist()) for i in parts])
        return_freed_memory()
        return found

    return F.arrow_udf(predict, "language string, score double, accepted boolean")(text)


def keep_identified(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose text is accepted as one of the languages that its labels name."""
    spark = docs.sparkSession
    found = identified(learn(docs, text_col, lang_col), F.col(text_col), spark)
    return docs.where(found["accepted"])


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, with a quarter of them held out from learning."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = learn(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identified(model, F.col("text"), spark).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"), F.col("found.accepted").alias("accepted"))
