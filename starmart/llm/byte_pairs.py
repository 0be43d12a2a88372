"""Encode texts into byte-pair tokens and decode them again.

The merges of a public vocabulary are compiled into an automaton (see ``merge_automaton``).
A worker splits each text into words, follows the automaton once per distinct word, and joins
the words' ids.  Decoding emits the label of each token's arc.  Every text is handled whole
and alone, so the job needs no shuffle.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.merge_automaton import MergeAutomaton, arc_labels, read_vocabulary
from starmart.llm.splitting import SPACED_WORDS, split_words
from starmart.llm.workers import return_freed_memory

VOCABULARY = "byte_bpe_50k.json"
# Distinct words a worker remembers, the latest used; it encodes others again.
MAX_WORDS = 100_000
# Texts encoded and decoded together.
TEXTS_AT_ONCE = 1000


def vocabulary_path(path: str | None, name: str) -> str:
    """``path``, or the file called ``name`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


class _Codec:
    def __init__(self, path: str):
        self.automaton = MergeAutomaton.load(path)
        self.word = lru_cache(MAX_WORDS)(self._word)
        special = self.automaton.special
        self.special = {text: np.int32(i).tobytes() for text, i in special.items()}
        self.breaks = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def _word(self, word: str) -> bytes:
        return array("i", self.automaton.encode(word.encode())).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids as 32-bit integers, one after the other."""
        if self.breaks and self.breaks.search(text):
            parts = self.breaks.split(text)
            return b"".join(self.special.get(part) or self._plain(part) for part in parts)
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        return b"".join(map(self.word, split_words(text, SPACED_WORDS)))


@lru_cache(maxsize=2)
def _codec(path: str) -> _Codec:
    return _Codec(path)


@lru_cache(maxsize=2)
def _labels(path: str) -> list[bytes]:
    vocabulary, _, suffix, special = read_vocabulary(path)
    return arc_labels(vocabulary, suffix, special)


def _encode(texts: pa.Array, codec: _Codec) -> pa.ListArray:
    # One text at a time goes into one buffer, so a batch is held only once.
    ids, ends = bytearray(), [0]
    for text in texts:
        ids += codec.encode(text.as_py())
        ends.append(len(ids) // 4)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))


def _decode(lists: pa.ListArray, labels: list[bytes]) -> pa.Array:
    ids = lists.flatten().to_numpy(zero_copy_only=False)
    ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy())
    label, known = labels.__getitem__, lists.is_valid().to_pylist()
    texts = [b"".join(map(label, ids[a:b].tolist())).decode("utf-8", "replace") for a, b in zip([0, *ends], ends)]
    return pa.array([t if k else None for t, k in zip(texts, known)], pa.string())


def encoded(text: Column, vocabulary: str | None = None) -> Column:
    """Token ids of ``text`` as an array of integers; a null text counts as empty.

    Special strings of the vocabulary inside a text become their own ids, and no token is
    added at either end.  ``vocabulary`` is the path of a byte-level ``.json`` file.
    """

    def encode(texts: pa.Array) -> pa.Array:
        return _encode(texts, _codec(vocabulary_path(vocabulary, VOCABULARY)))

    # Left deterministic, Spark would encode anew for every use of the ids.
    return F.arrow_udf(encode, "array<int>").asNondeterministic()(F.coalesce(text, F.lit("")))


def decoded(ids: Column, vocabulary: str | None = None) -> Column:
    """The text that token ids stand for, special tokens included; null ids give null.

    Bytes that are not valid UTF-8, as after a cut inside a character, become U+FFFD.
    """

    def decode(lists: pa.Array) -> pa.Array:
        return _decode(lists, _labels(vocabulary_path(vocabulary, VOCABULARY)))

    return F.arrow_udf(decode, "string")(ids)


def round_trip(text: Column, vocabulary: str | None = None) -> Column:
    """Struct of the ``ids`` of ``text`` and the text ``decoded`` from them, by one worker in one pass."""

    def both(texts: pa.Array) -> pa.Array:
        codec, parts = _codec(vocabulary_path(vocabulary, VOCABULARY)), []
        for start in range(0, max(len(texts), 1), TEXTS_AT_ONCE):
            ids = _encode(texts.slice(start, TEXTS_AT_ONCE), codec)
            parts.append(pa.StructArray.from_arrays([ids, _decode(ids, codec.automaton.labels)], ["ids", "decoded"]))
        found = pa.concat_arrays(parts)
        del parts
        return_freed_memory()
        return found

    return F.arrow_udf(both, "ids array<int>, decoded string").asNondeterministic()(F.coalesce(text, F.lit("")))


def token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document, to verify a corpus."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return docs.select("doc_id", round_trip(F.col("text")).alias("both")).select(
        "doc_id",
        F.size("both.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("both.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("both.decoded", 256).alias("decoded_sha256"),
    )
