"""Score texts with a hashed maximum-entropy language model.

A word's probability is factored: a softmax over word classes, given the words before it,
times the word's share of its class.  The softmax weighs hashed features: the last word, the
two before it (skips), and the last two together.  The share follows from smoothed word counts
over the whole corpus, so the model starts out equal to word frequencies and learns what
context adds.

Words are known by their 64-bit hash.  Counts of the most frequent words go to every worker.
The rest, which no bound holds, are joined to the texts by Spark.  Training makes several
rounds, each over its own part of the corpus: every task updates the weights by the gradients
of its texts, and Spark averages them, each feature by how often a task saw it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.words import hashed_words, word_counts
from starmart.session import storage_root

# Most frequent words with a class of their own or a shared one; all others form the last class.
FREQUENT_WORDS = 65_536
CLASSES = 24
FEATURES = 8192
ROUNDS = 3
RATE = 0.1
# Sum of squared gradients that every feature starts with; rare features then move little.
CAUTION = 10.0
BATCH = 4096

class _Model(NamedTuple):
    words: np.ndarray  # hashes of the frequent words, sorted
    counts: np.ndarray
    word_class: np.ndarray  # by position in words; one more for all other words
    class_log: np.ndarray  # natural log of each class's share of the corpus
    tokens: int
    distinct: int
    weights: np.ndarray  # feature x class

    def contexts(self, hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Position of each token among the frequent words (past the end for others), class, features."""
        rare = len(self.words)
        at = np.searchsorted(self.words, hashes)
        place = np.where(self.words[np.minimum(at, rare - 1)] == hashes, at, rare) if rare else np.full(len(hashes), 0)
        order = np.arange(len(place)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        before = np.where(order > 0, np.roll(place, 1), rare + 1).astype(np.uint64)
        skipped = np.where(order > 1, np.roll(place, 2), rare + 1).astype(np.uint64)
        further = np.where(order > 2, np.roll(place, 3), rare + 1).astype(np.uint64)
        spread = np.uint64(0x9E3779B97F4A7C15)
        mixed = [before * np.uint64(4) + np.uint64(1), skipped * np.uint64(4) + np.uint64(2), further * np.uint64(4) + np.uint64(3), (before << np.uint64(24) | skipped) * np.uint64(4)]
        features = np.stack([((m * spread) >> np.uint64(40)) % np.uint64(FEATURES) for m in mixed], axis=1).astype(np.int64)
        return place, self.word_class[place], features

    def class_logs(self, weights: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Natural log of every class's probability in each context."""
        logits = np.take(weights, features[:, 0], axis=0)
        for column in features.T[1:]:
            logits += np.take(weights, column, axis=0)
        logits += self.class_log
        logits -= logits.max(axis=1, keepdims=True)
        logits -= np.log(np.exp(logits).sum(axis=1, keepdims=True))
        return logits


def _sums(feature: np.ndarray, gradient: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The features that occur, and the sum of the gradient rows of each."""
    order = np.argsort(feature.astype(np.uint16), kind="stable")
    ordered = feature[order]
    last = np.flatnonzero(np.append(np.diff(ordered), 1))
    passed = np.take(np.cumsum(np.take(gradient, order, axis=0), axis=0), last, axis=0)
    passed[1:] -= passed[:-1].copy()
    return ordered[last], passed


def _start(counts: DataFrame) -> _Model:
    """The model before training, from the corpus counts."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    # Words are taken by steps of frequency, as long as all words of a step still fit.
    step = F.floor(16 * F.log2("n"))
    sizes = sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True)
    fitting = [r["step"] for r, words in zip(sizes, accumulate(r["count"] for r in sizes)) if words <= FREQUENT_WORDS]
    top = counts.where(step >= min(fitting, default=1 << 20)).toPandas().sort_values(["n", "word"], ascending=[False, True])
    n, mass = top["n"].to_numpy(np.int64), total["n"] + 0.5 * (total["v"] + 1)
    # Frequent words fill the classes in order, each class with about as many tokens.
    share = (n + 0.5) / mass
    passed = np.cumsum(np.sqrt(share)) / max(np.sqrt(share).sum(), 1e-9)
    classes = np.minimum((passed * (CLASSES - 1)).astype(np.int64), CLASSES - 2)
    order = np.argsort(top["word"].to_numpy(np.int64))
    masses = np.bincount(classes, share, CLASSES)
    masses[-1] = max(1 - share.sum(), 0.5 / mass)
    return _Model(
        top["word"].to_numpy(np.int64)[order], n[order], np.append(classes[order], CLASSES - 1),
        np.log(np.maximum(masses, 1e-12)).astype(np.float32), total["n"], total["v"], np.zeros((FEATURES, CLASSES), np.float32),
    )


def _improve(model: _Model, texts: DataFrame) -> _Model:
    """One round: gradient updates in every task, then the weighted mean of the tasks' weights."""
    shared = texts.sparkSession.sparkContext.broadcast(model)
    columns = [f"w{c}" for c in range(CLASSES)]

    def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = shared.value
        weights, squares = start.weights.copy(), np.full(FEATURES, CAUTION, np.float32)
        seen = np.zeros(FEATURES, np.int64)
        for batch in batches:
            for _, hashes, sizes in hashed_words(batch.column(0).to_pylist()):
                _, classes, features = start.contexts(hashes, sizes)
                seen += np.bincount(features.ravel(), minlength=FEATURES)
                for i in range(0, len(classes), BATCH):
                    context = features[i : i + BATCH]
                    gradient = np.exp(start.class_logs(weights, context))
                    gradient[np.arange(len(context)), classes[i : i + BATCH]] -= 1
                    for kind in context.T:
                        touched, step = _sums(kind, gradient)
                        squares[touched] += (step * step).mean(axis=1)
                        weights[touched] -= RATE * step / np.sqrt(squares[touched])[:, None]
        used = np.flatnonzero(seen)
        scaled = weights[used].astype(np.float64) * seen[used, None]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used]), *map(pa.array, scaled.T.copy())], ["feature", "seen", *columns])

    updates = texts.mapInArrow(train, "feature long, seen long, " + ", ".join(f"{c} double" for c in columns))
    mean = updates.groupBy("feature").agg(*((F.sum(c) / F.sum("seen")).alias(c) for c in columns)).toPandas()
    weights = model.weights.copy()
    weights[mean["feature"].to_numpy(np.int64)] = mean[columns].to_numpy(np.float32)
    return model._replace(weights=weights)


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of whole texts under a model learned from all rows of ``training``.

    Returns ``id_col``, ``n_tokens``, ``n_known`` (tokens that the training texts hold),
    ``train_tokens``, ``base_score`` (from smoothed word counts alone) and ``score`` (from the
    model).  Words are runs of anything but ASCII white space, with A-Z in lower case; every
    text ends with one more token.  A null text counts as empty.  Other columns are not read.
    """
    storage_root(docs.sparkSession)
    learned = training.select(F.col(text_col).alias("text"))
    counts = word_counts(learned).checkpoint()
    model = _start(counts)
    for turn in range(ROUNDS):
        model = _improve(model, learned.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    mass = model.tokens + 0.5 * (model.distinct + 1)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        log_share = np.append(np.log10((m.counts + 0.5) / mass), 0.0)  # others are added by the join
        for batch in batches:
            for start, hashes, sizes in hashed_words(batch.column(1).to_pylist()):
                place, classes, features = m.contexts(hashes, sizes)
                gain = np.empty(len(place))
                for i in range(0, len(place), BATCH):
                    own = classes[i : i + BATCH]
                    logs = m.class_logs(m.weights, features[i : i + BATCH])
                    gain[i : i + BATCH] = logs[np.arange(len(own)), own] - m.class_log[own]
                first = np.cumsum(sizes) - sizes
                rare = place == len(m.words)
                others = np.add.reduceat(rare, first, dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(others)), pa.int32()), pa.array(hashes[rare]))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(start, len(sizes)), pa.array(sizes.astype(np.int64)),
                        pa.array(np.add.reduceat(log_share[place], first)), pa.array(np.add.reduceat(gain, first) / np.log(10)), lists,
                    ],
                    ["id", "n_tokens", "frequent", "gain", "others"],
                )

    id_type = docs.schema[id_col].dataType.simpleString()
    scored = docs.select(id_col, text_col).mapInArrow(score, f"id {id_type}, n_tokens long, frequent double, gain double, others array<long>")
    scored = scored.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    found = scored.select("row", F.explode("others").alias("word")).join(counts, "word", "left")
    rest = found.groupBy("row").agg(
        F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / mass)).alias("rest"), F.count(F.when(F.col("n").isNull(), 1)).alias("unknown")
    )
    base = F.col("frequent") + F.coalesce("rest", F.lit(0.0))
    return scored.drop("others").join(rest, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_tokens") - F.coalesce("unknown", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"), base.alias("base_score"), (base + F.col("gain")).alias("score"),
    )


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well each document fits the corpus, with a fifth of the documents held out from learning."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    scores = score_texts(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
