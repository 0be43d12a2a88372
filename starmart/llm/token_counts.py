"""Exact token counts of texts, and where to cut a text that exceeds a token budget.

The count at every prefix of a text builds on the prefix before it: one word more adds that
word's tokens, and inside a word one pass finds the count at every character (see
``merge_automaton``).  ``prefix_tokens`` stores the count at every character as a column, so sizes
and budget questions (``tokens_in``, ``length_within``, ``longest_within``) are built-in SQL over it,
not a second encoding.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.byte_pairs import MAX_WORDS, vocabulary_path
from starmart.llm.merge_automaton import MergeAutomaton
from starmart.llm.splitting import BARE_WORDS, blank_characters, split_words

VOCABULARY = "word_bpe_49k.json"
# Texts within this range need lower-casing only; others take the library's normal form.
_BEYOND_LATIN = re.compile("[^\0-ʯ]")
# Words that are two words as long as their last character is missing.
_LONG_SUFFIXES = {"'re", "'ve", "'ll"}
# Characters of the words whose counts are kept.
MAX_KNOWN = 1_000_000
# Characters of the texts whose words are looked up together.
GROUP = 2_000_000


class _Inside(dict):
    """Word -> token counts of its prefixes, character by character, as 32-bit integers."""

    def __init__(self, automaton: MergeAutomaton):
        self.automaton = automaton
        self.characters = 0
        self.recurring: set[str] = set()

    def learn(self, words: set[str]) -> None:
        """Add ``words``; if too many are known by then, those that came in one call only go."""
        again = {w for w in words if w in self}
        self.recurring |= again
        if self.characters > MAX_KNOWN:
            if sum(map(len, self.recurring)) > MAX_KNOWN // 2:
                self.recurring = again
            kept = {w: self[w] for w in self.recurring}
            self.clear()
            self.update(kept)
            self.characters = sum(map(len, kept))
        new = sorted(words - again)
        self.characters += sum(map(len, new))
        for word, counts in zip(new, self.automaton.all_prefix_counts(map(str.encode, new))):
            if word.isascii():
                counts = counts[1:]
            else:
                # Bytes from 0x80 to 0xBF continue a character.
                counts = [n for n, following in zip(counts[1:], word.encode()[1:] + b" ") if following & 0xC0 != 0x80]
            self[word] = array("i", counts).tobytes()
        for word in _LONG_SUFFIXES.intersection(new):
            counts = array("i", self[word])
            counts[1] = sum(len(self.automaton.encode(c.encode())) for c in word[:2])
            self[word] = counts.tobytes()

    def __missing__(self, word: str) -> bytes:
        self.learn({word})
        return self[word]


class PrefixCounter:
    """Token counts of texts and of their prefixes, for one lower-case vocabulary file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.automaton = MergeAutomaton.load(path)
        self.normalizer = Tokenizer.from_file(path).normalizer
        self.word = lru_cache(MAX_WORDS)(self._word)
        self.inside = _Inside(self.automaton)
        self.breaks = re.compile("(" + "|".join(map(re.escape, self.automaton.special)) + ")")

    def normal(self, text: str) -> str:
        if _BEYOND_LATIN.search(text) is None:
            return text.lower()
        return self.normalizer.normalize_str(text)

    def _word(self, word: str) -> int:
        return len(self.automaton.encode(word.encode()))

    def running(self, words: list[str]) -> list[int]:
        """The token count of every prefix of ``words``, the empty one first."""
        return list(accumulate(map(self.word, words), initial=0))

    def pieces(self, text: str) -> list[str]:
        """Special strings, and the normal form of what stands between them."""
        return [p if k % 2 else self.normal(p) for k, p in enumerate(self.breaks.split(text))]

    def count(self, text: str) -> int:
        pieces = self.pieces(text)
        return len(pieces) // 2 + sum(self.running(split_words(p, BARE_WORDS))[-1] for p in pieces[::2])

    def _plain(self, piece: str, words: list[str], before: int) -> tuple[np.ndarray, np.ndarray]:
        """Where each of the ``words`` of a text without special strings ends, and the tokens up to every character."""
        if not words:
            return np.zeros(0, "i4"), np.full(len(piece), before, "i4")
        inside = np.frombuffer(b"".join(map(self.inside.__getitem__, words)), "i4")
        lengths = np.fromiter(map(len, words), "i4", len(words))
        last = np.cumsum(lengths) - 1
        totals = np.cumsum(inside[last]) + before
        counts = np.empty(len(inside) + 1, "i4")
        counts[0] = before
        counts[1:] = inside + np.repeat(totals - inside[last], lengths)
        # White space adds nothing to the word before it.
        in_word = ~blank_characters(piece)
        return np.flatnonzero(in_word)[last] + 1, counts[np.cumsum(in_word)]

    def prefixes(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Where each word or special string of each normal form ends, and the tokens of every prefix.

        Item ``n`` of the second array belongs to the first ``n`` characters.
        """
        sizes = accumulate(map(len, texts))
        for _, group in groupby(zip(texts, sizes), lambda t: t[1] // GROUP):
            pieces = [self.pieces(text) for text, _ in group]
            words = [[split_words(p, BARE_WORDS) for p in ps[::2]] for ps in pieces]
            self.inside.learn(set().union(*chain.from_iterable(words)))
            yield from map(self._prefixes, pieces, words)

    def _prefixes(self, pieces: list[str], words: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        ends, counts, offset, total, start = [], [np.zeros(1, "i4")], 0, 0, 0
        for k, piece in enumerate(pieces):
            if k % 2:
                # Without its last character a special string is plain text, and joins the word before it.
                joined = pieces[k - 1] + piece[:-1]
                cut = self._plain(joined, split_words(joined, BARE_WORDS), start)[1]
                total += 1
                word_ends, tokens = np.array([len(piece)]), np.append(cut[len(pieces[k - 1]):], total)
            else:
                start = total
                word_ends, tokens = self._plain(piece, words[k // 2], total)
                total = int(tokens[-1]) if len(tokens) else total
            ends.append(word_ends + offset)
            counts.append(tokens)
            offset += len(piece)
        return np.concatenate(ends).astype("i4"), np.concatenate(counts).astype("i4")

    def fitting(self, text: str, budget: int) -> str:
        """The longest prefix of the normal form of ``text`` with at most ``budget`` tokens.

        Within the word that crosses the budget, the cut falls at its longest prefix that
        fits and ends between characters.
        """
        kept = []
        for k, piece in enumerate(self.pieces(text)):
            if k % 2:
                if budget < 1:
                    break
                budget -= 1
                kept.append(piece)
                continue
            words = split_words(piece, BARE_WORDS)
            running = self.running(words)
            if running[-1] <= budget:
                budget -= running[-1]
                kept.append(piece)
                continue
            whole = bisect_right(running, budget) - 1
            start = 0
            for word in words[:whole]:
                start = piece.index(word, start) + len(word)
            word = words[whole]
            start = piece.index(word, start)
            counts = self.automaton.prefix_counts(word.encode())
            left = budget - running[whole]
            inside = max(c for c in range(len(word)) if counts[len(word[:c].encode())] <= left)
            kept.append(piece[: start + inside])
            break
        return "".join(kept)


@lru_cache(maxsize=2)
def _counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def token_count(text: Column, vocabulary: str | None = None) -> Column:
    """Exact number of tokens of ``text``; a null text counts as empty."""

    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(vocabulary_path(vocabulary, VOCABULARY))
        return pa.array([counter.count(t) for t in texts.to_pylist()], pa.int64())

    return F.arrow_udf(count, "long")(F.coalesce(text, F.lit("")))


def prefix_tokens(text: Column, vocabulary: str | None = None) -> Column:
    """The token count of every prefix of ``text``, for any number of later questions.

    A struct of three arrays over the vocabulary's normal form.  Item ``n`` of ``counts``, from 0, is
    the exact count of its first ``n`` characters.  ``ends`` holds the characters up to the end of
    each word or special string, and ``tokens`` the count up to there; both are empty for a text
    without words.  A null text counts as empty.
    """

    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(vocabulary_path(vocabulary, VOCABULARY))
        # Gathered in one piece, since the counts are the larger part of a worker's memory.
        ends, tokens, counts, sizes = [], [], array("i"), []
        for word_ends, found in counter.prefixes(texts.to_pylist()):
            ends.append(word_ends)
            tokens.append(found[word_ends])
            counts.frombytes(found.view("u1"))
            sizes.append(len(found))
        offsets = pa.array(np.cumsum([0, *sizes]).astype("i4"))
        every = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(counts, "i4")))
        return pa.StructArray.from_arrays([_lists(ends), _lists(tokens), every], ["ends", "tokens", "counts"])

    return F.arrow_udf(count, "ends array<int>, tokens array<int>, counts array<int>")(F.coalesce(text, F.lit("")))


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, arrays)]).astype("i4")
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, "i4"), *arrays])))


def tokens_in(prefixes: Column) -> Column:
    """Number of tokens of the whole text, from its ``prefix_tokens``."""
    return F.coalesce(F.try_element_at(prefixes["tokens"], F.lit(-1)), F.lit(0)).cast("long")


def length_within(prefixes: Column, budget: int) -> Column:
    """Characters of the longest run of whole words from the start that has at most ``budget`` tokens."""
    words = F.size(F.filter(prefixes["tokens"], lambda t: t <= budget))
    return F.when(words > 0, F.get(prefixes["ends"], words - 1)).otherwise(0).cast("long")


def longest_within(prefixes: Column, budget: int) -> Column:
    """Characters of the longest prefix that has at most ``budget`` tokens; it may end inside a word."""
    fits = F.transform(prefixes["counts"], lambda tokens, n: F.when(tokens <= budget, n))
    return F.array_max(fits).cast("long")


def fitting_prefix(text: Column, budget: int, vocabulary: str | None = None) -> Column:
    """The longest prefix of ``text``, in the vocabulary's normal form, within ``budget`` tokens."""

    def fit(texts: pa.Array) -> pa.Array:
        counter = _counter(vocabulary_path(vocabulary, VOCABULARY))
        return pa.array([counter.fitting(t, budget) for t in texts.to_pylist()], pa.string())

    return F.arrow_udf(fit, "string")(F.coalesce(text, F.lit("")))


def document_token_counts(spark: SparkSession, source_dir: str, limit: int = 2048) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds a context window.

    ``prefixes`` holds the count of every prefix, from which any other budget can be answered later.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    counted = docs.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        prefix_tokens(F.col("text")).alias("prefixes"),
    )
    n_tokens = tokens_in(F.col("prefixes"))
    return counted.select("doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > limit).alias("over_limit"), "prefixes")
