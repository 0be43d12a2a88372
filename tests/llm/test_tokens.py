"""Tokens against the tokenizers library, and packing as an exact partition of them."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm import byte_pairs, packing, token_counts
from starmart.llm.merge_automaton import MergeAutomaton

# Made-up texts: odd white space, digits of many kinds, repeats, marks, and special strings.
TEXTS = [
    None, "", " ", "a", "aaaaaaaaaaaaaaaa", "  a  \n\n b\t\tc   ", "²³½ x² Ⅷ ٣٤٥", "日本語 🙂🙂 don't I'll", "\x1c\x1f a\x85\xa0b",
    "x<|endoftext|> y<|endoftext|>", "é é İ ΑΣ", "=" * 3000, "word " * 6000, "ab" * 4000, "a", "a",
]


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, n_tokens int")


def test_round_trip_equals_the_library(docs):
    exact = library("byte_bpe_50k.json")
    ids = docs.select("doc_id", byte_pairs.encoded(F.col("text")).alias("got"))
    for row in ids.select("doc_id", "got", byte_pairs.decoded(F.col("got")).alias("back")).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.got == exact.encode(text, add_special_tokens=False).ids
        assert row.back == exact.decode(row.got, skip_special_tokens=False) == text


def test_round_trip_in_one_pass(docs):
    exact = library("byte_bpe_50k.json")
    for row in docs.select("doc_id", byte_pairs.round_trip(F.col("text")).alias("both")).collect():
        text = TEXTS[row.doc_id] or ""
        assert (row.both.ids, row.both.decoded) == (exact.encode(text, add_special_tokens=False).ids, text)


def test_very_long_white_space_is_packed(spark):
    exact = library("byte_bpe_50k.json")
    texts = [" " * 2_000_000, "a b" + "\n \t" * 700_000 + "c d"]
    rows = packing.pack(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).orderBy("doc_id", "start").collect()
    for i, text in enumerate(texts):
        ids = np.frombuffer(b"".join(r.token_ids for r in rows if r.doc_id == i), "<u4")
        assert ids.tolist() == [*exact.encode(text, add_special_tokens=False).ids, 0]


def test_counts_equal_the_library(docs):
    exact = library("word_bpe_49k.json")
    for row in docs.select("doc_id", token_counts.token_count(F.col("text")).alias("n")).collect():
        assert row.n == len(exact.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids)


def test_stored_prefix_counts_answer_every_budget(docs):
    """Each stored count equals the library's count of that prefix, and budgets need no encoding."""
    exact = library("word_bpe_49k.json")
    stored = docs.select("doc_id", token_counts.prefix_tokens(F.col("text")).alias("p"))
    p = F.col("p")
    sizes = stored.select("doc_id", "p", token_counts.tokens_in(p).alias("n"), *(token_counts.length_within(p, b).alias(f"within {b}") for b in (0, 1, 3, 1000)))
    for row in sizes.collect():
        text = TEXTS[row.doc_id] or ""
        assert row.n == len(exact.encode(text, add_special_tokens=False).ids)
        normal = "".join(token_counts._counter(token_counts.vocabulary_path(None, token_counts.VOCABULARY)).pieces(text))
        pairs = list(zip(row.p.ends, row.p.tokens, strict=True))
        for end, tokens in pairs[:40] + pairs[-1:]:
            assert tokens == len(exact.encode(normal[:end], add_special_tokens=False).ids)
        for budget in (0, 1, 3, 1000):
            assert row[f"within {budget}"] == max((e for e, t in pairs if t <= budget), default=0)


def test_every_prefix_has_its_count(spark):
    """Also inside words, suffixes and special strings."""
    exact = library("word_bpe_49k.json")
    # Made-up texts.
    texts = ["we're they'll  I've !'re unquestionably 2024", "so!<|endoftext|> <|endoftext|><|endoftext|>b", "é 日本語🙂🙂 x² ΑΣ", " ", ""]
    stored = spark.createDataFrame([*enumerate(texts)], "i int, text string").select("i", token_counts.prefix_tokens(F.col("text")).alias("p"))
    for row in stored.select("i", "p.counts", token_counts.longest_within(F.col("p"), 3).alias("within")).collect():
        normal = "".join(token_counts._counter(token_counts.vocabulary_path(None, token_counts.VOCABULARY)).pieces(texts[row.i]))
        expected = [len(exact.encode(normal[:n], add_special_tokens=False).ids) for n in range(len(normal) + 1)]
        assert row.counts == expected
        assert row.within == max(n for n, tokens in enumerate(expected) if tokens <= 3)


def test_fitting_prefix_is_the_longest_one():
    exact = library("word_bpe_49k.json")
    counter = token_counts.PrefixCounter(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    text = "the internationalisation of 2024 budgets, unquestionably"
    for budget in range(0, 16):
        kept = counter.fitting(text, budget)
        fits = [i for i in range(len(text) + 1) if len(exact.encode(text[:i], add_special_tokens=False).ids) <= budget]
        assert text.startswith(kept)
        assert len(exact.encode(kept, add_special_tokens=False).ids) <= budget
        assert len(kept) <= max(fits)


def test_automaton_on_random_words():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    automaton, exact = MergeAutomaton.load(path), library("byte_bpe_50k.json")
    source = random.Random(5)
    for _ in range(500):
        word = "".join(source.choice("abetinghr") for _ in range(source.randint(1, 30)))
        assert automaton.encode(word.encode()) == exact.encode(word, add_special_tokens=False).ids
        assert automaton.prefix_counts(word.encode())[-1] == len(automaton.encode(word.encode()))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_share_the_counts_of_a_common_start(name):
    automaton = MergeAutomaton.load(os.path.join(os.environ["TOKENIZER_DIR"], name))
    words = [b"unquestionabl", b"unquestionable", b"unquestionably", b"un", b"", b"question"]
    expected = [automaton.prefix_counts(w) for w in words]
    found = automaton.all_prefix_counts(words)
    assert next(found) == expected[0]
    automaton._steps.clear()
    assert next(found) == expected[1]
    assert len(automaton._steps) == 1
    assert [list(c) for c in found] == expected[2:]


def test_counts_stay_exact_when_known_words_are_dropped(monkeypatch):
    exact = library("word_bpe_49k.json")
    monkeypatch.setattr(token_counts, "MAX_KNOWN", 5)
    monkeypatch.setattr(token_counts, "GROUP", 10)
    counter = token_counts.PrefixCounter(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["the budget", "the budgets", "", "they're élan", "the unquestionable budget"]
    for text, (_, counts) in zip(texts, counter.prefixes(texts), strict=True):
        assert counts.tolist() == [len(exact.encode(text[:n], add_special_tokens=False).ids) for n in range(len(text) + 1)]


def test_words_that_come_back_are_not_worked_out_again(monkeypatch):
    monkeypatch.setattr(token_counts, "MAX_KNOWN", 20)
    inside = token_counts.PrefixCounter(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).inside
    for words in ({"budget", "once"}, {"budget", "internationalisation"}, {"other"}):
        inside.learn(words)
    assert set(inside) == {"budget", "other"}


@pytest.mark.parametrize("partitions", [1, 3])
def test_every_token_is_packed_once(docs, partitions):
    exact = library("byte_bpe_50k.json")
    rows = packing.pack(docs.repartition(partitions), window=64).collect()
    for i, text in enumerate(TEXTS):
        ids = [*exact.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [x for r in pieces for x in np.frombuffer(r.token_ids, "<u4").tolist()] == ids
        assert all(r.doc_tokens == len(ids) for r in pieces)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert all(n <= 64 and n & (n - 1) == 0 for n in sequences.values())


def test_a_seed_meets_an_index_without_its_terms(docs, monkeypatch):
    packer = packing._Packer(64, 0)
    carried = packer.pack([(0, np.arange(100, 130, dtype=np.uint32))], [])
    packer.close(packer.pack([(1, np.arange(20, dtype=np.uint32))], carried))
    assert sum(row[2] for row in packer.out) == 50
    whole = packing.pack(docs.repartition(1), window=64).groupBy("doc_id").agg(F.sum("length")).collect()
    monkeypatch.setattr(packing, "SHARD_TOKENS", 50)
    parted = packing.pack(docs.repartition(1), window=64).groupBy("doc_id").agg(F.sum("length")).collect()
    assert sorted(parted) == sorted(whole)


def test_neighbours_are_scored_over_all_terms():
    source = np.random.default_rng(3)
    pieces = [np.minimum(source.zipf(1.3, source.integers(20, 200)), 900).astype(np.uint32) for _ in range(150)]
    held = [set(p.tolist()) for p in pieces]
    mean = np.mean([len(p) for p in pieces])

    def score(seed, piece):
        total = 0.0
        for term in held[seed] & held[piece]:
            found_in, often = sum(term in h for h in held), np.count_nonzero(pieces[piece] == term)
            saturation = packing.K1 * (1 - packing.B + packing.B * len(pieces[piece]) / mean)
            total += np.log1p((len(pieces) - found_in + 0.5) / (found_in + 0.5)) * often * (packing.K1 + 1) / (often + saturation)
        return total

    index = packing._Index(pieces)
    for seed in range(0, 150, 30):
        scores = np.array([score(seed, i) for i in range(150)])
        found = [*index.related(pieces[seed], np.ones(150, bool))]
        assert sorted(found) == np.flatnonzero(scores).tolist()
        assert np.allclose(scores[found], -np.sort(-scores[found]), rtol=1e-5)


def test_a_window_of_short_documents_stays_on_its_subject():
    packer = packing._Packer(64, 0)
    # Two subjects take turns; sixteen documents of four tokens fill a window.
    packer.pack([(i, np.array([10 + i % 2, 20 + i % 2, 30 + i, 0], np.uint32)) for i in range(32)], [])
    subjects = {}
    for row, *_, sequence, _ in packer.out:
        subjects.setdefault(sequence, set()).add(row % 2)
    assert sorted(map(sorted, subjects.values())) == [[0], [1]]


def test_empty_table(docs):
    nothing = docs.where("false")
    assert packing.pack(nothing).count() == 0
    assert nothing.select(token_counts.token_count(F.col("text"))).count() == 0
