"""Language, quality, likelihood, personal data and near-duplicates on small made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import language, near_duplicates, personal_data, quality, text_likelihood

SCHEMA = "doc_id long, text string, lang string, source string, mark long"
ENGLISH = "the cat sat on the mat and the dog ran to the house with the other animals "
GERMAN = "der hund und die katze sind in dem haus und das kind ist auf der strasse "


@pytest.fixture(scope="module")
def docs(spark):
    rows = []
    for i in range(120):
        words = (ENGLISH if i % 2 else GERMAN).split()
        text = " ".join(words[(i * 7 + k * (1 + i % 5)) % len(words)] + ("x" if (i + k) % 17 == 0 else "") for k in range(60 + i))
        rows.append((i, text, "en" if i % 2 else "de", "a" if i % 3 else None, i))
    rows += [(200, None, None, None, None), (201, "", "en", "a", 0), (202, "12 34 !!", "en", "a", 0), (203, "one two three " * 40, "en", "a", 0)]
    rows += [(204, rows[5][1], "en", "b", 0), (204, rows[5][1], "en", "b", 0), (205, "$$$ ### *** " * 60, "en", "a", 0)]
    return spark.createDataFrame(rows, SCHEMA)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_language(spark, docs):
    model = language.learn(docs.where("doc_id < 60"))
    found = docs.select("*", language.identified(model, F.col("text"), spark).alias("f")).collect()
    assert all(r.f.language == r.lang for r in found if 60 <= r.doc_id < 120)
    for r in found:
        assert 0 <= r.f.score <= 1
        if r.doc_id in (200, 201, 202, 205):
            assert r.f.language == "und" and not r.f.accepted
    assert language.keep_identified(docs.where("false")).count() == 0


def test_quality(docs):
    rows = quality.judge(docs).collect()
    assert len(rows) == docs.count()
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in rows:
        words = words_of(texts[r.doc_id])
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {k + d for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for d in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    kept = {r.doc_id for r in rows if r.kept}
    assert not kept & {200, 201, 202, 203, 205}
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == kept
    assert quality.judge(docs.where("false")).count() == 0


def test_likelihood(docs):
    training = docs.where("doc_id % 7 != 1")
    counts = Counter(w for r in training.collect() for w in [*(x.lower() for x in words_of(r.text)), "\n"])
    total = sum(counts.values())
    mass = total + 0.5 * (len(counts) + 1)
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = text_likelihood.score_texts(docs, training).collect()
    assert len(rows) == docs.count()
    for r in rows:
        tokens = [*(w.lower() for w in words_of(texts[r.doc_id])), "\n"]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.5) / mass) for w in tokens), rel_tol=1e-9)
    held_out = [r for r in rows if r.doc_id % 7 == 1 and r.doc_id < 120]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert all(r.train_tokens == 0 for r in text_likelihood.score_texts(docs, docs.where("false")).collect())


def test_every_kind_of_feature_learns_from_a_small_group(docs):
    training = docs.where("doc_id < 120").select("text").coalesce(1)
    start = text_likelihood._start(text_likelihood.word_counts(training))
    learned = text_likelihood._improve(start, training.limit(20))
    _, hashes, sizes = next(text_likelihood.hashed_words([r.text for r in training.limit(20).collect()]))
    _, _, features = start.contexts(hashes, sizes)
    assert len(hashes) < text_likelihood.BATCH
    assert all(np.abs(learned.weights[kind]).sum(axis=1).all() for kind in features.T)


# The addresses and numbers below are made up for the test.
@pytest.mark.parametrize(
    "text, kinds",
    [
        ("write to a.b@c.example.com now", [0]), ("@c.d a@b", []), ("a@b.c@d.e@f.g", [0, 0]), ("host 10.0.0.256 or 10.0.0.25", [1]),
        ("pay 4111 1111-1111 1111", [2]), ("pay 4111 1111 1111 1112", []), ("call +1 (212) 555-0153.", [3]), ("+12 34", []), ("x" * 100_000, []),
    ],
)
def test_entities(text, kinds):
    assert [k for _, k, _ in personal_data.entities(text)] == kinds


def test_words_that_reveal_an_entity(spark):
    rows = [(i, f"note {i} from Zebulon z@mail.example.com about item {i} of the list") for i in range(6)]
    rows += [(i, f"note {i} about the list of item {i} and from") for i in range(10, 400)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = {r.doc_id: r.text for r in personal_data.sanitise(docs).collect()}
    assert texts[3] == "note 3 from  [email] about item 3 of the list"
    assert texts[20] == rows[16][1] and texts[900] is None and texts[901] == ""


def test_a_name_seen_in_one_text_reveals_its_entity(spark):
    # Name and address are made up for the test.
    filler = "about the list and from item " * 20
    rows = [(1, f"note from Zebulon z@mail.example.com {filler}signed Zebulon, today"), (2, f"{filler}z@mail.example.com {filler}so zebulon.")]
    rows += [(i, f"note today signed {filler}so") for i in range(10, 400)]
    texts = {r.doc_id: r.text for r in personal_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert texts[1] == f"note from  [email] {filler}signed , today"
    assert texts[2] == f"{filler}[email] {filler}so ."
    assert texts[20] == rows[12][1]


@pytest.mark.parametrize("block", [4, 2048])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    monkeypatch.setattr(near_duplicates, "SHARED_BLOCK", min(block, 256))
    words = [f"w{i * i % 997}" for i in range(400)]
    texts = [" ".join(words[: 300 + k] + ["new"] * (k % 3)) for k in range(40)] + [None, "", "one", "ONE", "Two words"]
    texts += [" ".join(words[k : k + 20]) for k in range(0, 300, 10)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    rows = sorted(near_duplicates.group_near_duplicates(docs).collect())
    marks = np.array([r.fingerprint for r in rows]).view(np.uint64)
    label = list(range(len(rows)))
    changed = True
    while changed:
        new = [min(label[j] for j in np.flatnonzero(np.bitwise_count(marks ^ m) <= 4)) for m in marks]
        changed, label = new != label, new
    assert [r.component_id for r in rows] == label
    kept = near_duplicates.keep_one_of_each(docs.union(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(label))
    assert near_duplicates.group_near_duplicates(docs.where("false")).count() == 0


def test_rows_without_an_id_of_their_own_are_kept(spark):
    texts = [" ".join(f"{name}{k}" for k in range(60)) for name in ("a", "b", "c", "d")]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[3]), (None, texts[2])]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [(texts[0], None), (texts[1], None), (texts[2], 7), (texts[3], 7)]


@pytest.mark.parametrize("name", ["Zebulon", "Kim"])
def test_a_name_near_its_entity_once_is_removed_everywhere(spark, name):
    # Name and address are made up for the test.
    filler = "about the list and from item " * 20
    rows = [(i, f"signed {name} {filler} z@mail.example.com") for i in range(6)] + [(6, f"{filler} {name} z@mail.example.com")]
    rows += [(i, f"note today signed {filler}so") for i in range(10, 400)]
    texts = [r.text for r in personal_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert not any(name in t or "example" in t for t in texts) and sum("[email]" in t for t in texts) == 7


def _leftmost(text):
    """Entities by the plain patterns, as (start, kind, end)."""
    def luhn(digits):
        return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    kinds = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, digits: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, digits: all(int(p) <= 255 for p in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m, digits: 12 <= len(digits) <= 19 and luhn(digits)),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, digits: 9 <= len(digits) <= 15),
    ]
    found = [(m.start(), k, m.end()) for k, (pattern, holds) in enumerate(kinds) for m in re.finditer(pattern, text) if holds(m[0], re.sub("[^0-9]", "", m[0]))]
    return sorted(found)


def test_entities_equal_the_plain_patterns_on_random_texts():
    source = random.Random(11)
    for alphabet in ("ab@.-_ 1", "0123456789. -+()", "4111 -", "a1.@+%\n(2"):
        for _ in range(3000):
            text = "".join(source.choice(alphabet) for _ in range(source.randrange(45)))
            assert personal_data.entities(text) == _leftmost(text), text


def test_each_kind_of_entity_is_counted_for_itself(spark, tmp_path):
    # Made-up addresses and numbers.
    texts = ["a@b.cd e@f.gh i@j.kl", "ip 10.0.0.1 and 10.0.0.2", "4111 1111 1111 1111", "call +49 30 1234567", None, "0" * 5000 + "1.2.3.4"]
    spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = personal_data.document_personal_data(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in found] == [(3, 0, 0, 0), (0, 2, 0, 0), (0, 0, 1, 0), (0, 0, 0, 1), (0, 0, 0, 0), (0, 1, 0, 0)]


def test_columns_of_any_name_pass_through(docs):
    names = ["kept", "accepted_limits", "revealing_terms", "spans_to_clean", "spans", "row", "entities", "id", "component", "text_key"]
    varied = [(300 + i, " ".join(f"{ENGLISH.split()[k % 16]}{'abcdefgh'[k % 8] * (k // 16 % 3)}{k * i % 7}" for k in range(150)), "en", "a", i) for i in range(40)]
    wide = docs.union(docs.sparkSession.createDataFrame(varied, SCHEMA)).select("*", *(F.col("mark").alias(n) for n in names))
    before = {repr(r) for r in wide.drop("text").collect()}
    for keep in (near_duplicates.keep_one_of_each, quality.keep_good, personal_data.sanitise, language.keep_identified):
        after = keep(wide)
        assert after.columns == wide.columns
        rows = [repr(r) for r in after.drop("text").collect()]
        assert rows and set(rows) <= before, keep


def test_a_row_without_id_connects_its_neighbours(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "fingerprint", lambda text, _: text.cast("long"))
    # Each of the first three fingerprints is four bits apart from the next; the middle one has no id.
    rows = [(5, "0"), (None, "15"), (9, "255"), (None, str(0xFFFF << 40))]
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.fingerprint, r.component_id) for r in found if r.fingerprint < 1000) == [(0, 5), (15, 5), (255, 5)]
    assert [r.component_id for r in found if r.fingerprint > 1000] == [None]
