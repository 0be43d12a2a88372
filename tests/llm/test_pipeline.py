"""The corpus pipeline from end to end on a few made-up documents."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline

ENGLISH = "the a this that river house garden market winter summer people water window letter morning evening walked opened carried found slowly quietly under over behind across with from into about".split()
GERMAN = "der die das ein eine fluss haus garten markt winter sommer leute wasser fenster brief morgen abend ging trug fand langsam leise unter hinter mit von nach und nicht sehr".split()


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    random.seed(4)

    def prose(words):
        return ". ".join(" ".join(random.choices(words, k=12)).capitalize() for _ in range(14)) + "."

    rows = [(i, prose(GERMAN if i % 2 else ENGLISH), "de" if i % 2 else "en", "web") for i in range(240)]
    rows += [(300, rows[7][1] + " Ende", "de", "web"), (301, rows[8][1], "en", "web")]
    rows += [(302, "1234 !! 5678 " * 60, "en", "web"), (303, "buy now " * 90, "en", "web"), (304, None, None, None), (305, "", "en", "web")]
    # The address is made up for the test.
    rows[20] = (20, rows[20][1] + " Write to someone@mail.example.com today.", "en", "web")
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    return folder, {r[0]: r[1] for r in rows}


def test_the_pipeline_keeps_removes_and_packs(spark, source):
    folder, texts = source
    pieces = corpus_pipeline.run(spark, folder).collect()
    # Copies, repetitive, empty and letterless documents go; all others stay.
    assert {p.doc_id for p in pieces} == set(range(240))
    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(ids.setdefault(p.doc_id, []))
        ids[p.doc_id] += np.frombuffer(p.token_ids, "<u4").tolist()
    for key, found in ids.items():
        text = exact.decode(found[:-1], skip_special_tokens=False)
        assert found[-1] == 0 and (text == texts[key] or key == 20)
        assert "someone@" not in text and ("[email]" in text) == (key == 20)
    lengths = {}
    for p in pieces:
        lengths[p.sequence_id] = lengths.get(p.sequence_id, 0) + p.length
    assert all(n == 1024 or n < 1024 and n & (n - 1) == 0 for n in lengths.values())
