"""Find personal data in texts, with the words that give it away, and take both out.

Addresses and numbers follow fixed patterns; they are the protected entities.  A word can
reveal an entity too, such as a name that stands next to one e-mail address and nowhere else.
How strongly it does is estimated from the whole corpus: the pointwise mutual information of
word and entity, as a share of all the information that naming the entity would give.  Words
that stand beside an entity somewhere are rated by all texts that hold both.  Those above a
threshold are removed from every text that holds the entity, wherever they stand in it; entities
give way to the name of their kind.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.words import word_counts, word_hash
from starmart.operators.joins import bounded_broadcast
from starmart.session import storage_root

KINDS = ("email", "ip", "card", "phone", "term")
TERM = KINDS.index("term")
# A word is rated for an entity if it stands so near to it in any text.  Without that, every rare
# word of a text would count as revealing what else the text holds.
WINDOW_WORDS = 5
# A word reveals an entity from this share of the entity's information on.
DISCLOSURE = 0.8
# Occurrences that every word is given besides its own, spread like the whole corpus; they
# hold back words that were seen too rarely to tell.
PRIOR = 1.0
# Marks that do not tell words apart.
MARKS = ".,;:!?\"'()[]<>…‘’“”„«»¿¡"
# Texts with revealing words that may be broadcast; beyond that Spark joins by shuffle.
MAX_BROADCAST_TEXTS = 200_000

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGITS = re.compile("[^0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")

_NO_MARKS = str.maketrans("", "", MARKS)

_SPAN = "struct<start:int,kind:int,end:int>"


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def entities(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every e-mail address, IP address, card and phone number, in order.

    Per kind the leftmost matches count, without overlap.
    """
    found = []
    free = 0
    for match in _DOMAIN.finditer(text):
        # Everything before the @ that may belong to the name; scanning from here back keeps
        # long runs without an @ cheap.
        start = match.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            found.append((start, 0, match.end()))
            free = match.end()
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 12:
            digits = _NOT_DIGITS.sub("", match[0])
            if 12 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGITS.sub("", match[0])) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def _entity_spans(text: Column) -> Column:
    def find(texts: pa.Array) -> pa.Array:
        spans = [[dict(zip(("start", "kind", "end"), s)) for s in entities(t)] for t in texts.to_pylist()]
        return pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])))

    return F.arrow_udf(find, f"array<{_SPAN}>")(F.coalesce(text, F.lit("")))


def _words_with_entities(texts: DataFrame) -> DataFrame:
    """The words of each text that holds entities: ``text_key``, ``word`` (hash), ``places`` and
    the ``entities`` (hashes) next to one of those places.

    A row with a null ``word`` lists all entities of the text, with its length in ``tokens``.
    """

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        types = {"text_key": pa.int64(), "word": pa.int64(), "tokens": pa.int64(), "places": places, "entities": pa.list_(pa.int64())}
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                spans = entities(text)
                if not spans:
                    continue
                runs = [m.span() for m in _WORD.finditer(text)]
                starts, ends = [s for s, _ in runs], [e for _, e in runs]
                near: dict[int, set[int]] = {}
                within: set[int] = set()
                held = set()
                for start, _, end in spans:
                    entity = word_hash(text[start:end])
                    held.add(entity)
                    first, last = bisect_right(ends, start), bisect_left(starts, end)
                    within.update(range(first, last))
                    for k in (*range(max(0, first - WINDOW_WORDS), first), *range(last, min(len(runs), last + WINDOW_WORDS))):
                        near.setdefault(k, set()).add(entity)
                rows.append((key, None, len(runs) + 1, None, [*held]))
                found: dict[int, tuple[list, set]] = {}
                for k, (start, end) in enumerate(runs):
                    run = text[start:end]
                    if k not in within and any(map(str.isalpha, run)):
                        at, beside = found.setdefault(word_hash(run.translate(_NO_MARKS)), ([], set()))
                        start += len(run) - len(run.lstrip(MARKS))
                        at.append({"start": start, "end": end - len(run) + len(run.rstrip(MARKS))})
                        beside |= near.get(k, set())
                rows += [(key, word, None, at, [*beside]) for word, (at, beside) in found.items()]
            columns = [*zip(*rows)] or [[]] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], [*types])

    return texts.mapInArrow(meet, "text_key long, word long, tokens long, places array<struct<start:int,end:int>>, entities array<long>")


def revealing_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Where words reveal an entity of their text: ``text_key`` (hash of the text) and ``terms`` (spans)."""
    storage_root(docs.sparkSession)
    texts = docs.where(F.col(text_col).isNotNull()).select(F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    met = _words_with_entities(texts).checkpoint()
    words, held = met.where("word is not null"), met.where("word is null").select("text_key", "tokens", F.explode("entities").alias("entity"))
    pairs = words.select("word", F.explode("entities").alias("entity")).distinct()
    known = held.groupBy("entity").agg(F.sum("tokens").alias("around"))
    # Words that stand beside no entity are needed for the size of the corpus only, so one sum holds them.
    beside = pairs.select(F.col("word").alias("beside")).distinct()
    counted = word_counts(texts.select(F.translate("text", MARKS, "").alias("text"))).join(beside, F.col("word") == F.col("beside"), "left")
    counted = counted.groupBy("beside").agg(F.sum("n").alias("n")).checkpoint()
    total = F.lit(float(counted.agg(F.coalesce(F.sum("n"), F.lit(1))).first()[0]))
    counts = counted.where("beside is not null").withColumnRenamed("beside", "word")
    # The entity's share of the corpus, and of the word's occurrences.
    share = F.least(F.col("around") / total, F.lit(1.0))

    def reveals(together: str) -> Column:
        given = (F.col(together) + PRIOR * share) / (F.col("n") + PRIOR)
        return (share < 1) & (F.log(given / share) >= -DISCLOSURE * F.log(share))

    # A word occurs beside an entity no more often than there are words beside it, which rules out
    # common words before their texts are looked up.
    possible = pairs.join(known, "entity").join(counts, "word").where(reveals("around")).checkpoint()
    texts_with = held.select("text_key", "entity").distinct()
    met_in = words.select("text_key", "word", F.size("places").alias("times")).join(possible, "word")
    together = met_in.join(texts_with, ["text_key", "entity"], "left_semi").groupBy("entity", "word", "around", "n").agg(F.sum("times").alias("together"))
    revealed = together.where(reveals("together")).select("entity", "word").checkpoint()
    places = words.select("text_key", "word", "places").dropDuplicates(["text_key", "word"])
    found = places.join(revealed, "word").join(texts_with, ["text_key", "entity"], "left_semi")
    spans = found.select("text_key", F.explode("places").alias("at")).distinct()
    return spans.groupBy("text_key").agg(F.collect_list(F.struct("at.start", F.lit(TERM).alias("kind"), "at.end")).alias("terms"))


def _rows_and_spans(docs: DataFrame, text_col: str) -> DataFrame:
    """Columns ``row``, all columns of ``docs`` together, so that their names never clash, and ``spans``."""
    text = F.col("row")[text_col]
    terms = bounded_broadcast(revealing_words(docs, text_col).checkpoint(), MAX_BROADCAST_TEXTS)
    terms = terms.select(F.struct("text_key", "terms").alias("revealing_terms"))
    found = docs.select(F.struct("*").alias("row")).select("row", _entity_spans(text).alias("entities"))
    joined = found.join(terms, F.xxhash64(text) == F.col("revealing_terms.text_key"), "left")
    extra = F.coalesce("revealing_terms.terms", F.array().cast(f"array<{_SPAN}>"))
    return joined.select("row", F.sort_array(F.concat("entities", extra)).alias("spans"))


def personal_spans(docs: DataFrame, text_col: str = "text", into: str = "spans") -> DataFrame:
    """``docs`` with all spans to protect in ``into``: structs of start, kind and end, in order.

    Offsets count characters; ``kind`` is a position in KINDS.  A null text has no spans.  Repeated
    rows stay as they are, and a column of ``docs`` called ``into`` is replaced.
    """
    found = _rows_and_spans(docs, text_col)
    return found.select(*(F.col("row")[c].alias(c) for c in docs.columns if c != into), F.col("spans").alias(into))


def _cleaned(text: Column, spans: Column) -> Column:
    """``text`` with entities named by their kind and revealing words removed."""

    def clean(texts: pa.Array, places: pa.Array) -> pa.Array:
        out = []
        for value, found in zip(texts.to_pylist(), places.to_pylist()):
            if value is not None and found:
                parts, at = [], 0
                for span in found:
                    if span["end"] > at:
                        # Of overlapping spans the first names the whole.
                        parts.append(value[at : max(at, span["start"])])
                        if span["start"] >= at and span["kind"] != TERM:
                            parts.append(f"[{KINDS[span['kind']]}]")
                        at = span["end"]
                value = "".join([*parts, value[at:]])
            out.append(value)
        return pa.array(out, pa.string())

    return F.arrow_udf(clean, "string")(text, spans)


def sanitise(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data, and words that reveal it, taken out of ``text_col``.

    Null texts, repeated rows and all other columns stay as they are.
    """
    row = F.col("row")
    cleaned = _cleaned(row[text_col], F.col("spans"))
    return _rows_and_spans(docs, text_col).select(*((cleaned if c == text_col else row[c]).alias(c) for c in docs.columns))


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where personal data stands in each document, as counts, a digest and a list of spans."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    found = personal_spans(docs)
    base = F.filter("spans", lambda s: s["kind"] != TERM)
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def number(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    counts = [number(kind) for kind in range(TERM)]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
