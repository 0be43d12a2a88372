"""Repair conversations so that user and assistant take turns.

A whole conversation is an optional system turn followed by pairs of user and assistant.  Turns
without words, repeated ones and turns out of place break that form.  The cheapest set of edits
that restores it is found as a lightest derivation: an item says that the first turns of a
conversation are dealt with and whose turn was the last one, an edit derives one item from
another, and an agenda takes items in order of cost, then of the edits' letters.  Since no edit
makes a derivation lighter, an item is final when it is taken, and the search ends with the
first item for a whole conversation.

The search reads one letter per turn, no texts.  Texts are read once, beside the edits found.
Turns pass through a worker in order, so its memory does not grow with the texts.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import storage_root

BLANKS = " \t\n\x0b\f\r"
SENTENCE_ENDS = [".", "!", "?"]
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
# Added for a turn that stays although its text breaks off.
TRUNCATED_COST = 1
# Whose turn may follow whose, by first letter; "" is the start.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
# A turn that must go, and letters of turns whose text breaks off.
GONE, CUT = "d", {"s": "S", "u": "U", "a": "A", "-": "_"}
ROLE_OF = {cut: role for role, cut in CUT.items()}
# Turns searched at once; longer conversations are searched piece by piece.
PIECE = 1024
# Characters of a text by which turns with the same number and role are ordered.
ORDER_CHARS = 64


def _edits(turn: str | None, last: str) -> Iterator[tuple[str, int, str]]:
    """Edits at ``turn`` after a turn of ``last``: letter, cost, and whose turn is the last then."""
    writable = [role for role in FOLLOWS[last] if role in ROLES]
    for role in writable:
        yield INSERT, COST[INSERT], role
    if turn is None:
        return
    yield DELETE, COST[DELETE], last
    if turn != GONE:
        role, extra = ROLE_OF.get(turn, turn), TRUNCATED_COST * (turn in ROLE_OF)
        if role in FOLLOWS[last]:
            yield KEEP, extra, role
        for new in writable:
            yield REROLE, COST[REROLE] + extra, new


@lru_cache(20_000)
def _derivations(turns: str, entry: str, ends: bool) -> dict[str, tuple[int, str]]:
    """Lightest (cost, edits) over ``turns`` after a turn of ``entry``, by whose turn is the last.

    With ``ends``, only the lightest one that completes a conversation.
    """
    agenda, final, found = [(0, "", 0, entry)], set(), {}
    while agenda:
        cost, edits, done, last = heapq.heappop(agenda)
        if (done, last) in final:
            continue
        final.add((done, last))
        if done == len(turns):
            if not ends or last in COMPLETE:
                found[last] = cost, edits
            if ends and found:
                break
        turn = turns[done] if done < len(turns) else None
        for edit, price, now in _edits(turn, last):
            heapq.heappush(agenda, (cost + price, edits + edit, done + (edit != INSERT), now))
    return found


class _Search:
    """The faults and the cheapest repair of one conversation, its turns given in order."""

    def __init__(self, conversation):
        self.conversation = conversation
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first = self.turn = self.digest = self.role = None
        self.different = self.illegal = 0
        self.waiting: list[str] = []
        self.lightest = {"": (0, "")}

    def add(self, turn: int | None, role: str, digest: str, fault: str | None) -> None:
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turn, self.different = turn, self.different + 1
        if fault != "blank" and digest == self.digest:
            fault = "duplicate"
        if fault:
            self.counts[fault] += 1
        if self.role is not None and self.role + role not in ("su", "ua", "au"):
            self.illegal += 1
        self.role, self.digest = role, digest
        if len(self.waiting) == PIECE:
            self._search(ends=False)
        self.waiting.append(GONE if fault in ("blank", "duplicate") else CUT[role] if fault else role)

    def _search(self, ends: bool) -> None:
        turns, lightest = "".join(self.waiting), {}
        for entry, (cost, edits) in self.lightest.items():
            for last, (more, further) in _derivations(turns, entry, ends).items():
                way = cost + more, edits + further
                lightest[last] = min(way, lightest.get(last, way))
        self.lightest, self.waiting = lightest, []

    def result(self) -> tuple:
        self._search(ends=True)
        gaps = 0 if self.first is None else self.turn - self.first + 1 - self.different
        return (self.conversation, gaps, *self.counts.values(), self.illegal, *min(self.lightest.values()))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, text: int) -> Iterator[pa.RecordBatch]:
    """``rows`` in batches of bounded size; ``text`` is the place of the longest column."""
    waiting, size = [], 0
    for row in rows:
        waiting.append(row)
        size += 100 + len(row[text])
        if size > 4_000_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], schema=schema)
            waiting, size = [], 0
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), schema)], schema=schema)


def _digest() -> Column:
    return F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text"))


def _in_order(turns: DataFrame, *first: str) -> DataFrame:
    """Whole conversations per task, turns by number, then role and text; no number comes first."""
    order = [F.asc_nulls_first("conv_id"), *first, F.asc_nulls_first("turn"), "role", F.substring("text", 1, ORDER_CHARS), "digest"]
    return turns.repartition("conv_id").sortWithinPartitions(*order)


def _slim(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def find_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``turns`` (conv_id, turn, role, text).

    Columns: ``gaps`` (turn numbers missing between the first and the last), ``blank``,
    ``duplicate`` and ``truncated`` (turns by their first fault), ``illegal`` (neighbours whose
    roles may not follow each other), ``cost`` and ``audit``.  The audit has one letter per edit
    in order: Keep, Rerole, Delete, Insert; of equally cheap repairs it is the first in ASCII order.

    A turn that repeats the role and text of an earlier one is a duplicate, and a text that does
    not end with a full stop, question or exclamation mark is truncated.  Turns with the same
    number stand by role and text.  A null role or text counts as empty, and rows without
    ``conv_id`` form one conversation.  Other columns are not read.
    """
    trimmed = F.btrim("text", F.lit(BLANKS))
    initial = F.substring("role", 1, 1)
    place = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    fault = F.when(trimmed == "", "blank").when(~F.right(trimmed, F.lit(1)).isin(SENTENCE_ENDS), "truncated")
    marked = _slim(turns).select(
        "conv_id", "turn", "role", F.substring("text", 1, ORDER_CHARS).alias("text"), _digest().alias("digest"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"), fault.alias("fault"),
    )
    # Repeats are found by counting, so that no task holds all digests of a long conversation.
    repeated = marked.groupBy("conv_id", "digest").agg(F.count("*").alias("n"), F.min(place).alias("earliest")).where("n > 1")
    repeated = repeated.select(F.col("conv_id").alias("in_conversation"), F.col("digest").alias("repeats"), "earliest")
    same = F.col("conv_id").eqNullSafe(F.col("in_conversation")) & (F.col("digest") == F.col("repeats"))
    again = F.when((F.col("fault") != "blank") | F.col("fault").isNull(), F.when(place > F.col("earliest"), "duplicate"))
    marked = marked.join(repeated, same, "left").withColumn("fault", F.coalesce(again, "fault"))

    kind = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results() -> Iterator[tuple]:
            current = None
            for conversation, *turn in _rows(batches):
                if current is None or conversation != current.conversation:
                    if current:
                        yield current.result()
                    current = _Search(conversation)
                current.add(*turn)
            if current:
                yield current.result()

        yield from _batches(results(), arrow, 7)

    arrow = _arrow_schema(turns, schema)
    return _in_order(marked).select("conv_id", "turn", "initial", "digest", "fault").mapInArrow(search, schema)


def _arrow_schema(turns: DataFrame, ddl: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(turns.sparkSession.createDataFrame([], ddl).schema)


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns after ``repairs`` (see ``find_repairs``): conv_id, place, role, text and edit.

    Inserted turns have an empty text.  Every task returns whole conversations, their turns in
    order by ``place``.
    """
    found = repairs.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit("").alias("digest"), F.lit(False).alias("is_turn"))
    both = found.unionByName(_slim(turns).select("*", _digest().alias("digest"), F.lit(True).alias("is_turn")))
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, place long, role string, text string, edit string"
    arrow = _arrow_schema(turns, schema)

    def repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results() -> Iterator[tuple]:
            conversation, edits, at, place, last = None, "", 0, 0, ""

            def inserted() -> Iterator[tuple]:
                nonlocal at, place, last
                while edits[at : at + 1] == INSERT:
                    last = next(r for r in FOLLOWS[last] if r in ROLES)
                    yield conversation, place, ROLES[last], "", INSERT
                    at, place = at + 1, place + 1

            for current, is_turn, role, text in _rows(batches):
                if not is_turn:
                    yield from inserted()
                    conversation, edits, at, place, last = current, text, 0, 0, ""
                    continue
                yield from inserted()
                edit, at = edits[at], at + 1
                if edit == DELETE:
                    continue
                last = role[:1] if edit == KEEP else next(r for r in FOLLOWS[last] if r in ROLES)
                yield conversation, place, role if edit == KEEP else ROLES[last], text, edit
                place += 1
            yield from inserted()

        yield from _batches(results(), arrow, 3)

    return _in_order(both, "is_turn").select("conv_id", "is_turn", "role", "text").mapInArrow(repair, schema)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``find_repairs`` for every id in ``conversations``, with a digest of the repaired turns.

    ``repaired_sha256`` covers lines of ``role:text``.  An id without turns has zeros, no edits
    and the digest of an empty text.
    """
    storage_root(turns.sparkSession)
    repairs = find_repairs(turns).checkpoint()
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string"
    arrow = _arrow_schema(turns, schema)

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results() -> Iterator[tuple]:
            conversation, lines = None, None
            for current, place, role, text, _ in _rows(batches):
                if place == 0:
                    if lines:
                        yield conversation, lines.hexdigest()
                    conversation, lines = current, hashlib.sha256()
                lines.update(f"{chr(10) * (place > 0)}{role}:{text}".encode())
            if lines:
                yield conversation, lines.hexdigest()

        yield from _batches(results(), arrow, 1)

    digests = repaired_turns(turns, repairs).mapInArrow(digest, schema)
    report = conversations.select("conv_id").distinct()
    for part, name in ((repairs, "r"), (digests, "d")):
        part = part.withColumnRenamed("conv_id", name)
        report = report.join(part, F.col("conv_id").eqNullSafe(F.col(name)), "left").drop(name)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return report.select(
        "conv_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in counts), F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
