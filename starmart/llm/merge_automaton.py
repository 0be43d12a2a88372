"""Byte-pair merges compiled into a deterministic automaton over tokens.

A path through the automaton is a sequence of tokens, and the only path that spells a word is
the word's encoding.  The state is the token emitted last.  Merges are added one by one, best
rank first, each by the same gadget: where the automaton so far can emit ``u`` then ``v``,
the merge closes the arc ``v`` after ``u`` and opens a new arc labelled ``uv``.

A closed arc also matters to longer tokens.  After ``x``, token ``w`` is impossible if, while
both were still being merged, the last symbol of ``x`` and the first symbol of ``w`` formed a
pair with a gadget of its own.  The full table has tokens x tokens cells, so its cells are
worked out from the gadgets when first used and kept.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from itertools import count

_NEVER = 1 << 60
# Cells of the transition table kept at once; beyond that the table starts anew.
MAX_CELLS = 400_000
# Likewise for the tokens that a text may end with.
MAX_STEPS = 100_000
# Stands for the end-of-word mark of vocabularies that have one; no UTF-8 text holds it.
WORD_END = b"\xff"


def byte_characters() -> dict[str, int]:
    """Character -> byte in byte-level vocabularies: visible Latin-1 characters stand for
    themselves, the other bytes take the characters from U+0100 on, in order."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = count(0x100)
    return {chr(b if b in visible else next(spare)): b for b in range(256)}


def arc_labels(vocabulary: dict[str, int], suffix: str, special: dict[str, int]) -> list[bytes]:
    """The bytes that each token stands for, by token id."""
    to_byte = byte_characters()
    labels = [b""] * (max([*vocabulary.values(), *special.values()]) + 1)
    for token, i in vocabulary.items():
        if token not in special:
            closed = bool(suffix) and token.endswith(suffix)
            body = token[: -len(suffix)] if closed else token
            labels[i] = bytes(to_byte[c] for c in body) + (WORD_END if closed else b"")
    for text, i in special.items():
        labels[i] = text.encode()
    return labels


def read_vocabulary(path: str) -> tuple[dict[str, int], list, str, dict[str, int]]:
    """Token ids, merges, end-of-word suffix and added strings of a tokenizers ``.json`` file."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model = spec["model"]
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    return model["vocab"], model["merges"], model.get("end_of_word_suffix") or "", special


class _Before(dict):
    """Token -> whether one certain token may follow it; -1 stands for the start of a word."""

    __slots__ = ("automaton", "token")

    def __init__(self, automaton: MergeAutomaton, token: int):
        self.automaton, self.token = automaton, token

    def __missing__(self, before: int) -> bool:
        return self.automaton._learn(self, before)


class MergeAutomaton:
    """``labels`` holds each token's bytes; ``special`` maps added strings to their ids."""

    def __init__(self, vocabulary: dict[str, int], merges: list, suffix: str = "", special: dict[str, int] | None = None):
        self.special = special or {}
        self.closes = bool(suffix)
        self.labels = arc_labels(vocabulary, suffix, self.special)
        size = len(self.labels)
        self._left, self._right, self._born = [-1] * size, [-1] * size, [-1] * size
        self._gadgets: dict[tuple[int, int], int] = {}
        self._cells: dict[tuple[int, int], bool] = {}
        # The same cells by the token that follows, for the counts of prefixes.
        self._befores: dict[int, _Before] = {}
        self._learned = 0
        self._steps: dict[bytes, tuple[bytes, list[tuple[int, int, _Before]], list[tuple[int, _Before]]]] = {}
        merged = {a + b for a, b in merges}
        arcs = {}
        for token, i in vocabulary.items():
            if token not in merged and token not in self.special:
                if not self.closes or token != "ÿ":  # that byte marks the end of a word
                    arcs[self.labels[i]] = i
        for rank, (a, b) in enumerate(merges):
            u, v, uv = vocabulary[a], vocabulary[b], vocabulary[a + b]
            if self._connects(u, v):
                self._gadgets[u, v] = rank
                self._left[uv], self._right[uv], self._born[uv] = u, v, rank
                arcs[self.labels[uv]] = uv
        # Every prefix of an arc's label, with the arc's token or -1 where no arc ends.
        self._arcs = {label[:k]: -1 for label in arcs for k in range(1, len(label))} | arcs

    @classmethod
    def load(cls, path: str) -> MergeAutomaton:
        """Compile the merges of a tokenizers ``.json`` file."""
        vocabulary, merges, suffix, special = read_vocabulary(path)
        return cls(vocabulary, [m.split(" ") if isinstance(m, str) else m for m in merges], suffix, special)

    def _connects(self, x: int, w: int) -> bool:
        """Whether ``w`` may follow ``x``, from the gadgets alone."""
        born, gadgets = self._born, self._gadgets
        x_until = w_until = _NEVER
        while True:
            rank = gadgets.get((x, w))
            # Of equal pairs the left one merges first: it beats w's own merge, not x's.
            if rank is not None and rank < x_until and rank <= w_until:
                return False
            if born[x] > born[w]:
                x_until, x = born[x], self._right[x]
            elif born[w] >= 0:
                w_until, w = born[w], self._left[w]
            else:
                return True

    def _follows(self, x: int, w: int) -> bool:
        cell = self._cells.get((x, w))
        if cell is None:
            if len(self._cells) >= MAX_CELLS:
                self._cells.clear()
            cell = self._cells[x, w] = self._connects(x, w)
        return cell

    def encode(self, word: bytes) -> list[int]:
        """The tokens of one word.

        Tries the longest arc first.  A prefix has one path only, so no position is reached
        twice and the steps back stay within the length of the word.
        """
        if self.closes:
            word += WORD_END
        arcs, labels, cells = self._arcs.get, self.labels, self._cells.get
        path: list[int] = []
        untried: list[list[int]] = []
        at, size, state = 0, len(word), -1
        while at < size:
            options = []
            for end in range(at + 1, size + 1):
                token = arcs(word[at:end])
                if token is None:
                    break
                if token >= 0:
                    options.append(token)
            while True:
                while not options:
                    options = untried.pop()
                    at -= len(labels[path.pop()])
                    state = path[-1] if path else -1
                token = options.pop()
                if state < 0:
                    break
                cell = cells((state, token))
                if cell or cell is None and self._follows(state, token):
                    break
            untried.append(options)
            path.append(token)
            at += len(labels[token])
            state = token
        return path

    def _learn(self, befores: _Before, before: int) -> bool:
        if self._learned >= MAX_CELLS:
            for known in self._befores.values():
                known.clear()
            self._learned = 0
        self._learned += 1
        cell = befores[before] = before < 0 or self._connects(before, befores.token)
        return cell

    def _before(self, token: int) -> _Before:
        known = self._befores.get(token)
        if known is None:
            known = self._befores[token] = _Before(self, token)
        return known

    def _step(self, text: bytes) -> tuple[bytes, list[tuple[int, int, _Before]], list[tuple[int, _Before]]]:
        """The longest end of ``text`` that starts some label, and the tokens that ``text`` may end with.

        Longest tokens first, each with its length in ``text`` and what it may follow; the second list is
        for a word that stops there.
        """
        arcs = self._arcs
        start = next(k for k in range(len(text) + 1) if text[k:] in arcs or k == len(text))
        ends = [text[k:] for k in range(start, len(text))]
        inside = [(len(e), t, self._before(t)) for e in ends if (t := arcs.get(e, -1)) >= 0]
        closing = [(len(e), self._before(t)) for e in ends if (t := arcs.get(e + WORD_END, -1)) >= 0] if self.closes else []
        if len(self._steps) >= MAX_STEPS:
            self._steps.clear()
        step = self._steps[text] = text[start:], inside, closing
        return step

    def prefix_counts(self, word: bytes) -> list[int]:
        """Exact token counts of the prefixes of one word, each encoded as a word of its own.

        Item ``i`` belongs to the first ``i`` bytes.
        """
        return next(self.all_prefix_counts([word]))

    def all_prefix_counts(self, words: Iterable[bytes]) -> Iterator[list[int]]:
        """The ``prefix_counts`` of each word; a list is valid until the next one is taken.

        A prefix has one last token only, found from the last tokens of shorter prefixes.  What a
        word shares with the one before it is not worked out again, so sorted words go fastest.
        """
        closes, steps = self.closes, self._steps.get
        last, counts, closed, tails = [-1], [0], [0], [b""]
        before = b""
        for word in words:
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            if shared < len(before):
                del last[shared + 1:], counts[shared + 1:], closed[shared + 1:], tails[shared + 1:]
            tail = tails[-1]
            for end in range(shared + 1, len(word) + 1):
                tail += word[end - 1:end]
                tail, inside, closing = steps(tail) or self._step(tail)
                for size, token, befores in inside:
                    if befores[last[end - size]]:
                        break
                last.append(token)
                counts.append(counts[end - size] + 1)
                tails.append(tail)
                if closes:
                    # The mark at the end of a word is part of its last token.
                    for size, befores in closing:
                        if befores[last[end - size]]:
                            break
                    closed.append(counts[end - size] + 1)
            before = word
            yield closed if closes else counts
