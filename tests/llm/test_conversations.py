"""Conversation repair against a plain recursion over all edits.  All turns are made up for the test."""

import hashlib
import random
import re
from collections import defaultdict
from functools import cache

import pytest

from starmart.llm import conversations

ROLES = ["user", "assistant", "system", "user", "assistant", "tool", "", None]
TEXTS = ["Hello there.", "Why?", "it breaks off", " \n", "", None, "Fine! \t", "Yes."]


def cheapest(turns):
    """(cost, edits) of the best repair; ``turns`` has (role letter, must go, breaks off)."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def best(done, last, inserted):
        ways = [(0, "")] if done == len(turns) and last in ("", "a") else []
        writable = [r for r in follows[last] if r != "s"]
        if inserted < 3:
            ways += [(2 + c, "I" + e) for r in writable for c, e in [best(done, r, inserted + 1)]]
        if done < len(turns):
            role, gone, cut = turns[done]
            ways += [(3 + c, "D" + e) for c, e in [best(done + 1, last, 0)]]
            if not gone:
                ways += [(cut + c, "K" + e) for r in follows[last] if r == role for c, e in [best(done + 1, r, 0)]]
                ways += [(2 + cut + c, "R" + e) for r in writable for c, e in [best(done + 1, r, 0)]]
        return min(ways, default=(10**9, ""))

    return best(0, "", 0)


def expected(conversation, rows):
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        words = re.sub(r"[\x20\x09-\x0D]+$", "", text)
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    cost, edits = cheapest(tuple((r[1][:1], f in ("blank", "duplicate"), f == "truncated") for r, f in zip(rows, faults)))
    numbers = {r[0] for r in rows} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    lines, left, last = [], list(rows), ""
    for edit in edits:
        _, role, text = (None, "", "") if edit == "I" else left.pop(0)
        if edit != "D":
            role = role if edit == "K" else "assistant" if last == "u" else "user"
            lines.append(f"{role}:{text}")
            last = role[:1]
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return (conversation, gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits, digest)


def test_repairs_equal_brute_force(spark):
    random.seed(3)
    rows = [(c, random.choice([None, *range(n)]), random.choice(ROLES[: 4 + c % 5]), random.choice(TEXTS)) for c in range(150) for n in [1 + c % 9] for _ in range(n)]
    rows += [(None, 1, "user", "No id."), (None, 0, "system", "No id."), (500, 3, "assistant", "long. " * 50_000)]
    rows += [(501, i, "user", "Same.") for i in range(40)] + [(502, i, "ua"[i % 2], f"{i}.") for i in range(60)]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, place string")
    ids = turns.select("conv_id").union(spark.createDataFrame([(900,)], "conv_id long"))
    by_id = defaultdict(list)
    for conversation, *turn in rows:
        by_id[conversation].append(turn)
    by_id[900] = []
    found = conversations.repair_report(turns, ids).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(repr(expected(c, t)) for c, t in by_id.items())
    assert conversations.repair_report(turns.where("false"), ids.where("false")).count() == 0


@pytest.mark.parametrize("piece", [1, 2, 5])
def test_long_conversations_are_searched_in_pieces(monkeypatch, piece):
    monkeypatch.setattr(conversations, "PIECE", piece)
    random.seed(piece)
    for n in [0, 1, 2, 7, 12, 40] * 20:
        turns = [(random.choice("uuaas-"), random.random() < 0.15, random.random() < 0.15) for _ in range(n)]
        search = conversations._Search(1)
        for i, (role, gone, cut) in enumerate(turns):
            search.add(i, role, str(i), "blank" if gone else "truncated" if cut else None)
        assert search.result()[-2:] == cheapest(tuple(turns))


def test_a_very_long_conversation_of_one_role():
    search = conversations._Search(1)
    for i in range(100_000):
        search.add(i, "u", str(i), None)
    *_, cost, edits = search.result()
    assert cost == 100_000 and edits == "KR" * 50_000
