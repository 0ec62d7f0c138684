"""Conversation repair against a plain search over all edits. All turns are made up for the test."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from cohortlens.llm import conversation_repair as repair

SOUND = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, extra string"


def plain_repair(rows: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Cost, letters and repaired turns: the least of all edits whose turns can still become sound."""
    def sound_so_far(turns):
        roles = "".join(role[:1] for role, _ in turns)
        return all(role for role, _ in turns) and any(SOUND.fullmatch(roles + end) for end in ("", "a", "ua"))

    def with_inserts(ways):
        for _ in range(2):
            ways = ways | {(c + 3, e + "I", (*t, (role, ""))) for c, e, t in ways for role in ("user", "assistant")}
            ways = {way for way in ways if sound_so_far(way[2])}
        return ways

    def pruned(ways):
        # Only the last role decides what may follow.
        best = {}
        for way in sorted(ways):
            best.setdefault(way[2][-1][0][:1] if way[2] else "", way)
        return set(best.values())

    ways, seen = with_inserts({(0, "", ())}), set()
    for role, text in rows:
        body, gone = text.rstrip(" \t\n\v\f\r"), (role, text) in seen
        seen.add((role, text))
        after = {(c + 4, e + "D", t) for c, e, t in ways}
        if body and not gone:
            extra = 0 if body[-1] in ".!?" else 3
            after |= {(c + extra, e + "K", (*t, (role, text))) for c, e, t in ways}
            after |= {(c + extra + 3, e + "R", (*t, (new, text))) for c, e, t in ways for new in ("user", "assistant")}
        ways = pruned(with_inserts({way for way in after if sound_so_far(way[2])}))
    cost, edits, turns = min(way for way in ways if SOUND.fullmatch("".join(role[:1] for role, _ in way[2])))
    return cost, edits, "\n".join(f"{role}:{text}" for role, text in turns)


def test_repairs_match_a_plain_search(spark):
    pick = random.Random(5)
    chats = {
        n: [(pick.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), pick.choice(["", " \n", "yes.", "no", *(f"{k}!" for k in range(9))])) for _ in range(pick.randint(1, 12))]
        for n in range(400)
    }
    rows = [(n, turn, *row, "x") for n, chat in chats.items() for turn, row in enumerate(chat)]
    found = {r["conv_id"]: r for r in repair.repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found.keys() == chats.keys()
    for n, chat in chats.items():
        cost, edits, turns = plain_repair(chat)
        assert (found[n]["cost"], found[n]["audit"]) == (cost, edits), chat
        assert found[n]["repaired_sha256"] == sha256(turns.encode()).hexdigest()


def test_faults_are_counted_once_and_gaps_ignore_null_turns(spark):
    rows = [
        (1, None, None, None, "x"), (1, 0, "user", "Hello.", "x"), (1, 0, "user", "Hello.", "x"),
        (1, 3, "assistant", "Good day", "x"), (1, 4, "user", "\t", "x"), (None, None, "user", "a.", "x"),
    ]
    found = {r["conv_id"]: r.asDict() for r in repair.repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {k: found[1][k] for k in ("gaps", "blank", "duplicate", "truncated", "illegal")} == {"gaps": 2, "blank": 2, "duplicate": 1, "truncated": 1, "illegal": 2}
    assert found[1]["audit"] == "DKDKD" and found[1]["cost"] == 15
    assert found[None]["audit"] == "KI" and found[None]["gaps"] == 0
    assert repair.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0


def test_equal_hashes_are_confirmed_on_the_letters(monkeypatch):
    monkeypatch.setattr(repair, "HASH_PRIME", 1)
    pick = random.Random(3)
    tree = repair.EditTree()
    nodes = [0]
    for _ in range(300):
        nodes.append(tree.add(pick.choice(nodes[-20:]), pick.choice("DIK")))
    for _ in range(2000):
        a, b = pick.choice(nodes), pick.choice(nodes)
        assert tree.letters(tree.first(a, b)) == min(tree.letters(a), tree.letters(b))


def test_a_long_conversation_is_read_as_a_stream(spark):
    rows = [(1, n, ("user", "assistant")[n % 2], f"{n}." if n % 100 else "", None) for n in range(20_000)]
    found = repair.repair_report(spark.createDataFrame(rows, SCHEMA)).first()
    assert found["blank"] == 200 and len(found["audit"].replace("I", "")) == 20_000
