"""Periodic runs against a plain look at every period."""

from __future__ import annotations

import random

import numpy as np

from cohortlens.llm.repeats import SquareCatcher, collapse_runs, find_runs, run_report


def plain_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(6, 4 * period):
                found.setdefault((start, end - start + period), period)
            start = max(end, start + 1)
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def made_up_text(pick: random.Random) -> list[bytes]:
    words: list[bytes] = []
    while pick.random() < 0.85:
        part = [pick.choice([b"a", b"b", b"c"]) for _ in range(pick.randint(1, 12))]
        if words and pick.random() < 0.2:
            part = words[-pick.randint(1, len(words)) :]
        words += part * pick.choice([1, 1, 2, 4, 5, 9])
        del words[max(0, len(words) - pick.randint(0, 2)) :]
    return words[:600]


def test_runs_match_a_look_at_every_period():
    pick = random.Random(2)
    for _ in range(150):
        texts = [made_up_text(pick) for _ in range(pick.randint(1, 6))]
        assert find_runs(texts) == [plain_runs(words) for words in texts]


def test_the_result_does_not_depend_on_how_words_are_appended():
    pick = random.Random(4)
    for _ in range(100):
        words = made_up_text(pick)
        symbols, catcher, at = np.array([word[0] for word in words], dtype=np.uint64), SquareCatcher(len(words)), 0
        while at < len(words):
            step = pick.randint(1, 50)
            catcher.append(symbols[at : at + step])
            at += step
        catcher.append(symbols[:0], last=True)
        assert sorted((a, b - a, q) for a, b, q in catcher.runs) == sorted(plain_runs(words))


def test_odd_texts(spark):
    rows = [(1, None, 0), (2, "", 0), (3, " \n", 0), (4, "go on " * 4, 0), (4, "go on " * 4, 0), (None, "one", 0), (5, "a " * 200_000, 0)]
    found = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()
    assert [(r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in found] == [
        (1, 0, [], ""), (2, 0, [], ""), (3, 0, [], ""), (4, 8, [(0, 8, 2)], "go on"), (4, 8, [(0, 8, 2)], "go on"),
        (None, 1, [], "one"), (5, 200_000, [(0, 200_000, 1)], "a"),
    ]
    assert run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
