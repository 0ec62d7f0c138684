"""Duplicates and packing against plain versions, on small made-up texts with odd rows."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from cohortlens.llm import exact_duplicates, near_duplicates, packing, tables

SCHEMA = "doc_id long, text string, row string"


def made_up_texts(n: int = 150) -> list[tuple]:
    """Random words with near copies, repeated rows, and null, empty and very long texts."""
    draw = random.Random(3)
    rows = []
    for doc_id in range(n):
        words = [f"w{draw.randrange(400)}" for _ in range(draw.choice((1, 4, 5, 60, 200)))]
        rows.append((doc_id, " ".join(words), "x"))
        for copy in range(draw.choice((0, 0, 3))):
            near = [w if draw.random() > 0.02 * copy else "new" for w in words]
            rows.append((1000 + 10 * doc_id + copy, draw.choice((" ", "\n ")).join(near), "y"))
    long = " ".join(f"w{k}" for k in range(150_000))
    return [*rows, (5000, None, None), (5001, "", None), (5002, " \t", None), (7, "same id", None), rows[0], (None, "no id", None), (5003, long, None), (5004, long + " end", None)]


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(spark):
    rows = made_up_texts()
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    sets = [shingles(text) for _, text, _ in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    expected = Counter((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group))
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found) == expected
    assert sum(r["first"] for r in found) == len(set(group))


@pytest.mark.parametrize("key", [exact_duplicates.text_key, lambda text: len(text) % 3])
def test_exact_duplicates_match_a_dictionary(spark, key):
    rows = made_up_texts()
    found = exact_duplicates.exact_duplicates(spark.createDataFrame(rows, SCHEMA), key).collect()
    groups: dict[str, list] = {}
    for doc_id, text, _ in rows:
        groups.setdefault("".join((text or "").split()), []).append((-len(text or ""), doc_id is None, doc_id))
    expected = Counter((doc_id, min(g)[2], len(g)) for g in groups.values() for *_, doc_id in g)
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"]) for r in found) == expected
    assert sum(r["kept"] for r in found) == len(groups)


@pytest.mark.parametrize("drop", [exact_duplicates.without_copies, near_duplicates.without_near_duplicates])
def test_one_row_of_each_text_stays_when_scans_split_differently(spark, tmp_path, monkeypatch, drop):
    texts = [" ".join(f"w{k}x{j}" for j in range(20)) for k in range(60)]
    rows = [(copy * 100 + k, text, "x") for k, text in enumerate(texts) for copy in range(1 + k % 3)]
    spark.createDataFrame(rows, SCHEMA).repartition(12).write.parquet(str(tmp_path / "documents"))
    stored, option = tables.stored, "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(option)

    def stored_then_split(*args):
        found = stored(*args)
        spark.conf.set(option, "1m")
        return found

    monkeypatch.setattr(tables, "stored", stored_then_split)
    try:
        kept = drop(spark.read.parquet(str(tmp_path / "documents"))).collect()
    finally:
        spark.conf.set(option, before)
    assert sorted(r["text"] for r in kept) == sorted(texts)


def test_a_full_bucket_splits_and_keeps_every_text():
    index = exact_duplicates.HashRange(owner_bits=4)
    texts = [str(k).encode() for k in range(3000)]
    found = [index.find(exact_duplicates.text_key(t) & 0x0FFFFFFF, t) for t in texts]
    assert index.depth > 3 and len({id(x) for x in found}) == 3000
    assert all(index.find(exact_duplicates.text_key(t) & 0x0FFFFFFF, t) is x for t, x in zip(texts, found))


def test_best_fit_uses_as_few_sequences_as_one_at_a_time():
    draw = random.Random(5)
    for _ in range(100):
        capacity = draw.choice((7, 16, 100))
        lengths = [draw.randint(1, capacity) for _ in range(draw.randint(1, 150))]
        bins: list[int] = []
        for length in sorted(lengths, reverse=True):
            fits = [(room, k) for k, room in enumerate(bins) if room >= length]
            if fits:
                bins[min(fits)[1]] -= length
            else:
                bins.append(capacity - length)
        taken = Counter()
        for length, _, number, first, offset in packing.best_fit_decreasing(Counter(lengths), capacity).tolist():
            taken.update((first + k, at) for k in range(number) for at in range(offset, offset + length))
        assert max(taken.values()) == 1 and len({k for k, _ in taken}) == len(bins)


def test_packed_ids_read_back_as_the_tokenizer_gives_them(spark):
    from tokenizers import Tokenizer

    path = packing.default_tokenizer()
    rows = [*made_up_texts(20)[:-2], (1, "Ünï's A̱ H̱ <|startoftext|> <|StartOfText|> \x01 don't 12 x y!?", None), (2, "word " * 5000, None)]
    packed = packing.pack(spark.createDataFrame(rows, SCHEMA), path, keep_ids=True)
    found: dict = {}
    for r in packed.orderBy("doc_id", "start").collect():
        found.setdefault((r["doc_id"], r["start"]), []).append(bytes(r["ids"]))
    plain = Tokenizer.from_file(path)
    for doc_id, text, _ in rows:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(ids), 2048):
            piece = b"".join(x.to_bytes(4, "little") for x in ids[start : start + 2048])
            assert piece in found[doc_id, start]


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert exact_duplicates.exact_duplicates(none).count() == 0
    assert packing.pack(none, packing.default_tokenizer()).count() == 0


def test_remembered_chunks_take_little_memory(monkeypatch):
    """Made-up ids of a million chunks: found again after they moved to arrays, in under 60 bytes each."""
    memo = packing.Memo()
    keys = np.arange(1, 1_000_001, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    tracemalloc.start()
    try:
        for at in range(0, len(keys), 50_000):
            for n, key in enumerate(keys[at : at + 50_000].tolist(), start=at):
                memo.add(key, n.to_bytes(4 * (1 + n % 3), "little"))
            memo.settle()
        held = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    wanted = [0, 1, 99_999, 500_000, 999_999]
    assert memo.get(keys[wanted]) == [n.to_bytes(4 * (1 + n % 3), "little") for n in wanted]
    assert memo.get(np.array([5], dtype=np.uint64)) == [None] and held < 60 * len(keys)


def test_remembering_more_chunks_copies_none_of_the_others():
    """Made-up ids: once many chunks are known, the next ones take only their own room."""
    memo, keys = packing.Memo(), (np.arange(1_000_000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).tolist()
    for at in range(0, 900_000, 100_000):
        memo.recent = {key: b"idid" for key in keys[at : at + 100_000]}
        memo.settle()
    memo.recent = {key: b"idid" for key in keys[900_000:]}
    tracemalloc.start()
    try:
        memo.settle()
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 200 * 100_000 and memo.get(np.array(keys[::300_000], dtype=np.uint64)) == [b"idid"] * 4
