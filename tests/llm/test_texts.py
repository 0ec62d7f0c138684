"""Scans, scores, chats, archives and mixing on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import re
import time
from base64 import b64encode, urlsafe_b64encode

import numpy as np
import pyarrow as pa
import pytest

from cohortlens.llm import chat, mixing, personal_data, quality, secret_scan, toxicity, warc
from pyspark.sql import functions as F

DOCUMENTS = "doc_id long, text string, score string"
ODD = [(1, None, "x"), (2, "", "x"), (3, " \n\t", "x"), (None, "words without an id", "x"), (4, "a" * 300_000, "x"), (4, "a" * 300_000, "x")]


# All credentials, addresses and numbers below are made up.
def test_encoded_secrets_need_a_structure():
    token = ".".join(urlsafe_b64encode(x).decode().rstrip("=") for x in (b'{"alg":"HS256"}', b'{"sub":"made-up"}', b"k" * 32))
    key = bytes([0x30, 50, 2, 1, 0, 2, 20]) + b"k" * 20 + bytes([2, 23]) + b"m" * 23
    broken = bytes([0x30, 50, 2, 1, 0, 2, 99]) + b"k" * 45
    cases = {token: "signed_token", b64encode(key).decode(): "der_key", key.hex(): "der_key", b64encode(broken).decode(): None, "Q" * 60: None}
    for text, kind in cases.items():
        found = secret_scan.confirmed_spans(f"é {text} end", [])
        assert found == ([(kind, 2, 2 + len(text))] if kind else [])


def field(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    return bytes([tag, 0x82, *len(body).to_bytes(2, "big")]) + body


def test_only_private_keys_are_secrets():
    algorithm = field(0x30, bytes([6, 3, 1, 2, 3]))
    number, octets, bits = field(2, b"n" * 128), field(4, b"k" * 100), field(3, b"k" * 100)
    ssh = lambda *parts: b"".join(len(part).to_bytes(4, "big") + part for part in parts)
    cases = [
        (field(0x30, bytes([2, 1, 0]), algorithm, octets), "der_key"),
        (field(0x30, algorithm, octets), "der_key"),
        (field(0x30, algorithm, bits), None),
        (field(0x30, number, bytes([2, 3, 1, 0, 1])), None),
        (field(0x30, field(0x30, number), algorithm, bits), None),
        (secret_scan.SSH_MARK + ssh(b"none", b"none", b"") + b"\0\0\0\1" + ssh(b"public", b"private"), "ssh_key"),
        (secret_scan.SSH_MARK + ssh(b"none", b"none", b"") + b"\0\0\0\2" + ssh(b"public", b"private"), None),
        (ssh(b"ssh-rsa", b"\1\0\1", b"n" * 128), None),
    ]
    assert [secret_scan.structure(data) for data, _ in cases] == [kind for _, kind in cases]


def test_base_spans_match_the_plain_patterns():
    """The scans' fast ways find what the patterns alone find in random text made for the test."""
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= sum(c.isdigit() for c in m[0]) <= 19 and personal_data.luhn(re.sub("[ -]", "", m[0]))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= sum(c.isdigit() for c in m[0]) <= 15),
        "assign": (r"""([pP]assword|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    }
    pieces = ["a", "b9", "@", ".", "..", "-", " ", "+", "1", "25", "256", "1.2.3.4", "4242 4242 4242 4242", "(0)", "é", "Password", "token", "api_key", "=", ": ", '"', "AKIA", "ABCD1234", "0123456789abcdef", "\n"]
    draw = np.random.default_rng(5)
    for _ in range(3000):
        text = "".join(draw.choice(pieces, draw.integers(1, 30)))
        expected = sorted((kind, *m.span()) for kind, (pattern, right) in patterns.items() for m in re.finditer(pattern, text) if right(m))
        assert sorted(personal_data.base_spans(text) + secret_scan.base_spans(text)) == expected, text


def test_long_texts_of_disguises_take_linear_time():
    started = time.monotonic()
    for piece in ("a dot ", "a at ", "a" + " " * 50, "at [", "one dot ", "a@b dot c "):
        text = piece * (1_000_000 // len(piece))
        personal_data.disguised_spans(text, personal_data.base_spans(text))
    assert time.monotonic() - started < 60


def test_key_files_are_found_in_any_layout():
    # A made-up key of the right structure whose last line holds 4 characters.
    key = bytes([0x30, 0x81, 238, 2, 1, 0, 4, 0x81, 200]) + b"k" * 200 + bytes([4, 30]) + b"m" * 30
    body = b64encode(key).decode()
    lines = [body[k : k + 64] for k in range(0, len(body), 64)]
    assert len(lines[-1]) == 4
    for gap in ("\n", "\r\n", "\n    ", "\\n", "\\r\\n", '\\n"\n  "'):
        text = gap.join(["é -----BEGIN PRIVATE KEY-----", *lines, "-----END PRIVATE KEY----- end"])
        start = text.index(lines[0])
        assert secret_scan.confirmed_spans(text, []) == [("der_key", start, text.index(gap + "-----END"))]


def test_disguised_data_is_found_at_its_source():
    cases = {
        "write to jane.doe [at] example (dot) com now": ("email", "jane.doe [at] example (dot) com"),
        "call plus four nine one seven one two three four five six seven now": ("phone", "plus four nine one seven one two three four five six seven"),
        "jаne@exаmple.com": ("email", "jаne@exаmple.com"),
        "host 192[.]168[.]1[.]10 un serveur": ("ip", "192[.]168[.]1[.]10"),
        "ping 10 dot 0 dot 0 dot 1 now": ("ip", "10 dot 0 dot 0 dot 1"),
        "an eins null punkt null punkt null punkt sieben senden": ("ip", "eins null punkt null punkt null punkt sieben"),
        "one nine two.one six eight.one.one zero": ("ip", "one nine two.one six eight.one.one zero"),
        "call +1 five five five 123 4567 now": ("phone", "+1 five five five 123 4567"),
        "más tres cuatro seis uno dos tres 456 789": ("phone", "más tres cuatro seis uno dos tres 456 789"),
        "plus trois trois six un deux trois quatre cinq six sept huit": ("phone", "plus trois trois six un deux trois quatre cinq six sept huit"),
        "four.one.one.one one one one one one one one one one one one one": ("card", "four.one.one.one one one one one one one one one one one one one"),
        "marie arobase exemple point fr": ("email", "marie arobase exemple point fr"),
        "jan (ät) beispiel punkt de": ("email", "jan (ät) beispiel punkt de"),
        "look at this point in time": None,
        "in 2019 five of 12 came": None,
        "look at the. dot of it": None,
        "one of the two at home": None,
    }
    for text, expected in cases.items():
        found = [(kind, text[a:b]) for kind, a, b in personal_data.disguised_spans(text, personal_data.base_spans(text))]
        assert found == ([expected] if expected else [])


def test_scans_take_odd_rows(spark):
    rows = [*ODD, (9, "key AKIA" + "X" * 16 + " and jane@example.com", "x")]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    secrets = secret_scan.secrets(documents).collect()
    assert len(secrets) == len(rows) and [r["n_access"] for r in secrets if r["doc_id"] == 9] == [1]
    assert sum(r["n_email"] for r in personal_data.personal_data(documents).collect()) == 1
    assert personal_data.personal_data(documents.limit(0)).count() == 0


def labelled_rows(spark, good: str, bad: str):
    """Made-up sentences of two kinds that differ in a few words."""
    rows = [(k, f"the {k} day went on {k * 7} and then {bad if k % 2 else good} came by in the end of it all to stay for long {k}", "x") for k in range(300)]
    return spark.createDataFrame([*rows, *ODD], DOCUMENTS)


def test_toxicity_learns_words_and_tolerates_gaps(spark):
    documents = labelled_rows(spark, "neighbour friend", "blorkish zunter")
    labels = documents.filter("doc_id >= 10").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    scores = toxicity.toxicity(documents, labels).filter("doc_id >= 10 and held_out").collect()
    assert len(scores) > 50 and all(r["predicted"] == r["doc_id"] % 2 for r in scores)
    assert toxicity.toxicity(documents, labels.limit(0)).filter("predicted = 1").count() == 0


def test_quality_keeps_good_texts_and_measures_repeats(spark):
    documents = labelled_rows(spark, "plain words", "%%% ### $$$ ||| &&&")
    labels = documents.filter("doc_id >= 10").select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("quality"))
    found = {r["doc_id"]: r for r in quality.quality(documents, labels).filter("doc_id >= 10").collect()}
    assert all(r["kept"] == (doc_id % 2 == 0) for doc_id, r in found.items())
    kept = quality.good_documents(documents, labels)
    assert kept.columns == documents.columns and kept.filter("doc_id >= 10").count() == 145
    repeated = spark.createDataFrame([(1, "a b c d e f g h\n" * 2 + "x " * 4, "x")], DOCUMENTS)
    row = quality.quality(repeated, labels.limit(0)).first()
    assert (row["n_words"], row["n_repeat_words"], row["n_dup_lines"], row["base_failed"]) == (20, 16, 1, True)


def test_probabilities_follow_the_share_of_good_texts():
    """Texts made up without any signal: the mean probability is the share of good ones."""
    draw = np.random.default_rng(7)
    texts = [" ".join(draw.choice(["red", "green", "blue", "grey"], 30)).encode() for _ in range(2000)]
    good = (draw.random(2000) < 0.89).astype(np.int64)
    weights, intercept = quality.fit(texts[:1000], good[:1000])
    found = next(quality.measure(weights, intercept)(iter([pa.record_batch({"text": [text.decode() for text in texts[1000:]]})])))
    assert np.mean(found["probability"].to_numpy()) == pytest.approx(0.89, abs=0.03)
    assert quality.fit(texts[:1], good[:1])[1] > 0


def test_rates_meet_the_shares_and_keep_every_document(spark):
    documents = labelled_rows(spark, "der hund und die katze", "le chien et le chat")
    labels = documents.filter("doc_id >= 10").select("doc_id", F.when(F.col("doc_id") % 2 == 0, "de").otherwise("fr").alias("domain"))
    rates = mixing.document_rates(documents, labels, {"de": 0.25, "fr": 0.75}, least=0.0).collect()
    held = {name: sum(r["rate"] * r["n_words"] * r["likely"][name] for r in rates) for name in ("de", "fr")}
    assert held["fr"] / sum(held.values()) == pytest.approx(0.75, abs=0.01)
    unknown = mixing.document_rates(documents, labels.limit(0), {"de": 0.25, "fr": 0.75}).collect()
    assert len(unknown) == documents.count() and all(r["likely"]["de"] == pytest.approx(0.5) and r["rate"] >= 0 for r in unknown)
    assert mixing.document_rates(documents.limit(0), labels, {"de": 0.25, "fr": 0.75}).count() == 0
    kept = mixing.mixed(documents, labels, {"de": 0.25, "fr": 0.75}, least=1.0)
    assert kept.select("doc_id").distinct().count() == documents.select("doc_id").distinct().count()


def test_chats_of_every_layout_read_back(spark):
    # Made-up turns that hold the template's own control strings.
    text = "\\### a: </turn>\n\\"
    tables = [
        spark.createDataFrame([(1, 0, "user", text), (1, 1, "assistant", text)], "conv_id long, turn long, role string, text string"),
        spark.createDataFrame([(1, [("human", text), ("gpt", text)])], "conv_id long, conversations array<struct<from:string,value:string>>"),
        spark.createDataFrame([(1, text, text, 5)], "conv_id long, prompt string, response string, extra int"),
    ]
    turns = hashlib.sha256(f"user\n{text}\nassistant\n{text}\n".encode()).hexdigest()
    for table in tables:
        row = chat.formatted_conversations(table).first()
        assert (row["n_turns"], row["turns_sha256"], row["loss_chars"]) == (2, turns, len(text))
        assert row["loss_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    with pytest.raises(ValueError, match="no mapping"):
        chat.canonical_turns(spark.createDataFrame([(1, "x")], "conv_id long, prompt string"))


def test_archives_read_back_whole(spark, tmp_path):
    small, long = "é\r\n\r\nWARC/1.1\r\n" * 100, "x" * (1 << 20) + "\r\nWARC/1.1\r\n" + "y" * (1 << 20)
    rows = [(1, "a b", small), (2, None, None), (3, "u", small), (4, "u", long), (4, "u", long), (None, "u", "short")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "archive"))
    found = {(r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in warc.read_archives(spark, str(tmp_path / "archive")).collect()}
    def row(page, html, kind="response", refers=None):
        data = (html or "").encode()
        return page, len(data), hashlib.sha1(data).hexdigest(), kind, refers
    heads = [r[0].split("\r\n\r\n")[0] for r in spark.read.option("lineSep", "WARC/1.1\r\n").text(str(tmp_path / "archive")).collect() if r[0]]
    ids = {line.split(": ")[1] for head in heads for line in head.split("\r\n") if line.startswith("WARC-Record-ID")}
    assert all("WARC-Date: 20" in head for head in heads)
    assert [head.split("WARC-Refers-To: ")[1].split("\r\n")[0] in ids for head in heads if "WARC-Type: revisit" in head and "WARC-Profile: http" in head] == [True]
    assert found == {row(1, small, "revisit", 3), row(2, None), row(3, small), row(4, long), row(None, "short")}


def test_a_deeply_nested_token_header_is_no_secret():
    header = urlsafe_b64encode(b'{"a":' * 50_000).decode().rstrip("=")
    assert secret_scan.confirmed_spans(f"{header}.{header[:40]}.{'k' * 43}", []) == []


def test_a_text_scores_the_same_after_an_empty_one():
    weights = np.random.default_rng(1).normal(size=len(quality.features(b"a b")))

    def scores(*texts):
        found = next(quality.measure(weights, 0.1)(iter([pa.record_batch({"text": [*texts]})])))
        return found.column(found.num_columns - 1).to_pylist()

    assert scores("", "some words", "x", "", "more of them")[1:] == pytest.approx(scores("some words", "x", "", "more of them"))


def test_pages_that_end_like_a_record_read_back(spark, tmp_path):
    html = ["WARC/1.1", "WARC/1.1\r", "x WARC/1.1\r\n\r\n", "y" * (warc.CHUNK_BYTES - 8) + "WARC/1.1" * 2]
    pages = spark.createDataFrame([(n, "http://a.example/", text) for n, text in enumerate(html)], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "archives"))
    found = {r["page_id"]: r["payload_digest"] for r in warc.read_archives(spark, str(tmp_path / "archives")).collect()}
    assert found == {n: hashlib.sha1(text.encode()).hexdigest() for n, text in enumerate(html)}
