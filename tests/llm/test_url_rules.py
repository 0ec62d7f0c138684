"""URL rules against a plain look at every rule. URLs and rules are made up for the test."""

from __future__ import annotations

import random

from cohortlens.llm import url_rules


def plain_verdict(url: str | None, rules: dict[str, str]) -> tuple:
    head, mark, rest = (url or "").partition("://")
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
    path = rest[cut : min([rest.find(c) for c in "?#" if c in rest], default=len(rest))]
    fits = []
    for rule in rules:
        rule_host, _, rule_path = rule.partition("/")
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith("/" + rule_path):
            fits.append((len(rule), len(rule_host), rule))
    best = max(fits)[2] if fits else None
    return host, path, best, rules.get(best, "allow")


def test_verdicts_match_a_look_at_every_rule(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "FILE_RULES", 100)
    pick = random.Random(9)
    label, step = (lambda: pick.choice(["a", "b", "shop", "news", "ü"])), (lambda: pick.choice(["", "en/", "en", "de/x/", "a/b"]))
    rules = {".".join(label() for _ in range(pick.randint(1, 3))) + "/" + step(): pick.choice(["allow", "block"]) for _ in range(500)}
    urls = [None, "", "a.b/en/", "://", "http://", "http://a?x=://b/", "HTTP://Shop.A/en/#f", "x://a..b/", "http://" + "a." * 50_000 + "b/en/"]
    urls += [pick.choice(["http://", "https://"]) + ".".join(label() for _ in range(pick.randint(1, 5))) + pick.choice(["", "/", "?", "#"]) + step() + pick.choice(["", "?q", "#/en"]) for _ in range(3000)]
    listed = spark.createDataFrame([*rules.items(), (None, "block"), ("no slash", "block")], "rule string, verdict string")
    pages = spark.createDataFrame([*enumerate(urls)], "page_id long, url string")
    found = {r["page_id"]: tuple(r)[1:] for r in url_rules.judge_urls(pages, listed).collect()}
    assert found == {n: plain_verdict(url, rules) for n, url in enumerate(urls)}


def test_equal_digests_of_different_rules_do_no_harm(spark):
    import pyarrow as pa

    rules = url_rules.Rules([])
    key = url_rules.digest("a/") - (1 << 64) * (url_rules.digest("a/") >> 63)
    rules.files = [(key, pa.record_batch({"digest": pa.array([key, key, key]), "rule": ["x/", "a/", "y/"], "verdict": ["allow", "block", "allow"]}))]
    assert rules.find(["a/", "b/"]) == ["block", None]


def test_no_rules_and_no_pages(spark):
    none = spark.createDataFrame([], "rule string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.b/")], "page_id long, url string")
    assert [tuple(r) for r in url_rules.judge_urls(pages, none, "block").collect()] == [(1, "a.b", "/", None, "block")]
    assert url_rules.judge_urls(pages.limit(0), none).count() == 0
