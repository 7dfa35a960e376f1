"""Tests for URL filtering with allow/block lists and mined rules. The sites here are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from itertools import combinations

import pytest

from fleetsight.llm import queries, url_filters
from fleetsight.llm.url_filters import filter_urls, mine_url_rules
from tests.llm.corpus import collect_by_id, sample, table, add_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string"
URL_LIST_SCHEMA = "host string, path string, verdict string"
LABELS_SCHEMA = "url string, verdict string"


@pytest.fixture(scope="module")
def no_rules(spark):
    return mine_url_rules(table(spark, [], LABELS_SCHEMA))


def collect_rule_set(rules_df):
    rules = [
        (tuple(rule.tokens), rule.verdict, rule.support) for rule in rules_df.collect()
    ]
    assert len(rules) == len(set(rules))
    return set(rules)


def brute_force_rules(labels):
    counts = Counter(
        (itemset, outcome)
        for url, verdict in labels
        for size in (1, 2, 3)
        for itemset in combinations(
            sorted(f"host:{w}" for w in re.findall("[a-z]+", url)[1:]), size
        )
        for outcome in (verdict, None)
    )
    confident_rules = {
        (tokens, verdict)
        for (tokens, verdict), count in counts.items()
        if verdict and count >= 3 and count / counts[tokens, None] >= 0.95
    }
    return {
        (tokens, verdict, counts[tokens, verdict])
        for tokens, verdict in confident_rules
        if not any(
            (subset, verdict) in confident_rules
            for size in range(len(tokens))
            for subset in combinations(tokens, size)
        )
    }


def test_url_list_takes_precedence_on_sample(spark, sample_dir):
    actual = collect_by_id(queries.url_verdicts(spark, sample_dir), "page_id")
    for page in sample(sample_dir, "pages"):
        host, path = re.match(
            "([^/?#]*)([^?#]*)", page["url"].partition("://")[2]
        ).groups()
        matching_rules = [
            (len(domain + prefix), domain + prefix, verdict)
            for domain, prefix, verdict in queries.LISTED_URLS
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        row = actual.pop(page["page_id"])
        _, rule, verdict = max(matching_rules, default=(0, None, row["verdict"]))
        assert list(row.values())[1:5] == [host, path, rule, verdict]
        assert verdict in ("allow", "block")
    assert not actual


@pytest.mark.parametrize("index", ["broadcast", "salted"])
def test_mined_rules_match_brute_force_and_classify_unseen_urls(
    spark, monkeypatch, index
):
    if index == "salted":
        monkeypatch.setattr(url_filters, "_MAX_BROADCAST_BYTES", 0)
    labels = [
        (
            f"http://{first}-{second}.test/{n}",
            "block" if first + second == "freechips" else "allow",
        )
        for first in ("free", "fish")
        for second in ("chips", "books")
        for n in range(5)
    ]
    rules_df = mine_url_rules(
        table(spark, [*labels, labels[0], (None, "block"), ("x", None)], LABELS_SCHEMA)
    )
    assert collect_rule_set(rules_df) == brute_force_rules(labels)

    urls = [
        "http://chips.free.other/",
        "http://free.other/",
        "http://free-chips.trusted/a",
    ]
    url_list_df = table(spark, [("trusted", "/", "allow")], URL_LIST_SCHEMA)
    verdicts_df = filter_urls(
        table(spark, list(enumerate(urls)), PAGES_SCHEMA), url_list_df, rules_df
    )
    assert [row.verdict for row in sorted(verdicts_df.collect())] == [
        "block",
        "allow",
        "allow",
    ]


def test_mines_all_rules_from_urls_with_many_tokens(spark):
    rng, labels = random.Random(1), []
    for n in range(120):
        keywords = [word for word in ("free", "chips") if rng.random() < 0.7]
        words = keywords + rng.sample(string.ascii_lowercase, rng.choice([2, 5, 20]))
        labels.append(
            (
                f"http://{'-'.join(words)}/{n}",
                "block" if len(keywords) == 2 else "allow",
            )
        )
    expected = brute_force_rules(labels)
    assert ("host:chips", "host:free") in {tokens for tokens, _, _ in expected}
    assert (
        collect_rule_set(mine_url_rules(table(spark, labels, LABELS_SCHEMA)))
        == expected
    )


def test_edge_case_rows(spark, no_rules):
    long_host = "a." * 100_000 + "net"
    expected = {
        None: ("", "", None),
        "example.net/en/": ("", "", None),
        "http://example.net": ("example.net", "", None),
        "http://example.net?/en/": ("example.net", "", None),
        "http://É.Example.NET/en/x#y?z": ("É.example.net", "/en/x", "example.net/en/"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/"),
        "http://example.net:80/": ("example.net:80", "/", None),
        "://x.org/fr/\n://net/": ("x.org", "/fr/\n://net/", "org/fr/"),
        f"http://{long_host}/": (long_host, "/", "net/"),
    }
    pages_df = add_conflicting_columns(
        table(spark, [(None, url) for url in expected] * 2, PAGES_SCHEMA)
    )
    entries = [*queries.LISTED_URLS, ("net", "/", "allow"), (None, "", "block")]
    url_list_df = table(spark, entries, URL_LIST_SCHEMA)
    actual = filter_urls(pages_df, url_list_df, no_rules).collect()
    assert len(actual) == 2 * len(expected)
    assert {row.url: (row.host, row.path, row.rule) for row in actual} == expected
    assert all((row.verdict == "block") == (row.rule == "net/") for row in actual)
    assert (
        filter_urls(
            table(spark, [], PAGES_SCHEMA), table(spark, [], URL_LIST_SCHEMA), no_rules
        ).count()
        == 0
    )
