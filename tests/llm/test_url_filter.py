import random
import re

import pytest

from reelmill.llm.queries import SITE_RULES
from reelmill.llm.url_filter import (
    ALLOW,
    BLOCK,
    BLOCKED_HOST_RULES,
    Rule,
    build_index,
    filter_urls,
)
from reelmill.session import create_local_dataframe


def run_url_filter(spark, urls, rules, **options):
    pages_df = create_local_dataframe(
        spark, enumerate(urls), "page_id long, url string"
    )
    return filter_urls(pages_df, rules, **options).orderBy("page_id").collect()


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    # Synthetic URLs.
    cases = {
        "https://A.Example.NET/en/x?q=/de/": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "http://example.com/de/#top": ("example.com", "/de/", "example.com/de/", BLOCK),
        "http://example.com/de": ("example.com", "/de", None, ALLOW),
        "http://example.net?x=/en/": ("example.net", "", None, ALLOW),
        "http://example.net:80/": ("example.net:80", "/", None, ALLOW),
        "http://x.test/a.net/://b.net/": ("x.test", "/a.net/://b.net/", None, ALLOW),
        "://É\n.net/\n": ("É\n.net", "/\n", "net/", BLOCK),
        "http://casino.example.org/fr/": (
            "casino.example.org",
            "/fr/",
            "org/fr/",
            ALLOW,
        ),
        "http://my-casino.test/": ("my-casino.test", "/", "*^casino^*", BLOCK),
        "http://roads.test/casino/": ("roads.test", "/casino/", None, ALLOW),
        "example.net/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = run_url_filter(spark, cases, SITE_RULES + BLOCKED_HOST_RULES)
    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == list(
        cases.values()
    )


def test_rules_are_indexed_by_rarest_complete_token():
    rules = [Rule(BLOCK, "shop.example.com", "/cart"), Rule(BLOCK, "*ads*")]
    index = build_index(rules, {"shop": 5, "example": 90, "com": 100})
    assert {token: [i for i, _ in entries] for token, entries in index.items()} == {
        "shop": [0],
        "": [1],
    }


def test_index_lookup_matches_brute_force(spark):
    rng = random.Random(0)

    def join_random_parts(parts, separator, max_parts):
        return separator.join(rng.choices(parts, k=rng.randint(1, max_parts)))

    literals = ["a", "ab", "b", "c-a", "7"]
    patterns = ["a", "ab", "b", "a*", "*b", "*^a^*", "7"]
    rules = [
        Rule(
            rng.choice([ALLOW, BLOCK]),
            join_random_parts(patterns, ".", 3),
            "/" + join_random_parts(patterns, "/", 2),
        )
        for _ in range(60)
    ]
    urls = [
        f"http://{join_random_parts(literals, '.', 4)}/{join_random_parts(literals, '/', 3)}"
        for _ in range(500)
    ]
    for row in run_url_filter(spark, urls, rules, default=BLOCK):
        matches = [
            rule
            for rule in rules
            if re.match(rule.expression(), f"{row.host}?{row.path}")
        ]
        best = max(
            matches, key=lambda rule: (len(rule.name), rule.verdict), default=None
        )
        assert (row.rule, row.verdict) == (
            (best.name, best.verdict) if best else (None, BLOCK)
        )


def test_handles_empty_inputs_and_rejects_unknown_verdicts(spark):
    assert run_url_filter(spark, [], SITE_RULES) == []
    assert (
        run_url_filter(spark, ["http://a.net/" + "x/" * 100_000], [])[0].verdict
        == ALLOW
    )
    with pytest.raises(ValueError, match="maybe"):
        run_url_filter(spark, [], [Rule("maybe", "net")])
