"""URL rule tests using hand-written cases and a brute-force reference. All URLs are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql.functions import xxhash64

from tests.support import make_df, rows
from tickbars.llm.queries import SITE_RULES
from tickbars.llm.url_filter import (
    RULES_DDL,
    index_rules,
    apply_url_rules,
    create_rules_df,
)

PAGES_DDL = "page_id bigint, url string, host int, token int"

EXPECTED_VERDICTS = {
    "HTTP://WWW.Example.NET/en/x?a=/de/#b": (
        "www.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://example.net?q=/en/": ("example.net", "", None, "allow"),
    "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
    "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
    "http://a.test/example.com/de/": ("a.test", "/example.com/de/", None, "allow"),
    "x://É.net/\n://b": ("É.net", "/\n://b", "net/", "block"),
    "http://my-casino.org/fr/": ("my-casino.org", "/fr/", "org/fr/", "allow"),
    "http://my-casino.org": ("my-casino.org", "", "*^casino^*", "block"),
    "http://casinos.org/casino": ("casinos.org", "/casino", None, "allow"),
    "http://net/" + "long/" * 20_000: ("net", "/" + "long/" * 20_000, "net/", "block"),
    "example.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_parses_host_and_path_and_selects_highest_priority_rule(spark):
    rules = create_rules_df(
        spark,
        [*SITE_RULES, ("*^casino^*", "block", 0), (None, "block", 9), ("org", None, 9)],
    )
    result_df = apply_url_rules(
        make_df(spark, PAGES_DDL, enumerate(EXPECTED_VERDICTS)), rules
    ).drop("priority")
    assert rows(result_df) == [
        (page_id, *verdict)
        for page_id, verdict in enumerate(EXPECTED_VERDICTS.values())
    ]


def test_block_wins_priority_ties_and_duplicate_rows_are_preserved(spark):
    pages = make_df(
        spark,
        PAGES_DDL,
        [(1, "x://a/"), (1, "x://a/"), (1, "x://b/"), (None, "x://a/")],
    )
    rules = make_df(
        spark,
        RULES_DDL,
        [("a", "allow", 0), ("a", "block", None), ("a", "block", None)],
    )
    verdicts = rows(apply_url_rules(pages, rules), "page_id", "verdict")
    assert verdicts == [(None, "block"), (1, "allow"), (1, "block"), (1, "block")]
    assert (
        rows(
            apply_url_rules(pages, create_rules_df(spark, []), default="block"),
            "verdict",
        )
        == [("block",)] * 4
    )


def test_indexed_lookup_matches_brute_force(spark):
    rng = random.Random(0)

    def generate_address(parts):
        host, path = (
            "".join(rng.choices(parts, k=rng.randint(min_parts, 4)))
            for min_parts in (1, 0)
        )
        return host + rng.choice(["", f"/{path}", f"/{path}/"])

    def matches_url(pattern, url):
        (host, slash, path), (url_host, *url_path) = pattern.partition(
            "/"
        ), url.partition("/")
        host, path = (
            re.escape(part).replace(r"\*", ".*") for part in (host, slash + path)
        )
        return re.fullmatch(rf"(.*\.)?{host}", url_host) and re.match(
            path, "".join(url_path)
        )

    patterns = sorted(
        {generate_address(["a", "b", "ab", ".", "-", "*"]) for _ in range(150)}, key=len
    )
    urls = [generate_address(["a", "b", "ab", ".", "-"]) for _ in range(400)]
    rules = make_df(
        spark,
        RULES_DDL,
        [(pattern, "block", priority) for priority, pattern in enumerate(patterns)],
    )
    result_df = apply_url_rules(
        make_df(spark, PAGES_DDL, [(i, f"x://{url}") for i, url in enumerate(urls)]),
        rules,
    )
    expected = [
        next(
            (pattern for pattern in reversed(patterns) if matches_url(pattern, url)),
            None,
        )
        for url in urls
    ]
    assert rows(result_df, "page_id", "pattern") == list(enumerate(expected))


def test_rule_is_indexed_by_rarest_complete_token(spark):
    tokens = make_df(
        spark,
        "word string",
        [(word,) for word in ["", "com"] * 3 + ["shop"] * 2 + ["de"]],
    )
    hashed = tokens.select("word", xxhash64("word").alias("token"))
    rules = create_rules_df(
        spark,
        [
            (pattern, "block", 0)
            for pattern in ("shop.com/de/", "shop.com/de", "*shop.com", "*")
        ],
    )
    assert rows(
        index_rules(rules, hashed).join(hashed.distinct(), "token"), "pattern", "word"
    ) == [
        ("*", ""),
        ("*shop.com", "com"),
        ("shop.com/de", "shop"),
        ("shop.com/de/", "de"),
    ]
