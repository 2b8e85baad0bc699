"""Tests for the URL rule token index against brute-force matching."""

import random
from fnmatch import fnmatchcase

from shelfwatch.llm.url_filter import RULE_SCHEMA, index_rules, apply_url_rules
from shelfwatch.operators.frames import local_frame
from tests.support import rows_of


def test_indexed_lookup_matches_brute_force(spark):
    rng = random.Random(0)

    def join_random_parts(parts, separator, max_parts):
        return separator.join(rng.choices(parts, k=rng.randint(1, max_parts)))

    literals = ["a", "ab", "b-a", "c+"]
    patterns = ["a", "ab", "b-a", "c+", "a*", "*b", "*"]
    host_paths = [
        (join_random_parts(literals, ".", 3), "/" + join_random_parts(literals, "/", 3))
        for _ in range(400)
    ]
    rules = [
        (
            rng.choice(["allow", "block"]),
            join_random_parts(patterns, ".", 3),
            "/" + join_random_parts(patterns, "/", 2),
        )
        for _ in range(40)
    ]

    def match_brute_force(host, path):
        matches = [
            (len(h + p), verdict, h + p)
            for verdict, h, p in rules
            if fnmatchcase(f".{host}", f"*.{h}") and fnmatchcase(path, f"{p}*")
        ]
        return max(matches, default=(0, "ask", None))[1:]

    urls = [
        (n, f"https://{host.upper()}{path}?q")
        for n, (host, path) in enumerate(host_paths)
    ]
    rules_df = local_frame(
        spark, rules * 2 + [("block", None, "/"), (None, "a", "/")], RULE_SCHEMA
    )
    result_df = apply_url_rules(
        local_frame(spark, urls, "n int, url string"), rules_df, default="ask"
    )
    expected = [
        (n, *match_brute_force(*host_path)) for n, host_path in enumerate(host_paths)
    ]
    assert rows_of(result_df, "n", "verdict", "rule") == expected
    assert len({rule for *_, rule in expected}) > 15


def test_rule_is_indexed_by_rarest_required_token(spark):
    postings_df = local_frame(
        spark, [("com",)] * 3 + [("shop",)] * 2 + [("en",)], "token string"
    )
    rules = [
        ("block", "shop.com", "/en/odd"),
        ("block", "shop.com", None),
        ("block", "*ad*", "/x"),
    ]
    index_df = index_rules(local_frame(spark, rules, RULE_SCHEMA), postings_df)
    expected = [("*ad*/x", ""), ("shop.com", "shop"), ("shop.com/en/odd", "en")]
    assert rows_of(index_df, "rule", "token") == expected
