import random
from fnmatch import fnmatchcase

import pyarrow as pa

from chatterlake.llm import queries, url_rules
from chatterlake.llm.url_rules import index_rules, apply_url_rules
from tests.llm.corpus import assert_matches_sql, table, with_clashing_columns


def pages(spark, urls):
    return table(spark, {"page_id": pa.int64(), "url": pa.string()}, enumerate(urls))


def make_rules_df(spark, rows):
    return table(
        spark,
        {"pattern": pa.string(), "verdict": pa.string(), "priority": pa.int32()},
        rows,
    )


def test_index_lookup_matches_brute_force_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "broadcast_if_small", lambda df: df)
    rng = random.Random(1)

    def make_url_part(separator: str, *wildcards: str) -> str:
        return separator.join(
            rng.choices(["a", "b", "ab", "a-b", "c1", *wildcards], k=rng.randint(1, 3))
        )

    patterns = {
        (
            make_url_part(".", "*", "a*"),
            rng.choice(["", "/", *["/" + make_url_part("/", "*", "*b")] * 9]),
        )
        for _ in range(80)
    }
    addresses = [
        (
            make_url_part("."),
            rng.choice(["", "/" + make_url_part("/"), "/" + make_url_part("/")]),
        )
        for _ in range(1_500)
    ]

    def find_longest_match(host: str, path: str) -> str | None:
        matches = [
            a + b
            for a, b in patterns
            if fnmatchcase(f".{host}", f"*.{a}") and fnmatchcase(path, f"{b}*")
        ]
        return min(matches, key=lambda pattern: (-len(pattern), pattern), default=None)

    urls = pages(spark, [f"https://{host}{path}?a/b" for host, path in addresses])
    result = apply_url_rules(
        urls,
        make_rules_df(spark, [(host + path, "block", 0) for host, path in patterns]),
    ).sort("page_id")
    assert [row.rule for row in result.collect()] == [
        find_longest_match(*address) for address in addresses
    ]


def test_handles_edge_case_urls_and_rules(spark):
    long_path = "/x" * 100_000 + "/a+(b).exe"
    expected = [
        (None, "", "", None, "review"),
        ("example.org/", "", "", None, "review"),
        (
            "HTTP://Sub.EXAMPLE.org/É?u=http://b.net/",
            "sub.example.org",
            "/É",
            "Example.org/",
            "block",
        ),
        ("http://example.org#/", "example.org", "", None, "review"),
        ("http://notexample.org/", "notexample.org", "/", None, "review"),
        (
            "http://É.casino-x.org/casino",
            "É.casino-x.org",
            "/casino",
            "*^casino^*",
            "block",
        ),
        ("http://casinos.org/casino", "casinos.org", "/casino", None, "review"),
        *[("http://casino.net/", "casino.net", "/", "net", "allow")] * 2,
        (f"ftp://a.com{long_path}", "a.com", long_path, "*/*a+(b).exe^", "block"),
    ]
    rules = [
        ("Example.org/", "allow", 0),
        *[("Example.org/", "block", 0)] * 2,
        ("*^casino^*", "block", 0),
        ("net", "allow", 1),
        ("*/*a+(b).exe^", "block", None),
        (None, "block", 9),
        ("org", None, 9),
    ]
    urls = with_clashing_columns(pages(spark, [row[0] for row in expected]))
    result = apply_url_rules(
        urls, with_clashing_columns(make_rules_df(spark, rules)), default="review"
    )
    assert (
        result.sort("page_id")
        .select("url", "host", "path", "rule", "verdict")
        .collect()
        == expected
    )


def test_wildcard_near_matches_on_long_urls_avoid_backtracking(spark):
    host, path = "a." * 100_000, "/a" * 100_000
    urls = pages(
        spark,
        [
            f"http://b.{host}c/",
            f"http://{host}b/",
            f"http://c/b{path}",
            f"http://c{path}/b",
        ],
    )
    result = apply_url_rules(
        urls,
        make_rules_df(spark, [("*a*a*a*b/", "block", 0), ("*/*a*a*a*b", "block", 0)]),
    )
    assert [row.rule for row in result.sort("page_id").collect()] == [
        None,
        "*a*a*a*b/",
        None,
        "*/*a*a*a*b",
    ]


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    tokens = table(
        spark, {"token": pa.string()}, [("com",)] * 5 + [("shop",)] * 3 + [("en",)] * 2
    )
    expected_tokens = {
        "shop.com/en/1": "en",
        "shop.com/en": "shop",
        "rare*.com": "com",
        "*/*x": "",
    }
    index = index_rules(
        make_rules_df(spark, [(pattern, "block", 0) for pattern in expected_tokens]),
        tokens,
    )
    assert dict(index.select("pattern", "token").collect()) == expected_tokens


def test_empty_tables(spark):
    assert (
        apply_url_rules(
            pages(spark, []), make_rules_df(spark, [("org", "block", 0)])
        ).collect()
        == []
    )
    assert (
        apply_url_rules(pages(spark, ["http://a.org"]), make_rules_df(spark, []))
        .first()
        .verdict
        == "allow"
    )


def test_query_applies_site_rules_before_blocking_spam(spark, sample_inputs):
    result = queries.url_verdicts(spark, sample_inputs)
    assert_matches_sql(result, sample_inputs, "site_rules")
    for row in result.collect():
        is_spam = {"ads", "bets", "casino", "pills"} & set(
            row.host.replace("-", ".").split(".")
        )
        assert row.verdict == queries.SITE_RULES.get(
            row.rule, "block" if is_spam else "allow"
        )
