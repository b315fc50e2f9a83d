"""Tests that URL filter verdicts match hand-written cases, a brute-force rule scan and the reference SQL."""

import random

import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from wardlens.literals import create_arrow_df
from wardlens.llm import queries, queries_sql
from wardlens.llm.url_filter import apply_url_rules

NATIVE = True


def run_url_filter(spark, urls, rules=tuple(queries.URL_RULES), **options):
    pages_df = create_arrow_df(spark, [(url,) for url in urls], "url string")
    return apply_url_rules(
        pages_df,
        create_arrow_df(spark, rules, "host string, path string, verdict string"),
        **options,
    )


def test_query_matches_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        queries.url_verdicts(spark, corpus_dir), queries_sql.URL_VERDICTS, corpus_dir
    )


def test_known_urls_get_expected_verdicts(spark):
    long_path = "/es/" + "x" * 200_000
    cases = [
        (
            "https://A.B.Example.ORG/es/1?x#y",
            "a.b.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/123",
            "example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://com/de/", "com", "/de/", "com/de/", "block"),
        ("http://É.com/fr/#://x.org/", "É.com", "/fr/", "com/fr/", "allow"),
        ("http://x.com:80/de/", "x.com:80", "/de/", None, "allow"),
        (
            "http://example.org" + long_path,
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    assert_same_rows(run_url_filter(spark, [url for url, *_ in cases]), cases)


def test_block_rule_wins_ties_and_invalid_rules_are_ignored(spark):
    rules = [("a.b", "/", "allow"), ("B", "/xy", "block"), ("c", None, "allow")]
    rules += [(None, "/", "block"), ("b", "/z", None)]
    result_df = run_url_filter(
        spark, ["x://a.b/xy", "x://b/z", "x://c"], rules, default="block"
    )
    assert_same_rows(
        result_df.select("rule", "verdict"),
        [("b/xy", "block"), (None, "block"), ("c", "allow")],
    )


@pytest.mark.usefixtures("large_scale_joins")
def test_full_digest_resolves_hash_prefix_collisions(spark):
    rng = random.Random(1)

    def generate_address():
        return ".".join(rng.choices("abc", k=rng.randint(1, 4))), "/" + "".join(
            rng.choices("xy/", k=5)
        )

    rule_addresses = [generate_address() for _ in range(300)]
    rules = {
        (host, path[: rng.randint(1, 6)]): rng.choice(["allow", "block"])
        for host, path in rule_addresses
    }
    expected = []
    for host, path in (generate_address() for _ in range(400)):
        matching_rules = [
            (
                len(rule_host + path_prefix),
                verdict,
                len(rule_host),
                rule_host + path_prefix,
            )
            for (rule_host, path_prefix), verdict in rules.items()
            if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
        ]
        _, verdict, _, rule = max(matching_rules, default=(0, "allow", 0, None))
        expected.append((f"x://{host}{path}", host, path, rule, verdict))
    rule_rows = [(*rule, verdict) for rule, verdict in rules.items()]
    assert_same_rows(
        run_url_filter(spark, [url for url, *_ in expected], rule_rows, prefix_bytes=1),
        expected,
    )


def test_handles_empty_inputs_and_conflicting_columns(spark):
    assert run_url_filter(spark, []).collect() == []
    assert_same_rows(
        run_url_filter(spark, ["x://a/b"], []), [("x://a/b", "a", "/b", None, "allow")]
    )
    pages_df = with_conflicting_columns(
        create_arrow_df(spark, [("x://org/", 7)], "url string, verdict int")
    )
    result_df = apply_url_rules(
        pages_df,
        create_arrow_df(
            spark, queries.URL_RULES, "host string, path string, verdict string"
        ),
    )
    assert_conflicting_columns_preserved(result_df)
    assert result_df.first().verdict == "allow"
