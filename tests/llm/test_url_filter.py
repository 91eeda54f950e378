"""URL filter tests. All URLs are synthetic test data."""

import random
import re

from riskmill.llm import queries, queries_sql
from riskmill.llm.url_filter import filter_urls, create_rules_table
from tests.llm.support import ascii_lower, collect_sorted_by_id, add_conflicting_columns
from tests.support import assert_matches_sql, create_df

PAGES_SCHEMA = "page_id long, url string"


def run_url_filter(spark, urls, rules, **options) -> list[tuple]:
    pages_df = add_conflicting_columns(
        create_df(spark, enumerate(urls), PAGES_SCHEMA).repartition(3)
    )
    rows = collect_sorted_by_id(
        filter_urls(pages_df, create_rules_table(spark, rules), **options), "page_id"
    )
    return [(row.host, row.path, row.rule, row.verdict) for row in rows]


def filter_url_brute_force(url: str | None, rules) -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = ascii_lower(host)
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    *_, verdict, rule = max(
        matching_rules, default=("allow" if host else "block", None)
    )
    return host, path, rule, verdict


def test_overlapping_rules_match_brute_force(spark):
    rng = random.Random(6)

    def generate_host(max_labels: int) -> str:
        return ".".join(
            rng.choices(["a", "ab", "a-b", "é", "😀"], k=rng.randint(1, max_labels))
        )

    def generate_path(max_segments: int) -> str:
        return "".join(
            rng.choices(
                ["/", "/a", "/a.", "/Ｚ", "/😀"], k=rng.randint(0, max_segments)
            )
        )

    rules = [
        (rng.choice(["allow", "block"]), generate_host(3), generate_path(3))
        for _ in range(400)
    ]
    urls = [
        f"http://{generate_host(5).replace('b', 'B')}{generate_path(5)}{rng.choice(['', '?/a', '#x'])}"
        for _ in range(2000)
    ]
    urls += [f"http://{i}.a.ab/a" for i in range(1000)] + [urls[0]] * 50
    urls += [
        None,
        "",
        "a/a",
        "://",
        "x://?a",
        "x://a://b/",
        "http://a:80/a",
        "http://a./a",
        "x://a/" + "a" * 100_000,
    ]
    assert run_url_filter(spark, urls, rules) == [
        filter_url_brute_force(url, rules) for url in urls
    ]


def test_longest_rule_takes_precedence_and_hosts_match_on_label_boundaries(spark):
    urls = [
        "http://M.Example.ORG/en/12?x",
        "http://example.org/en/2",
        "http://anexample.org/es/",
        "http://example.org",
    ]
    assert [
        row[2:]
        for row in run_url_filter(spark, urls, queries.URL_RULES, default="block")
    ] == [
        ("example.org/en/1", "block"),
        ("org/", "allow"),
        ("org/", "allow"),
        (None, "block"),
    ]


def test_handles_invalid_rules_and_empty_input(spark):
    rules = [
        ("block", "ORG", None),
        ("block", None, "/"),
        (None, "net", "/"),
        ("maybe", "net", "/"),
    ]
    assert [
        row[2:] for row in run_url_filter(spark, ["x://a.org", "x://a.net/"], rules)
    ] == [("org", "block"), (None, "allow")]
    assert run_url_filter(spark, ["x://a.org/"], []) == [("a.org", "/", None, "allow")]
    assert run_url_filter(spark, [], rules) == run_url_filter(spark, [], []) == []


def test_url_verdicts_match_sql_on_sample_data(spark, sample_dir):
    assert_matches_sql(
        queries.url_verdicts(spark, sample_dir), queries_sql.URL_VERDICTS, sample_dir
    )
