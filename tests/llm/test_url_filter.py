"""Tests for URL filtering against a brute-force check of every rule on every URL. URLs and rules are synthetic."""

import random
import re

import duckdb
import pytest

from tallyshelf.llm.queries import SITE_RULES, url_verdicts
from tallyshelf.llm.queries_sql import SITE_RULE_MATCHES
from tallyshelf.llm.url_filter import (
    SPAM_PATTERNS,
    index_rules,
    classify_urls,
    create_rules_df,
)
from tests.llm.samples import with_conflicting_columns
from tests.support import to_multiset, rows


def reference_classify_url(url, rules):
    url_match = re.search("://([^/?#]*)([^?#]*)([^#]*)", url or "")
    host, path, query = url_match.groups() if url_match else ("", "", "")
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)

    def matches_rule(kind, rule):
        if kind == "site":
            domain, slash, path_prefix = rule.partition("/")
            return f".{host}".endswith(f".{domain}") and path.startswith(
                slash + path_prefix
            )
        wildcard_to_regex = {"*": ".*", "^": r"(?:\A|[^A-Za-z0-9]|\Z)"}
        return re.search(
            "(?ais)" + "".join(wildcard_to_regex.get(c, re.escape(c)) for c in rule),
            host + path + query,
        )

    matching_rules = [
        (kind == "site", len(rule), verdict, rule)
        for kind, rule, verdict in rules
        if matches_rule(kind, rule)
    ]
    is_site, _, verdict, rule = max(matching_rules, default=(False, 0, "allow", None))
    return host, path, rule if is_site else None, verdict, None if is_site else rule


def test_url_verdicts_query_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/pages.parquet").create_view("pages")
        expected = connection.sql(SITE_RULE_MATCHES).fetchall()
    results = url_verdicts(spark, medium_dir).collect()
    assert to_multiset(
        (*row[:4], row.rule and row.verdict) for row in results
    ) == to_multiset(expected)
    assert {(row.verdict, bool(row.pattern)) for row in results if not row.rule} == {
        ("allow", False),
        ("block", True),
    }


@pytest.mark.usefixtures("no_broadcasts")
def test_indexed_classification_matches_brute_force(spark, frame):
    rng = random.Random(1)

    def random_string(fragments, max_fragments):
        return "".join(rng.choices(fragments.split(), k=rng.randint(1, max_fragments)))

    rules = [
        *SITE_RULES,
        *SPAM_PATTERNS,
        ("site", "ab.c", "block"),
        ("site", "c/(", "allow"),
        ("site", "c/(", "block"),
    ]
    rules += [
        (
            "pattern",
            random_string("ab c C * ^ / . (", 6) + "c",
            rng.choice(["allow", "block"]),
        )
        for _ in range(60)
    ]
    urls = [f"http://{random_string('ab c C / . - ( ? # Ż', 12)}" for _ in range(400)]
    urls += [
        None,
        "",
        "example.org/es/",
        "https://org",
        "https://ORG/",
        "https://notexample.org/es/",
        "x://a.org:80/",
    ]
    urls += [
        "https://A.Example.org/en/15?x#y",
        "https://example.org/EN/1",
        "https://a.net/?u=http://example.org/es/",
    ]
    urls += [
        f"https://a.com/{'x-' * 50_000}casino",
        "https://casino.com/fr/",
        "https://a.net/\ncasino",
        None,
    ]
    classified_df = classify_urls(
        with_conflicting_columns(frame(zip(urls), "url string")),
        create_rules_df(spark, rules),
    )
    actual = classified_df.select(
        "url", "host", "path", "rule", "verdict", "pattern"
    ).collect()
    assert to_multiset(actual) == to_multiset(
        (url, *reference_classify_url(url, rules)) for url in urls
    )


def test_indexes_rules_by_least_frequent_complete_token(spark, frame):
    rules = [
        ("site", "example.org/en/1", "block"),
        ("pattern", "ad*/www/x^org^y", "block"),
        ("pattern", "ad", "block"),
    ]
    tokens_df = frame(
        zip(["example", "example", "org", "org", "org", "en", "www", "x", "x"]),
        "token string",
    )
    indexed_rules = rows(
        index_rules(create_rules_df(spark, rules), tokens_df), "rule", "token"
    )
    assert indexed_rules == [
        ("ad", ""),
        ("ad*/www/x^org^y", "www"),
        ("example.org/en/1", "en"),
    ]


def test_handles_empty_input_and_rejects_invalid_rules(spark, frame):
    pages_df = frame([("https://a.org/",)], "url string")
    assert classify_urls(
        frame([], "url string"), create_rules_df(spark, SITE_RULES)
    ).isEmpty()
    null_rules_df = create_rules_df(spark, [("site", None, "allow")])
    assert rows(classify_urls(pages_df, null_rules_df, default="block"), "verdict") == [
        ("block",)
    ]
    with pytest.raises(Exception, match="not a URL rule"):
        classify_urls(pages_df, create_rules_df(spark, [("site", "org/", "perhaps")]))
