"""Tests for the URL filter. All URLs are synthetic."""

import random

import pytest

from planwright.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    train_url_model,
)
from tests.compare import assert_rows
from tests.llm.corpus import table, with_extra_columns, generate_words

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate URLs, 20% with a spam keyword in the host or path. Seeds never share a host."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        parts = generate_words(1000 * seed + i, 3)
        blocked = i % 5 == 0
        if blocked:
            parts[rng.randrange(3)] += rng.choice(["casino", "pills", "-jackpot"])
        rows.append(
            (f"https://{parts[0]}{seed}.example/{parts[1]}/{parts[2]}?p={i}", blocked)
        )
    return rows


def test_model_blocks_unseen_hosts(spark):
    training_rows = [
        *generate_labelled_urls(1, 600),
        (None, True),
        ("x://y", None),
        ("", False),
        ("", True),
    ]
    model = train_url_model(
        spark.createDataFrame(training_rows, LABELLED_URL_SCHEMA), max_examples=500
    )
    classified = classify_urls(
        spark.createDataFrame(generate_labelled_urls(2, 500), LABELLED_URL_SCHEMA),
        model,
    ).collect()
    assert sum(row.blocked == (row.verdict == BLOCK) for row in classified) >= 490


@pytest.fixture(scope="module")
def untrained(spark):
    return train_url_model(spark.createDataFrame([], LABELLED_URL_SCHEMA))


def test_applies_longest_matching_rule_and_parses_edge_case_urls(spark, untrained):
    rules = [
        UrlRule(ALLOW, "com"),
        UrlRule(BLOCK, "example.com", "/en/"),
        UrlRule(ALLOW, "www.example.com", "/en/"),
        UrlRule(ALLOW, "tie"),
        UrlRule(BLOCK, "tie"),
    ]
    expected = {
        "http://A.Example.COM/en/x?q#f": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            BLOCK,
        ),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://example.com?u=http://b/en/": ("example.com", "", None, ALLOW),
        "a\nb://É.com:80/a\nb": ("É.com:80", "/a\nb", None, ALLOW),
        "://tie/" + "x" * 500_000: ("tie", "/" + "x" * 500_000, "tie/", BLOCK),
        "example.com/en/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages = with_extra_columns(
        table(spark, "pages", [(None, url) for url in expected] * 2), "host", "rule"
    )
    classified = classify_urls(pages, untrained, rules)
    assert_rows(
        classified.select("host", "path", "rule", "verdict"), [*expected.values()] * 2
    )
    assert classify_urls(pages.limit(0), untrained).isEmpty()
    assert (
        classify_urls(pages.filter("url IS NULL"), untrained).first().verdict == ALLOW
    )
