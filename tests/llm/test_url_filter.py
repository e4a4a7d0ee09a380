"""Tests for URL parsing, filter rules and the URL classifier. All URLs are synthetic."""

import random

import pytest

from tallyhouse.llm.jobs import URL_RULES
from tallyhouse.llm.url_filter import UrlRule, UrlModel, fit_url_model, classify_urls
from tallyhouse.session import create_small_df
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import get_physical_plan

ALLOWS = UrlModel((-5.0, 0.0))
BLOCKS = UrlModel((5.0, 0.0))


def run_url_filter(spark, urls, model, rules=URL_RULES):
    pages_df = with_conflicting_columns(
        create_small_df(spark, list(enumerate(urls)), "page_id long, url string")
    )
    return sorted(classify_urls(pages_df, model, rules).collect())


def labelled_url(seed):
    rng = random.Random(seed)
    is_blocked = seed % 4 == 0
    keyword = rng.choice(
        ["casino", "jackpot", "cheap-pills"]
        if is_blocked
        else ["library", "garden", "weather"]
    )
    site, page = prose(seed, 2).split()
    return (
        rng.choice(
            [
                f"https://{site}{keyword}.example/{page}",
                f"http://{site}.example/{keyword}/{seed}",
            ]
        ),
        is_blocked,
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "https://Shop.EXAMPLE.net/en/A?x=/de/#y",
            "shop.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://planet/x#y?z", "planet", "/x", None, "allow"),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        (
            "a://É.example.com/de/\nb://c.org/fr/",
            "É.example.com",
            "/de/\nb://c.org/fr/",
            "example.com/de/",
            "block",
        ),
        ("example.net/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (
            "ftp://x.org/fr/" + "a" * 100_000,
            "x.org",
            "/fr/" + "a" * 100_000,
            "org/fr/",
            "allow",
        ),
    ]
    assert [
        row[1:5] for row in run_url_filter(spark, [case[0] for case in cases], ALLOWS)
    ] == [case[1:] for case in cases]


def test_rules_override_model_and_ties_use_first_rule(spark):
    rules = [UrlRule("allow", "a.example"), UrlRule("block", "a.example")]
    rows = run_url_filter(
        spark, ["http://a.example/", "http://b.example/"], BLOCKS, rules
    )
    assert [row.verdict for row in rows] == ["allow", "block"]


def test_model_accuracy_on_held_out_urls(spark):
    train_rows = [
        *map(labelled_url, range(400)),
        (None, False),
        ("http://unjudged.example/", None),
    ]
    model = fit_url_model(
        create_small_df(spark, train_rows, "url string, blocked boolean")
    )
    urls, labels = zip(*map(labelled_url, range(1000, 1200)), strict=True)
    predictions = [
        row.verdict == "block" for row in run_url_filter(spark, urls, model, ())
    ]
    assert sum(map(bool.__eq__, predictions, labels)) >= 0.97 * len(urls)


def test_empty_tables(spark):
    model = fit_url_model(create_small_df(spark, [], "url string, blocked boolean"))
    [row] = run_url_filter(spark, ["http://a.example/"], model)
    assert (row.verdict, row.score) == ("allow", pytest.approx(0.5))
    assert run_url_filter(spark, [], model) == []


def test_classification_avoids_python_udfs_shuffles_and_reading_html(spark, sample_dir):
    plan = get_physical_plan(
        classify_urls(
            spark.read.parquet(f"{sample_dir('sf0.001')}/pages.parquet"),
            ALLOWS,
            URL_RULES,
        )
    )
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Exchange", "html")
    )
