"""Tests for URL parsing, rule precedence and model accuracy on unseen hosts."""

import random
import re

import numpy as np

from cotravel.llm import url_filter
from cotravel.llm.queries import URL_RULES
from tests.compare import collect_sorted_rows
from tests.llm.corpus import generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id BIGINT, url STRING"
LABELLED_SCHEMA = "url STRING, verdict STRING"

# Maps each synthetic URL to its expected host, path, matching rule and rule verdict.
CASES = {
    None: ("", "", None, None),
    "": ("", "", None, None),
    "example.net/en/": ("", "", None, None),
    "http://net/": ("net", "/", "net/", "block"),
    "http://A.Example.NET/en/x?y=/z#w": (
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://example.net": ("example.net", "", None, None),
    "http://example.net?/en/": ("example.net", "", None, None),
    "http://example.net:80/": ("example.net:80", "/", None, None),
    "http://planet/": ("planet", "/", None, None),
    "x://ÉX.org/fr/a://b.net/": ("Éx.org", "/fr/a://b.net/", "org/fr/", "allow"),
    "://example.com/de/\nx#": ("example.com", "/de/\nx", "example.com/de/", "block"),
}


def generate_labelled_urls(seed: int, n_urls: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    templates = [
        ("https://{}-casino.example/{}", "block"),
        ("https://{}.example/jackpot/{}", "block"),
        ("https://{}.example/{}", "allow"),
        ("https://{}.example/on-casino-laws/{}", "allow"),
    ]
    samples = (rng.choice(templates) for _ in range(n_urls))
    return [
        (template.format(*generate_text(rng, 2).split()), verdict)
        for template, verdict in samples
    ]


def test_parses_host_and_path_and_applies_longest_matching_rule(frame):
    pages_df = with_conflicting_columns(frame(enumerate(CASES), PAGES_SCHEMA))
    result_df = url_filter.apply_rules(pages_df, URL_RULES)
    actual = collect_sorted_rows(
        result_df.select("page_id", "host", "path", "rule", "verdict")
    )
    assert [row[1:] for row in actual] == list(CASES.values())


def test_model_distinguishes_host_from_path_on_unseen_urls_and_runs_in_jvm(
    frame, capsys
):
    examples = generate_labelled_urls(1, 200) + [
        (None, "block"),
        ("https://x.example/", None),
    ]
    weights = url_filter.fit(frame(examples, LABELLED_SCHEMA), max_examples=150)
    held_out = generate_labelled_urls(2, 200)
    classified_df = url_filter.classify_urls(
        frame(held_out, LABELLED_SCHEMA).repartition(2), weights
    )
    predictions = dict(collect_sorted_rows(classified_df.select("url", "verdict")))
    assert np.mean([predictions[url] == verdict for url, verdict in held_out]) >= 0.98
    classified_df.explain()
    assert not re.search("Python|Arrow|Pandas|Join", capsys.readouterr().out)


def test_rules_override_model_and_edge_case_rows_are_classified(frame):
    urls = [
        (1, "http://a.org/fr/"),
        (2, None),
        (2, None),
        (None, "http://a.com/" + "ü" * 300_000),
    ]
    classified_df = url_filter.classify_urls(
        frame(urls, PAGES_SCHEMA), np.ones(64), URL_RULES
    )
    expected = [(None, "block"), (1, "allow"), (2, "block"), (2, "block")]
    assert collect_sorted_rows(classified_df.select("page_id", "verdict")) == expected


def test_model_trained_without_examples_allows_all_urls(frame):
    weights = url_filter.fit(frame([], LABELLED_SCHEMA))
    classified_df = url_filter.classify_urls(
        frame([(1, "http://a.com/b")], PAGES_SCHEMA), weights
    )
    assert collect_sorted_rows(classified_df.select("verdict", "block_chance")) == [
        ("allow", 0.5)
    ]
    assert (
        collect_sorted_rows(url_filter.classify_urls(frame([], PAGES_SCHEMA), weights))
        == []
    )
