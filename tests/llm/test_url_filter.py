"""Tests for URL filtering. All hosts and pages are synthetic."""

import random

import numpy as np
import pytest

from kickstand.llm import queries
from kickstand.llm.duckdb_sql import MATCHING_URL_RULES
from kickstand.llm.url_filter import (
    ALLOW,
    BLOCK,
    PropagationConfig,
    UrlRule,
    classify_urls,
    score_hosts,
)
from kickstand.runtime import create_small_df
from tests.helpers import as_multiset
from tests.llm.helpers import sql_rows, with_conflicting_columns, write_table

URL_CASES = {
    "https://Www.EXAMPLE.net/en/A?x=/y": (
        "www.example.net",
        "/en/A",
        "example.net/en/",
        ALLOW,
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
    "http://a.net?to=/en/": ("a.net", "", None, BLOCK),
    "http://net/": ("net", "/", "net/", BLOCK),
    "http://planet/": ("planet", "/", None, ALLOW),
    "http://m.example.com/de/1#/": ("m.example.com", "/de/1", "example.com/de/", BLOCK),
    "http://m.example.com/de": ("m.example.com", "/de", None, ALLOW),
    "?u=ftp://É.org/fr/a\nb://c.net/": ("É.org", "/fr/a\nb://c.net/", "org/fr/", ALLOW),
    "http://a.net:80/": ("a.net:80", "/", None, ALLOW),
    "file:///en/": ("", "/en/", None, ALLOW),
    "example.net/en/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def make_pages_df(spark, rows):
    return create_small_df(spark, rows, "page_id long, url string, html string")


def page_rank(edges, seeds, damping, n):
    """Compute personalised PageRank by solving the linear system directly."""
    transition_matrix = np.zeros((n, n))
    for source, target in edges:
        transition_matrix[target, source] = source != target
    transition_matrix /= np.maximum(transition_matrix.sum(axis=0), 1)
    return np.linalg.solve(
        np.eye(n) - damping * transition_matrix, np.isin(np.arange(n), seeds)
    )


def test_parses_urls_and_applies_longest_matching_rule(spark, tmp_path):
    data_dir = write_table(tmp_path, "pages", list(enumerate(URL_CASES)))
    result = queries.url_verdicts(spark, data_dir).drop("trust", "distrust")
    assert as_multiset(result) == as_multiset(
        (page_id, *expected) for page_id, expected in enumerate(URL_CASES.values())
    )


def test_scores_match_personalised_page_rank(spark, no_broadcasts, slice_early):
    rng, n = random.Random(5), 60
    edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(120)]
    edges += [(host, 2) for host in range(20, n)] + edges[:10]
    links = [*((str(a), str(b)) for a, b in edges), (None, "1"), ("1", None)]
    seeds = [
        ("0", ALLOW),
        ("1", ALLOW),
        ("2", BLOCK),
        ("3", BLOCK),
        ("3", ALLOW),
        (None, BLOCK),
    ]
    score_rows = score_hosts(
        create_small_df(spark, links, "source string, target string"),
        create_small_df(spark, seeds, "host string, verdict string"),
        PropagationConfig(damping=0.4, tolerance=1e-4, threshold=0.05),
    ).collect()

    trust = page_rank(edges, [0, 1], 0.4, n)
    distrust = page_rank([edge[::-1] for edge in edges], [2, 3], 0.4, n)
    scores = np.zeros((n, 2))
    scores[[int(row.host) for row in score_rows]] = [
        (row.trust, row.distrust) for row in score_rows
    ]
    assert scores.T == pytest.approx(np.array([trust, distrust]), abs=3e-4)
    blocked = {2, 3, *np.flatnonzero(distrust - trust > 0.05).tolist()} - {0, 1}
    assert (
        {int(row.host) for row in score_rows if row.verdict == BLOCK}
        == blocked
        > {2, 3}
    )


@pytest.mark.parametrize("unlinked", [0, 2000])
def test_unlinked_seeds_do_not_affect_verdicts(spark, unlinked):
    links = [("a.test", "b.test"), ("b.test", "spam.test")]
    unlinked_seeds = [(f"{n}.example", (ALLOW, BLOCK)[n % 2]) for n in range(unlinked)]
    scores_df = score_hosts(
        create_small_df(spark, links, "source string, target string"),
        create_small_df(
            spark,
            [("spam.test", BLOCK), *unlinked_seeds],
            "host string, verdict string",
        ),
    )
    score_rows = scores_df.where("host LIKE '%.test'").collect()
    expected = {"spam.test": 1, "b.test": 0.85, "a.test": 0.85**2}
    assert {row.host: row.distrust for row in score_rows} == pytest.approx(expected)
    assert {row.verdict for row in score_rows} == {BLOCK}


@pytest.mark.parametrize(("threshold", "error"), [(0.1, 1e-4), (0, 1e-3)])
def test_scores_in_a_cycle_converge_within_a_fraction_of_the_threshold(
    spark, threshold, error
):
    scores_df = score_hosts(
        create_small_df(
            spark, [("0", "1"), ("1", "0")], "source string, target string"
        ),
        create_small_df(spark, [("0", BLOCK)], "host string, verdict string"),
        PropagationConfig(damping=0.3, threshold=threshold),
    )
    distrust = [row.distrust for row in scores_df.orderBy("host").collect()]
    assert distrust == pytest.approx(
        page_rank([(0, 1), (1, 0)], [0], 0.3, 2), abs=error
    )


def test_falls_back_to_link_scores_when_no_rule_matches(spark):
    html = {
        "feeder.test": "x" * 2_000_000
        + '<A class="ad" HREF = "HTTPS://Spam.test/win">win</a>',
        "gateway.test": "<a href=//feeder.test>on</a><a href='/home'>home</a>",
        "library.test": "<a href='http://watchdog.test?ref=1'>a report</a>",
        "watchdog.test": '<a href="http://spam.test">beware</a>',
        "spam.test": '<a href="http://victim.test/">a link that nobody asked for</a>',
        "victim.test": '<img src="//spam.test/a"> http://spam.test <a data-href="//spam.test">',
        "fan.test": '<a href="http://listed.test/">listed</a>',
        "blank.test": None,
    }
    rows = [(n, f"http://{host}/", body) for n, (host, body) in enumerate(html.items())]
    rows += [rows[0], (None, None, html["watchdog.test"])]
    classified_rows = classify_urls(
        with_conflicting_columns(
            make_pages_df(spark, rows), "host", "verdict", "linked", "fit"
        ),
        [UrlRule(BLOCK, "spam.test"), UrlRule(ALLOW, "library.test")],
        seeds=create_small_df(
            spark, [("Listed.test", BLOCK)], "host string, verdict string"
        ),
    ).collect()
    assert as_multiset(row[:1] for row in classified_rows) == as_multiset(
        row[:1] for row in rows
    )
    blocked = {row.host for row in classified_rows if row.verdict == BLOCK}
    assert blocked == {"spam.test", "feeder.test", "gateway.test", "fan.test"}


def test_block_takes_precedence_when_rules_tie(spark):
    rules = [UrlRule(ALLOW, "a.test"), UrlRule(BLOCK, "a.test")]
    assert (
        classify_urls(make_pages_df(spark, [(1, "http://a.test/", "")]), rules)
        .first()
        .verdict
        == BLOCK
    )


def test_handles_empty_table_and_empty_rules(spark):
    assert classify_urls(make_pages_df(spark, []), queries.URL_RULES).collect() == []
    assert (
        classify_urls(make_pages_df(spark, [(1, "http://a.test/", "")]), [])
        .first()
        .verdict
        == ALLOW
    )


def test_query_matches_reference_sql(spark, medium_dir):
    columns, expected = sql_rows(medium_dir, "pages", MATCHING_URL_RULES)
    result = queries.url_verdicts(spark, medium_dir)
    assert as_multiset(result.select(*columns)) == as_multiset(expected)
    rule_verdicts_df = (
        result.where("rule IS NOT NULL").select("rule", "verdict").distinct()
    )
    assert as_multiset(rule_verdicts_df) == as_multiset(
        (rule.name, rule.verdict) for rule in queries.URL_RULES
    )
