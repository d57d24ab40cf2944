"""Test URL rules on hand-picked cases and trust propagation against a linear solver. Hosts and pages are synthetic."""

import random

import numpy as np
import pytest

from spendtrail.llm.jobs import URL_RULES, read_table, url_verdicts
from spendtrail.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    host_links,
    classify_urls,
    propagate_trust,
)
from spendtrail.operators import combine
from spendtrail.sources.literal import create_literal_df
from tests.compare import assert_rows_equal
from tests.llm.corpora import with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"


def make_links_html(*hosts):
    return "".join(f'<a href="https://{host}/page">more</a>' for host in hosts)


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        ("https://Shop.COM/A?b#c", "shop.com", "/A", "com/", ALLOW),
        ("http://example.com/en/1", "example.com", "/en/1", "example.com/en/", BLOCK),
        (
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", ALLOW),
        ("x://a.net/fr/\ny://b.com/", "a.net", "/fr/\ny://b.com/", "net/fr/", BLOCK),
        ("http://a.net/FR/", "a.net", "/FR/", None, ALLOW),
        ("http://É.com?to=/en/", "É.com", "", None, ALLOW),
        ("http://a.com:80/", "a.com:80", "/", None, ALLOW),
        ("example.com/en/", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    pages_df = with_conflicting_columns(
        create_literal_df(spark, [(None, case[0], None) for case in cases], PAGE_SCHEMA)
    )
    assert_rows_equal(
        classify_urls(pages_df, URL_RULES).select("host", "path", "rule", "verdict"),
        [case[1:] for case in cases],
    )


def test_extracts_links_from_entire_page(spark):
    html = "<A class=x HREF = 'HTTP://One.org'><a href=//two.org?q><a href=\"/local\"><img href='//no.org'>"
    html += "<a " * 50_000 + make_links_html("own.org", "three.org", "three.org")
    pages_df = create_literal_df(
        spark, [(1, "http://own.org/", html), (2, None, html)], PAGE_SCHEMA
    )
    assert_rows_equal(
        host_links(pages_df),
        [("own.org", f"{name}.org") for name in ("one", "two", "three")],
    )


@pytest.mark.parametrize(
    "broadcast_bytes, damping", [(combine.BROADCAST_BYTES, 0.5), (0, 0.1)]
)
def test_scores_solve_the_pagerank_equations(
    spark, monkeypatch, broadcast_bytes, damping
):
    monkeypatch.setattr(combine, "BROADCAST_BYTES", broadcast_bytes)
    rng, n_hosts = random.Random(2), 30
    links = {
        (rng.randrange(n_hosts), rng.choice([0, rng.randrange(n_hosts)]))
        for _ in range(90)
    }
    adjacency = np.zeros((n_hosts, n_hosts))
    adjacency[tuple(zip(*links))] = 1

    def solve_pagerank(matrix, seeds):
        transitions = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        return np.linalg.solve(
            np.eye(n_hosts) - damping * transitions.T,
            (1 - damping) * np.isin(np.arange(n_hosts), seeds),
        )

    scores_df = propagate_trust(
        create_literal_df(
            spark, [(str(a), str(b)) for a, b in links], "host string, target string"
        ),
        create_literal_df(
            spark,
            [("1", True), ("2", True), ("0", False), ("3", None)],
            "host string, is_trusted boolean",
        ),
        damping,
    )
    actual = np.zeros((2, n_hosts))
    for host, *host_scores in scores_df.collect():
        actual[:, int(host)] = host_scores
    assert np.allclose(
        actual,
        [solve_pagerank(adjacency, [1, 2]), solve_pagerank(adjacency.T, [0])],
        atol=1e-3,
    )


def test_distrust_propagates_backward_and_trust_forward(spark):
    sites = {
        "good.org": (["cited.org"], ALLOW),
        "cited.org": (["farm.org"], ALLOW),
        "bad.org": (["victim.org"], BLOCK),
        "victim.org": ([], ALLOW),
        "farm.org": (["bad.org", "big-casino.org"], BLOCK),
        "feeder.org": (["farm.org"], BLOCK),
        "big-casino.org": ([], BLOCK),
        "occasinos.org": ([], ALLOW),
    }
    pages_df = create_literal_df(
        spark,
        [
            (0, f"http://{host}/", make_links_html(*targets))
            for host, (targets, _) in sites.items()
        ],
        PAGE_SCHEMA,
    )
    classified_df = classify_urls(
        pages_df,
        [Rule(ALLOW, "good.org"), Rule(BLOCK, "bad.org")],
        blocked_words=["casino"],
    )
    assert_rows_equal(
        classified_df.select("host", "verdict"),
        [(host, verdict) for host, (_, verdict) in sites.items()],
    )


@pytest.mark.parametrize(
    "unlinked, max_distrust", [(0, 0.01), (3_000, 0.01), (3_000, 0.0)]
)
def test_isolated_seeds_do_not_affect_chain_scores(spark, unlinked, max_distrust):
    chain = ["casino.org", "farm.org", "feeder.org", "fan.org"]
    rows = [
        (0, f"http://{host}/", make_links_html(target))
        for target, host in zip(chain, chain[1:])
    ]
    rows += [
        (1, f"http://{i}.{domain}/", None)
        for i in range(unlinked)
        for domain in ("shop.com", "casino.net")
    ]
    classified_df = classify_urls(
        spark.createDataFrame(rows, PAGE_SCHEMA),
        [Rule(ALLOW, "com")],
        ["casino"],
        max_distrust,
    )
    expected = [
        (host, BLOCK, 0.15 * 0.85**hops) for hops, host in enumerate(chain[1:], 1)
    ]
    assert_rows_equal(
        classified_df.where("page_id = 0").select("host", "verdict", "distrust"),
        expected,
    )


def test_lower_threshold_propagates_distrust_further_around_cycle(spark):
    rows = [
        (page_id, f"http://{page_id}.org/", make_links_html(f"{(page_id - 1) % 8}.org"))
        for page_id in range(8)
    ]
    classified_df = classify_urls(
        create_literal_df(spark, rows, PAGE_SCHEMA),
        [Rule(BLOCK, "0.org")],
        max_distrust=1e-6,
        damping=0.1,
    )
    expected = [
        (page_id, BLOCK if 0.9 * 0.1**page_id > 1e-6 else ALLOW) for page_id in range(8)
    ]
    assert_rows_equal(classified_df.select("page_id", "verdict"), expected)


def test_uncrawled_and_listed_hosts_act_as_seeds(spark):
    sites = {
        "by-name.org": (["big-casino.org"], BLOCK),
        "by-rule.org": (["www.bad.org"], BLOCK),
        "by-list.org": (["listed.org"], BLOCK),
        "by-nothing.org": (["unknown.org", "mixed.org"], ALLOW),
        "casino-history.org": ([], ALLOW),
        "disputed.org": ([], BLOCK),
    }
    pages_df = create_literal_df(
        spark,
        [
            (0, f"http://{host}/", make_links_html(*targets))
            for host, (targets, _) in sites.items()
        ],
        PAGE_SCHEMA,
    )
    listed_hosts = [
        ("Listed.org", False),
        ("casino-history.org", True),
        ("disputed.org", True),
        ("disputed.org", False),
    ]
    listed_hosts = create_literal_df(
        spark,
        [*listed_hosts, (None, False), ("big-casino.org", None)],
        "host string, is_trusted boolean",
    )
    rules = [Rule(BLOCK, "bad.org"), Rule(BLOCK, "mixed.org", "/ads/")]
    classified_df = classify_urls(
        pages_df, rules, blocked_words=["casino"], listed_hosts=listed_hosts
    )
    assert_rows_equal(
        classified_df.select("host", "verdict"),
        [(host, verdict) for host, (_, verdict) in sites.items()],
    )


def test_classifies_all_sample_pages(spark, sample_feeds):
    rows = url_verdicts(spark, sample_feeds).collect()
    assert (
        len({row.page_id for row in rows})
        == len(rows)
        == read_table(spark, sample_feeds, "pages").count()
    )
    assert {row.verdict for row in rows if row.rule is None} == {ALLOW, BLOCK}


def test_empty_input_without_rules_returns_no_rows(spark):
    assert classify_urls(create_literal_df(spark, [], PAGE_SCHEMA), []).collect() == []
