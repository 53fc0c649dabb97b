"""Test URL rules and host reputation. All hosts and labels are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.support import with_clashing_columns
from tests.support import assert_rows, collect_rows
from tillroll.llm.queries import URL_RULES
from tillroll.llm.urls import Rule, host_reputation, classify_urls
from tillroll.runtime import create_small_frame


def make_pages_df(spark, rows):
    return with_clashing_columns(
        create_small_frame(spark, rows, "page_id long, url string, bad boolean")
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    long_host = "a." * 50_000 + "net"
    cases = {
        "HTTP://WWW.Example.COM/en/A?b#c": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?next=http://x.net/es/": ("example.com", "", None, "allow"),
        "://net/es/\nx#": ("net", "/es/\nx", "net/es/", "block"),
        "http://É.net:80/fr/": ("É.net:80", "/fr/", None, "allow"),
        f"http://{long_host}/fr/": (long_host, "/fr/", "net/fr/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(
        make_pages_df(spark, [(None, url, None) for url in cases] * 2), URL_RULES
    )
    assert_rows(
        classified_df.select("page_id", "host", "path", "rule", "verdict"),
        [(None, *r) for r in cases.values()] * 2,
    )


def test_hosts_with_few_labels_inherit_domain_reputation(spark, any_scale):
    counts_by_host = {f"h{n}.site{n % 6}.org": (20, n % 5) for n in range(300)}
    counts_by_host |= {f"h{n}.farm.co.uk": (20, 17 + n % 3) for n in range(100)}
    expected = {
        "new.farm.co.uk": ((0, 0), "block"),
        "user@new.farm.co.uk:8080": ((0, 0), "block"),
        "honest.farm.co.uk": ((100, 0), "allow"),
        "ruled.farm.co.uk": ((20, 20), "allow"),
        "unlucky.site0.org": ((1, 1), "allow"),
        "hacked.site1.org": ((100, 95), "block"),
        "unknown.example": ((0, 0), "allow"),
    }
    counts_by_host |= {host: counts for host, (counts, _) in expected.items()}
    rows = [
        (0, f"http://{host}/", n < n_bad)
        for host, (n_pages, n_bad) in counts_by_host.items()
        for n in range(n_pages)
    ]
    rows += [(1, f"http://{host}/", None) for host in expected]
    rules = [Rule("allow", "ruled.farm.co.uk"), Rule("block", "ruled.farm.co.uk")]
    classified_df = classify_urls(make_pages_df(spark, rows), rules).filter(
        "page_id = 1"
    )
    assert_rows(
        classified_df.select("host", "verdict"),
        [(host, verdict) for host, (_, verdict) in expected.items()],
    )


def test_shrinkage_reduces_error_and_lower_bound_has_expected_coverage(spark):
    rng = np.random.default_rng(0)
    rate_by_host = {f"h{n}.site.org": rng.beta(2, 6) for n in range(400)}
    rows = [
        (host, bool(rng.random() < rate))
        for host, rate in rate_by_host.items()
        for _ in range(rng.integers(1, 15))
    ]
    results = collect_rows(
        host_reputation(create_small_frame(spark, rows, "host string, bad boolean"))
    )
    true_rates, raw_rates, shrunk_rates, lower_bounds = np.array(
        [
            (rate_by_host[host], n_bad / n, mean, lower)
            for host, _, n, n_bad, mean, lower in results
        ]
    ).T
    posterior_means = np.array(
        [(n_bad + 2) / (n + 8) for _, _, n, n_bad, _, _ in results]
    )
    assert np.mean((shrunk_rates - true_rates) ** 2) < 0.5 * np.mean(
        (raw_rates - true_rates) ** 2
    )
    assert shrunk_rates == pytest.approx(posterior_means, abs=0.06)
    assert 0.92 < np.mean(lower_bounds <= true_rates) < 0.995


def test_extracts_registered_domains(spark):
    domains = {
        "a.b.co.uk": "b.co.uk",
        "a.b.org.": "b.org",
        "10.0.0.1:80": "10.0.0.1",
        "[::1]": "[::1]",
        "box": "box",
    }
    hosts_df = create_small_frame(
        spark, [(host, None) for host in domains], "host string, bad boolean"
    )
    assert_rows(
        host_reputation(hosts_df).select("host", "domain", "bad_rate"),
        [(*pair, 0.5) for pair in domains.items()],
    )


def test_classify_urls_handles_empty_input(spark):
    assert_rows(classify_urls(make_pages_df(spark, [])), [])
