"""URL filtering based on explicit rules and host reputation.

Reputation is an empirical-Bayes estimate of a host's bad-page rate. A public suffix's rate is shrunk towards the
global rate, a registered domain's towards its suffix, and a host's towards its domain. Each step is a beta-binomial
update whose prior is stronger when the groups at that level vary less. A host is blocked only if its posterior lower
bound exceeds the threshold, so a single bad page is not enough, but a new host under a bad domain is still blocked.

Only built-in functions are used. Pages are counted per host before any shuffle and joined to the result by ``lookup``.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from statistics import NormalDist
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup
from tillroll.runtime import checkpoint

# Common multi-label public suffixes. For any other hostname, the suffix is the last label.
COMPOUND_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "github.io",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)

_LEVELS = ("suffix", "domain", "host")
# Prior strength in pseudo-counts: at least that of a uniform prior, and capped so that a host's own pages still matter.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


class Rule(NamedTuple):
    """An allow or block rule matching pages on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is none."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Allow or block each row of ``pages`` (``page_id``, ``url`` and the label ``bad``, null if unlabelled).

    The longest matching rule applies, with ties broken by input order. If no rule matches, a page is blocked when its
    host's bad-page rate exceeds ``max_bad_rate`` at the given ``confidence``. The result has ``page_id``, ``host``,
    ``path``, ``rule``, ``verdict`` and the columns of ``host_reputation``.

    Every row is counted and classified, including rows with null or duplicate ids. A URL that is null or lacks
    ``://`` has an empty host and path, and all such pages share one reputation. Empty input returns no rows.
    """
    url = F.col("url")
    parsed_pages = pages.select(
        "page_id",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        "bad",
    )
    reputation = host_reputation(parsed_pages, confidence, suffixes)
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    conditions = [
        (rule.fits(F.col("host"), F.col("path")), rule) for rule in sorted_rules
    ]
    reputation_verdict = F.when(
        F.col("bad_rate_bound") > max_bad_rate, "block"
    ).otherwise("allow")
    return lookup(parsed_pages, reputation, ["host"]).select(
        "page_id",
        "host",
        "path",
        F.coalesce(
            *(F.when(matches, rule.name) for matches, rule in conditions),
            F.lit(None).cast("string"),
        ).alias("rule"),
        F.coalesce(
            *(F.when(matches, rule.verdict) for matches, rule in conditions),
            reputation_verdict,
        ).alias("verdict"),
        *reputation.columns[1:],
    )


def host_reputation(
    pages: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Return one row per ``host`` in ``pages`` (``host``, ``bad``) with its ``domain``, the page counts ``n_labelled``
    and ``n_bad``, the posterior mean ``bad_rate`` and its lower bound ``bad_rate_bound``. With no labels, every mean is 0.5.
    """
    is_bad = F.col("bad").cast("boolean")
    host_counts = pages.groupBy("host").agg(
        F.count(is_bad).alias("n_labelled"), F.count_if(is_bad).alias("n_bad")
    )
    hosts = checkpoint(
        host_counts.withColumns(_parent_domains(F.col("host"), suffixes))
    )
    totals = [F.zeroifnull(F.sum(name)).alias(name) for name in ("n_labelled", "n_bad")]
    overall = hosts.agg(*totals).first()

    by_suffix = hosts.groupBy("suffix").agg(*totals)
    posterior = _with_posterior(
        by_suffix.withColumn(
            "prior", F.lit((overall.n_bad + 1) / (overall.n_labelled + 2))
        )
    )
    for depth in range(1, len(_LEVELS)):
        priors = posterior.select(*_LEVELS[:depth], F.col("bad_rate").alias("prior"))
        posterior = _with_posterior(
            lookup(
                hosts.groupBy(*_LEVELS[: depth + 1]).agg(*totals),
                priors,
                _LEVELS[:depth],
            )
        )
    lower_bound = _beta_lower_bound(
        F.col("bad_rate"), F.col("weight"), NormalDist().inv_cdf(confidence)
    )
    return posterior.select(
        "host",
        "domain",
        "n_labelled",
        "n_bad",
        "bad_rate",
        lower_bound.alias("bad_rate_bound"),
    )


def _parent_domains(host: Column, suffixes: Sequence[str]) -> dict[str, Column]:
    """Extract the registered domain and suffix, ignoring userinfo, port and trailing dot. An IP is its own domain."""
    hostname = F.regexp_replace(
        F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", ""
    )
    is_ip = hostname.rlike(r"^([0-9.]+|\[.*\])\z")
    suffix = "(?:" + "|".join([*map(re.escape, suffixes), "[^.]*+"]) + r")\z"
    return {
        "suffix": F.when(is_ip, "").otherwise(
            F.regexp_extract(hostname, rf"(?:^|\.)({suffix})", 1)
        ),
        "domain": F.when(is_ip, hostname).otherwise(
            F.regexp_extract(hostname, rf"(?:^|\.)((?:[^.]*+\.)?{suffix})", 1)
        ),
    }


def _with_posterior(group_counts: DataFrame) -> DataFrame:
    """Add each row's beta posterior as its mean ``bad_rate`` and concentration ``weight`` (alpha + beta)."""
    strength = _estimate_prior_strength(group_counts)
    weight = F.col("n_labelled") + strength
    return group_counts.withColumns(
        {
            "weight": weight,
            "bad_rate": (F.col("n_bad") + strength * F.col("prior")) / weight,
        }
    )


def _estimate_prior_strength(group_counts: DataFrame) -> float:
    """Estimate the prior's effective sample size, in pages, by the method of moments.

    A beta-binomial rate over n pages with prior mean m has variance ``m(1 - m)(1/n + (1 - 1/n) / (strength + 1))``.
    Rates are summed rather than counts so that very large hosts do not dominate the estimate.
    """
    n_pages = F.col("n_labelled")
    prior = F.col("prior")
    variance = prior * (1 - prior)
    excess_var, scale = (
        group_counts.filter(n_pages > 1)
        .agg(
            F.sum((F.col("n_bad") / n_pages - prior) ** 2 - variance / n_pages),
            F.sum(variance * (1 - 1 / n_pages)),
        )
        .first()
    )
    if not scale:
        return _WEAKEST_PRIOR
    return (
        min(max(scale / excess_var - 1, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
        if excess_var > 0
        else _STRONGEST_PRIOR
    )


def _beta_lower_bound(mean: Column, weight: Column, z: float) -> Column:
    """Compute the beta quantile at z-score ``-z`` using Paulson's cube-root approximation.

    The approximation is poor for shape parameters far below 1, so those are adjusted to give a more conservative bound.
    """
    alpha = mean * weight
    beta = F.greatest((1 - mean) * weight, F.lit(1.0))
    u, v = 1 / (9 * alpha), 1 / (9 * beta)
    margin = (1 - u) ** 2 - z * z * u
    odds = (
        alpha
        / beta
        * (margin / ((1 - u) * (1 - v) + z * F.sqrt(v * margin + u * (1 - v) ** 2)))
        ** 3
    )
    return F.when((u < 1) & (margin > 0), odds / (1 + odds)).otherwise(0.0)
