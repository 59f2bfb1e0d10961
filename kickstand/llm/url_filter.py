"""Rule-based URL filtering that falls back to link-based host reputation when no rule matches.

Trust propagates from trusted hosts along their links (Gyöngyi, Garcia-Molina and Pedersen,
"Combating web spam with TrustRank", VLDB 2004). Distrust propagates backwards from blocked hosts to
the hosts that link to them (Krishnan and Raj, "Web spam detection with Anti-Trust Rank",
AIRWeb 2006).
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.operators.joins import lookup_join
from kickstand.runtime import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a(?=\s)[^<>]*?\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+)"""
)


class UrlRule(NamedTuple):
    """An allow or block rule for a path prefix on a lowercase host and its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule's name in the output: its host followed by its path."""
        return self.host + self.path


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for trust and distrust propagation.

    Each seed starts with a score of 1, and each host propagates a ``damping`` fraction of its
    score. A non-seed host is blocked if its distrust exceeds its trust by more than ``threshold``.

    Iteration stops once the residual score across all hosts is at most ``tolerance`` times that
    threshold, or times one seed's score if the threshold is 0. Accuracy is therefore independent of
    the number of seeds, and the iteration count grows at most logarithmically with it.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    threshold: float = 0.1

    def __post_init__(self) -> None:
        if not 0 <= self.damping < 1 or self.tolerance <= 0:
            raise ValueError(
                "scores settle only with damping below 1 and a positive tolerance"
            )

    def has_settled(self, total_delta: float) -> bool:
        """Return whether scores have converged, given the last iteration's total score change."""
        max_residual = total_delta * self.damping / (1 - self.damping)
        return max_residual <= self.tolerance * (abs(self.threshold) or 1)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the host's scores.

    The longest matching rule applies, and block rules win ties. If no rule matches, the page gets
    its host's verdict, derived from the links in ``html``. Hosts that a rule blocks entirely are
    blocked seeds; other hosts matching an allow rule are trusted seeds. ``seeds`` can supply any
    number of additional (``host``, ``verdict``) rows.

    A URL that is null or lacks '://' gets an empty host and path, contributes no links and is
    allowed. Each page is scanned in full, and null html has no links. There is one output row per
    input row, including duplicates and rows with null ids. Other columns are ignored.
    """
    linked_hosts = F.regexp_extract_all(pages["html"], F.lit(_LINKED_HOST_PATTERN))
    parsed = pages.select(
        "page_id",
        _ascii_lower(_url_part(pages["url"], 1)).alias("host"),
        _url_part(pages["url"], 2).alias("path"),
        F.array_distinct(F.transform(linked_hosts, _ascii_lower)).alias("linked"),
    )
    parsed = materialize(parsed, "urls")
    links = parsed.where("host != ''").selectExpr(
        "host AS source", "explode(linked) AS target"
    )

    hosts = parsed.select("host").union(links.select("target"))
    all_seeds = hosts.select("host", _seed_verdict(rules).alias("verdict"))
    if seeds is not None:
        all_seeds = all_seeds.union(
            seeds.select(_ascii_lower(seeds["host"]), "verdict")
        )
    scores = materialize(score_hosts(links, all_seeds, propagation), "hosts")

    pages_with_rule = parsed.select(
        "page_id", "host", "path", _matching_rule(rules).alias("fit")
    )
    return lookup_join(pages_with_rule, scores, ("host",), "left").select(
        *("page_id", "host", "path", "fit.rule"),
        F.coalesce("fit.verdict", "verdict", F.lit(ALLOW)).alias("verdict"),
        *(
            F.coalesce(score, F.lit(0.0)).alias(score)
            for score in ("trust", "distrust")
        ),
    )


def score_hosts(
    links: DataFrame,
    seeds: DataFrame,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Compute ``trust``, ``distrust`` and ``verdict`` for every ``host`` reached from a seed.

    Both scores are personalised PageRank over the links from ``source`` to ``target``, scaled so
    that a seed scores at least 1. Links are deduplicated, and self-links and links with a null
    endpoint are dropped. A seed keeps its verdict; one that is both allowed and blocked is blocked.
    """
    seeds = seeds.where(F.col("host").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK))
    seeds = seeds.groupBy("host").agg(
        F.bool_or(F.col("verdict") == BLOCK).alias("against")
    )
    deltas = [materialize(seeds.withColumn("score", F.lit(1.0)), "seeds")]
    edges = _build_propagation_edges(links)

    total_delta = deltas[0].count()
    propagated_score = propagation.damping * F.sum(F.col("score") / F.col("takers"))
    while not propagation.has_settled(total_delta):
        contributions = lookup_join(edges, deltas[-1], ("host", "against"), "inner")
        by_destination = contributions.groupBy(F.col("taker").alias("host"), "against")
        deltas.append(
            materialize(by_destination.agg(propagated_score.alias("score")), "wave")
        )
        total_delta = deltas[-1].agg(F.sum("score")).first()[0] or 0

    def sum_scores_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("score")).otherwise(0.0))

    flagged_deltas = (
        delta.withColumn("is_seed", F.lit(delta is deltas[0])) for delta in deltas
    )
    trust = sum_scores_where(~F.col("against"))
    distrust = sum_scores_where(F.col("against"))
    is_blocked_seed = F.max(F.when(F.col("is_seed"), F.col("against")))
    is_blocked = F.coalesce(is_blocked_seed, distrust - trust > propagation.threshold)
    verdict = F.when(is_blocked, BLOCK).otherwise(ALLOW)
    return (
        reduce(DataFrame.union, flagged_deltas)
        .groupBy("host")
        .agg(trust.alias("trust"), distrust.alias("distrust"), verdict.alias("verdict"))
    )


def _build_propagation_edges(links: DataFrame) -> DataFrame:
    """Build forward trust edges and reverse distrust (``against``) edges, with host out-degrees."""
    edges = links.select("source", "target").where("source != target").distinct()
    bidirectional_edges = materialize(edges, "links").selectExpr(
        "stack(2, source, false, target, target, true, source) AS (host, against, taker)"
    )
    out_degrees = bidirectional_edges.groupBy("host", "against").agg(
        F.count("*").alias("takers")
    )
    edges_with_degree = lookup_join(
        bidirectional_edges,
        materialize(out_degrees, "degrees"),
        ("host", "against"),
        "inner",
    )
    return materialize(edges_with_degree, "channels")


def _url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group), F.lit(""))


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _matches_host(rule: UrlRule) -> Column:
    return (F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")


def _sort_by_precedence(rules: Sequence[UrlRule]) -> list[UrlRule]:
    return sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )


def _matching_rule(rules: Sequence[UrlRule]) -> Column:
    matches = (
        F.when(
            _matches_host(rule) & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in _sort_by_precedence(rules)
    )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _seed_verdict(rules: Sequence[UrlRule]) -> Column:
    """Derive a host's seed verdict from the rules.

    Path-specific block rules are ignored because they imply nothing about the rest of the host.
    """
    host_level_rules = [
        rule for rule in _sort_by_precedence(rules) if rule.path in ("", "/")
    ]
    allow_rules = [rule for rule in rules if rule.verdict == ALLOW]
    verdicts = (
        F.when(_matches_host(rule), rule.verdict)
        for rule in (*host_level_rules, *allow_rules)
    )
    return F.coalesce(*verdicts, F.lit(None).cast("string"))
