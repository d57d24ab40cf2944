"""Filter web pages using URL rules and trust and distrust scores propagated over the host link graph.

Trust is personalized PageRank seeded from trusted hosts (TrustRank; Gyöngyi et al., 2004). Distrust is seeded
from blocked hosts and follows links in reverse, because linking to a bad host is what makes a host suspect
(Anti-TrustRank; Krishnan and Raj, 2006).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    avg,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    when,
)

from spendtrail.llm.frames import lower_ascii, materialize
from spendtrail.operators.combine import join_dimension, union_by_name

ALLOW, BLOCK = "allow", "block"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a(?=\s)[^<>]*?\shref\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


class Rule(NamedTuple):
    """A rule that applies ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is none.

    The host is the text between the first ``://`` and the next ``/``, ``?`` or ``#``.
    """
    return lower_ascii(regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, up to ``?`` or ``#``. A null URL or one without ``://`` yields an empty string."""
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, 2)


def host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct (``host``, ``target``) edges between hosts, excluding same-host and relative links."""
    targets = array_distinct(regexp_extract_all("html", lit(_LINKED_HOST_PATTERN)))
    return (
        pages.select(url_host("url").alias("host"), explode(targets).alias("target"))
        .withColumn("target", lower_ascii("target"))
        .where((col("host") != "") & (col("host") != col("target")))
        .distinct()
    )


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for every ``host`` reachable from ``seeds`` over ``links``.

    Each seed (``host``, ``is_trusted``) starts with unit mass. A host retains ``1 - damping`` of its incoming mass and
    splits the rest across its outlinks, or its inlinks for distrust. Dangling nodes drop that remainder, which equals
    restarting at the seeds up to a scale factor. Iteration stops once the total residual mass is at most ``tolerance``,
    so no score is underestimated by more than that, regardless of the number of seeds.
    """
    if not (0 < damping < 1 and 0 < tolerance < 1):
        raise ValueError("damping and tolerance must lie between 0 and 1.")
    node_keys = ["is_trusted", "host"]
    directions = [(True, "host", "target"), (False, "target", "host")]
    edge_structs = (
        struct(lit(forward).alias("way"), col(src).alias("a"), col(dst).alias("b"))
        for forward, src, dst in directions
    )
    edges = materialize(
        links.select(inline(array(*edge_structs))).toDF(*node_keys, "target"),
        "host_links",
    )
    degrees = materialize(
        edges.groupBy(*node_keys).agg(count("*").alias("degree")), "host_degrees"
    )
    frontiers = [
        materialize(
            seeds.select(*node_keys).dropna().distinct().withColumn("mass", lit(1.0)),
            "seeds",
        )
    ]
    # Each step propagates at most ``damping`` of the mass, so this ends within log(tolerance / seeds, damping) steps.
    while (frontiers[-1].agg(F.sum("mass")).first()[0] or 0) > tolerance:
        contribs = (
            frontiers[-1]
            .join(degrees, node_keys)
            .withColumn("mass", damping * col("mass") / col("degree"))
        )
        by_target = join_dimension(edges, contribs, *node_keys, how="inner").groupBy(
            "is_trusted", col("target").alias("host")
        )
        frontiers.append(
            materialize(by_target.agg(F.sum("mass").alias("mass")), "arrivals")
        )
    retained_mass = (1 - damping) * col("mass")
    is_trusted = col("is_trusted")
    return (
        union_by_name(*frontiers)
        .groupBy("host")
        .agg(
            F.sum(when(is_trusted, retained_mass).otherwise(0.0)).alias("trust"),
            F.sum(when(~is_trusted, retained_mass).otherwise(0.0)).alias("distrust"),
        )
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    blocked_words: Sequence[str] = (),
    max_distrust: float = 0.01,
    damping: float = 0.85,
    listed_hosts: DataFrame | None = None,
) -> DataFrame:
    """Allow or block each page by the longest rule matching its ``url``, falling back to its host's trust scores.

    A host is a blocked seed if rules block most of its pages or its name contains a word in ``blocked_words``.
    Otherwise it is a trusted seed if rules allow most of its pages. Crawlers avoid blocked hosts, so a host seen only
    as a link target is evaluated on the path ``/``. ``listed_hosts`` (``host``, ``is_trusted``) is a seed table of any
    size that overrides the derived labels; a host listed as both trusted and blocked is treated as blocked.

    A page with no matching rule is blocked if its host's distrust exceeds its trust by more than ``max_distrust``. Ties
    between rules of equal length go to the longer host, then to the block rule. Scores are accurate to a thousandth of
    ``max_distrust``, which is clamped to [1e-9, 1] for this purpose.

    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.
    A null or hostless URL gets an empty host, is excluded from the graph and is allowed. Null ``html`` yields no links,
    and long ``html`` is not truncated. Null and duplicate IDs get no special handling, extra columns are ignored, and
    empty input returns no rows.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A rule's verdict must be {ALLOW!r} or {BLOCK!r}.")
    parsed_urls = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    urls_with_rule = parsed_urls.withColumn("fit", _longest_matching_rule(rules))
    links = materialize(host_links(pages), "links")
    linked_urls = links.select(col("target").alias("host"), lit("/").alias("path"))
    seeds = _label_seed_hosts(
        urls_with_rule.where(col("host") != ""),
        linked_urls.withColumn("fit", _longest_matching_rule(rules)),
        blocked_words,
    )
    if listed_hosts is not None:
        overrides = listed_hosts.select(
            lower_ascii("host").alias("host"), col("is_trusted").alias("as_listed")
        )
        is_trusted = coalesce(bool_and("as_listed"), bool_and("is_trusted"))
        seeds = (
            union_by_name(seeds, overrides)
            .groupBy("host")
            .agg(is_trusted.alias("is_trusted"))
        )
    fallback_verdict = when(
        col("distrust") - col("trust") > max_distrust, BLOCK
    ).otherwise(ALLOW)
    # Residual mass never reaches zero on a link cycle, so the tolerance must be positive even for a zero threshold.
    tolerance = 1e-3 * min(max(abs(max_distrust), 1e-9), 1)
    return join_dimension(
        urls_with_rule, propagate_trust(links, seeds, damping, tolerance), "host"
    ).select(
        *parsed_urls.columns,
        "fit.rule",
        coalesce("fit.verdict", fallback_verdict).alias("verdict"),
        *(coalesce(name, lit(0.0)).alias(name) for name in ("trust", "distrust")),
    )


def _label_seed_hosts(
    crawled_urls: DataFrame, linked_urls: DataFrame, blocked_words: Sequence[str]
) -> DataFrame:
    """Derive ``is_trusted`` per ``host`` from its name and its URLs' matching rules (``fit``); null for non-seeds."""

    def has_majority(verdict: str) -> Column:
        is_match = col("fit.verdict").eqNullSafe(verdict).cast("int")
        return coalesce(avg(when(col("is_crawled"), is_match)), avg(is_match)) > 0.5

    blocklist = lit(list(blocked_words)).cast("array<string>")
    is_blocked = has_majority(BLOCK) | arrays_overlap(
        split("host", "[^a-z]+"), blocklist
    )
    is_trusted = when(is_blocked, False).when(has_majority(ALLOW), True)
    urls = union_by_name(crawled_urls.withColumn("is_crawled", lit(True)), linked_urls)
    return urls.groupBy("host").agg(is_trusted.alias("is_trusted"))


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = concat(lit("."), "host")
    sorted_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    match_exprs = (
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted_rules
    )
    return coalesce(
        *match_exprs, lit(None).cast("struct<rule: string, verdict: string>")
    )
