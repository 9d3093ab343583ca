"""Allow or block URLs by rule, falling back to the host's link graph scores when no rule matches.

Trust propagates forward along links from trusted hosts, since good sites rarely link to bad ones. Distrust propagates
backward from blocked hosts, since a site that links to bad ones is itself suspect. Both scores are personalised
PageRank on the host graph, implemented entirely with DataFrame operations.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    transform,
    when,
)

from ratewright.llm.frames import ascii_lower, text_of
from ratewright.operators.joins import IterativeLookup, skew_aware_join
from ratewright.operators.unions import union_all
from ratewright.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release_scratch_tables,
)

ALLOW, BLOCK = "allow", "block"
DAMPING = 0.85
# Minimum distrust at which a host is blocked, unless its trust is higher. A blocked seed starts with a distrust of 1.
THRESHOLD = 0.1
# Propagation stops once the remaining iterations can add less than this to the total score across all hosts.
TOLERANCE = 1e-3

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_LINK_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]++)"""
)


@dataclass(frozen=True)
class Rule:
    """Allows or blocks the paths that start with ``path`` on ``host`` and on all its subdomains."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW!r} or {BLOCK!r}: {self.verdict!r}")

    @property
    def name(self) -> str:
        """The concatenated host and path, e.g. ``example.com/en/``."""
        return self.host + self.path


def extract_host(url: str | Column) -> Column:
    """Extract the ASCII-lowercased host: the text after the first ``://`` up to ``/``, ``?`` or ``#``, else empty."""
    return ascii_lower(regexp_extract(text_of(url), _URL_PATTERN, 1))


def extract_path(url: str | Column) -> Column:
    """Extract the path: the text after the host, up to ``?`` or ``#``."""
    return regexp_extract(text_of(url), _URL_PATTERN, 2)


def match_longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null. Block rules win ties."""
    matches = (
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
    )
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def build_host_graph(pages: DataFrame) -> DataFrame:
    """Build the host edge list without self-loops. ``weight`` counts the ``source`` pages that link to ``target``."""
    targets = array_distinct(
        transform(regexp_extract_all("html", lit(_LINK_PATTERN)), ascii_lower)
    )
    links = pages.select(
        extract_host("url").alias("source"), explode(targets).alias("target")
    )
    return (
        links.filter("source NOT IN ('', target)")
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reachable from ``seeds`` (hosts with a ``verdict``).

    Each seed starts at 1, and every host distributes ``damping`` times its incoming score to its neighbours by edge
    weight. This is personalised PageRank, scaled so that thresholds don't depend on the number of seeds. Every score
    is within ``tolerance`` of its exact value, and hosts whose scores stay below ``tolerance`` may be omitted.
    """
    if not (0 < damping < 1 and tolerance > 0):
        raise ValueError(
            "the damping must lie between 0 and 1, and the tolerance be positive"
        )
    # Compute both scores in a single random walk over two copies of the graph, the second with its edges reversed.
    raw_edges = links.selectExpr(
        "double(weight) AS weight",
        f"""inline(array(
            struct(struct(source AS host, '{ALLOW}' AS verdict) AS node, target AS neighbour),
            struct(struct(target AS host, '{BLOCK}' AS verdict) AS node, source AS neighbour)
        ))""",
    )
    raw_edges = materialize(
        raw_edges.selectExpr("*", "xxhash64(neighbour) AS neighbour_id")
    )
    out_degrees = materialize(
        raw_edges.groupBy("node").agg(
            F.sum("weight").alias("total"), count("*").alias("degree")
        )
    )
    with_degrees = skew_aware_join(
        raw_edges, out_degrees, "node", "inner", count="degree"
    )
    edges = materialize(
        with_degrees.selectExpr(
            "node", "neighbour", "neighbour_id", "weight / total AS share"
        )
    )
    release_scratch_tables(raw_edges, out_degrees)

    seed_nodes = (
        seeds.dropna(subset=["host", "verdict"])
        .select(struct("host", "verdict").alias("node"))
        .distinct()
    )
    deltas = [materialize(seed_nodes.selectExpr("node", "1D AS gain"))]
    error_bound = math.inf
    with IterativeLookup(edges) as edge_lookup:
        while error_bound >= tolerance:
            messages = edge_lookup.join(deltas[-1], "node").groupBy(
                expr("struct(neighbour AS host, node.verdict) AS node")
            )
            delta = messages.agg(
                (damping * F.sum(col("share") * col("gain"))).alias("gain")
            )
            delta, metrics = materialize_with_metrics(delta, gain=F.sum("gain"))
            deltas.append(delta)
            # Small deltas can still accumulate at one host, but their total decays at least by ``damping`` per iteration.
            error_bound = (metrics["gain"] or 0.0) * damping / (1 - damping)
    scores = (
        union_all(*deltas)
        .groupBy("node.host")
        .agg(
            expr(f"sum(if(node.verdict = '{ALLOW}', gain, 0D)) AS trust"),
            expr(f"sum(if(node.verdict = '{BLOCK}', gain, 0D)) AS distrust"),
        )
    )
    scores = materialize(scores)
    release_scratch_tables(edges, *deltas)
    return scores


def find_seeds(
    pages_with_rules: DataFrame, links: DataFrame, blocked_words: Sequence[str]
) -> DataFrame:
    """Return the hosts whose name contains a blocked word, or most of whose pages get the same rule verdict."""
    votes = union_all(
        pages_with_rules.selectExpr("host", "rule.verdict", "1 AS pages"),
        links.selectExpr("target AS host", "string(NULL) AS verdict", "0 AS pages"),
    )
    hosts = votes.filter("host != ''").groupBy("host")
    hosts = hosts.agg(
        *(
            expr(f"2 * count_if(verdict = '{verdict}') > sum(pages) AS {verdict}")
            for verdict in (ALLOW, BLOCK)
        )
    )
    has_blocked_word = arrays_overlap(
        split("host", "[^a-z]+"), lit(list(blocked_words)).cast("array<string>")
    )
    return hosts.select(
        "host",
        when(has_blocked_word | col(BLOCK), BLOCK)
        .when(col(ALLOW), ALLOW)
        .alias("verdict"),
    ).dropna()


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    blocked_words: Sequence[str] = (),
    seeds: DataFrame | None = None,
    threshold: float = THRESHOLD,
    tolerance: float = TOLERANCE,
    damping: float = DAMPING,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` for each input row.

    The verdict comes from :func:`match_longest_rule`. If no rule matches, a page is blocked when its host's distrust
    is at least ``threshold`` and at least its trust. Seeds come from :func:`find_seeds` and from the optional
    ``seeds`` DataFrame, which supports host lists of any size.

    A URL that is null or lacks ``://`` gets an empty host and path, is excluded from the graph and is allowed. Null
    ``html`` has no links. Duplicate rows get the same verdict, and each contributes its links. HTML is never shuffled.
    Other columns are ignored, and empty input returns no rows.
    """
    parsed_urls = pages.select(
        "page_id", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    pages_with_rules = parsed_urls.withColumn(
        "rule", match_longest_rule(rules, col("host"), col("path"))
    )
    links = materialize(build_host_graph(pages))
    derived_seeds = find_seeds(pages_with_rules, links, blocked_words)
    all_seeds = (
        derived_seeds
        if seeds is None
        else union_all(derived_seeds, seeds.select("host", "verdict"))
    )
    scores = propagate_trust(links, all_seeds, damping, tolerance)
    release_scratch_tables(links)

    scored = skew_aware_join(
        pages_with_rules, scores, "host", origin=parsed_urls
    ).fillna(0.0, ["trust", "distrust"])
    graph_verdict = when(
        col("distrust") >= greatest("trust", lit(threshold)), BLOCK
    ).otherwise(ALLOW)
    verdict = coalesce("rule.verdict", graph_verdict).alias("verdict")
    return scored.select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        verdict,
        "trust",
        "distrust",
    )
