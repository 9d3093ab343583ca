"""Mix sources to target weights by allocating a token budget over a hierarchy of domains, languages and sources.

A node's capacity is its token count times ``max_epochs``. Siblings split their parent's budget by weight, and any
share above a node's capacity is redistributed among its siblings. A shortfall therefore spills over to the parent's
siblings only once all of the parent's children are at capacity. Each leaf then samples its documents in epochs, each
with its own seeded shuffle order, until its budget is reached.

The job uses only DataFrame operations and avoids a full sort of the documents: it finds the cutoff document of each
leaf's partial epoch and selects the others by comparing against it. Budgets are allocated on a table with one row
per leaf.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from ratewright.llm.frames import add_lookup_column, text_of
from ratewright.operators.joins import skew_aware_join
from ratewright.operators.sizing import with_size_statistics
from ratewright.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release_scratch_tables,
)

LEVELS = ("domain", "lang", "source")
# Hash bits resolved per pass of the search for a leaf's cutoff. This limits each sort to about 2**_RANGE_BITS
# buckets or documents per leaf, regardless of leaf size.
_RANGE_BITS = 6


@dataclass(frozen=True)
class Mixture:
    """The mixture hierarchy and its weights. Weights are relative to a node's siblings and default to 1.

    :param domains: maps each source to its domain. Unlisted and null sources belong to ``default_domain``.
    :param total_tokens: the token budget; defaults to the token count of the corpus.
    :param max_epochs: maximum passes over a leaf's documents; 1.5 allows half of them to be sampled twice.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "other"
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    lang_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    total_tokens: int | None = None
    max_epochs: float = 2.0
    seed: int = 1

    def __post_init__(self):
        weights = [
            weight for level in LEVELS for weight in self.weights(level).values()
        ]
        if not all(
            0 <= value < math.inf
            for value in [*weights, self.max_epochs, self.total_tokens or 0]
        ):
            raise ValueError(
                "weights, epochs and the budget must be finite and not negative"
            )

    def weights(self, level: str) -> Mapping[str, float]:
        """Return the configured weights for one of the ``LEVELS``."""
        return {
            "domain": self.domain_weights,
            "lang": self.lang_weights,
            "source": self.source_weights,
        }[level]

    def domain(self) -> Column:
        """Return a column that maps each row's ``source`` to its domain."""
        return _map_with_default(col("source"), self.domains, self.default_domain)


def word_count(text: str | Column = "text") -> Column:
    """Count whitespace-separated words, the default estimate of a document's token count."""
    return regexp_count(text_of(text), lit(r"\S+")).cast("bigint")


def _map_with_default(name: Column, mapping: Mapping, default) -> Column:
    if not mapping:
        return lit(default)
    map_col = create_map(*(lit(part) for pair in mapping.items() for part in pair))
    return coalesce(try_element_at(map_col, name), lit(default))


def allocate_budgets(token_counts: DataFrame, mixture: Mixture) -> DataFrame:
    """Add ``domain`` and a token ``budget`` to a table of ``tokens`` per ``lang`` and ``source``."""
    weights = {
        level: _map_with_default(col(level), mixture.weights(level), 1.0).cast("double")
        for level in LEVELS
    }
    capacity = when(
        least(*weights.values()) > 0, floor(col("tokens") * mixture.max_epochs)
    ).otherwise(0)
    leaves, metrics = materialize_with_metrics(
        token_counts.withColumn("domain", mixture.domain()).withColumn(
            "capacity", capacity
        ),
        tokens=F.sum("tokens"),
    )
    total_budget = (
        (metrics["tokens"] or 0)
        if mixture.total_tokens is None
        else mixture.total_tokens
    )

    budgets = None
    for depth, level in enumerate(LEVELS, 1):
        nodes = (
            leaves.groupBy(*LEVELS[:depth])
            .agg(F.sum("capacity").alias("capacity"))
            .filter("capacity > 0")
        )
        path = array(*LEVELS[:depth])
        nodes = nodes.withColumns(
            {
                "path": path,
                "parent": F.slice(path, 1, depth - 1),
                "weight": weights[level],
            }
        )
        node_groups = nodes.groupBy("parent", "capacity", "weight").agg(
            count("*").alias("n_nodes")
        )
        if budgets is None:
            node_groups = node_groups.withColumn("shared", lit(float(total_budget)))
        else:
            node_groups = node_groups.join(budgets.toDF("parent", "shared"), "parent")
        with_rates = skew_aware_join(
            nodes,
            with_size_statistics(_rates(node_groups)),
            "parent",
            "inner",
            count="n_nodes",
            identity=["path"],
        )
        budgets = with_rates.selectExpr(
            "path", "least(capacity, rate * weight) AS budget"
        )

    leaf_budgets = leaves.withColumn("path", array(*LEVELS)).join(
        budgets, "path", "left"
    )
    return leaf_budgets.select(
        *token_counts.columns,
        "domain",
        expr("bigint(round(coalesce(budget, 0))) AS budget")
    )


def _rates(kinds: DataFrame) -> DataFrame:
    """Compute each parent's water-filling ``rate``, at which ``min(capacity, rate * weight)`` sums to ``shared``.

    Siblings saturate in order of capacity per unit weight. Each row computes a candidate rate assuming that only the
    preceding rows are saturated, and the maximum candidate is the true rate. Siblings with equal capacity and weight
    share a row, so any number of equal-weight siblings with n tokens in total yields fewer than sqrt(2n) rows to sort.
    """
    capacity, weight = (col("n_nodes") * col(name) for name in ("capacity", "weight"))
    running_window = Window.partitionBy("parent").orderBy(
        col("capacity") / col("weight"), "capacity", "weight"
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capacity_before = F.sum(capacity).over(running_window) - capacity
    weight_after = greatest(
        F.sum(weight).over(full_window) - F.sum(weight).over(running_window), lit(0.0)
    )
    candidate_rates = kinds.withColumn(
        "rate", (col("shared") - capacity_before) / (weight_after + weight)
    )
    return candidate_rates.groupBy("parent").agg(
        F.max("rate").alias("rate"), F.sum("n_nodes").alias("n_nodes")
    )


def _epoch_sort_key(epoch: Column, seed: int) -> Column:
    """Return the seeded pseudorandom sort key that orders a leaf's documents within an epoch."""
    return struct(
        xxhash64(lit(seed).cast("bigint"), epoch, "doc_id").alias("draw"), "doc_id"
    )


def plan_mixture(
    docs: DataFrame, mixture: Mixture, tokens: Column | None = None
) -> DataFrame:
    """Return one row per leaf with its ``n_docs``, ``tokens``, ``budget``, ``full_epochs`` and ``last`` cutoff.

    ``last`` is the sort key of the last document sampled in the partial epoch, or null if there is no partial epoch.
    """
    n_tokens = greatest(
        (word_count() if tokens is None else tokens).cast("bigint"), lit(0)
    )
    leaf = struct("lang", "source").alias("leaf")
    doc_sizes = materialize(docs.select("doc_id", leaf, n_tokens.alias("n_tokens")))
    leaf_totals = doc_sizes.groupBy("leaf").agg(
        count("*").alias("n_docs"), F.sum("n_tokens").alias("tokens")
    )
    epoch_exprs = (
        "budget div greatest(tokens, 1) AS full_epochs",
        "budget % greatest(tokens, 1) AS rest",
    )
    plan, metrics = materialize_with_metrics(
        allocate_budgets(leaf_totals.select("*", "leaf.*"), mixture).selectExpr(
            "*", *epoch_exprs
        ),
        most_docs=F.max("n_docs"),
    )

    partial_epochs = plan.select("leaf", "n_docs", "full_epochs", "rest")
    candidates = skew_aware_join(
        doc_sizes, partial_epochs, "leaf", "inner", count="n_docs"
    ).filter("rest > 0")
    candidates = candidates.withColumn(
        "place", _epoch_sort_key(col("full_epochs"), mixture.seed)
    )
    for prefix_bits in range(
        _RANGE_BITS, (metrics["most_docs"] or 0).bit_length(), _RANGE_BITS
    ):
        candidates = _narrow_to_cutoff_bucket(candidates, prefix_bits)
    cutoffs = _find_budget_cutoff(candidates, "place").selectExpr(
        "leaf", "place AS last"
    )
    final_plan = materialize(plan.join(cutoffs, "leaf", "left"))
    release_scratch_tables(doc_sizes, plan, candidates)
    return final_plan.select(
        *LEVELS, "n_docs", "tokens", "budget", "full_epochs", "last"
    )


def _narrow_to_cutoff_bucket(candidates: DataFrame, prefix_bits: int) -> DataFrame:
    """Keep the documents in the hash-prefix bucket that contains each leaf's cutoff, and update their ``rest``."""
    bucketed = candidates.withColumn(
        "range",
        struct("leaf", shiftright("place.draw", 64 - prefix_bits).alias("number")),
    )
    cutoff_buckets = materialize(_find_budget_cutoff(bucketed, "range").drop("leaf"))
    narrowed = materialize(
        skew_aware_join(
            bucketed.drop("rest"), cutoff_buckets, "range", "inner", identity=["doc_id"]
        )
    )
    release_scratch_tables(candidates, cutoff_buckets)
    return narrowed


def _find_budget_cutoff(rows: DataFrame, order_col: str) -> DataFrame:
    """Find the ``order_col`` value where each leaf's running total reaches ``rest``, and the budget left for it."""
    token_totals = rows.groupBy("leaf", "rest", order_col).agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    tokens_before = F.sum("n_tokens").over(
        Window.partitionBy("leaf").orderBy(order_col)
    ) - col("n_tokens")
    cutoffs = token_totals.withColumn("rest", col("rest") - tokens_before).filter(
        "rest BETWEEN 1 AND n_tokens"
    )
    return cutoffs.select("leaf", order_col, "rest")


def sample_mixture(
    docs: DataFrame, mixture: Mixture, tokens: Column | None = None
) -> DataFrame:
    """Return each row once for every zero-based ``epoch`` in which it is sampled.

    Each leaf takes whole documents until it reaches its budget, so it overshoots by less than one document, however
    long that is. If the budget exceeds the total capacity, every leaf is sampled up to its capacity.

    ``tokens`` is a document's token count and defaults to its word count; null counts as 0. Zero-token documents are
    sampled in order without using any budget, but a leaf with only such documents is skipped. A null ``lang`` or
    ``source`` is treated as a regular value. Within a leaf, rows with the same ``doc_id``, including null, are sampled
    together. An existing ``epoch`` column is replaced and all others pass through. Empty input gives empty output.
    """
    plan = plan_mixture(docs, mixture, tokens)
    leaf = struct("lang", "source")
    epoch_limits = plan.select(
        leaf.alias("key"), struct("full_epochs", "last").alias("value")
    )
    full_epochs = col("epoch.full_epochs")
    cutoff = col("epoch.last")
    n_epochs = full_epochs + when(
        _epoch_sort_key(full_epochs, mixture.seed) <= cutoff, 1
    ).otherwise(0)
    epochs = when(n_epochs > 0, sequence(lit(0), (n_epochs - 1).cast("int")))
    return add_lookup_column(docs, leaf, epoch_limits, "epoch", "inner").withColumn(
        "epoch", explode(epochs)
    )
