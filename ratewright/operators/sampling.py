"""Exact-size random sampling, either simple or stratified by rating band.

A sample of k rows is the first k rows in a seeded random order. Instead of sorting, a counting pass finds the k-th
smallest random value. Sample membership is then a threshold comparison, so the rows themselves are never shuffled.
"""

import itertools
import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, lit, struct

from ratewright.functions.draws import RandomOrder
from ratewright.functions.ratings import RATING_SCALE
from ratewright.functions.vectors import get_element, sql_double
from ratewright.operators.quantiles import compute_distributions, quantile_ranks
from ratewright.sources.scratch import materialize_with_metrics

# Rating quantiles used as band boundaries.
BAND_QUANTILES = (0.0, 0.25, 0.5, 0.75, 1.0)
# The initial search for the sampling threshold covers this many standard deviations around its expected value.
_SEARCH_WIDTH = 5


@dataclass(frozen=True)
class RatingBand:
    """The ratings in the interval (``lower``, ``upper``]. The first band also includes ``lower``."""

    number: int
    lower: float
    upper: float
    size: int

    def quota(self, fraction: Fraction) -> int:
        """Return the number of rows to sample from this band: ``fraction`` of its size, rounded up."""
        return math.ceil(self.size * fraction)

    def highest_draw(self, fraction: Fraction) -> float:
        """Return an upper bound on the sampled rows' random values.

        By Hoeffding's inequality, the bound fails with probability below 1e-26.
        """
        return self.quota(fraction) / max(self.size, 1) + math.sqrt(
            30 / max(self.size, 1)
        )


def compute_rating_bands(df: DataFrame, weight: str = "1") -> list[RatingBand]:
    """Return the bands between the distinct quartiles of ``rating``, or a single band if all ratings are equal.

    ``weight`` is a SQL expression for the number of ratings each row represents.
    """
    values_df = df.selectExpr("0 AS series", "rating AS value", f"{weight} AS weight")
    distribution = compute_distributions(
        values_df,
        {0: RATING_SCALE},
        lambda _, size: quantile_ranks(size, BAND_QUANTILES),
    )[0]
    if not distribution.size:
        return []
    edges = sorted(
        {distribution.quantile(probability) for probability in BAND_QUANTILES}
    )
    bands, cumulative_count = [], 0
    for number, (lower, upper) in enumerate(
        itertools.pairwise(edges if len(edges) > 1 else edges * 2), 1
    ):
        bands.append(
            RatingBand(
                number, lower, upper, distribution.count_up_to(upper) - cumulative_count
            )
        )
        cumulative_count += bands[-1].size
    return bands


def band_number(bands: list[RatingBand]) -> Column:
    """Return a column with the number of the band that contains each row's rating."""
    return expr(
        " + ".join(
            ["1", *(f"int(rating > {sql_double(band.upper)})" for band in bands[:-1])]
        )
    )


def with_stratified_sample(
    df: DataFrame, fraction: Fraction, random_order: RandomOrder
) -> DataFrame:
    """Add ``band`` and a ``drawn`` flag that is true for ``fraction`` of the rows in each band, rounded up."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"share must lie between 0 and 1: {fraction}")
    bands = compute_rating_bands(df)
    banded_df = df.withColumn("band", band_number(bands))
    quotas = {band.number: (band.quota(fraction), band.size) for band in bands}
    return banded_df.withColumn(
        "drawn", is_sampled(banded_df, "band", quotas, random_order)
    )


def sample_rows(
    df: DataFrame,
    size: int,
    random_order: RandomOrder,
    population: int | None = None,
    floor: str = "0",
) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or return all rows if there are fewer.

    One pass materialises the candidate rows, whose random value is below a threshold. Passing ``population`` avoids
    a counting pass. It is only used to choose that threshold, and works best slightly below the actual row count.

    ``floor`` is a SQL expression for a lower bound on a row's random value. It doesn't change the sample, but if
    it references only one side of an upstream join, non-candidate rows are filtered out before the shuffle.
    """
    if size < 0:
        raise ValueError(f"size must not be negative: {size}")
    population = df.count() if population is None else population
    threshold = (math.sqrt(size) + _SEARCH_WIDTH) ** 2 / max(population, 1)
    while True:
        is_candidate = f"{floor} < {sql_double(threshold)} AND {random_order.fraction} < {sql_double(threshold)}"
        candidates_df = df.filter(is_candidate).hint("rebalance")
        candidates_df, metrics = materialize_with_metrics(
            candidates_df, rows=count("*")
        )
        if metrics["rows"] > size:
            return candidates_df.filter(
                is_sampled(
                    candidates_df, "1", {1: (size, metrics["rows"])}, random_order
                )
            )
        if threshold >= 1:
            return candidates_df
        threshold *= 2


def _order_statistic_bounds(rank: int, size: int) -> tuple[float, float]:
    """Return high-probability bounds on the ``rank``-th smallest of ``size`` uniform random values."""
    mean = rank / (size + 1)
    margin = _SEARCH_WIDTH * math.sqrt(mean * (1 - mean) / (size + 2))
    return mean - margin, mean + margin


def is_sampled(
    df: DataFrame,
    stratum: str,
    quotas: Mapping[int, tuple[int, int]],
    random_order: RandomOrder,
) -> Column:
    """Return a boolean column that is true for the first rows of each stratum in ``random_order``.

    ``quotas`` maps each stratum, numbered from 1, to its sample size and its total row count.
    """
    search_bounds = {
        number: _order_statistic_bounds(quota, size)
        for number, (quota, size) in quotas.items()
        if quota
    }
    values_df = df.selectExpr(
        f"{stratum} AS series", f"{random_order.fraction} AS value"
    )
    distributions = compute_distributions(
        values_df, search_bounds, lambda number, _: [quotas[number][0] - 1]
    )
    thresholds = {
        number: distribution.value_at(quotas[number][0] - 1)
        for number, distribution in distributions.items()
    }
    in_sample = expr(random_order.fraction) <= get_element(
        [-1.0, *(thresholds.get(number, -1.0) for number in quotas)], stratum
    )

    for number, threshold in thresholds.items():
        if surplus := distributions[number].count_up_to(threshold) - quotas[number][0]:
            # Rows tied at the threshold would exceed the quota, so use the tie-breaker to choose among them.
            is_tied = expr(
                f"{stratum} = {number} AND {random_order.fraction} = {sql_double(threshold)}"
            )
            sort_key = expr(f"struct({', '.join(random_order.tie_break)})")
            [last_sampled_key] = (
                df.filter(is_tied)
                .orderBy(sort_key.desc())
                .select(sort_key)
                .offset(surplus)
                .first()
            )
            in_sample &= ~is_tied | (
                sort_key
                <= struct(*map(lit, last_sampled_key)).cast(
                    df.select(sort_key).schema[0].dataType
                )
            )
    return in_sample
