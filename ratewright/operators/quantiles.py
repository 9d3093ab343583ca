"""Exact quantiles and order statistics without a sort, using iterative histogram refinement.

Each pass counts the values in a fixed number of equal-width bins (cells) to find the one that contains a target
rank. The next pass subdivides only that cell, until the value at the rank is known exactly. Only the counts are
shuffled, and skew is harmless: a value that makes up a third of the rows is resolved sooner than any other.
"""

import bisect
import itertools
import math
import sys
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from ratewright.functions.vectors import sql_double
from ratewright.operators.joins import skew_aware_join
from ratewright.operators.sizing import with_size_statistics
from ratewright.operators.unions import union_all
from ratewright.sources.scratch import materialize_with_metrics

CELLS_PER_SPAN = 4096
# A span with at most this many values is resolved in one pass, by counting each of its distinct values.
SMALL_SPAN_SIZE = 4 * CELLS_PER_SPAN


class Span(NamedTuple):
    """The minimum, maximum and count of a run of consecutive sorted values."""

    low: float
    high: float
    size: int


class Distribution:
    """The sorted values of one series, summarized as spans that are exact at the requested ranks.

    Ranks are 0-based.
    """

    def __init__(self, spans: Iterable[Span]):
        self.spans = sorted(spans)
        self._ends = list(itertools.accumulate(span.size for span in self.spans))
        self.size = self._ends[-1] if self._ends else 0

    def unsettled(self, rank: int) -> Span | None:
        """Return the span that must be subdivided to resolve the value at ``rank``, or None if it is already exact."""
        index = bisect.bisect_right(self._ends, rank)
        span = self.spans[index]
        return None if span.low == span.high or rank == self._ends[index] - 1 else span

    def value_at(self, rank: int) -> float:
        """Return the value at ``rank``, which must be one of the requested ranks."""
        return self.spans[bisect.bisect_right(self._ends, rank)].high

    def quantile(self, probability: float) -> float | None:
        """Return the linearly interpolated quantile. Its :func:`quantile_ranks` must have been requested."""
        if not self.size:
            return None
        position = (self.size - 1) * probability
        lower = self.value_at(math.floor(position))
        upper = self.value_at(math.ceil(position))
        weight = position % 1
        return lower if lower == upper else (1 - weight) * lower + weight * upper

    def count_up_to(self, value: float) -> int:
        """Count the values that are at most ``value``, which must come from :meth:`value_at` or :meth:`quantile`."""
        return sum(span.size for span in self.spans if span.high <= value)


def quantile_ranks(size: int, probabilities: Iterable[float]) -> set[int]:
    """Return the ranks needed to interpolate the given quantiles of ``size`` values."""
    positions = (
        [(size - 1) * probability for probability in probabilities] if size else []
    )
    return {*map(math.floor, positions), *map(math.ceil, positions)}


def compute_distributions(
    values: DataFrame,
    bounds: Mapping[int, tuple[float, float]],
    get_ranks: Callable[[int, int], Iterable[int]],
) -> dict[int, Distribution]:
    """Compute the distributions of a small number of series, exact at the requested ranks.

    :param values: an integer ``series`` ID and a double ``value`` that is neither null nor NaN. An optional
        ``weight`` column gives the number of values that each row represents, as a positive integer.
    :param bounds: the expected range of the target values for each series. A wrong estimate only costs an extra pass.
    :param get_ranks: returns the target ranks, given the ID and size of a series.
    """
    bin_specs = [
        (f"series = {series}", _cell_index_sql(*map(sql_double, limits)))
        for series, limits in bounds.items()
    ]
    dists = dict(
        zip(bounds, map(Distribution, _count_cells(values, bin_specs)), strict=True)
    )
    targets = [
        (series, rank)
        for series in bounds
        for rank in get_ranks(series, dists[series].size)
    ]
    while True:
        unresolved = sorted(
            {
                (series, span)
                for series, rank in targets
                if (span := dists[series].unsettled(rank))
            }
        )
        if not unresolved:
            return dists
        bin_specs = [_span_subdivision_sql(series, span) for series, span in unresolved]
        for (series, span), subspans in zip(
            unresolved, _count_cells(values, bin_specs), strict=True
        ):
            dists[series] = Distribution(
                [*(other for other in dists[series].spans if other != span), *subspans]
            )


def _span_subdivision_sql(series: int, span: Span) -> tuple[str, str]:
    low = sql_double(span.low)
    high = sql_double(span.high)
    cell_sql = "value" if span.size <= SMALL_SPAN_SIZE else _cell_index_sql(low, high)
    return f"series = {series} AND value >= {low} AND value <= {high}", cell_sql


def _cell_index_sql(low: str, high: str) -> str:
    """Return SQL for the cell index of ``value``. Values at or beyond a bound go to an underflow or overflow cell."""
    # Clipping keeps the differences finite, even with infinite bounds.
    clip_limit = sql_double(sys.float_info.max / 2)
    value, start, end = (
        f"least(greatest({expr}, -{clip_limit}), {clip_limit})"
        for expr in ("value", low, high)
    )
    index_sql = f"coalesce(floor(try_divide({value} - {start}, {end} - {start}) * {CELLS_PER_SPAN}), 0)"
    return f"CASE WHEN value <= {low} THEN -1 WHEN value >= {high} THEN {CELLS_PER_SPAN + 1} ELSE {index_sql} END"


def _span_aggregates(size_sql: str = "count(*)") -> list[Column]:
    return [
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
        F.expr(f"{size_sql} AS size"),
    ]


def _count_cells(
    values: DataFrame, bin_specs: list[tuple[str, str]]
) -> list[list[Span]]:
    """Compute the spans of every bin spec in one pass. A spec is a SQL filter condition and a cell expression."""
    spans = [[] for _ in bin_specs]
    if not bin_specs:
        return spans
    part_cases = " ".join(
        f"WHEN {condition} THEN {index}"
        for index, (condition, _) in enumerate(bin_specs)
    )
    cell_cases = " ".join(
        f"WHEN {index} THEN {cell_sql}" for index, (_, cell_sql) in enumerate(bin_specs)
    )
    tagged = values.selectExpr("*", f"CASE {part_cases} END AS part")
    aggregates = (
        _span_aggregates("sum(weight)")
        if "weight" in values.columns
        else _span_aggregates()
    )
    counts = (
        tagged.groupBy("part", F.expr(f"CASE part {cell_cases} END AS cell"))
        .agg(*aggregates)
        .drop("cell")
    )
    for part, low, high, size in zip(
        *counts.toArrow().drop_null().to_pydict().values(), strict=True
    ):
        if size == 2 and low < high:
            spans[part] += [Span(low, low, 1), Span(high, high, 1)]
        else:
            spans[part].append(Span(low, high, size))
    return spans


def median_by_key(
    df: DataFrame,
    key: str,
    value: str,
    bounds: tuple[float, float],
    row_ids: Sequence[str] = (),
) -> DataFrame:
    """Compute the exact ``median`` per key, regardless of how many distinct values a key has.

    ``bounds`` is the expected range of the values. Coarse values such as half-star ratings take a single pass.
    Finer ones take extra passes, which use ``row_ids`` to salt the rows of hot keys across several tasks.
    """
    values = df.selectExpr(key, *row_ids, f"double({value}) AS value")
    cells = values.groupBy(key, F.expr(_cell_index_sql(*map(sql_double, bounds)))).agg(
        *_span_aggregates()
    )
    cells_with_totals = cells.withColumn(
        "n", F.sum("size").over(Window.partitionBy(key))
    )
    # Run two searches per key, one for each middle value, tracking its 1-based rank among the remaining candidates.
    cells = cells_with_totals.selectExpr(
        "*", "posexplode(array((n + 1) div 2, n div 2 + 1)) AS (side, rank)"
    )

    resolved = []
    while True:
        n_preceding = F.sum("size").over(
            Window.partitionBy(key, "side").orderBy("low")
        ) - col("size")
        target_cells = cells.withColumn("rank", col("rank") - n_preceding).filter(
            "rank BETWEEN 1 AND size"
        )
        searches, metrics = materialize_with_metrics(
            target_cells.select(key, "side", "rank", "low", "high"),
            unsettled=F.expr("count_if(low < high)"),
        )
        resolved.append(searches.filter("low = high"))
        if not metrics["unsettled"]:
            return union_all(*resolved).groupBy(key).agg(avg("low").alias("median"))
        candidates = skew_aware_join(
            values,
            with_size_statistics(searches.filter("low < high")),
            key,
            "inner",
            identity=row_ids,
        )
        candidates = candidates.filter("value BETWEEN low AND high")
        cells = candidates.groupBy(
            key, "side", "rank", F.expr(_cell_index_sql("low", "high"))
        ).agg(*_span_aggregates())
