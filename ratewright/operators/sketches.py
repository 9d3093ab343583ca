"""Single-scan approximate aggregates with bounded error, for tables too large for the exact operators."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    spark_partition_id,
)

from ratewright.functions.vectors import vector
from ratewright.operators.profile import QUARTILES, numeric_columns_as_double
from ratewright.operators.ranking import first_k_per_group

# 2^14 registers give distinct counts a standard error of 0.8%.
HLL_REGISTER_BITS = 14
# This sketch size keeps a quantile's normalised rank error below 0.02% with 99% confidence.
KLL_SIZE = 16_384
# With this many counters, a key is undercounted by at most 0.01% of the total row count.
TRACKED_KEYS = 10_000
# Per-partition sketches are first merged into this many groups, so that no single task has to merge them all.
MERGE_GROUPS = 256


def _partial_aggregate(
    df: DataFrame, group_cols: Sequence[str], *agg_exprs: str
) -> DataFrame:
    return df.groupBy(*group_cols, spark_partition_id() % MERGE_GROUPS).agg(
        *map(expr, agg_exprs)
    )


def _quantile_sketch_sql(value_expr: str) -> str:
    return f"kll_sketch_agg_double({value_expr}, {KLL_SIZE})"


def _merged_quantile_sql(sketch_col: str, probability: float) -> str:
    # Pass the size again here, or an empty partition shrinks the merged sketch to the default size.
    return f"kll_sketch_get_quantile_double(kll_merge_agg_double({sketch_col}, {KLL_SIZE}), {probability}D)"


def estimate_distinct(
    df: DataFrame, group_cols: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Estimate distinct counts per group with HyperLogLog. ``columns`` maps output names to input columns."""
    sketches = (
        f"hll_sketch_agg({column}, {HLL_REGISTER_BITS}) AS {name}"
        for name, column in columns.items()
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in columns
    )
    return (
        _partial_aggregate(df, group_cols, *sketches)
        .groupBy(*group_cols)
        .agg(*estimates)
    )


def estimate_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_expr: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return the exact ``n_rows`` and approximate quantiles per group. ``value_expr`` must have no missing values."""
    partial_df = _partial_aggregate(
        df, group_cols, "count(*) AS n", f"{_quantile_sketch_sql(value_expr)} AS sketch"
    )
    quantiles = (
        expr(f"{_merged_quantile_sql('sketch', probability)} AS {name}")
        for name, probability in probabilities.items()
    )
    return partial_df.groupBy(*group_cols).agg(F.sum("n").alias("n_rows"), *quantiles)


def estimate_profile(df: DataFrame) -> DataFrame:
    """Return one row per numeric column, with its exact count, min, max and mean, and its approximate quartiles."""
    numeric_df = df.select(
        *(value.alias(name) for name, value in numeric_columns_as_double(df).items())
    )
    partial_aggs, summaries = [], []
    for name in numeric_df.columns:
        exact_aggs = f"count({name}) AS n, min({name}) AS low, max({name}) AS high, sum({name}) AS total"
        partial_aggs.append(
            f"struct({exact_aggs}, {_quantile_sketch_sql(name)} AS sketch) AS {name}"
        )
        q1, median, q3 = (
            f"if(sum({name}.n) > 0, {_merged_quantile_sql(f'{name}.sketch', probability)}, NULL)"
            for probability in QUARTILES
        )
        summaries.append(f"""struct(
            '{name}' AS column_name, coalesce(sum({name}.n), 0) AS n_values, min({name}.low) AS min_value,
            {q1} AS q1, {median} AS median, {q3} AS q3,
            max({name}.high) AS max_value, sum({name}.total) / sum({name}.n) AS mean
        )""")
    return (
        _partial_aggregate(numeric_df, [], *partial_aggs)
        .agg(vector(summaries).alias("summaries"))
        .select(inline("summaries"))
    )


def estimate_heavy_hitters(df: DataFrame, key_col: str, k: int) -> DataFrame:
    """Estimate the ``k`` most frequent ids in ``key_col``, returned as ``key_id`` with ``est_rows`` and ``place``.

    Each task keeps a Misra-Gries summary of its rows, so only a fixed number of counters per task is shuffled.
    Rows with a null id are ignored.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        ids, counts = np.empty((2, 0), np.int64)
        for batch in batches:
            ids, inverse_indices = np.unique(
                np.append(ids, batch[0]), return_inverse=True
            )
            counts = np.bincount(
                inverse_indices, np.append(counts, np.ones(len(batch)))
            ).astype(np.int64)
            top_indices, evicted_indices = np.split(
                np.argsort(-counts, kind="stable"), [max(TRACKED_KEYS, k)]
            )
            # Keep counters that drop to 0, so that there are always enough keys to report.
            ids = ids[top_indices]
            counts = counts[top_indices] - counts[evicted_indices].max(initial=0)
        yield pa.record_batch({"key_id": ids, "n": counts})

    summaries_df = (
        df.select(col(key_col).cast("bigint"))
        .dropna()
        .mapInArrow(summarize_partition, "key_id bigint, n bigint")
    )
    counts_df = summaries_df.groupBy("key_id").agg(
        expr("greatest(sum(n), 1) AS est_rows")
    )
    return first_k_per_group(counts_df, [desc("est_rows"), "key_id"], k).select(
        "place", "key_id", "est_rows"
    )
