"""Balance shard sizes with Karmarkar-Karp differencing, keeping each group of rows in a single shard.

Each group starts as a partial partition, with its bytes in one subset and the other subsets empty. The two partial
partitions with the largest spread are repeatedly merged, pairing the largest subset of one with the smallest of the
other, until only one remains.

Differencing handles the largest sizes first and balances them with progressively smaller ones. The job preserves that
order by assigning groups in a few tiers of decreasing size. Each tier is split into blocks that are processed in
parallel, and each block offsets a proportional share of the imbalance left by earlier tiers.
"""

import heapq
import math
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    length,
    lit,
    log,
    pmod,
    struct,
    xxhash64,
)

from ratewright.llm.frames import to_utf8
from ratewright.operators.joins import skew_aware_join
from ratewright.operators.ranking import with_row_number
from ratewright.operators.unions import union_all
from ratewright.sources.scratch import materialize

# Target number of groups per differencing task.
BLOCK_GROUPS = 50_000
# Sizes within a size class differ by less than this factor.
_CLASS_FACTOR = 8


class _SizeTier(NamedTuple):
    """A range of size classes, with its group count and total bytes."""

    smallest_class: int
    largest_class: int
    n_groups: int
    n_bytes: int


def partition_by_differencing(
    sizes: Sequence[int], loads: Sequence[float]
) -> list[int]:
    """Return a shard for each size, using largest differencing to balance shards with the given initial ``loads``."""
    n_shards, n_sizes = len(loads), len(sizes)
    # A subset is a (total, root) pair. Its root is the member with the highest index; shards are indexed after sizes.
    empty_subsets = [(0, -1)] * (n_shards - 1)
    partitions = [[(size, index), *empty_subsets] for index, size in enumerate(sizes)]
    partitions.append(
        sorted(
            ((load, n_sizes + shard) for shard, load in enumerate(loads)), reverse=True
        )
    )
    heap = [
        (subsets[-1][0] - subsets[0][0], tiebreaker, subsets)
        for tiebreaker, subsets in enumerate(partitions)
    ]
    heapq.heapify(heap)

    parents = list(range(n_sizes + n_shards))
    while len(heap) > 1:
        (_, tiebreaker, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        subsets = []
        for (total, root), (other_total, other_root) in zip(
            first, reversed(second), strict=True
        ):
            child, root = sorted((root, other_root))
            if child >= 0:
                parents[child] = root
            subsets.append((total + other_total, root))
        subsets.sort(reverse=True)
        heapq.heappush(heap, (subsets[-1][0] - subsets[0][0], tiebreaker, subsets))

    for index in reversed(range(n_sizes)):
        parents[index] = parents[parents[index]]
    return [root - n_sizes for root in parents[:n_sizes]]


def assign_groups_to_shards(
    groups: DataFrame, n_shards: int, block_groups: int = BLOCK_GROUPS
) -> DataFrame:
    """Add a ``shard`` column to a DataFrame with one row per ``group`` and a positive size in ``bytes``."""
    if n_shards < 1:
        raise ValueError(f"there must be at least one shard: {n_shards}")
    bucketed = materialize(
        groups.withColumn("size_class", floor(log(float(_CLASS_FACTOR), "bytes")))
    )
    loads = [0] * n_shards
    assignments = [bucketed.filter(lit(False)).withColumn("shard", lit(0))]
    for tier in _plan_size_tiers(bucketed, block_groups):
        assignments.append(
            materialize(_assign_tier_to_shards(bucketed, tier, loads, block_groups))
        )
        for shard, n_bytes in assignments[-1].groupBy("shard").sum("bytes").collect():
            loads[shard] += n_bytes
    return union_all(*assignments).drop("size_class")


def _plan_size_tiers(groups: DataFrame, block_groups: int) -> list[_SizeTier]:
    """Return one tier per size class, largest first, merging adjacent classes that fit in a single block."""
    tiers: list[_SizeTier] = []
    class_stats = groups.groupBy("size_class").agg(count("*"), F.sum("bytes")).collect()
    for size_class, n_groups, n_bytes in sorted(class_stats, reverse=True):
        if tiers and tiers[-1].n_groups + n_groups <= block_groups:
            last = tiers.pop()
            tiers.append(
                _SizeTier(
                    size_class,
                    last.largest_class,
                    last.n_groups + n_groups,
                    last.n_bytes + n_bytes,
                )
            )
        else:
            tiers.append(_SizeTier(size_class, size_class, n_groups, n_bytes))
    return tiers


def _assign_tier_to_shards(
    groups: DataFrame, tier: _SizeTier, loads: Sequence[int], block_groups: int
) -> DataFrame:
    excess_per_byte = [(load - min(loads)) / tier.n_bytes for load in loads]

    def assign_block(block: pa.Table) -> pa.Table:
        # Sort so that the assignment is independent of input order and deterministic across task retries.
        block = block.drop_columns("block").sort_by("group")
        sizes = block["bytes"].to_pylist()
        n_bytes = sum(sizes)
        shards = partition_by_differencing(
            sizes, [excess * n_bytes for excess in excess_per_byte]
        )
        return block.append_column("shard", pa.array(shards, pa.int32()))

    tier_groups = groups.filter(
        col("size_class").between(tier.smallest_class, tier.largest_class)
    )
    blocks = tier_groups.withColumn(
        "block", pmod(xxhash64("group"), math.ceil(tier.n_groups / block_groups))
    )
    return blocks.groupBy("block").applyInArrow(
        assign_block, f"{groups.schema.toDDL()}, shard int"
    )


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    carry: Sequence[str | Column] = ("doc_id",),
    group: Column | None = None,
    block_groups: int = BLOCK_GROUPS,
) -> DataFrame:
    """Return one row per input row, with the ``carry`` columns and its ``size``, ``shard`` and zero-based ``slot``.

    The size is the UTF-8 byte length of ``text`` plus 1 for a separator, so null and empty texts have size 1. Rows
    with the same ``group`` (by default, identical text) get consecutive slots in one shard, ordered by ``doc_id``. A
    group larger than the average shard size gets its own shard. Duplicate rows and rows with a null id each get a
    slot, and some shards stay empty if there are fewer groups than shards.

    The ``carry`` columns are the only payload shuffled, and other columns are ignored. A ``carry`` column with the
    same name as an output column is overwritten. Empty input produces empty output.
    """
    rows = materialize(
        docs.select(
            "doc_id",
            xxhash64(to_utf8() if group is None else group).alias("group"),
            (length(to_utf8()).cast("bigint") + 1).alias("size"),
            struct(*carry).alias("carried"),
        )
    )
    groups = rows.groupBy("group").agg(
        F.sum("size").alias("bytes"), count("*").alias("copies")
    )
    joined = skew_aware_join(
        rows,
        assign_groups_to_shards(groups, n_shards, block_groups),
        "group",
        "inner",
        count="copies",
    )
    numbered = with_row_number(
        joined.drop("bytes", "copies"), ["group", "doc_id"], by=["shard"]
    )
    result = col("carried")
    for name, value in {
        "size": col("size"),
        "shard": col("shard"),
        "slot": col("pos") - 1,
    }.items():
        result = result.withField(name, value)
    return numbered.select(result.alias("row")).select("row.*")


def write_shards(docs: DataFrame, path: str, n_shards: int) -> None:
    """Write the documents as Parquet to the new directory ``path``, partitioned by ``shard`` and sorted by ``slot``.

    A large shard is written by multiple tasks, each producing a file with a contiguous range of slots.
    """
    sharded = assign_shards(docs, n_shards, carry=["*"]).repartitionByRange(
        "shard", "slot"
    )
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )
