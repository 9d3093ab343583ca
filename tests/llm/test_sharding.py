"""Tests for sharding: Karmarkar-Karp differencing, group-to-shard assignment and slot numbering."""

import itertools
import random
import zlib
from collections import Counter, defaultdict

import pytest

from ratewright.llm import jobs
from ratewright.llm.sharding import (
    assign_shards,
    partition_by_differencing,
    assign_groups_to_shards,
    write_shards,
)
from ratewright.llm.tables import read_table
from ratewright.sources.tables import literal_table
from tests.llm.frames import documents, extra_columns_unchanged, table


def get_shard_loads(sizes, shards) -> list[int]:
    loads = Counter()
    for size, shard in zip(sizes, shards, strict=True):
        loads[shard] += size
    return sorted(loads.values())


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize(
    ("n_shards", "expected"), [(1, [30]), (2, [14, 16]), (3, [8, 11, 11])]
)
def test_differencing_matches_textbook_example(n_shards, expected):
    # Greedy placement gives 13 and 17 for two shards.
    sizes = [8, 7, 6, 5, 4]
    assert (
        get_shard_loads(sizes, partition_by_differencing(sizes, [0] * n_shards))
        == expected
    )


@pytest.mark.parametrize("n_shards", [2, 3])
def test_differencing_matches_reference_and_meets_approximation_bound(n_shards):
    rng = random.Random(n_shards)
    for _ in range(20):
        sizes = rng.sample(range(1, 10**9), 7)
        partitions = [[0] * (n_shards - 1) + [size] for size in sizes]
        while len(partitions) > 1:
            *partitions, second_widest, widest = sorted(
                partitions, key=lambda loads: loads[-1] - loads[0]
            )
            partitions.append(
                sorted(map(sum, zip(widest, reversed(second_widest), strict=True)))
            )
        loads = get_shard_loads(sizes, partition_by_differencing(sizes, [0] * n_shards))
        optimum = min(
            get_shard_loads(sizes, shards)[-1]
            for shards in itertools.product(range(n_shards), repeat=7)
        )
        assert [loads] == partitions and optimum <= loads[-1] <= (
            4 / 3 - 1 / (3 * n_shards)
        ) * optimum


def test_differencing_fills_least_loaded_shards():
    assert partition_by_differencing([5, 3, 2], [10, 0]) == [1, 1, 1]


def test_multi_block_assignment_stays_balanced_with_oversized_group(spark, either_join):
    rng = random.Random(1)
    sizes = [int(rng.lognormvariate(6, 1.5)) + 1 for _ in range(6000)]
    sizes += [sum(sizes) // 2, sum(sizes) // 10]
    groups_df = literal_table(spark, enumerate(sizes), "group bigint, bytes bigint")
    assignments = assign_groups_to_shards(groups_df, 8, block_groups=500).collect()
    *other_loads, max_load = get_shard_loads(
        [row.bytes for row in assignments], [row.shard for row in assignments]
    )
    assert len(assignments) == len(sizes) and max_load == max(sizes)
    assert other_loads[-1] - other_loads[0] <= 8


def test_handles_edge_case_rows_and_duplicate_text_skew(spark, no_broadcasts):
    texts = [
        None,
        "",
        "é" * 500_000,
        *["hot"] * 400,
        *(f"text {i}" for i in range(300)),
    ]
    rows = [*enumerate(texts), (5, "hot"), (None, "no id")]
    docs_df = table(spark, rows, "doc_id bigint, text string")
    sharded = assign_shards(docs_df, 4, carry=["doc_id", "text"]).collect()
    assert Counter((row.doc_id, row.text) for row in sharded) == Counter(rows)
    assert all(row.size == len((row.text or "").encode()) + 1 for row in sharded)
    assert len({(row.text or "", row.shard) for row in sharded}) == len(
        {text or "" for _, text in rows}
    )
    assert_contiguous_slots(sharded)
    assert Counter(
        assign_shards(docs_df.repartition(5), 4, carry=["doc_id", "text"]).collect()
    ) == Counter(sharded)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 4).collect() == []


def test_write_shards_orders_documents_by_slot(spark, tmp_path):
    write_shards(
        documents(spark, [f"text {i}" for i in range(40)]), str(tmp_path / "shards"), 2
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert written_df.count() == 40 and extra_columns_unchanged(written_df, "size")
    slots = [
        row.slot
        for row in spark.read.parquet(str(tmp_path / "shards/shard=1")).collect()
    ]
    assert slots == list(range(len(slots)))


def test_balanced_shards_job_distributes_bytes_evenly(spark, medium_dir):
    texts = dict(
        read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    rows = jobs.balanced_shards(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert all(row.text_crc32 == zlib.crc32(texts[row.doc_id].encode()) for row in rows)
    loads = get_shard_loads([row.size for row in rows], [row.shard for row in rows])
    assert len(loads) == 16 and loads[-1] - loads[0] < 0.001 * loads[0]
    assert_contiguous_slots(rows)
