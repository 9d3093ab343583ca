"""Test data mixing against hand-computed token budgets and a reference sampler based on a running total."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ratewright.llm import jobs, mixing
from ratewright.llm.mixing import (
    Mixture,
    allocate_budgets,
    sample_mixture,
    plan_mixture,
)
from ratewright.sources.tables import literal_table
from tests.llm.frames import extra_columns_unchanged, get_physical_plan, table

SCHEMA = "doc_id bigint, text string, lang string, source string"
DOMAIN_MIX_CONFIG = {
    "domains": {"a": "web", "b": "web", "c": "books"},
    "domain_weights": {"web": 3},
    "max_epochs": 2,
}


@pytest.mark.parametrize(
    ("total", "expected"),
    [
        (80, [15, 15, 30, 20]),
        # en/a is capped at 20 tokens, so its sibling en/b covers the shortfall.
        (200, [20, 55, 75, 50]),
        # de is capped at 100 tokens, so its sibling en covers the shortfall. Books stay at 25%.
        (400, [20, 180, 100, 100]),
        # Books exceed their 25% share only once all web sources are exhausted.
        (1000, [20, 200, 100, 680]),
        (9999, [20, 200, 100, 2000]),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(spark, total, expected):
    leaves = [
        (0, "en", "a", 10),
        (1, "en", "b", 100),
        (2, "de", "a", 50),
        (3, "en", "c", 1000),
    ]
    supply = literal_table(
        spark, leaves, "n int, lang string, source string, tokens bigint"
    )
    budgets = allocate_budgets(
        supply, Mixture(**DOMAIN_MIX_CONFIG, total_tokens=total)
    ).collect()
    assert [row.budget for row in sorted(budgets)] == expected


def test_high_cardinality_sources_are_grouped_before_sorting(
    spark, no_broadcasts, monkeypatch
):
    sorted_row_counts = []

    def spy_rates(groups_df, original_rates=mixing._rates):
        sorted_row_counts.append(groups_df.count())
        return original_rates(groups_df)

    monkeypatch.setattr(mixing, "_rates", spy_rates)
    supply = spark.range(30_000).selectExpr(
        "'en' AS lang", "string(id) AS source", "10 + id % 3 * 40 AS tokens"
    )
    budgets = allocate_budgets(supply, Mixture(total_tokens=1_300_000, max_epochs=1))
    actual = budgets.groupBy("tokens", "budget").count().collect()
    assert sorted(map(tuple, actual)) == [
        (10, 10, 10_000),
        (50, 50, 10_000),
        (90, 70, 10_000),
    ]
    assert sorted_row_counts == [1, 1, 3]


def test_each_leaf_samples_shortest_epoch_prefix_that_meets_budget(
    spark, no_broadcasts
):
    rng = random.Random(1)
    leaves = [("en", "a")] * 12 + [
        ("en", "b"),
        ("de", "c"),
        (None, None),
        ("en", "off"),
    ]
    rows = [
        (doc_id, "w " * rng.randint(0, 40), *rng.choice(leaves))
        for doc_id in range(900)
    ]
    rows += [
        (900, None, "en", "a"),
        (901, "w " * 3000, "en", "b"),
        (902, "", "en", "blank"),
    ]
    docs = table(spark, rows, SCHEMA)
    mixture = Mixture(
        **DOMAIN_MIX_CONFIG | {"max_epochs": 2.5}, source_weights={"off": 0}
    )

    rows_by_leaf = defaultdict(list)
    epochs = docs.drop("epoch").selectExpr("*", "explode(array(0L, 1L, 2L)) AS epoch")
    for row in epochs.orderBy("epoch", expr("xxhash64(1L, epoch, doc_id)")).collect():
        rows_by_leaf[row.lang, row.source].append(row)
    expected = []
    for leaf in plan_mixture(docs, mixture).collect():
        tokens_used = 0
        for row in rows_by_leaf[leaf.lang, leaf.source]:
            if tokens_used < leaf.budget or row.epoch < leaf.full_epochs:
                expected.append((row.doc_id, row.epoch))
                tokens_used += len((row.text or "").split())

    mixed_df = sample_mixture(docs.repartition(5), mixture)
    assert not re.search("Python|Pandas|MapInArrow", get_physical_plan(mixed_df))
    actual = mixed_df.collect()
    assert sorted((row.doc_id, row.epoch) for row in actual) == sorted(expected)
    assert {row.epoch for row in actual} == {0, 1, 2} and not {"off", "blank"} & {
        row.source for row in actual
    }
    assert extra_columns_unchanged(mixed_df, "epoch")


def test_rows_with_duplicate_or_null_ids_are_sampled_together(spark):
    docs = table(
        spark, [(1, "a b", "en", "a")] * 2 + [(None, "a b", "en", "a")] * 2, SCHEMA
    )
    [(_, n_rows)] = Counter(
        row.doc_id for row in sample_mixture(docs, Mixture(total_tokens=1)).collect()
    ).items()
    assert n_rows == 2


def test_empty_input_returns_no_rows(spark):
    assert sample_mixture(table(spark, [], SCHEMA), Mixture()).collect() == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        Mixture(lang_weights={"en": -1})


def test_job_token_shares_match_domain_weights(spark, data_root):
    mixed_df = jobs.source_mix(spark, str(data_root / "sf0.1"))
    tokens_by_domain = dict(mixed_df.groupBy("domain").agg(F.sum("n_tokens")).collect())
    shares = {
        domain: n / sum(tokens_by_domain.values())
        for domain, n in tokens_by_domain.items()
    }
    assert shares == pytest.approx(
        {"web": 0.45, "reference": 0.3, "books": 0.25}, abs=0.01
    )
