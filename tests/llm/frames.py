"""DataFrame builders and helpers for the text operator tests."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ratewright.sources.tables import literal_table

# Column names the operators use internally, which could collide with input columns.
CONFLICTING_COLUMNS = (
    "key value node root row size group count copies leaf place range rest tile cell bucket digest spans score "
    "_key _salt _copy pos rule host stretch previous segments document features candidate domain block epoch"
).split()


def table(spark, rows, schema: str) -> DataFrame:
    """Create a three-partition DataFrame from the rows, adding ``CONFLICTING_COLUMNS`` as extra columns."""
    extra_columns = (f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return (
        literal_table(spark, rows, schema)
        .repartition(3)
        .selectExpr("*", *extra_columns)
    )


def documents(spark, texts) -> DataFrame:
    """Create a documents DataFrame from the texts, with ``doc_id`` starting at 0."""
    return table(spark, enumerate(texts), "doc_id bigint, text string")


def collect_by_doc_id(df: DataFrame, column) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [
        row[1]
        for row in sorted(df.select("doc_id", column).collect(), key=lambda row: row[0])
    ]


def extra_columns_unchanged(df: DataFrame, *excluded: str) -> bool:
    """Return whether all extra columns, other than ``excluded``, still have their original value."""
    return df.filter(
        expr(
            " OR ".join(
                f"`{name}` != 'extra'"
                for name in CONFLICTING_COLUMNS
                if name not in excluded
            )
        )
    ).isEmpty()


def prose(draws: random.Random, n_words: int) -> str:
    """Generate random pseudo-words that loosely resemble natural language."""
    syllables = "th er on an re he in ed nd ha at en es of or nt ea ti to it st io le is ou".split()
    return " ".join(
        "".join(draws.choices(syllables, k=draws.randint(1, 4))) for _ in range(n_words)
    )


def brute_force_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, by brute force."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
