"""Pair each document with its neighbour by id, without a global sort."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, lag, xxhash64

from ratewright.llm.frames import text_of
from ratewright.operators.sizing import get_shuffle_partitions

_RANGES_PER_PARTITION = 16


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``next_text``, the text of the next lower id. The lowest id wraps to the highest.

    Documents are range-partitioned using sampled ids and the maximum id as upper bounds. The last document of each
    range is also copied to the start of the next, so a single shuffle co-locates every document with its neighbour.

    Null text is treated as empty. Rows with duplicate ids are ordered by text. A row with a null id is never used as a
    neighbour and gets an empty ``next_text``. Other columns are ignored, and empty input gives empty output.
    """
    ids = docs.select("doc_id").dropna()
    n_ranges = _RANGES_PER_PARTITION * get_shuffle_partitions(docs)
    sampled_ids = ids.orderBy(xxhash64("doc_id")).limit(n_ranges)
    bounds = sorted(
        {
            row[0]
            for row in sampled_ids.union(
                ids.selectExpr("coalesce(max(doc_id), 0)")
            ).collect()
        }
    )
    bounds_sql = f"array({', '.join(f'{bound}L' for bound in bounds)})"
    strides = ", ".join(
        str(1 << bit) for bit in reversed(range(len(bounds).bit_length()))
    )
    range_index_sql = f"aggregate(array({strides}), 0, (n, stride) -> if(get({bounds_sql}, n + stride - 1) < doc_id, n + stride, n))"

    with_range = docs.select(
        "doc_id", text_of().alias("text"), expr(range_index_sql).alias("range")
    )
    replicated = with_range.selectExpr(
        "*", f"explode(sequence(0, int(doc_id <=> {bounds_sql}[range]))) AS sent_ahead"
    )
    partition_key = expr(
        f"if(doc_id IS NULL, ~pmod(hash(text), {n_ranges}), (range + sent_ahead) % {len(bounds)})"
    )
    window = Window.partitionBy(partition_key).orderBy(
        desc("sent_ahead"), "doc_id", "text"
    )
    paired = replicated.withColumn("next_text", lag("text").over(window)).filter(
        "sent_ahead = 0"
    )
    return paired.selectExpr(
        "doc_id", "text", "if(doc_id IS NULL, '', next_text) AS next_text"
    )
