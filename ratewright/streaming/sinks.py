"""Streaming sinks that write each micro-batch to a commit store exactly once.

Spark may replay the batch that was in progress when a query stopped. Each batch is a single commit labelled with its
batch ID, so a replayed batch is written only if it has not already been committed.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from ratewright.sources.keyed import KeyedTable
from ratewright.sources.store import Commit, Store
from ratewright.sources.tables import literal_table


def run_available_now(
    stream: DataFrame,
    store: Store,
    name: str,
    output_mode: str,
    write_batch: Callable[[Commit, DataFrame], object],
) -> None:
    """Process all available input, then stop.

    ``write_batch`` writes each new micro-batch to its commit. If no input has ever arrived, it is called with one empty
    batch so that its tables are created. The query's offsets and state are checkpointed in the store under ``name``.
    """

    def write_once(batch: DataFrame, batch_id: int | str) -> None:
        label = f"{name}-{batch_id}"
        if store.find(label) is None:
            with store.commit(label) as commit:
                write_batch(commit, batch)
        else:
            # Evaluate the replayed batch anyway, or the query's state will not advance.
            batch.write.format("noop").mode("append").save()

    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write_once)
        .trigger(availableNow=True)
    )
    query = writer.option(
        "checkpointLocation", f"{store.path}/checkpoints/{name}"
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if store.find(f"{name}-0") is None:
        write_once(literal_table(store.spark, [], stream.schema.toDDL()), "empty")


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch within the context, so it is computed only once when written to multiple tables."""
    # Spark 4.1 fails to reuse a cached batch that has a sort order. Coalescing drops the ordering without a shuffle.
    cached_df = batch.coalesce(max(batch.rdd.getNumPartitions(), 1)).persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


def append_rows(stream: DataFrame, store: Store, name: str) -> DataFrame:
    """Append the stream's rows to a table and return the full table."""
    run_available_now(
        stream, store, name, "append", lambda commit, batch: commit.write(name, batch)
    )
    return store.appended(name)


def upsert_rows(
    aggregates: DataFrame, store: Store, name: str, key: Sequence[str]
) -> DataFrame:
    """Upsert the changed groups of a streaming aggregation into a table and return the full table."""
    table = KeyedTable(store, name, key)
    run_available_now(aggregates, store, name, "update", table.upsert)
    return table.read()
