"""DataFrame and Arrow helpers shared by the document operators."""

import itertools
from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, translate
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ratewright.operators.joins import skew_aware_join

# Maximum number of values a task converts to Python objects at a time, regardless of Spark's batch size.
_SLICE_ROWS = 256


def text_of(column: str | Column = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(column, lit(""))


def to_utf8(column: str | Column = "text") -> Column:
    """Return the UTF-8 bytes of :func:`text_of`."""
    return text_of(column).cast("binary")


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters A to Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def map_values(
    values: Column, func_factory: Callable[[], Callable], data_type: str
) -> Column:
    """Apply a Python function to a column in Arrow batches. ``func_factory`` builds the function once per task."""
    spark_type = DataType.fromDDL(data_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            for start in range(0, len(batch), _SLICE_ROWS):
                yield pa.array(
                    list(map(func, batch.slice(start, _SLICE_ROWS).to_pylist())),
                    arrow_type,
                )

    return apply(values)


def slice_by_bytes(texts: pa.Array, n_bytes: int) -> Iterator[slice]:
    """Split a batch into slices of whole texts. Each slice is smaller than ``n_bytes``, excluding its last text."""
    sizes = pc.binary_length(texts).to_numpy()
    _, starts = np.unique((np.cumsum(sizes) - sizes) // n_bytes, return_index=True)
    return itertools.starmap(slice, itertools.pairwise([*starts.tolist(), len(texts)]))


def build_byte_mask(members: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for the byte values in ``members``."""
    return np.isin(np.arange(256), list(members))


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a flat array at ``offsets`` into an Arrow binary array without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def add_lookup_column(
    df: DataFrame, key: Column, lookup_df: DataFrame, output_col: str, how: str = "left"
) -> DataFrame:
    """Look up each row's ``key`` in ``lookup_df`` and add the matching ``value`` as ``output_col``.

    Hot keys are salted, and the columns of ``df`` are temporarily aliased to avoid name collisions in the join.
    """
    passthrough_cols = [
        column for column in df.columns if column.lower() != output_col.lower()
    ]
    cols_by_alias = {
        f"column_{i}": col(f"`{column.replace('`', '``')}`")
        for i, column in enumerate(passthrough_cols)
    }
    keyed_df = df.select(
        *(column.alias(alias) for alias, column in cols_by_alias.items()),
        key.alias("key"),
    )
    return (
        skew_aware_join(keyed_df, lookup_df.select("key", "value"), "key", how)
        .select(*cols_by_alias, "value")
        .toDF(*passthrough_cols, output_col)
    )
