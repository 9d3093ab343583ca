"""Deterministic sampling: a pseudorandom row order that depends only on the seed and the row ids.

Samples are therefore stable across reruns, input order, partitioning and task retries.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

# Number of hash bits that a double can represent exactly.
_FRACTION_BITS = 52


@dataclass(frozen=True)
class RandomOrder:
    """SQL sort keys for sampling: ascending ``fraction``, uniform on [0, 1), followed by ``tie_break``."""

    fraction: str
    tie_break: tuple[str, ...]


def digest(seed: int, *ids: str) -> str:
    """Return SQL for the hexadecimal MD5 digest of ``seed:id``, with multiple ids joined by ``|``."""
    return f"md5(concat('{seed:d}:', concat_ws('|', {', '.join(ids)})))"


def portable_random_order(seed: int, *ids: str) -> RandomOrder:
    """Return a random order based on :func:`digest`, reproducible in any engine that supports MD5."""
    leading_bits = (
        f"bigint(conv(left({digest(seed, *ids)}, {_FRACTION_BITS // 4}), 16, 10))"
    )
    return RandomOrder(
        f"{leading_bits} / {2**_FRACTION_BITS}D", (digest(seed, *ids), *ids)
    )


def fast_random_order(seed: int, purpose: str, *ids: str) -> RandomOrder:
    """Return a random order based on Spark's ``xxhash64``, which is much cheaper than MD5.

    ``purpose`` salts the hash, so samples for different purposes are independent even with the same seed.
    """
    hash_args = ", ".join([f"xxhash64('{seed:d}:{purpose}')", *ids])
    return RandomOrder(
        f"shiftrightunsigned(xxhash64({hash_args}), {64 - _FRACTION_BITS}) / {2**_FRACTION_BITS}D",
        ids,
    )


def id_columns(df: DataFrame) -> list[str]:
    """Return the ``bigint`` column names. These identify rows and, unlike sums of doubles, are stable on retry."""
    return [name for name, data_type in df.dtypes if data_type == "bigint"]
