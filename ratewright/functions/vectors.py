"""Helpers for wide numeric expressions, such as one sum for each of 41 penalties.

Expressions are built as SQL strings, which take one JVM call in total instead of one call per operator.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def sql_double(value: float | None) -> str:
    """Format a number as a SQL double without loss of precision. Supports infinity and ``None``."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def vector(expressions: Iterable[str]) -> Column:
    """Build an array column with one element per SQL expression."""
    return expr(f"array({', '.join(expressions)})")


def get_element(values: Iterable[float | None], index: str) -> Column:
    """Return the element of ``values`` at the zero-based position given by the SQL expression ``index``."""
    return expr(f"get(array({', '.join(map(sql_double, values))}), {index})")
