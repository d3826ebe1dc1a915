"""Expressions over vector columns.

The expressions are unrolled term by term to stay within whole-stage code generation;
`aggregate` and `zip_with` would be interpreted row by row.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_repeat,
    expr,
    greatest,
    lit,
)


def dot(left: str, right: str, rank: int) -> Column:
    """Return the dot product of two vector columns."""
    return expr(" + ".join(f"{left}[{i}] * {right}[{i}]" for i in range(rank)))


def divide_vector(vector: str, divisor: str, rank: int) -> Column:
    """Divide a vector column by a scalar column."""
    entries = ", ".join(f"{vector}[{i}] / {divisor}" for i in range(rank))
    return expr(f"array({entries})")


def max_abs(vector: str) -> Column:
    """Return the maximum absolute value, which is 0 only for an all-zero vector."""
    return greatest(array_max(vector), -array_min(vector))


def zero_vector(rank: int) -> Column:
    """Return a vector of `rank` zeros."""
    return array_repeat(lit(0.0), rank)
