"""Deterministic pseudorandom values generated by hashing ids.

Unlike `rand`, a hash gives the same value regardless of partitioning, row order or
task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _uniform_sql(seed: int, *exprs: str) -> str:
    """Build SQL that scales the top 53 bits of a hash, which fit a double exactly, to [0, 1)."""
    return f"shiftrightunsigned(xxhash64({seed}L, {', '.join(exprs)}), 11) / {2**53}D"


def uniform(seed: int, *id_columns: str) -> Column:
    """Return one uniform value in [0, 1) per combination of ids."""
    return F.expr(_uniform_sql(seed, *(f"bigint({name})" for name in id_columns)))


def uniform_vector(seed: int, id_column: str, rank: int, upper_bound: float) -> Column:
    """Return a vector of `rank` independent uniform values in [0, upper_bound) per id.

    The column name is also hashed, so a user and a movie with the same id get different vectors.
    A shorter vector is a prefix of a longer one.
    """
    uniform_exprs = (
        _uniform_sql(seed, f"'{id_column}'", f"bigint({id_column})", str(position))
        for position in range(rank)
    )
    entries = ", ".join(f"{expr} * {upper_bound!r}D" for expr in uniform_exprs)
    return F.expr(f"array({entries})")
