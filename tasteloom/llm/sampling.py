"""Sample a small number of rows from a large table, for example to choose range boundaries."""

from pyspark.sql import Column, DataFrame

# Extra candidates on top of twice the sample size, which keep the chance of a shortfall below 1e-20.
OVERSAMPLE_ROWS = 100


def sample_bottom_k(
    df: DataFrame, key_hash: Column, count: int, total_rows: int
) -> DataFrame:
    """Return the `count` rows, out of `total_rows`, with the lowest 64-bit `key_hash`.

    A plain top-k would send `count` rows from every partition to a single task. Prefiltering on a
    hash threshold moves only likely candidates, regardless of partitioning. A table with mostly
    duplicate keys may return fewer rows, and a duplicate key may be sampled more than once.
    """
    fraction = (2 * count + OVERSAMPLE_ROWS) / max(total_rows, 1)
    candidates = (
        df.filter(key_hash < int(fraction * 2**64) - 2**63) if fraction < 1 else df
    )
    return candidates.orderBy(key_hash).limit(count)
