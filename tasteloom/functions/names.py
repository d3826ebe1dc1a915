"""Helpers for safely referencing user-supplied column names."""

from pyspark.sql import DataFrame


def quoted_columns(df: DataFrame) -> list[str]:
    """Return backtick-quoted column names, so dots are not parsed as nested field access."""
    return [f"`{name.replace('`', '``')}`" for name in df.columns]
