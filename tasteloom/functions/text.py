"""Column expressions for genre lists, tags and user-entered title search fragments."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    contains,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    split,
    translate,
    trim,
    when,
)

# In a fragment, % matches any sequence of characters and _ matches exactly one.
WILDCARDS = "[%_]"


def split_genres(genres_column: str) -> Column:
    """Split a pipe-delimited genres string without trimming or dropping empty values."""
    return split(genres_column, r"\|")


def normalize_tag(tag_column: str) -> Column:
    """Trim and lowercase a tag, returning null if the result is empty."""
    return nullif(lower(trim(tag_column)), lit(""))


def longest_literal(fragment_column: str) -> Column:
    """Return a fragment's longest wildcard-free substring. Every matching title contains it."""
    return aggregate(
        split(fragment_column, WILDCARDS),
        lit(""),
        lambda longest, literal: when(
            length(literal) > length(longest), literal
        ).otherwise(longest),
    )


def char_ngrams(text_column: str, n: int) -> Column:
    """Extract all overlapping character n-grams from a text column."""
    return regexp_extract_all(text_column, lit(f"(?s)(?=(.{{{n}}}))"))


def contains_fragment(title_column: str, fragment_column: str) -> Column:
    """Check whether a title contains a fragment, matching all but the wildcards literally.

    LIKE would backtrack through every possible match of the % wildcards. Here each segment between
    them is an atomic group that commits to its earliest match, which gives the same result.
    """
    escaped = regexp_replace(fragment_column, r"[\p{Punct}&&[^%_]]", r"\\$0")
    segments = replace(translate(escaped, "_", "."), lit("%"), lit(")(?>.*?"))
    pattern = concat(lit(r"(?s)\A(?>.*?"), segments, lit(")"))
    has_wildcard = col(fragment_column).rlike(WILDCARDS)
    return when(has_wildcard, rlike(title_column, pattern)).otherwise(
        contains(title_column, fragment_column)
    )
