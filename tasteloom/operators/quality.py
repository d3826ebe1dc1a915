"""Data quality checks on the input tables, to be reviewed before training."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

from tasteloom.operators.joins import lookup_join
from tasteloom.operators.skew import repartition_by_key

# Valid ratings: 0.5 to 5 in half-star increments.
RATING_SCALE = tuple(half_stars / 2 for half_stars in range(1, 11))


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's position, type, row count and non-null count, in one pass per table."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        column_stats = (
            struct(
                lit(table_name).alias("table_name"),
                lit(field.name).alias("column_name"),
                lit(position).alias("column_number"),
                lit(_type_name(field.dataType)).alias("data_type"),
                count("*").alias("total_rows"),
                count(df[field.name]).alias("non_null_rows"),
            )
            for position, field in enumerate(df.schema, start=1)
        )
        return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))

    return reduce(
        DataFrame.unionByName, (profile_table(*item) for item in tables.items())
    )


def validate_tables(
    ratings: DataFrame, movies: DataFrame, links: DataFrame, tags: DataFrame
) -> DataFrame:
    """Validate the four tables. Return one (check_name, checked_rows, failed_rows) row per check."""
    reports = [
        _check_ratings(ratings, movies),
        _check_movies(movies),
        _check_links(links, movies),
        _check_tags(tags, movies),
    ]
    return reduce(DataFrame.unionByName, reports)


def _check_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    row_count, rating = col("rows"), col("rating")
    row_checks = _summarize_checks(
        _flag_in_catalogue(_distinct_with_counts(ratings), movies),
        row_count,
        ratings_null_id=when(_has_null_id(), row_count),
        ratings_null_rating=when(rating.isNull(), row_count),
        ratings_off_scale=when(~rating.isin(*RATING_SCALE), row_count),
        ratings_unknown_movie=when(_has_unknown_movie(), row_count),
        ratings_repeated_row=row_count - 1,
    )
    pair_counts = _distinct_with_counts(ratings.select("user_id", "movie_id"))
    pair_checks = _summarize_checks(
        pair_counts,
        row_count,
        ratings_repeated_pair=when(~_has_null_id(), row_count - 1),
    )
    return row_checks.unionByName(pair_checks)


def _check_movies(movies: DataFrame) -> DataFrame:
    def is_null_or_empty(column: str) -> Column:
        return (coalesce(column, lit("")) == "").cast("int")

    return _summarize_checks(
        movies,
        lit(1),
        movies_no_title=is_null_or_empty("title"),
        movies_no_genres=is_null_or_empty("genres"),
    )


def _check_links(links: DataFrame, movies: DataFrame) -> DataFrame:
    is_unknown = _has_unknown_movie().cast("int")
    return _summarize_checks(
        _flag_in_catalogue(links, movies), lit(1), links_unknown_movie=is_unknown
    )


def _check_tags(tags: DataFrame, movies: DataFrame) -> DataFrame:
    row_count = col("rows")
    return _summarize_checks(
        _flag_in_catalogue(_distinct_with_counts(tags), movies),
        row_count,
        tags_null_id=when(_has_null_id(), row_count),
        tags_unknown_movie=when(_has_unknown_movie(), row_count),
        tags_repeated_row=row_count - 1,
    )


def _summarize_checks(
    df: DataFrame, checked_count: Column, **failed_counts: Column
) -> DataFrame:
    """Aggregate the checked and failed row counts into one row per check."""
    checks = (
        struct(
            lit(check_name).alias("check_name"),
            zeroifnull(F.sum(checked_count)).alias("checked_rows"),
            zeroifnull(F.sum(failed_count)).alias("failed_rows"),
        )
        for check_name, failed_count in failed_counts.items()
    )
    return df.agg(array(*checks).alias("checks")).select(inline("checks"))


def _distinct_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate `df`, recording each row's occurrence count in `rows`.

    Most rows are unique, so map-side aggregation would hold a whole input split in memory without
    shrinking the shuffle. Only heavily duplicated rows are pre-aggregated.
    """

    def sum_counts(rows: DataFrame) -> DataFrame:
        return rows.groupBy("_slot", *df.columns).agg(F.sum("rows").alias("rows"))

    # Adding 0 normalizes -0.0 to 0.0, so that equal values get the same hash.
    values = (
        df[name] + 0 if dtype == "double" else df[name] for name, dtype in df.dtypes
    )
    hashed = df.withColumns({"_slot": F.hash(*values), "rows": lit(1)})
    return sum_counts(repartition_by_key(hashed, "_slot", sum_counts).rows).drop(
        "_slot"
    )


def _flag_in_catalogue(df: DataFrame, movies: DataFrame) -> DataFrame:
    known_movies = movies.select("movie_id", lit(True).alias("catalogued"))
    return lookup_join(df, known_movies, "movie_id", "left")


def _has_null_id() -> Column:
    return isnull("user_id") | isnull("movie_id")


def _has_unknown_movie() -> Column:
    return isnotnull("movie_id") & isnull("catalogued")


def _type_name(data_type: DataType) -> str:
    is_temporal = isinstance(data_type, (DateType, TimestampType, TimestampNTZType))
    return "timestamp" if is_temporal else data_type.simpleString()
