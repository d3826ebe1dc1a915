"""Parse delivered CSV lines into typed rows and rejected lines.

Spark's CSV reader is too permissive for external files: it trims numbers, accepts
unclosed quotes and silently skips blank lines. This module instead validates each line
against a single regular expression built from the declared schema.
"""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)
from pyspark.sql.types import StructField

from tasteloom.sources.csv_files import (
    RATINGS_CSV,
    CsvLayout,
    from_epoch_seconds,
    is_time,
)


def _bounded_int_pattern(max_value: int) -> str:
    """Build a regex matching the integers from 0 to `max_value`, allowing leading zeros."""
    digits = str(max_value)
    shorter_pattern = f"[0-9]{{1,{len(digits) - 1}}}"
    same_length_patterns = (
        f"{digits[:i]}[0-{int(digit) - 1}][0-9]{{{len(digits) - i - 1}}}"
        for i, digit in enumerate(digits)
        if digit != "0"
    )
    return f"0*(?:{'|'.join([shorter_pattern, *same_length_patterns, digits])})"


# Validation regex for each Spark data type in a delivered line.
VALUE_PATTERNS = {
    "bigint": f"(?:{_bounded_int_pattern(2**63 - 1)}|-{_bounded_int_pattern(2**63)})",
    "double": r"-?[0-9]++(?:\.[0-9]++)?",
    "timestamp_ntz": "[0-9]{1,10}",
}
QUOTED_TEXT_PATTERN = '"[^"]*+(?:""[^"]*+)*+"'
UNQUOTED_TEXT_PATTERN = '[^",][^,]*+'


class ParsedLines(NamedTuple):
    """Accepted and rejected rows. Both retain the input's metadata columns, such as `line_id`."""

    accepted: DataFrame
    rejected: DataFrame


def read_lines(spark: SparkSession, folder: str, layout: CsvLayout) -> DataFrame:
    """Read a delivered file, or a directory of that name, as (source_file, line_text) rows."""
    raw_lines = spark.read.text(
        f"{folder}/{layout.file_name}", recursiveFileLookup=True
    )
    return raw_lines.select(
        col("_metadata.file_path").alias("source_file"), col("value").alias("line_text")
    )


def filter_lines_by_layout(delivery_lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Filter `delivery_lines` to the rows whose file name matches the layout."""
    return delivery_lines.filter(col("file_name") == layout.file_name)


def parse_lines(
    lines: DataFrame, layout: CsvLayout, required: Collection[str] = ()
) -> ParsedLines:
    """Parse `line_text` into typed columns, rejecting malformed lines and headers.

    A field that starts with a quote must end with one and escape inner quotes by doubling them.
    Whitespace is not trimmed. Empty fields become null and are invalid in `required` columns.
    """
    fields = layout.schema.fields
    pattern = ",".join(
        _field_pattern(field, field.name in required) for field in fields
    )
    text = col("line_text")
    is_valid = text.rlike(rf"\A{pattern}\z")
    typed_cols = {
        field.name: _cast_field(col("_fields")[i], field)
        for i, field in enumerate(fields)
    }
    accepted = (
        lines.filter(is_valid)
        .withColumn("_fields", _split_fields(text))
        .withColumns(typed_cols)
    )
    return ParsedLines(
        accepted=accepted.drop("_fields", "line_text"),
        rejected=lines.filter(~is_valid),
    )


def parse_rating_lines(delivery_lines: DataFrame) -> ParsedLines:
    """Parse the delivered rating lines for merging. Only the timestamp may be null."""
    lines = filter_lines_by_layout(delivery_lines, RATINGS_CSV)
    return parse_lines(lines, RATINGS_CSV, required=["user_id", "movie_id", "rating"])


def extract_rating_triples(lines: DataFrame) -> DataFrame:
    """Leniently parse user, movie and rating from the first three fields of each rating line.

    Fields may be padded with spaces, and any further fields are ignored. Malformed lines
    stay in the result, with `accepted` false and null values.
    """
    int_pattern = VALUE_PATTERNS["bigint"]
    double_pattern = VALUE_PATTERNS["double"]
    text = col("line_text")
    flagged_lines = lines.filter(text != RATINGS_CSV.header).select(
        "line_id",
        text.rlike(
            rf"\A *+{int_pattern} *+, *+{int_pattern} *+, *+{double_pattern} *+(?:,|\z)"
        ).alias("accepted"),
        split(text, ",", 4).alias("pieces"),
    )
    typed_cols = (
        when(col("accepted"), get("pieces", i).try_cast(field.dataType)).alias(
            field.name
        )
        for i, field in enumerate(RATINGS_CSV.schema.fields[:3])
    )
    return flagged_lines.select("line_id", "accepted", *typed_cols)


def _field_pattern(field: StructField, required: bool) -> str:
    """Build the regex for one field. An atomic group stops later failures backtracking into it."""
    value = VALUE_PATTERNS.get(field.dataType.simpleString())
    non_empty = (
        f'{value}|"{value}"'
        if value
        else f"{UNQUOTED_TEXT_PATTERN}|{QUOTED_TEXT_PATTERN}"
    )
    end = r"(?=,|\z)"
    empty = f'(?:"")?{end}'
    return (
        f"(?!{empty})(?>(?:{non_empty}){end})"
        if required
        else f"(?>(?:{non_empty}){end}|{empty})"
    )


def _split_fields(text: Column) -> Column:
    """Split a valid line into fields, preserving quotes. Most lines need only a plain split."""
    field_and_comma = lit(f"({QUOTED_TEXT_PATTERN}|[^,]*+),")
    quote_aware_split = regexp_extract_all(concat(text, lit(",")), field_and_comma)
    return when(text.contains('"'), quote_aware_split).otherwise(split(text, ","))


def _cast_field(raw: Column, field: StructField) -> Column:
    unquoted = replace(raw.substr(lit(2), length(raw) - 2), lit('""'), lit('"'))
    text = (
        when(raw.isin("", '""'), None)
        .when(raw.startswith('"'), unquoted)
        .otherwise(raw)
    )
    if is_time(field):
        return from_epoch_seconds(text.try_cast("bigint"))
    return text.try_cast(field.dataType)
