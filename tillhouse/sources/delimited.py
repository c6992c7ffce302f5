"""Parse delimited feed records.

Fields are separated by semicolons and mapped to columns by position, ignoring the header. A quoted
field may contain semicolons, line breaks and escaped (doubled) quotes. An empty field is parsed as
null if unquoted and as an empty string if quoted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    get,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from tillhouse.operators.rows import filter_without_pushdown
from tillhouse.sources.feeds import MAX_FIELD_LENGTH, MAX_ROW_ID_LENGTH, Feed

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"[^";\n]*+|(?!")[^;\n]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*+\z"
_UNCLOSED_QUOTE_PATTERN = rf'(?:{_FIELD_PATTERN};)*+"{_QUOTED_CONTENT_PATTERN}\z'


def has_unclosed_quote(text: Column) -> Column:
    """Check whether `text`, parsed from the start of a record, ends inside a quoted field."""
    return text.contains('"') & text.rlike(rf"\A{_UNCLOSED_QUOTE_PATTERN}")


def closes_record(line: Column) -> Column:
    """Check whether `line` properly terminates a record that has an unclosed quote.

    The result is null if a quote is still open after the line. It is false if the line is not a
    valid continuation because its first unescaped quote is in the middle of a field.
    """
    stays_open = ~line.contains('"') | line.rlike(
        rf'\A{_QUOTED_CONTENT_PATTERN}(?:\z|";{_UNCLOSED_QUOTE_PATTERN})'
    )
    return when(~stays_open, line.rlike(rf'\A{_QUOTED_CONTENT_PATTERN}"(?:;|\r?\z)'))


def split_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Split each `record_text` into the feed's columns, skipping header records.

    `reason` is null for well-formed records and `field_count` or `too_long` otherwise.
    """
    text = col("record_text")
    raw_fields = when(~text.contains('"'), split(text, ";")).when(
        text.rlike(_RECORD_PATTERN),
        regexp_extract_all(concat(text, lit(";")), lit(f"({_FIELD_PATTERN});")),
    )
    columns = (
        get("_fields", index).alias(name) for index, name in enumerate(feed.columns)
    )
    field_count_matches = (
        array_size("_fields").eqNullSafe(len(feed.columns)).alias("_fits")
    )
    return (
        records.filter("record_no <> 1")
        .withColumn("_fields", transform(raw_fields, _unquote))
        .select(*records.columns, *columns, field_count_matches)
        .withColumn("reason", _rejection_reason(feed))
        .drop("_fits")
    )


def filter_well_formed(records: DataFrame) -> DataFrame:
    """Return the records that can be loaded into staging."""
    return filter_without_pushdown(records, isnull("reason"))


def filter_malformed(records: DataFrame) -> DataFrame:
    """Return the records that cannot be loaded into staging."""
    return filter_without_pushdown(records, isnotnull("reason"))


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).when(
        field != "", field
    )


def _rejection_reason(feed: Feed) -> Column:
    longest_field_length = greatest(*(length(name) for name in feed.columns))
    is_too_long = (length("row_id") > MAX_ROW_ID_LENGTH) | (
        longest_field_length > MAX_FIELD_LENGTH
    )
    return when(~col("_fits"), "field_count").when(is_too_long, "too_long")
