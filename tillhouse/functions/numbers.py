"""Parse numeric feed values. Strings are cast directly to decimal, never via floating point."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_replace, replace, when
from pyspark.sql.types import DataType

# ASCII digits with at most one decimal point; sign, exponent and surrounding spaces are optional.
_MANTISSA = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_NUMBER_PATTERN = rf"\A *+{_MANTISSA}(?:[eE][+-]?+[0-9]++)?+ *+\z"
# A value like 1e-999999999 would stall a cast. Exponents over four digits mean zero or overflow.
_CASTABLE_PATTERN = rf"\A *+{_MANTISSA}(?:[eE][+-]?+0*[0-9]{{1,4}})? *+\z"
_ZERO_PATTERN = rf"\A *+(?:(?![^eE]*[1-9]){_MANTISSA}[eE]\+?|{_MANTISSA}[eE]-(?=0*+[0-9]{{5}}))[0-9]++ *+\z"
_SHORT_INTEGER_PATTERN = r"\A-?[0-9]{1,9}\z"
_MISSING_AMOUNT_PATTERN = r"(?i)\A(?:nan)?\z"


def normalise_money_text(text: Column) -> Column:
    """Strip dollar signs and spaces and convert the decimal comma: `$1 234,56` -> `1234.56`."""
    return normalise_rate_text(replace(replace(text, lit("$")), lit(" ")))


def normalise_rate_text(text: Column) -> Column:
    """Replace the decimal comma with a decimal point."""
    return replace(text, lit(","), lit("."))


def is_amount_present(text: Column) -> Column:
    """Check whether an amount is present; null, empty and `nan` values count as missing."""
    return text.isNotNull() & ~text.rlike(_MISSING_AMOUNT_PATTERN)


def is_number(text: Column) -> Column:
    """Check whether the text is numeric, regardless of magnitude."""
    return text.isNotNull() & text.rlike(_NUMBER_PATTERN)


def parse_decimal(text: Column, decimal_type: DataType | str) -> Column:
    """Parse a decimal, rounding half away from zero. Return null on invalid input or overflow."""
    return coalesce(
        when(text.rlike(_CASTABLE_PATTERN), text.try_cast(decimal_type)),
        when(text.rlike(_ZERO_PATTERN), lit(0).cast(decimal_type)),
    )


def parse_integer(text: Column) -> Column:
    """Parse an integer, allowing `3.0` or `1e2`. Fractions, overflow and invalid text give null."""
    rounded = parse_decimal(text, "decimal(10,0)")
    # Rounding off any fractional part, however small, changes the non-zero digits.
    is_integer = _nonzero_digits(text) == _nonzero_digits(rounded.cast("string"))
    is_short = text.rlike(_SHORT_INTEGER_PATTERN)
    return when(is_short, text.try_cast("int")).when(
        is_integer, rounded.try_cast("int")
    )


def _nonzero_digits(number: Column) -> Column:
    return regexp_replace(number, "[eE].*|[^1-9]", "")
