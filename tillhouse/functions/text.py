"""String expressions for names, phone numbers and labels."""

import unicodedata
from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    explode,
    left,
    length,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    split,
    translate,
    trim,
    when,
)

_MIN_PHONE_DIGITS = 7


def full_name(first: Column | str, last: Column | str) -> Column:
    """Join first and last name with a space, treating nulls as empty and without trimming."""
    return concat(coalesce(first, lit("")), lit(" "), coalesce(last, lit("")))


def phone_digits(phone: Column | str) -> Column:
    """Return a phone number's digits, or null if too short or a placeholder such as 000-0000."""
    digits = regexp_replace(phone, "[^0-9]+", "")
    has_different_digits = replace(digits, left(digits, lit(1))) != ""
    return when((length(digits) >= _MIN_PHONE_DIGITS) & has_different_digits, digits)


def normalise_whitespace(text: Column | str) -> Column:
    """Collapse and trim Unicode whitespace, returning null if the result is empty."""
    return nullif(trim(regexp_replace(text, r"[\s\p{Z}]+", " ")), lit(""))


def fold(text: Column | str) -> Column:
    """Lowercase text and strip Latin, Greek and Cyrillic accents, precomposed or combining."""
    unaccented = translate(lower(text), *_build_accent_table())
    return regexp_replace(unaccented, r"\p{InCombiningDiacriticalMarks}", "")


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels whose condition is true, comma-separated in order, or null if none."""
    labels = (when(condition, lit(label)) for label, condition in conditions.items())
    return nullif(concat_ws(",", *labels), lit(""))


def explode_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Explode into one row for each label whose condition is true."""
    return explode(split(concat_matching_labels(conditions), ","))


@cache
def _build_accent_table() -> tuple[str, str]:
    """Build the `F.translate` arguments that map accented lowercase letters to base letters."""
    letters = (chr(code) for code in (*range(0xC0, 0x500), *range(0x1E00, 0x2000)))
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0]
        for letter in letters
        if letter.islower()
    }
    replacements = {
        letter: base for letter, base in base_letters.items() if base != letter
    }
    return "".join(replacements), "".join(replacements.values())
