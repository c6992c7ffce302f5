"""Parse feed dates and derive calendar attributes from them."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    date_format,
    dayofmonth,
    floor,
    lit,
    quarter,
    substring_index,
    when,
)

# Day.month.year with a four-digit year; the calendar has no year 0.
_FEED_DATE_PATTERN = r"\A[0-9]{1,2}\.[0-9]{1,2}\.(?!0000)[0-9]{4}\z"


def parse_date(text: Column) -> Column:
    """Parse dates like `5.3.2024` or `05.03.2024`. Other formats and invalid dates become null."""
    day = substring_index(text, ".", 1)
    month = substring_index(substring_index(text, ".", 2), ".", -1)
    year = substring_index(text, ".", -1)
    return when(
        text.rlike(_FEED_DATE_PATTERN),
        concat_ws("-", year, month, day).try_cast("date"),
    )


def date_key(date: Column | str) -> Column:
    """Convert a date to an integer YYYYMMDD key."""
    return F.year(date) * 10000 + F.month(date) * 100 + dayofmonth(date)


def year_from_date_key(key: Column) -> Column:
    """Extract the year from a YYYYMMDD key."""
    return floor(key / 10000).cast("int")


def calendar_attributes(date: Column | str) -> dict[str, Column]:
    """Return columns for day of month, month, English month name, quarter and year."""
    return {
        "day": dayofmonth(date),
        "month": F.month(date),
        "month_name": date_format(date, "MMMM"),
        "quarter": quarter(date),
        "year": F.year(date),
    }


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal unaffected by the session or system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
