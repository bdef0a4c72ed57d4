"""Date and timestamp helpers. All tables store timestamps without a time zone (``timestamp_ntz``)."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    current_date,
    date_format,
    format_string,
    lit,
    raise_error,
    when,
)

from waferlens.functions.values import as_column

# YYYY-MM-DD, optionally followed by HH:MM:SS. Year 0000 is rejected because it is not a valid calendar year.
DATE_OR_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"


def timestamp(value: date | datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal, unaffected by the system or session time zone. Dates map to midnight."""
    return lit(value and value.isoformat()).cast("timestamp_ntz")


def format_date(day: date | None = None) -> Column:
    """Format a date as ``YYYY-MM-DD``, defaulting to the current date."""
    return date_format(
        timestamp(day).cast("date") if day else current_date(), "yyyy-MM-dd"
    )


def parse_timestamp(text: Column | str, strict: bool = False) -> Column:
    """Parse a zero-padded date or datetime string. Invalid input returns null, or fails the query if ``strict``."""
    text = as_column(text)
    parsed = when(text.rlike(DATE_OR_DATETIME_PATTERN), text.try_cast("timestamp_ntz"))
    if not strict:
        return parsed
    return coalesce(
        parsed,
        when(text.isNotNull(), raise_error(format_string("Invalid date: '%s'", text))),
    )
