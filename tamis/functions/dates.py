"""Helpers for `timestamp_ntz` values that are independent of the session time zone."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, translate, when

from tamis.functions.text import matches_fully


def start_of_day(day: datetime.date) -> Column:
    """Return a timestamp literal for midnight on `day`."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def parse_slash_date(text: Column) -> Column:
    """Parse a `yyyy/MM/dd` date as a midnight timestamp, or return null if it is invalid."""
    matches_format = matches_fully(text, r"(?!0000)\d{4}/\d\d/\d\d")
    return when(matches_format, translate(text, "/", "-").try_cast("date")).cast(
        "timestamp_ntz"
    )


def parse_epoch_seconds(text: Column) -> Column:
    """Parse epoch seconds (1 to 11 digits) as a UTC timestamp."""
    seconds = when(matches_fully(text, r"\d{1,11}"), text.try_cast("bigint"))
    return start_of_day(datetime.date(1970, 1, 1)) + seconds * expr("INTERVAL 1 SECOND")


def is_inactive(last_seen: Column, as_of: datetime.date, days: int = 365) -> Column:
    """Check whether `last_seen` is at least `days` days before the start of `as_of`."""
    return last_seen <= start_of_day(as_of - datetime.timedelta(days=days))
