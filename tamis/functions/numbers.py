"""Numeric parsing and row-wise arithmetic."""

from __future__ import annotations

import functools
import math
import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    substr,
    substring,
    substring_index,
    translate,
    trim,
    try_divide,
    when,
)

from tamis.functions.text import matches_fully, remove_characters

DECIMAL_PATTERN = r"[+-]?\d+(?:\.\d+)?"
INTEGER_PATTERN = r"[+-]?\d+"
THOUSANDS_SPACES = " \N{NO-BREAK SPACE}\N{NARROW NO-BREAK SPACE}"


def _cast_if_matches(text: Column | str, pattern: str, data_type: str) -> Column:
    text = col(text) if isinstance(text, str) else text
    return when(matches_fully(text, pattern), text.try_cast(data_type))


def parse_decimal(text: Column | str) -> Column:
    """Parse digits with an optional sign and fraction as a double; `nan`, `1e3` and `-` are null."""
    return _cast_if_matches(text, DECIMAL_PATTERN, "double")


def parse_integer(text: Column | str, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer; return null if it overflows `data_type`."""
    return _cast_if_matches(text, INTEGER_PATTERN, data_type)


def to_number(text: Column | str) -> Column:
    """Parse a plain decimal, ignoring surrounding spaces."""
    return parse_decimal(trim(text))


def to_count(text: Column | str) -> Column:
    """Parse a plain decimal, ignoring surrounding spaces, and truncate it: `1.5` becomes 1."""
    trimmed = trim(text)
    return when(
        matches_fully(trimmed, DECIMAL_PATTERN),
        substring_index(trimmed, ".", 1).try_cast("bigint"),
    )


def spaced_count(text: Column | str) -> Column:
    """Parse a count that uses spaces as thousands separators, such as `2 525 337`."""
    return _cast_if_matches(remove_characters(text, THOUSANDS_SPACES), r"\d+", "bigint")


def quantity(text: Column | str, unit: str) -> Column:
    """Extract the integer from a quantity such as `33cl` or `33 cl`; null if the unit differs."""
    return regexp_extract(text, rf"\A(\d+) ?\Q{unit}\E\z", 1).try_cast("int")


def dollars(text: Column | str) -> Column:
    """Parse a dollar amount such as `$1,340.00`."""
    return to_number(remove_characters(text, "$,"))


def euros(text: Column | str) -> Column:
    """Parse a euro amount such as `€ 3,19`."""
    return parse_decimal(translate(text, ",€ ", "."))


def money_in(text: Column | str, exchange_rates: Mapping[str, float]) -> Column:
    """Parse an amount such as `€18,40` and apply its currency symbol's exchange rate."""
    amount = to_number(translate(substr(text, lit(2)), ",", "."))
    symbol = substring(text, 1, 1)
    return amount * coalesce(
        *(when(symbol == currency, rate) for currency, rate in exchange_rates.items())
    )


def is_finite(value: Column | str) -> Column:
    """Check whether a value is neither NaN nor infinite; return null for null input."""
    return F.abs(_to_double(value)) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    return when(is_finite(value), _to_double(value))


def _to_double(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("double")


def sum_columns(columns: Sequence[Column]) -> Column:
    """Sum the columns from left to right; return null if any is null."""
    return functools.reduce(operator.add, columns)


def rate(numerator: Column | str, denominator: Column | str, per: int = 1) -> Column:
    """Compute `per * numerator / denominator`; return null if the denominator is zero."""
    return try_divide(per * _to_double(numerator), denominator)


def bucket(value: Column, upper_bounds: Sequence[float]) -> Column:
    """Return the index of the first bound >= `value`, or `len(upper_bounds)` if there is none."""
    return sum_columns([(value > bound).cast("int") for bound in upper_bounds])
