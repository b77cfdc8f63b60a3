"""Parsing and validation of email addresses, phone numbers and IP addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_replace,
    regexp_substr,
    substring,
    substring_index,
    trim,
    when,
)

from tamis.functions.numbers import sum_columns
from tamis.functions.text import matches_fully

# Local part, optional +alias, domain. The lookbehind keeps matching linear on long invalid input.
EMAIL_PATTERN = r"(?<![\w.-])[\w.-]+(?:\+[\w.-]+)?@[\w.-]+\.\w{2,}"
MOBILE_PREFIXES = ("06", "07")
OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"


def canonical_email(text: Column | str) -> Column:
    """Extract the first email address, removing its `+alias` and preserving case."""
    return regexp_replace(regexp_substr(text, lit(EMAIL_PATTERN)), r"\+[^@]+", "")


def is_phone(text: Column | str) -> Column:
    """Check whether the text consists solely of eight or more digits."""
    return matches_fully(text, r"\d{8,}")


def is_mobile(phone: Column | str) -> Column:
    """Check whether a French phone number has a mobile prefix."""
    return substring(phone, 1, 2).isin(*MOBILE_PREFIXES)


def ipv4_number(text: Column | str) -> Column:
    """Convert a dotted IPv4 address to its unsigned 32-bit value, ignoring surrounding spaces."""
    address = trim(text)
    octets = [
        substring_index(substring_index(address, ".", n), ".", -1) for n in (4, 3, 2, 1)
    ]
    number = sum_columns(
        [octet.try_cast("bigint") * 256**n for n, octet in enumerate(octets)]
    )
    return when(
        matches_fully(address, rf"{OCTET_PATTERN}(?:\.{OCTET_PATTERN}){{3}}"), number
    )
