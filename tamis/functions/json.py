"""Strict parsing of stored JSON responses.

Fields are kept as variants, so a value of an unexpected type does not invalidate other fields
and the string `"1.5"` is never coerced to a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    json_array_length,
    lit,
    schema_of_variant,
    try_variant_get,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def parse_json(text: Column | str, data_type: str) -> Column:
    """Parse text as `data_type`; return null unless it is exactly one valid value of that type.

    Plain `from_json` returns partial results for truncated documents and ignores content after
    the first value. Wrapping the text in an array and in an object makes both syntax errors.
    """
    array_json = concat(lit("["), text, lit("]"))
    object_json = concat(lit('{"value":'), text, lit("}"))
    parsed = from_json(
        object_json, f"value {data_type}, broken string", _STRICT_JSON_OPTIONS
    )
    valid_record = get(
        F.filter(array(parsed), lambda record: record["broken"].isNull()), 0
    )
    return when(json_array_length(array_json) == 1, valid_record["value"])


def is_json_object(variant: Column) -> Column:
    """Check whether a variant is a JSON object."""
    return try_variant_get(variant, "$", "map<string, variant>").isNotNull()


def json_string(variant: Column, path: str = "$") -> Column:
    """Extract the string at `path` in a variant; return null for any other type."""
    value = try_variant_get(variant, path, "variant")
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_number(variant: Column, path: str = "$") -> Column:
    """Extract the number at `path` in a variant as a double; return null for any other type."""
    value = try_variant_get(variant, path, "variant")
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def json_array(variant: Column, path: str = "$") -> Column:
    """Extract the array at `path` in a variant; return null for any other type."""
    return try_variant_get(variant, path, "array<variant>")
