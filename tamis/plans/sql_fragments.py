"""DuckDB SQL fragments shared by the `expected_sql` modules."""

from __future__ import annotations


def parse_decimal_sql(text: str) -> str:
    """Build SQL that parses a plain decimal string as a double, or yields null if invalid."""
    return rf"if(regexp_full_match({text}, '[+-]?\d+(\.\d+)?'), try_cast({text} AS DOUBLE), NULL)"


def number(text: str) -> str:
    """Like `parse_decimal_sql`, but trim surrounding spaces first."""
    return parse_decimal_sql(f"trim({text}, ' ')")


def lookup_subquery(file_name: str, *fields: str) -> str:
    """Build a subquery that selects `line_no` and the leading fields of a lookup file."""
    columns = (
        f"nullif(string_split(line, ';')[{index}], '') AS {name}"
        for index, name in enumerate(fields, start=1)
    )
    return f"""(SELECT line_no, {", ".join(columns)}
                FROM lookup_lines WHERE file_name = '{file_name}' AND line_no <> 1)"""


def dictionary(file_name: str, key: str, *fields: str) -> str:
    """Like `lookup_subquery`, but deduplicate by `key`, keeping the first line."""
    return f"""(FROM {lookup_subquery(file_name, key, *fields)}
                QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY line_no) = 1)"""
