"""Turning stored HTML and JSON into rows. Nothing is fetched, and no body is shuffled by key."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, concat, get, posexplode

from tamis.functions.html import (
    decode_attribute,
    find,
    parse_html,
    extract_raw_hrefs,
    extract_text,
)
from tamis.functions.json import parse_json
from tamis.operators.columns import with_columns_once
from tamis.workspace import repartition_small_input

Record = Sequence[str | None]
Extractor = Callable[[Element], Iterable[Record]]


def _extract_raw_records(
    pages: DataFrame, markup: str, extractor: Extractor, number: str
) -> DataFrame:
    """One row per record that `extractor` finds, numbered from 1 and held in the array `_texts`."""

    @arrow_udf("array<array<string>>")
    def records(bodies: pa.Array) -> pa.Array:
        found = [list(extractor(parse_html(body.as_py()))) for body in bodies]
        return pa.array(found, pa.list_(pa.list_(pa.string())))

    rows = repartition_small_input(pages).select(
        "*", posexplode(records(markup)).alias(number, "_texts")
    )
    return rows.drop(markup).withColumn(number, col(number) + 1)


def extract_records(
    pages: DataFrame,
    markup: str,
    extractor: Extractor,
    fields: Sequence[str],
    number: str = "record_no",
) -> DataFrame:
    """Replace each page by the text `fields` of the records that `extractor` picks from it.

    Python only locates text. Reading numbers from it is left to column expressions.
    """
    texts = {name: get("_texts", index) for index, name in enumerate(fields)}
    return (
        _extract_raw_records(pages, markup, extractor, number)
        .withColumns(texts)
        .drop("_texts")
    )


def _parse_first_table_body(page: Element) -> Iterable[Record]:
    body = find(page, "tbody")
    for row in [] if body is None else body.findall("tr"):
        yield [extract_text(cell) for cell in row.findall("td")]


def extract_table_cells(pages: DataFrame, markup: str) -> DataFrame:
    """One `row_no, col_no, cell` row per `td` of each page's first `tbody`, counting from 1."""
    rows = _extract_raw_records(pages, markup, _parse_first_table_body, "row_no")
    cells = rows.select("*", posexplode("_texts").alias("col_no", "cell"))
    return cells.drop("_texts").withColumn("col_no", col("col_no") + 1)


def with_link_targets(pages: DataFrame, markup: str, name: str) -> DataFrame:
    """Replace each page by the array of its `href` values, with entities decoded.

    They are found in the JVM. Only the few that hold an `&` travel to Python.
    """

    @arrow_udf("array<string>")
    def decode(lists: pa.Array) -> pa.Array:
        decoded = pa.array(map(decode_attribute, lists.values.to_pylist()), pa.string())
        return pa.ListArray.from_arrays(lists.offsets, decoded)

    written = with_columns_once(
        repartition_small_input(pages), {name: extract_raw_hrefs(markup)}
    ).drop(markup)
    plain = F.filter(name, lambda target: ~target.contains("&"))
    encoded = F.filter(name, lambda target: target.contains("&"))
    return written.withColumn(name, concat(plain, decode(encoded)))


def with_parsed_json(
    responses: DataFrame, text: str, data_type: str, name: str
) -> DataFrame:
    """The responses that are wholly valid JSON of `data_type`, with that value in place of text.

    JSON lets a name repeat within an object, which variants refuse by default. Under the session
    setting `REPEATED_JSON_NAMES`, the last one counts.
    """
    parsed = with_columns_once(
        repartition_small_input(responses), {name: parse_json(text, data_type)}
    )
    return parsed.filter(col(name).isNotNull()).drop(text)
