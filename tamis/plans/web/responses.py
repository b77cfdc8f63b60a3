"""Filter and deduplicate stored responses, and flatten JSON payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    desc,
    get,
    lit,
    map_keys,
    posexplode,
    size,
    try_element_at,
    when,
)

from tamis.functions.json import is_json_object, json_array, json_number, json_string
from tamis.operators.columns import with_columns_once
from tamis.operators.pages import with_parsed_json
from tamis.operators.ranking import keep_first_per_key, with_global_row_number
from tamis.sources.tables import create_literal_df
from tamis.workspace import materialize

ZERO_CELSIUS_IN_KELVIN = 273.15
RATES_SCHEMA = "currency string, per_eur double, fetch_id bigint"


def filter_successful(fetches: DataFrame, *kinds: str) -> DataFrame:
    """Return the HTTP 200 responses of the given collector kinds."""
    return fetches.filter(col("kind").isin(*kinds) & (col("status") == 200))


def get_latest_fetches(fetches: DataFrame, key: str = "url") -> DataFrame:
    """Return the most recently fetched row per key, breaking ties by highest `fetch_id`."""
    return keep_first_per_key(fetches, [key], [desc("fetched_at"), desc("fetch_id")])


def _explode_map_entries(responses: DataFrame, map_col: str) -> DataFrame:
    """Explode a map column into `name, value` rows, keeping the last entry for duplicate keys."""
    keys = map_keys(map_col)
    keys_if_duplicated = when(size(array_distinct(keys)) < size(keys), keys)
    entries = responses.withColumn("repeated", keys_if_duplicated).select(
        "*", posexplode(map_col).alias("entry", "name", "value")
    )
    subsequent_keys = F.slice("repeated", col("entry") + 2, size("repeated"))
    is_last = col("repeated").isNull() | ~array_contains(subsequent_keys, col("name"))
    return entries.filter(is_last).select("fetch_id", "fetched_at", "name", "value")


def get_latest_rates(fetches: DataFrame) -> DataFrame:
    """Return each currency's latest valid rate, in units `per_eur`, with its source `fetch_id`.

    A currency missing from the latest response keeps its previous rate. EUR is always 1.
    """
    schema = "struct<rates: map<string, variant>>"
    entries = _explode_map_entries(
        with_parsed_json(filter_successful(fetches, "rates"), "body", schema, "sent"),
        "sent.rates",
    )
    quotes = with_columns_once(entries, {"per_eur": json_number(col("value"))})
    latest_rates = get_latest_fetches(
        quotes.drop("value").filter("per_eur > 0 AND name != 'EUR'"), "name"
    )
    eur_rate = create_literal_df(
        fetches.sparkSession, [("EUR", 1.0, None)], RATES_SCHEMA
    )
    return eur_rate.union(latest_rates.select("name", "per_eur", "fetch_id"))


def _parse_forecasts(fetches: DataFrame) -> DataFrame:
    """Return one row per weather response and city, with `readings` in payload order."""
    responses = with_parsed_json(
        filter_successful(fetches, "weather"), "body", "map<string, variant>", "cities"
    )
    forecast = col("value")
    return (
        _explode_map_entries(responses, "cities")
        .filter(is_json_object(forecast))
        .select(
            "fetch_id",
            col("name").alias("city"),
            json_string(forecast, "$.metadata.country").alias("country"),
            json_array(forecast, "$.weather_list").alias("readings"),
        )
    )


def get_first_readings(fetches: DataFrame) -> DataFrame:
    """Return each forecast's country and the time and Celsius temperature of its first reading."""
    first_reading = get("readings", 0)
    return _parse_forecasts(fetches).select(
        "fetch_id",
        "city",
        "country",
        json_string(first_reading, "$.dt_txt").alias("reading_time"),
        (json_number(first_reading, "$.main.temp") - ZERO_CELSIUS_IN_KELVIN).alias(
            "temp_c"
        ),
    )


def rank_by_last_reading(fetches: DataFrame) -> DataFrame:
    """Assign each forecast a `position` by its last reading's kelvin temperature, nulls first."""
    last_temp = json_number(try_element_at("readings", lit(-1)), "$.main.temp")
    temperatures = _parse_forecasts(fetches).select(
        "fetch_id", "city", last_temp.alias("last_temp")
    )
    return with_global_row_number(
        materialize(temperatures), ["last_temp", "fetch_id", "city"]
    )
