"""DuckDB reference SQL for the JSON response jobs. The HTML jobs have no SQL equivalent."""

_NUMERIC_JSON_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def _json_entries_sql(kind: str, path: str) -> str:
    """Build a subquery of the entries of the JSON object at `path` in valid responses.

    For duplicate keys, only the last entry is kept.
    """
    return f"""
(SELECT fetch_id, fetched_at, m.key, m.value, m.type
 FROM (SELECT *, if(json_valid(body), body, 'null')::JSON -> '{path}' AS found
       FROM web_fetches WHERE kind = '{kind}' AND status = 200), json_each(found) m
 WHERE json_type(found) = 'OBJECT'
 QUALIFY m.id = max(m.id) OVER (PARTITION BY fetch_id, m.key))"""


def _temperature_sql(index: str) -> str:
    path = f"'$.weather_list[{index}].main.temp'"
    return f"if(json_type(value, {path}) IN {_NUMERIC_JSON_TYPES}, try_cast(value ->> {path} AS DOUBLE), NULL)"


EXCHANGE_RATES = f"""
SELECT key AS currency, try_cast(value AS DOUBLE) AS per_eur, fetch_id
FROM {_json_entries_sql("rates", "$.rates")}
WHERE type IN {_NUMERIC_JSON_TYPES} AND per_eur > 0 AND key <> 'EUR'
QUALIFY row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC, fetch_id DESC) = 1
UNION ALL SELECT 'EUR', 1, NULL
"""

WEATHER_FIRST_READINGS = f"""
SELECT fetch_id, key AS city, value ->> '$.metadata.country' AS country,
       value ->> '$.weather_list[0].dt_txt' AS reading_time, {_temperature_sql("0")} - 273.15 AS temp_c
FROM {_json_entries_sql("weather", "$")} WHERE type = 'OBJECT'
"""

FORECASTS_BY_LAST_READING = f"""
SELECT *, row_number() OVER (ORDER BY last_temp NULLS FIRST, fetch_id, city) AS position
FROM (SELECT fetch_id, key AS city, {_temperature_sql("#-1")} AS last_temp
      FROM {_json_entries_sql("weather", "$")} WHERE type = 'OBJECT')
"""
