"""Reference DuckDB SQL for seller geolocation and product cleaning."""

from tamis.plans.sql_fragments import parse_decimal_sql, dictionary
from tamis.plans.web.expected_sql import EXCHANGE_RATES

IP_CURRENCY_LOOKUP = rf"""
WITH dotted AS (
    SELECT row_no, if(regexp_full_match(trim(ip_address, ' '), '\d{{1,3}}(\.\d{{1,3}}){{3}}'),
                      try_cast(string_split(trim(ip_address, ' '), '.') AS BIGINT[]), NULL) AS o
    FROM products
), numbered AS (
    SELECT row_no, if(list_max(o) <= 255,
                      ((o[1] * 256 + o[2]) * 256 + o[3]) * 256 + o[4], NULL) AS ip_number
    FROM dotted
), blocks AS (
    SELECT place_id, country_code, unnest(ip_blocks, recursive := true) FROM places
), located AS (
    SELECT row_no, ip_number, country_code
    FROM numbered LEFT JOIN blocks ON ip_number BETWEEN ip_start AND ip_end
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY ip_end - ip_start, place_id) = 1
)
SELECT located.*, nullif(string_split(codes, ',')[1], '') AS currency
FROM located LEFT JOIN {dictionary("currencies.csv", "country_code", "codes")} USING (country_code)
"""

PRODUCTS_CLEAN = rf"""
WITH cut AS (
    SELECT row_no, product, regexp_extract(trim(price, ' '), '^[^ ]*') AS amount,
           coalesce(nullif(regexp_extract(trim(price, ' '), '(?s)^[^ ]* +(.*)', 1), ''),
                    sellers.currency) AS currency,
           regexp_extract_all(translate(lower(infos), ',:', ''), '[^ \t-\r]+') AS words
    FROM products JOIN ({IP_CURRENCY_LOOKUP}) sellers USING (row_no)
)
SELECT row_no, product, currency, {parse_decimal_sql("amount")} / per_eur AS price_eur,
       coalesce(array_to_string(list_sort(list_distinct(
           [w FOR w IN words IF w NOT IN ('and', 'may', 'contains', 'contain', 'ingredients')]
       )), ' '), '') AS ingredients
FROM cut LEFT JOIN ({EXCHANGE_RATES}) USING (currency)
WHERE currency IS NOT NULL
"""
