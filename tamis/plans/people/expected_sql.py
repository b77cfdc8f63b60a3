"""Reference DuckDB SQL for contact cleaning and validation."""

from tamis.plans.sql_fragments import number

_EMAIL_PATTERN = r"'([\w.-]+)(\+[\w.-]+)?(@[\w.-]+\.\w{2,})'"

_CONTACTS_CTES = rf"""
typed AS (
    SELECT row_no, id, first_name || ' ' || last_name AS full_name,
           regexp_extract(email_address, {_EMAIL_PATTERN}, 1)
             || regexp_extract(email_address, {_EMAIL_PATTERN}, 3) AS email,
           CASE gender WHEN 'Female' THEN 'F' WHEN 'Male' THEN 'M' ELSE gender END AS gender,
           {number("age")} AS age,
           {number("replace(substr(money, 2), ',', '.')")}
             * CASE left(money, 1) WHEN '$' THEN 1.0 WHEN '€' THEN 1.10 END AS money_usd,
           if(regexp_full_match(registration, '\d{{4}}/\d\d/\d\d') AND registration >= '0001',
              try_strptime(registration, '%Y/%m/%d'), NULL) AS registration,
           if(regexp_full_match(last_seen, '\d{{1,11}}'),
              make_timestamp(try_cast(last_seen AS BIGINT) * 1000000), NULL) AS last_seen,
           string_split(address, ', ')[2] AS country,
           phone, {number("lat")} AS lat, {number("lon")} AS lon
    FROM people WHERE first_name IS NOT NULL AND regexp_matches(email_address, {_EMAIL_PATTERN})
), contacts AS (
    SELECT * REPLACE (coalesce(last_seen, registration) AS last_seen) FROM typed
    QUALIFY row_no = min(row_no) OVER (PARTITION BY email)
)"""

PEOPLE_CLEAN = f"WITH {_CONTACTS_CTES} SELECT * EXCLUDE (phone, lat, lon) FROM contacts"

PEOPLE_CONTACT_CHECK = rf"""
WITH {_CONTACTS_CTES}, distances AS (
    SELECT c.row_no, p.place_id, p.country,
           2 * 6371 * asin(least(1, sqrt(
               sin(radians(p.lat - c.lat) / 2) ** 2 + cos(radians(p.lat)) * cos(radians(c.lat))
                 * sin(radians(p.lon - c.lon) / 2) ** 2))) AS km
    FROM contacts c JOIN places p ON p.lat BETWEEN c.lat - 1 AND c.lat + 1
    WHERE abs(c.lat) <= 90 AND abs(c.lon) <= 180 AND abs(p.lat) <= 90 AND abs(p.lon) <= 180
), nearest AS (
    SELECT row_no, country AS located_country FROM distances WHERE km <= 50
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY km, place_id) = 1
)
SELECT row_no, email, phone, regexp_matches(phone, '^0[67]') AS is_mobile,
       last_seen <= TIMESTAMP '2018-11-01' AS inactive, country, located_country,
       coalesce(country = located_country, false) AS country_ok
FROM contacts LEFT JOIN nearest USING (row_no)
WHERE regexp_full_match(phone, '\d{{8,}}')
"""
