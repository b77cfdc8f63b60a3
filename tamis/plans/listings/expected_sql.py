"""Reference DuckDB SQL for listing preparation, features and baseline metrics."""

from tamis.plans.sql_fragments import lookup_subquery, number

_CATEGORICAL_COLUMNS = ("room_type", "property_type", "neighbourhood")
_SIZE_DEFAULTS = {
    "accommodates": 2,
    "bathrooms": 0,
    "guests_included": 0,
    "bedrooms": 0,
    "beds": 0,
}
_REVIEW_ASPECTS = (
    "location",
    "communication",
    "cleanliness",
    "value",
    "checkin",
    "accuracy",
)
_TEXT_EXPR = "concat(name, ' ', summary, ' ', description, ' ', neighborhood_overview)"


def _parse_money_sql(column: str) -> str:
    return number(f"translate({column}, '$,', '')")


def _parse_size_sql(column: str) -> str:
    return f"coalesce(trunc({number(column)}), {_SIZE_DEFAULTS[column]})::BIGINT AS {column}"


def _score_class_sql(score: str) -> str:
    thresholds = enumerate((1, 2.5, 5, 10, 25))
    return f"CASE {' '.join(f'WHEN 100 - {score} <= {x} THEN {n}' for n, x in thresholds)} ELSE 5 END"


_TYPED_CTE = f"""
typed AS (
    SELECT id, {_TEXT_EXPR} AS text,
           {", ".join(f"coalesce({name}, 'unknown') AS {name}" for name in _CATEGORICAL_COLUMNS)},
           coalesce(array_to_string(regexp_extract_all(translate(amenities, '{{}}|"', ''), '[^,]+'),
                                    ','), '') AS amenities,
           {", ".join(map(_parse_size_sql, _SIZE_DEFAULTS))},
           {_parse_money_sql("price")} AS price,
           coalesce({_parse_money_sql("weekly_price")}, 7 * {_parse_money_sql("price")}) AS weekly_price,
           coalesce({_parse_money_sql("cleaning_fee")}, 0) AS cleaning_fee,
           {number("review_scores_rating")} AS rating,
           (rating / 10 + {" + ".join(number(f"review_scores_{a}") for a in _REVIEW_ASPECTS)}) * 10 / 7
             AS mean_score,
           trunc({number("number_of_reviews")}) AS n_reviews,
           review_scores_rating IS NOT NULL AS is_rated
    FROM listings
)"""

_PREPARED_CTES = f"""{_TYPED_CTE},
scored AS (FROM typed WHERE mean_score IS NOT NULL AND weekly_price IS NOT NULL AND n_reviews <> 0),
prepared AS (
    SELECT *, {_score_class_sql("mean_score")} AS score_cat FROM scored
    WHERE weekly_price > 0 AND weekly_price < (
        SELECT list_sort(list(weekly_price))[(95 * count(*) + 99) // 100] FROM scored)
)"""


def _tfidf_ctes(table: str) -> str:
    return rf"""
term_counts AS (
    SELECT id, term, count(*) AS tf
    FROM (SELECT id, unnest(regexp_extract_all(lower(text), '[\pL\pM\p{{Nd}}_]+')) AS term
          FROM {table})
    ANTI JOIN {lookup_subquery("stop_words.csv", "lang", "term")} USING (term) GROUP BY ALL
), vocabulary AS (
    SELECT (row_number() OVER (ORDER BY n DESC, term) - 1)::INT AS term_index, *,
           ln(((SELECT count(*) FROM {table}) + 1) / (doc_freq + 1)) AS idf
    FROM (SELECT term, sum(tf)::BIGINT AS n, count(*) AS doc_freq FROM term_counts GROUP BY term)
    QUALIFY term_index < 200
), weights AS (
    SELECT id, term, term_index, tf, tf * idf AS tfidf FROM term_counts JOIN vocabulary USING (term)
)"""


def _amenity_ctes(table: str) -> str:
    return f"""
tags AS (
    SELECT id, tag, (dense_rank() OVER (ORDER BY tag) - 1)::INT AS tag_index, count(*) AS n
    FROM (SELECT id, unnest(string_split(amenities, ',')) AS tag FROM {table})
    WHERE tag <> '' GROUP BY id, tag
)"""


def _category_encoding_ctes(table: str, fit_condition: str) -> str:
    return f"""
labels AS (
    UNPIVOT (SELECT id, is_rated, {", ".join(_CATEGORICAL_COLUMNS)} FROM {table})
    ON {", ".join(_CATEGORICAL_COLUMNS)} INTO NAME feature VALUE label
), codes AS (
    SELECT feature, label,
           (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, label) - 1)::INT
             AS hot_index,
           (count(*) OVER (PARTITION BY feature))::INT AS vector_size
    FROM labels WHERE {fit_condition} GROUP BY feature, label
)"""


LISTINGS_PREPARE = f"WITH {_PREPARED_CTES} SELECT * EXCLUDE (rating, n_reviews, is_rated) FROM prepared"

LISTING_TERMS = f"WITH {_TYPED_CTE}, {_tfidf_ctes('typed')} FROM vocabulary"

LISTING_TFIDF = f"WITH {_TYPED_CTE}, {_tfidf_ctes('typed')} FROM weights"

AMENITY_VECTORS = f"WITH {_TYPED_CTE}, {_amenity_ctes('typed')} FROM tags"

CATEGORY_ENCODING = f"""
WITH {_TYPED_CTE}, {_category_encoding_ctes("typed", "is_rated")}
SELECT id, codes.* FROM labels JOIN codes USING (feature, label)
QUALIFY count(*) OVER (PARTITION BY id) = 3
"""

LISTING_FEATURE_VECTORS = f"""
WITH {_PREPARED_CTES}, {_tfidf_ctes("prepared")}, {_amenity_ctes("prepared")}, {_category_encoding_ctes("prepared", "true")},
entries AS (
    SELECT id, 0 AS block, term_index AS place, tfidf AS value FROM weights
    UNION ALL SELECT id, list_position({list(_CATEGORICAL_COLUMNS)}, feature), hot_index, 1
              FROM labels JOIN codes USING (feature, label)
    UNION ALL SELECT id, 4, tag_index, n FROM tags
    UNION ALL SELECT id, 5, unnest(range(7)),
                     unnest([{", ".join(_SIZE_DEFAULTS)}, weekly_price, cleaning_fee]) FROM prepared
), indexed AS (
    SELECT id, (dense_rank() OVER (ORDER BY block, place) - 1)::INT AS feature_index, value
    FROM entries
)
SELECT *, max(feature_index) OVER () + 1 AS vector_size FROM indexed QUALIFY value <> 0
"""

WEEKLY_PRICE_RMSE = f"""
SELECT coalesce(room_type, 'unknown') AS room_type, count(*) AS n, sqrt(avg(miss * miss)) AS rmse
FROM (SELECT room_type, {_parse_money_sql("weekly_price")} - 7 * {_parse_money_sql("price")} AS miss FROM listings)
WHERE miss IS NOT NULL GROUP BY 1
"""

_RULE_PREDICTIONS = f"(SELECT score_cat AS label, {_score_class_sql('rating')} AS prediction FROM prepared)"

SCORE_CONFUSION_MATRIX = f"WITH {_PREPARED_CTES} SELECT *, count(*) AS n FROM {_RULE_PREDICTIONS} GROUP BY ALL"

SCORE_CLASS_METRICS = f"""
WITH {_PREPARED_CTES}, guesses AS {_RULE_PREDICTIONS}, per_listing AS (
    SELECT coalesce(avg_hit, 0) AS p, avg((label = prediction)::INT) OVER (PARTITION BY label) AS r
    FROM guesses LEFT JOIN (SELECT prediction AS said, avg((label = prediction)::INT) AS avg_hit
                            FROM guesses GROUP BY prediction) ON said = label
)
SELECT count(*) AS n, avg(p) AS weighted_precision, avg(r) AS weighted_recall,
       avg(if(p + r > 0, 2 * p * r / (p + r), 0)) AS weighted_f1
FROM per_listing
"""
