"""Parse, filter and label raw listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, coalesce, col, lit, zeroifnull

from tamis.functions.numbers import bucket, dollars, sum_columns, to_count, to_number
from tamis.functions.text import join_fields, tag_list
from tamis.operators.columns import with_columns_once
from tamis.operators.quantiles import exact_quantiles
from tamis.workspace import repartition_small_input

TEXT_COLUMNS = ("name", "summary", "description", "neighborhood_overview")
CATEGORICAL_COLUMNS = ("room_type", "property_type", "neighbourhood")
UNKNOWN_CATEGORY = "unknown"
# Default for each size column when its value is missing.
SIZE_DEFAULTS = {
    "accommodates": 2,
    "bathrooms": 0,
    "guests_included": 0,
    "bedrooms": 0,
    "beds": 0,
}
RATING_COLUMN = "review_scores_rating"
# Aspects scored out of 10, listed in summation order.
REVIEW_ASPECTS = (
    "location",
    "communication",
    "cleanliness",
    "value",
    "checkin",
    "accuracy",
)
ASPECT_SCORE_COLUMNS = [f"review_scores_{aspect}" for aspect in REVIEW_ASPECTS]
# Inclusive upper bounds on `100 - score` for classes 0 to 4; any larger gap is class 5.
CLASS_GAP_THRESHOLDS = (1, 2.5, 5, 10, 25)
N_CLASSES = len(CLASS_GAP_THRESHOLDS) + 1
NIGHTS_PER_WEEK = 7
PRICE_CUTOFF_QUANTILE = 0.95


def fill_missing_categories(listings: DataFrame) -> DataFrame:
    """Replace nulls in the categorical columns with `UNKNOWN_CATEGORY`."""
    return listings.fillna(UNKNOWN_CATEGORY, list(CATEGORICAL_COLUMNS))


def parse_listings(
    listings: DataFrame, text_columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Parse numbers and prices, fill defaults and concatenate text columns. No rows are dropped."""
    size_exprs = {
        name: coalesce(to_count(name), lit(default))
        for name, default in SIZE_DEFAULTS.items()
    }
    filter_column_exprs = {
        **{name: to_number(name) for name in (RATING_COLUMN, *ASPECT_SCORE_COLUMNS)},
        **{name: dollars(name) for name in ("price", "weekly_price")},
        "number_of_reviews": to_count("number_of_reviews"),
    }
    return fill_missing_categories(
        with_columns_once(repartition_small_input(listings), filter_column_exprs)
    ).withColumns(
        {
            **size_exprs,
            "weekly_price": coalesce("weekly_price", NIGHTS_PER_WEEK * col("price")),
            "cleaning_fee": zeroifnull(dollars("cleaning_fee")),
            "amenities": array_join(tag_list("amenities"), ","),
            "text": join_fields(text_columns),
        }
    )


def score_class(score: Column) -> Column:
    """Bucket a score out of 100 into a class from 0 (best) to 5 (worst)."""
    return bucket(100 - score, CLASS_GAP_THRESHOLDS)


def prepare_listings(listings: DataFrame) -> DataFrame:
    """Keep fully scored listings, drop price outliers and add `mean_score` (0-100) and its class.

    Drops listings whose weekly price is non-positive or at or above the exact 95th percentile.
    The percentile is computed before the non-positive prices are removed.
    """
    parsed_df = parse_listings(listings).dropna(
        subset=[RATING_COLUMN, *ASPECT_SCORE_COLUMNS, "weekly_price"]
    )
    scored_df = parsed_df.filter("number_of_reviews != 0")
    price_cutoff = (
        exact_quantiles(scored_df, "weekly_price", {"cut_off": PRICE_CUTOFF_QUANTILE})
        .first()
        .cut_off
    )
    filtered_df = scored_df.filter(
        (col("weekly_price") > 0) & (col("weekly_price") < price_cutoff)
    )
    mean_score = (
        sum_columns([col(RATING_COLUMN) / 10, *map(col, ASPECT_SCORE_COLUMNS)]) * 10 / 7
    )
    labelled_df = filtered_df.withColumn("mean_score", mean_score)
    return labelled_df.withColumn("score_cat", score_class(col("mean_score")))
