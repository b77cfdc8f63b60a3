"""Parse raw contact files, deduplicate by email address and validate the contacts."""

from __future__ import annotations

import datetime
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit

from tamis.functions.contacts import canonical_email, is_mobile, is_phone
from tamis.functions.dates import parse_epoch_seconds, parse_slash_date, is_inactive
from tamis.functions.logic import all_not_null
from tamis.functions.numbers import money_in, to_number
from tamis.functions.text import split_field
from tamis.operators.columns import with_columns_once
from tamis.operators.nearest import with_nearest_place
from tamis.operators.ranking import keep_first_per_key
from tamis.sources.delimited import CsvFormat, read_csv
from tamis.sources.tables import PEOPLE_FIELDS, build_string_schema
from tamis.workspace import repartition_small_input

USD_EXCHANGE_RATES = {"$": 1.0, "€": 1.10}
GENDER_CODES = {"Female": "F", "Male": "M"}
LOCATION_RADIUS_KM = 50.0
CONTACT_COLUMNS = """
    row_no id full_name email gender age money_usd registration last_seen country
""".split()


def read_contact_files(
    spark: SparkSession, path: str, separator: str = ",", encoding: str = "utf-8"
) -> DataFrame:
    """Read contact CSV files with headers into the `people` schema, with `row_no` in file order."""
    header_names = {"email_address": "email address"}
    csv_format = CsvFormat(
        separator, encoding, multiline=True, short_records=True, headings=header_names
    )
    return read_csv(
        spark, path, build_string_schema(PEOPLE_FIELDS), csv_format, row_number="row_no"
    )


def parse_contacts(
    people: DataFrame, exchange_rates: Mapping[str, float] = USD_EXCHANGE_RATES
) -> DataFrame:
    """Parse contact fields, dropping rows with no first name or email. Other columns pass through."""
    registration = parse_slash_date(col("registration"))
    with_name_df = repartition_small_input(people.filter(all_not_null("first_name")))
    with_email_df = with_columns_once(
        with_name_df, {"email": canonical_email("email_address")}
    )
    parsed_df = with_email_df.filter(all_not_null("email")).withColumns(
        {
            "full_name": concat("first_name", lit(" "), "last_name"),
            "age": to_number("age"),
            "money_usd": money_in("money", exchange_rates),
            "registration": registration,
            "last_seen": coalesce(parse_epoch_seconds(col("last_seen")), registration),
            "country": split_field("address", ", ", 1),
        }
    )
    return parsed_df.drop("email_address", "money").replace(
        GENDER_CODES, subset=["gender"]
    )


def clean_contacts(
    people: DataFrame, exchange_rates: Mapping[str, float] = USD_EXCHANGE_RATES
) -> DataFrame:
    """Parse contacts and deduplicate by canonical email, keeping the first row in file order."""
    return keep_first_per_key(
        parse_contacts(people, exchange_rates), ["email"], ["row_no"]
    )


def validate_contacts(
    contacts: DataFrame, places: DataFrame, as_of: datetime.date
) -> DataFrame:
    """Keep cleaned contacts with a valid phone and add `is_mobile`, `inactive` and `country_ok`.

    The source `inactive` flag is unreliable and is overwritten. `located_country` is the country
    of the nearest place, and `country_ok` indicates whether it matches the address country.
    """
    valid_phone_df = contacts.filter(is_phone("phone")).withColumns(
        {
            "is_mobile": is_mobile("phone"),
            "inactive": is_inactive(col("last_seen"), as_of),
            "lat": to_number("lat"),
            "lon": to_number("lon"),
        }
    )
    # Cleaned contacts are already partitioned by email, so using it as the key saves a shuffle.
    geolocated_df = with_nearest_place(
        valid_phone_df,
        "email",
        places,
        "country",
        "located_country",
        LOCATION_RADIUS_KM,
    )
    country_matches = col("located_country") == col("country")
    return geolocated_df.withColumn("country_ok", coalesce(country_matches, lit(False)))
