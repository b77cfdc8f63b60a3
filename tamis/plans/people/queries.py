"""Contact queries over the `people` and `places` tables."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from tamis.plans.people.contacts import (
    CONTACT_COLUMNS,
    validate_contacts,
    clean_contacts,
)
from tamis.sources.tables import read_table

AS_OF = datetime.date(2019, 11, 1)
CHECK_COLUMNS = (
    "row_no email phone is_mobile inactive country located_country country_ok".split()
)


def people_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed contacts deduplicated by canonical email, with amounts converted to USD."""
    return clean_contacts(read_table(spark, data_dir, "people")).select(
        *CONTACT_COLUMNS
    )


def people_contact_check(
    spark: SparkSession, data_dir: str, as_of: datetime.date = AS_OF
) -> DataFrame:
    """Return contacts that have a valid phone number, with inactivity and country match flags."""
    contacts = clean_contacts(read_table(spark, data_dir, "people"))
    places = read_table(spark, data_dir, "places")
    return validate_contacts(contacts, places, as_of).select(*CHECK_COLUMNS)
