"""Doctor counts and fees normalized by the population of each reporting region."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, trim, when

from tamis.functions import numbers
from tamis.functions.numbers import rate
from tamis.functions.text import clean_label, remove_characters
from tamis.operators.columns import with_columns_once
from tamis.operators.joins import map_codes_to_labels
from tamis.operators.reshaping import (
    roll_up_members,
    union_by_name,
    union_with_source_label,
    with_subtotals,
)
from tamis.operators.statistics import with_linear_fit
from tamis.plans.health.claims import EXCESS_FEE_COLUMN, region_codes
from tamis.sources.lookups import (
    Sheet,
    get_first_record_per_key,
    parse_lookup_file,
    read_lookup_source,
)
from tamis.workspace import SizedDataFrame, measure

PER_INHABITANTS = 100_000
AGE_GROUPS = ["age_0_19", "age_20_39", "age_40_59", "age_60_74", "age_75_up"]
DOCTOR_CATEGORIES = [
    "generalists",
    "specialists",
    "surgeons",
    "psychiatrists",
    "paediatricians",
]
FEE_AMOUNTS = ["base_fees", "excess_fees", "travel_fees", "total_fees"]
# Maps each fee sheet to the label used for its regional subtotals.
SUBTOTAL_LABELS = {"general": "Total Généralistes", "special": "Total Spécialistes"}
FEE_MEASURES = """
    population headcount excess_fees total_fees excess_per_100k excess_per_doctor doctors_per_100k
""".split()
# Integers with up to this many digits cannot overflow a bigint.
_MAX_COUNT_DIGITS = 18


def read_regional_counts(
    spark: SparkSession, sources: Mapping[str, Sheet]
) -> DataFrame:
    """Read the population and doctor files in long format, one row per input line and `measure`.

    No lines are dropped. `raw_value` is the original field; `value` is the parsed count or null.
    """

    def read_unpivoted(file_name: str) -> DataFrame:
        wide_df = read_lookup_source(spark, file_name, sources[file_name])
        return wide_df.unpivot("region", None, "measure", "raw_value")

    fits_bigint = (
        length(remove_characters("raw_value", numbers.THOUSANDS_SPACES))
        <= _MAX_COUNT_DIGITS
    )
    long_df = union_with_source_label(
        "file_name", {file_name: read_unpivoted(file_name) for file_name in sources}
    )
    return long_df.withColumn(
        "value", when(fits_bigint, numbers.spaced_count("raw_value"))
    )


def _load_region_mapping(lookup_lines: DataFrame) -> SizedDataFrame:
    """Load the mapping from alternate spellings and pre-merger regions to reporting regions."""
    return measure(
        get_first_record_per_key(
            parse_lookup_file(lookup_lines, "region_names.csv"), "name", "region"
        )
    )


def _population_by_region(
    lookup_lines: DataFrame, region_mapping: SizedDataFrame
) -> DataFrame:
    """Sum `population` by reporting region, skipping rows with any missing count."""
    total = numbers.sum_columns([numbers.spaced_count(group) for group in AGE_GROUPS])
    population_df = parse_lookup_file(lookup_lines, "population.csv").select(
        "region", total.alias("population")
    )
    return roll_up_members(
        population_df.dropna(), "region", region_mapping, ["population"]
    )


def _parse_doctor_lines(lookup_lines: DataFrame) -> DataFrame:
    count_cols = [numbers.spaced_count(name).alias(name) for name in DOCTOR_CATEGORIES]
    doctors_df = parse_lookup_file(lookup_lines, "doctors.csv").dropna(
        subset=["region"]
    )
    return doctors_df.select("region", *count_cols)


def doctor_density(lookup_lines: DataFrame) -> DataFrame:
    """Compute doctors per 100,000 inhabitants by category for each region with population data."""
    region_mapping = _load_region_mapping(lookup_lines)
    doctors_df = roll_up_members(
        _parse_doctor_lines(lookup_lines), "region", region_mapping, DOCTOR_CATEGORIES
    )
    wide_df = _population_by_region(lookup_lines, region_mapping).join(
        doctors_df, "region", "left"
    )
    return wide_df.unpivot(
        ["region", "population"], DOCTOR_CATEGORIES, "category", "doctors"
    ).select(
        "region",
        "category",
        "population",
        "doctors",
        rate("doctors", "population", PER_INHABITANTS).alias("per_100k"),
    )


def density_and_excess(claims: DataFrame, lookup_lines: DataFrame) -> DataFrame:
    """Compute doctors and excess fees per 100,000 inhabitants by region, with a linear fit.

    Claims are aggregated by code before any join, so raw rows are scanned once and never shuffled.
    """
    claims_by_code = claims.groupBy(col("ben_res_reg").alias("code"))
    excess_df = (
        claims_by_code.agg(
            F.sum(numbers.finite_or_null(EXCESS_FEE_COLUMN)).alias("excess")
        )
        .join(region_codes(lookup_lines), "code")
        .groupBy("region")
        .agg(F.sum("excess").alias("excess"))
        .dropna()
    )
    region_mapping = _load_region_mapping(lookup_lines)
    doctor_count = (col("generalists") + col("specialists")).alias("doctors")
    counts_df = (
        _parse_doctor_lines(lookup_lines).select("region", doctor_count).dropna()
    )
    doctors_df = roll_up_members(counts_df, "region", region_mapping, ["doctors"])
    population_df = _population_by_region(lookup_lines, region_mapping).filter(
        "population > 0"
    )
    rates_df = (
        population_df.join(doctors_df, "region")
        .join(excess_df, "region")
        .select(
            "region",
            "population",
            "excess",
            rate("doctors", "population", PER_INHABITANTS).alias("doctors_per_100k"),
            rate("excess", "population", PER_INHABITANTS).alias("excess_per_100k"),
        )
    )
    return with_linear_fit(rates_df, "doctors_per_100k", "excess_per_100k")


def _parse_fee_lines(lookup_lines: DataFrame, sheet: str) -> DataFrame:
    """Parse a fee sheet's complete rows, dropping its `TOTAL` rows to avoid double counting."""
    column_exprs = {
        "sheet": lit(sheet),
        "region": clean_label("region"),
        "speciality": clean_label("speciality"),
        "headcount": numbers.parse_integer(trim("headcount")),
        **{name: numbers.to_number(name) for name in FEE_AMOUNTS},
    }
    fees_df = with_columns_once(
        parse_lookup_file(lookup_lines, f"fees_{sheet}.csv"), column_exprs
    )
    for label in map(col, ("region", "speciality")):
        fees_df = fees_df.filter((label != "") & ~label.contains("TOTAL"))
    return fees_df.dropna().filter("headcount > 0")


def fees_by_region(lookup_lines: DataFrame) -> DataFrame:
    """Sum fees and doctors by sheet, region and speciality, with subtotals per sheet and region."""
    region_mapping = _load_region_mapping(lookup_lines)
    fees_df = union_by_name(
        _parse_fee_lines(lookup_lines, sheet) for sheet in SUBTOTAL_LABELS
    )
    mapped_df = map_codes_to_labels(
        fees_df, ["region"], region_mapping, unlisted="keep"
    )
    label_exprs = [
        when(col("sheet") == sheet, label) for sheet, label in SUBTOTAL_LABELS.items()
    ]
    sum_cols = ["headcount", "excess_fees", "total_fees"]
    totals_df = with_subtotals(
        mapped_df, ["sheet", "region"], "speciality", sum_cols, coalesce(*label_exprs)
    )
    return totals_df.join(
        _population_by_region(lookup_lines, region_mapping).filter("population > 0"),
        "region",
    ).select(
        "sheet",
        "region",
        "speciality",
        "is_subtotal",
        "population",
        *sum_cols,
        rate("excess_fees", "population", PER_INHABITANTS).alias("excess_per_100k"),
        rate("excess_fees", "headcount").alias("excess_per_doctor"),
        rate("headcount", "population", PER_INHABITANTS).alias("doctors_per_100k"),
    )
