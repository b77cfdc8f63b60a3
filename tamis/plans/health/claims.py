"""Ingestion of coded reimbursement claims and aggregation of their excess fees."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, log, struct, trim, when
from pyspark.sql.types import StructType

from tamis.functions.logic import all_not_null
from tamis.functions.numbers import finite_or_null, parse_integer
from tamis.operators.joins import map_codes_to_labels
from tamis.operators.reshaping import pivot_sum
from tamis.sources.delimited import MISSHAPEN, CsvFormat, read_csv, read_fields
from tamis.sources.lookups import get_first_record_per_key, parse_lookup_file
from tamis.sources.tables import SCHEMAS
from tamis.sources.text import FILE_ORDER_COLUMNS
from tamis.sources.warehouse import Warehouse
from tamis.workspace import run_in_parallel, materialize

# Region codes for the patient's residence, payer, provider, prescriber, and the last two's sites.
REGION_COLUMNS = (
    "ben_res_reg org_cle_reg exe_ins_reg pre_ins_reg ete_reg_cod etp_reg_cod".split()
)
# Each age band is identified by its lower bound; 99 means the age is unknown.
AGE_BANDS = (0, 20, 30, 40, 50, 60, 70, 80, 99)
EXCESS_FEE_COLUMN = "prs_dep_mnt"
CARE_MONTH_KEY = ["ben_res_reg", "soi_ann", "soi_moi"]
ACCEPTED_TABLE = "claims"
QUARANTINE_TABLE = "claims_quarantine"


def read_claim_files(
    spark: SparkSession, path: str, encoding: str = "cp1252"
) -> DataFrame:
    """Read semicolon-delimited files with headers as `health_claims`, failing on malformed rows."""
    return read_csv(spark, path, SCHEMAS["health_claims"], CsvFormat(";", encoding))


def read_claim_lines(
    spark: SparkSession, path: str, encoding: str = "cp1252"
) -> DataFrame:
    """Read claim files with all fields as strings, so `ingest_claims` can quarantine bad rows."""
    field_names = StructType.fromDDL(SCHEMAS["health_claims"]).names
    return read_fields(spark, path, field_names, CsvFormat(";", encoding)).drop(
        *FILE_ORDER_COLUMNS
    )


def region_codes(lookup_lines_df: DataFrame) -> DataFrame:
    """Return the lookup table that maps each integer `code` to its reporting `region`."""
    code = parse_integer(trim("code"), "int").alias("code")
    return get_first_record_per_key(
        parse_lookup_file(lookup_lines_df, "region_codes.csv"), code, "region"
    ).dropna()


def get_readable_column_names(
    lookup_lines_df: DataFrame, columns: list[str]
) -> dict[str, str]:
    """Map each of `columns` found in the data dictionary to its human-readable name."""
    entries_df = parse_lookup_file(lookup_lines_df, "claim_columns.csv").filter(
        col("code").isin(columns)
    )
    return dict(
        get_first_record_per_key(entries_df, "code", "label").dropna().collect()
    )


def decode_claims(claims_df: DataFrame, region_codes_df: DataFrame) -> DataFrame:
    """Cast raw or typed claims to the schema and map their six region codes to names.

    Claims that fail validation get a `reason` and retain their original values in the `raw` struct.
    """
    schema = StructType.fromDDL(SCHEMAS["health_claims"])
    typed_cols = [col(field.name).try_cast(field.dataType) for field in schema]
    decoded_df = map_codes_to_labels(
        claims_df.select(struct("*").alias("raw"), *typed_cols),
        REGION_COLUMNS,
        region_codes_df,
    )
    raw, error_conditions = col("raw"), {}
    if MISSHAPEN in claims_df.columns:
        error_conditions["wrong number of fields"] = raw[MISSHAPEN].isNotNull()
    for field in schema:
        raw_value = raw[field.name]
        cast_failed = (
            raw_value.isNotNull() & raw_value.try_cast(field.dataType).isNull()
        )
        error_conditions[f"unreadable {field.name}"] = cast_failed
    error_conditions |= {
        f"unknown region in {name}": col(name).isNull() for name in REGION_COLUMNS
    }
    reason = coalesce(
        *(when(condition, message) for message, condition in error_conditions.items())
    )
    return decoded_df.withColumn("reason", reason).withColumn(
        "raw", when(all_not_null("reason"), raw)
    )


def ingest_claims(
    claims_df: DataFrame, lookup_lines_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write claims that pass `decode_claims` with readable column names and quarantine the rest.

    Quarantined rows keep their original values plus a `reason`, so they can be corrected, or
    reprocessed once their codes are added to the lookup table. Returns all decoded claims with
    an `accepted` flag.
    """
    decoded_df = materialize(decode_claims(claims_df, region_codes(lookup_lines_df)))
    columns = decoded_df.drop("raw", "reason").columns
    readable_names = get_readable_column_names(lookup_lines_df, columns)
    renamed_cols = [col(name).alias(readable_names.get(name, name)) for name in columns]
    is_accepted = col("reason").isNull()
    tables = {
        ACCEPTED_TABLE: decoded_df.filter(is_accepted).select(renamed_cols),
        QUARANTINE_TABLE: decoded_df.filter(~is_accepted).select("raw.*", "reason"),
    }
    run_in_parallel(
        claims_df.sparkSession,
        lambda table_name: warehouse.store(table_name, tables[table_name]),
        tables,
    )
    return decoded_df.select(*columns, is_accepted.alias("accepted"))


def excess_by_care_month(claims_df: DataFrame) -> DataFrame:
    """Count claims and sum finite excess fees by region of residence and month of care."""
    return claims_df.groupBy(*CARE_MONTH_KEY).agg(
        count("*").alias("n_claims"),
        F.sum(finite_or_null(EXCESS_FEE_COLUMN)).alias("excess"),
    )


def excess_by_age(claims_df: DataFrame) -> DataFrame:
    """Sum excess fees by region of residence and sex, with one `age_*` column per age band."""
    keys = ["ben_res_reg", "ben_sex_cod"]
    aliases = {band: f"age_{band}" for band in AGE_BANDS}
    return pivot_sum(
        claims_df.filter(all_not_null(*keys)),
        keys,
        "age_ben_snds",
        finite_or_null(EXCESS_FEE_COLUMN),
        aliases,
    )


def filter_overbilled(claims_df: DataFrame) -> DataFrame:
    """Return claims with a positive excess fee, excluding zero amounts and reversals."""
    return claims_df.filter(col(EXCESS_FEE_COLUMN) > 0)


def log_excess_fee() -> Column:
    """Return the natural log of the excess fee for plotting, as fees span orders of magnitude."""
    return log(EXCESS_FEE_COLUMN)
