"""Reports built from the `health_claims` table and the regional lookup files in `lookup_lines`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import log

from tamis.operators import statistics
from tamis.plans.health import claims, regions
from tamis.plans.health.claims import EXCESS_FEE_COLUMN, REGION_COLUMNS
from tamis.sources.tables import read_table
from tamis.sources.warehouse import Warehouse
from tamis.workspace import repartition_small_input

CLAIM_AMOUNTS = ["prs_pai_mnt", "prs_rem_bse", "prs_rem_mnt", "prs_dep_mnt"]
CLAIM_MEASURES = ["prs_act_qte", "prs_rem_tau", *CLAIM_AMOUNTS]
EXCESS_FEE_PERCENTILES = {"q50": 0.5, "q95": 0.95}


def _read_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "health_claims")


def _read_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lookup_lines")


def claims_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and quarantined claims, and return all claims with their decoded regions."""
    warehouse = Warehouse.scratch(spark, "health")
    decoded_df = claims.ingest_claims(
        _read_claims(spark, data_dir), _read_lookups(spark, data_dir), warehouse
    )
    return decoded_df.select(
        "flx_ann_moi", "prs_nat", EXCESS_FEE_COLUMN, *REGION_COLUMNS, "accepted"
    )


def density_vs_overbilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare doctors per capita with excess fees across regions."""
    return regions.density_and_excess(
        _read_claims(spark, data_dir), _read_lookups(spark, data_dir)
    )


def fees_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return excess fees and doctor counts by region and speciality, with regional subtotals."""
    return regions.fees_by_region(_read_lookups(spark, data_dir))


def fee_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between the measures in `fees_report`."""
    return statistics.compute_correlations(
        fees_report(spark, data_dir), regions.FEE_MEASURES
    )


def doctor_density_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return doctors per 100,000 inhabitants, with one row per region and category."""
    return regions.doctor_density(_read_lookups(spark, data_dir))


def excess_by_age_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return excess fees by region and sex, pivoted by age band."""
    return claims.excess_by_age(_read_claims(spark, data_dir))


def excess_fee_histogram(
    spark: SparkSession, data_dir: str, num_bins: int = 20
) -> DataFrame:
    """Compute a histogram of log-transformed excess fees."""
    overbilled_df = claims.filter_overbilled(_read_claims(spark, data_dir))
    return statistics.histogram(overbilled_df, claims.log_excess_fee(), num_bins)


def claim_histograms_by_region(
    spark: SparkSession, data_dir: str, num_bins: int = 20
) -> DataFrame:
    """Compute a histogram of each log-transformed amount column per region of residence."""
    amounts_df = _read_claims(spark, data_dir).unpivot(
        "ben_res_reg", CLAIM_AMOUNTS, "measure", "amount"
    )
    keys = ["ben_res_reg", "measure"]
    return statistics.histogram(
        amounts_df.filter("amount > 0"), log("amount"), num_bins, keys
    )


def excess_fee_density(
    spark: SparkSession, data_dir: str, num_points: int = 100
) -> DataFrame:
    """Compute a kernel density estimate of log-transformed excess fees."""
    overbilled_df = claims.filter_overbilled(_read_claims(spark, data_dir))
    return statistics.kernel_density(overbilled_df, claims.log_excess_fee(), num_points)


def claim_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between claim quantities and amounts."""
    return statistics.compute_correlations(
        repartition_small_input(_read_claims(spark, data_dir)), CLAIM_MEASURES
    )


def claim_line_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of excess fee on reimbursement base for each service type."""
    return statistics.fit_linear_regression(
        _read_claims(spark, data_dir), "prs_rem_bse", EXCESS_FEE_COLUMN, ["prs_nat"]
    )
