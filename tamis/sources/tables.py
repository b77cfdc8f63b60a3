"""Schemas and I/O for the raw Parquet tables, stored in one directory as `NAME.parquet`."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def build_string_schema(names: str | Sequence[str]) -> str:
    """Build an all-string DDL schema from a list or whitespace-separated string of column names."""
    names = names.split() if isinstance(names, str) else names
    return ", ".join(f"`{name}` string" for name in names)


PEOPLE_FIELDS = """
    id first_name last_name email_address gender age money lon lat phone registration inactive
    last_seen address preference
""".split()
PRODUCT_FIELDS = ["product", "price", "ip_address", "infos"]
LISTING_FIELDS = """
    last_scraped name summary space description neighborhood_overview neighbourhood latitude
    longitude property_type room_type accommodates bathrooms bedrooms beds amenities price
    weekly_price cleaning_fee guests_included number_of_reviews review_scores_rating
    review_scores_accuracy review_scores_cleanliness review_scores_checkin
    review_scores_communication review_scores_location review_scores_value
""".split()

SCHEMAS = {
    "communes": """
        commune_id bigint, commune string, dept_code string, region_code string, variable string,
        value bigint""",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "friendships": "user_from bigint, user_to bigint, since date",
    "health_claims": """
        flx_ann_moi int, soi_ann int, soi_moi int, ben_res_reg int, org_cle_reg int,
        exe_ins_reg int, pre_ins_reg int, ete_reg_cod int, etp_reg_cod int, age_ben_snds int,
        ben_sex_cod int, prs_nat int, pse_spe_snds int, prs_act_qte int, prs_rem_tau int,
        prs_pai_mnt double, prs_rem_bse double, prs_rem_mnt double, prs_dep_mnt double""",
    "listings": f"id bigint, host_id bigint, {build_string_schema(LISTING_FIELDS)}",
    "lookup_lines": "file_name string, line_no bigint, line string",
    "people": f"row_no bigint, {build_string_schema(PEOPLE_FIELDS)}",
    "places": """
        place_id bigint, name string, country_code string, country string, lat double, lon double,
        population bigint, ip_blocks array<struct<ip_start: bigint, ip_end: bigint>>""",
    "posts": """
        id bigint, post_date date, text string, attachement string, likes int, user_id bigint,
        parent_id bigint""",
    "products": f"row_no bigint, {build_string_schema(PRODUCT_FIELDS)}",
    "web_fetches": """
        fetch_id bigint, url string, kind string, fetched_at timestamp_ntz, status int,
        body string""",
    "wine_harvests": """
        nv bigint, cru string, degre double, mill int, qte bigint, np bigint, nom string,
        prenom string, region string""",
    "wine_purchases": """
        nv bigint, cru string, degre double, mill int, dates date, lieu string, qte bigint,
        nb bigint, nom string, prenom string, type string, region string""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table from a single Parquet file or a directory of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def write_table(df: DataFrame, data_dir: str, name: str) -> None:
    """Write a DataFrame as a new raw table. Fails if the table already exists."""
    df.write.parquet(f"{data_dir}/{name}.parquet")


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, with a size known to the query planner."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
