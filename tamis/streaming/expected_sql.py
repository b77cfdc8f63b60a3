"""DuckDB reference queries for each stream's final result, computed over the full table."""

from tamis.plans.people.expected_sql import PEOPLE_CLEAN
from tamis.plans.wine.expected_sql import WINE_TABLE_CTES
from tamis.plans.words.expected_sql import WORD_COUNT

WORD_COUNT_STREAM = WORD_COUNT

PEOPLE_UPSERT_STREAM = PEOPLE_CLEAN

CLAIMS_EXCESS_STREAM = """
SELECT ben_res_reg, soi_ann, soi_moi, count(*) AS n_claims,
       sum(prs_dep_mnt) FILTER (isfinite(prs_dep_mnt)) AS excess
FROM health_claims GROUP BY ALL
"""

BUYER_TOTALS_STREAM = f"""
WITH {WINE_TABLE_CTES}
SELECT nb, count(*) AS n_sales, sum(qte)::BIGINT AS bottles, (bottles > 100) IS TRUE AS is_big
FROM vente GROUP BY nb
"""
