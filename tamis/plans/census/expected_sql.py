"""DuckDB SQL reference queries for the population reports."""

from tamis.plans.sql_fragments import parse_decimal_sql, dictionary


def _report_sql(basis: str) -> str:
    return f"""
WITH counts AS (
    SELECT dept_code, region_code,
           (sum(value) FILTER (variable = 'Population municipale'))::BIGINT AS pop_municipale,
           (sum(value) FILTER (variable = 'Population totale'))::BIGINT AS pop_totale
    FROM communes WHERE dept_code IS NOT NULL AND region_code IS NOT NULL GROUP BY ALL
)
SELECT dept_code, region_code, nom AS dept_name, pop_municipale, pop_totale,
       100 * pop_municipale / nullif(pop_totale, 0) AS pct_municipale,
       100 * {basis} / nullif(sum({basis}) OVER (PARTITION BY region_code), 0) AS region_share,
       {basis} / nullif({parse_decimal_sql("surf_km2")}, 0) AS density
FROM counts JOIN {dictionary("areas.csv", "code_insee", "nom", "surf_km2")}
  ON dept_code = code_insee
"""


POPULATION_REPORT = _report_sql("pop_totale")
MUNICIPAL_POPULATION_REPORT = _report_sql("pop_municipale")
