"""DuckDB reference SQL for the wine jobs."""

_IS_SALE = (
    "nv IS NOT NULL AND nb IS NOT NULL AND dates IS NOT NULL AND lieu IS NOT NULL"
)

WINE_TABLE_CTES = f"""
vin AS (SELECT DISTINCT nv, cru, degre, mill FROM wine_harvests WHERE nv IS NOT NULL),
producteur AS (SELECT DISTINCT np, nom, prenom, region FROM wine_harvests WHERE np IS NOT NULL),
production AS (SELECT nv, np, qte FROM wine_harvests
               WHERE nv IS NOT NULL AND np IS NOT NULL AND qte IS NOT NULL),
client AS (SELECT DISTINCT nb, nom, prenom, type FROM wine_purchases WHERE nb IS NOT NULL),
lieu_region AS (SELECT DISTINCT lieu, region FROM wine_purchases WHERE lieu IS NOT NULL),
vente AS (SELECT nv, nb, dates, lieu, qte FROM wine_purchases WHERE {_IS_SALE})"""

_TABLE_NAMES = ("vin", "producteur", "production", "client", "lieu_region", "vente")
_PROMOTED_CLIENTS = """
SELECT nb, nom, prenom,
       if(nb IN (SELECT nb FROM vente GROUP BY nb HAVING sum(qte) > 100), 'gros', type) AS type
FROM client"""
_SELECT_CLIENTS_WHERE = (
    f"WITH {WINE_TABLE_CTES} SELECT DISTINCT nb, nom, prenom FROM client c WHERE"
)
_CLIENT_PURCHASES_SUBQUERY = (
    "SELECT 1 FROM vente s JOIN vin w USING (nv) WHERE s.nb = c.nb"
)

WINE_NORMALIZE = f"""
WITH {WINE_TABLE_CTES}
SELECT table_name, nv, cru, degre, mill, np, nb, nom, prenom, type, dates, lieu, region, qte
FROM ({" UNION ALL BY NAME ".join(f"SELECT '{n}' AS table_name, * FROM {n}" for n in _TABLE_NAMES)})
"""


def _constraint_check_sql(
    table: str, rule: str, columns: str, is_violation: str
) -> str:
    return f"""SELECT '{table}' AS table_name, '{rule}' AS rule, '{columns}' AS checked_columns,
                      count(*) AS n_rows, count(*) FILTER (broken) AS n_violations
               FROM (SELECT {is_violation} AS broken FROM {table})"""


def _primary_key_check_sql(table: str, columns: str) -> str:
    return _constraint_check_sql(
        table, "primary_key", columns, f"count(*) OVER (PARTITION BY {columns}) > 1"
    )


def _foreign_key_check_sql(table: str, column: str, parent_table: str) -> str:
    return _constraint_check_sql(
        table,
        "foreign_key",
        column,
        f"{column} NOT IN (SELECT {column} FROM {parent_table})",
    )


_CONSTRAINT_CHECKS = (
    _primary_key_check_sql("vin", "nv"),
    _primary_key_check_sql("producteur", "np"),
    _primary_key_check_sql("production", "nv,np"),
    _primary_key_check_sql("client", "nb"),
    _primary_key_check_sql("vente", "nv,nb,dates,lieu"),
    _foreign_key_check_sql("production", "nv", "vin"),
    _foreign_key_check_sql("production", "np", "producteur"),
    _foreign_key_check_sql("vente", "nv", "vin"),
    _foreign_key_check_sql("vente", "nb", "client"),
    _constraint_check_sql("vin", "not_null", "cru", "cru IS NULL"),
    _constraint_check_sql("vente", "not_null", "qte", "qte IS NULL"),
)
WINE_CONSTRAINT_REPORT = f"""
WITH {WINE_TABLE_CTES} SELECT *, n_violations = 0 AS passed FROM ({" UNION ALL ".join(_CONSTRAINT_CHECKS)})
"""

NORMALIZATION_LOSS_AUDIT = f"""
WITH {WINE_TABLE_CTES}
SELECT CASE
         WHEN NOT ({_IS_SALE}) THEN 'not_a_sale'
         WHEN nv NOT IN (SELECT nv FROM vin) THEN 'unknown_wine'
         WHEN (SELECT count(*) FROM vin WHERE vin.nv = p.nv)
            * (SELECT count(*) FROM client WHERE client.nb = p.nb)
            * (SELECT count(*) FROM lieu_region l WHERE l.lieu = p.lieu) > 1 THEN 'multiplied'
         WHEN EXISTS (FROM vin w WHERE w.nv = p.nv AND (w.cru IS DISTINCT FROM p.cru
                      OR w.degre IS DISTINCT FROM p.degre OR w.mill IS DISTINCT FROM p.mill))
           THEN 'altered'
         ELSE 'restored'
       END AS outcome, count(*) AS n_rows, sum(qte)::BIGINT AS bottles
FROM wine_purchases p GROUP BY 1
"""

BUYER_VIEWS = f"""
WITH {WINE_TABLE_CTES}
SELECT 'good_buyers' AS view_name, * FROM client WHERE type IN ('gros', 'moyen')
UNION ALL SELECT if(nb IN (SELECT nb FROM vente), 'buyers', 'non_buyers'), * FROM client
"""

PLACE_CRU_TOTALS = f"""
WITH {WINE_TABLE_CTES}, totals AS (
    SELECT lieu, cru, sum(qte)::BIGINT AS bottles
    FROM vente JOIN (SELECT DISTINCT nv, cru FROM vin) USING (nv)
    WHERE year(dates) = 1983 GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY bottles NULLS FIRST, lieu, cru NULLS FIRST) AS position
FROM totals
"""

PROMOTE_BIG_BUYERS = f"WITH {WINE_TABLE_CTES} {_PROMOTED_CLIENTS}"

SNAPSHOT_DRIFT = f"""
WITH {WINE_TABLE_CTES}, frozen AS (FROM client WHERE type IN ('gros', 'moyen')),
live AS (FROM ({_PROMOTED_CLIENTS}) WHERE type IN ('gros', 'moyen'))
SELECT DISTINCT nb, frozen.type AS old_type, live.type AS new_type,
       (SELECT count(*) FROM frozen) AS copy_rows, (SELECT count(*) FROM live) AS view_rows
FROM frozen JOIN live USING (nb) WHERE frozen.type <> live.type
"""

REGIONS_EITHER_CRU = f"""
WITH {WINE_TABLE_CTES}
SELECT cru, region, count(DISTINCT row_id) AS n_productions
FROM (SELECT *, row_number() OVER () AS row_id FROM production)
JOIN vin USING (nv) JOIN producteur USING (np)
WHERE cru IN ('Pommard', 'Brouilly') GROUP BY ALL
"""

REGIONS_BOTH_CRUS = f"""
WITH produced AS ({REGIONS_EITHER_CRU})
SELECT region FROM produced WHERE cru = 'Pommard' AND region IS NOT NULL
INTERSECT SELECT region FROM produced WHERE cru = 'Brouilly'
"""

BOTTLES_BY_CRU_VINTAGE = f"""
WITH {WINE_TABLE_CTES}
SELECT cru, mill, sum(qte)::BIGINT AS bottles
FROM vente JOIN (SELECT DISTINCT nv, cru, mill FROM vin) USING (nv) GROUP BY ALL
"""

WINES_MANY_PRODUCERS = f"""
WITH {WINE_TABLE_CTES}
SELECT nv, count(DISTINCT np) AS n_producers FROM production GROUP BY nv HAVING n_producers > 3
"""

PRODUCERS_WITHOUT_WINE = f"""
WITH {WINE_TABLE_CTES} SELECT DISTINCT np, nom, prenom FROM producteur ANTI JOIN production USING (np)
"""

BUYERS_OF_VINTAGE = (
    f"{_SELECT_CLIENTS_WHERE} EXISTS ({_CLIENT_PURCHASES_SUBQUERY} AND mill = 1980)"
)

BUYERS_WITHOUT_VINTAGE = (
    f"{_SELECT_CLIENTS_WHERE} NOT EXISTS ({_CLIENT_PURCHASES_SUBQUERY} AND mill = 1980)"
)

BUYERS_ONLY_VINTAGE = f"{BUYERS_OF_VINTAGE} AND NOT EXISTS ({_CLIENT_PURCHASES_SUBQUERY} AND mill <> 1980)"

BUYERS_ALL_VINTAGE = f"""
WITH {WINE_TABLE_CTES}, wanted AS (SELECT list(DISTINCT nv) AS wines FROM vin WHERE mill = 1980)
SELECT DISTINCT nb, nom, prenom, (SELECT len(wines) FROM wanted) AS n_wines
FROM client JOIN (SELECT nb, list(nv) AS bought FROM vente GROUP BY nb) USING (nb)
WHERE list_has_all(bought, (SELECT wines FROM wanted))
"""

VINTAGE_WINES = f"""
WITH {WINE_TABLE_CTES}
SELECT nv, cru, degre,
       row_number() OVER (ORDER BY nv, cru NULLS FIRST, degre NULLS FIRST) AS position
FROM vin WHERE mill = 1980
"""

VINTAGE_PURCHASES = f"""
WITH {WINE_TABLE_CTES}
SELECT nv, cru, degre, nb, dates, lieu, qte FROM vin LEFT JOIN vente USING (nv) WHERE mill = 1980
"""

CLIENT_TYPE_COUNTS = """
SELECT type, count(DISTINCT nb) AS n_clients FROM wine_purchases WHERE nb IS NOT NULL GROUP BY type
"""
