"""DuckDB reference SQL for dependency and key profiling, using brute-force distinct counts."""

import itertools
from collections.abc import Iterable

_TABLE_COLUMNS = {
    "wine_harvests": "nv cru degre mill qte np nom prenom region".split(),
    "wine_purchases": "nv cru degre mill dates lieu qte nb nom prenom type region".split(),
    "communes": "commune_id commune dept_code region_code variable value".split(),
}
_SALE_KEY = "nv,nb,dates,lieu"


def _union_all(selects: Iterable[str]) -> str:
    return "\nUNION ALL ".join(selects)


def _count_distinct_sql(table: str, columns: str) -> str:
    return f"(SELECT count(*) FROM (SELECT DISTINCT {columns or 'true'} FROM {table}))"


def _closure_sql(table: str, lhs: str) -> str:
    """Build a single-row query listing every column functionally determined by `lhs`."""
    counts = ", ".join(
        f"count(DISTINCT [{name}]) AS n_{name}" for name in _TABLE_COLUMNS[table]
    )
    names = ", ".join(
        f"if(max(n_{name}) > 1, NULL, '{name}')" for name in _TABLE_COLUMNS[table]
    )
    return f"""SELECT '{table}' AS table_name, '{lhs}' AS lhs, {lhs.split(",")} AS members,
                      list_distinct([{names}]) AS closure, {len(_TABLE_COLUMNS[table])} AS n_columns
               FROM (SELECT {counts} FROM {table} GROUP BY {lhs})"""


def _all_closures_sql(*tables: str) -> str:
    return _union_all(
        _closure_sql(table, ",".join(lhs_columns))
        for table in tables
        for width in (1, 2, 3)
        for lhs_columns in itertools.combinations(sorted(_TABLE_COLUMNS[table]), width)
    )


def _key_check_sql(table: str, candidate: str) -> str:
    columns = candidate.split(",")
    subsets = (
        ",".join(subset) for subset in itertools.combinations(columns, len(columns) - 1)
    )
    return f"""SELECT '{table}' AS table_name, '{candidate}' AS candidate,
                      {_count_distinct_sql(table, candidate)} AS n_values,
                      {_count_distinct_sql(table, "*")} AS n_distinct_rows,
                      greatest({", ".join(_count_distinct_sql(table, subset) for subset in subsets)}) AS n_fewer"""


DEPENDENCY_CHECK = _union_all(
    f"""SELECT '{table}' AS table_name, '{lhs}' AS lhs, '{rhs}' AS rhs, count(*) AS n_groups,
               count(*) FILTER (n > 1) AS n_broken, n_broken = 0 AS holds
        FROM (SELECT count(*) AS n FROM (SELECT DISTINCT {lhs}, {rhs} FROM {table})
              GROUP BY {lhs})"""
    for table, lhs, rhs in (
        ("wine_harvests", "nv", "cru,degre,mill"),
        ("wine_harvests", "np", "nom,prenom,region"),
        ("wine_harvests", "nv,np", "qte"),
        ("wine_purchases", "nv", "cru,degre,mill"),
        ("wine_purchases", "nb", "nom,prenom,type"),
        ("wine_purchases", "lieu", "region"),
        ("wine_purchases", _SALE_KEY, "qte"),
    )
)

_KEY_CHECK_RESULTS = _union_all(
    [
        _key_check_sql("wine_harvests", key)
        for key in ("nv", "nv,np", "nv,np,qte", "nv,np,qte,cru")
    ]
    + [_key_check_sql("wine_purchases", key) for key in (_SALE_KEY, f"{_SALE_KEY},qte")]
)
KEY_CHECK = f"""
SELECT * EXCLUDE (n_fewer), n_values = n_distinct_rows AS is_superkey,
       is_superkey AND n_fewer < n_distinct_rows AS is_key
FROM ({_KEY_CHECK_RESULTS})
"""

_PURCHASE_CLOSURES = _union_all(
    _closure_sql("wine_purchases", lhs)
    for lhs in ("nv", "nb", "lieu", "cru,mill", _SALE_KEY)
)
ATTRIBUTE_CLOSURE = (
    f"SELECT lhs, unnest(closure) AS determined FROM ({_PURCHASE_CLOSURES})"
)

_NARROWER_LHS_SUBQUERY = (
    "FROM found o WHERE o.lhs <> f.lhs AND list_has_all(f.members, o.members)"
)

DEPENDENCY_DISCOVERY = f"""
WITH found AS MATERIALIZED (
    FROM (SELECT lhs, members, unnest(closure) AS rhs FROM ({_all_closures_sql("wine_harvests")}))
    WHERE NOT list_contains(members, rhs)
)
SELECT lhs, rhs, len(members)::INT AS width,
       NOT EXISTS ({_NARROWER_LHS_SUBQUERY} AND o.rhs = f.rhs) AS is_minimal
FROM found f
"""

KEY_DISCOVERY = f"""
WITH found AS MATERIALIZED (
    FROM ({_all_closures_sql("wine_harvests", "communes")}) WHERE len(closure) = n_columns
)
SELECT table_name, lhs AS key_columns, len(members)::INT AS width,
       NOT EXISTS ({_NARROWER_LHS_SUBQUERY} AND o.table_name = f.table_name) AS is_minimal
FROM found f
"""
