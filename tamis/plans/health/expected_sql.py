"""DuckDB SQL reference queries for the health reports."""

from tamis.plans.sql_fragments import dictionary, lookup_subquery, number

_REGION_COLUMNS = (
    "ben_res_reg org_cle_reg exe_ins_reg pre_ins_reg ete_reg_cod etp_reg_cod".split()
)
_DOCTOR_CATEGORIES = (
    "generalists specialists surgeons psychiatrists paediatricians".split()
)
_FEE_FIELDS = "speciality name headcount base excess travel total".split()
_OVERBILLED = "health_claims WHERE isfinite(prs_dep_mnt) AND prs_dep_mnt > 0"


def _parse_count_sql(text: str) -> str:
    digits = f"translate({text}, ' ' || chr(160), '')"
    return (
        rf"if(regexp_full_match({digits}, '\d+'), try_cast({digits} AS BIGINT), NULL)"
    )


def _correlations_sql(source_sql: str, columns: list[str]) -> str:
    pair_queries = (
        f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n,
                   if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS r
            FROM measured WHERE isfinite({a}::DOUBLE) AND isfinite({b}::DOUBLE)"""
        for a in columns
        for b in columns
    )
    return f"WITH measured AS MATERIALIZED ({source_sql}) {' UNION ALL '.join(pair_queries)}"


_REGIONAL_CTES = rf"""
codes AS (
    SELECT try_cast(code AS INT) AS id, region FROM {lookup_subquery("region_codes.csv", "code", "region")}
    WHERE regexp_full_match(code, ' *[+-]?\d+ *')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no) = 1
), renamed AS (SELECT name, region FROM {dictionary("region_names.csv", "name", "region")}),
inhabitants AS (
    SELECT coalesce(region, name) AS region, sum(total)::BIGINT AS population
    FROM (SELECT name, {" + ".join(map(_parse_count_sql, "abcde"))} AS total
          FROM {lookup_subquery("population.csv", "name", *"abcde")})
    LEFT JOIN renamed USING (name) WHERE name IS NOT NULL AND total IS NOT NULL GROUP BY 1
), doctor_lines AS (
    SELECT coalesce(region, name) AS region, {", ".join(f"{_parse_count_sql(c)} AS {c}" for c in _DOCTOR_CATEGORIES)}
    FROM {lookup_subquery("doctors.csv", "name", *_DOCTOR_CATEGORIES)} LEFT JOIN renamed USING (name)
    WHERE name IS NOT NULL
)"""

CLAIMS_INGEST = f"""
WITH {_REGIONAL_CTES}
SELECT *, {" AND ".join(f"{name} IS NOT NULL" for name in _REGION_COLUMNS)} AS accepted
FROM (SELECT flx_ann_moi, prs_nat, prs_dep_mnt,
             {", ".join(f"(SELECT region FROM codes WHERE id = c.{r}) AS {r}" for r in _REGION_COLUMNS)}
      FROM health_claims c)
"""

DENSITY_VS_OVERBILLING = f"""
WITH {_REGIONAL_CTES}, points AS (
    SELECT region, population, excess, 100000 * doctors / population AS doctors_per_100k,
           100000 * excess / population AS excess_per_100k
    FROM inhabitants
    JOIN (SELECT region, sum(generalists + specialists) AS doctors FROM doctor_lines GROUP BY 1)
      USING (region)
    JOIN (SELECT region, sum(prs_dep_mnt) AS excess
          FROM health_claims JOIN codes ON id = ben_res_reg WHERE isfinite(prs_dep_mnt) GROUP BY 1)
      USING (region)
    WHERE population > 0 AND doctors IS NOT NULL
), line AS (
    SELECT regr_slope(excess_per_100k, doctors_per_100k) AS slope,
           regr_intercept(excess_per_100k, doctors_per_100k) AS intercept
    FROM points HAVING count(DISTINCT doctors_per_100k) > 1
)
SELECT *, intercept + slope * doctors_per_100k AS fitted FROM points LEFT JOIN line ON true
"""

FEES_REPORT = rf"""
WITH {_REGIONAL_CTES}, sheets AS (
    SELECT 'general' AS sheet, * FROM {lookup_subquery("fees_general.csv", *_FEE_FIELDS)}
    UNION ALL SELECT 'special', * FROM {lookup_subquery("fees_special.csv", *_FEE_FIELDS)}
), tidy AS (
    SELECT sheet, regexp_replace(trim(speciality, ' '), '[0-9]+- ', '', 'g') AS speciality,
           regexp_replace(trim(name, ' '), '[0-9]+- ', '', 'g') AS name,
           try_cast(headcount AS BIGINT) AS headcount,
           {number("excess")} AS excess, {number("total")} AS total
    FROM sheets
    WHERE regexp_full_match(headcount, ' *\+?\d+ *')
      AND {" + ".join(map(number, _FEE_FIELDS[3:]))} IS NOT NULL
), details AS (
    SELECT sheet, coalesce(region, name) AS region, speciality, false AS is_subtotal,
           sum(headcount) AS headcount, sum(excess) AS excess_fees, sum(total) AS total_fees
    FROM tidy LEFT JOIN renamed USING (name)
    WHERE headcount > 0 AND name <> '' AND speciality <> ''
      AND name NOT LIKE '%TOTAL%' AND speciality NOT LIKE '%TOTAL%'
    GROUP BY 1, 2, 3
), report AS (
    FROM details UNION ALL
    SELECT sheet, region, if(sheet = 'general', 'Total Généralistes', 'Total Spécialistes'), true,
           sum(headcount), sum(excess_fees), sum(total_fees)
    FROM details GROUP BY sheet, region
)
SELECT sheet, region, speciality, is_subtotal, population, headcount::BIGINT AS headcount,
       excess_fees, total_fees, 100000 * excess_fees / population AS excess_per_100k,
       excess_fees / headcount AS excess_per_doctor,
       100000 * headcount / population AS doctors_per_100k
FROM report JOIN inhabitants USING (region) WHERE population > 0
"""

FEE_CORRELATIONS = _correlations_sql(
    FEES_REPORT,
    """population headcount excess_fees total_fees excess_per_100k excess_per_doctor
    doctors_per_100k""".split(),
)

CLAIM_CORRELATIONS = _correlations_sql(
    "FROM health_claims",
    "prs_act_qte prs_rem_tau prs_pai_mnt prs_rem_bse prs_rem_mnt prs_dep_mnt".split(),
)

_DOCTORS_PER_CATEGORY = " UNION ALL ".join(
    f"""SELECT region, '{name}' AS category, population, sum({name})::BIGINT AS doctors
        FROM inhabitants LEFT JOIN doctor_lines USING (region) GROUP BY ALL"""
    for name in _DOCTOR_CATEGORIES
)
DOCTOR_DENSITY_LONG = f"""
WITH {_REGIONAL_CTES}
SELECT *, 100000 * doctors / nullif(population, 0) AS per_100k FROM ({_DOCTORS_PER_CATEGORY})
"""

_AGE_PIVOT_COLUMNS = ", ".join(
    f"sum(prs_dep_mnt) FILTER (age_ben_snds = {band} AND isfinite(prs_dep_mnt)) AS age_{band}"
    for band in (0, 20, 30, 40, 50, 60, 70, 80, 99)
)
EXCESS_BY_AGE_WIDE = f"""
SELECT ben_res_reg, ben_sex_cod, {_AGE_PIVOT_COLUMNS}
FROM health_claims WHERE ben_res_reg IS NOT NULL AND ben_sex_cod IS NOT NULL GROUP BY ALL
"""

EXCESS_FEE_HISTOGRAM = f"""
WITH logs AS (SELECT ln(prs_dep_mnt) AS v FROM {_OVERBILLED}),
span AS (
    SELECT min(v) - if(min(v) = max(v), 0.5, 0) AS low,
           if(min(v) = max(v), 1, max(v) - min(v)) / 20 AS width, count(*) AS total
    FROM logs HAVING count(*) > 0
), bins AS (
    SELECT bin::INT AS bin, low + (bin - 1) * width AS bin_low, low + bin * width AS bin_high,
           width * total AS area
    FROM (SELECT *, unnest(range(1, 21)) AS bin FROM span)
)
SELECT bin, bin_low, bin_high, count(v) AS n, count(v) / area AS density
FROM bins LEFT JOIN logs ON v >= bin_low AND (v < bin_high OR bin = 20)
GROUP BY bin, bin_low, bin_high, area
"""

CLAIM_HISTOGRAMS_BY_REGION = """
WITH logs AS (
    SELECT ben_res_reg AS region, measure AS kind, ln(amount) AS v
    FROM (UNPIVOT health_claims ON prs_pai_mnt, prs_rem_bse, prs_rem_mnt, prs_dep_mnt
          INTO NAME measure VALUE amount)
    WHERE isfinite(amount) AND amount > 0
), span AS (
    SELECT region AS ben_res_reg, kind AS measure, min(v) = max(v) AS is_single,
           min(v) - if(is_single, 0.5, 0) AS low,
           if(is_single, 1, max(v) - min(v)) / 20 AS width, count(*) AS total
    FROM logs GROUP BY region, kind
), bins AS (
    SELECT ben_res_reg, measure, is_single, bin::INT AS bin, low + (bin - 1) * width AS bin_low,
           low + bin * width AS bin_high, width * total AS area
    FROM (SELECT *, unnest(range(1, 21)) AS bin FROM span)
)
SELECT ben_res_reg, measure, bin, bin_low, bin_high, count(v) AS n, count(v) / area AS density
FROM bins LEFT JOIN logs ON region IS NOT DISTINCT FROM ben_res_reg AND kind = measure
    AND if(is_single, bin = 11, v >= bin_low AND (v < bin_high OR bin = 20))
GROUP BY ben_res_reg, measure, bin, bin_low, bin_high, area
"""

EXCESS_FEE_DENSITY = f"""
WITH logs AS (SELECT ln(prs_dep_mnt) AS v FROM {_OVERBILLED}),
span AS (
    SELECT min(v) AS low, max(v) AS high, stddev_samp(v) * pow(count(*), -0.2) AS h
    FROM logs HAVING min(v) < max(v)
), grid AS (
    SELECT step, low - 3 * h + step * (high - low + 6 * h) / 99 AS x, h
    FROM (SELECT *, unnest(range(100)) AS step FROM span)
)
SELECT (step + 1)::INT AS point_no, x,
       (SELECT avg(exp(-pow((x - v) / h, 2) / 2)) FROM logs) / (h * sqrt(2 * pi())) AS density,
       h AS bandwidth
FROM grid
"""

EXCESS_FEE_QUANTILES = f"""
SELECT ben_res_reg, n, fees[(n + 1) // 2] AS q50, fees[(95 * n + 99) // 100] AS q95
FROM (SELECT ben_res_reg, count(*) AS n, list_sort(list(prs_dep_mnt)) AS fees
      FROM {_OVERBILLED} GROUP BY 1)
"""

CLAIM_LINE_FITS = """
SELECT prs_nat, count(*) AS n,
       if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
       if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept
FROM (SELECT prs_nat, prs_rem_bse AS x, prs_dep_mnt AS y FROM health_claims)
WHERE isfinite(x) AND isfinite(y) GROUP BY prs_nat
"""
