"""Reference SQL for DuckDB stating what the queries return.

Each constant is one SELECT over the input tables registered as views under
their names (``dvf_lines``, ``communes``, ``ingest_runs``, ``market_slices``,
``raw_files``). Shared steps are CTE fragments composed below. The SQL is a
test oracle: it states results plainly, row by row, without any concern for
scale. Queries whose result is not fixed (samples, estimates, written files)
have no entry.
"""

from __future__ import annotations

# Typed silver rows: strict ISO dates, dot-decimal numbers, unpadded
# department codes, sale year equal to the file year.
_SILVER = r"""
typed AS (
    SELECT
        CASE WHEN regexp_full_match(date_mutation, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(date_mutation, '%Y-%m-%d') AS DATE) END AS date_mutation,
        CASE WHEN valeur_fonciere = 'NaN' THEN CAST('NaN' AS DOUBLE)
             WHEN regexp_full_match(valeur_fonciere, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN CAST(valeur_fonciere AS DOUBLE) END AS valeur_fonciere,
        code_commune,
        nom_commune,
        type_local,
        CASE WHEN surface_reelle_bati = 'NaN' THEN CAST('NaN' AS DOUBLE)
             WHEN regexp_full_match(surface_reelle_bati, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN CAST(surface_reelle_bati AS DOUBLE) END AS surface_reelle_bati,
        code_departement AS dep,
        ingest_id,
        file_year
    FROM dvf_lines
),
silver AS (
    SELECT date_mutation, valeur_fonciere, code_commune, nom_commune, type_local,
           surface_reelle_bati, dep, CAST(year(date_mutation) AS INTEGER) AS annee, ingest_id
    FROM typed
    WHERE NOT coalesce(regexp_matches(dep, '^\s|\s$'), false)
      AND year(date_mutation) = file_year
)"""

_DEDUP = """
dedup AS (
    SELECT ingest_id, dep, annee, date_mutation, valeur_fonciere, surface_reelle_bati,
           code_commune, type_local, min(nom_commune) AS nom_commune
    FROM silver
    GROUP BY ALL
)"""

_VALID = """
valid AS (
    SELECT *, CAST(month(date_mutation) AS INTEGER) AS mois
    FROM (
        SELECT *, valeur_fonciere / surface_reelle_bati AS prix_m2
        FROM dedup
        WHERE valeur_fonciere IS NOT NULL AND surface_reelle_bati IS NOT NULL AND surface_reelle_bati > 0
    )
    WHERE prix_m2 > 200 AND prix_m2 < 20000 AND NOT isnan(prix_m2)
)"""

# Exact nearest-rank quartiles per commune, month and type.
_MONTHLY = """
ranked AS (
    SELECT ingest_id, dep, code_commune, nom_commune, annee, mois, type_local, prix_m2,
           row_number() OVER (PARTITION BY ingest_id, dep, code_commune, nom_commune, annee, mois, type_local
                              ORDER BY prix_m2) AS rn,
           count(*) OVER (PARTITION BY ingest_id, dep, code_commune, nom_commune, annee, mois, type_local) AS n
    FROM valid
),
monthly AS (
    SELECT ingest_id, dep, code_commune, nom_commune, annee, mois, type_local,
           CAST(any_value(n) AS BIGINT) AS nb_ventes,
           max(CASE WHEN rn = ceil(0.5 * n) THEN prix_m2 END) AS prix_m2_median,
           max(CASE WHEN rn = ceil(0.25 * n) THEN prix_m2 END) AS prix_m2_p25,
           max(CASE WHEN rn = ceil(0.75 * n) THEN prix_m2 END) AS prix_m2_p75
    FROM ranked
    GROUP BY ALL
)"""

# Monthly view rows: text keys never NULL, department and ingest first.
_MONTH_VIEW = """
month_view AS (
    SELECT dep, ingest_id, coalesce(code_commune, '') AS code_commune, coalesce(nom_commune, '') AS nom_commune,
           annee, mois, coalesce(type_local, '') AS type_local, nb_ventes,
           prix_m2_median, prix_m2_p25, prix_m2_p75
    FROM monthly
)"""

# Sale-weighted quantiles of monthly medians per commune, year and type.
_YEAR_VIEW = """
year_cum AS (
    SELECT *,
           sum(w) OVER (PARTITION BY dep, ingest_id, code_commune, nom_commune, annee, type_local
                        ORDER BY prix_m2_median ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
           sum(w) OVER (PARTITION BY dep, ingest_id, code_commune, nom_commune, annee, type_local) AS tot
    FROM (
        SELECT dep, ingest_id, code_commune, nom_commune, annee, type_local, prix_m2_median, sum(nb_ventes) AS w
        FROM month_view GROUP BY ALL
    )
),
year_view AS (
    SELECT dep, ingest_id, code_commune, nom_commune, annee, type_local,
           CAST(any_value(tot) AS BIGINT) AS nb_ventes_year,
           min(CASE WHEN cum >= ceil(0.5 * tot) THEN prix_m2_median END) AS prix_m2_median_year,
           min(CASE WHEN cum >= ceil(0.25 * tot) THEN prix_m2_median END) AS prix_m2_p25_year,
           min(CASE WHEN cum >= ceil(0.75 * tot) THEN prix_m2_median END) AS prix_m2_p75_year
    FROM year_cum
    GROUP BY ALL
)"""

_YEAR_LATEST = """
year_latest AS (
    SELECT y.* FROM year_view y
    JOIN (SELECT dep, annee, max(ingest_id) AS ingest_id FROM year_view GROUP BY ALL) l
      ON y.dep IS NOT DISTINCT FROM l.dep AND y.annee = l.annee AND y.ingest_id = l.ingest_id
)"""

# Current monthly rows: each (dep, annee) under its own latest ingest, with mois_date.
_CURRENT = """
current_month AS (
    SELECT m.*, make_date(m.annee, m.mois, 1) AS mois_date FROM month_view m
    JOIN (SELECT dep, annee, max(ingest_id) AS ingest_id FROM month_view GROUP BY ALL) l
      ON m.dep IS NOT DISTINCT FROM l.dep AND m.annee = l.annee AND m.ingest_id = l.ingest_id
)"""

# Sale-weighted median of monthly medians over current rows, per department, type and month.
_TREND = """
trend_cum AS (
    SELECT *,
           sum(w) OVER (PARTITION BY dep, type_local, mois_date ORDER BY prix_m2_median
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
           sum(w) OVER (PARTITION BY dep, type_local, mois_date) AS tot
    FROM (SELECT dep, type_local, mois_date, prix_m2_median, sum(nb_ventes) AS w FROM current_month GROUP BY ALL)
),
trend AS (
    SELECT dep, type_local, mois_date, CAST(any_value(tot) AS BIGINT) AS nb_ventes,
           min(CASE WHEN cum >= ceil(0.5 * tot) THEN prix_m2_median END) AS prix_m2_median
    FROM trend_cum GROUP BY ALL
)"""


def _with(*fragments: str) -> str:
    return "WITH " + ",".join(fragments)


_BASE = (_SILVER, _DEDUP, _VALID)
_MONTH = (*_BASE, _MONTHLY, _MONTH_VIEW)

BRONZE_TO_SILVER = _with(_SILVER) + "\nSELECT * FROM silver"

SILVER_REJECTS = r"""
SELECT ingest_id, file_year, line_no, id_mutation,
       CASE WHEN coalesce(regexp_matches(code_departement, '^\s|\s$'), false) THEN 'padded_department'
            WHEN d IS NULL THEN 'bad_date'
            WHEN year(d) <> file_year THEN 'year_mismatch' END AS reason
FROM (
    SELECT *, CASE WHEN regexp_full_match(date_mutation, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN CAST(try_strptime(date_mutation, '%Y-%m-%d') AS DATE) END AS d
    FROM dvf_lines
)
WHERE coalesce(regexp_matches(code_departement, '^\s|\s$'), false) OR d IS NULL OR year(d) <> file_year
"""

DEDUP_SALES = _with(_SILVER, _DEDUP) + "\nSELECT * FROM dedup"

VALID_SALES = _with(*_BASE) + "\nSELECT * FROM valid"

MONTHLY_SALES_COUNT = _with(*_BASE) + """
SELECT ingest_id, dep, code_commune, nom_commune, annee, mois, type_local, count(*) AS nb_ventes
FROM valid GROUP BY ALL"""

MONTHLY_PRICE_QUARTILES_EXACT = _with(*_BASE, _MONTHLY) + "\nSELECT * FROM monthly"

# Gold and the flagship job: the exact quartiles are within the allowed error.
SILVER_TO_GOLD = MONTHLY_PRICE_QUARTILES_EXACT

SCOPE_GOLD = MONTHLY_PRICE_QUARTILES_EXACT + """
WHERE ingest_id = '2026-01-05T020000Z' AND dep = '40' AND annee = 2024"""

GOLD_TO_SERVING = _with(*_BASE, _MONTHLY) + """
SELECT coalesce(code_commune, '') AS code_commune, coalesce(nom_commune, '') AS nom_commune, annee, mois,
       coalesce(type_local, '') AS type_local, nb_ventes, prix_m2_median, prix_m2_p25, prix_m2_p75, ingest_id, dep
FROM monthly"""

SERVING_RELOAD_SCOPE = GOLD_TO_SERVING

VALIDATE_COUNTS = _with(*_BASE, _MONTHLY) + """
SELECT dep, annee, count(*) AS n_rows FROM monthly GROUP BY ALL ORDER BY dep NULLS FIRST, annee NULLS FIRST"""

SILVER_APPEND = _with(_SILVER) + "\nSELECT * FROM silver UNION ALL SELECT * FROM silver"

SILVER_OVERWRITE_PARTITIONS = BRONZE_TO_SILVER

GOLD_FILTER_FUNNEL = _with(*_BASE, _MONTHLY) + """
SELECT s.ingest_id, s.dep, s.annee, s.silver_rows,
       coalesce(d.deduplicated, 0) AS deduplicated, coalesce(d.valid_measures, 0) AS valid_measures,
       coalesce(v.in_band, 0) AS in_band, coalesce(g.gold_rows, 0) AS gold_rows
FROM (SELECT ingest_id, dep, annee, count(*) AS silver_rows FROM silver GROUP BY ALL) s
LEFT JOIN (SELECT ingest_id, dep, annee, count(*) AS deduplicated,
                  count(*) FILTER (WHERE valeur_fonciere IS NOT NULL AND surface_reelle_bati IS NOT NULL
                                   AND surface_reelle_bati > 0) AS valid_measures
           FROM dedup GROUP BY ALL) d
  ON s.ingest_id = d.ingest_id AND s.dep IS NOT DISTINCT FROM d.dep AND s.annee = d.annee
LEFT JOIN (SELECT ingest_id, dep, annee, count(*) AS in_band FROM valid GROUP BY ALL) v
  ON s.ingest_id = v.ingest_id AND s.dep IS NOT DISTINCT FROM v.dep AND s.annee = v.annee
LEFT JOIN (SELECT ingest_id, dep, annee, count(*) AS gold_rows FROM monthly GROUP BY ALL) g
  ON s.ingest_id = g.ingest_id AND s.dep IS NOT DISTINCT FROM g.dep AND s.annee = g.annee"""

VIEW_MONTH = _with(*_MONTH) + "\nSELECT * FROM month_view"

VIEW_MONTH_BI = _with(*_MONTH) + """
SELECT dep, ingest_id, code_commune, nom_commune, annee, mois, make_date(annee, mois, 1) AS mois_date,
       type_local, nb_ventes, prix_m2_median, prix_m2_p25, prix_m2_p75
FROM month_view"""

VIEW_YEAR = _with(*_MONTH, _YEAR_VIEW) + "\nSELECT * FROM year_view"

VIEW_YEAR_BI = _with(*_MONTH, _YEAR_VIEW) + """
SELECT dep, code_commune, nom_commune, ingest_id, annee, type_local, nb_ventes_year,
       prix_m2_median_year, prix_m2_p25_year, prix_m2_p75_year
FROM year_view"""

YEARLY_SALES_COUNT = _with(*_MONTH) + """
SELECT dep, ingest_id, code_commune, nom_commune, annee, type_local, CAST(sum(nb_ventes) AS BIGINT) AS nb_ventes_year
FROM month_view GROUP BY ALL"""

LATEST_INGEST = _with(*_MONTH) + """
SELECT max(ingest_id) AS ingest_id FROM month_view HAVING max(ingest_id) IS NOT NULL"""

VIEW_YEAR_CURRENT = _with(*_MONTH, _YEAR_VIEW) + """
SELECT dep, nom_commune, code_commune, ingest_id, annee, type_local, nb_ventes_year,
       prix_m2_median_year, prix_m2_p25_year, prix_m2_p75_year
FROM year_view WHERE ingest_id = (SELECT max(ingest_id) FROM month_view)"""

VIEW_YEAR_LATEST_PER_SCOPE = _with(*_MONTH, _YEAR_VIEW, _YEAR_LATEST) + "\nSELECT * FROM year_latest"

LIMITED_MONTH_REPORT = _with(*_MONTH) + """
SELECT * FROM month_view
ORDER BY dep NULLS FIRST, ingest_id, code_commune, nom_commune, annee, mois, type_local
LIMIT 5000"""

INGEST_SCOPE_COVERAGE = _with(*_MONTH) + """
SELECT ingest_id, dep, annee, n_rows, nb_ventes,
       ingest_id = max(ingest_id) OVER (PARTITION BY dep, annee) AS is_latest_for_scope
FROM (SELECT ingest_id, dep, annee, count(*) AS n_rows, CAST(sum(nb_ventes) AS BIGINT) AS nb_ventes
      FROM month_view GROUP BY ALL)"""

PRICE_TREND = _with(*_MONTH, _CURRENT, _TREND) + "\nSELECT * FROM trend"

SALES_VOLUME = _with(*_MONTH, _CURRENT) + """
SELECT dep, mois_date, CAST(sum(nb_ventes) AS BIGINT) AS nb_ventes FROM current_month GROUP BY ALL"""

TOP_PRICE_COMMUNES = _with(*_MONTH, _YEAR_VIEW, _YEAR_LATEST) + """
SELECT annee, type_local, CAST(rank AS INTEGER) AS rank, dep, code_commune, nom_commune,
       prix_m2_median_year, nb_ventes_year
FROM (
    SELECT *, row_number() OVER (PARTITION BY annee, type_local
                                 ORDER BY prix_m2_median_year DESC, code_commune, nom_commune) AS rank
    FROM year_latest
)
WHERE rank <= 10"""

SLICE_MARKET = _with(*_MONTH, _CURRENT) + """
SELECT s.slice_id, m.dep, m.ingest_id, m.code_commune, m.nom_commune, m.annee, m.mois, m.type_local,
       m.nb_ventes, m.prix_m2_median, m.prix_m2_p25, m.prix_m2_p75
FROM market_slices s JOIN current_month m
  ON (s.communes IS NULL OR list_contains(s.communes, m.code_commune))
 AND (s.types IS NULL OR list_contains(s.types, m.type_local))
 AND (s.years IS NULL OR list_contains(s.years, m.annee))"""

COMMUNE_GROWTH = _with(*_MONTH, _YEAR_VIEW, _YEAR_LATEST) + """
SELECT c.dep, c.code_commune, c.nom_commune, c.type_local, c.annee, c.prix_m2_median_year,
       p.prix_m2_median_year AS prev_median, c.prix_m2_median_year / p.prix_m2_median_year - 1 AS growth
FROM year_latest c LEFT JOIN year_latest p
  ON c.dep IS NOT DISTINCT FROM p.dep AND c.code_commune = p.code_commune AND c.nom_commune = p.nom_commune
 AND c.type_local = p.type_local AND p.annee = c.annee - 1"""

_DEPT_MEDIAN = """
dept_cum AS (
    SELECT *,
           sum(w) OVER (PARTITION BY dep, annee, type_local ORDER BY prix_m2_median
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
           sum(w) OVER (PARTITION BY dep, annee, type_local) AS tot
    FROM (SELECT dep, annee, type_local, prix_m2_median, sum(nb_ventes) AS w FROM current_month GROUP BY ALL)
),
dept AS (
    SELECT dep, annee, type_local, CAST(any_value(tot) AS BIGINT) AS nb_ventes,
           min(CASE WHEN cum >= ceil(0.5 * tot) THEN prix_m2_median END) AS prix_m2_median
    FROM dept_cum GROUP BY ALL
)"""

DEPARTMENT_COMPARISON = _with(*_MONTH, _CURRENT, _DEPT_MEDIAN) + """
SELECT dep, annee, type_local, nb_ventes, prix_m2_median,
       CAST(rank() OVER (PARTITION BY annee, type_local ORDER BY prix_m2_median DESC) AS INTEGER) AS price_rank
FROM dept"""

MONTHLY_SPIKES = _with(*_MONTH, _CURRENT, _TREND) + """
SELECT c.dep, c.type_local, c.mois_date, c.prix_m2_median,
       c.prix_m2_median / p.prix_m2_median - 1 AS change,
       CASE WHEN p.prix_m2_median IS NULL THEN NULL
            WHEN c.prix_m2_median / p.prix_m2_median - 1 >= 0.1 THEN 'spike'
            WHEN c.prix_m2_median / p.prix_m2_median - 1 <= -0.1 THEN 'slowdown'
            ELSE 'stable' END AS label
FROM trend c LEFT JOIN trend p
  ON c.dep IS NOT DISTINCT FROM p.dep AND c.type_local = p.type_local
 AND p.mois_date = CAST(c.mois_date - INTERVAL 1 MONTH AS DATE)"""

REGION_COMPARISON = _with(*_MONTH, _CURRENT) + """,
reg AS (
    SELECT r.nom_region, m.* FROM current_month m LEFT JOIN communes r ON m.code_commune = r.code_commune
),
reg_cum AS (
    SELECT *,
           sum(w) OVER (PARTITION BY nom_region, annee, type_local ORDER BY prix_m2_median
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
           sum(w) OVER (PARTITION BY nom_region, annee, type_local) AS tot
    FROM (SELECT nom_region, annee, type_local, prix_m2_median, sum(nb_ventes) AS w FROM reg GROUP BY ALL)
)
SELECT q.nom_region, q.annee, q.type_local, q.nb_ventes, q.prix_m2_median, c.n_communes
FROM (
    SELECT nom_region, annee, type_local, CAST(any_value(tot) AS BIGINT) AS nb_ventes,
           min(CASE WHEN cum >= ceil(0.5 * tot) THEN prix_m2_median END) AS prix_m2_median
    FROM reg_cum GROUP BY ALL
) q
JOIN (SELECT nom_region, annee, type_local, count(DISTINCT code_commune) AS n_communes FROM reg GROUP BY ALL) c
  ON q.nom_region IS NOT DISTINCT FROM c.nom_region AND q.annee = c.annee AND q.type_local = c.type_local"""

ROLLING_YEAR_MEDIAN = _with(*_MONTH, _CURRENT) + """,
months AS (SELECT DISTINCT dep, type_local, mois_date FROM current_month),
win AS (
    SELECT t.dep, t.type_local, t.mois_date, m.prix_m2_median, sum(m.nb_ventes) AS w
    FROM months t JOIN current_month m
      ON t.dep IS NOT DISTINCT FROM m.dep AND t.type_local = m.type_local
     AND m.mois_date <= t.mois_date AND m.mois_date > CAST(t.mois_date - INTERVAL 12 MONTH AS DATE)
    GROUP BY ALL
),
win_cum AS (
    SELECT *,
           sum(w) OVER (PARTITION BY dep, type_local, mois_date ORDER BY prix_m2_median
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
           sum(w) OVER (PARTITION BY dep, type_local, mois_date) AS tot
    FROM win
)
SELECT dep, type_local, mois_date, CAST(any_value(tot) AS BIGINT) AS nb_ventes_12m,
       min(CASE WHEN cum >= ceil(0.5 * tot) THEN prix_m2_median END) AS prix_m2_median_12m
FROM win_cum GROUP BY ALL"""

PROPERTY_TYPE_MIX = _with(*_MONTH, _CURRENT) + """
SELECT dep, annee, type_local, nb_ventes, nb_ventes / sum(nb_ventes) OVER (PARTITION BY dep, annee) AS share
FROM (SELECT dep, annee, type_local, CAST(sum(nb_ventes) AS BIGINT) AS nb_ventes FROM current_month GROUP BY ALL)"""

TREND_GAP_FILL = _with(*_MONTH, _CURRENT, _TREND) + """,
cal AS (
    SELECT dep, type_local, CAST(unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)) AS DATE) AS mois_date
    FROM (SELECT dep, type_local, min(mois_date) AS first_month, max(mois_date) AS last_month
          FROM trend GROUP BY dep, type_local)
)
SELECT c.dep, c.type_local, c.mois_date, coalesce(t.nb_ventes, 0) AS nb_ventes,
       last_value(t.prix_m2_median IGNORE NULLS) OVER (PARTITION BY c.dep, c.type_local ORDER BY c.mois_date
                                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS prix_m2_median,
       t.mois_date IS NULL AS filled
FROM cal c LEFT JOIN trend t
  ON c.dep IS NOT DISTINCT FROM t.dep AND c.type_local = t.type_local AND c.mois_date = t.mois_date"""

SALES_PER_INHABITANT = _with(*_MONTH, _CURRENT) + """
SELECT m.dep, m.code_commune, c.nom_commune AS nom_reference, m.annee, m.nb_ventes, c.population,
       CASE WHEN c.population > 0 THEN m.nb_ventes * 1000.0 / c.population END AS sales_per_1000
FROM (SELECT dep, code_commune, annee, CAST(sum(nb_ventes) AS BIGINT) AS nb_ventes FROM current_month GROUP BY ALL) m
LEFT JOIN communes c ON m.code_commune = c.code_commune"""

PRICE_HISTOGRAM = _with(*_BASE) + """
SELECT dep, annee, type_local, CAST(200 + 250 * floor((prix_m2 - 200) / 250) AS DOUBLE) AS bucket_low,
       count(*) AS n_sales
FROM valid GROUP BY ALL"""

PRICE_OUTLIERS = _with(_SILVER, _DEDUP) + """,
priced AS (
    SELECT *, valeur_fonciere / surface_reelle_bati AS prix_m2 FROM dedup
    WHERE valeur_fonciere IS NOT NULL AND NOT isnan(valeur_fonciere)
      AND surface_reelle_bati IS NOT NULL AND surface_reelle_bati > 0
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY ingest_id, dep, code_commune, annee, type_local ORDER BY prix_m2) AS rn,
           count(*) OVER (PARTITION BY ingest_id, dep, code_commune, annee, type_local) AS n
    FROM priced
),
q AS (
    SELECT ingest_id, dep, code_commune, annee, type_local,
           max(CASE WHEN rn = ceil(0.25 * n) THEN prix_m2 END) AS q1,
           max(CASE WHEN rn = ceil(0.75 * n) THEN prix_m2 END) AS q3
    FROM r WHERE n >= 5 GROUP BY ALL
)
SELECT p.ingest_id, p.dep, p.code_commune, p.annee, p.type_local, p.date_mutation, p.valeur_fonciere,
       p.surface_reelle_bati, p.prix_m2, q.q1, q.q3
FROM priced p JOIN q
  ON p.ingest_id = q.ingest_id AND p.dep IS NOT DISTINCT FROM q.dep
 AND p.code_commune IS NOT DISTINCT FROM q.code_commune AND p.annee = q.annee
 AND p.type_local IS NOT DISTINCT FROM q.type_local
WHERE p.prix_m2 < q.q1 - 3 * (q.q3 - q.q1) OR p.prix_m2 > q.q3 + 3 * (q.q3 - q.q1)"""

_ISO = "CASE WHEN regexp_full_match(date_mutation, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date_mutation, '%Y-%m-%d') AS DATE) END"
_DOT = r"regexp_full_match({c}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')"
_STRIP = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"

INGEST_ROW_COUNTS = f"""
SELECT k.ingest_id, k.file_year, k.dep, t.total_rows, k.kept_rows
FROM (SELECT ingest_id, file_year, {_STRIP.format(c='code_departement')} AS dep, count(*) AS kept_rows
      FROM dvf_lines GROUP BY ALL) k
JOIN (SELECT ingest_id, file_year, count(*) AS total_rows FROM dvf_lines GROUP BY ALL) t
  ON k.ingest_id = t.ingest_id AND k.file_year = t.file_year
WHERE k.dep IS NOT NULL AND k.dep <> ''"""

FILTER_DEPARTMENT = f"""
SELECT id_mutation, ingest_id, file_year, line_no, code_departement, {_STRIP.format(c='code_departement')} AS dep
FROM dvf_lines WHERE {_STRIP.format(c='code_departement')} IN ('40', '2A', '1')"""

LATE_SALES = f"""
SELECT ingest_id, file_year, CAST(year(d) AS INTEGER) AS sale_year, count(*) AS n_lines,
       count(DISTINCT id_mutation) AS n_sales
FROM (SELECT *, {_ISO} AS d FROM dvf_lines)
WHERE d IS NOT NULL AND year(d) <> file_year GROUP BY ALL"""

LINE_QUALITY_PROFILE = f"""
SELECT ingest_id, file_year, count(*) AS n_rows,
       count(*) FILTER (WHERE date_mutation IS NULL) AS null_date,
       count(*) FILTER (WHERE date_mutation IS NOT NULL AND ({_ISO}) IS NULL) AS bad_date,
       count(*) FILTER (WHERE valeur_fonciere IS NULL) AS null_price,
       count(*) FILTER (WHERE valeur_fonciere IS NOT NULL
                        AND NOT {_DOT.format(c='valeur_fonciere')}) AS bad_price,
       count(*) FILTER (WHERE surface_reelle_bati IS NULL) AS null_area,
       count(*) FILTER (WHERE {_DOT.format(c='surface_reelle_bati')} AND CAST(surface_reelle_bati AS DOUBLE) = 0) AS zero_area,
       count(*) FILTER (WHERE regexp_matches(code_departement, '^\\s|\\s$')) AS padded_dep,
       count(*) FILTER (WHERE type_local IS NULL) AS null_type
FROM dvf_lines GROUP BY ALL"""

COMMUNE_NAME_VARIANTS = """
SELECT p.code_commune, p.nom_commune, p.n_lines, coalesce(p.nom_commune = c.nom_commune, false) AS is_reference,
       count(p.nom_commune) OVER (PARTITION BY p.code_commune) AS n_spellings
FROM (SELECT code_commune, nom_commune, count(*) AS n_lines FROM dvf_lines GROUP BY ALL) p
LEFT JOIN communes c ON p.code_commune = c.code_commune"""

DEPARTMENT_CODE_AUDIT = f"""
SELECT code_departement, n_lines, stripped, coalesce(stripped <> code_departement, false) AS is_padded,
       stripped IN (SELECT code_departement FROM communes) AND stripped IS NOT NULL AS known
FROM (SELECT code_departement, count(*) AS n_lines, {_STRIP.format(c='code_departement')} AS stripped
      FROM dvf_lines GROUP BY ALL)"""

DUPLICATE_LINES_REPORT = """
SELECT n.ingest_id, n.file_year, n.n_rows, n.n_rows - a.d AS exact_repeats, a.d - b.d AS repeated_lines
FROM (SELECT ingest_id, file_year, count(*) AS n_rows FROM dvf_lines GROUP BY ALL) n
JOIN (SELECT ingest_id, file_year, count(*) AS d FROM (SELECT DISTINCT * FROM dvf_lines) GROUP BY ALL) a
  USING (ingest_id, file_year)
JOIN (SELECT ingest_id, file_year, count(*) AS d FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM dvf_lines) GROUP BY ALL) b
  USING (ingest_id, file_year)"""

INGEST_RUN_STATUS = """
SELECT r.ingest_id, r.n_requests, r.n_requests > 1 AS restarted, r.dry_run_only,
       r.first_requested_at, r.last_requested_at, coalesce(l.n, 0) AS n_lines
FROM (SELECT ingest_id, count(*) AS n_requests, bool_and(dry_run) AS dry_run_only,
             min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at
      FROM ingest_runs GROUP BY ALL) r
LEFT JOIN (SELECT ingest_id, count(*) AS n FROM dvf_lines GROUP BY ALL) l USING (ingest_id)"""

REQUESTED_SCOPES = f"""
WITH live AS (
    SELECT ingest_id, requested_at, silver_mode, list_distinct(departments) AS departments,
           unnest(list_distinct(years)) AS annee
    FROM ingest_runs WHERE NOT dry_run
),
present AS (
    SELECT DISTINCT ingest_id, file_year AS annee, {_STRIP.format(c='code_departement')} AS dep FROM dvf_lines
),
req AS (
    SELECT ingest_id, requested_at, silver_mode, unnest(departments) AS dep, annee FROM live WHERE departments IS NOT NULL
    UNION ALL
    SELECT l.ingest_id, l.requested_at, l.silver_mode, p.dep, l.annee
    FROM live l JOIN present p ON l.ingest_id = p.ingest_id AND l.annee = p.annee
    WHERE l.departments IS NULL AND p.dep IS NOT NULL AND p.dep <> ''
)
SELECT ingest_id, dep, annee, count(*) AS n_requests, max(requested_at) AS last_requested_at,
       arg_max(silver_mode, requested_at) AS silver_mode
FROM req GROUP BY ALL"""

APPLY_INGEST_RUNS = _with(*_BASE, _MONTHLY) + f""",
live AS (
    SELECT ingest_id, list_distinct(departments) AS departments, unnest(list_distinct(years)) AS annee
    FROM ingest_runs WHERE NOT dry_run
),
present AS (
    SELECT DISTINCT ingest_id, file_year AS annee, {_STRIP.format(c='code_departement')} AS dep FROM dvf_lines
),
req AS (
    SELECT ingest_id, unnest(departments) AS dep, annee FROM live WHERE departments IS NOT NULL
    UNION
    SELECT l.ingest_id, p.dep, l.annee
    FROM live l JOIN present p ON l.ingest_id = p.ingest_id AND l.annee = p.annee
    WHERE l.departments IS NULL AND p.dep IS NOT NULL AND p.dep <> ''
)
SELECT coalesce(code_commune, '') AS code_commune, coalesce(nom_commune, '') AS nom_commune, m.annee, mois,
       coalesce(type_local, '') AS type_local, nb_ventes, prix_m2_median, prix_m2_p25, prix_m2_p75, m.ingest_id, m.dep
FROM monthly m JOIN req r ON m.ingest_id = r.ingest_id AND m.dep = r.dep AND m.annee = r.annee"""

INCREMENTAL_GOLD_REFRESH = MONTHLY_PRICE_QUARTILES_EXACT

STREAMING_LINE_DEDUP = """
SELECT DISTINCT id_mutation, ingest_id, file_year, line_no, date_mutation, valeur_fonciere, code_commune,
       nom_commune, code_departement, type_local, surface_reelle_bati
FROM dvf_lines"""

STREAMING_MONTHLY_COUNTS = _with(*_BASE) + """
SELECT ingest_id, dep, annee, mois, count(*) AS nb_ventes FROM valid GROUP BY ALL"""

STREAMING_MONTHLY_GOLD = MONTHLY_PRICE_QUARTILES_EXACT

# Columns that make up a sale line's content: everything but the ingest id and line number.
_LINE_CONTENT_COLUMNS = (
    "id_mutation", "file_year", "date_mutation", "numero_disposition", "nature_mutation", "valeur_fonciere",
    "adresse_numero", "adresse_nom_voie", "code_postal", "code_commune", "nom_commune", "code_departement",
    "id_parcelle", "code_type_local", "type_local", "surface_reelle_bati", "nombre_pieces_principales",
    "surface_terrain", "longitude", "latitude",
)
_ROW_TEXT = "CAST(to_json(struct_pack(" + ", ".join(f"{c} := {c}" for c in _LINE_CONTENT_COLUMNS) + ")) AS VARCHAR)"

INGEST_DIFF = f"""
WITH ids AS (
    SELECT ingest_id AS prev_ingest, lead(ingest_id) OVER (ORDER BY ingest_id) AS next_ingest
    FROM (SELECT DISTINCT ingest_id FROM dvf_lines)
),
content AS (
    SELECT ingest_id, file_year, id_mutation, list_sort(list(DISTINCT row_text)) AS rows_text
    FROM (SELECT ingest_id, file_year, id_mutation,
                 {_ROW_TEXT} AS row_text
          FROM dvf_lines)
    GROUP BY ALL
),
a AS (SELECT i.prev_ingest, i.next_ingest, c.file_year, c.id_mutation, c.rows_text
      FROM ids i JOIN content c ON c.ingest_id = i.prev_ingest WHERE i.next_ingest IS NOT NULL),
b AS (SELECT i.prev_ingest, i.next_ingest, c.file_year, c.id_mutation, c.rows_text
      FROM ids i JOIN content c ON c.ingest_id = i.next_ingest WHERE i.next_ingest IS NOT NULL)
SELECT coalesce(a.prev_ingest, b.prev_ingest) AS prev_ingest, coalesce(a.next_ingest, b.next_ingest) AS next_ingest,
       coalesce(a.file_year, b.file_year) AS file_year, coalesce(a.id_mutation, b.id_mutation) AS id_mutation,
       CASE WHEN a.rows_text IS NULL THEN 'added' WHEN b.rows_text IS NULL THEN 'removed' ELSE 'changed' END AS status
FROM a FULL JOIN b
  ON a.prev_ingest = b.prev_ingest AND a.file_year = b.file_year AND a.id_mutation = b.id_mutation
WHERE a.rows_text IS NULL OR b.rows_text IS NULL OR a.rows_text <> b.rows_text"""

REPEAT_PARCEL_SALES = f"""
WITH usable AS (
    SELECT id_mutation, ingest_id, id_parcelle, {_ISO} AS d,
           CASE WHEN {_DOT.format(c='valeur_fonciere')} THEN CAST(valeur_fonciere AS DOUBLE) END AS p
    FROM dvf_lines
),
ok AS (SELECT * FROM usable WHERE d IS NOT NULL AND p IS NOT NULL AND p > 0 AND NOT isinf(p)),
cur AS (
    SELECT o.* FROM ok o JOIN (SELECT id_mutation, max(ingest_id) AS ingest_id FROM ok GROUP BY ALL) l
      ON o.id_mutation = l.id_mutation AND o.ingest_id = l.ingest_id
),
sale AS (SELECT id_mutation, min(struct_pack(d := d, p := p)) AS s FROM cur GROUP BY ALL),
parcel AS (
    SELECT DISTINCT c.id_parcelle, c.id_mutation, s.s.d AS sale_date, s.s.p AS sale_price
    FROM cur c JOIN sale s USING (id_mutation) WHERE c.id_parcelle IS NOT NULL
),
seq AS (
    SELECT *, lag(id_mutation) OVER w AS first_mutation, lag(sale_date) OVER w AS first_date,
           lag(sale_price) OVER w AS first_price
    FROM parcel WINDOW w AS (PARTITION BY id_parcelle ORDER BY sale_date, id_mutation)
)
SELECT id_parcelle, first_mutation, id_mutation AS second_mutation, first_date, sale_date AS second_date,
       first_price, sale_price AS second_price, sale_price / first_price AS price_ratio
FROM seq WHERE first_mutation IS NOT NULL"""

FILE_CHECKSUM = """
SELECT file_id, CAST(octet_length(content) AS BIGINT) AS size_bytes, sha256(content) AS sha256 FROM raw_files"""

MARKET_CUBE = _with(*_BASE) + """,
current_sales AS (
    SELECT v.dep, v.code_commune, v.annee, coalesce(v.type_local, '') AS type_local, v.prix_m2
    FROM valid v JOIN (SELECT dep, annee, max(ingest_id) AS ingest_id FROM valid GROUP BY ALL) l
      ON v.dep IS NOT DISTINCT FROM l.dep AND v.annee = l.annee AND v.ingest_id = l.ingest_id
)
SELECT dep, code_commune, annee, type_local, count(*) AS nb_ventes,
       list_sort(list(prix_m2))[CAST(ceil(0.5 * count(*)) AS BIGINT)] AS prix_m2_median,
       list_sort(list(prix_m2))[CAST(ceil(0.25 * count(*)) AS BIGINT)] AS prix_m2_p25,
       list_sort(list(prix_m2))[CAST(ceil(0.75 * count(*)) AS BIGINT)] AS prix_m2_p75
FROM current_sales
GROUP BY GROUPING SETS (
    (), (annee), (type_local), (annee, type_local),
    (dep), (dep, annee), (dep, type_local), (dep, annee, type_local),
    (dep, code_commune), (dep, code_commune, annee), (dep, code_commune, type_local), (dep, code_commune, annee, type_local)
)"""

# Located sale lines with a plausible price, each sale under its latest ingest.
_SUBJECT = f"""
WITH typed AS (
    SELECT DISTINCT ON (ingest_id, file_year, line_no) ingest_id, file_year, line_no, id_mutation, type_local, longitude, latitude, {_ISO} AS sold,
           CASE WHEN {_DOT.format(c='valeur_fonciere')} THEN CAST(valeur_fonciere AS DOUBLE) END AS price,
           CASE WHEN {_DOT.format(c='surface_reelle_bati')} THEN CAST(surface_reelle_bati AS DOUBLE) END AS area,
           CASE WHEN {_DOT.format(c='longitude')} THEN CAST(longitude AS DOUBLE) END AS lon,
           CASE WHEN {_DOT.format(c='latitude')} THEN CAST(latitude AS DOUBLE) END AS lat
    FROM dvf_lines
),
usable AS (
    SELECT *, price / area AS prix_m2 FROM typed
    WHERE sold IS NOT NULL AND area > 0 AND price / area > 200 AND price / area < 20000
      AND type_local IS NOT NULL AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
),
subject AS (SELECT * FROM usable QUALIFY ingest_id = max(ingest_id) OVER (PARTITION BY id_mutation))"""

COMPARABLE_SALES = _SUBJECT + """,
pair AS (
    SELECT s.ingest_id, s.file_year, s.line_no, c.id_mutation AS other, c.file_year AS fy, c.line_no AS ln, c.prix_m2,
           2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(s.lat - c.lat) / 2), 2)
               + cos(radians(s.lat)) * cos(radians(c.lat)) * pow(sin(radians(s.lon - c.lon) / 2), 2)))) AS km
    FROM subject s JOIN subject c
      ON s.type_local = c.type_local AND s.id_mutation <> c.id_mutation
     AND date_diff('day', c.sold, s.sold) BETWEEN 1 AND 365 AND 5 * c.area BETWEEN 4 * s.area AND 6 * s.area
),
first_line AS (
    SELECT * FROM pair WHERE km <= 10
    QUALIFY row_number() OVER (PARTITION BY ingest_id, file_year, line_no, other ORDER BY km, fy, ln) = 1
),
nearest AS (
    SELECT * FROM first_line
    QUALIFY row_number() OVER (PARTITION BY ingest_id, file_year, line_no ORDER BY km, other) <= 5
),
estimate AS (
    SELECT ingest_id, file_year, line_no, count(*) AS n, list_sort(list(prix_m2))[CAST(ceil(count(*) / 2) AS BIGINT)] AS estimate_m2
    FROM nearest GROUP BY ALL
)
SELECT ingest_id, file_year, line_no, id_mutation, prix_m2, CAST(coalesce(n, 0) AS INTEGER) AS n_comparables,
       estimate_m2, prix_m2 / estimate_m2 - 1 AS gap
FROM subject LEFT JOIN estimate USING (ingest_id, file_year, line_no)"""

EXPIRE_SUPERSEDED_SCOPES = _with(_SILVER) + """
SELECT * FROM silver QUALIFY ingest_id = max(ingest_id) OVER (PARTITION BY dep, annee)"""

GOLD_BY_LOCATION = _with(*_BASE, _MONTHLY) + f""",
live AS (
    SELECT ingest_id, coalesce(gold_prefix, 'gold/m_price_m2_commune_month') AS gold_prefix, departments, unnest(years) AS annee
    FROM ingest_runs WHERE NOT dry_run
),
present AS (
    SELECT DISTINCT ingest_id, file_year AS annee, {_STRIP.format(c='code_departement')} AS dep FROM dvf_lines
),
req AS (
    SELECT gold_prefix, ingest_id, unnest(departments) AS dep, annee FROM live WHERE departments IS NOT NULL
    UNION
    SELECT gold_prefix, ingest_id, dep, annee FROM live JOIN present USING (ingest_id, annee)
    WHERE departments IS NULL AND dep <> ''
)
SELECT gold_prefix, m.* FROM monthly m JOIN req r ON m.ingest_id = r.ingest_id AND m.dep = r.dep AND m.annee = r.annee"""

PRICE_MAP = _SUBJECT + """,
member AS (
    SELECT CAST(z AS INTEGER) AS zoom, type_local, prix_m2,
           CAST(floor(CAST(longitude AS DECIMAL(30, 15)) * CAST(pow(10, z) AS INTEGER)) AS BIGINT) AS cell_x,
           CAST(floor(CAST(latitude AS DECIMAL(30, 15)) * CAST(pow(10, z) AS INTEGER)) AS BIGINT) AS cell_y
    FROM subject, range(3) t(z)
)
SELECT zoom, cell_x, cell_y, type_local, count(*) AS nb_ventes,
       list_sort(list(prix_m2))[CAST(ceil(count(*) / 2) AS BIGINT)] AS prix_m2_median
FROM member GROUP BY ALL"""

# Dates, finite prices and areas above 0 of every line.
_POSITIVE = f"""
WITH line AS (
    SELECT *, {_ISO} AS sold,
           CASE WHEN {_DOT.format(c='valeur_fonciere')} AND CAST(valeur_fonciere AS DOUBLE) > 0 THEN CAST(valeur_fonciere AS DOUBLE) END AS price,
           CASE WHEN {_DOT.format(c='surface_reelle_bati')} AND CAST(surface_reelle_bati AS DOUBLE) > 0 THEN CAST(surface_reelle_bati AS DOUBLE) END AS area
    FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM dvf_lines)
)"""

WHOLE_SALE_PRICES = _POSITIVE + """,
sale AS (
    SELECT id_mutation, ingest_id, min(sold) AS date_mutation, min(code_commune) AS code_commune,
           CASE WHEN count(DISTINCT type_local) FILTER (WHERE area IS NOT NULL) = 1
                 AND count(type_local) FILTER (WHERE area IS NOT NULL) = count(area)
                THEN min(type_local) FILTER (WHERE area IS NOT NULL) END AS type_local,
           count(area) AS n_lots, min(price) AS valeur_fonciere, sum(area) AS surface_totale
    FROM (SELECT * FROM line QUALIFY ingest_id = max(ingest_id) OVER (PARTITION BY id_mutation))
    GROUP BY ALL
)
SELECT id_mutation, ingest_id, date_mutation, code_commune, type_local, n_lots, valeur_fonciere, surface_totale,
       valeur_fonciere / surface_totale AS prix_m2
FROM sale
WHERE date_mutation IS NOT NULL AND valeur_fonciere / surface_totale > 200 AND valeur_fonciere / surface_totale < 20000"""

SALE_HISTORY = _POSITIVE + """,
published AS (
    SELECT id_mutation, ingest_id, min(sold) AS date_mutation, min(price) AS valeur_fonciere
    FROM line GROUP BY ALL HAVING min(sold) IS NOT NULL AND min(price) IS NOT NULL
),
change AS (
    SELECT * FROM published
    QUALIFY (lag((date_mutation, valeur_fonciere)) OVER (PARTITION BY id_mutation ORDER BY ingest_id)) IS DISTINCT FROM (date_mutation, valeur_fonciere)
)
SELECT id_mutation, CAST(row_number() OVER sale AS INTEGER) AS version, date_mutation, valeur_fonciere,
       ingest_id AS from_ingest, lead(ingest_id) OVER sale AS to_ingest
FROM change WINDOW sale AS (PARTITION BY id_mutation ORDER BY ingest_id)"""

_ALL = {
    "price_map": PRICE_MAP,
    "whole_sale_prices": WHOLE_SALE_PRICES,
    "sale_history": SALE_HISTORY,
    "market_cube": MARKET_CUBE,
    "comparable_sales": COMPARABLE_SALES,
    "expire_superseded_scopes": EXPIRE_SUPERSEDED_SCOPES,
    "gold_by_location": GOLD_BY_LOCATION,
    "bronze_to_silver": BRONZE_TO_SILVER,
    "silver_rejects": SILVER_REJECTS,
    "dedup_sales": DEDUP_SALES,
    "valid_sales": VALID_SALES,
    "monthly_sales_count": MONTHLY_SALES_COUNT,
    "monthly_price_quartiles_exact": MONTHLY_PRICE_QUARTILES_EXACT,
    "silver_to_gold": SILVER_TO_GOLD,
    "scope_gold": SCOPE_GOLD,
    "gold_to_serving": GOLD_TO_SERVING,
    "serving_reload_scope": SERVING_RELOAD_SCOPE,
    "validate_counts": VALIDATE_COUNTS,
    "silver_append": SILVER_APPEND,
    "silver_overwrite_partitions": SILVER_OVERWRITE_PARTITIONS,
    "gold_filter_funnel": GOLD_FILTER_FUNNEL,
    "view_month": VIEW_MONTH,
    "view_month_bi": VIEW_MONTH_BI,
    "view_year": VIEW_YEAR,
    "view_year_bi": VIEW_YEAR_BI,
    "yearly_sales_count": YEARLY_SALES_COUNT,
    "latest_ingest": LATEST_INGEST,
    "view_year_current": VIEW_YEAR_CURRENT,
    "view_year_latest_per_scope": VIEW_YEAR_LATEST_PER_SCOPE,
    "limited_month_report": LIMITED_MONTH_REPORT,
    "ingest_scope_coverage": INGEST_SCOPE_COVERAGE,
    "price_trend": PRICE_TREND,
    "sales_volume": SALES_VOLUME,
    "top_price_communes": TOP_PRICE_COMMUNES,
    "slice_market": SLICE_MARKET,
    "commune_growth": COMMUNE_GROWTH,
    "department_comparison": DEPARTMENT_COMPARISON,
    "monthly_spikes": MONTHLY_SPIKES,
    "region_comparison": REGION_COMPARISON,
    "rolling_year_median": ROLLING_YEAR_MEDIAN,
    "property_type_mix": PROPERTY_TYPE_MIX,
    "trend_gap_fill": TREND_GAP_FILL,
    "sales_per_inhabitant": SALES_PER_INHABITANT,
    "price_histogram": PRICE_HISTOGRAM,
    "price_outliers": PRICE_OUTLIERS,
    "ingest_row_counts": INGEST_ROW_COUNTS,
    "filter_department": FILTER_DEPARTMENT,
    "late_sales": LATE_SALES,
    "line_quality_profile": LINE_QUALITY_PROFILE,
    "commune_name_variants": COMMUNE_NAME_VARIANTS,
    "department_code_audit": DEPARTMENT_CODE_AUDIT,
    "duplicate_lines_report": DUPLICATE_LINES_REPORT,
    "ingest_run_status": INGEST_RUN_STATUS,
    "requested_scopes": REQUESTED_SCOPES,
    "file_checksum": FILE_CHECKSUM,
    "ingest_diff": INGEST_DIFF,
    "repeat_parcel_sales": REPEAT_PARCEL_SALES,
    "apply_ingest_runs": APPLY_INGEST_RUNS,
    "incremental_gold_refresh": INCREMENTAL_GOLD_REFRESH,
    "streaming_line_dedup": STREAMING_LINE_DEDUP,
    "streaming_monthly_counts": STREAMING_MONTHLY_COUNTS,
    "streaming_monthly_gold": STREAMING_MONTHLY_GOLD,
}


def all_queries() -> dict[str, str]:
    """Reference SQL by query name."""
    return dict(_ALL)
