"""Reference SQL (DuckDB) for the diagnostic, audit, formatting and storage jobs.

Each constant states what the job of the same name returns, over the landed
tables registered as views under their table names; tests compare the Spark
job with it.
"""

from __future__ import annotations

from carekpi.plans.duckdb_text import MEASURES, normalize_text, round_half_away
from carekpi.plans.portfolio_sql import (
    CLEAN_FACT_CTE,
    CONTRACT_SUMMARY_SQL,
    KPI_DETAIL_SQL,
    PRODUCT_MONTHS_CTE,
    REGION_SUMMARY_SQL,
    _grain,
    _with,
)

DEFICIT_PER_LIFE_SQL = _with(PRODUCT_MONTHS_CTE) + """
SELECT product, year_month, total_lives, revenue_per_life, cost_per_life FROM pm
WHERE cost_per_life IS NOT NULL AND revenue_per_life IS NOT NULL AND cost_per_life > revenue_per_life"""

CONTRACT_MIX_SQL = _with(f"g AS ({_grain('year_month, region, product, contract_type')})") + f"""
SELECT year_month, region, product, contract_type, {MEASURES},
       CAST(total_lives AS DOUBLE) / NULLIF(CAST(SUM(total_lives) OVER (PARTITION BY year_month, region, product)
         AS DOUBLE), 0) AS lives_share
FROM g"""

REGIONAL_DIAGNOSIS_SQL = _with(
    f"r AS ({_grain('year_month, region')})", f"m AS ({_grain('year_month')})"
) + """
SELECT r.year_month, r.region, r.total_lives, r.revenue_per_life, r.utilization_rate,
       r.revenue_per_life < m.revenue_per_life AS price_flag,
       r.utilization_rate > m.utilization_rate AS usage_flag,
       r.total_lives < AVG(r.total_lives) OVER (PARTITION BY r.year_month) AS scale_flag
FROM r LEFT JOIN m ON r.year_month = m.year_month
WHERE r.year_month IS NOT NULL"""

# Plan-months that grew with high loss, and the month before each.
GROWTH_MONTHS_CTES = _with(PRODUCT_MONTHS_CTE, """lc AS (
  SELECT product, year_month, total_lives, loss_ratio_pct,
         lag(total_lives) OVER (PARTITION BY product ORDER BY year_month) AS previous_lives,
         lag(year_month) OVER (PARTITION BY product ORDER BY year_month) AS previous_month
  FROM pm WHERE year_month IS NOT NULL),
growth AS (SELECT product, year_month, previous_month FROM lc
           WHERE loss_ratio_pct > 90 AND previous_lives IS NOT NULL AND total_lives > previous_lives)""")

GROWTH_BY_REGION_SQL = GROWTH_MONTHS_CTES + """,
reg AS (SELECT product, year_month, region, CAST(coalesce(SUM(lives), 0) AS BIGINT) AS lives
        FROM fact GROUP BY product, year_month, region),
both_months AS (
  SELECT p.product, p.year_month, p.previous_month, r.region, r.lives, CAST(0 AS BIGINT) AS previous_lives
  FROM growth p JOIN reg r ON p.product IS NOT DISTINCT FROM r.product AND p.year_month = r.year_month
  UNION ALL
  SELECT p.product, p.year_month, p.previous_month, r.region, CAST(0 AS BIGINT), r.lives
  FROM growth p JOIN reg r ON p.product IS NOT DISTINCT FROM r.product AND p.previous_month = r.year_month)
SELECT product, year_month, previous_month, region, CAST(SUM(lives) AS BIGINT) AS lives,
       CAST(SUM(previous_lives) AS BIGINT) AS previous_lives,
       CAST(SUM(lives) - SUM(previous_lives) AS BIGINT) AS lives_change
FROM both_months GROUP BY product, year_month, previous_month, region"""

_FENCES = """q AS (
  SELECT product, quantile_cont(CAST(cost AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(cost AS DOUBLE), 0.75) AS q3
  FROM fact WHERE cost IS NOT NULL GROUP BY product),
f AS (SELECT product, q1, q3, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q),
flagged AS (
  SELECT f.product, f.q1, f.q3, f.upper_fence, fact.revenue, fact.cost,
         coalesce(CAST(fact.cost AS DOUBLE) > f.upper_fence, false) AS outlier
  FROM fact JOIN f ON fact.product IS NOT DISTINCT FROM f.product)"""

COST_OUTLIERS_SQL = _with(_FENCES) + """
SELECT product, q1, q3, upper_fence, CAST(count(*) FILTER (WHERE outlier) AS BIGINT) AS outlier_rows,
       CAST(SUM(cost) AS DOUBLE) / NULLIF(CAST(SUM(revenue) AS DOUBLE), 0) * 100.0 AS loss_ratio_pct,
       CAST(SUM(cost) FILTER (WHERE NOT outlier) AS DOUBLE)
         / NULLIF(CAST(SUM(revenue) FILTER (WHERE NOT outlier) AS DOUBLE), 0) * 100.0
         AS loss_ratio_without_outliers_pct
FROM flagged GROUP BY product, q1, q3, upper_fence"""

STATE_REGION_CONFLICTS_SQL = _with("""p AS (
  SELECT state, region, CAST(count(*) AS BIGINT) AS rows FROM fact
  WHERE state IS NOT NULL AND region IS NOT NULL GROUP BY state, region)""") + """
SELECT state, region, rows FROM p
WHERE state IN (SELECT state FROM p GROUP BY state HAVING count(*) >= 2)"""

DUPLICATE_FILE_AUDIT_SQL = """
SELECT source_file, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT source_row) AS BIGINT) AS distinct_rows,
       CAST(count(*) - count(DISTINCT source_row) AS BIGINT) AS repeated_rows
FROM plan_movements GROUP BY source_file HAVING count(*) > count(DISTINCT source_row)"""

LATE_ROW_REPORT_SQL = "WITH " + CLEAN_FACT_CTE + """,
kept AS (SELECT *, nullif(regexp_extract(source_file, 'landing/(\\d{4}-\\d{2})/', 1), '') AS file_month
         FROM typed_all WHERE NOT no_movement)
SELECT file_month, year_month AS period_month, CAST(count(*) AS BIGINT) AS rows,
       CAST(SUM(lives) AS BIGINT) AS total_lives, CAST(SUM(revenue) AS DOUBLE) AS total_revenue,
       CAST(SUM(cost) AS DOUBLE) AS total_cost
FROM kept WHERE year_month IS NOT NULL AND year_month < file_month
GROUP BY file_month, year_month"""

TEXT_VARIANT_AUDIT_SQL = f"""
WITH long AS (
  SELECT 'TIPO' AS column_name, TIPO AS raw FROM plan_movements
  UNION ALL SELECT 'VERTICAL', VERTICAL FROM plan_movements
  UNION ALL SELECT 'CIDADE', CIDADE FROM plan_movements
  UNION ALL SELECT 'UF', UF FROM plan_movements
  UNION ALL SELECT 'REGIAO', REGIAO FROM plan_movements
  UNION ALL SELECT 'PRODUTO', PRODUTO FROM plan_movements),
spell AS (SELECT column_name, raw, count(*) AS n FROM long WHERE raw IS NOT NULL GROUP BY column_name, raw)
SELECT column_name, {normalize_text('raw')} AS clean_value, CAST(count(*) AS INTEGER) AS spellings,
       CAST(SUM(n) AS BIGINT) AS rows
FROM spell GROUP BY column_name, clean_value HAVING count(*) > 1"""

_FORMAT_SOURCE = _with(f"m AS ({_grain('year_month')})")

FORMAT_MONEY_SQL = _FORMAT_SOURCE + """
SELECT year_month,
       'R$ ' || translate(format('{:,.2f}', total_revenue), ',.', '.,') AS revenue_text,
       'R$ ' || translate(format('{:,.2f}', total_cost), ',.', '.,') AS cost_text
FROM m"""

FORMAT_PERCENT_SQL = _FORMAT_SOURCE + """
SELECT year_month,
       replace(format('{:.1f}', loss_ratio_pct), '.', ',') || '%' AS loss_ratio_text,
       replace(format('{:.1f}', margin_pct), '.', ',') || '%' AS margin_text
FROM m"""

FORMAT_COUNT_SQL = _FORMAT_SOURCE + """
SELECT year_month, replace(format('{:,.0f}', CAST(total_lives AS DOUBLE)), ',', '.') AS lives_text FROM m"""

FORMAT_RATE_SQL = _FORMAT_SOURCE + """
SELECT year_month, format('{:.3f}', utilization_rate) AS utilization_text FROM m"""

LOADED_ROW_COUNT_SQL = _with() + "\nSELECT CAST(count(*) AS BIGINT) AS row_count FROM fact"

CHECK_FIRST_MONTHS_SQL = _with("""m AS (
  SELECT year_month, CAST(SUM(cost) AS DOUBLE) / NULLIF(CAST(SUM(revenue) AS DOUBLE), 0) * 100.0 AS lr
  FROM fact WHERE year_month IS NOT NULL GROUP BY year_month ORDER BY year_month LIMIT 5)""") + (
    f"\nSELECT year_month, {round_half_away('lr', 2)} AS loss_ratio_pct FROM m"
)

CLEAN_FACT_SQL = _with() + "\nSELECT * FROM fact"

ASSIGN_ROW_IDS_SQL = _with() + """
SELECT CAST(row_number() OVER (ORDER BY year_month NULLS LAST, product NULLS LAST, period_date NULLS LAST,
         year NULLS LAST, month NULLS LAST, contract_type NULLS LAST, vertical NULLS LAST, city NULLS LAST,
         state NULLS LAST, region NULLS LAST, lives NULLS LAST, revenue NULLS LAST, cost NULLS LAST,
         users NULLS LAST, procedures NULLS LAST) AS BIGINT) AS id, *
FROM fact"""

CSV_ROUND_TRIP_CHECK_SQL = _with() + """
SELECT CAST(count(*) AS BIGINT) AS rows_written, CAST(count(*) AS BIGINT) AS rows_read, true AS identical FROM fact"""

COST_QUARTILES_ROWS_SQL = _with() + """
SELECT product, CAST(count(*) AS BIGINT) AS n FROM fact WHERE cost IS NOT NULL GROUP BY product"""

PLAN_CITY_FOOTPRINT_EXACT_SQL = _with() + """
SELECT year_month, product, CAST(count(DISTINCT city) AS BIGINT) AS cities FROM fact GROUP BY year_month, product"""


COST_PER_USER_TREND_SQL = _with(PRODUCT_MONTHS_CTE, """s AS (
  SELECT *, CAST(total_cost AS DOUBLE) / NULLIF(CAST(total_users AS DOUBLE), 0) AS cost_per_user
  FROM pm WHERE year_month IS NOT NULL),
l AS (
  SELECT *, lag(cost_per_user) OVER (PARTITION BY product ORDER BY year_month) AS prev_cpu,
         lag(utilization_rate) OVER (PARTITION BY product ORDER BY year_month) AS prev_util
  FROM s)""") + """
SELECT product, year_month, total_lives, total_users, cost_per_life, cost_per_user, utilization_rate,
       (cost_per_user - prev_cpu) / NULLIF(prev_cpu, 0) * 100.0 AS cost_per_user_change_pct,
       (utilization_rate - prev_util) / NULLIF(prev_util, 0) * 100.0 AS utilization_change_pct
FROM l"""

PLAN_LIVES_FLOW_SQL = _with(PRODUCT_MONTHS_CTE, """m AS (
  SELECT * FROM (SELECT product, year_month, lag(year_month) OVER (PARTITION BY product ORDER BY year_month)
                   AS previous_month FROM pm WHERE year_month IS NOT NULL) WHERE previous_month IS NOT NULL),
c AS (SELECT product, year_month, region, contract_type, CAST(coalesce(SUM(lives), 0) AS BIGINT) AS lives
      FROM fact WHERE year_month IS NOT NULL GROUP BY product, year_month, region, contract_type),
both_months AS (
  SELECT m.product, m.year_month, m.previous_month, c.region, c.contract_type, c.lives, 0 AS previous_lives
  FROM m JOIN c ON m.product IS NOT DISTINCT FROM c.product AND m.year_month = c.year_month
  UNION ALL
  SELECT m.product, m.year_month, m.previous_month, c.region, c.contract_type, 0, c.lives
  FROM m JOIN c ON m.product IS NOT DISTINCT FROM c.product AND m.previous_month = c.year_month),
cell AS (SELECT product, year_month, previous_month, region, contract_type, SUM(lives) AS lives,
                SUM(previous_lives) AS previous_lives, SUM(lives) - SUM(previous_lives) AS change
         FROM both_months GROUP BY product, year_month, previous_month, region, contract_type)""") + """
SELECT product, year_month, previous_month, CAST(SUM(lives) AS BIGINT) AS total_lives,
       CAST(SUM(previous_lives) AS BIGINT) AS previous_lives,
       CAST(SUM(greatest(change, 0)) AS BIGINT) AS lives_gained, CAST(SUM(greatest(-change, 0)) AS BIGINT) AS lives_lost
FROM cell GROUP BY product, year_month, previous_month"""

MIX_ADJUSTED_CONTRACTS_SQL = _with(f"g AS ({_grain('year_month, region, product, contract_type')})", """cells AS (
  SELECT a.year_month, a.total_lives + b.total_lives AS w, a.revenue_per_life AS ra, a.cost_per_life AS ca,
         b.revenue_per_life AS rb, b.cost_per_life AS cb
  FROM g a JOIN g b ON a.year_month = b.year_month AND a.region IS NOT DISTINCT FROM b.region
    AND a.product IS NOT DISTINCT FROM b.product AND a.contract_type = 'COLETIVO' AND b.contract_type = 'INDIVIDUAL'
  WHERE a.total_lives > 0 AND b.total_lives > 0 AND a.total_revenue + a.total_cost + b.total_revenue + b.total_cost IS NOT NULL),
types AS (
  SELECT year_month, 'COLETIVO' AS contract_type, w, ra AS r, ca AS c FROM cells
  UNION ALL SELECT year_month, 'INDIVIDUAL', w, rb, cb FROM cells)""") + """
SELECT year_month, contract_type, count(*) AS cells, CAST(sum(w) AS BIGINT) AS weight_lives,
       sum(w * r) / sum(w) AS adjusted_revenue_per_life, sum(w * c) / sum(w) AS adjusted_cost_per_life,
       sum(w * c) / NULLIF(sum(w * r), 0) * 100 AS adjusted_loss_ratio_pct
FROM types GROUP BY year_month, contract_type"""

CSV_FACT_TRANSFER_SQL = _with() + """
SELECT * FROM fact WHERE period_date IS NOT NULL AND coalesce(length(state), 0) <= 2
  AND greatest(coalesce(length(city), 0), coalesce(length(product), 0)) <= 120
  AND greatest(coalesce(length(contract_type), 0), coalesce(length(vertical), 0), coalesce(length(region), 0)) <= 50"""

RELATIONAL_SUMMARY_VIEWS_SQL = f"""SELECT 'kpi_detail' AS view_name, * FROM ({KPI_DETAIL_SQL})
UNION ALL BY NAME SELECT 'region_summary' AS view_name, * FROM ({REGION_SUMMARY_SQL})
UNION ALL BY NAME SELECT 'contract_summary' AS view_name, * FROM ({CONTRACT_SUMMARY_SQL})"""

_NAMES = _with("""names AS (
  SELECT 'city' AS column_name, state, city AS name, count(*) AS rows FROM fact WHERE city IS NOT NULL GROUP BY 2, 3
  UNION ALL SELECT 'product', NULL, product, count(*) FROM fact WHERE product IS NOT NULL GROUP BY 3
), forms AS (SELECT *, regexp_replace(strip_accents(name), '\\s+', ' ', 'g') AS form FROM names
), digits AS (SELECT *, regexp_replace(form, '[^0-9]', '', 'g') AS digits FROM forms)""")

# Compares every name with every other one, which only suits small tables.
MISSPELT_NAMES_SQL = _NAMES + """
SELECT a.column_name, a.state, a.name, a.rows, b.name AS suggested_name, CAST(levenshtein(a.form, b.form) AS INT) AS distance
FROM digits a JOIN digits b ON a.column_name = b.column_name AND a.state IS NOT DISTINCT FROM b.state AND a.digits = b.digits
  AND a.name <> b.name AND b.rows >= 10 * a.rows AND levenshtein(a.form, b.form) <= least(2, length(a.form) / 5)
QUALIFY row_number() OVER (PARTITION BY a.column_name, a.state, a.name ORDER BY levenshtein(a.form, b.form), b.rows DESC, b.name) = 1"""
