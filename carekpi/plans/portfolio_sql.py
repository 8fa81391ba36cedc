"""Reference SQL (DuckDB) for the portfolio KPI jobs of :mod:`carekpi.plans.portfolio`.

Each constant states in SQL what the job of the same name returns, over the
landed tables registered as views under their table names.  Tests compare the
Spark job with it.  Ordering is not part of the comparison.
"""

from __future__ import annotations

from carekpi.plans.duckdb_text import MEASURES, TOTALS, kpis, normalize_text, round_half_away, to_cents_decimal

# The clean fact as a CTE: typed and normalised movement rows, no-movement rows dropped.
CLEAN_FACT_CTE = f"""
typed AS (
  SELECT source_file, source_row,
         CAST(PERIODO AS DATE) AS period_date,
         {normalize_text('TIPO')} AS contract_type,
         {normalize_text('VERTICAL')} AS vertical,
         {normalize_text('CIDADE')} AS city,
         {normalize_text('UF')} AS state,
         {normalize_text('REGIAO')} AS region,
         {normalize_text('PRODUTO')} AS product,
         TRY_CAST(VIDAS AS INTEGER) AS lives,
         {to_cents_decimal('RECEITA')} AS revenue,
         {to_cents_decimal('CUSTO')} AS cost,
         TRY_CAST(USUARIOS AS INTEGER) AS users,
         TRY_CAST(PROCEDIMENTOS AS INTEGER) AS procedures
  FROM plan_movements
),
typed_all AS (
  SELECT source_file, source_row, period_date,
         CAST(year(period_date) AS INTEGER) AS year, CAST(month(period_date) AS INTEGER) AS month,
         strftime(period_date, '%Y-%m') AS year_month,
         contract_type, vertical, city, state, region, product, lives, revenue, cost, users, procedures,
         coalesce(revenue = 0, false) AND coalesce(cost = 0, false) AS no_movement
  FROM typed
),
fact AS (
  SELECT period_date, year, month, year_month, contract_type, vertical, city, state, region, product,
         lives, revenue, cost, users, procedures
  FROM typed_all WHERE NOT no_movement
)"""


def _grain(keys: str, source: str = "fact") -> str:
    """Totals and KPIs of ``source`` grouped by ``keys``."""
    return (
        f"SELECT {keys}, {MEASURES} FROM (SELECT *, {kpis()} FROM "
        f"(SELECT {keys}, {TOTALS} FROM {source} GROUP BY {keys}))"
    )


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join([CLEAN_FACT_CTE, *ctes])


DETAIL_KEYS = "year_month, year, month, contract_type, vertical, region, state, product"

PRODUCT_MONTHS_CTE = f"pm AS ({_grain('year_month, product')})"
DETAIL_CTE = f"detail AS ({_grain(DETAIL_KEYS)})"
LATEST_CTE = "latest AS (SELECT max(year_month) AS m FROM fact)"


def _r(col: str, places: int) -> str:
    return f"{round_half_away(col, places)} AS {col}"


AGGREGATE_KPIS_SQL = _with() + "\n" + _grain("vertical, state")

ROW_KPIS_SQL = _with() + "\nSELECT *, " + kpis("lives", "revenue", "cost", "users") + " FROM fact"

KPI_DETAIL_SQL = _with() + "\n" + _grain(DETAIL_KEYS)

REGION_SUMMARY_SQL = _with(f"g AS ({_grain('year_month, region')})") + (
    "\nSELECT year_month, region, total_lives, total_revenue, total_cost, loss_ratio_pct, margin_pct FROM g"
)

CONTRACT_SUMMARY_SQL = _with(f"g AS ({_grain('year_month, contract_type')})") + (
    "\nSELECT year_month, contract_type, total_lives, total_revenue, total_cost, loss_ratio_pct, "
    "revenue_per_life, cost_per_life, utilization_rate FROM g"
)

MONTHLY_KPIS_SQL = _with() + "\n" + _grain("year_month")
PRODUCT_MONTHLY_KPIS_SQL = _with() + "\n" + _grain("year_month, product")
REGION_MONTHLY_KPIS_SQL = _with() + "\n" + _grain("year_month, region")
CONTRACT_MONTHLY_KPIS_SQL = _with() + "\n" + _grain("year_month, contract_type")

LOSS_RATIO_BY_PRODUCT_SQL = _with() + """
SELECT year_month, product, CAST(SUM(revenue) AS DOUBLE) AS total_revenue, CAST(SUM(cost) AS DOUBLE) AS total_cost,
       CAST(SUM(cost) AS DOUBLE) / NULLIF(CAST(SUM(revenue) AS DOUBLE), 0) * 100.0 AS loss_ratio_pct
FROM fact GROUP BY year_month, product"""

MONTHLY_TREND_SQL = _with(DETAIL_CTE, """t AS (
  SELECT year_month, CAST(SUM(CAST(total_revenue AS DECIMAL(38,2))) AS DOUBLE) AS rev,
         CAST(SUM(CAST(total_cost AS DECIMAL(38,2))) AS DOUBLE) AS cost
  FROM detail GROUP BY year_month),
u AS (SELECT year_month, cost / NULLIF(rev, 0) * 100.0 AS loss_ratio_pct,
             (rev - cost) / NULLIF(rev, 0) * 100.0 AS margin_pct FROM t)""") + f"""
SELECT year_month, {_r('loss_ratio_pct', 2)}, {_r('margin_pct', 2)} FROM u"""

_FILLED = (
    "coalesce(total_lives, 0) AS total_lives, coalesce(total_revenue, 0) AS total_revenue, "
    "coalesce(total_cost, 0) AS total_cost, coalesce(total_users, 0) AS total_users, "
    "coalesce(total_procedures, 0) AS total_procedures, coalesce(revenue_per_life, 0) AS revenue_per_life, "
    "coalesce(cost_per_life, 0) AS cost_per_life, coalesce(loss_ratio_pct, 0) AS loss_ratio_pct, "
    "coalesce(margin_pct, 0) AS margin_pct, coalesce(utilization_rate, 0) AS utilization_rate"
)

FILL_MISSING_KPIS_SQL = _with(PRODUCT_MONTHS_CTE) + f"\nSELECT year_month, product, {_FILLED} FROM pm"

ROUND_REPORT_SQL = _with(PRODUCT_MONTHS_CTE) + f"""
SELECT year_month, product, total_lives, {_r('total_revenue', 2)}, {_r('total_cost', 2)}, total_users,
       total_procedures, {_r('revenue_per_life', 2)}, {_r('cost_per_life', 2)}, {_r('loss_ratio_pct', 1)},
       {_r('margin_pct', 1)}, {_r('utilization_rate', 4)}
FROM pm"""

DASHBOARD_GRAIN_CUBE_SQL = _with(
    f"m AS ({_grain('year_month')})",
    f"p AS ({_grain('year_month, product')})",
    f"r AS ({_grain('year_month, region')})",
    f"c AS ({_grain('year_month, contract_type')})",
) + f"""
SELECT 'month' AS grain, year_month, NULL::VARCHAR AS product, NULL::VARCHAR AS region,
       NULL::VARCHAR AS contract_type, {MEASURES} FROM m
UNION ALL SELECT 'product', year_month, product, NULL, NULL, {MEASURES} FROM p
UNION ALL SELECT 'region', year_month, NULL, region, NULL, {MEASURES} FROM r
UNION ALL SELECT 'contract_type', year_month, NULL, NULL, contract_type, {MEASURES} FROM c"""

LATEST_MONTH_SQL = _with() + "\nSELECT max(year_month) AS latest_month FROM fact"

LATEST_MONTH_ROWS_SQL = _with(LATEST_CTE) + "\nSELECT fact.* FROM fact, latest WHERE fact.year_month = latest.m"

INDICATOR_REPORT_SQL = _with(DETAIL_CTE) + f"""
SELECT year_month, product, total_lives, {_r('revenue_per_life', 2)}, {_r('cost_per_life', 2)},
       {_r('loss_ratio_pct', 1)}, {_r('margin_pct', 1)}, {_r('utilization_rate', 4)}
FROM detail"""

LOW_VOLUME_SLICES_SQL = _with(DETAIL_CTE) + f"""
SELECT product, year_month, total_lives, {_r('loss_ratio_pct', 1)}
FROM detail WHERE total_lives < 30 AND loss_ratio_pct IS NOT NULL"""

DEFICIT_SLICES_SQL = _with(DETAIL_CTE) + f"""
SELECT product, year_month, total_lives, {_r('total_revenue', 2)}, {_r('total_cost', 2)},
       {_r('loss_ratio_pct', 1)}, {_r('margin_pct', 1)}
FROM detail WHERE loss_ratio_pct > 100 OR margin_pct < 0"""

REGIONAL_COMPARISON_SQL = _with(f"g AS ({_grain('year_month, region')})") + f"""
SELECT region, year_month, total_lives, {_r('total_revenue', 2)}, {_r('total_cost', 2)},
       {_r('loss_ratio_pct', 1)}, {_r('margin_pct', 1)}
FROM g"""

CONTRACT_COMPARISON_SQL = _with(f"g AS ({_grain('year_month, contract_type')})") + f"""
SELECT contract_type, year_month, total_lives, {_r('revenue_per_life', 2)}, {_r('cost_per_life', 2)},
       {_r('loss_ratio_pct', 1)}, {_r('utilization_rate', 4)}
FROM g"""

_CPL_CHANGE = """SELECT product, year_month, total_lives, cost_per_life, previous_cost_per_life,
       (cost_per_life - previous_cost_per_life) / NULLIF(previous_cost_per_life, 0) * 100.0 AS cost_change_pct
FROM (SELECT *, lag(cost_per_life) OVER (PARTITION BY product ORDER BY year_month) AS previous_cost_per_life
      FROM {src} WHERE year_month IS NOT NULL)"""

_LIVES_CHANGE = """SELECT product, year_month, total_lives, loss_ratio_pct, previous_lives,
       CAST(total_lives - previous_lives AS DOUBLE) / NULLIF(CAST(previous_lives AS DOUBLE), 0) * 100.0
         AS lives_growth_pct
FROM (SELECT *, lag(total_lives) OVER (PARTITION BY product ORDER BY year_month) AS previous_lives
      FROM {src} WHERE year_month IS NOT NULL)"""

COST_PER_LIFE_CHANGE_SQL = _with(PRODUCT_MONTHS_CTE) + "\n" + _CPL_CHANGE.format(src="pm")
LIVES_CHANGE_SQL = _with(PRODUCT_MONTHS_CTE) + "\n" + _LIVES_CHANGE.format(src="pm")

COST_INCREASES_SQL = _with(PRODUCT_MONTHS_CTE, f"ch AS ({_CPL_CHANGE.format(src='pm')})") + f"""
SELECT product, year_month, {_r('cost_per_life', 2)}, {_r('previous_cost_per_life', 2)}, {_r('cost_change_pct', 1)}
FROM ch WHERE cost_change_pct > 10"""

GROWTH_HIGH_LOSS_SQL = _with(PRODUCT_MONTHS_CTE, f"ch AS ({_LIVES_CHANGE.format(src='pm')})") + f"""
SELECT product, year_month, total_lives, previous_lives, {_r('lives_growth_pct', 1)}, {_r('loss_ratio_pct', 1)}
FROM ch WHERE loss_ratio_pct > 90 AND previous_lives IS NOT NULL AND total_lives > previous_lives"""

_RANKING = "ranking AS (SELECT product, " + _FILLED.replace(", coalesce(", ",\n coalesce(") + \
    " FROM pm, latest WHERE pm.year_month = latest.m)"

PRODUCT_RANKING_SQL = _with(PRODUCT_MONTHS_CTE, LATEST_CTE, _RANKING) + f"""
SELECT product, {MEASURES}, coalesce(loss_ratio_pct > 100 OR margin_pct < 0, false) AS is_deficit FROM ranking"""

DEFICIT_PRODUCTS_SQL = PRODUCT_RANKING_SQL.replace(
    "AS is_deficit FROM ranking", "AS is_deficit FROM ranking WHERE loss_ratio_pct > 100 OR margin_pct < 0"
)

LOW_VOLUME_PRODUCTS_SQL = PRODUCT_RANKING_SQL + """
WHERE total_lives < 30
ORDER BY total_lives ASC, loss_ratio_pct DESC NULLS LAST, product ASC NULLS LAST LIMIT 10"""

REGION_RANKING_SQL = _with(f"g AS ({_grain('year_month, region')})", LATEST_CTE) + (
    "\nSELECT region, " + _FILLED + " FROM g, latest WHERE g.year_month = latest.m"
)

CONTRACT_SNAPSHOT_SQL = _with(f"g AS ({_grain('year_month, contract_type')})", LATEST_CTE) + (
    "\nSELECT contract_type, " + _FILLED + " FROM g, latest WHERE g.year_month = latest.m"
)

TOP_PRODUCTS_BY_LOSS_SQL = _with(LATEST_CTE, """p AS (
  SELECT product, CAST(SUM(lives) AS BIGINT) AS total_lives,
         CAST(SUM(cost) AS DOUBLE) / NULLIF(CAST(SUM(revenue) AS DOUBLE), 0) * 100.0 AS loss_ratio_pct
  FROM fact, latest WHERE fact.year_month = latest.m GROUP BY product HAVING SUM(lives) >= 30
  ORDER BY loss_ratio_pct DESC NULLS LAST, product ASC NULLS LAST LIMIT 12)""") + f"""
SELECT product, total_lives, {_r('loss_ratio_pct', 2)} FROM p"""

_FILLED_PM = f"fpm AS (SELECT year_month, product, {_FILLED} FROM pm)"

TOP_COST_ALERTS_SQL = _with(PRODUCT_MONTHS_CTE, _FILLED_PM, f"ch AS ({_CPL_CHANGE.format(src='fpm')})") + """
SELECT * FROM ch WHERE cost_change_pct > 10 AND total_lives >= 30
ORDER BY cost_change_pct DESC NULLS LAST, product ASC NULLS LAST, year_month ASC NULLS LAST LIMIT 10"""

TOP_GROWTH_ALERTS_SQL = _with(PRODUCT_MONTHS_CTE, _FILLED_PM, f"ch AS ({_LIVES_CHANGE.format(src='fpm')})") + """
SELECT product, year_month, total_lives, previous_lives, lives_growth_pct, loss_ratio_pct
FROM ch WHERE loss_ratio_pct > 90 AND previous_lives > 0 AND total_lives > previous_lives
ORDER BY loss_ratio_pct DESC NULLS LAST, product ASC NULLS LAST, year_month ASC NULLS LAST LIMIT 10"""

CHECK_TOP_SLICES_SQL = _with(DETAIL_CTE, LATEST_CTE, """t AS (
  SELECT detail.* FROM detail, latest WHERE detail.year_month = latest.m AND total_lives >= 10
  ORDER BY loss_ratio_pct DESC NULLS LAST, product ASC NULLS LAST, year_month ASC NULLS LAST, year ASC NULLS LAST,
           month ASC NULLS LAST, contract_type ASC NULLS LAST, vertical ASC NULLS LAST, region ASC NULLS LAST,
           state ASC NULLS LAST
  LIMIT 5)""") + f"\nSELECT product, year_month, {_r('loss_ratio_pct', 1)} FROM t"

CHECK_CONTRACT_SAMPLE_SQL = _with(f"g AS ({_grain('year_month, contract_type')})", """t AS (
  SELECT * FROM g ORDER BY year_month ASC NULLS LAST, contract_type ASC NULLS LAST LIMIT 10)""") + f"""
SELECT contract_type, year_month, {_r('loss_ratio_pct', 1)}, {_r('revenue_per_life', 2)} FROM t"""

MOVING_LOSS_RATIO_SQL = _with(PRODUCT_MONTHS_CTE, """w AS (
  SELECT product, year_month, total_lives,
         SUM(total_revenue) OVER win AS moving_revenue, SUM(total_cost) OVER win AS moving_cost
  FROM (SELECT *, CAST(substr(year_month, 1, 4) AS INTEGER) * 12 + CAST(substr(year_month, 6, 2) AS INTEGER) AS mi
        FROM pm WHERE year_month IS NOT NULL)
  WINDOW win AS (PARTITION BY product ORDER BY mi RANGE BETWEEN 2 PRECEDING AND CURRENT ROW))""") + """
SELECT product, year_month, total_lives, moving_revenue, moving_cost,
       moving_cost / NULLIF(moving_revenue, 0) * 100.0 AS moving_loss_ratio_pct FROM w"""

RELIABILITY_FLAG_SQL = _with(PRODUCT_MONTHS_CTE, """w AS (
  SELECT product, year_month, total_lives, loss_ratio_pct,
         CAST(count(*) OVER (PARTITION BY product ORDER BY year_month
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS months_observed
  FROM pm WHERE year_month IS NOT NULL)""") + """
SELECT *, coalesce(total_lives >= 30 AND months_observed >= 2, false) AS is_reliable FROM w"""

PERSISTENT_DEFICIT_SQL = _with(PRODUCT_MONTHS_CTE, """q AS (
  SELECT *, CAST(substr(year_month, 1, 4) AS INTEGER) * 12 + CAST(substr(year_month, 6, 2) AS INTEGER) AS mi
  FROM pm WHERE year_month IS NOT NULL AND total_lives >= 30 AND (loss_ratio_pct > 100 OR margin_pct < 0)),
i AS (SELECT *, mi - row_number() OVER (PARTITION BY product ORDER BY mi) AS island FROM q),
runs AS (
  SELECT product, min(year_month) AS first_month, max(year_month) AS last_month,
         CAST(count(*) AS INTEGER) AS months, CAST(SUM(total_lives) AS BIGINT) AS total_lives,
         CAST(SUM(CAST(total_revenue AS DECIMAL(38,2))) AS DOUBLE) AS rev,
         CAST(SUM(CAST(total_cost AS DECIMAL(38,2))) AS DOUBLE) AS cost
  FROM i GROUP BY product, island)""") + """
SELECT product, first_month, last_month, months, total_lives, cost / NULLIF(rev, 0) * 100.0 AS loss_ratio_pct
FROM runs WHERE months >= 3"""

MONTH_GAP_REPORT_SQL = _with(PRODUCT_MONTHS_CTE, """s AS (
  SELECT product, CAST(substr(year_month, 1, 4) AS INTEGER) * 12 + CAST(substr(year_month, 6, 2) AS INTEGER) - 1 AS mi
  FROM pm WHERE year_month IS NOT NULL),
n AS (SELECT product, mi, lead(mi) OVER (PARTITION BY product ORDER BY mi) AS nmi FROM s),
g AS (SELECT product, unnest(range(mi + 1, nmi)) AS gap FROM n WHERE nmi > mi + 1)""") + """
SELECT product, printf('%04d-%02d', CAST(floor(gap / 12) AS INTEGER), CAST(gap - floor(gap / 12) * 12 + 1 AS INTEGER))
       AS missing_month
FROM g"""

CLEANING_AUDIT_SQL = _with() + """
SELECT CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) FILTER (WHERE no_movement) AS BIGINT) AS rows_dropped,
       CAST(count(*) FILTER (WHERE NOT no_movement) AS BIGINT) AS rows_kept
FROM typed_all"""
