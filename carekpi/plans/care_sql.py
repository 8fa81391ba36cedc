"""Reference SQL (DuckDB) of the jobs over care claims."""

from __future__ import annotations

from carekpi.plans.analyses_sql import GROWTH_MONTHS_CTES
from carekpi.plans.duckdb_text import normalize_text, to_cents_decimal

_SETTLED = f"""current AS (
  SELECT * FROM care_claims QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY version DESC) = 1
), settled AS (
  SELECT c.*, m.plan_name, m.birth_date, m.sales_channel, m.start_date, m.waiting_until, p.provider_type,
    list_filter([
      CASE WHEN m.member_id IS NULL THEN 'member' END,
      CASE WHEN p.provider_id IS NULL THEN 'provider' END,
      CASE WHEN c.service_date IS NULL OR c.service_date < m.start_date OR c.service_date > m.end_date THEN 'coverage' END,
      CASE WHEN c.items IS NULL OR len(c.items) = 0 OR len(list_filter(c.items, lambda i: i IS NULL OR i.quantity IS NULL
             OR i.quantity < 1 OR i.amount IS NULL OR i.amount < 0 OR {to_cents_decimal('i.amount')} IS NULL)) > 0 THEN 'items' END
    ], lambda v: v IS NOT NULL) AS violations
  FROM current c LEFT JOIN plan_members m ON c.member_id = m.member_id LEFT JOIN care_providers p ON c.provider_id = p.provider_id
  WHERE NOT c.cancelled
), items AS (
  SELECT * EXCLUDE (items), unnest(items) AS item FROM settled WHERE len(violations) = 0
), priced AS (
  SELECT *, {to_cents_decimal('item.amount')} AS amount FROM items
)"""

_AGE = "(year(service_date) - year(birth_date) - CAST(strftime(service_date, '%m%d') < strftime(birth_date, '%m%d') AS INT))"

_CARE_ROW = f"""SELECT claim_id, strftime(service_date, '%Y-%m') AS year_month, service_date, member_id,
    {normalize_text('plan_name')} AS product, {normalize_text('sales_channel')} AS sales_channel,
    CASE WHEN birth_date > service_date OR birth_date IS NULL THEN NULL
         WHEN {_AGE} >= 59 THEN '59+' WHEN {_AGE} <= 18 THEN '0-18'
         ELSE CAST(({_AGE} - 19) // 5 * 5 + 19 AS VARCHAR) || '-' || CAST(({_AGE} - 19) // 5 * 5 + 23 AS VARCHAR) END AS age_band,
    CAST(datediff('month', start_date, service_date) AS INT) AS months_enrolled,
    coalesce(service_date < waiting_until, false) AS in_waiting_period, provider_id,
    {normalize_text('provider_type')} AS provider_type, {normalize_text('item.procedure_type')} AS procedure_type,
    item.quantity AS quantity, amount"""

_CARE = f"{_SETTLED}, care AS ({_CARE_ROW} FROM priced)"

CARE_CLAIMS_SQL = f"""WITH {_SETTLED}, totals AS (SELECT claim_id, CAST(sum(amount) AS DECIMAL(25,2)) AS total_amount FROM priced GROUP BY 1)
SELECT claim_id, version, len(violations) = 0 AS accepted, violations, member_id, provider_id, service_date, total_amount
FROM settled LEFT JOIN totals USING (claim_id)"""

CARE_FACT_SQL = f"WITH {_CARE} SELECT * FROM care"

PROVIDER_COST_INDEX_SQL = f"""WITH {_CARE}, prices AS (
  SELECT procedure_type, year(service_date) AS y, CAST(sum(amount) AS DOUBLE) / sum(quantity) AS price FROM care GROUP BY 1, 2
), totals AS (
  SELECT provider_id, count(*) AS items, CAST(sum(amount) AS DOUBLE) AS total_amount, sum(quantity * price) AS expected_amount
  FROM care c JOIN prices p ON c.procedure_type IS NOT DISTINCT FROM p.procedure_type AND year(c.service_date) = p.y GROUP BY 1
)
SELECT provider_id, provider_name, items, total_amount, expected_amount, total_amount / nullif(expected_amount, 0) AS cost_index
FROM totals JOIN care_providers USING (provider_id)"""

GROWTH_COST_DRIVERS_SQL = f"""{GROWTH_MONTHS_CTES}, {_CARE}, long AS (
  SELECT product, year_month, amount, unnest([
    {{'d': 'sales_channel', 'v': sales_channel}}, {{'d': 'age_band', 'v': age_band}},
    {{'d': 'months_enrolled', 'v': CAST(months_enrolled AS VARCHAR)}},
    {{'d': 'in_waiting_period', 'v': CAST(in_waiting_period AS VARCHAR)}}, {{'d': 'procedure_type', 'v': procedure_type}},
    {{'d': 'provider_id', 'v': CAST(provider_id AS VARCHAR)}}]) AS driver
  FROM care
), sums AS (
  SELECT g.product, g.year_month, g.previous_month, driver.d AS dimension, driver.v AS value,
    coalesce(sum(amount) FILTER (l.year_month = g.year_month), 0) AS amount,
    coalesce(sum(amount) FILTER (l.year_month = g.previous_month), 0) AS previous_amount
  FROM growth g JOIN long l ON g.product IS NOT DISTINCT FROM l.product AND l.year_month IN (g.year_month, g.previous_month)
  GROUP BY ALL
)
SELECT *, amount - previous_amount AS amount_change FROM sums"""

NEW_MEMBER_COST_CURVE_SQL = f"""WITH {_CARE}, bounds AS (
  SELECT CAST(min(year_month) || '-01' AS DATE) AS lo, CAST(max(year_month) || '-01' AS DATE) AS hi FROM care
), covered AS (
  SELECT {normalize_text('sales_channel')} AS sales_channel,
    unnest(range(greatest(0, datediff('month', start_date, lo)), datediff('month', start_date, least(coalesce(end_date, hi), hi)) + 1)) AS m
  FROM plan_members, bounds WHERE start_date IS NOT NULL AND (end_date IS NULL OR end_date >= start_date)
), counted AS (SELECT sales_channel, m, count(*) AS n FROM covered GROUP BY 1, 2
), costs AS (SELECT sales_channel, months_enrolled AS m, CAST(sum(amount) AS DOUBLE) AS total FROM care GROUP BY 1, 2)
SELECT a.sales_channel, CAST(a.m AS INT) AS months_enrolled, n AS member_months, coalesce(total, 0) AS total_amount,
  coalesce(total, 0) / n AS cost_per_member
FROM counted a LEFT JOIN costs b ON a.sales_channel IS NOT DISTINCT FROM b.sales_channel AND a.m = b.m"""


# Settles the log anew for every month.
_KNOWN = f"""ends AS (SELECT unnest(generate_series(min(date_trunc('month', received_at)), max(date_trunc('month', received_at)), INTERVAL 1 MONTH)) AS e FROM care_claims
), at_end AS (
  SELECT e, c.* FROM ends JOIN care_claims c ON date_trunc('month', received_at) <= e
  QUALIFY row_number() OVER (PARTITION BY e, claim_id ORDER BY version DESC) = 1
), priced_at AS (
  SELECT a.e, a.claim_id, a.provider_id, a.service_date, a.items, m.*, p.provider_type FROM at_end a
  JOIN plan_members m ON a.member_id = m.member_id JOIN care_providers p ON a.provider_id = p.provider_id
  WHERE NOT a.cancelled AND NOT (a.service_date IS NULL OR coalesce(a.service_date < m.start_date, false) OR coalesce(a.service_date > m.end_date, false))
    AND len(a.items) > 0 AND len(list_filter(a.items, lambda i: i IS NULL OR i.quantity IS NULL OR i.quantity < 1 OR i.amount IS NULL
          OR i.amount < 0 OR {to_cents_decimal('i.amount')} IS NULL)) = 0
)"""

_CARE_NAMES = (
    "claim_id, year_month, service_date, member_id, product, sales_channel, age_band, months_enrolled, in_waiting_period, "
    "provider_id, provider_type, procedure_type, quantity, amount"
)

CARE_FACT_SYNC_SQL = f"""WITH {_KNOWN}, items_at AS (SELECT * EXCLUDE (items), unnest(items) AS item FROM priced_at
), priced AS (SELECT *, {to_cents_decimal('item.amount')} AS amount FROM items_at
), care AS ({_CARE_ROW}, e FROM priced
), counted AS (SELECT e, {_CARE_NAMES}, count(*) AS n FROM care GROUP BY ALL
), steps AS (SELECT * FROM counted UNION ALL SELECT e + INTERVAL 1 MONTH, {_CARE_NAMES}, -n FROM counted WHERE e < (SELECT max(e) FROM ends)
), changes AS (SELECT e, {_CARE_NAMES}, sum(n) AS n FROM steps GROUP BY ALL HAVING sum(n) <> 0)
SELECT strftime(e, '%Y-%m') AS sync_month, CASE WHEN n > 0 THEN 'insert' ELSE 'delete' END AS action, {_CARE_NAMES}, CAST(abs(n) AS BIGINT) AS copies
FROM changes"""

CLAIMS_RUN_OFF_SQL = f"""WITH {_KNOWN}, items AS (SELECT e, date_trunc('month', service_date) AS s, unnest(items) AS item FROM priced_at
), sums AS (SELECT e, s, sum({to_cents_decimal('item.amount')}) AS amount FROM items GROUP BY 1, 2
), last AS (SELECT max(e) AS e FROM ends
), grid AS (
  SELECT s, ends.e, datediff('month', s, ends.e) AS k FROM (SELECT s FROM sums JOIN last USING (e)) g, ends WHERE ends.e >= s
), known AS (
  SELECT s, k, coalesce(amount, 0) AS known, lead(coalesce(amount, 0)) OVER (PARTITION BY s ORDER BY k) AS later FROM grid LEFT JOIN sums USING (e, s)
), factors AS (
  SELECT k, coalesce(CAST(sum(later) AS DOUBLE) / nullif(CAST(sum(known) FILTER (later IS NOT NULL) AS DOUBLE), 0), 1) AS f FROM known GROUP BY 1
), to_come AS (SELECT k, f, product(f) OVER (ORDER BY k DESC) AS g FROM factors)
SELECT strftime(s, '%Y-%m') AS service_month, CAST(k AS INT) AS months_after, CAST(known AS DOUBLE) AS known_amount, f AS growth_factor, known * g AS expected_amount
FROM known JOIN to_come USING (k)"""

HIGH_COST_EPISODES_SQL = f"""WITH {_SETTLED}, totals AS (SELECT claim_id, sum(amount) AS total FROM priced GROUP BY 1
), dated AS (
  SELECT member_id, {normalize_text('plan_name')} AS product, service_date, total,
    coalesce(service_date - lag(service_date) OVER (PARTITION BY member_id ORDER BY service_date, claim_id) > 30, true) AS new, claim_id
  FROM settled JOIN totals USING (claim_id)
), numbered AS (SELECT *, sum(CAST(new AS INT)) OVER (PARTITION BY member_id ORDER BY service_date, claim_id) AS run FROM dated
), episodes AS (
  SELECT member_id, product, min(service_date) AS first_date, max(service_date) AS last_date, count(*) AS claims, CAST(sum(total) AS DECIMAL(25,2)) AS episode_amount
  FROM numbered GROUP BY member_id, product, run
), fenced AS (
  SELECT product, sum(episode_amount) AS total, quantile_cont(CAST(episode_amount AS DOUBLE), 0.75) AS q3, quantile_cont(CAST(episode_amount AS DOUBLE), 0.25) AS q1
  FROM episodes GROUP BY 1
)
SELECT member_id, e.product, first_date, last_date, claims, episode_amount, q3 + 1.5 * (q3 - q1) AS upper_fence,
  CAST(episode_amount AS DOUBLE) / CAST(total AS DOUBLE) AS cost_share
FROM episodes e JOIN fenced f ON e.product IS NOT DISTINCT FROM f.product WHERE CAST(episode_amount AS DOUBLE) > q3 + 1.5 * (q3 - q1)"""
