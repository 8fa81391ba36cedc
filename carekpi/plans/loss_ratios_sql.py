"""Reference SQL (DuckDB) of the jobs that judge loss ratios and explain them."""

from __future__ import annotations

from itertools import permutations

from carekpi.plans.duckdb_text import ratio
from carekpi.plans.portfolio_sql import PRODUCT_MONTHS_CTE, _with

CREDIBLE_LOSS_RATIO_SQL = _with(PRODUCT_MONTHS_CTE, """m AS (
  SELECT product, total_revenue AS w, total_cost / total_revenue AS x, total_cost AS c FROM pm
  WHERE year_month IS NOT NULL AND total_revenue > 0 AND total_cost IS NOT NULL
), p AS (SELECT product, count(*) AS n, sum(w) AS w, sum(c) / sum(w) AS x FROM m GROUP BY 1
), o AS (SELECT count(*) AS i, sum(w) AS w, sum(w * x) / sum(w) AS x, sum(n - 1) AS free, sum(w * w) AS ww FROM p
), s AS (
  SELECT coalesce(sum(m.w * (m.x - p.x) ** 2) / nullif(any_value(free), 0), 0) AS s
  FROM m JOIN p ON m.product IS NOT DISTINCT FROM p.product, o
), a AS (
  SELECT greatest(0, coalesce((sum(p.w * (p.x - o.x) ** 2) - (any_value(i) - 1) * any_value(s)) / nullif(any_value(o.w - ww / o.w), 0), 0)) AS a
  FROM p, o, s
), z AS (SELECT p.*, o.x AS mean, CASE WHEN a = 0 THEN 0 ELSE p.w * a / (p.w * a + s) END AS z FROM p, o, s, a)""") + """
SELECT product, n AS months, w AS total_revenue, 100 * x AS loss_ratio_pct, z AS credibility,
       100 * (z * x + (1 - z) * mean) AS credible_loss_ratio_pct FROM z"""

_PARTS = ("mix", "price", "care")


def _ratio(moved: tuple[str, ...]) -> str:
    return "r" + "".join(str(int(part in moved)) for part in _PARTS)


def _effect(part: str) -> str:
    steps = [order[: order.index(part)] for order in permutations(_PARTS)]
    return f"({' + '.join(f'({_ratio((*s, part))} - {_ratio(s)})' for s in steps)}) / 6 AS {part}_effect"


_RATIOS = ", ".join(
    f"CASE WHEN sum(s{m} * p{p}) > 0 THEN 100 * sum(s{m} * k{c}) / sum(s{m} * p{p}) END AS r{m}{p}{c}"
    for m in (0, 1) for p in (0, 1) for c in (0, 1)
)

LOSS_RATIO_CHANGE_DRIVERS_SQL = _with("""cells AS (
  SELECT product, year_month, region, contract_type, sum(lives) AS lives, CAST(sum(revenue) AS DOUBLE) / sum(lives) AS price,
         CAST(sum(cost) AS DOUBLE) / sum(lives) AS care
  FROM fact WHERE year_month IS NOT NULL GROUP BY ALL HAVING sum(lives) > 0 AND sum(revenue) IS NOT NULL AND sum(cost) IS NOT NULL
), shares AS (SELECT *, CAST(lives AS DOUBLE) / sum(lives) OVER (PARTITION BY product, year_month) AS share FROM cells
), months AS (
  SELECT product, year_month, lag(year_month) OVER (PARTITION BY product ORDER BY year_month) AS previous_month
  FROM (SELECT DISTINCT product, year_month FROM cells)
), now AS (SELECT m.*, region, contract_type, share, price, care FROM months m JOIN shares s
  ON m.product IS NOT DISTINCT FROM s.product AND m.year_month = s.year_month WHERE previous_month IS NOT NULL
), before AS (SELECT m.*, region, contract_type, share, price, care FROM months m JOIN shares s
  ON m.product IS NOT DISTINCT FROM s.product AND m.previous_month = s.year_month
), paired AS (
  SELECT coalesce(n.year_month, b.year_month) AS year_month, coalesce(n.product, b.product) AS product,
    coalesce(n.previous_month, b.previous_month) AS previous_month, coalesce(n.share, 0) AS s1, coalesce(b.share, 0) AS s0,
    coalesce(n.price, b.price) AS p1, coalesce(b.price, n.price) AS p0, coalesce(n.care, b.care) AS k1, coalesce(b.care, n.care) AS k0
  FROM now n FULL JOIN before b ON n.product IS NOT DISTINCT FROM b.product AND n.year_month = b.year_month
    AND n.region IS NOT DISTINCT FROM b.region AND n.contract_type IS NOT DISTINCT FROM b.contract_type
), r AS (SELECT product, year_month, previous_month, """ + _RATIOS + " FROM paired GROUP BY 1, 2, 3)") + f"""
SELECT product, year_month, previous_month, r000 AS previous_loss_ratio_pct, r111 AS loss_ratio_pct,
       {', '.join(_effect(part) for part in _PARTS)} FROM r"""

_COLUMNS = ("contract_type", "vertical", "region", "state", "product")
_FIXED = " || ".join(f"CASE WHEN grouping({c}) = 0 THEN ',{c}' ELSE '' END" for c in _COLUMNS)
_COVERS = " AND ".join(f"(NOT contains(',' || a.fixed_columns || ',', ',{c},') OR a.{c} IS NOT DISTINCT FROM d.{c})" for c in _COLUMNS)
_PART = " AND ".join(f"(NOT contains(',' || a.fixed_columns || ',', ',{c},') OR contains(',' || d.fixed_columns || ',', ',{c},'))" for c in _COLUMNS)

DEFICIT_SEGMENTS_SQL = _with(f"""cube_ AS (
  SELECT year_month, substr({_FIXED}, 2) AS fixed_columns, {', '.join(_COLUMNS)}, CAST(sum(lives) AS BIGINT) AS total_lives,
         CAST(sum(revenue) AS DOUBLE) AS total_revenue, CAST(sum(cost) AS DOUBLE) AS total_cost
  FROM fact WHERE year_month IS NOT NULL GROUP BY year_month, CUBE ({', '.join(_COLUMNS)})
), rated AS (
  SELECT *, {ratio('total_cost', 'total_revenue')} * 100.0 AS loss_ratio_pct,
         {ratio('(total_revenue - total_cost)', 'total_revenue')} * 100.0 AS margin_pct FROM cube_
), losing AS (SELECT * FROM rated WHERE total_lives >= 30 AND (loss_ratio_pct > 100 OR margin_pct < 0))""") + f"""
SELECT * FROM losing d WHERE NOT EXISTS (
  SELECT 1 FROM losing a WHERE a.year_month = d.year_month AND a.fixed_columns <> d.fixed_columns AND {_PART} AND {_COVERS})"""
