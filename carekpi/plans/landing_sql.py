"""Reference SQL (DuckDB) for the workbook landing jobs of :mod:`carekpi.plans.landing`.

Over views ``workbook_files`` and ``workbook_cells``; tests compare the Spark
jobs with it.
"""

from __future__ import annotations

from carekpi.plans.duckdb_text import WHITESPACE_CLASS

_HEADER = f"lower(regexp_replace(value, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g'))"

EXPECTED_HEADERS = (
    "periodo", "tipo", "vertical", "cidade", "uf", "regiao", "produto", "vidas", "receita", "custo", "usuarios",
    "procedimentos",
)
_EXPECTED_LIST = "[" + ", ".join(f"'{h}'" for h in EXPECTED_HEADERS) + "]"


def _cell(header: str) -> str:
    return f"max(CASE WHEN header = '{header}' THEN {{expr}} END)"


def _text(header: str) -> str:
    return _cell(header).format(expr="CASE WHEN cell_type <> 'e' THEN value END")


def _number(header: str, cast: str) -> str:
    return _cell(header).format(expr=f"CASE WHEN cell_type = 'n' THEN CAST(TRY_CAST(value AS DOUBLE) AS {cast}) END")


_PERIOD = _cell("periodo").format(
    expr=(
        "CASE WHEN cell_type = 'n' AND contains(lower(number_format), 'yy') AND TRY_CAST(value AS DOUBLE) IS NOT NULL "
        "THEN CAST(CASE WHEN date_1904 THEN DATE '1904-01-01' ELSE DATE '1899-12-30' END "
        "+ CAST(floor(TRY_CAST(value AS DOUBLE)) AS INTEGER) AS DATE) "
        "WHEN cell_type IN ('s', 'inlineStr', 'str') AND regexp_full_match(value, '\\d{4}-\\d{2}-\\d{2}') "
        "THEN TRY_CAST(value AS DATE) END"
    )
)

WORKBOOK_INGEST_SQL = f"""
WITH heads AS (
  SELECT file_id, {_HEADER} AS header, min(col_num) AS col_num
  FROM workbook_cells WHERE sheet_name = 'base' AND row_num = 1
  GROUP BY file_id, {_HEADER}),
kept AS (
  SELECT c.file_id, c.row_num, h.header, c.cell_type, c.number_format, c.value, f.date_1904
  FROM workbook_cells c
  JOIN heads h ON c.file_id = h.file_id AND c.col_num = h.col_num
  JOIN workbook_files f ON f.file_id = c.file_id
  WHERE c.sheet_name = 'base' AND c.row_num > 1 AND h.header IN {tuple(EXPECTED_HEADERS)}),
decoded AS (
  SELECT file_id, row_num, {_PERIOD} AS period_date,
         {_text('tipo')} AS contract_type, {_text('vertical')} AS vertical, {_text('cidade')} AS city,
         {_text('uf')} AS state, {_text('regiao')} AS region, {_text('produto')} AS product,
         {_number('vidas', 'BIGINT')} AS lives, {_number('receita', 'DOUBLE')} AS revenue,
         {_number('custo', 'DOUBLE')} AS cost, {_number('usuarios', 'BIGINT')} AS users,
         {_number('procedimentos', 'BIGINT')} AS procedures
  FROM kept GROUP BY file_id, row_num)
SELECT f.file_name, CAST(d.row_num AS INTEGER) AS row_num, d.period_date, d.contract_type, d.vertical, d.city,
       d.state, d.region, d.product, d.lives, d.revenue, d.cost, d.users, d.procedures
FROM decoded d JOIN workbook_files f ON f.file_id = d.file_id"""

WORKBOOK_SHEET_AUDIT_SQL = f"""
WITH base AS (SELECT * FROM workbook_cells WHERE sheet_name = 'base'),
heads AS (
  SELECT file_id, list({_HEADER} ORDER BY col_num) AS names FROM base WHERE row_num = 1 GROUP BY file_id),
data AS (SELECT file_id, count(DISTINCT row_num) AS n FROM base WHERE row_num > 1 GROUP BY file_id),
present AS (SELECT DISTINCT file_id FROM base)
SELECT f.file_name, p.file_id IS NOT NULL AS has_base, CAST(coalesce(d.n, 0) AS BIGINT) AS data_rows,
       list_filter({_EXPECTED_LIST}, lambda x: NOT list_contains(coalesce(h.names, []), x)) AS missing_headers,
       list_filter(coalesce(h.names, []), lambda x: NOT list_contains({_EXPECTED_LIST}, x)) AS extra_headers
FROM workbook_files f
LEFT JOIN present p ON p.file_id = f.file_id
LEFT JOIN heads h ON h.file_id = f.file_id
LEFT JOIN data d ON d.file_id = f.file_id"""
