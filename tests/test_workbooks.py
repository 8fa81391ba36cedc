"""Workbook decoding from cells, and the per-workbook sheet audit (made-up workbooks)."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import types as T

from carekpi.sources.workbooks import read_workbooks, sheet_audit

FILES_SCHEMA = "file_id bigint, file_name string, modified_at timestamp_ntz, size_bytes bigint, date_1904 boolean, sheet_names array<string>"
CELLS_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("row_num", T.IntegerType()),
        T.StructField("col_num", T.IntegerType()),
        T.StructField("cell_ref", T.StringType()),
        T.StructField("cell_type", T.StringType()),
        T.StructField("number_format", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


def _cell(fid, sheet, row, col, ctype, value, fmt="General"):
    return (fid, sheet, row, col, f"{chr(64 + col)}{row}", ctype, fmt, value)


def made_up_workbooks(spark):
    """Three invented workbooks: a decoy first sheet, shuffled padded headers, a 1904 workbook, one without base."""
    files = spark.createDataFrame(
        [
            (1, "inbox/2024-03/a.xlsx", datetime(2024, 4, 2), 100, False, ["capa", "base"]),
            (2, "inbox/2024-03/b.xlsx", datetime(2024, 4, 3), 100, True, ["base"]),
            (3, "inbox/2024-03/c.xlsx", datetime(2024, 4, 4), 100, False, ["resumo"]),
        ],
        FILES_SCHEMA,
    )
    headers_a = [" Vidas ", "PERIODO", "tipo", "VERTICAL", "CIDADE", "UF", "REGIAO", "PRODUTO", "RECEITA", "CUSTO",
                 "USUARIOS", "PROCEDIMENTOS", "OBSERVACAO"]
    cells = [_cell(1, "capa", 1, 1, "s", "Relatorio"), _cell(1, "capa", 2, 2, "n", "45352", "mm/yyyy")]
    cells += [_cell(1, "base", 1, i + 1, "s", h) for i, h in enumerate(headers_a)]
    # Row 2: full row, serial date with a time fraction, padded text kept as is.
    cells += [
        _cell(1, "base", 2, 1, "n", "60"), _cell(1, "base", 2, 2, "n", "45352.75", "dd/mm/yyyy hh:mm"),
        _cell(1, "base", 2, 3, "s", " coletivo "), _cell(1, "base", 2, 4, "s", "SAUDE"),
        _cell(1, "base", 2, 5, "inlineStr", "SÃO PAULO"), _cell(1, "base", 2, 6, "s", "SP"),
        _cell(1, "base", 2, 7, "s", "SUDESTE"), _cell(1, "base", 2, 8, "s", "ALFA"),
        _cell(1, "base", 2, 9, "n", "6000.5"), _cell(1, "base", 2, 10, "n", "3000"),
        _cell(1, "base", 2, 11, "n", "30"), _cell(1, "base", 2, 12, "n", "90"),
    ]
    # Row 3: ISO text date, skipped cells, an error cell and a decimal comma in money.
    cells += [
        _cell(1, "base", 3, 2, "s", "2024-02-15"), _cell(1, "base", 3, 8, "s", "BETA"),
        _cell(1, "base", 3, 9, "s", "1.000,50"), _cell(1, "base", 3, 10, "e", "#N/A"),
        _cell(1, "base", 3, 1, "e", "#N/A"),
    ]
    # Row 4: only the ignored column; row 5: a number without a date format as the period.
    cells += [_cell(1, "base", 4, 13, "s", "nota"), _cell(1, "base", 5, 2, "n", "45352"), _cell(1, "base", 5, 8, "s", "GAMA")]
    cells += [_cell(2, "base", 1, 1, "s", "periodo"), _cell(2, "base", 1, 2, "s", "produto")]
    cells += [_cell(2, "base", 2, 1, "n", "0", "dd/mm/yyyy"), _cell(2, "base", 2, 2, "s", "DELTA")]
    cells += [_cell(3, "resumo", 1, 1, "s", "PERIODO")]
    return files, spark.createDataFrame(cells, CELLS_SCHEMA)


def test_read_workbooks(spark):
    files, cells = made_up_workbooks(spark)
    rows = {(r.file_name, r.row_num): r for r in read_workbooks(files, cells).collect()}
    assert sorted(rows) == [("inbox/2024-03/a.xlsx", 2), ("inbox/2024-03/a.xlsx", 3), ("inbox/2024-03/a.xlsx", 5),
                            ("inbox/2024-03/b.xlsx", 2)]
    full = rows[("inbox/2024-03/a.xlsx", 2)]
    assert full.period_date == date(2024, 3, 1)
    assert (full.contract_type, full.city, full.lives, full.revenue, full.procedures) == (" coletivo ", "SÃO PAULO", 60, 6000.5, 90)
    sparse = rows[("inbox/2024-03/a.xlsx", 3)]
    assert sparse.period_date == date(2024, 2, 15)
    assert (sparse.product, sparse.revenue, sparse.cost, sparse.lives, sparse.vertical) == ("BETA", None, None, None, None)
    assert rows[("inbox/2024-03/a.xlsx", 5)].period_date is None
    assert rows[("inbox/2024-03/b.xlsx", 2)].period_date == date(1904, 1, 1)


def test_sheet_audit(spark):
    files, cells = made_up_workbooks(spark)
    audit = {r.file_name: r for r in sheet_audit(files, cells).collect()}
    a, b, c = audit["inbox/2024-03/a.xlsx"], audit["inbox/2024-03/b.xlsx"], audit["inbox/2024-03/c.xlsx"]
    assert (a.has_base, a.data_rows, a.missing_headers, a.extra_headers) == (True, 4, [], ["observacao"])
    assert b.has_base and b.data_rows == 1 and len(b.missing_headers) == 10 and b.missing_headers[0] == "tipo"
    assert (c.has_base, c.data_rows, len(c.missing_headers), c.extra_headers) == (False, 0, 12, [])
