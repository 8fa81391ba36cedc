"""Decode movement workbooks from their cells into typed raw rows.

A workbook arrives as one row per non-empty cell (file, sheet, row, column,
type, number format, raw value).  Decoding is a join of data cells to their
sheet's header cells followed by a pivot per sheet row, so it is spread over
all cells of all files, never one task per workbook.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carekpi.functions.text import strip_outer_whitespace

BASE_SHEET = "base"

# Expected header names of sheet base, in output order, with their clean column names.
HEADER_COLUMNS = {
    "periodo": "period_date",
    "tipo": "contract_type",
    "vertical": "vertical",
    "cidade": "city",
    "uf": "state",
    "regiao": "region",
    "produto": "product",
    "vidas": "lives",
    "receita": "revenue",
    "custo": "cost",
    "usuarios": "users",
    "procedimentos": "procedures",
}
TEXT_HEADERS = ("tipo", "vertical", "cidade", "uf", "regiao", "produto")
COUNT_HEADERS = ("vidas", "usuarios", "procedimentos")
MONEY_HEADERS = ("receita", "custo")

TEXT_CELL_TYPES = ("s", "inlineStr", "str")
NUMBER_CELL_TYPE = "n"

# Day zero of the two spreadsheet date systems.
EPOCH_1900 = "1899-12-30"
EPOCH_1904 = "1904-01-01"


def header_text(value: Column) -> Column:
    """A header cell's name: outer white space removed, lower-cased."""
    return F.lower(strip_outer_whitespace(value))


def header_map(cells: DataFrame) -> DataFrame:
    """(file_id, col_num, header) of row 1 of sheet base."""
    return cells.where((F.col("sheet_name") == BASE_SHEET) & (F.col("row_num") == 1)).select(
        "file_id", "col_num", header_text(F.col("value")).alias("header")
    )


def _period(cell: Column, date_1904: Column) -> Column:
    value, ctype, fmt = cell["value"], cell["cell_type"], cell["number_format"]
    number = value.try_cast("double")
    serial = F.when(F.abs(number) < 3_000_000, F.floor(number))  # beyond, no calendar date is left
    epoch = F.when(date_1904, F.lit(EPOCH_1904)).otherwise(F.lit(EPOCH_1900)).cast("date")
    from_serial = F.date_add(epoch, serial.cast("int"))
    iso = F.when(value.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(value, "yyyy-MM-dd"))
    return (
        F.when((ctype == NUMBER_CELL_TYPE) & F.lower(fmt).contains("yy") & serial.isNotNull(), from_serial)
        .when(ctype.isin(*TEXT_CELL_TYPES), iso)
    )


def _text(cell: Column) -> Column:
    return F.when(cell["cell_type"] != "e", cell["value"])


def _number(cell: Column) -> Column:
    return F.when(cell["cell_type"] == NUMBER_CELL_TYPE, cell["value"].try_cast("double"))


def read_workbooks(files: DataFrame, cells: DataFrame, keep_file_id: bool = False) -> DataFrame:
    """One typed raw row per data row of sheet base that holds at least one kept cell.

    Columns are found by header text (any order, any case, padded); other
    columns are ignored.  Files without a sheet named exactly ``base`` yield
    nothing.
    """
    headers = header_map(cells).where(F.col("header").isin(*HEADER_COLUMNS))
    # A repeated header keeps its leftmost column.
    headers = headers.groupBy("file_id", "header").agg(F.min("col_num").alias("col_num"))
    data = cells.where((F.col("sheet_name") == BASE_SHEET) & (F.col("row_num") > 1)).select(
        "file_id", "row_num", "col_num", F.struct("cell_type", "number_format", "value").alias("cell")
    )
    kept = data.join(headers, ["file_id", "col_num"])
    rows = kept.groupBy("file_id", "row_num").agg(
        *[F.max(F.when(F.col("header") == h, F.col("cell"))).alias(h) for h in HEADER_COLUMNS]
    )
    with_file = rows.join(files.select("file_id", "file_name", "date_1904"), "file_id")
    return with_file.select(
        *(["file_id"] if keep_file_id else []),
        "file_name",
        F.col("row_num").cast("int").alias("row_num"),
        _period(F.col("periodo"), F.col("date_1904")).alias("period_date"),
        *[_text(F.col(h)).alias(HEADER_COLUMNS[h]) for h in TEXT_HEADERS],
        _number(F.col("vidas")).try_cast("bigint").alias("lives"),
        _number(F.col("receita")).alias("revenue"),
        _number(F.col("custo")).alias("cost"),
        _number(F.col("usuarios")).try_cast("bigint").alias("users"),
        _number(F.col("procedimentos")).try_cast("bigint").alias("procedures"),
    )


def sheet_audit(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Per workbook: sheet base present, its data row count, missing and extra headers."""
    expected = F.array(*[F.lit(h) for h in HEADER_COLUMNS])
    base = cells.where(F.col("sheet_name") == BASE_SHEET)
    heads = base.where(F.col("row_num") == 1).groupBy("file_id").agg(
        F.array_sort(F.collect_list(F.struct("col_num", header_text(F.col("value")).alias("h")))).alias("_heads")
    )
    rows = (
        base.where(F.col("row_num") > 1)
        .select("file_id", "row_num")
        .distinct()
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("_rows"))
    )
    present = base.groupBy("file_id").agg(F.lit(True).alias("_has"))
    joined = files.select("file_id", "file_name").join(present, "file_id", "left").join(
        heads, "file_id", "left"
    ).join(rows, "file_id", "left")
    empty = F.array().cast("array<struct<col_num:int,h:string>>")
    # Header cells without text name nothing (and would make array_contains null).
    names = F.filter(F.transform(F.coalesce(F.col("_heads"), empty), lambda x: x["h"]), lambda h: h.isNotNull())
    return joined.select(
        "file_name",
        F.coalesce(F.col("_has"), F.lit(False)).alias("has_base"),
        F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("data_rows"),
        F.filter(expected, lambda e: ~F.array_contains(names, e)).alias("missing_headers"),
        F.filter(names, lambda n: ~F.array_contains(expected, n)).alias("extra_headers"),
    )
