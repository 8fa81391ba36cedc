"""Schemas and column lists of the raw movements and the clean monthly fact."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw sheet headers of a movement workbook, in sheet order, with the clean name
# each one becomes.
RAW_TO_CLEAN = {
    "PERIODO": "period_date",
    "TIPO": "contract_type",
    "VERTICAL": "vertical",
    "CIDADE": "city",
    "UF": "state",
    "REGIAO": "region",
    "PRODUTO": "product",
    "VIDAS": "lives",
    "RECEITA": "revenue",
    "CUSTO": "cost",
    "USUARIOS": "users",
    "PROCEDIMENTOS": "procedures",
}

RAW_TEXT_COLUMNS = ("TIPO", "VERTICAL", "CIDADE", "UF", "REGIAO", "PRODUTO")
TEXT_COLUMNS = ("contract_type", "vertical", "city", "state", "region", "product")
COUNT_COLUMNS = ("lives", "users", "procedures")
MONEY_COLUMNS = ("revenue", "cost")
MEASURE_COLUMNS = ("lives", "revenue", "cost", "users", "procedures")
CALENDAR_COLUMNS = ("period_date", "year", "month", "year_month")

# The 15 columns of the clean fact, in their fixed order (also the CSV order).
FACT_COLUMNS = (
    "period_date",
    "year",
    "month",
    "year_month",
    "contract_type",
    "vertical",
    "city",
    "state",
    "region",
    "product",
    "lives",
    "revenue",
    "cost",
    "users",
    "procedures",
)

MONEY_TYPE = T.DecimalType(15, 2)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("period_date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year_month", T.StringType()),
        T.StructField("contract_type", T.StringType()),
        T.StructField("vertical", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("lives", T.IntegerType()),
        T.StructField("revenue", MONEY_TYPE),
        T.StructField("cost", MONEY_TYPE),
        T.StructField("users", T.IntegerType()),
        T.StructField("procedures", T.IntegerType()),
    ]
)

# Maximum text lengths of the relational fact table.
TEXT_LIMITS = {
    "contract_type": 50,
    "vertical": 50,
    "city": 120,
    "state": 2,
    "region": 50,
    "product": 120,
}

# Detail grain of the indicator view: city is summed away.
DETAIL_KEYS = ("year_month", "year", "month", "contract_type", "vertical", "region", "state", "product")

TOTAL_COLUMNS = ("total_lives", "total_revenue", "total_cost", "total_users", "total_procedures")

# Landed movement rows: one per workbook data row, raw header names, with source file and row.
RAW_MOVEMENT_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("source_row", T.LongType()),
        T.StructField("PERIODO", T.TimestampNTZType()),
        T.StructField("TIPO", T.StringType()),
        T.StructField("VERTICAL", T.StringType()),
        T.StructField("CIDADE", T.StringType()),
        T.StructField("UF", T.StringType()),
        T.StructField("REGIAO", T.StringType()),
        T.StructField("PRODUTO", T.StringType()),
        T.StructField("VIDAS", T.LongType()),
        T.StructField("RECEITA", T.DoubleType()),
        T.StructField("CUSTO", T.DoubleType()),
        T.StructField("USUARIOS", T.LongType()),
        T.StructField("PROCEDIMENTOS", T.LongType()),
    ]
)
