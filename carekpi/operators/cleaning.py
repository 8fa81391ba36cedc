"""Cleaning of raw movement rows into the 15-column monthly fact.

All steps are narrow projections and one filter, so cleaning fuses into the
scan's codegen stage and never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carekpi.functions.numeric import cents_column, rounds_to_zero_cents
from carekpi.functions.text import normalized_column
from carekpi.schema import FACT_COLUMNS, RAW_TO_CLEAN


def parse_period(col: Column, dtype: T.DataType) -> Column:
    """Calendar date of a period value without any time-zone shift."""
    if isinstance(dtype, T.StringType):
        return F.coalesce(
            F.try_to_timestamp(col, F.lit("yyyy-MM-dd HH:mm:ss")),
            F.try_to_timestamp(col, F.lit("yyyy-MM-dd")),
        ).cast("date")
    if isinstance(dtype, T.TimestampType):
        # An instant: take its wall-clock date in UTC rather than the session zone.
        return F.to_date(F.to_utc_timestamp(col, F.current_timezone()))
    return col.cast("date")


def normalize_headers(raw: DataFrame) -> DataFrame:
    """Rename the raw sheet headers (any case) to the clean English names."""
    lookup = {k.lower(): v for k, v in RAW_TO_CLEAN.items()}
    renames = {c: lookup[c.lower()] for c in raw.columns if c.lower() in lookup}
    return raw.withColumnsRenamed(renames)


def clean_columns(raw: DataFrame, keep: tuple[str, ...] = (), flag: bool = False) -> DataFrame:
    """Typed, normalised fact columns for every raw row (no rows dropped).

    ``keep`` names extra raw columns (such as ``source_file``) to carry along;
    ``flag`` adds ``_no_movement``, computed from the raw amounts.
    """
    df = normalize_headers(raw)
    dtypes = dict((f.name, f.dataType) for f in df.schema.fields)
    period = parse_period(F.col("period_date"), dtypes["period_date"])
    cols = {
        "period_date": period,
        "contract_type": normalized_column("contract_type"),
        "vertical": normalized_column("vertical"),
        "city": normalized_column("city"),
        "state": normalized_column("state"),
        "region": normalized_column("region"),
        "product": normalized_column("product"),
        "lives": F.col("lives").try_cast("int"),
        "revenue": cents_column("revenue"),
        "cost": cents_column("cost"),
        "users": F.col("users").try_cast("int"),
        "procedures": F.col("procedures").try_cast("int"),
    }
    if flag:
        cols["_no_movement"] = rounds_to_zero_cents(F.col("revenue")) & rounds_to_zero_cents(F.col("cost"))
    typed = df.select(*[F.col(k) for k in keep], *[c.alias(n) for n, c in cols.items()])
    typed = calendar_fields(typed)
    return typed.select(*keep, *FACT_COLUMNS, *(["_no_movement"] if flag else []))


def calendar_fields(df: DataFrame, date_col: str = "period_date") -> DataFrame:
    """Add ``year``, ``month`` and the ``yyyy-MM`` month key; all null when the date is."""
    return df.withColumns(
        {
            "year": F.year(date_col),
            "month": F.month(date_col),
            "year_month": F.date_format(date_col, "yyyy-MM"),
        }
    )


def drop_no_movement(typed: DataFrame) -> DataFrame:
    """Drop rows without movement (even when they carry lives) and the flag itself."""
    return typed.where(~F.col("_no_movement")).drop("_no_movement")


def clean_fact(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The clean fact: typed and normalised columns, no-movement rows removed.

    Repeated rows stay; the fact is never deduplicated.
    """
    return drop_no_movement(clean_columns(raw, keep, flag=True))


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """One row: rows read, rows dropped as no movement, rows kept."""
    typed = clean_columns(raw, flag=True).select(F.col("_no_movement").alias("dropped"))
    return typed.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("dropped")).alias("rows_dropped"),
        F.count_if(~F.col("dropped")).alias("rows_kept"),
    )
