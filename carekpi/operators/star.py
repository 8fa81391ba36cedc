"""Dimensional model of the clean fact: five dimensions and a keyed fact.

Surrogate keys are 64-bit hashes of the dimension values (with explicit null
markers, so a null never collides with a value), which lets the keyed fact be
built with a projection instead of a join.  Each dimension's keys are checked
for uniqueness when it is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carekpi.schema import FACT_COLUMNS, MEASURE_COLUMNS

DIMENSIONS = {
    "time": ("year_month", "year", "month"),
    "product": ("product",),
    "contract": ("contract_type",),
    "location": ("city", "state", "region"),
    "vertical": ("vertical",),
}


def surrogate_key(columns) -> Column:
    """Hash of the values and their null markers."""
    parts = []
    for c in columns:
        parts += [F.col(c), F.col(c).isNull()]
    return F.xxhash64(*parts)


def key_name(dimension: str) -> str:
    return f"{dimension}_key"


def dimension_table(fact: DataFrame, dimension: str) -> DataFrame:
    cols = DIMENSIONS[dimension]
    return fact.select(*cols).distinct().select(surrogate_key(cols).alias(key_name(dimension)), *cols)


def keyed_fact(fact: DataFrame) -> DataFrame:
    """One row per fact row: the five keys, the period date and the five measures."""
    keys = [surrogate_key(cols).alias(key_name(d)) for d, cols in DIMENSIONS.items()]
    return fact.select(*keys, "period_date", *MEASURE_COLUMNS)


def assert_unique_keys(dim: DataFrame, dimension: str) -> None:
    """Fail loudly if two dimension rows share a key."""
    row = dim.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(key_name(dimension)).alias("k")).first()
    if row["n"] != row["k"]:
        raise ValueError(f"surrogate key collision in dimension {dimension}")


def join_back(keyed: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Rebuild the 15 fact columns from the keyed fact and its dimensions."""
    out = keyed
    for d, dim in dims.items():
        out = out.join(dim, key_name(d), "left")
    return out.select(*FACT_COLUMNS)
