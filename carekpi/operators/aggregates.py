"""Grouped totals and KPIs at every reporting grain.

Totals are plain sums, so Spark runs them as a partial (map-side) aggregate
followed by a final aggregate after the shuffle: a hot key costs one partial
row per task, not a skewed partition.  Money is summed exactly as decimal and
turned into a double once per group, so results do not depend on row order or
partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carekpi.functions.measures import KPI_COLUMNS, kpi_columns, loss_ratio_pct, margin_pct
from carekpi.schema import DETAIL_KEYS, TOTAL_COLUMNS

ALL_MEASURES = TOTAL_COLUMNS + KPI_COLUMNS


def total_expressions(exact: bool = False) -> list[Column]:
    """The five additive totals; an all-null group sums to null.  Money is a double, or with ``exact`` stays a decimal."""
    money = "decimal(38,2)" if exact else "double"
    return [
        F.sum("lives").cast("bigint").alias("total_lives"),
        F.sum("revenue").cast(money).alias("total_revenue"),
        F.sum("cost").cast(money).alias("total_cost"),
        F.sum("users").cast("bigint").alias("total_users"),
        F.sum("procedures").cast("bigint").alias("total_procedures"),
    ]


def with_kpis(totals: DataFrame) -> DataFrame:
    """Append the five KPIs computed from the total_* columns."""
    return totals.withColumns(kpi_columns())


def row_kpis(fact: DataFrame) -> DataFrame:
    """Each fact row with the five KPIs of that row alone (null on a zero or null denominator)."""
    return fact.withColumns(kpi_columns(lives="lives", revenue="revenue", cost="cost", users="users"))


def aggregate_kpis(fact: DataFrame, keys: Sequence[str], exact: bool = False) -> DataFrame:
    """Totals and KPIs for any grouping keys; a null key value is a group of its own.

    With ``exact``, here and in the grains below, total revenue and cost are decimals, so that they can be added up and
    compared to the cent.
    """
    return with_kpis(fact.groupBy(*keys).agg(*total_expressions(exact))).select(*keys, *ALL_MEASURES)


def kpi_detail(fact: DataFrame, exact: bool = False) -> DataFrame:
    """Detail view: month and full slice (contract type, line, region, state, plan); city summed away."""
    return aggregate_kpis(fact, DETAIL_KEYS, exact)


def region_summary(fact: DataFrame) -> DataFrame:
    """Lives, revenue, cost, loss ratio and margin by month and region."""
    return aggregate_kpis(fact, ["year_month", "region"]).select(
        "year_month", "region", "total_lives", "total_revenue", "total_cost", "loss_ratio_pct", "margin_pct"
    )


def contract_summary(fact: DataFrame) -> DataFrame:
    """Lives, revenue, cost, loss ratio, per-life values and utilisation by month and contract type."""
    return aggregate_kpis(fact, ["year_month", "contract_type"]).select(
        "year_month",
        "contract_type",
        "total_lives",
        "total_revenue",
        "total_cost",
        "loss_ratio_pct",
        "revenue_per_life",
        "cost_per_life",
        "utilization_rate",
    )


def monthly_kpis(fact: DataFrame) -> DataFrame:
    """Portfolio totals and KPIs per month (a null month is its own row)."""
    return aggregate_kpis(fact, ["year_month"])


def product_monthly_kpis(fact: DataFrame, exact: bool = False) -> DataFrame:
    return aggregate_kpis(fact, ["year_month", "product"], exact)


def region_monthly_kpis(fact: DataFrame, exact: bool = False) -> DataFrame:
    return aggregate_kpis(fact, ["year_month", "region"], exact)


def contract_monthly_kpis(fact: DataFrame, exact: bool = False) -> DataFrame:
    return aggregate_kpis(fact, ["year_month", "contract_type"], exact)


def loss_ratio_by_product(fact: DataFrame) -> DataFrame:
    """Revenue, cost and unrounded loss ratio by month and plan.

    Sorted by month, then loss ratio descending (nulls last), then plan.
    """
    agg = fact.groupBy("year_month", "product").agg(
        F.sum("revenue").cast("double").alias("total_revenue"),
        F.sum("cost").cast("double").alias("total_cost"),
    )
    return agg.withColumn("loss_ratio_pct", loss_ratio_pct("total_cost", "total_revenue")).orderBy(
        F.col("year_month").asc_nulls_last(),
        F.col("loss_ratio_pct").desc_nulls_last(),
        F.col("product").asc_nulls_last(),
    )


def monthly_trend(detail: DataFrame) -> DataFrame:
    """Roll the detail view up to month and recompute loss ratio and margin, rounded to 2 places."""
    from carekpi.functions.numeric import round_half_away

    # Detail totals are exact cent sums held as doubles; summing them back as
    # decimals keeps the roll-up exact and independent of row order.
    totals = detail.groupBy("year_month").agg(
        F.sum(F.col("total_revenue").cast("decimal(38,2)")).cast("double").alias("revenue"),
        F.sum(F.col("total_cost").cast("decimal(38,2)")).cast("double").alias("cost"),
    )
    return totals.select(
        "year_month",
        round_half_away(loss_ratio_pct("cost", "revenue"), 2).alias("loss_ratio_pct"),
        round_half_away(margin_pct("revenue", "cost"), 2).alias("margin_pct"),
    ).orderBy(F.col("year_month").asc_nulls_last())


def fill_missing_kpis(df: DataFrame) -> DataFrame:
    """Dashboard form: every null total or KPI becomes 0; keys stay as they are."""
    present = [c for c in ALL_MEASURES if c in df.columns]
    return df.fillna(0, subset=present)


DASHBOARD_GRAINS = {
    "month": (),
    "product": ("product",),
    "region": ("region",),
    "contract_type": ("contract_type",),
}


def dashboard_grain_cube(fact: DataFrame) -> DataFrame:
    """The four dashboard grains in one pass over the fact, tagged by grain.

    ``GROUPING SETS`` scans and shuffles the fact once instead of four times;
    ``grouping_id`` tells a subtotal's null apart from a real null key.
    """
    dims = ["product", "region", "contract_type"]
    sets = [[F.col("year_month"), *[F.col(c) for c in cols]] for cols in DASHBOARD_GRAINS.values()]
    totals = fact.groupingSets(sets, "year_month", *dims).agg(
        F.grouping_id().alias("gid"), *total_expressions()
    )
    # grouping_id bits: year_month=8 (always grouped), product=4, region=2, contract_type=1;
    # a set bit means the column is aggregated away.
    grain = (
        F.when(F.col("gid") == 7, "month")
        .when(F.col("gid") == 3, "product")
        .when(F.col("gid") == 5, "region")
        .when(F.col("gid") == 6, "contract_type")
    )
    return with_kpis(totals.withColumn("grain", grain)).select("grain", "year_month", *dims, *ALL_MEASURES)
