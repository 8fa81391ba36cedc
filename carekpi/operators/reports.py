"""Report tables, snapshot rankings, alerts and load checks.

Filters and sorts always use unrounded values; rounding is applied to the
output columns last.  Descending sorts put nulls last and ties break on the
grouping keys ascending (nulls last), so every ordering is total and top-k
results are deterministic.  ``orderBy(...).limit(k)`` plans as
``TakeOrderedAndProject``: each task keeps its own k best rows, never a full
sort of the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carekpi.functions.measures import is_deficit, loss_ratio_pct
from carekpi.functions.numeric import round_half_away, rounded_column
from carekpi.operators.aggregates import (
    ALL_MEASURES,
    contract_monthly_kpis,
    fill_missing_kpis,
    product_monthly_kpis,
    region_monthly_kpis,
)
from carekpi.operators.snapshot import latest_month_rows
from carekpi.operators.trends import cost_per_life_change, lives_change
from carekpi.schema import DETAIL_KEYS

# Report rounding: money and per-life values 2 places, percentages 1, utilisation 4.
ROUNDING = {
    "total_revenue": 2,
    "total_cost": 2,
    "revenue_per_life": 2,
    "cost_per_life": 2,
    "previous_cost_per_life": 2,
    "loss_ratio_pct": 1,
    "margin_pct": 1,
    "cost_change_pct": 1,
    "lives_growth_pct": 1,
    "utilization_rate": 4,
}


def asc(name: str) -> Column:
    return F.col(name).asc_nulls_last()


def desc(name: str) -> Column:
    return F.col(name).desc_nulls_last()


def rounded(name: str, places: int | None = None) -> Column:
    return rounded_column(name, ROUNDING[name] if places is None else places).alias(name)


def round_report(df: DataFrame, rounding: dict[str, int] | None = None) -> DataFrame:
    """Round every known report column present in ``df``; other columns unchanged."""
    spec = ROUNDING if rounding is None else rounding
    return df.select(*[rounded(c, spec[c]) if c in spec else F.col(c) for c in df.columns])


def _project(df: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    return df.select(*[rounded(c) if isinstance(c, str) and c in ROUNDING else c for c in columns])


def indicator_report(detail: DataFrame) -> DataFrame:
    """Every detail slice and month with rounded KPIs; by month, then loss ratio descending."""
    ordered = detail.orderBy(asc("year_month"), desc("loss_ratio_pct"), *[asc(k) for k in DETAIL_KEYS])
    return _project(
        ordered,
        ["year_month", "product", "total_lives", "revenue_per_life", "cost_per_life", "loss_ratio_pct",
         "margin_pct", "utilization_rate"],
    )


def low_volume_slices(detail: DataFrame, max_lives: int = 30) -> DataFrame:
    """Detail slices under ``max_lives`` lives (strict) with a defined loss ratio."""
    kept = detail.where((F.col("total_lives") < max_lives) & F.col("loss_ratio_pct").isNotNull())
    ordered = kept.orderBy(asc("total_lives"), desc("loss_ratio_pct"), *[asc(k) for k in DETAIL_KEYS])
    return _project(ordered, ["product", "year_month", "total_lives", "loss_ratio_pct"])


def deficit_slices(detail: DataFrame) -> DataFrame:
    """Detail slices with loss ratio above 100% or negative margin."""
    kept = detail.where(is_deficit())
    ordered = kept.orderBy(desc("loss_ratio_pct"), *[asc(k) for k in DETAIL_KEYS])
    return _project(
        ordered,
        ["product", "year_month", "total_lives", "total_revenue", "total_cost", "loss_ratio_pct", "margin_pct"],
    )


def regional_comparison(region_summary: DataFrame) -> DataFrame:
    """Every region-month, rounded; by month, then loss ratio descending."""
    ordered = region_summary.orderBy(asc("year_month"), desc("loss_ratio_pct"), asc("region"))
    return _project(
        ordered,
        ["region", "year_month", "total_lives", "total_revenue", "total_cost", "loss_ratio_pct", "margin_pct"],
    )


def contract_comparison(contract_summary: DataFrame) -> DataFrame:
    """Group versus individual contracts by month, rounded; by month, then type."""
    ordered = contract_summary.orderBy(asc("year_month"), asc("contract_type"))
    return _project(
        ordered,
        ["contract_type", "year_month", "total_lives", "revenue_per_life", "cost_per_life", "loss_ratio_pct",
         "utilization_rate"],
    )


def cost_increases(cost_changes: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Plan-months whose cost per life rose more than ``threshold`` %, no lives floor."""
    kept = cost_changes.where(F.col("cost_change_pct") > threshold)
    ordered = kept.orderBy(desc("cost_change_pct"), asc("product"), asc("year_month"))
    return _project(
        ordered, ["product", "year_month", "cost_per_life", "previous_cost_per_life", "cost_change_pct"]
    )


def growth_high_loss(lives_changes: DataFrame, loss_threshold: float = 90.0) -> DataFrame:
    """Plan-months that gained lives with a loss ratio above ``loss_threshold`` %; growth from zero kept."""
    kept = lives_changes.where(
        (F.col("loss_ratio_pct") > loss_threshold)
        & F.col("previous_lives").isNotNull()
        & (F.col("total_lives") > F.col("previous_lives"))
    )
    ordered = kept.orderBy(desc("loss_ratio_pct"), asc("product"), asc("year_month"))
    return _project(
        ordered,
        ["product", "year_month", "total_lives", "previous_lives", "lives_growth_pct", "loss_ratio_pct"],
    )


# Latest-month snapshots (dashboard datasets, zero-filled) ------------------------------------


def _latest_at(fact: DataFrame, grain, key: str) -> DataFrame:
    """Zero-filled totals and KPIs of the latest month at one grain (month filter first)."""
    return fill_missing_kpis(grain(latest_month_rows(fact))).select(key, *ALL_MEASURES)


def product_ranking(fact: DataFrame) -> DataFrame:
    """Latest-month plans, zero-filled, flagged as deficit; by loss ratio descending."""
    latest = _latest_at(fact, product_monthly_kpis, "product")
    flagged = latest.withColumn("is_deficit", F.coalesce(is_deficit(), F.lit(False)))
    return flagged.orderBy(desc("loss_ratio_pct"), asc("product"))


def region_ranking(fact: DataFrame) -> DataFrame:
    """Latest-month regions, zero-filled; by loss ratio descending."""
    return _latest_at(fact, region_monthly_kpis, "region").orderBy(desc("loss_ratio_pct"), asc("region"))


def contract_snapshot(fact: DataFrame) -> DataFrame:
    """Latest-month contract types, zero-filled; by contract type."""
    return _latest_at(fact, contract_monthly_kpis, "contract_type").orderBy(asc("contract_type"))


def deficit_products(ranking: DataFrame) -> DataFrame:
    """Latest-month plans in deficit, no lives floor, no limit."""
    return ranking.where(F.col("is_deficit")).orderBy(desc("loss_ratio_pct"), asc("product"))


def low_volume_products(ranking: DataFrame, max_lives: int = 30, k: int = 10) -> DataFrame:
    """The ``k`` smallest latest-month plans under ``max_lives`` lives."""
    return (
        ranking.where(F.col("total_lives") < max_lives)
        .orderBy(asc("total_lives"), desc("loss_ratio_pct"), asc("product"))
        .limit(k)
    )


def top_products_by_loss(fact: DataFrame, min_lives: int = 30, k: int = 12) -> DataFrame:
    """Up to ``k`` latest-month plans with at least ``min_lives`` lives, by loss ratio."""
    per_product = latest_month_rows(fact).groupBy("product").agg(
        F.sum("lives").cast("bigint").alias("total_lives"),
        F.sum("revenue").cast("double").alias("_rev"),
        F.sum("cost").cast("double").alias("_cost"),
    )
    ranked = (
        per_product.where(F.col("total_lives") >= min_lives)
        .withColumn("loss_ratio_pct", loss_ratio_pct("_cost", "_rev"))
        .orderBy(desc("loss_ratio_pct"), asc("product"))
        .limit(k)
    )
    return ranked.select("product", "total_lives", rounded_column("loss_ratio_pct", 2).alias("loss_ratio_pct"))


def top_cost_alerts(product_months: DataFrame, threshold: float = 10.0, min_lives: int = 30, k: int = 10) -> DataFrame:
    """Largest month-over-month cost-per-life rises among plan-months with enough lives, all months.

    The change is computed on zero-filled values first; the filters run after it.
    """
    changes = cost_per_life_change(fill_missing_kpis(product_months))
    return (
        changes.where((F.col("cost_change_pct") > threshold) & (F.col("total_lives") >= min_lives))
        .orderBy(desc("cost_change_pct"), asc("product"), asc("year_month"))
        .limit(k)
    )


def top_growth_alerts(product_months: DataFrame, loss_threshold: float = 90.0, k: int = 10) -> DataFrame:
    """Highest-loss plan-months that grew from a positive lives base, all months."""
    changes = lives_change(fill_missing_kpis(product_months))
    return (
        changes.where(
            (F.col("loss_ratio_pct") > loss_threshold)
            & (F.col("previous_lives") > 0)
            & (F.col("total_lives") > F.col("previous_lives"))
        )
        .orderBy(desc("loss_ratio_pct"), asc("product"), asc("year_month"))
        .limit(k)
        .select("product", "year_month", "total_lives", "previous_lives", "lives_growth_pct", "loss_ratio_pct")
    )


# Load checks ---------------------------------------------------------------------------------


def check_top_slices(fact: DataFrame, detail_of, min_lives: int = 10, k: int = 5) -> DataFrame:
    """Latest-month detail slices with at least ``min_lives`` lives, top ``k`` by loss ratio."""
    detail = detail_of(latest_month_rows(fact))
    top = (
        detail.where(F.col("total_lives") >= min_lives)
        .orderBy(desc("loss_ratio_pct"), asc("product"), *[asc(c) for c in DETAIL_KEYS if c != "product"])
        .limit(k)
    )
    return top.select("product", "year_month", rounded_column("loss_ratio_pct", 1).alias("loss_ratio_pct"))


def check_contract_sample(contract_summary: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` contract-type months with rounded loss ratio and revenue per life."""
    top = contract_summary.orderBy(asc("year_month"), asc("contract_type")).limit(k)
    return top.select(
        "contract_type",
        "year_month",
        rounded_column("loss_ratio_pct", 1).alias("loss_ratio_pct"),
        rounded_column("revenue_per_life", 2).alias("revenue_per_life"),
    )


def check_first_months(stored_fact: DataFrame, k: int = 5) -> DataFrame:
    """Portfolio loss ratio, rounded to 2 places, for the ``k`` earliest months."""
    monthly = stored_fact.where(F.col("year_month").isNotNull()).groupBy("year_month").agg(
        F.sum("revenue").cast("double").alias("_rev"), F.sum("cost").cast("double").alias("_cost")
    )
    return (
        monthly.orderBy(asc("year_month"))
        .limit(k)
        .select("year_month", round_half_away(loss_ratio_pct("_cost", "_rev"), 2).alias("loss_ratio_pct"))
    )


def product_ranking_from_months(product_months: DataFrame) -> DataFrame:
    """Product ranking from plan-month totals (latest month of those totals), zero-filled."""
    latest_value = product_months.agg(F.max("year_month")).scalar()
    latest = fill_missing_kpis(product_months.where(F.col("year_month") == latest_value)).select(
        "product", *ALL_MEASURES
    )
    flagged = latest.withColumn("is_deficit", F.coalesce(is_deficit(), F.lit(False)))
    return flagged.orderBy(desc("loss_ratio_pct"), asc("product"))
