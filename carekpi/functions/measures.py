"""The five portfolio KPIs as column expressions.

Each KPI is a ratio of additive measures and is null when its denominator is
zero or null.  The same definitions serve single fact rows and group totals,
so a KPI is always recomputed from sums and never averaged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KPI_COLUMNS = (
    "revenue_per_life",
    "cost_per_life",
    "loss_ratio_pct",
    "margin_pct",
    "utilization_rate",
)


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Fractional division in double, null on a zero or null denominator."""
    return F.try_divide(_as_col(numerator).cast("double"), _as_col(denominator).cast("double"))


def revenue_per_life(revenue: Column | str, lives: Column | str) -> Column:
    return safe_ratio(revenue, lives)


def cost_per_life(cost: Column | str, lives: Column | str) -> Column:
    return safe_ratio(cost, lives)


def loss_ratio_pct(cost: Column | str, revenue: Column | str) -> Column:
    """Cost as a percentage of revenue (the loss ratio)."""
    return safe_ratio(cost, revenue) * F.lit(100.0)


def margin_pct(revenue: Column | str, cost: Column | str) -> Column:
    """Operating margin: (revenue - cost) / revenue x 100."""
    rev = _as_col(revenue).cast("double")
    return F.try_divide(rev - _as_col(cost).cast("double"), rev) * F.lit(100.0)


def utilization_rate(users: Column | str, lives: Column | str) -> Column:
    """Members who used the plan per covered life, as a fraction."""
    return safe_ratio(users, lives)


def kpi_columns(
    lives: str = "total_lives",
    revenue: str = "total_revenue",
    cost: str = "total_cost",
    users: str = "total_users",
) -> dict[str, Column]:
    """The five KPIs keyed by output name, computed from the given columns."""
    return {
        "revenue_per_life": revenue_per_life(revenue, lives),
        "cost_per_life": cost_per_life(cost, lives),
        "loss_ratio_pct": loss_ratio_pct(cost, revenue),
        "margin_pct": margin_pct(revenue, cost),
        "utilization_rate": utilization_rate(users, lives),
    }


def is_deficit(loss_ratio: Column | str = "loss_ratio_pct", margin: Column | str = "margin_pct") -> Column:
    """Loss ratio above 100% or negative margin, both strict; null when both are unknown."""
    return (_as_col(loss_ratio) > F.lit(100.0)) | (_as_col(margin) < F.lit(0.0))
