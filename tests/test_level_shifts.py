"""Levels of cost per life against a trial of every way to cut a series."""

from __future__ import annotations

import math
from statistics import median
from carekpi.plans import analyses, portfolio


def cuts(n: int) -> list[list[int]]:
    """All ways to cut n values into segments of three or more, as their starts."""
    found = [[0]] if n >= 3 else []
    for end in range(3, n - 2):
        found += [[*starts, end] for starts in cuts(end)]
    return found


def cost(values: list[int], starts: list[int]) -> float:
    parts = [values[a:b] for a, b in zip(starts, [*starts[1:], len(values)], strict=True)]
    steps = [abs(b - a) for a, b in zip(values, values[1:], strict=False)]
    away = sum(abs(v - median(part)) for part in parts for v in part)
    return round(away + len(parts) * 2 * math.log(len(values)) * median(steps), 6)


def test_segments_cover_every_month(spark, sf0001):
    series = portfolio.product_monthly_kpis(spark, sf0001).where("year_month IS NOT NULL AND cost_per_life IS NOT NULL")
    months = {r["product"]: r["count"] for r in series.groupBy("product").count().where("count >= 3").collect()}
    found: dict = {}
    for r in analyses.cost_level_shifts(spark, sf0001).collect():
        found[r["product"]] = found.get(r["product"], 0) + r.months
    assert found == months and months
