"""Month-over-month analyses over plan-month series.

Every window here runs over an aggregate with one row per plan and month, so a
plan's partition holds at most one row per month however many fact rows the
plan has: a hot plan cannot create a skewed window task.  "Previous" is the
previous *observed* month of the same plan; gaps are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carekpi.functions.measures import loss_ratio_pct, safe_ratio


def _series_window(key: str = "product") -> Window:
    return Window.partitionBy(key).orderBy(F.col("year_month").asc())


def observed_months(product_months: DataFrame) -> DataFrame:
    """Plan-month rows that have a month."""
    return product_months.where(F.col("year_month").isNotNull())


def month_index(year_month: str = "year_month"):
    """Months since year 0 (year * 12 + month - 1) from a ``yyyy-MM`` string."""
    ym = F.col(year_month)
    return F.substring(ym, 1, 4).cast("int") * 12 + F.substring(ym, 6, 2).cast("int") - 1


def index_to_month(index) -> F.Column:
    """Inverse of :func:`month_index`, as ``yyyy-MM``."""
    year = F.floor(index / 12).cast("int")
    month = (index - year * 12 + 1).cast("int")
    return F.format_string("%04d-%02d", year, month)


def pct_change(current, previous):
    """(current - previous) / previous x 100, null when either is null or previous is 0."""
    return safe_ratio(F.col(current) - F.col(previous), previous) * F.lit(100.0)


def cost_per_life_change(product_months: DataFrame) -> DataFrame:
    """Each plan-month with the previous observed month's cost per life and the % change."""
    w = _series_window()
    series = observed_months(product_months).withColumn(
        "previous_cost_per_life", F.lag("cost_per_life").over(w)
    )
    return series.select(
        "product",
        "year_month",
        "total_lives",
        "cost_per_life",
        "previous_cost_per_life",
        pct_change("cost_per_life", "previous_cost_per_life").alias("cost_change_pct"),
    )


def lives_change(product_months: DataFrame) -> DataFrame:
    """Each plan-month with the previous observed month's lives and the % growth."""
    w = _series_window()
    series = observed_months(product_months).withColumn("previous_lives", F.lag("total_lives").over(w))
    return series.select(
        "product",
        "year_month",
        "total_lives",
        "loss_ratio_pct",
        "previous_lives",
        pct_change("total_lives", "previous_lives").alias("lives_growth_pct"),
    )


def moving_loss_ratio(product_months: DataFrame, months: int = 3) -> DataFrame:
    """Trailing loss ratio over the row's calendar month and the ``months - 1`` before it.

    The frame is a range over a calendar month index, so missing months add
    nothing and a plan's first months use what exists.
    """
    w = (
        Window.partitionBy("product")
        .orderBy(F.col("_mi"))
        .rangeBetween(-(months - 1), 0)
    )
    series = observed_months(product_months).withColumn("_mi", month_index())
    return series.select(
        "product",
        "year_month",
        "total_lives",
        F.sum("total_revenue").over(w).alias("moving_revenue"),
        F.sum("total_cost").over(w).alias("moving_cost"),
    ).withColumn("moving_loss_ratio_pct", loss_ratio_pct("moving_cost", "moving_revenue"))


def reliability_flag(product_months: DataFrame, min_lives: int = 30, min_months: int = 2) -> DataFrame:
    """Flag plan-months with enough lives and enough months observed so far."""
    w = _series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    series = observed_months(product_months).withColumn("months_observed", F.count(F.lit(1)).over(w).cast("int"))
    return series.select(
        "product",
        "year_month",
        "total_lives",
        "loss_ratio_pct",
        "months_observed",
        F.coalesce(
            (F.col("total_lives") >= min_lives) & (F.col("months_observed") >= min_months), F.lit(False)
        ).alias("is_reliable"),
    )


def month_gap_report(product_months: DataFrame) -> DataFrame:
    """Calendar months missing strictly inside each plan's observed range.

    A gap is found from consecutive observed months (``lead``) and expanded with
    ``sequence``; the expansion is bounded by the calendar, not by the data.
    """
    w = Window.partitionBy("product").orderBy("mi")
    series = observed_months(product_months).select("product", month_index().alias("mi"))
    nxt = series.withColumn("next_mi", F.lead("mi").over(w)).where(F.col("next_mi") > F.col("mi") + 1)
    missing = nxt.select("product", F.explode(F.sequence(F.col("mi") + 1, F.col("next_mi") - 1)).alias("gap"))
    return missing.select("product", index_to_month(F.col("gap")).alias("missing_month"))


def persistent_deficit(product_months: DataFrame, min_lives: int = 30, min_run: int = 3) -> DataFrame:
    """Runs of consecutive calendar months in deficit with at least ``min_lives`` lives.

    Consecutive qualifying months share ``month_index - row_number``; each
    such island is one run.
    """
    qualifying = observed_months(product_months).where(
        (F.col("total_lives") >= min_lives)
        & ((F.col("loss_ratio_pct") > 100.0) | (F.col("margin_pct") < 0.0))
    )
    w = Window.partitionBy("product").orderBy("_mi")
    islands = qualifying.withColumn("_mi", month_index()).withColumn(
        "_island", F.col("_mi") - F.row_number().over(w)
    )
    runs = islands.groupBy("product", "_island").agg(
        F.min("year_month").alias("first_month"),
        F.max("year_month").alias("last_month"),
        F.count(F.lit(1)).cast("int").alias("months"),
        F.sum("total_lives").cast("bigint").alias("total_lives"),
        F.sum(F.col("total_revenue").cast("decimal(38,2)")).cast("double").alias("_rev"),
        F.sum(F.col("total_cost").cast("decimal(38,2)")).cast("double").alias("_cost"),
    )
    return runs.where(F.col("months") >= min_run).select(
        "product",
        "first_month",
        "last_month",
        "months",
        "total_lives",
        loss_ratio_pct("_cost", "_rev").alias("loss_ratio_pct"),
    )


def cost_trend_slope(product_months: DataFrame, min_months: int = 3) -> DataFrame:
    """Least-squares line of monthly cost per life over time, per plan.

    x = year * 12 + month; the fit uses centred sums so it is stable for large x.
    """
    pts = observed_months(product_months).where(F.col("cost_per_life").isNotNull()).select(
        "product",
        (F.substring("year_month", 1, 4).cast("double") * 12 + F.substring("year_month", 6, 2).cast("double")).alias("x"),
        F.col("cost_per_life").alias("y"),
    )
    stats = pts.groupBy("product").agg(
        F.count(F.lit(1)).cast("int").alias("months"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        F.covar_pop("x", "y").alias("cxy"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
        (F.min("y") == F.max("y")).alias("flat"),
    )
    slope = F.try_divide(F.col("cxy"), F.col("vx"))
    return stats.where(F.col("months") >= min_months).select(
        "product",
        "months",
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(~F.col("flat"), F.least(F.lit(1.0), F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy")))).alias(
            "r2"
        ),
    )


def loss_ratio_forecast(product_months: DataFrame, half_life_months: float = 3.0, min_months: int = 3) -> DataFrame:
    """Next month's loss ratio per plan from exponentially weighted cost and revenue.

    Each observed month m before or at the plan's last month L weighs
    0.5 ** ((L - m) / half_life_months); the forecast is the weighted cost over
    the weighted revenue (a ratio of sums, like every KPI here), for the
    calendar month after L.  The window spans a plan's months, not its fact rows.
    """
    series = observed_months(product_months).withColumn("_mi", month_index())
    plan = Window.partitionBy("product")
    series = series.withColumns({"_last": F.max("_mi").over(plan), "months_used": F.count(F.lit(1)).over(plan).cast("int")})
    weight = F.pow(F.lit(0.5), (F.col("_last") - F.col("_mi")) / F.lit(half_life_months))
    agg = series.groupBy("product", "_last", "months_used").agg(
        F.sum(weight * F.col("total_cost")).alias("_wc"),
        F.sum(weight * F.col("total_revenue")).alias("_wr"),
        F.max(F.when(F.col("_mi") == F.col("_last"), F.col("loss_ratio_pct"))).alias("last_loss_ratio_pct"),
    )
    return agg.where(F.col("months_used") >= min_months).select(
        "product",
        index_to_month(F.col("_last")).alias("last_month"),
        index_to_month(F.col("_last") + 1).alias("forecast_month"),
        "months_used",
        "last_loss_ratio_pct",
        loss_ratio_pct("_wc", "_wr").alias("forecast_loss_ratio_pct"),
    )


def forecast_backtest(product_months: DataFrame, half_life_months: float = 3.0, min_months: int = 3) -> DataFrame:
    """Held-out accuracy of :func:`loss_ratio_forecast`, per plan.

    Each plan-month with at least ``min_months`` earlier observed months is
    forecast from those earlier months only and compared with its actual loss
    ratio; the naive forecast (previous observed month's ratio) is scored
    alongside.  Weights 2 ** (months since the plan's first month / half-life)
    give the same ratio as the decaying weights of the forecast, since a ratio
    of weighted sums does not change when every weight is scaled alike.
    """
    w = Window.partitionBy("product").orderBy("_mi")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    series = observed_months(product_months).withColumn("_mi", month_index())
    series = series.withColumn("_rel", F.col("_mi") - F.min("_mi").over(Window.partitionBy("product")))
    weight = F.pow(F.lit(2.0), F.col("_rel") / F.lit(half_life_months))
    scored = series.select(
        "product",
        "loss_ratio_pct",
        F.count(F.lit(1)).over(before).alias("_n"),
        loss_ratio_pct(
            F.sum(weight * F.col("total_cost")).over(before), F.sum(weight * F.col("total_revenue")).over(before)
        ).alias("_forecast"),
        F.lag("loss_ratio_pct").over(w).alias("_naive"),
    ).where((F.col("_n") >= min_months) & F.col("loss_ratio_pct").isNotNull() & F.col("_forecast").isNotNull())
    summary = scored.groupBy("product").agg(
        F.count(F.lit(1)).cast("int").alias("months_tested"),
        F.avg(F.abs(F.col("_forecast") - F.col("loss_ratio_pct"))).alias("mae_forecast"),
        F.avg(F.abs(F.col("_naive") - F.col("loss_ratio_pct"))).alias("mae_naive"),
    )
    return summary.withColumn("forecast_wins", F.col("mae_forecast") < F.col("mae_naive"))


def cost_per_user_trend(product_months: DataFrame) -> DataFrame:
    """Split each plan-month's cost per life into price of care and frequency of use.

    cost_per_life = cost_per_user x utilization_rate, where cost_per_user is
    cost over members who used the plan.  Against the plan's previous observed
    month, the % changes of both factors show whether a rise in cost per life
    came from dearer care or from more members using it.
    """
    w = _series_window()
    series = observed_months(product_months).withColumn(
        "cost_per_user", safe_ratio(F.col("total_cost"), F.col("total_users"))
    )
    with_prev = series.withColumns(
        {
            "_prev_cpu": F.lag("cost_per_user").over(w),
            "_prev_util": F.lag("utilization_rate").over(w),
        }
    )
    return with_prev.select(
        "product",
        "year_month",
        "total_lives",
        "total_users",
        "cost_per_life",
        "cost_per_user",
        "utilization_rate",
        pct_change("cost_per_user", "_prev_cpu").alias("cost_per_user_change_pct"),
        pct_change("utilization_rate", "_prev_util").alias("utilization_change_pct"),
    )
