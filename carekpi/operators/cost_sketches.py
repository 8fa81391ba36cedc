"""Quartiles of cost over any range of months, without reading the fact again.

Each plan and month has a KLL sketch of its row costs: a few thousand of them at most, weighted so that ranks stay close.
Sketches merge, so those of a period give its quartiles, and a month whose rows change needs only its own made anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carekpi.operators.snapshot import latest_month
from carekpi.operators.trends import index_to_month, month_index

# Costs that a sketch keeps exactly before it starts to thin them out.  A rank is then off by less than 0.5 % of the rows.
SKETCH_SIZE = 800
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
SKETCH_SCHEMA = "product string, sketch binary, year_month string"


def cost_sketches(fact: DataFrame) -> DataFrame:
    """One sketch of row costs for each plan and month.  Rows without a cost or a month are left out."""
    known = fact.where("cost IS NOT NULL AND year_month IS NOT NULL")
    sketch = F.kll_sketch_agg_double(F.col("cost").cast("double"), F.lit(SKETCH_SIZE))
    return known.groupBy("product", "year_month").agg(sketch.alias("sketch")).select("product", "sketch", "year_month")


def store_cost_sketches(fact: DataFrame, path: str) -> None:
    """Store the sketches of all months in ``fact``, replacing those months and no others."""
    sketches = cost_sketches(fact).repartition("year_month", F.pmod(F.xxhash64("product"), F.lit(8)))
    sketches.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year_month").parquet(path)


def read_cost_sketches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SKETCH_SCHEMA).parquet(path)


def cost_quartiles_between(sketches: DataFrame, first: str | Column, last: str | Column) -> DataFrame:
    """Per plan: number of costs n and their quartiles over the months from ``first`` to ``last`` (``yyyy-MM``), both included."""
    inside = sketches.where(F.col("year_month").between(first, last))
    merged = inside.groupBy("product").agg(F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("_all"))
    quartiles = [F.kll_sketch_get_quantile_double("_all", F.lit(p)).alias(name) for name, p in QUARTILES.items()]
    return merged.select("product", F.kll_sketch_get_n_double("_all").alias("n"), *quartiles)


def yearly_cost_quartiles(sketches: DataFrame) -> DataFrame:
    """Per plan: quartiles of cost in the last twelve months and in the twelve before, and the change of the median in %.

    The latest month is that of the whole table.  A plan seen in one of the two years only has nulls for the other, and
    the change is null where the earlier median is zero or missing.
    """
    month = lambda back: index_to_month(latest_month(sketches).select(month_index("latest_month") - back).scalar())
    now = cost_quartiles_between(sketches, month(11), month(0))
    before = cost_quartiles_between(sketches, month(23), month(12))
    before = before.select(*[F.col(c).alias(f"previous_{c}") for c in before.columns])
    both = now.join(before, F.col("product").eqNullSafe(F.col("previous_product")), "full")
    seen = F.when(F.col("n").isNotNull(), F.col("product")).otherwise(F.col("previous_product"))
    change = F.when(F.col("previous_median") != 0, (F.col("median") / F.col("previous_median") - 1) * 100)
    names = ["n", *QUARTILES]
    return both.select(seen.alias("product"), *names, *[f"previous_{c}" for c in names], change.alias("median_change_pct"))
