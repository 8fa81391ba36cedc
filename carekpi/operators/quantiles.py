"""Exact per-group quantiles that stay distributed when one group is huge.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group
in one task's memory, and a window ``row_number`` over a group sorts the whole
group in one task.  Either breaks when one plan holds a third of all rows.

Here the values are range-partitioned on (group, value), so a hot group is
spread over many tasks in value order.  Per (group, partition) counts give
each partition's starting rank within its group (a small table), and the
rows at the wanted ranks are then picked out by an equi-join on a row id.
The partitioned, sorted values are checkpointed once, because both passes
must see exactly the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carekpi.operators.lookups import bounded_broadcast
from carekpi.session import cut_lineage


def _ranked_values(df: DataFrame, group: str, value: str, partitions: int | None) -> tuple[DataFrame, DataFrame]:
    """Return (values with row id, per-(group, partition) rank offsets)."""
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    vals = df.select(F.col(group).alias("_g"), F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    # A per-row tie-breaker lets the range partitioner split runs of equal
    # (group, value) pairs, such as repeated rows of one hot plan.
    vals = vals.withColumn("_tie", F.xxhash64(F.spark_partition_id(), F.monotonically_increasing_id()))
    order = [F.col("_g").asc_nulls_last(), F.col("_v").asc(), F.col("_tie").asc()]
    ordered = (
        vals.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_rid", F.monotonically_increasing_id())
    )
    ordered = cut_lineage(ordered)
    per_part = ordered.groupBy("_g", "_pid").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_rid").alias("_first"))
    w = Window.partitionBy("_g").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_start", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    return ordered, offsets


def exact_group_quantiles(
    df: DataFrame,
    group: str,
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    partitions: int | None = None,
) -> DataFrame:
    """Linearly interpolated quantiles per group, at 0-based position p * (n - 1).

    Returns ``group, n`` and one double column per name.  Null values are
    ignored; a null group is a group of its own.
    """
    ordered, offsets = _ranked_values(df, group, value, partitions)
    sizes = offsets.groupBy("_g").agg(F.sum("_cnt").alias("n"))
    wanted = sizes.select(
        "_g",
        "n",
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("_q"), F.lit(float(p)).alias("_p")) for i, p in enumerate(probs)])
        ).alias("_t"),
    ).select("_g", "n", "_t._q", (F.col("_t._p") * (F.col("n") - 1)).alias("_pos"))
    wanted = wanted.withColumns({"_lo": F.floor("_pos"), "_hi": F.ceil("_pos")})
    ranks = wanted.select("_g", F.explode(F.array_distinct(F.array("_lo", "_hi"))).alias("_rank")).distinct()
    located = ranks.join(offsets, ranks["_g"].eqNullSafe(offsets["_g"])).where(
        (F.col("_rank") >= F.col("_start")) & (F.col("_rank") < F.col("_start") + F.col("_cnt"))
    ).select(ranks["_g"], "_rank", (F.col("_first") + F.col("_rank") - F.col("_start")).alias("_rid"))
    # A few rows per group: broadcast once its size is checked, so the large
    # sorted side is never shuffled for this lookup.
    located = bounded_broadcast(located)
    picked = ordered.select("_rid", "_v").join(located, "_rid").select("_g", "_rank", "_v")
    lo = picked.select(F.col("_g").alias("_lg"), F.col("_rank").alias("_lr"), F.col("_v").alias("_lv"))
    hi = picked.select(F.col("_g").alias("_hg"), F.col("_rank").alias("_hr"), F.col("_v").alias("_hv"))
    q = (
        wanted.join(lo, wanted["_g"].eqNullSafe(lo["_lg"]) & (wanted["_lo"] == lo["_lr"]))
        .join(hi, wanted["_g"].eqNullSafe(hi["_hg"]) & (wanted["_hi"] == hi["_hr"]))
        .select("_g", "n", "_q", (F.col("_lv") + (F.col("_pos") - F.col("_lo")) * (F.col("_hv") - F.col("_lv"))).alias("_x"))
    )
    out = q.groupBy("_g", "n").agg(*[F.max(F.when(F.col("_q") == i, F.col("_x"))).alias(nm) for i, nm in enumerate(names)])
    return out.withColumnRenamed("_g", group)
