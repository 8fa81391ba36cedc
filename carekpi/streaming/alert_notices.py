"""Notices about cost alerts that each monthly delivery raises, corrects or withdraws.

Deliveries arrive as a stream.  Every batch is summed by plan, month and delivery; then each plan's deliveries are
followed one by one, together with the totals and alerts left by the batch before.  A batch stores its notices and the new
totals in a folder of its own.  If it is stopped and runs again, it reads the same earlier folder and replaces only its
own, so no notice is lost or given twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carekpi.operators.cleaning import clean_fact
from carekpi.streaming.movements import movement_stream

# Totals of a plan's month, or (``event`` set) a notice; money in cents.  A null delivery marks totals from before.
ROWS = "product string, year_month string, file_month string, lives long, cents decimal(38,0), alert double, event string"
FILE_MONTH = r"landing/(\d{4}-\d{2})/"


def follow_deliveries(rows: list[dict], rise: float, min_lives: int) -> Iterator[dict]:
    """The notices of one plan, delivery by delivery, and then its totals.

    ``rows`` has the plan's totals from before, and what each delivery adds to them.
    """
    months: dict[str, list] = {}  # month -> lives, cents, alert; None where nothing was reported
    deliveries: dict[str, list[dict]] = {}
    for row in rows:
        if row["file_month"] is None:
            months[row["year_month"]] = [row["lives"], row["cents"], row["alert"]]
        else:
            deliveries.setdefault(row["file_month"], []).append(row)
    for delivery, added in sorted(deliveries.items()):
        for row in added:
            total = months.setdefault(row["year_month"], [None, None, None])
            for i, name in enumerate(("lives", "cents")):
                if row[name] is not None:
                    total[i] = (total[i] or 0) + row[name]
        before = None
        for month, total in sorted(months.items()):
            lives, cents, told = total
            cost = float(cents / 100) / lives if lives and cents is not None else None
            change = (cost - before) / before * 100 if cost is not None and before else None
            before = cost
            alert = None
            if change is not None and change > rise and lives >= min_lives:
                alert = float(Decimal(change).quantize(Decimal("0.1"), ROUND_HALF_UP))
            if alert != told:
                event = "raised" if told is None else "withdrawn" if alert is None else "corrected"
                yield {"year_month": month, "file_month": delivery, "alert": alert, "event": event}
            total[2] = alert
    for month, (lives, cents, alert) in months.items():
        yield {"year_month": month, "lives": lives, "cents": cents, "alert": alert}


def cost_alert_notices(
    spark: SparkSession, landing_dir: str, state_root: str, files_per_batch: int | None = None, rise: float = 10.0, min_lives: int = 30
) -> DataFrame:
    """Process all deliveries in ``landing_dir`` that have not been seen, and return the notices of all so far.

    A cost alert is a plan-month with at least ``min_lives`` lives whose cost per life rose by more than ``rise`` percent
    over the plan's month before.  A delivery (file month) may have many files, but all must be there when the job starts,
    and no earlier delivery may follow.  With ``files_per_batch``, each must be one file, written in order.
    """
    fact = clean_fact(movement_stream(spark, landing_dir, files_per_batch), keep=("source_file",))
    schema = spark.createDataFrame([], ROWS).schema
    names = schema.names

    def follow(rows: pa.Table) -> pa.Table:
        product = rows.column("product")[0].as_py()
        found = [{**dict.fromkeys(names), **r, "product": product} for r in follow_deliveries(rows.to_pylist(), rise, min_lives)]
        return pa.Table.from_pylist(found, schema=rows.schema)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        delivery = F.regexp_extract("source_file", FILE_MONTH, 1)
        rows = batch.where("year_month IS NOT NULL").groupBy("product", "year_month", delivery.alias("file_month")).agg(
            F.sum("lives").alias("lives"), (F.sum("cost") * 100).cast("decimal(38,0)").alias("cents")
        ).withColumns({"alert": F.lit(None).cast("double"), "event": F.lit(None).cast("string")})
        if batch_id:
            rows = rows.unionByName(batch.sparkSession.read.schema(schema).parquet(f"{state_root}/totals/{batch_id - 1}"))
        followed = rows.groupBy("product").applyInArrow(follow, schema).persist()
        for folder, kept in (("totals", "event IS NULL"), ("notices", "event IS NOT NULL")):
            followed.where(kept).write.mode("overwrite").parquet(f"{state_root}/{folder}/{batch_id}")
        followed.unpersist()

    query = fact.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{state_root}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    return spark.read.schema(schema).parquet(f"{state_root}/notices/*").select(
        "file_month", "product", "year_month", "event", F.col("alert").alias("cost_change_pct")
    )
