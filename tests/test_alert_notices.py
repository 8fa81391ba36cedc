"""Alert notices across deliveries and restarts, on made-up movements."""

from __future__ import annotations

from datetime import datetime

from carekpi.schema import RAW_MOVEMENT_SCHEMA
from carekpi.streaming.alert_notices import cost_alert_notices


def deliver(spark, folder, delivery, *rows):
    """Plan, month, lives and cost of each row; the other values do not matter here."""
    landed = [
        (f"landing/{delivery}/a.xlsx", n, datetime.fromisoformat(f"{month}-01"), None, None, None, None, None, plan, lives, 1000.0, cost, 1, 1)
        for n, (plan, month, lives, cost) in enumerate(rows)
    ]
    spark.createDataFrame(landed, RAW_MOVEMENT_SCHEMA).coalesce(1).write.mode("append").parquet(str(folder))


def test_alerts_are_raised_corrected_and_withdrawn(spark, tmp_path):
    landing, state = tmp_path / "landing", str(tmp_path / "state")
    run = lambda: {tuple(r) for r in cost_alert_notices(spark, str(landing), state, files_per_batch=1).collect()}
    deliver(spark, landing, "2024-02", ("A", "2024-01", 100, 1000.0), ("A", "2024-02", 100, 1200.0), (None, "2024-02", 40, 100.0))
    notices = {("2024-02", "A", "2024-02", "raised", 20.0)}
    assert run() == notices
    assert run() == notices  # nothing new arrived
    deliver(spark, landing, "2024-03", ("A", "2024-02", 0, 100.0), (None, "2024-03", 40, 200.0))
    deliver(spark, landing, "2024-04", ("A", "2024-01", 0, 500.0), (None, "2024-03", None, None))
    notices |= {
        ("2024-03", "A", "2024-02", "corrected", 30.0), ("2024-03", None, "2024-03", "raised", 100.0),
        ("2024-04", "A", "2024-02", "withdrawn", None),
    }
    assert run() == notices


def test_a_delivery_of_many_files_is_followed_as_one(spark, tmp_path):
    landing, state = tmp_path / "landing", str(tmp_path / "state")
    deliver(spark, landing, "2024-02", ("A", "2024-01", 100, 1000.0))
    for _ in range(13):
        deliver(spark, landing, "2024-02", ("A", "2024-02", 10, 120.0))
    notices = {tuple(r) for r in cost_alert_notices(spark, str(landing), state).collect()}
    assert notices == {("2024-02", "A", "2024-02", "raised", 20.0)}
    deliver(spark, landing, "2024-03", ("A", "2024-02", 0, 130.0))
    notices |= {("2024-03", "A", "2024-02", "corrected", 30.0)}
    assert {tuple(r) for r in cost_alert_notices(spark, str(landing), state).collect()} == notices
