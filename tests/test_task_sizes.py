"""Groupings of large tables use as many tasks as the rows need (made-up rows)."""

from __future__ import annotations

from carekpi import session
from carekpi.plans.exports import csv_round_trip_check
from carekpi.schema import RAW_MOVEMENT_SCHEMA
from tests.edge_rows import EDGE_ROWS


def test_round_trip_is_compared_in_tasks_of_bounded_size(spark, monkeypatch, capsys, tmp_path):
    monkeypatch.setattr(session, "TASK_ROWS", 1)
    spark.createDataFrame(EDGE_ROWS, RAW_MOVEMENT_SCHEMA).write.parquet(f"{tmp_path}/plan_movements.parquet")
    found = csv_round_trip_check(spark, str(tmp_path))
    found.explain()
    result = found.first()
    assert f", {2 * result.rows_written}), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert result.identical and result.rows_read == result.rows_written
