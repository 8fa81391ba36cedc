"""A small, made-up movement table covering the cleaning and KPI edge cases.

Every value here is invented for the tests: mixed case and padding, a tab,
an accent, zero lives, zero or negative revenue, a month gap, rows without
movement and null dimensions.
"""

from __future__ import annotations

from datetime import datetime

from carekpi.schema import RAW_MOVEMENT_SCHEMA

A = ("COLETIVO", "SAUDE", "SÃO PAULO", "SP", "SUDESTE")
B = ("INDIVIDUAL", "SAUDE", "RECIFE", "PE", "NORDESTE")
A_MESSY = (" coletivo ", "saude", "são paulo", "sp", "sudeste")


def _row(n, day, dims, product, lives, revenue, cost, users, procedures):
    return ("landing/2024-04/edge.xlsx", n, datetime.fromisoformat(day), *dims, product, lives, revenue, cost, users,
            procedures)


EDGE_ROWS = [
    _row(2, "2024-01-01", A_MESSY, " alfa\t", 60, 6000.0, 3000.0, 30, 90),
    _row(3, "2024-01-15", B, "Alfa", 40, 4000.0, 5000.0, 10, 20),
    _row(4, "2024-02-01", A, "ALFA", 120, 12000.0, 11400.0, 60, 150),
    _row(5, "2024-03-01", A, "ALFA", 120, 12000.0, 12000.0, 48, 100),
    _row(6, "2024-01-01", B, "BETA", 10, 1000.0, 500.0, 2, 4),
    _row(7, "2024-03-01", B, "BETA", 29, 1000.0, 2900.0, 9, 30),
    _row(8, "2024-02-01", A, "GAMA", 0, 500.0, 100.0, 0, 0),
    _row(9, "2024-03-01", A, "GAMA", 30, 1000.0, 950.0, 6, 12),
    _row(10, "2024-03-01", B, "DELTA", 5, 0.0, 700.0, 1, 3),
    _row(11, "2024-03-01", A, "EPSILON", 50, 0.0, 0.0, 0, 0),
    _row(12, "2024-03-01", ("COLETIVO", "SAUDE", None, None, None), None, 8, None, 0.0, 0, 0),
    _row(13, "2024-03-01", A, "ZETA", 40, -200.0, 100.0, 4, 4),
    _row(14, "2024-04-01", A, "ALFA", 10, 0.0, 0.0, 0, 0),
]


def edge_movements(spark):
    return spark.createDataFrame(EDGE_ROWS, RAW_MOVEMENT_SCHEMA)
