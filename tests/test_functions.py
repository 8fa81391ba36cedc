"""Column functions: exact rounding, cents conversion, text stripping and formatting."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from carekpi.functions import (
    normalize_text,
    round_half_away,
    to_cents_decimal,
)


def _one(spark, values, expr, dtype="double"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr).collect()]


def exact_round(x: float, places: int) -> float:
    q = Decimal(x).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    return float(q) + 0.0


def test_round_half_away_uses_the_exact_binary_value(spark):
    from pyspark.sql import functions as F

    values = [2.675, 1.005, 0.125, -0.125, -0.0001, 2.5, -2.5, None, 1e17, 0.285]
    got = _one(spark, values, round_half_away(F.col("x"), 2))
    assert got[:6] == [2.67, 1.0, 0.13, -0.13, 0.0, 2.5]
    assert str(got[4]) == "0.0"  # never negative zero
    assert got[7] is None and got[8] == 1e17 and got[9] == 0.28
    assert _one(spark, [2.5, -2.5, 0.5], round_half_away(F.col("x"), 0)) == [3.0, -3.0, 1.0]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(min_value=-1e9, max_value=1e9, allow_nan=False), min_size=1, max_size=40),
       st.sampled_from([1, 2, 4]))
def test_round_half_away_matches_decimal(spark, values, places):
    from pyspark.sql import functions as F

    got = _one(spark, values, round_half_away(F.col("x"), places))
    assert got == [exact_round(v, places) for v in values]


def test_to_cents_decimal(spark):
    from pyspark.sql import functions as F

    values = [0.005, 1e13, 9999999999999.994, -0.004, float("nan"), None, 8478.370000000001, -1234.565]
    got = _one(spark, values, to_cents_decimal(F.col("x")))
    assert got == [
        Decimal("0.01"), None, Decimal("9999999999999.99"), Decimal("0.00"), None, None, Decimal("8478.37"),
        Decimal("-1234.57") if Decimal(-1234.565) <= Decimal("-1234.565") else Decimal("-1234.56"),
    ]


def test_normalize_text(spark):
    from pyspark.sql import functions as F

    values = ["  são paulo\t", " a  b ", None, "   ", "é"]
    assert _one(spark, values, normalize_text(F.col("x")), "string") == ["SÃO PAULO", "A  B", None, "", "É"]


def test_zero_cents_shortcut_agrees_with_conversion(spark):
    import math
    import random

    from pyspark.sql import functions as F

    from carekpi.functions import rounds_to_zero_cents

    values = [float("nan"), None, 1e300]
    for base in (0.005, -0.005, 0.0):
        up = down = base
        for _ in range(20):
            values += [up, down]
            up, down = math.nextafter(up, 1.0), math.nextafter(down, -1.0)
    rnd = random.Random(3)
    values += [rnd.uniform(-0.02, 0.02) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    checked = df.select(
        rounds_to_zero_cents(F.col("x")).alias("fast"),
        F.coalesce(to_cents_decimal(F.col("x")) == 0, F.lit(False)).alias("exact"),
    )
    assert checked.where(F.col("fast") != F.col("exact")).count() == 0


def test_sql_text_forms_equal_column_forms(spark):
    from pyspark.sql import functions as F

    from carekpi.functions.numeric import cents_column, rounded_column
    from carekpi.functions.text import normalized_column

    nums = [2.675, 1.005, -0.125, 0.005, 1e13, 9999999999999.994, float("nan"), None, -1234.565, 1e17]
    df = spark.createDataFrame([(v,) for v in nums], "x double")
    for places in (1, 2, 4):
        a = [r[0] for r in df.select(round_half_away(F.col("x"), places)).collect()]
        b = [r[0] for r in df.select(rounded_column("x", places)).collect()]
        assert [str(v) for v in a] == [str(v) for v in b]
    assert df.select(to_cents_decimal(F.col("x"))).collect() == df.select(cents_column("x")).collect()
    texts = ["  são paulo\t", "　x ", "\x1c a\x1f", None, "", "ab", " ", "​ a"]
    tf = spark.createDataFrame([(v,) for v in texts], "x string")
    assert tf.select(normalize_text(F.col("x"))).collect() == tf.select(normalized_column("x")).collect()
