import math

from pyspark.sql import functions as F

from equilens.functions import positive_zero, ratio, round_half_even, signed_ratio


def test_signed_ratio_keeps_infinities(spark):
    df = spark.createDataFrame([(5.0, 0.0), (-5.0, 0.0), (0.0, 0.0), (None, 1.0), (6.0, 3.0)], "a double, b double")
    got = [r[0] for r in df.select(signed_ratio("a", "b")).collect()]
    assert got[0] == math.inf and got[1] == -math.inf
    assert got[2] is None and got[3] is None and got[4] == 2.0


def test_ratio_is_null_on_zero(spark):
    df = spark.createDataFrame([(5.0, 0.0), (6.0, 3.0)], "a double, b double")
    assert [r[0] for r in df.select(ratio("a", "b")).collect()] == [None, 2.0]


def test_round_half_even_and_negative_zero(spark):
    df = spark.createDataFrame([(0.1234565,), (0.1234575,), (-0.0,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 6)).collect()]
    assert got[:2] == [0.123456, 0.123458]
    z = df.select(positive_zero(F.col("x"))).collect()[2][0]
    assert z == 0.0 and math.copysign(1.0, z) == 1.0
