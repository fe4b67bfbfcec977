import math

import pytest
from pyspark.sql import functions as F

from fleetscope.functions.values import finite_or_null, parse_value_text, safe_ratio


def test_parse_value_text(spark):
    cases = [("1.5", 1.5), ("NaN", None), ("+Inf", math.inf), ("-Inf", -math.inf), ("x", None), ("", None),
             ("1e3", 1000.0), (" 12.5 ", 12.5), ("1,234", None), ("0x1A", None), ("NULL", None),
             (None, None), ("infinity", math.inf), ("INF", math.inf), ("-2.5E-3", -0.0025), (".5", 0.5),
             ("bad", None), ("nan", None), ("\t7\n", 7.0)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r.v for r in df.select(parse_value_text("t").alias("v")).collect()]
    assert got == [v for _, v in cases]


def test_finite_or_null_and_ratio(spark):
    df = spark.createDataFrame([(0.0, 0.0), (2.0, 0.0), (float("nan"), 1.0), (float("inf"), 1.0),
                                (1.0, -1e-9), (None, 1.0)], "a double, b double")
    rows = df.select(finite_or_null("a").alias("f"), safe_ratio("a", "b").alias("r")).collect()
    assert [r.f for r in rows] == [0.0, 2.0, None, None, 1.0, None]
    assert rows[0].r == 0.0
    assert rows[1].r == pytest.approx(2e9)
    assert rows[2].r is None and rows[3].r is None and rows[4].r is None and rows[5].r is None


def test_epoch_to_timestamp(spark):
    from fleetscope.functions.values import epoch_to_timestamp

    df = spark.createDataFrame([("1704067200",), ("1704067200.25",), ("junk",)], "e string")
    got = [r.t for r in df.select(F.unix_micros(epoch_to_timestamp("e")).alias("t")).collect()]
    assert got == [1704067200000000, 1704067200250000, None]
