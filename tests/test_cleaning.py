import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyweave.functions.cleaning import (clean_double, null_missing, strip_ws, text_to_double)


def test_nan_and_sentinels_become_null(spark):
    df = spark.createDataFrame([(float("nan"), "nan"), (1.0, "masked"), (2.0, "--"),
                                (float("inf"), "NaN"), (3.0, "Masked"), (4.0, "")],
                               "d double, s string")
    out = df.select(null_missing("d", T.DoubleType()).alias("d"),
                    null_missing("s", T.StringType()).alias("s")).collect()
    assert out[0]["d"] is None and out[0]["s"] is None
    assert out[1]["s"] is None and out[2]["s"] is None
    assert math.isinf(out[3]["d"]) and out[3]["s"] == "NaN"
    assert out[4]["s"] == "Masked" and out[5]["s"] == ""


def test_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(0.123456789,), (0.00390625,), (-0.00390625,), (None,)], "d double")
    got = [r[0] for r in df.select(clean_double("d")).collect()]
    assert got == [0.1234568, 0.0039063, -0.0039063, None]


def test_strip_removes_unicode_white_space_only_at_ends(spark):
    # Names padded with tab, CR, no-break and ideographic spaces, made up for the test.
    df = spark.createDataFrame([("\tJ1 2\r",), (" J3　",), ("J4",), ("  ",)], "s string")
    got = [r[0] for r in df.select(strip_ws("s")).collect()]
    assert got == ["J1 2", "J3", "J4", ""]


def test_text_to_double(spark):
    df = spark.createDataFrame([("1.5",), ("--",), ("masked",), ("nan",), ("abc",), ("",)], "s string")
    got = [r[0] for r in df.select(text_to_double(F.col("s"))).collect()]
    assert got == [1.5, None, None, None, None, None]
