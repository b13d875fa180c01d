"""Hand-checked answers on tiny inputs built here (values as in the study's formulas)."""

import math

import pytest
from panelwise.functions.scalar import (finite, housing_burden_composite, market_tightness,
                                        rent_to_income_ratio, renter_vulnerability)
from panelwise.operators import metrics as met
from panelwise.operators import profile as prof

VALUES = [(1.0,), (2.0,), (4.0,), (10.0,), (None,)]


def test_describe(spark):
    df = spark.createDataFrame(VALUES, "x double")
    r = prof.describe(df, ["x"]).first()
    assert (r.n, r.missing) == (4, 1)
    assert r.mean == pytest.approx(4.25)
    assert r.median == pytest.approx(3.0)
    assert r.std == pytest.approx(4.031129, abs=1e-6)
    assert r.skewness == pytest.approx(0.848321, abs=1e-6)
    assert r.skewness_adjusted == pytest.approx(1.469335, abs=1e-6)


def test_histogram_three_bins(spark):
    df = spark.createDataFrame(VALUES, "x double")
    rows = prof.histogram(df, "x", 3).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [2, 1, 1]
    assert [r.lo for r in rows] == pytest.approx([1, 4, 7])
    assert rows[-1].hi == pytest.approx(10)


def test_histogram_zero_range_is_widened(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    rows = prof.histogram(df, "x", 2).orderBy("bin").collect()
    assert rows[0].lo == pytest.approx(4.5) and rows[-1].hi == pytest.approx(5.5)
    assert sum(r["count"] for r in rows) == 2


def test_box_stats(spark):
    df = spark.createDataFrame([("a", v) for (v,) in VALUES], "g string, x double")
    r = prof.box_stats(df, "x", "g").first()
    assert (r.q1, r.median, r.q3) == pytest.approx((1.75, 3.0, 5.5))
    assert (r.whisker_low, r.whisker_high, r.outliers) == (1.0, 10.0, 0)


def test_composite_features(spark):
    df = spark.createDataFrame([(0.0, 1500.0, 0.0, 1.1, 0.1, 0.01), (None, None, None, None, None, None)],
                               "v double, rent double, inc double, ratio double, u double, c double")
    rows = df.select(market_tightness("v").alias("m"), rent_to_income_ratio("rent", "inc").alias("r"),
                     housing_burden_composite("u", "c").alias("h"),
                     renter_vulnerability("ratio", "u", "c").alias("rv")).collect()
    assert rows[0].m == pytest.approx(166.666667, abs=1e-6)
    assert rows[0].r == pytest.approx(18000)
    assert rows[0].h == pytest.approx(0.11)
    assert rows[0].rv == pytest.approx(0.032)
    assert all(v is None for v in rows[1])


def test_nonfinite_becomes_null(spark):
    # Made-up values: one of each kind of non-finite double.
    df = spark.createDataFrame([(float("nan"),), (float("inf"),), (float("-inf"),), (1.5,), (None,)], "x double")
    assert [r.y for r in df.select(finite("x").alias("y")).collect()] == [None, None, None, 1.5, None]


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 3.0), (3.0, 4.0)], "actual double, prediction double")
    r = met.regression_metrics(df).first()
    assert (r.r2, r.rmse, r.mae) == pytest.approx((-0.5, 1.0, 1.0))


def test_kernel_sums_come_from_each_task_once(spark):
    values = [(g, float(i * i % 17)) for g in ("a", None) for i in range(500)]
    df = spark.createDataFrame(values, "g string, _x double").repartition(3).selectExpr("*", "0D AS _lo", "2D AS _step", "1.5D AS _h")
    got = {(r["g"], r["point_index"]): r["_s"] for r in prof.kernel_sums(df, ["g"], 5).collect()}
    assert len(got) == 10
    for (g, i), total in got.items():
        assert total == pytest.approx(sum(math.exp(-((2 * i - x) / 1.5) ** 2 / 2) for h, x in values if h == g))
