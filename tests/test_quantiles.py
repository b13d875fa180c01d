"""Exact quantiles equal NumPy's linear interpolation, including the bracketed path."""

import numpy as np
from pyspark.sql import functions as F

from panelwise.operators.quantiles import exact_medians_wide, exact_quantiles


def test_matches_numpy_on_large_and_tied_groups(spark):
    big = spark.range(60_000).select(F.lit("big").alias("g"), (F.hash("id") % 100_003 / 7.0).alias("v"))
    ties = spark.range(25_001).select(F.lit("ties").alias("g"), (F.col("id") % 5).cast("double").alias("v"))
    small = spark.createDataFrame([("small", 1.0), ("small", 2.0), ("small", 4.0), ("small", 10.0),
                                   ("small", None)], "g string, v double")
    df = big.unionByName(ties).unionByName(small).repartition(7)
    probs = [0.1, 0.25, 0.5, 0.75, 0.9]
    got = {r.g: r for r in exact_quantiles(df, "v", ["g"], probs, [f"q{i}" for i in range(5)]).collect()}
    pdf = df.toPandas().dropna()
    for g, part in pdf.groupby("g"):
        want = np.quantile(part.v.to_numpy(), probs)
        assert got[g].n == len(part)
        assert np.allclose([got[g][f"q{i}"] for i in range(5)], want, rtol=1e-12, atol=1e-12)


def test_wide_medians_keep_nulls_out(spark):
    df = spark.createDataFrame([("a", 1.0, None), ("a", 3.0, 2.0), ("b", None, None)], "g string, x double, y double")
    rows = {r.g: r for r in exact_medians_wide(df, ["x", "y"], ["g"]).collect()}
    assert rows["a"].x == 2.0 and rows["a"].y == 2.0
    assert "b" not in rows


def test_bucketed_brackets_with_a_coarse_sketch(spark):
    # A coarse sketch and few buckets force wide brackets split over many buckets.
    hot = spark.range(40_000).select(F.lit("hot").alias("g"), (F.hash("id") % 1_000 / 3.0).alias("v"))
    spread = spark.range(3_000).select(F.lit("spread").alias("g"), (F.col("id") * 1.5 - 700).alias("v"))
    same = spark.range(500).select(F.lit("same").alias("g"), F.lit(2.5).alias("v"))
    df = hot.unionByName(spread).unionByName(same).repartition(5)
    probs = [0.0, 0.05, 0.5, 0.999, 1.0]
    got = {r.g: r for r in exact_quantiles(df, "v", ["g"], probs, None, "n", accuracy=200, buckets=8, max_sorted=0).collect()}
    pdf = df.toPandas()
    for g, part in pdf.groupby("g"):
        want = np.quantile(part.v.to_numpy(), probs)
        assert got[g].n == len(part)
        assert np.allclose([got[g][f"q{i}"] for i in range(len(probs))], want, rtol=1e-12, atol=1e-12)


def test_whole_bracket_and_bucketed_paths_agree(spark):
    df = spark.range(30_000).select((F.col("id") % 3).cast("string").alias("g"),
                                    (F.hash("id") % 997 / 11.0).alias("v"))
    probs = [0.25, 0.5, 0.75]
    whole = sorted(exact_quantiles(df, "v", ["g"], probs, None, "n", accuracy=500).collect())
    bucketed = sorted(exact_quantiles(df, "v", ["g"], probs, None, "n", accuracy=500, buckets=16,
                                      max_sorted=0).collect())
    assert whole == bucketed
