"""Profiles and descriptive statistics of panel columns.

Every statistic is one map-side-combined aggregation (or the exact-quantile
job for medians and quartiles). Scalars such as a histogram's range are
computed by an aggregation and read back as a handful of numbers; no input
row reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwise.functions.stats import adjust_skewness, ols_intercept, ols_slope, pearson, skewness_g1
from panelwise.operators.comoments import pairwise_correlation
from panelwise.operators.quantiles import exact_medians_wide, exact_quantiles
from panelwise.session import stored


def panel_overview(df: DataFrame, entity: str, period: str) -> DataFrame:
    """Rows, columns, distinct entities and the period range, in one row."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        F.count_distinct(entity).alias("n_entities"),
        F.min(period).alias("first_year"),
        F.max(period).alias("last_year"))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    return df.select(col).where(F.col(col).isNotNull()).distinct().orderBy(col)


def null_profile(df: DataFrame, top: int | None = None) -> DataFrame:
    """Missing count and share per column, ranked by count (ties by name)."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(cols)])
    long = agg.select(F.col("_rows"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("missing"))
        for i, c in enumerate(cols)])))
    out = long.select(
        "column_name", "missing",
        F.try_divide(F.col("missing").cast("double"), F.col("_rows")).alias("missing_share"),
        F.row_number().over(Window.orderBy(F.col("missing").desc(), "column_name"))
        .cast("int").alias("rank"))
    return out.where(F.col("rank") <= top) if top else out


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """n, missing, mean, median, sample std, min, max and both skewness forms per column.

    The columns are unpivoted into (column_name, value) cells once; the moments
    are then one aggregation grouped by column (a handful of aggregates, merged
    map-side) and the medians one exact-quantile job over the same cells.
    """
    cols = list(cols)
    cells = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("_value"))
        for c in cols])))
    moments = cells.groupBy("column_name").agg(
        F.count("_value").alias("n"), F.count_if(F.col("_value").isNull()).alias("missing"),
        F.avg("_value").alias("mean"), F.stddev_samp("_value").alias("std"),
        F.min("_value").alias("min"), F.max("_value").alias("max"),
        skewness_g1("_value").alias("skewness"))
    medians = exact_quantiles(cells, "_value", ["column_name"], [0.5], ["median"], None)
    out = moments.join(medians, "column_name", "left")
    return out.select(
        "column_name", "n", "missing", "mean", "median", "std", "min", "max", "skewness",
        adjust_skewness(F.col("skewness"), F.col("n").cast("double")).alias("skewness_adjusted"))


def _range(df: DataFrame, col: str) -> tuple[int, float | None, float | None, float | None]:
    row = df.agg(F.count(col).alias("n"), F.min(col).alias("lo"), F.max(col).alias("hi"),
                 F.stddev_samp(col).alias("sd")).first()
    return row["n"], row["lo"], row["hi"], row["sd"]


def histogram(df: DataFrame, col: str, bins: int = 45) -> DataFrame:
    """Equal-width bins over [min, max]; the last bin is closed; empty bins kept.

    A zero range is widened by 0.5 on each side. density = count / (n * width).
    """
    spark = df.sparkSession
    values = df.select(F.col(col).alias("_x")).where(F.col("_x").isNotNull())
    n, lo, hi, _ = _range(values, "_x")
    empty = "bin int, lo double, hi double, count bigint, density double"
    if not n:
        return spark.createDataFrame([], empty)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    counts = values.groupBy(
        F.least(F.floor((F.col("_x") - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins))
        .cast("int").alias("bin")).count()
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lo"),
        F.when(F.col("bin") == bins, F.lit(hi)).otherwise(
            F.lit(lo) + F.col("bin") * F.lit(width)).alias("hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
    return out.withColumn("density", F.col("count") / F.lit(n * width))


def kernel_sums(values: DataFrame, by: Sequence[str], points: int) -> DataFrame:
    """Sums of Gaussian kernels over the values of each group, at even grid points.

    ``values`` has the columns ``_x``, ``_lo`` (first grid point), ``_step`` and ``_h`` (bandwidth). Each task adds
    up its own values with NumPy and returns one row for each group and grid point.
    """
    by = list(by)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple, np.ndarray] = {}

        def rows() -> pa.RecordBatch:
            keys = list(zip(*sums)) or [()] * len(by)
            arrays = [pa.array([k for k in column for _ in range(points)], kind) for column, kind in zip(keys, types)]
            return pa.RecordBatch.from_arrays(
                [*arrays, pa.array(np.tile(np.arange(points, dtype=np.int32), len(sums))),
                 pa.array(np.concatenate([*sums.values(), np.empty(0)]))], names=[*by, "point_index", "_s"])

        types = []
        for batch in batches:
            types = [batch.column(c).type for c in by]
            table = pa.Table.from_batches([batch]).to_pandas()
            for key, own in table.groupby(by, dropna=False) if by else [((), table)]:
                key, first = tuple(None if k != k else k for k in key), own.iloc[0]  # pandas has NaN for a missing key
                grid = first["_lo"] + np.arange(points) * first["_step"]
                x, total = own["_x"].to_numpy(), sums.setdefault(key, np.zeros(points))
                for at in range(0, len(x), 2_000):
                    total += np.exp(-((grid - x[at:at + 2_000, None]) / first["_h"]) ** 2 / 2).sum(axis=0)
            if len(sums) > 10_000:
                yield rows()
                sums.clear()
        if sums:
            yield rows()

    schema = values.select(*by, F.lit(0).alias("point_index"), F.lit(0.0).alias("_s")).schema
    return values.select(*by, "_x", "_lo", "_step", "_h").mapInArrow(add_up, schema).groupBy(*by, "point_index").agg(F.sum("_s").alias("_s"))


def kde(df: DataFrame, col: str, points: int = 300) -> DataFrame:
    """Gaussian kernel density on an even grid from min to max, Scott bandwidth.

    Each task sums the kernels of its own values, so the shuffle is points x tasks.
    """
    spark = df.sparkSession
    values = df.select(F.col(col).alias("_x")).where(F.col("_x").isNotNull())
    n, lo, hi, sd = _range(values, "_x")
    if not n:
        return spark.createDataFrame([], "point_index int, x double, density double")
    step = (hi - lo) / (points - 1)
    grid = spark.range(points).select(F.col("id").cast("int").alias("point_index"),
                                      (F.lit(lo) + F.col("id") * F.lit(step)).alias("x"))
    if n < 2 or not sd:
        return grid.withColumn("density", F.lit(None).cast("double"))
    h = sd * n ** (-0.2)
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    sums = kernel_sums(values.select("_x", F.lit(lo).alias("_lo"), F.lit(step).alias("_step"), F.lit(h).alias("_h")), [], points)
    return grid.join(sums, "point_index", "left").select(
        "point_index", "x", (F.coalesce(F.col("_s"), F.lit(0.0)) * F.lit(norm)).alias("density"))


def violin_stats(df: DataFrame, col: str, by: str, points: int = 100) -> DataFrame:
    """Per-group density on the group's own min-max grid, with median and extremes.

    Groups with fewer than two values or zero spread get NULL density.
    """
    values = df.select(F.col(by), F.col(col).alias("_x")).where(
        F.col("_x").isNotNull() & F.col(by).isNotNull())
    params = values.groupBy(by).agg(
        F.count("_x").alias("_n"), F.min("_x").alias("min"), F.max("_x").alias("max"),
        F.stddev_samp("_x").alias("_sd"))
    params = stored(params.withColumn("_h", F.col("_sd") * F.pow(F.col("_n"), F.lit(-0.2))).withColumn(
        "_step", (F.col("max") - F.col("min")) / F.lit(points - 1)), "violin-groups")
    medians = exact_quantiles(values, "_x", [by], [0.5], ["median"], None)
    sums = kernel_sums(values.join(params.select(by, F.col("min").alias("_lo"), "_step", "_h").where(F.col("_h") > 0), by), [by], points)
    grid = params.select(by, "_n", "min", "max", "_step", "_h", F.posexplode(
        F.sequence(F.lit(0), F.lit(points - 1))).alias("point_index", "_i"))
    out = grid.join(sums, [by, "point_index"], "left").join(medians, by, "left")
    density = F.when((F.col("_n") < 2) | F.col("_h").isNull() | (F.col("_h") <= 0),
                     F.lit(None).cast("double")).otherwise(
        F.coalesce(F.col("_s"), F.lit(0.0)) / (F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi))))
    return out.select(by, F.col("point_index").cast("int").alias("point_index"),
                      (F.col("min") + F.col("point_index") * F.col("_step")).alias("x"),
                      density.alias("density"), "median", "min", "max")


def box_stats(df: DataFrame, col: str, by: str, whis: float = 1.5) -> DataFrame:
    """Interpolated quartiles, whiskers at the furthest values within whis*IQR, outliers."""
    values = df.select(F.col(by), F.col(col).alias("_x")).where(
        F.col("_x").isNotNull() & F.col(by).isNotNull())
    quart = exact_quantiles(values, "_x", [by], [0.25, 0.5, 0.75], ["q1", "median", "q3"], "n")
    quart = quart.withColumn("_iqr", F.col("q3") - F.col("q1"))
    quart = stored(quart, "quartiles")
    fences = quart.select(by, (F.col("q1") - whis * F.col("_iqr")).alias("_lf"),
                          (F.col("q3") + whis * F.col("_iqr")).alias("_hf"))
    # The low whisker is the smallest value at or above the low fence, so a value lies
    # below the whisker exactly when it lies below the fence (likewise above): whiskers
    # and outlier counts come from one pass.
    whisk = values.join(fences, by).groupBy(by).agg(
        F.min(F.when(F.col("_x") >= F.col("_lf"), F.col("_x"))).alias("whisker_low"),
        F.max(F.when(F.col("_x") <= F.col("_hf"), F.col("_x"))).alias("whisker_high"),
        F.count_if((F.col("_x") < F.col("_lf")) | (F.col("_x") > F.col("_hf"))).alias("outliers"))
    return quart.join(whisk, by).select(by, "n", "q1", "median", "q3", "whisker_low",
                                        "whisker_high", "outliers")


def trend_bands(df: DataFrame, col: str, group: str, period: str) -> DataFrame:
    """Mean and sample std per group and period, with the mean +- 1 std band."""
    rows = df.where(F.col(col).isNotNull() & F.col(group).isNotNull())
    out = rows.groupBy(group, period).agg(F.count(col).alias("n"), F.avg(col).alias("mean"),
                                          F.stddev_samp(col).alias("std"))
    return out.select(group, period, "n", "mean", "std",
                      (F.col("mean") - F.col("std")).alias("lower"),
                      (F.col("mean") + F.col("std")).alias("upper"))


def ols_trend(df: DataFrame, x: str, y: str, x_scale: float = 1.0) -> DataFrame:
    """Pairs count, least-squares slope and intercept of y on x/x_scale, and Pearson r."""
    pairs = df.select((F.col(x) / F.lit(x_scale)).alias("_x"), F.col(y).alias("_y")).where(
        F.col("_x").isNotNull() & F.col("_y").isNotNull())
    return pairs.agg(F.count(F.lit(1)).alias("n"), ols_slope("_y", "_x").alias("slope"),
                     ols_intercept("_y", "_x").alias("intercept"), pearson("_y", "_x").alias("r"))


def value_grid(df: DataFrame, x: str, fit: DataFrame, points: int = 200,
               x_scale: float = 1.0) -> DataFrame:
    """Even grid of ``points`` from min to max of x/x_scale with the fitted line's value."""
    spark = df.sparkSession
    n, lo, hi, _ = _range(df.select((F.col(x) / F.lit(x_scale)).alias("_x")), "_x")
    if not n:
        return spark.createDataFrame([], "point_index int, x double, fitted double")
    step = (hi - lo) / (points - 1)
    line = fit.select("slope", "intercept")
    grid = spark.range(points).select(F.col("id").cast("int").alias("point_index"),
                                      (F.lit(lo) + F.col("id") * F.lit(step)).alias("x"))
    coef = line.first()
    slope, intercept = coef["slope"], coef["intercept"]
    fitted = (F.lit(intercept) + F.lit(slope) * F.col("x")) if slope is not None else F.lit(None)
    return grid.select("point_index", "x", fitted.cast("double").alias("fitted"))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r with pairwise deletion for every pair in the strict lower triangle.

    Co-moments of all pairs are computed per task and merged by pair
    (``operators/comoments.py``), so the shuffle holds one partial state per
    pair and task whatever the row count.
    """
    return pairwise_correlation(df, cols)


def group_medians(df: DataFrame, cols: Sequence[str], by: Sequence[str],
                  count_name: str | None = "n") -> DataFrame:
    """Exact median of each column per group, NULL where a group has no value.

    Every group present in ``df`` appears, with its row count when asked.
    """
    by = list(by)
    groups = df.groupBy(*by).agg(F.count(F.lit(1)).alias(count_name)) if count_name else \
        df.select(*by).distinct()
    meds = exact_medians_wide(df, cols, by)
    return groups.join(meds, by, "left").select(*by, *([count_name] if count_name else []), *cols)


def index_to_base(df: DataFrame, cols: Sequence[str], group: str, period: str, base: int,
                  names: Sequence[str]) -> DataFrame:
    """Group-period mean over the base period's mean x 100; groups lacking the base go."""
    means = df.groupBy(group, period).agg(*[F.avg(c).alias(f"_m{i}") for i, c in enumerate(cols)])
    w = Window.partitionBy(group)
    out = means.select(group, period, *[F.col(f"_m{i}") for i in range(len(cols))],
                       F.max((F.col(period) == base).cast("int")).over(w).alias("_has"),
                       *[F.max(F.when(F.col(period) == base, F.col(f"_m{i}"))).over(w).alias(f"_b{i}")
                         for i in range(len(cols))])
    return out.where(F.col("_has") == 1).select(
        group, period, *[(F.try_divide(F.col(f"_m{i}"), F.col(f"_b{i}")) * 100).alias(name)
                         for i, name in enumerate(names)])


def approx_quantiles(df: DataFrame, col: str, by: str, probs: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group from a bounded sketch (rank error n/accuracy)."""
    rows = df.where(F.col(col).isNotNull() & F.col(by).isNotNull())
    sk = rows.groupBy(by).agg(F.percentile_approx(col, list(probs), accuracy).alias("_q"))
    return sk.select(by, F.posexplode("_q").alias("_i", "value")).select(
        by, (F.col("_i") + 1).cast("int").alias("decile"), "value")
