"""Regression scores, leaderboards and fold summaries as grouped aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def regression_metrics(df: DataFrame, label: str = "actual", pred: str = "prediction",
                       by: Sequence[str] = ()) -> DataFrame:
    """n, R^2 = 1 - SSE/SST (SST around the group mean; NULL if 0), RMSE and MAE."""
    rows = df.where(F.col(pred).isNotNull() & F.col(label).isNotNull())
    err = F.col(label) - F.col(pred)
    n = F.count(F.lit(1))
    sst = F.var_pop(label) * n
    sse = F.sum(err * err)
    aggs = [n.alias("n"),
            F.when(sst == 0, F.lit(None).cast("double")).otherwise(1 - sse / sst).alias("r2"),
            F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(F.abs(err)).alias("mae")]
    return rows.groupBy(*by).agg(*aggs) if by else rows.agg(*aggs)


def leaderboard(metrics: DataFrame, baseline: str, model: str = "model",
                metric: str = "test_r2") -> DataFrame:
    """Rank by the metric (ties by name), flag the best, gain over the baseline model.

    Runs on the aggregated metrics table (one row per model).
    """
    everyone = Window.partitionBy()
    ranked = metrics.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col(metric).desc_nulls_last(), F.col(model))).cast("int")).withColumn(
        "_base", F.max(F.when(F.col(model) == baseline, F.col(metric))).over(everyone))
    return ranked.select(
        model, "rank", metric, (F.col("rank") == 1).alias("best"),
        (F.col(metric) - F.col("_base")).alias("gain"))


def residual_diagnostics(df: DataFrame, label: str = "actual", pred: str = "prediction") -> DataFrame:
    rows = df.where(F.col(pred).isNotNull())
    res = F.col(label) - F.col(pred)
    return rows.agg(F.count(F.lit(1)).alias("n"), F.avg(res).alias("mean_residual"),
                    F.stddev_pop(res).alias("std_residual"),
                    F.least(F.min(label), F.min(pred)).alias("low"),
                    F.greatest(F.max(label), F.max(pred)).alias("high"))


def cv_summary(fold_metrics: DataFrame, model: str = "model") -> DataFrame:
    """Mean and population std of R^2 and RMSE over folds, per model."""
    return fold_metrics.groupBy(model).agg(
        F.avg("r2").alias("r2_mean"), F.stddev_pop("r2").alias("r2_std"),
        F.avg("rmse").alias("rmse_mean"), F.stddev_pop("rmse").alias("rmse_std"))


def group_residuals(df: DataFrame, group: str, residual: str = "residual") -> DataFrame:
    """Mean residual per group; below zero the model over-predicts there."""
    rows = df.where(F.col(residual).isNotNull() & F.col(group).isNotNull())
    out = rows.groupBy(group).agg(F.count(F.lit(1)).alias("n"),
                                  F.avg(residual).alias("mean_residual"))
    return out.withColumn("bias", F.when(F.col("mean_residual") < 0, F.lit("over-predicts"))
                          .otherwise(F.lit("under-predicts")))
