"""The whole study as one batch job, and its one-table summary.

``run_study`` computes every result table and commits each as a new version
of its own folder under ``out_dir`` (readers see the latest committed
version, so a re-run replaces rather than appends). Each table is then read
back and must have the same rows as were written.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from panelwise.operators.models import run_concurrently
from panelwise.plans import evaluation as ev
from panelwise.plans import forecasting as fc
from panelwise.plans import modeling as md
from panelwise.plans import profile as pr
from panelwise.session import shared_dir
from panelwise.sources.ingest import commit_version, read_current
from panelwise.spec import TARGET

Job = Callable[[SparkSession, str], DataFrame]

EXACT_TABLES: dict[str, Job] = {
    "panel_overview": pr.panel_overview,
    "null_profile": pr.null_profile,
    "describe_columns": pr.describe_columns,
    "target_histogram": pr.target_histogram,
    "target_density": pr.target_density,
    "borough_violin_stats": pr.borough_violin_stats,
    "borough_box_stats": pr.borough_box_stats,
    "trend_bands": pr.trend_bands,
    "income_burden_trend": pr.income_burden_trend,
    "correlation_matrix": pr.correlation_matrix,
    "borough_medians_2022": pr.borough_medians_2022,
    "median_history": pr.median_history,
    "median_history_wide": pr.median_history_wide,
    "rent_index_to_base": pr.rent_index_to_base,
    "top_neighbourhoods_per_borough": pr.top_neighbourhoods_per_borough,
    "regression_metrics": ev.regression_metrics,
    "residual_diagnostics": ev.residual_diagnostics,
    "borough_residuals": ev.borough_residuals,
    "spatial_weights": ev.spatial_weights,
    "morans_i": ev.morans_i,
    "global_importance": ev.global_importance,
    "borough_importance": ev.borough_importance,
    "forecast_summary": fc.forecast_summary,
}

MODEL_TABLES: dict[str, Job] = {
    "evaluate_models": md.evaluate_models,
    "model_leaderboard": md.model_leaderboard,
    "cross_validate_models": md.cross_validate_models,
    "feature_group_ablation": md.feature_group_ablation,
    "learning_curve": md.learning_curve,
    "builtin_importance": md.builtin_importance,
    "tree_attributions": md.tree_attributions,
    "forecast_burden": md.forecast_burden,
    "score_panel": md.score_panel,
    "morans_permutation_test": ev.morans_permutation_test,
    "panel_backtest": md.panel_backtest,
    "backtest_accuracy": md.backtest_accuracy,
}


def _checksum() -> tuple[Column, Column]:
    """Row count and a sum over the hashes of whole rows, which doesn't depend on their order."""
    return F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64("*").cast("decimal(38,0)")).alias("hashes")


def write_checked(table: DataFrame, path: str) -> int:
    """Write a table as the next version at ``path``, make sure that it reads back unchanged and return its row count.

    The checksum is taken while the rows are written, so the table is computed only once.
    """
    before = Observation()
    commit_version(table.observe(before, *_checksum()), path)
    after = read_current(table.sparkSession, path).agg(*_checksum()).first().asDict()
    if after != before.get:
        raise RuntimeError(f"{path} reads back as {after}, but {before.get} was written")
    return after["rows"]


def write_tables(spark: SparkSession, data_dir: str, out_dir: str,
                 tables: dict[str, Job]) -> DataFrame:
    """Write each table to ``out_dir/<name>`` as a new version, check it and report its row count."""
    # Tables are independent, so their jobs overlap; each still commits atomically.
    counts = run_concurrently({name: (lambda n=name, j=job: write_checked(j(spark, data_dir), os.path.join(out_dir, n)))
                               for name, job in tables.items()})
    rows = [(name, counts[name]) for name in tables]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def write_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exact result tables under the shared folder and read them back."""
    return write_tables(spark, data_dir, os.path.join(shared_dir(spark), "result-tables"), EXACT_TABLES)


def run_study(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    return write_tables(spark, data_dir, out_dir, {**EXACT_TABLES, **MODEL_TABLES,
                                                   "study_summary": study_summary})


def housing_burden_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch job, writing every result table under the shared folder."""
    return run_study(spark, data_dir, os.path.join(shared_dir(spark), "housing-burden-study"))


def study_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """(section, item, metric, value) rows summarising every stage of the study."""
    def long(df: DataFrame, section: str, item: str | F.Column, metrics: list[str]) -> DataFrame:
        item_col = F.lit(item) if isinstance(item, str) else item
        return df.select(F.inline(F.array(*[F.struct(
            F.lit(section).alias("section"), item_col.cast("string").alias("item"),
            F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])))

    p = pr.load_panel(spark, data_dir)
    size = pr.panel_overview(spark, data_dir)
    target = p.agg(F.avg(TARGET).alias("mean"), F.stddev_samp(TARGET).alias("std"),
                   F.min(TARGET).alias("min"), F.max(TARGET).alias("max"))
    parts = [
        long(size, "dataset", "panel", ["n_rows", "n_columns", "n_entities", "first_year", "last_year"]),
        long(target, "target", TARGET, ["mean", "std", "min", "max"]),
        long(md.evaluate_models(spark, data_dir), "models", F.col("model"),
             ["train_r2", "test_r2", "rmse", "mae", "gap"]),
        long(md.cross_validate_models(spark, data_dir), "cross_validation", F.col("model"),
             ["r2_mean", "r2_std", "rmse_mean", "rmse_std"]),
        long(md.feature_group_ablation(spark, data_dir).where(F.col("rank") <= 3), "ablation",
             F.col("feature_group"), ["drop", "r2"]),
        long(ev.morans_i(spark, data_dir), "spatial", "residuals", ["morans_i", "expected"]),
        long(ev.morans_permutation_test(spark, data_dir), "spatial", "residuals", ["p_value"]),
        long(fc.forecast_summary(spark, data_dir), "forecast", F.col("borough_name"),
             ["actual_2022", "f2025", "change", "pct_change"]),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
