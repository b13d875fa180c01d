"""Choosing a model without looking at test rows, and saying how far its predictions can be trusted."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.functions.scalar import classify
from panelwise.operators import models as mdl
from panelwise.operators.folds import ordered_positions
from panelwise.plans import modeling as md
from panelwise.plans.common import split_panel


def early_models(spark: SparkSession, data_dir: str) -> tuple[md.ModelFrame, dict]:
    """All candidate models fitted on the training years alone, and the rows up to the validation year."""
    def build():
        rows = split_panel(spark, data_dir).where(F.col("split") != "test")
        frame = md.build_frame(rows, F.col("split") == "train", F.col("split") == "train")
        train = frame.frame.where(F.col("split") == "train")
        return frame, mdl.fit_all({name: (lambda n=name: md.estimator(n, frame).fit(train)) for name in md.MODELS})
    return md.memo(spark, data_dir, "early models", build)


def select_model_on_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models by their fit to the validation year; the best one is refitted and tested once.

    Until the choice is made, no step reads test rows. Only the chosen model has test metrics.
    """
    frame, models = early_models(spark, data_dir)
    held = frame.frame.where(F.col("split") == "validation")
    scores = md.metrics_by({name: md.scored(model, held) for name, model in models.items()}, F.lit(True))
    found = {name: scores.get((name, True)) for name in models}
    r2 = {name: m["r2"] if m else None for name, m in found.items()}
    order = sorted(models, key=lambda name: (r2[name] is None, -(r2[name] or 0.0), name))
    best = md.fitted_model(spark, data_dir, order[0])
    test = md.model_frame(spark, data_dir).frame.where(F.col("split") == "test")
    tested = md.metrics_by({order[0]: md.scored(best, test)}, F.lit(True)).get((order[0], True))
    rows = [(name, r2[name], found[name]["rmse"] if found[name] else None, rank, rank == 1,
             *((tested["r2"], tested["rmse"]) if rank == 1 and tested else (None, None))) for rank, name in enumerate(order, 1)]
    return spark.createDataFrame(rows, "model string, validation_r2 double, validation_rmse double, rank int, chosen boolean, "
                                       "test_r2 double, test_rmse double")


def with_intervals(scored: DataFrame, calibration: F.Column, share: float = 0.9) -> DataFrame:
    """Add ``low``, ``high`` and ``covered`` to rows with ``actual`` and ``prediction``.

    The half width is an error of the ``calibration`` rows: with n of them the k-th smallest, k being
    ``share * (n + 1)`` rounded up, or n if that is less. New rows from the same years would then lie inside with a
    probability of at least ``share``. Without calibration rows there are no intervals.
    """
    error = F.abs(F.col("actual") - F.col("prediction"))
    errors = scored.where(calibration).select(error.alias("error"), *md.KEYS)
    placed, n = ordered_positions(errors, ["error", *md.KEYS])
    k = min(n, math.ceil(round(share * (n + 1), 9)))
    width = placed.where(F.col("pos") == k - 1).first()["error"] if n else None
    q = F.lit(width).cast("double")
    return scored.select("*", (F.col("prediction") - q).alias("low"), (F.col("prediction") + q).alias("high"), (error <= q).alias("covered"))


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """90 % intervals for the validation and test years, sized by the errors of the validation year."""
    model = early_models(spark, data_dir)[1]["large_leaf"]
    rows = md.model_frame(spark, data_dir).frame.where(F.col("split") != "train")
    scored = md.scored(model, rows).select(*md.KEYS, "split", "actual", "prediction")
    return with_intervals(scored, F.col("split") == "validation")


def ablation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much test accuracy the best model loses without each feature group: large, small or none."""
    drop = F.round("drop", 4)
    impact = classify(drop, [("large", drop > 0.005), ("small", drop > 0)], "none")
    return md.feature_group_ablation(spark, data_dir).select("feature_group", "n_removed", drop.alias("drop"), impact.alias("impact"))
