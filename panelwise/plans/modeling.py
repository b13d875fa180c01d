"""Training, evaluating, cross-validating, ablating and explaining the regressors.

All fits read one imputed, persisted model frame per session and data folder:
feature medians come from the training split only, and the linear model's
standard scaling from the train+validation rows it is fitted on. Independent
fits run concurrently; fitted models are kept for the session so that later
jobs (scoring, explanations, forecasts) reuse them instead of refitting.
"""

from __future__ import annotations

import math
import threading
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.feature import VectorSlicer
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.functions.scalar import DERIVED_EXPRESSIONS
from panelwise.operators import metrics as met
from panelwise.operators import models as mdl
from panelwise.operators.explain import shap_values, split_importance
from panelwise.operators.folds import expanding_folds as make_folds
from panelwise.operators.forecast import project_features
from panelwise.operators.profile import group_medians
from panelwise.operators.quantiles import exact_median
from panelwise.plans.common import delivery, lookup_dict, panel, split_panel
from panelwise.plans.profile import median_history
from panelwise.sources.readers import read_table
from panelwise.spec import FIRST_YEAR, FORECAST_HORIZON, LAST_YEAR, MODEL_FEATURES, TARGET, VALIDATION_YEAR

KEYS = ["nta_code", "year"]
LINEAR = "elastic_net"
FOREST = "random_forest"
BOOSTED = ["balanced", "large_leaf", "fine_bins"]
MODELS = [LINEAR, FOREST, *BOOSTED]

_CACHE: dict = {}
_LOCK = threading.RLock()
_LOCKS: dict = {}


def memo(spark: SparkSession, data_dir: str, name: str, build):
    """The result of ``build``, made once for each delivery of the panel; others can be built meanwhile."""
    key, version = (spark.sparkContext.applicationId, data_dir, name), delivery(spark, data_dir)
    with _LOCK:
        own = _LOCKS.setdefault(key, threading.RLock())
    with own:
        if key not in _CACHE or _CACHE[key][0] != version:
            old = _CACHE.pop(key, (None, None))[1]
            for part in old if isinstance(old, tuple) else (old,):
                if isinstance(part, ModelFrame):
                    part.frame.unpersist()
                elif isinstance(part, DataFrame):
                    part.unpersist()
            _CACHE[key] = version, build()
        return _CACHE[key][1]


def _partitions(rows: int, cores: int, most_rows: int = 200_000, least_rows: int = 10_000) -> int:
    """One partition per core as long as each has enough rows to be worth a task, more for large tables."""
    return max(1, math.ceil(rows / most_rows), min(cores, rows // least_rows))


@dataclass
class ModelFrame:
    frame: DataFrame            # keys, split, borough_name, label, features, zfeatures
    features: list[str]
    medians: dict[str, float]
    scaler: dict[str, tuple[float, float]]
    label_std: float


def _medians(rows: DataFrame, features: list[str]) -> dict[str, float]:
    cells = rows.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])))
    return {r["feature"]: r["m"] for r in exact_median(cells, "value", ["feature"], "m", None).collect()}


def _scaler(rows: DataFrame, features: list[str]) -> tuple[dict[str, tuple[float, float]], float]:
    """Per-feature mean and population std (1 for a constant), and the label's std, in one pass."""
    stats = rows.agg(F.stddev_pop("label").alias("_label"), *[
        e for f in features for e in (F.avg(f"f_{f}").alias(f"m_{f}"),
                                      F.stddev_pop(f"f_{f}").alias(f"s_{f}"))]).first()
    scaler = {f: (stats[f"m_{f}"], stats[f"s_{f}"] if stats[f"s_{f}"] else 1.0) for f in features}
    return scaler, stats["_label"] or 1.0


def vectors(filled: DataFrame, features: list[str], scaler: dict[str, tuple[float, float]]) -> DataFrame:
    """Assemble raw (``features``) and standardised (``zfeatures``) vectors from ``f_*`` columns."""
    scaled = filled.select("*", *[((F.col(f"f_{f}") - F.lit(scaler[f][0])) / F.lit(scaler[f][1]))
                                  .alias(f"z_{f}") for f in features])
    vec = mdl.assemble(mdl.assemble(scaled, [f"f_{f}" for f in features], "features"),
                       [f"z_{f}" for f in features], "zfeatures")
    return vec.drop(*[f"z_{f}" for f in features])


def build_frame(rows: DataFrame, fit_rows: F.Column, scale_rows: F.Column,
                features: list[str] = MODEL_FEATURES) -> ModelFrame:
    """Impute with medians of ``fit_rows``, scale with ``scale_rows``, assemble vectors."""
    spark = rows.sparkSession
    medians = _medians(rows.where(fit_rows), features)
    usable = [f for f in features if medians.get(f) is not None]
    filled = rows.select(*KEYS, "split", "borough_name", F.col(TARGET).alias("label"),
                         *[F.coalesce(F.col(f).cast("double"), F.lit(medians[f])).alias(f"f_{f}")
                           for f in usable])
    scaler, label_std = _scaler(filled.where(scale_rows), usable)
    vec = vectors(filled, usable, scaler).drop(*[f"f_{f}" for f in usable])
    parts = _partitions(rows.count(), spark.sparkContext.defaultParallelism)
    # rows are placed and ordered by their keys, so that a fit doesn't depend on rows that it leaves out
    frame = vec.repartition(parts, *KEYS).sortWithinPartitions(*KEYS).persist(StorageLevel.MEMORY_AND_DISK)
    frame.count()
    return ModelFrame(frame, usable, medians, scaler, float(label_std))


def model_frame(spark: SparkSession, data_dir: str) -> ModelFrame:
    """Usable panel rows with training-median imputation and train+validation scaling."""
    def build():
        rows = split_panel(spark, data_dir)
        return build_frame(rows, F.col("split") == "train", F.col("split") != "test")
    return memo(spark, data_dir, "frame", build)


def estimator(name: str, mf: ModelFrame, cv: bool = False):
    if name == LINEAR:
        est = mdl.elastic_net(mf.label_std)
        return est.setFeaturesCol("zfeatures")
    if name == FOREST:
        return mdl.random_forest(min_leaf=1 if cv else 3)
    return mdl.boosted_trees(name, presets=mdl.CV_BOOSTED_PRESETS if cv else None)


def fitted_model(spark: SparkSession, data_dir: str, name: str):
    """One model fitted on train+validation rows (kept for the session)."""
    def build():
        mf = model_frame(spark, data_dir)
        return estimator(name, mf).fit(mf.frame.where(F.col("split") != "test"))
    return memo(spark, data_dir, f"model {name}", build)


def fitted_models(spark: SparkSession, data_dir: str) -> dict:
    """The five models fitted on train+validation rows."""
    model_frame(spark, data_dir)
    return mdl.fit_all({name: (lambda n=name: fitted_model(spark, data_dir, n)) for name in MODELS})


def scored(model, frame: DataFrame) -> DataFrame:
    return model.transform(frame).select(*KEYS, "split", "borough_name",
                                         F.col("label").alias("actual"), "prediction")


def metrics_by(frames: dict, part: F.Column) -> dict:
    """Metrics of several scored frames in one job: {(name, part value): row}.

    The frames are stacked with their name and grouped by (name, part), so every
    model and split is scored by one aggregation with a row per group.
    """
    stacked = reduce(DataFrame.unionByName, [
        df.select(F.lit(str(key)).alias("_name"), part.alias("_part"), "actual", "prediction")
        for key, df in frames.items()])
    rows = met.regression_metrics(stacked, by=["_name", "_part"]).collect()
    names = {str(key): key for key in frames}
    return {(names[r["_name"]], r["_part"]): r for r in rows}


def model_scores(spark: SparkSession, data_dir: str, name: str) -> dict:
    """Training and test metrics of one fitted model; no other model is fitted for it."""
    def build():
        model, mf = fitted_model(spark, data_dir, name), model_frame(spark, data_dir)
        m = metrics_by({name: scored(model, mf.frame)}, F.col("split") == "test")
        tr, te = m.get((name, False)), m.get((name, True))
        return dict(model=name, train_r2=tr["r2"] if tr else None, test_r2=te["r2"] if te else None,
                    rmse=te["rmse"] if te else None, mae=te["mae"] if te else None)
    return memo(spark, data_dir, f"scores {name}", build)


def evaluation(spark: SparkSession, data_dir: str, names: list[str] = MODELS) -> list[dict]:
    """Metrics of the named models, each scored as soon as its own fit is done."""
    model_frame(spark, data_dir)
    return list(mdl.fit_all({name: (lambda n=name: model_scores(spark, data_dir, n)) for name in names}).values())


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = [(r["model"], r["train_r2"], r["test_r2"], r["rmse"], r["mae"]) for r in evaluation(spark, data_dir)]
    df = spark.createDataFrame(rows, "model string, train_r2 double, test_r2 double, rmse double, mae double")
    return df.withColumn("gap", F.col("train_r2") - F.col("test_r2"))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return met.leaderboard(evaluate_models(spark, data_dir), LINEAR)


def best_model_name(spark: SparkSession, data_dir: str, trees_only: bool = False) -> str:
    rows = evaluation(spark, data_dir, [name for name in MODELS if not trees_only or name != LINEAR])
    rows.sort(key=lambda r: (-(r["test_r2"] if r["test_r2"] is not None else -math.inf), r["model"]))
    return rows[0]["model"]


def _test_metrics(spark: SparkSession, data_dir: str, names: list[str]) -> DataFrame:
    rows = [(r["model"], r["test_r2"], r["rmse"], r["mae"]) for r in evaluation(spark, data_dir, names)]
    return spark.createDataFrame(rows, "model string, test_r2 double, rmse double, mae double")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _test_metrics(spark, data_dir, [FOREST])


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    return _test_metrics(spark, data_dir, BOOSTED)


def train_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the linear baseline on the standardised scale, plus the intercept."""
    mf = model_frame(spark, data_dir)
    model = fitted_model(spark, data_dir, LINEAR)
    coef = model.coefficients.toArray()
    rows = [(f, float(coef[i])) for i, f in enumerate(mf.features)] + [("(intercept)", float(model.intercept))]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def score_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the best model for every usable panel row."""
    mf = model_frame(spark, data_dir)
    model = fitted_model(spark, data_dir, best_model_name(spark, data_dir))
    return scored(model, mf.frame).select(*KEYS, "split", "actual", "prediction")


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    mf = model_frame(spark, data_dir)
    tv = mf.frame.where(F.col("split") != "test")
    curve = mdl.learning_curve(fitted_model(spark, data_dir, "fine_bins"), tv)
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(curve)], "round int, rmse double")


def builtin_importance(spark: SparkSession, data_dir: str, top: int = 15) -> DataFrame:
    """Impurity-gain importances of the best tree model, top 15."""
    from pyspark.sql import Window

    mf = model_frame(spark, data_dir)
    model = fitted_model(spark, data_dir, best_model_name(spark, data_dir, trees_only=True))
    df = spark.createDataFrame(split_importance(spark, model, mf.features), "feature string, importance double")
    ranked = df.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("importance").desc(), "feature")).cast("int"))
    return ranked.where(F.col("rank") <= top).select("rank", "feature", "importance")


def tree_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path-dependent TreeSHAP of the best tree model on every test row."""
    mf = model_frame(spark, data_dir)
    model = fitted_model(spark, data_dir, best_model_name(spark, data_dir, trees_only=True))
    test = mf.frame.where(F.col("split") == "test")
    return shap_values(spark, model, test, mf.features, KEYS).select(
        *KEYS, "feature", "attribution", "base_value")


# --- cross-validation and ablation ---------------------------------------------------------------

def cv_scores(spark: SparkSession, data_dir: str, k: int = 5) -> list[dict]:
    """Per model and fold: a fresh fit with fold-local imputation, scored on the fold's test rows."""
    def build():
        rows = split_panel(spark, data_dir)
        folds = make_folds(rows.select(*KEYS), ["year", "nta_code"], k)
        fold_rows = folds.join(rows, KEYS).drop("split").withColumnRenamed("role", "split")
        fold_rows = fold_rows.persist(StorageLevel.MEMORY_AND_DISK)
        train_rows = F.col("split") == "train"
        frames = mdl.run_concurrently({fold: (lambda f=fold: build_frame(fold_rows.where(F.col("fold") == f), train_rows, train_rows))
                                       for fold in range(k)})
        fold_rows.unpersist()       # the fits need the memory
        jobs = {}
        for fold, mf in frames.items():
            train = mf.frame.where(F.col("split") == "train")
            for name in MODELS:
                jobs[(name, fold)] = (lambda n=name, m=mf, t=train: estimator(n, m, cv=True).fit(t))
        fits = mdl.fit_all(jobs)
        m = metrics_by({(name, fold): scored(model, frames[fold].frame.where(F.col("split") == "test"))
                         for (name, fold), model in fits.items()}, F.lit(True))
        out = []
        for name, fold in fits:
            r = m.get(((name, fold), True))
            out.append(dict(model=name, fold=fold, r2=r["r2"] if r else None, rmse=r["rmse"] if r else None))
        for mf in frames.values():
            mf.frame.unpersist()
        return out
    return memo(spark, data_dir, "cv", build)


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = [(r["model"], r["fold"], r["r2"], r["rmse"]) for r in cv_scores(spark, data_dir)]
    df = spark.createDataFrame(rows, "model string, fold int, r2 double, rmse double")
    return met.cv_summary(df)


def ablation_scores(spark: SparkSession, data_dir: str, best: str, members: dict[str, set[str]]) -> dict:
    """Test R^2 of the named model refitted without each group of features (0 if none remains)."""
    mf = model_frame(spark, data_dir)
    tv = mf.frame.where(F.col("split") != "test")
    test = mf.frame.where(F.col("split") == "test")

    def refit(group: str):
        keep = [i for i, f in enumerate(mf.features) if f not in members[group]]
        if not keep:
            return 0.0
        col = "zfeatures" if best == LINEAR else "features"
        slicer = VectorSlicer(inputCol=col, outputCol="_sliced", indices=keep)
        est = estimator(best, mf).setFeaturesCol("_sliced")
        model = est.fit(slicer.transform(tv))
        scored = model.transform(slicer.transform(test)).select(F.col("label").alias("actual"), "prediction")
        return met.regression_metrics(scored).first()["r2"]

    return mdl.fit_all({g: (lambda g=g: refit(g)) for g in members})


def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the best model without each feature group; loss in test R^2 against all features.

    The refits are kept for the session, as the study reports them in more than one table.
    """
    from pyspark.sql import Window

    mf = model_frame(spark, data_dir)
    best = best_model_name(spark, data_dir)
    baseline = model_scores(spark, data_dir, best)["test_r2"]
    groups = read_table(spark, data_dir, "feature_groups").distinct().collect()
    members: dict[str, set[str]] = {}
    for g in groups:
        members.setdefault(g["feature_group"], set())
        if g["feature"] in mf.features:
            members[g["feature_group"]].add(g["feature"])
    asked = sorted((g, sorted(fs)) for g, fs in members.items())
    r2 = memo(spark, data_dir, f"ablation {best} {asked}", lambda: ablation_scores(spark, data_dir, best, members))
    rows = [(g, len(members[g]), float(r2[g]) if r2[g] is not None else None) for g in members]
    df = spark.createDataFrame(rows, "feature_group string, n_removed int, r2 double")
    df = df.withColumn("drop", F.lit(baseline) - F.col("r2"))
    return df.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("drop").desc(), "feature_group")).cast("int"))


def score_features(model, mf: ModelFrame, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Predictions for rows with raw feature columns; gaps are filled with the training medians."""
    filled = rows.select(F.struct(*keep).alias("_keep"), *[
        F.coalesce(F.col(f).cast("double"), F.lit(mf.medians[f])).alias(f"f_{f}") for f in mf.features])
    return model.transform(vectors(filled, mf.features, mf.scaler)).select("_keep.*", "prediction")


# --- forecast with the best model --------------------------------------------------------------------

def forecast_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each borough's projected features (2023-2025) with the best model, 4 dp.

    The seed is the 2022 median of every model input per borough on the
    unimputed panel; growth and lag rules come from the scenario tables;
    remaining gaps are filled with the training medians. Predictions are not
    fed back into later years.
    """
    mf = model_frame(spark, data_dir)
    best = best_model_name(spark, data_dir)
    model = fitted_model(spark, data_dir, best)
    rows = panel(spark, data_dir).where((F.col("year") == LAST_YEAR) & F.col("borough_name").isNotNull())
    rows = rows.select("*", *[fn().alias(n) for n, fn in DERIVED_EXPRESSIONS.items()])
    seed_cols = [f for f in mf.features if f not in ("year", "covid_year")]
    seed = group_medians(rows.withColumn("borough_code", F.col("borough_code").cast("double")),
                         seed_cols, ["borough_name"], None)
    growth = lookup_dict(spark, data_dir, "growth_scenario", "column_name", "factor")
    lags = lookup_dict(spark, data_dir, "lag_pairs", "lag_column", "source_column")
    projected = project_features(seed, "borough_name", growth, lags, LAST_YEAR, FORECAST_HORIZON,
                                 constants={"covid_year": 0})
    filled = projected.select("borough_name", F.col("year").alias("_year"), *[
        F.coalesce(F.col(f).cast("double"), F.lit(mf.medians[f])).alias(f"f_{f}") for f in mf.features])
    vec = vectors(filled, mf.features, mf.scaler).withColumnRenamed("_year", "year")
    return model.transform(vec).select("borough_name", "year",
                                       F.round("prediction", 4).alias("forecast"))


# --- rolling-origin backtest of the scenario forecast --------------------------------------------

def origin_seeds(spark: SparkSession, data_dir: str, origins: list[int]) -> DataFrame:
    """Median of each model input per borough and origin year on the unimputed panel (a few rows, kept for the session)."""
    def build():
        mf = model_frame(spark, data_dir)
        rows = panel(spark, data_dir).where(F.col("year").isin(origins) & F.col("borough_name").isNotNull())
        rows = rows.select("*", *[fn().alias(n) for n, fn in DERIVED_EXPRESSIONS.items()])
        seed_cols = [f for f in mf.features if f not in ("year", "covid_year")]
        seed = group_medians(rows.withColumn("borough_code", F.col("borough_code").cast("double")),
                             seed_cols, ["borough_name", "year"], None).withColumnRenamed("year", "origin").persist()
        seed.count()
        return seed
    return memo(spark, data_dir, f"seeds {sorted(origins)}", build)


def scenario_forecasts(spark: SparkSession, data_dir: str, origins: list[int],
                       horizon: int = FORECAST_HORIZON) -> DataFrame:
    """The forecast method run from several origin years at once.

    For every borough and origin year the seed is that year's median of each
    model input on the unimputed panel; it is rolled forward ``horizon`` years
    under the growth scenario (pandemic flag 0, as the method assumes) and
    scored with the best model. One exact-median job covers every
    (borough, origin) seed, and every origin is projected and scored in the
    same plan: the work grows with boroughs x origins, not with a driver loop.
    """
    mf = model_frame(spark, data_dir)
    model = fitted_model(spark, data_dir, best_model_name(spark, data_dir))
    seed = origin_seeds(spark, data_dir, origins)
    growth = lookup_dict(spark, data_dir, "growth_scenario", "column_name", "factor")
    lags = lookup_dict(spark, data_dir, "lag_pairs", "lag_column", "source_column")
    projected = project_features(seed, "borough_name", growth, lags, "origin", horizon,
                                 constants={"covid_year": 0}, step="horizon")
    filled = projected.select("borough_name", "origin", "horizon", F.col("year").alias("_year"), *[
        F.coalesce(F.col(f).cast("double"), F.lit(mf.medians[f])).alias(f"f_{f}") for f in mf.features])
    vec = vectors(filled, mf.features, mf.scaler).withColumnRenamed("_year", "year")
    return model.transform(vec).select("borough_name", "origin", "horizon", "year",
                                       F.col("prediction").alias("forecast"))


def panel_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling-origin backtest: forecasts from every origin year against the actual medians.

    Origins run from the first panel year to the year before the last, so
    every origin has at least one year to score. The actual is the borough's
    median target in the forecast year; years without one drop out.
    ``in_sample`` marks forecast years whose rows the model was fitted on
    (train and validation years), where the error flatters the method.
    """
    forecasts = scenario_forecasts(spark, data_dir, list(range(FIRST_YEAR, LAST_YEAR)))
    actual = median_history(spark, data_dir).select("borough_name", "year", F.col("median").alias("actual"))
    out = forecasts.join(actual, ["borough_name", "year"])
    return out.select("borough_name", "origin", "horizon", "year", "forecast", "actual",
                      (F.col("forecast") - F.col("actual")).alias("error"),
                      (F.col("year") <= VALIDATION_YEAR).alias("in_sample"))


def backtest_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast error of the backtest per horizon, in and out of the fitted years.

    n, mean error (bias), mean absolute error and root mean squared error,
    one aggregation over the backtest rows.
    """
    bt = panel_backtest(spark, data_dir)
    return bt.groupBy("horizon", "in_sample").agg(
        F.count(F.lit(1)).alias("n"), F.avg("error").alias("bias"),
        F.avg(F.abs("error")).alias("mae"), F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"))
