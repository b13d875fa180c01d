"""Regressors as ``pyspark.ml`` estimators, with presets for the study's models.

Tree ensembles are Spark's distributed learners; the presets translate the
study's hyperparameters into their Spark equivalents:

* Spark's gradient boosting fits each tree to the negative gradient of the
  squared loss, 2 * residual, so a learning rate ``r`` on residuals becomes
  ``stepSize = r / 2``.
* The elastic-net penalty ``alpha * (l1 * |b|_1 + (1 - l1) / 2 * |b|_2^2)`` on
  standardised features maps to ``regParam = a1 + a2`` and
  ``elasticNetParam = a1 / (a1 + a2)`` with ``a1 = alpha * l1`` and
  ``a2 = alpha * (1 - l1) * std(y)``, because Spark scales the penalty by the
  label's population standard deviation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

SEED = 42

BOOSTED_PRESETS = {
    # all presets: depth-5 trees with 80% feature sampling; this one also samples 80% of the rows
    "balanced": dict(maxDepth=5, subsamplingRate=0.8, featureSubsetStrategy="0.8",
                     minInstancesPerNode=10, maxBins=32),
    # larger leaves: at least 20 rows per leaf, no row sampling (depth 5 allows 32 leaves)
    "large_leaf": dict(maxDepth=5, subsamplingRate=1.0, featureSubsetStrategy="0.8",
                       minInstancesPerNode=20, maxBins=32),
    # finer split search: 254 borders per feature
    "fine_bins": dict(maxDepth=5, subsamplingRate=0.8, featureSubsetStrategy="0.8",
                      minInstancesPerNode=20, maxBins=255),
}
# Spark's first boosting tree enters with weight 1 rather than the learning rate,
# so unconstrained leaves overfit it. At least 10 rows per leaf (20 where splits
# are searched more finely) keeps the presets from memorising single rows.

# Lighter settings for cross-validation: no sampling, library-default rates and leaf sizes.
CV_BOOSTED_PRESETS = {
    "balanced": dict(maxDepth=5, subsamplingRate=1.0, featureSubsetStrategy="all",
                     minInstancesPerNode=1, maxBins=32, rate=0.3),
    "large_leaf": dict(maxDepth=5, subsamplingRate=1.0, featureSubsetStrategy="all",
                       minInstancesPerNode=20, maxBins=32, rate=0.1),
    "fine_bins": dict(maxDepth=6, subsamplingRate=1.0, featureSubsetStrategy="all",
                      minInstancesPerNode=1, maxBins=255, rate=0.03),
}


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error").transform(df)


def elastic_net(y_std: float, alpha: float = 0.01, l1_ratio: float = 0.5,
                max_iter: int = 1000, label: str = "label") -> LinearRegression:
    """Linear baseline on already standardised features (see module notes)."""
    a1 = alpha * l1_ratio
    a2 = alpha * (1 - l1_ratio) * (y_std if y_std and y_std > 0 else 1.0)
    reg = a1 + a2
    return LinearRegression(featuresCol="features", labelCol=label, regParam=reg,
                            elasticNetParam=(a1 / reg) if reg > 0 else 0.0,
                            standardization=False, fitIntercept=True, maxIter=max_iter,
                            tol=1e-12, solver="normal")


def random_forest(trees: int = 50, depth: int = 8, min_leaf: int = 3,
                  label: str = "label") -> RandomForestRegressor:
    """Bagged trees; every feature is considered at each split."""
    return RandomForestRegressor(featuresCol="features", labelCol=label, numTrees=trees,
                                 maxDepth=depth, minInstancesPerNode=min_leaf,
                                 featureSubsetStrategy="all", bootstrap=True, seed=SEED)


def boosted_trees(preset: str = "balanced", rounds: int = 50, rate: float = 0.1,
                  label: str = "label", presets: dict | None = None) -> GBTRegressor:
    params = dict((presets or BOOSTED_PRESETS)[preset])
    rate = params.pop("rate", rate)
    return GBTRegressor(featuresCol="features", labelCol=label, maxIter=rounds,
                        stepSize=rate / 2, lossType="squared", seed=SEED, **params)


def fit_all(jobs: dict[str, Callable[[], object]], threads: int = 8) -> dict[str, object]:
    """Run independent fits concurrently: each fit is many small Spark jobs, so
    overlapping them keeps the executors busy (as CrossValidator's parallelism does)."""
    return run_concurrently(jobs, threads)


def run_concurrently(jobs: dict, threads: int = 8) -> dict:
    """Run independent driver-side callables (each submitting Spark jobs) from a thread pool.

    Results come back under the same keys; an exception in any job is raised.
    """
    if len(jobs) <= 1 or threads <= 1:
        return {name: job() for name, job in jobs.items()}
    # A worker thread of an outer pool has no active session; the running one is reused.
    session = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    wrap = inheritable_thread_target(session)
    with ThreadPoolExecutor(max_workers=min(threads, len(jobs))) as pool:
        futures = {name: pool.submit(wrap(job)) for name, job in jobs.items()}
        return {name: f.result() for name, f in futures.items()}


def predictions(model, df: DataFrame, keep: Sequence[str], name: str = "prediction") -> DataFrame:
    out = model.transform(df)
    return out.select(*keep, F.col("prediction").alias(name)) if name != "prediction" else \
        out.select(*keep, "prediction")


def learning_curve(model, df: DataFrame) -> list[float]:
    """Training RMSE after each boosting round (squared-error loss per round, rooted)."""
    losses = model.evaluateEachIteration(df, "squared")
    return [float(x) ** 0.5 for x in losses]
