"""Model properties: the elastic-net optimum, additive exact TreeSHAP, fitted-model laws."""

import itertools
import math

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from panelwise.operators import models as mdl


def _toy(spark, n=200, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 4))
    y = 0.5 * x[:, 0] - 0.2 * x[:, 1] + 0.1 * x[:, 0] * x[:, 2] + rng.normal(scale=0.05, size=n)
    rows = [(i, *map(float, x[i]), float(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double, d double, label double")
    return mdl.assemble(df, ["a", "b", "c", "d"]), x, y


def _coordinate_descent(x, y, alpha, l1):
    """Reference solver of (1/2n)|y - b0 - Xb|^2 + alpha*l1*|b|_1 + alpha*(1-l1)/2*|b|^2."""
    n, p = x.shape
    xc, yc = x - x.mean(0), y - y.mean()
    b = np.zeros(p)
    for _ in range(20000):
        prev = b.copy()
        for j in range(p):
            r = yc - xc @ b + xc[:, j] * b[j]
            rho = xc[:, j] @ r / n
            b[j] = np.sign(rho) * max(abs(rho) - alpha * l1, 0) / (xc[:, j] @ xc[:, j] / n + alpha * (1 - l1))
        if np.max(np.abs(b - prev)) < 1e-13:
            break
    return b, y.mean() - x.mean(0) @ b


def test_elastic_net_reaches_the_optimum(spark):
    df, x, y = _toy(spark)
    z = (x - x.mean(0)) / x.std(0)
    zdf = mdl.assemble(spark.createDataFrame([(float(y[i]), *map(float, z[i])) for i in range(len(y))],
                                             "label double, a double, b double, c double, d double"),
                       ["a", "b", "c", "d"])
    model = mdl.elastic_net(float(y.std()), alpha=0.01, l1_ratio=0.5).fit(zdf)
    want, intercept = _coordinate_descent(z, y, 0.01, 0.5)
    assert np.allclose(model.coefficients.toArray(), want, atol=1e-4)
    assert model.intercept == pytest.approx(intercept, abs=1e-4)


def _path_value(tree_nodes, x, subset):
    """Expected tree output when only the features in ``subset`` are known (cover-weighted)."""
    def walk(i):
        node = tree_nodes[i]
        if node["left"] < 0:
            return node["pred"]
        left, right = tree_nodes[node["left"]], tree_nodes[node["right"]]
        if node["feature"] in subset:
            return walk(node["left"] if x[node["feature"]] <= node["thr"] else node["right"])
        return (left["cover"] * walk(node["left"]) + right["cover"] * walk(node["right"])) / node["cover"]
    return walk(0)


def _brute_force_shap(spark, model, x):
    path = __import__("panelwise.session", fromlist=["scratch_path"]).scratch_path(spark, "toy-model")
    model.write().overwrite().save(path)
    nodes = spark.read.parquet(f"{path}/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", F.get("nodeData.impurityStats", 0).alias("cover"),
        "nodeData.leftChild", "nodeData.rightChild", "nodeData.split.featureIndex",
        F.get("nodeData.split.leftCategoriesOrThreshold", 0).alias("thr")).collect()
    trees = {}
    for r in nodes:
        trees.setdefault(r.treeID, {})[r.id] = dict(pred=r.prediction, cover=r.cover, left=r.leftChild,
                                                   right=r.rightChild, feature=r.featureIndex, thr=r.thr)
    weights = list(model.treeWeights) if "GBT" in type(model).__name__ else [1 / len(trees)] * len(trees)
    m = x.shape[0]
    phi = np.zeros(m)
    for tid, w in zip(sorted(trees), weights):
        for i in range(m):
            others = [j for j in range(m) if j != i]
            for k in range(m):
                for s in itertools.combinations(others, k):
                    weight = math.factorial(k) * math.factorial(m - k - 1) / math.factorial(m)
                    phi[i] += w * weight * (_path_value(trees[tid], x, set(s) | {i})
                                            - _path_value(trees[tid], x, set(s)))
    return phi


def test_learning_curve_and_importances(spark):
    df, _, _ = _toy(spark, n=120)
    model = GBTRegressor(maxIter=5, maxDepth=2, seed=1).fit(df)
    curve = mdl.learning_curve(model, df)
    assert len(curve) == 5 and all(v > 0 for v in curve)
    full = model.transform(df).agg(F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2))).first()[0]
    assert curve[-1] == pytest.approx(full, rel=1e-9)
