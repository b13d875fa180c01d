"""Whole jobs checked against brute-force recomputation from their own outputs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelwise.plans import evaluation, modeling


def test_evaluation_matches_scores_recomputed(spark, small_dir):
    metrics = {r["model"]: r for r in modeling.evaluate_models(spark, small_dir).collect()}
    assert sorted(metrics) == sorted(modeling.MODELS)
    best = modeling.best_model_name(spark, small_dir)
    scored = modeling.score_panel(spark, small_dir).toPandas()
    for rows, name in ((scored[scored.split == "test"], "test"), (scored[scored.split != "test"], "train")):
        y, p = rows.actual.to_numpy(), rows.prediction.to_numpy()
        r2 = 1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum()
        assert metrics[best][f"{name}_r2"] == pytest.approx(r2, rel=1e-9)
    test = scored[scored.split == "test"]
    err = test.actual.to_numpy() - test.prediction.to_numpy()
    assert metrics[best]["rmse"] == pytest.approx(math.sqrt((err ** 2).mean()), rel=1e-9)
    assert metrics[best]["mae"] == pytest.approx(np.abs(err).mean(), rel=1e-9)
    assert metrics[best]["gap"] == pytest.approx(metrics[best]["train_r2"] - metrics[best]["test_r2"])


def test_cross_validation_covers_every_model(spark, small_dir):
    rows = modeling.cross_validate_models(spark, small_dir).collect()
    assert sorted(r["model"] for r in rows) == sorted(modeling.MODELS)
    assert all(r["r2_std"] is None or r["r2_std"] >= 0 for r in rows)


def test_tree_attributions_add_up_to_predictions(spark, small_dir):
    attr = modeling.tree_attributions(spark, small_dir)
    sums = attr.groupBy("nta_code", "year").agg(
        (F.sum("attribution") + F.first("base_value")).alias("explained"))
    mf = modeling.model_frame(spark, small_dir)
    best = modeling.best_model_name(spark, small_dir, trees_only=True)
    model = modeling.fitted_models(spark, small_dir)[best]
    pred = model.transform(mf.frame.where(F.col("split") == "test")).select("nta_code", "year", "prediction")
    rows = sums.join(pred, ["nta_code", "year"], "full").collect()
    assert rows and len(rows) == pred.count()
    for r in rows:
        assert r["explained"] == pytest.approx(r["prediction"], abs=1e-9)


def test_consistency_matches_its_parts(spark, small_dir):
    got = evaluation.importance_consistency(spark, small_dir).first()
    shared = evaluation.top_features_shared(spark, small_dir).count()
    exclusive = evaluation.top_features_exclusive(spark, small_dir).toPandas()
    rho = evaluation.importance_rank_correlation(spark, small_dir).first()["rho"]
    assert got["overlap"] == shared
    assert got["global_only"] == (exclusive.side == "global_only").sum()
    assert got["borough_only"] == (exclusive.side == "borough_only").sum()
    assert got["rho"] == pytest.approx(rho, abs=1e-12)
    want = ("consistent" if rho >= 0.85 and shared >= 8 else "moderate" if rho >= 0.70 else "divergent")
    assert got["verdict"] == want


def test_backtest_from_the_last_year_is_the_forecast(spark, small_dir):
    got = modeling.scenario_forecasts(spark, small_dir, [2022]).toPandas()
    want = modeling.forecast_burden(spark, small_dir).toPandas()
    merged = got.merge(want, on=["borough_name", "year"], suffixes=("", "_want"), how="outer")
    assert len(merged) == len(want) == len(got) and merged.forecast.notna().all()
    assert (merged.year == merged.origin + merged.horizon).all()
    assert np.allclose(merged.forecast.round(4), merged.forecast_want, atol=1e-12)


def test_backtest_rows_and_accuracy(spark, small_dir):
    from panelwise.plans import profile

    bt = modeling.panel_backtest(spark, small_dir).toPandas()
    hist = profile.median_history(spark, small_dir).toPandas()
    assert len(bt) and (bt.origin < 2022).all() and bt.horizon.between(1, 3).all()
    assert (bt.year == bt.origin + bt.horizon).all()
    check = bt.merge(hist, on=["borough_name", "year"])
    assert len(check) == len(bt) and np.allclose(check.actual, check["median"])
    assert np.allclose(bt.error, bt.forecast - bt.actual)
    assert (bt.in_sample == (bt.year <= 2020)).all()
    acc = modeling.backtest_accuracy(spark, small_dir).toPandas().set_index(["horizon", "in_sample"])
    for (h, ins), g in bt.groupby(["horizon", "in_sample"]):
        row = acc.loc[(h, ins)]
        assert row.n == len(g)
        assert row.bias == pytest.approx(g.error.mean(), abs=1e-12)
        assert row.mae == pytest.approx(g.error.abs().mean(), abs=1e-12)
        assert row.rmse == pytest.approx(math.sqrt((g.error ** 2).mean()), abs=1e-12)
    assert len(acc) == bt.groupby(["horizon", "in_sample"]).ngroups


def test_concurrent_jobs_keep_keys_and_raise(spark):
    from panelwise.operators.models import run_concurrently

    jobs = {k: (lambda k=k: spark.range(k * 10).count()) for k in range(1, 6)}
    assert run_concurrently(jobs) == {k: k * 10 for k in range(1, 6)}

    def broken():
        raise ValueError("made-up failure for the test")

    with pytest.raises(ValueError, match="made-up failure"):
        run_concurrently({"ok": lambda: 1, "bad": broken})


def test_forest_scores_need_no_other_model(spark, small_dir, monkeypatch):
    fitted, estimator = [], modeling.estimator
    monkeypatch.setattr(modeling, "estimator", lambda name, *args, **kw: fitted.append(name) or estimator(name, *args, **kw))
    folder = small_dir + "/."       # another spelling of the folder, so that nothing is kept from earlier tests
    assert [r["model"] for r in modeling.train_random_forest(spark, folder).collect()] == [modeling.FOREST]
    assert fitted == [modeling.FOREST]


def test_model_rows_are_spread_over_all_cores():
    assert modeling._partitions(9_000, cores=12) == 1
    assert modeling._partitions(190_000, cores=12) == 12
    assert modeling._partitions(6_000_000, cores=12) == 30


def test_tables_of_one_study_share_refits_and_seeds(spark, small_dir, monkeypatch):
    monkeypatch.setattr(modeling, "best_model_name", lambda *args, **kwargs: modeling.LINEAR)
    first = modeling.feature_group_ablation(spark, small_dir).collect(), modeling.panel_backtest(spark, small_dir).count()

    def again(*args, **kwargs):
        raise AssertionError("computed a second time")

    monkeypatch.setattr(modeling, "estimator", again)
    monkeypatch.setattr(modeling, "group_medians", again)
    assert first[0] and modeling.feature_group_ablation(spark, small_dir).collect() == first[0]
    assert first[1] and modeling.backtest_accuracy(spark, small_dir).agg(F.sum("n")).first()[0] == first[1]
