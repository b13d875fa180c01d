"""Choosing models on the validation year, intervals, impact labels and scenarios."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from panelwise.plans import evaluation, modeling, scenarios, selection


@pytest.fixture(scope="module")
def choice(spark, sf_dir):
    return {r["model"]: r for r in selection.select_model_on_validation(spark, sf_dir).collect()}


def test_one_model_is_chosen_and_tested(spark, sf_dir, choice):
    ranked = sorted(choice.values(), key=lambda r: r["rank"])
    assert sorted(choice) == sorted(modeling.MODELS) and [r["rank"] for r in ranked] == [1, 2, 3, 4, 5]
    assert [r["validation_r2"] for r in ranked] == sorted((r["validation_r2"] for r in ranked), reverse=True)
    assert [r["chosen"] for r in ranked] == [r["test_r2"] is not None for r in ranked] == [True] + [False] * 4
    line = {r["split"]: r["r2"] for r in evaluation.regression_metrics(spark, sf_dir).collect()}
    assert ranked[0]["validation_r2"] >= line["validation"] - 0.05
    tested = {r["model"]: r for r in modeling.evaluate_models(spark, sf_dir).collect()}
    assert ranked[0]["test_r2"] == pytest.approx(tested[ranked[0]["model"]]["test_r2"])
    assert all(r["test_r2"] >= line["test"] - 0.05 for r in tested.values())


def test_test_rows_do_not_change_the_choice(spark, sf_dir, choice, tmp_path):
    panel = spark.read.parquet(os.path.join(sf_dir, "nta_panel.parquet"))
    changed = panel.where("year <= 2020 OR nta_code < 'M'").withColumn(
        "rent_burden_50plus_pct", F.when(F.col("year") > 2020, 0.3 + F.col("rent_burden_50plus_pct") / 2).otherwise(F.col("rent_burden_50plus_pct")))
    changed.write.parquet(str(tmp_path / "nta_panel.parquet"))
    for row in selection.select_model_on_validation(spark, str(tmp_path)).collect():
        assert row[:5] == choice[row["model"]][:5]


def test_intervals_cover_their_share_of_the_validation_year(spark, sf_dir):
    rows = selection.prediction_intervals(spark, sf_dir).collect()
    errors = sorted(abs(r["actual"] - r["prediction"]) for r in rows if r["split"] == "validation")
    q = errors[min(len(errors), math.ceil(9 * (len(errors) + 1) / 10)) - 1]
    for r in rows:
        assert (r["low"], r["high"]) == (r["prediction"] - q, r["prediction"] + q)
        assert r["covered"] == (abs(r["actual"] - r["prediction"]) <= q)
    assert {r["split"] for r in rows} == {"validation", "test"}
    assert sum(r["covered"] for r in rows if r["split"] == "validation") >= 0.9 * len(errors)


@pytest.mark.parametrize("n, k", [(1, 1), (9, 9), (10, 10), (19, 18), (20, 19)])
def test_half_width_is_the_right_error(spark, n, k):
    rows = [(f"n{i}", 2020, "validation", float(i), 0.0) for i in range(1, n + 1)] + [("x", 2021, "test", 500.0, 0.0)]
    scored = spark.createDataFrame(rows, "nta_code string, year int, split string, actual double, prediction double")
    assert {r["high"] for r in selection.with_intervals(scored, F.col("split") == "validation").collect()} == {float(k)}
    assert {r["high"] for r in selection.with_intervals(scored, F.col("split") == "none").collect()} == {None}


def test_impact_labels(spark, monkeypatch):
    drops = {"a": 0.00506, "b": 0.00504, "c": 0.00004, "d": -0.1, "e": 0.3}
    table = spark.createDataFrame([(g, 2, d) for g, d in drops.items()], "feature_group string, n_removed int, drop double")
    monkeypatch.setattr(modeling, "feature_group_ablation", lambda s, d: table)
    assert {r["feature_group"]: r["impact"] for r in selection.ablation_impact(spark, "").collect()} == {
        "a": "large", "b": "small", "c": "none", "d": "none", "e": "large"}
