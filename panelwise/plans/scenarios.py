"""Forecasts of every neighbourhood under several growth assumptions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.operators.forecast import project_features
from panelwise.plans import modeling as md
from panelwise.plans.common import panel_with_derived
from panelwise.plans.forecasting import scenario
from panelwise.spec import FORECAST_HORIZON, LAST_YEAR

#: Each scenario multiplies the yearly growth beyond 1 by this.
SCENARIOS = {"flat": 0.0, "baseline": 1.0, "high": 2.0}


def forecast_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """The target of each neighbourhood for the next three years under no, expected and doubled growth.

    Every neighbourhood starts from its own row of the last year. Gaps are filled with training medians only
    after projecting, so projected incomes and rents stay missing where the start is. All scenarios are scored in one job.
    """
    model = md.fitted_model(spark, data_dir, md.best_model_name(spark, data_dir))
    frame = md.model_frame(spark, data_dir)
    growth, lags = scenario(spark, data_dir)
    seed = panel_with_derived(spark, data_dir).where(F.col("year") == LAST_YEAR).drop("year")
    projected = reduce(DataFrame.unionByName, [
        project_features(seed, "nta_code", {c: 1 + by * (g - 1) for c, g in growth.items()}, lags, LAST_YEAR, FORECAST_HORIZON,
                         constants={"covid_year": 0}).withColumn("scenario", F.lit(name)) for name, by in SCENARIOS.items()])
    keep = ["scenario", "nta_code", "year", "borough_name", "median_hh_income", "median_gross_rent"]
    return md.score_features(model, frame, projected, keep).select(*keep, F.round("prediction", 4).alias("forecast"))
