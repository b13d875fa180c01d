"""Assembling the neighbourhood-year panel from the raw sources.

Survey estimates are rolled up from tracts to neighbourhoods (population
weighted), eviction filings are counted per neighbourhood-year, and the
citywide rent index is attached by year. Lags, growth, ratios and identifiers
are then derived exactly as the published panel defines them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.operators.panel import add_growth, add_identifiers, add_lags
from panelwise.plans import sources as src
from panelwise.spec import LAG_SOURCES, PANDEMIC_YEARS, PANEL_COLUMNS, PANEL_DOUBLES


def build_nta_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    survey = src.latest_survey(spark, data_dir)
    xw = src.crosswalk(spark, data_dir)
    joined = survey.join(xw.select("tract_id", "nta_code"), "tract_id")

    def both(c: str) -> F.Column:
        return F.col(c).isNotNull() & F.col("population").isNotNull()

    measures = src.ROLLUP_MEASURES
    rolled = joined.groupBy("nta_code", "year").agg(
        F.sum("households").alias("_households"), F.sum("renter_households").alias("_renters"),
        *[F.try_divide(F.sum(F.when(both(c), F.col("population") * F.col(c))),
                       F.sum(F.when(both(c), F.col("population")))).alias(c) for c in measures])
    names = xw.groupBy("nta_code").agg(F.min("nta_name").alias("nta_name"),
                                       F.min("borough_name").alias("borough_name"))
    filings = src.latest_filings(spark, data_dir).where(
        F.col("nta_code").isNotNull() & F.col("residential")).groupBy(
        "nta_code", F.year("filed_at").alias("year")).agg(F.count(F.lit(1)).alias("_filings"))
    citywide = src.citywide_rent_index(spark, data_dir).select("year", "zillow_rent_index")
    panel = (rolled.join(names, "nta_code", "left")
             .join(filings, ["nta_code", "year"], "left")
             .join(citywide, "year", "left"))
    panel = panel.select(
        "*",
        F.try_divide(F.col("_renters"), F.col("_households")).alias("renter_share"),
        F.try_divide(F.col("renter_median_income"), F.col("median_hh_income")).alias("renter_income_ratio"),
        (F.col("median_hh_income") - F.col("renter_median_income")).alias("income_gap"),
        F.try_divide(F.coalesce(F.col("_filings"), F.lit(0)).cast("double"), F.col("_renters"))
        .alias("eviction_rate"))
    panel = panel.withColumn("homeownership_rate", F.lit(1.0) - F.col("renter_share"))
    panel = add_lags(panel, LAG_SOURCES, "nta_code", "year")
    panel = add_growth(panel, ["median_hh_income", "median_gross_rent"], "nta_code", "year",
                       ["income_growth_yoy", "rent_growth_yoy"])
    panel = add_identifiers(panel, "borough_name", "year", PANDEMIC_YEARS, "borough_code", "covid_year")
    return panel.select(*[F.col(c).cast("double").alias(c) if c in PANEL_DOUBLES else F.col(c)
                          for c in PANEL_COLUMNS])
