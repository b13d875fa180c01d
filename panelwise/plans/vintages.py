"""Survey estimates as they were known at the end of each past year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwise.operators.panel import as_of_rollup
from panelwise.plans.sources import crosswalk
from panelwise.sources.ingest import clean_measure
from panelwise.sources.readers import read_table
from panelwise.spec import DOLLAR_COLUMNS

MEASURES = ["median_hh_income", "median_gross_rent", "rent_burden_50plus_pct"]


def survey_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbourhood estimates for every calendar year with a release, from what was published by its end.

    A release counts from its year until the year in which the next one for the same tract and survey
    year comes out; of several in one year the last counts. Estimates from earlier years carry forward.
    """
    survey = read_table(spark, data_dir, "tract_survey").withColumn("_from", F.year("released_at"))
    years = [r[0] for r in survey.select("_from").distinct().orderBy("_from").collect()]  # a few calendar years
    releases = survey.groupBy("tract_id", "year", "_from").agg(F.max_by(F.struct("population", *MEASURES), "released_at").alias("_r"))
    releases = releases.select("tract_id", "year", "_from", *[clean_measure(c, f"_r.{c}") for c in ("population", *MEASURES)],
                               F.lead("_from").over(Window.partitionBy("tract_id", "year").orderBy("_from")).alias("_until"))
    known = releases.join(crosswalk(spark, data_dir).select("tract_id", "nta_code"), "tract_id")
    return as_of_rollup(known, ["nta_code", "year"], MEASURES, "population", "_from", "_until", years, "vintage", "n_tracts")


def _measure_sql(name: str) -> str:
    value = f"arg_max_null({name}, released_at)"
    missing = f"NOT isfinite({value})" + (f" OR {value} < 0" if name in DOLLAR_COLUMNS else "")
    return f"CASE WHEN {missing} THEN NULL ELSE {value} END AS {name}"


SURVEY_VINTAGES_SQL = f"""WITH v AS (SELECT DISTINCT year(released_at) AS vintage FROM tract_survey),
known AS (SELECT vintage, tract_id, year, {", ".join(_measure_sql(c) for c in ("population", *MEASURES))}
  FROM v JOIN tract_survey ON year(released_at) <= vintage GROUP BY vintage, tract_id, year)
SELECT CAST(vintage AS INTEGER) AS vintage, nta_code, year, count(*) AS n_tracts, sum(population) AS population,
  {", ".join(f"sum(population * {c}) / nullif(sum(population) FILTER (WHERE {c} IS NOT NULL), 0) AS {c}" for c in MEASURES)}
FROM known JOIN (SELECT tract_id, nta_code FROM tract_crosswalk WHERE nta_code IS NOT NULL) USING (tract_id)
GROUP BY vintage, nta_code, year"""
