"""What was known of a survey at the end of each year, on small made-up releases."""

from __future__ import annotations

import datetime

from panelwise.plans.vintages import survey_vintages
from panelwise.sources.schemas import SCHEMAS

CROSSWALK = [("t1", "A", "a", "Bronx"), ("t2", "A", "a", "Bronx"), ("t3", None, None, "Queens")]
# tract, survey year, released, population, income
RELEASES = [("t1", 2012, (2013, 5, 1), 100.0, 10.0), ("t2", 2012, (2013, 6, 1), 300.0, 30.0), ("t2", 2012, (2013, 7, 1), 300.0, 50.0),
            ("t1", 2012, (2015, 12, 31), 100.0, -666666666.0), ("t3", 2012, (2014, 1, 1), 5.0, 5.0), ("t1", 2013, (2015, 1, 1), None, 1.0)]
KNOWN = [(2013, "A", 2012, 2, 400.0, 40.0), (2014, "A", 2012, 2, 400.0, 40.0), (2015, "A", 2012, 2, 400.0, 50.0), (2015, "A", 2013, 1, None, None)]


def vintages(spark, folder, releases):
    rows = [tuple({"tract_id": t, "year": y, "released_at": datetime.datetime(*day), "population": p, "median_hh_income": i}.get(f.name)
                  for f in SCHEMAS["tract_survey"]) for t, y, day, p, i in releases]
    spark.createDataFrame(rows, SCHEMAS["tract_survey"]).write.parquet(f"{folder}/tract_survey.parquet")
    spark.createDataFrame(CROSSWALK, SCHEMAS["tract_crosswalk"]).write.parquet(f"{folder}/tract_crosswalk.parquet")
    known = survey_vintages(spark, str(folder)).select("vintage", "nta_code", "year", "n_tracts", "population", "median_hh_income")
    return sorted(map(tuple, known.collect()), key=str)


def test_each_release_counts_until_the_next(spark, tmp_path):
    assert vintages(spark, tmp_path / "all", RELEASES + RELEASES[:2]) == KNOWN
    assert vintages(spark, tmp_path / "early", RELEASES[:3]) == KNOWN[:1]  # what comes later changes no earlier year


def test_no_releases(spark, tmp_path):
    assert vintages(spark, tmp_path, []) == []
