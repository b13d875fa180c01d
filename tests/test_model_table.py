"""The model table from small made-up panels that lack columns."""

from __future__ import annotations

import pytest

from panelwise.plans.model_table import model_table
from panelwise.spec import DERIVED_FEATURES, MODEL_FEATURES, TARGET

COLUMNS = ["nta_code", "year", TARGET] + [f for f in MODEL_FEATURES if f not in DERIVED_FEATURES and f != "year"]


@pytest.fixture(scope="module")
def panel(spark):
    """Four years of one neighbourhood; each column counts up from its place, with gaps."""
    rows = []
    for i, year in enumerate([2017, 2018, 2019, 2021]):
        values = [None if (i + j) % 4 == 0 else float(j + i) for j in range(len(COLUMNS) - 3)]
        rows.append(("A", year, None if year == 2018 else 0.5, *values))
    types = ["string", "int", "double"] + ["int" if c in ("borough_code", "covid_year") else "double" for c in COLUMNS[3:]]
    rows = [tuple(int(v) if t == "int" and v is not None else v for v, t in zip(row, types)) for row in rows]
    return spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(COLUMNS, types)))


def test_missing_columns_take_their_features_with_them(panel):
    with pytest.warns(UserWarning, match="renter_vulnerability"):
        table = model_table(panel.drop("gini_coefficient", "renter_income_ratio"))
    whole = model_table(panel)
    assert [c for c in whole.columns if c not in table.columns] == ["renter_income_ratio", "gini_coefficient", "renter_vulnerability"]
    assert len(table.columns) == 4 + 26
    assert sorted(table.collect()) == sorted(whole.select(*table.columns).collect())


def test_gaps_get_the_median_of_training_rows(panel):
    rows = {r["year"]: r for r in model_table(panel).collect()}
    assert sorted(rows) == [2017, 2019, 2021]  # 2018 has no target
    place = COLUMNS.index("median_hh_income") - 3
    known = [float(place + i) for i in (0, 2) if (i + place) % 4]
    assert rows[2017]["median_hh_income"] == (sum(known) / len(known) if place % 4 == 0 else place)


def test_a_feature_without_training_values_keeps_its_gaps(panel):
    late = panel.filter("year > 2018").drop("vacancy_rate").selectExpr("*", "if(year > 2020, 0.1D, NULL) AS vacancy_rate")
    assert {r["year"]: r["vacancy_rate"] for r in model_table(late).collect()} == {2019: None, 2021: 0.1}
