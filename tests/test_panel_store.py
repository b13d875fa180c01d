"""Refreshing a stored panel with small made-up deliveries."""

from __future__ import annotations

import datetime

import pytest

from panelwise.sources import panel_store

CROSSWALK = [("t1", "A"), ("t2", "A"), ("t3", "B"), ("t4", None)]
# tract, year, population, income, rent, burden, day of release in 2020
SURVEY = [("t1", 2019, 100.0, 50.0, 10.0, 0.5, 1), ("t2", 2019, 300.0, 70.0, None, None, 1), ("t3", 2019, 10.0, -666666666.0, 9.0, 0.25, 1),
          ("t4", 2019, 10.0, 1.0, 1.0, 0.1, 1)]
REVISED = [("t2", 2019, 100.0, 70.0, None, None, 5), ("t3", 2020, 20.0, 80.0, 8.0, 0.5, 5), ("t1", 2019, 9.0, 9.0, 9.0, 0.9, 0)]
# filing, neighbourhood, year filed, residential, day of arrival in 2020
FILINGS = [(1, "A", 2019, True, 1), (2, "A", 2019, True, 1), (3, "B", 2020, True, 1), (4, "A", 2019, None, 1), (5, None, 2019, True, 1)]
RESENT = [(2, "B", 2019, True, 6), (4, "A", 2019, True, 6), (1, "A", 2019, False, 0), (6, "B", 2019, False, 6)]
FIRST = {("A", 2019): (400.0, 65.0, 10.0, 0.5, 2, "new"), ("B", 2019): (10.0, None, 9.0, 0.25, 0, "new")}
SECOND = {("A", 2019): (200.0, 60.0, 10.0, 0.5, 2, "revised"), ("B", 2019): (10.0, None, 9.0, 0.25, 1, "revised"),
          ("B", 2020): (20.0, 80.0, 8.0, 0.5, 1, "new")}


def day(n):
    return datetime.datetime(2020, 1, 10) + datetime.timedelta(days=n)


@pytest.fixture
def refresh(spark, tmp_path):
    tracts = spark.createDataFrame(CROSSWALK, "tract_id string, nta_code string")

    def run(survey, filings, **options):
        estimates = spark.createDataFrame([(*r[:6], day(r[6])) for r in survey + survey[:1]], "tract_id string, year int, population double, "
                                          "median_hh_income double, median_gross_rent double, rent_burden_50plus_pct double, released_at timestamp")
        sent = spark.createDataFrame([(i, n, datetime.datetime(y, 6, 1), r, day(d)) for i, n, y, r, d in filings + filings[-1:]],
                                     "filing_id long, nta_code string, filed_at timestamp, residential boolean, ingested_at timestamp")
        panel = panel_store.refresh_panel(spark, str(tmp_path / "panel"), estimates, sent, tracts, **options)
        return {(r[0], r[1]): tuple(r)[2:] for r in panel.collect()}

    return run


def values(panel):
    return {key: row[:-1] for key, row in panel.items()}


def test_a_delivery_changes_only_what_it_touches(refresh):
    assert refresh(SURVEY, FILINGS) == FIRST
    assert refresh(REVISED, RESENT) == SECOND
    again = refresh(REVISED, RESENT)
    assert values(again) == values(SECOND) and {row[-1] for row in again.values()} == {"unchanged"}


@pytest.mark.parametrize("fold_after", [1, 16])
def test_deliveries_may_come_in_any_order_or_at_once(refresh, fold_after):
    refresh(REVISED, RESENT, fold_after=fold_after)
    refresh(SURVEY[:2], FILINGS[3:], fold_after=fold_after)
    assert values(refresh(SURVEY, FILINGS, fold_after=fold_after)) == values(SECOND)


def test_only_changed_rows_are_written(spark, refresh, tmp_path):
    refresh(SURVEY, FILINGS)
    refresh(REVISED[:1], RESENT[3:])
    newest = max((tmp_path / "panel").iterdir())
    assert [tuple(r) for r in spark.read.parquet(str(newest / "panel")).select("nta_code", "year").collect()] == [("A", 2019)]


def test_a_stopped_refresh_changes_nothing(refresh, monkeypatch):
    refresh(SURVEY, FILINGS)

    def stop(*args):
        raise RuntimeError("made-up failure for the test")

    with monkeypatch.context() as patch:
        patch.setattr(panel_store, "weighted_rollup", stop)  # after the survey and the filings were written
        with pytest.raises(RuntimeError, match="made-up failure"):
            refresh(REVISED, RESENT)
    assert refresh(REVISED, RESENT) == SECOND
