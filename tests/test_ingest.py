"""Deliveries merged into stored tables, in any order, repeated, and after a run that stopped."""

import datetime
import os

import pytest

from panelwise.plans import sources
from panelwise.sources import ingest
from panelwise.sources.schemas import SCHEMAS


def day(n):
    return datetime.datetime(2022, 1, n)


# filings made up for the test: number 1 is delivered again with a new status, number 3 only later
FIRST = [(1, "BX01", day(1), True, " Filed\t", "1 Elm St", day(2)), (2, None, day(1), None, "FILED", None, day(2))]
SECOND = [(1, "BX01", day(1), True, "Settled\n", "1 Elm St", day(5)), (3, "MN01", day(3), False, "filed", "9 Oak St", day(5))]
MERGED = [(1, "BX01", day(1), True, "settled", "1 Elm St", day(5)), (2, None, day(1), None, "filed", None, day(2)),
          (3, "MN01", day(3), False, "filed", "9 Oak St", day(5))]


@pytest.fixture(scope="module")
def deliveries(spark, tmp_path_factory):
    folders = []
    for rows in (FIRST, SECOND):
        folders.append(str(tmp_path_factory.mktemp("delivery")))
        spark.createDataFrame(rows, SCHEMAS["eviction_filings"]).write.parquet(f"{folders[-1]}/eviction_filings.parquet")
    return folders


@pytest.mark.parametrize("order", [(0, 1), (1, 0), (0, 1, 0, 1)])
def test_filings_merge_in_any_order(spark, deliveries, tmp_path, order):
    for i in order:
        got = sources.ingest_eviction_filings(spark, deliveries[i], str(tmp_path / "filings"))
    assert sorted(map(tuple, got.collect())) == MERGED


def test_filings_resume_after_a_stop(spark, deliveries, tmp_path):
    table = str(tmp_path / "filings")
    sources.ingest_eviction_filings(spark, deliveries[0], table)
    os.makedirs(f"{table}/v000002-stopped")  # a write that never finished
    with open(f"{table}/v000002-stopped/part-0.parquet", "wb") as half:
        half.write(b"PAR1")
    assert ingest.read_current(spark, table).count() == 2
    got = sources.ingest_eviction_filings(spark, deliveries[1], table)
    assert sorted(map(tuple, got.collect())) == MERGED


def test_survey_keeps_the_latest_release(spark, tmp_path):
    def release(tract, income, released):
        row = {f.name: None for f in SCHEMAS["tract_survey"].fields}
        return tuple((row | {"tract_id": tract, "year": 2020, "median_hh_income": income, "released_at": released}).values())

    table = str(tmp_path / "survey")
    for i, rows in enumerate([[release("a", 50.0, day(9)), release("b", -666666666.0, day(1))], [release("a", 40.0, day(1))]]):
        folder = str(tmp_path / f"delivery{i}")
        spark.createDataFrame(rows, SCHEMAS["tract_survey"]).write.parquet(f"{folder}/tract_survey.parquet")
        got = sources.ingest_tract_survey(spark, folder, table)
    assert sorted((r["tract_id"], r["median_hh_income"]) for r in got.collect()) == [("a", 50.0), ("b", None)]
