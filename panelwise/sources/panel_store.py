"""A neighbourhood panel on shared storage that new deliveries bring up to date.

Each refresh finds out which survey estimates and filings a delivery really changes,
recomputes the neighbourhood-years that these belong to and writes only what is different.
It adds a folder ``<number>-<random>`` with four tables:

* ``survey``: the tract estimates that are new or were released later than the ones before,
* ``filings``: the filings that are new or arrived in a later version, and where they counted before,
* ``counts``: residential filings of each neighbourhood-year where they changed,
* ``panel``: the new and revised rows of the panel.

The panel is written last, and a folder counts only once that write has finished. A refresh
that stops half way thus changes nothing and can be run again. From time to time the whole
state is written to one folder, so that readers never need many. One refresh runs at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.operators.panel import weighted_rollup
from panelwise.sources.ingest import folder_names, is_written, latest_survey

KEYS = ["nta_code", "year"]
MEASURES = ("median_hh_income", "median_gross_rent", "rent_burden_50plus_pct")


@dataclass(frozen=True)
class _Table:
    name: str
    schema: str
    keys: list[str]
    newest: str  # the row of a key with the greatest value here counts


def _tables(measures: Sequence[str]) -> tuple[_Table, ...]:
    values = ", ".join(f"{m} double" for m in ("population", *measures))
    return (_Table("survey", f"tract_id string, year int, {values}, released_at timestamp", ["tract_id", "year"], "released_at"),
            _Table("filings", "filing_id long, nta_code string, year int, counts boolean, ingested_at timestamp, "
                   "old_nta_code string, old_year int, old_counts boolean", ["filing_id"], "ingested_at"),
            _Table("counts", "nta_code string, year int, residential_filings long, refresh int", KEYS, "refresh"),
            _Table("panel", f"nta_code string, year int, {values}, residential_filings long, change string, refresh int", KEYS, "refresh"))


def _folders(spark: SparkSession, path: str) -> tuple[list[str], int]:
    """The folders that hold the current state, and the number of the last one."""
    done = [name for name in folder_names(spark, path) if is_written(spark, f"{path}/{name}/panel")]
    first = max((i for i, name in enumerate(done) if name.endswith("-whole")), default=0)
    return [f"{path}/{name}" for name in done[first:]], int(done[-1].split("-")[0]) if done else 0


def _new_folder(path: str, number: int, kind: str = "") -> str:
    return f"{path}/{number:06d}-{uuid.uuid4().hex[:8]}{kind}"


def _state(spark: SparkSession, folders: list[str], table: _Table) -> DataFrame:
    """The newest row of each key."""
    if not folders:
        return spark.createDataFrame([], table.schema)
    rows = spark.read.schema(table.schema).parquet(*(f"{f}/{table.name}" for f in folders))
    if len(folders) == 1:
        return rows
    others = [c for c in rows.columns if c not in table.keys]
    return rows.groupBy(*table.keys).agg(F.max_by(F.struct(*others), table.newest).alias("_r")).select(
        *[c if c in table.keys else F.col(f"_r.{c}").alias(c) for c in rows.columns])


def _later(rows: DataFrame, before: DataFrame, table: _Table) -> DataFrame:
    """The rows that ``before`` lacks or has in an earlier version; its other columns are added as ``old_...``."""
    known = before.select(*table.keys, *[F.col(c).alias(f"old_{c}") for c in before.columns if c not in table.keys])
    old = F.col(f"old_{table.newest}")
    return rows.join(known, table.keys, "left").filter(old.isNull() | (old < F.col(table.newest)))


def _differs(a: Column, b: Column, tolerance: float = 1e-9) -> Column:
    near = F.abs(a - b) <= tolerance * F.greatest(F.abs(a), F.abs(b))
    return ~(F.coalesce(near, F.lit(False)) | (a.isNull() & b.isNull()))


def _write_whole(spark: SparkSession, path: str, folders: list[str], number: int, tables: Sequence[_Table]) -> str:
    own = _new_folder(path, number, "-whole")
    for table in tables:
        _state(spark, folders, table).write.parquet(f"{own}/{table.name}")
    return own


def refresh_panel(spark: SparkSession, path: str, survey: DataFrame, filings: DataFrame, crosswalk: DataFrame,
                  measures: Sequence[str] = MEASURES, fold_after: int = 16) -> DataFrame:
    """Bring the panel at ``path`` up to date with a delivery and return it with ``change`` for each row.

    ``survey`` and ``filings`` hold raw rows of the delivery, in any order and with repeats; rows that the
    store already has in this or a later version change nothing. ``crosswalk`` has the neighbourhood of every
    tract and stays the same from one refresh to the next. Survey measures are population-weighted means;
    filings count if their latest version is residential. ``change`` is ``new`` for neighbourhood-years that the
    panel lacked, ``revised`` for those with another value and else ``unchanged``. The first delivery builds the panel.
    """
    path = path.rstrip("/")
    tables = _tables(measures)
    surveyed, filed, counted, panel = tables
    folders, number = _folders(spark, path)
    if len(folders) >= fold_after:
        number += 1
        folders = [_write_whole(spark, path, folders, number, tables)]
    number += 1
    own = _new_folder(path, number)

    def add(rows: DataFrame, table: _Table) -> tuple[DataFrame, DataFrame]:
        """Write what is new in a table; return that and the table's state with it."""
        rows.select(*spark.createDataFrame([], table.schema).columns).write.parquet(f"{own}/{table.name}")
        return spark.read.schema(table.schema).parquet(f"{own}/{table.name}"), _state(spark, [*folders, own], table)

    estimates = _later(latest_survey(survey, ["population", *measures]), _state(spark, folders, surveyed), surveyed)
    estimates, all_estimates = add(estimates, surveyed)

    versions = filings.groupBy("filing_id").agg(
        F.max_by(F.struct("nta_code", F.year("filed_at").alias("year"), "residential"), "ingested_at").alias("_r"),
        F.max("ingested_at").alias("ingested_at"))
    versions = versions.select("filing_id", "_r.nta_code", "_r.year", "ingested_at", (
        F.coalesce("_r.residential", F.lit(False)) & F.col("_r.nta_code").isNotNull()).alias("counts"))
    before = _state(spark, folders, filed).select("filing_id", "nta_code", "year", "counts", "ingested_at")
    versions, _ = add(_later(versions, before, filed), filed)

    # a filing that moves is taken from where it counted and added where it counts now
    moves = versions.filter("counts").select(*KEYS, F.lit(1).alias("by")).unionByName(
        versions.filter("old_counts").select(F.col("old_nta_code").alias("nta_code"), F.col("old_year").alias("year"), F.lit(-1).alias("by")))
    moves = moves.groupBy(*KEYS).agg(F.sum("by").alias("by")).filter("by != 0")
    known = _state(spark, folders, counted).select(*KEYS, F.col("residential_filings").alias("known"))
    moves, all_counts = add(moves.join(known, KEYS, "left").select(
        *KEYS, (F.coalesce("known", F.lit(0)) + F.col("by")).alias("residential_filings"), F.lit(number).alias("refresh")), counted)

    tracts = crosswalk.filter("nta_code IS NOT NULL").select("tract_id", "nta_code")
    touched = estimates.select("tract_id", "year").join(tracts, "tract_id").select(*KEYS).unionByName(moves.select(*KEYS)).distinct()
    rows = all_estimates.join(tracts, "tract_id").join(touched, KEYS, "left_semi")
    rows = weighted_rollup(rows, KEYS, measures, "population").join(all_counts.select(*KEYS, "residential_filings"), KEYS, "left")
    rows = rows.withColumn("residential_filings", F.coalesce("residential_filings", F.lit(0)))
    values = ["population", *measures, "residential_filings"]
    old = _state(spark, folders, panel).select(*KEYS, F.lit(True).alias("_old"), *[F.col(v).alias(f"old_{v}") for v in values])
    revised = F.lit(False)
    for v in values:
        revised = revised | _differs(F.col(v), F.col(f"old_{v}"))
    rows = rows.join(old, KEYS, "left").withColumn("change", F.when(F.col("_old").isNull(), "new").when(revised, "revised"))
    _, whole = add(rows.filter("change IS NOT NULL").withColumn("refresh", F.lit(number)), panel)
    return whole.select(*KEYS, *values, F.when(F.col("refresh") == number, F.col("change")).otherwise("unchanged").alias("change"))
