"""Ingestion of raw deliveries into clean, deduplicated tables.

Every job is a pure DataFrame transformation plus a writer that commits a new
table version atomically (a version folder is visible only once its commit
marker exists), so a job stopped half way leaves the previous version intact
and a re-run neither loses nor doubles rows.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.functions.scalar import finite
from panelwise.sources.schemas import SCHEMAS, SURVEY_MEASURES
from panelwise.spec import BOROUGHS, DOLLAR_COLUMNS

FILING_COLUMNS = [f.name for f in SCHEMAS["eviction_filings"].fields]
SURVEY_COLUMNS = [f.name for f in SCHEMAS["tract_survey"].fields]


def normalise_status(c: str = "filing_status") -> F.Column:
    return F.lower(F.btrim(F.col(c), F.lit(" \t\n\x0b\f\r")))


def latest_filings(raw: DataFrame) -> DataFrame:
    """Latest delivered version of each filing, status trimmed and lower-cased.

    Re-sent filings collapse in a map-side step before the shuffle. Each column has
    a ``max_by`` of its own, so columns that a query does not use are neither read
    nor shuffled. Rows equal in (filing_id, ingested_at) are identical copies, so the
    pick is deterministic.
    """
    others = [c for c in FILING_COLUMNS if c != "filing_id"]
    latest = raw.groupBy("filing_id").agg(*[F.max_by(c, "ingested_at").alias(c) for c in others])
    return latest.withColumn("filing_status", normalise_status())


def first_deliveries(raw: DataFrame) -> DataFrame:
    """First delivered version of each filing (smallest ``ingested_at``)."""
    others = [c for c in FILING_COLUMNS if c != "filing_id"]
    return raw.groupBy("filing_id").agg(*[F.min_by(c, "ingested_at").alias(c) for c in others])


def clean_measure(name: str, column: str | None = None) -> F.Column:
    """A survey measure with non-finite values and the sentinel of dollar columns as NULL."""
    x = finite(column or name)
    return (F.when(x < 0, F.lit(None).cast("double")).otherwise(x) if name in DOLLAR_COLUMNS else x).alias(name)


def latest_survey(raw: DataFrame, measures: Sequence[str] = SURVEY_MEASURES) -> DataFrame:
    """Latest release per (tract_id, year) with cleaned measures."""
    latest = raw.groupBy("tract_id", "year").agg(
        F.max_by(F.struct(*measures, "released_at"), "released_at").alias("_r"))
    return latest.select("tract_id", "year", *[clean_measure(c, f"_r.{c}") for c in measures],
                         F.col("_r.released_at").alias("released_at"))


def pad_zip(c: str = "zip_code", width: int = 5) -> F.Column:
    """Restore leading zeros lost upstream; codes already ``width`` long are kept."""
    return F.when(F.length(F.col(c)) < width, F.lpad(F.col(c), width, "0")).otherwise(F.col(c))


def clean_rent_observations(raw: DataFrame) -> DataFrame:
    return raw.select(pad_zip().alias("zip_code"), "observed_at", "zori").distinct()


def normalise_borough(c: str = "borough_name") -> F.Column:
    """Trimmed, case-folded match to the canonical borough spelling, else NULL."""
    key = F.lower(F.trim(F.col(c)))
    out = None
    for name in BOROUGHS:
        cond = key == name.lower()
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(F.lit(None).cast("string"))


def split_crosswalk(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cleaned crosswalk of mapped tracts, quarantined tracts with no neighbourhood)."""
    mapped = raw.where(F.col("nta_code").isNotNull()).select(
        "tract_id", "nta_code", "nta_name", normalise_borough().alias("borough_name"))
    quarantined = raw.where(F.col("nta_code").isNull())
    return mapped, quarantined


# --- versioned table commits -------------------------------------------------------------

_VERSION = re.compile(r"^v(\d{6})-\w+$")
COMMIT_MARKER = "_SUCCESS"


def _filesystem(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether Spark finished writing a table here."""
    fs, root = _filesystem(spark, path)
    return fs.exists(spark._jvm.org.apache.hadoop.fs.Path(root, COMMIT_MARKER))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Sorted names of what lies in a folder; none if there is no such folder."""
    fs, root = _filesystem(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(root)) if fs.exists(root) else []


def committed_versions(spark: SparkSession, table_path: str) -> dict[int, str]:
    """Numbers and folders of the versions whose write finished (Spark's job commit marker is present)."""
    found = {int(m.group(1)): os.path.join(table_path, name)
             for name in folder_names(spark, table_path) if (m := _VERSION.match(name))
             and is_written(spark, os.path.join(table_path, name))}
    return dict(sorted(found.items()))


def read_current(spark: SparkSession, table_path: str, schema=None) -> DataFrame | None:
    """The latest committed version of a table, or None if there is none."""
    versions = committed_versions(spark, table_path)
    if not versions:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(versions[max(versions)])


def commit_version(df: DataFrame, table_path: str, version: int | None = None) -> str:
    """Write ``df`` as the next version of the table.

    A version counts only once Spark has committed the whole write, so an interrupted run
    leaves no partial version for readers. Each attempt has a folder of its own.
    """
    if version is None:
        version = max(committed_versions(df.sparkSession, table_path), default=0) + 1
    target = os.path.join(table_path, f"v{version:06d}-{uuid.uuid4().hex[:8]}")
    df.write.parquet(target)
    return target


def merge_filings(spark: SparkSession, batch: DataFrame, table_path: str) -> DataFrame:
    """Upsert a delivery batch into the filings table: newer ``ingested_at`` wins.

    The merge is a union with the current version and one ``max_by`` per filing,
    so replaying a batch, or delivering batches in any order, gives the same table.
    """
    current = read_current(spark, table_path, SCHEMAS["eviction_filings"])
    rows = batch.select(*FILING_COLUMNS)
    if current is not None:
        rows = current.select(*FILING_COLUMNS).unionByName(rows)
    commit_version(latest_filings(rows), table_path)
    return read_current(spark, table_path, SCHEMAS["eviction_filings"])


def merge_survey(spark: SparkSession, batch: DataFrame, table_path: str) -> DataFrame:
    """Upsert survey estimates by (tract_id, year): later ``released_at`` wins."""
    current = read_current(spark, table_path, SCHEMAS["tract_survey"])
    rows = batch.select(*SURVEY_COLUMNS)
    if current is not None:
        rows = current.select(*SURVEY_COLUMNS).unionByName(rows)
    commit_version(latest_survey(rows), table_path)
    return read_current(spark, table_path, SCHEMAS["tract_survey"])
