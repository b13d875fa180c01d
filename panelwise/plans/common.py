"""Loading the study's tables and the cleaned panel shared by every job."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.functions.scalar import DERIVED_EXPRESSIONS
from panelwise.operators.panel import clean_panel
from panelwise.operators.relational import temporal_split
from panelwise.session import scratch_path
from panelwise.sources.ingest import is_written
from panelwise.sources.readers import read_table, table_path
from panelwise.sources.schemas import SCHEMAS
from panelwise.spec import PANEL_DOUBLES, TARGET, TRAIN_END, VALIDATION_YEAR

KEYS = ["nta_code", "year"]

_PANELS: dict[tuple[str, str], tuple[tuple, str]] = {}
_PANELS_LOCK = threading.Lock()


def raw_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "nta_panel")


def delivery(spark: SparkSession, data_dir: str, name: str = "nta_panel") -> tuple:
    """Changes whenever a table's files do: how many there are and a checksum of their names, sizes and times."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table_path(data_dir, name))
    return tuple(files.agg(F.count("*"), F.sum("length"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean panel: non-finite doubles as NULL, one row per (nta_code, year).

    Each delivery of the panel is cleaned and checked once and written to the shared folder,
    so that every later query reads only the columns that it needs.
    """
    key, version = (spark.sparkContext.applicationId, data_dir), delivery(spark, data_dir)
    with _PANELS_LOCK:
        known, path = _PANELS.get(key, (None, ""))
        if known != version or not is_written(spark, path):
            path = scratch_path(spark, "clean-panel")
            clean_panel(raw_panel(spark, data_dir), KEYS, PANEL_DOUBLES).write.parquet(path)
            _PANELS[key] = version, path
    return spark.read.schema(SCHEMAS["nta_panel"]).parquet(path)


def panel_with_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    p = panel(spark, data_dir)
    return p.select("*", *[fn().alias(name) for name, fn in DERIVED_EXPRESSIONS.items()])


def split_panel(spark: SparkSession, data_dir: str, derived: bool = True) -> DataFrame:
    """Usable rows (non-NULL target) labelled train / validation / test."""
    p = panel_with_derived(spark, data_dir) if derived else panel(spark, data_dir)
    return temporal_split(p, TARGET, "year", TRAIN_END, VALIDATION_YEAR)


def lookup_dict(spark: SparkSession, data_dir: str, name: str, key: str, value: str) -> dict:
    """A fixed configuration table read into a dict (it holds a handful of rows)."""
    rows = read_table(spark, data_dir, name).select(key, value).distinct().collect()
    return {r[key]: r[value] for r in rows}


def not_null(*cols: str) -> F.Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond
