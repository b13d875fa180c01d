"""Scans of the input tables with explicit schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelwise.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Parquet scan of ``<data_dir>/<name>.parquet`` with the table's known schema.

    Filters and projections applied later are pushed into this scan by Catalyst.
    """
    return spark.read.schema(schema or SCHEMAS[name]).parquet(table_path(data_dir, name))


def lookup_table(spark: SparkSession, mapping: dict, columns: tuple[str, str]) -> DataFrame:
    """A small inline mapping as a relation; list values become one row each."""
    rows = []
    for key, value in mapping.items():
        for item in value if isinstance(value, (list, tuple)) else [value]:
            rows.append((key, item))
    return spark.createDataFrame(rows, list(columns))
