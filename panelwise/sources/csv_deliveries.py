"""Reading tables that arrive as CSV deliveries whose columns differ.

Columns are matched by the names in each delivery's header. Text comes back exactly: an
empty field is missing, while ``""`` is an empty text, and quoted fields may hold commas,
doubled quotes and line breaks.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Stands for an unquoted empty field while a file is read, so that it differs from an empty text.
_MISSING = "\x00missing\x00"

READ_OPTIONS = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "nullValue": _MISSING, "emptyValue": "",
                "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "mode": "FAILFAST", "enforceSchema": False}


def read_delivery(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One delivery (a file or a folder of files with the same header) with the columns of ``schema``.

    Columns that the delivery lacks are NULL, and a warning names them; further columns are ignored.
    A value that doesn't fit its type fails the query. Numbers keep their full precision; ``NaN`` and
    ``Infinity`` are read as such.
    """
    rows = spark.read.options(**READ_OPTIONS).csv(path)  # without a schema, all columns are read as text
    present = set(rows.columns)
    if missing := [f.name for f in schema if f.name not in present]:
        warnings.warn(f"{path} lacks the columns {missing}", stacklevel=2)
    return rows.select(*[(F.col(f"`{f.name}`") if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema])


def read_deliveries(spark: SparkSession, paths: Sequence[str], schema: T.StructType) -> DataFrame:
    """All rows of several deliveries, in no particular order."""
    if not paths:
        return spark.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, [read_delivery(spark, path, schema) for path in paths])
