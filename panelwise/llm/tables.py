"""Reading documents and keeping intermediate tables in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.session import shared_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and return it as read from there.

    Later steps then neither repeat the work before it nor depend on the
    executors that did it.
    """
    path = f"{shared_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tell_apart(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a further column that tells all rows apart, and its name, which no column has yet.

    Rows of files are told apart by their file and place in it, so that it doesn't matter in which parts
    they are read, or how often. Other rows are numbered and written first.
    """
    name = "_row"
    while name in docs.columns:
        name += "_"
    try:
        return docs.select("*", F.struct(F.xxhash64("_metadata.file_path").alias("file"), "_metadata.row_index").alias(name)), name
    except AnalysisException:
        return keep(docs.withColumn(name, F.monotonically_increasing_id()), "numbered"), name


def leave_out(docs: DataFrame, bad: DataFrame, name: str) -> DataFrame:
    """The documents without those in ``bad``, told by the column ``name``, which goes too.

    Only the bad rows' places are written, so that few of them are broadcast and no text is shuffled.
    """
    return docs.join(keep(bad.select(name), "left-out"), name, "left_anti").select(*(f"`{c}`" for c in docs.columns if c != name))
