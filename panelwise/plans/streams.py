"""Streaming jobs over the raw deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwise.session import scratch_path
from panelwise.streaming.eviction_counts import run_eviction_count_stream


def stream_eviction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residential filings per neighbourhood and month, counted by a restartable stream.

    The stream watches ``data_dir`` for filings files; state and the counts
    table live in a fresh folder under the shared checkpoint directory.
    """
    # the pattern matches a table stored as one file as well as one stored as a folder of part files
    return run_eviction_count_stream(spark, f"{data_dir}/eviction_filings*.parquet",
                                     scratch_path(spark, "filing-stream"), "*.parquet")


STREAM_EVICTION_COUNTS_SQL = """WITH latest AS (SELECT filing_id, arg_max_null(nta_code, ingested_at) AS nta_code,
  arg_max_null(filed_at, ingested_at) AS filed_at, arg_max_null(residential, ingested_at) AS residential
  FROM eviction_filings GROUP BY filing_id)
SELECT nta_code, CAST(date_trunc('month', filed_at) AS DATE) AS month, count(*) AS filings
FROM latest WHERE residential GROUP BY 1, 2"""
