"""Jobs see what lies in a folder now, in whichever form, and need no prepared session."""

from __future__ import annotations

import math
import os
import re
import shutil

from pyspark.sql import functions as F
from panelwise.plans import common, modeling, profile, sources, streams


def test_stream_reads_a_table_of_part_files(spark, small_dir, tmp_path):
    filings = spark.read.parquet(f"{small_dir}/eviction_filings.parquet")
    filings.repartition(3).write.parquet(str(tmp_path / "eviction_filings.parquet"))
    counts = [streams.stream_eviction_counts(spark, d).agg(F.sum("filings")).first()[0] for d in (small_dir, str(tmp_path))]
    assert counts[0] == counts[1] > 0


def test_new_delivery_gives_a_new_model_frame(spark, small_dir, sf_dir, tmp_path):
    folder = tmp_path / "data"
    folder.mkdir()
    for table in os.listdir(small_dir):
        shutil.copyfile(os.path.join(small_dir, table), folder / table)
    before = modeling.model_frame(spark, str(folder)).frame.count()
    spark.read.parquet(f"{sf_dir}/nta_panel.parquet").toPandas().to_parquet(folder / "nta_panel.parquet", index=False)
    spark.catalog.refreshByPath(str(folder))
    assert modeling.model_frame(spark, str(folder)).frame.count() > before


def test_counts_of_filings_do_not_read_addresses(spark, sf_dir, capsys):
    for job in (sources.filing_status_mix, sources.hot_neighbourhood_monthly, sources.eviction_filing_counts):
        job(spark, sf_dir).explain("formatted")
        plan = capsys.readouterr().out
        assert "filing_id" in plan and "premises_address" not in plan


def test_queries_read_only_their_columns_of_the_clean_panel(spark, small_dir, capsys):
    profile.median_history(spark, small_dir).explain("formatted")
    schemas = set(re.findall(r"ReadSchema: (.*)", capsys.readouterr().out))
    assert schemas == {"struct<borough_name:string,year:int,rent_burden_50plus_pct:double>"}


def test_the_panel_is_cleaned_once_for_each_delivery(spark, small_dir):
    files = [common.panel(spark, small_dir).inputFiles() for _ in range(2)]
    assert files[0] == files[1] and all("clean-panel" in f for f in files[0])
