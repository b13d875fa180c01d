"""Writing result tables and checking that they read back unchanged."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelwise.plans import study


def test_tables_are_replaced_and_counted(spark, tmp_path):
    jobs = {"few": lambda s, d: s.range(3).select("id", F.lit(None).cast("string").alias("x")), "none": lambda s, d: s.range(0)}
    for _ in range(2):
        assert {tuple(r) for r in study.write_tables(spark, "", str(tmp_path), jobs).collect()} == {("few", 3), ("none", 0)}
    assert study.read_current(spark, str(tmp_path / "few")).count() == 3


def test_a_changed_value_fails_the_job(spark, tmp_path, monkeypatch):
    real = study.read_current
    monkeypatch.setattr(study, "read_current", lambda s, path: real(s, path).withColumn("id", F.abs(F.col("id") - 1)))
    with pytest.raises(RuntimeError, match="reads back as"):
        study.write_tables(spark, "", str(tmp_path), {"few": lambda s, d: s.range(3)})
