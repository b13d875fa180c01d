"""Reading CSV files exactly, whatever their columns."""

from __future__ import annotations

import math

import pytest

from panelwise.operators.panel import clean_panel
from panelwise.sources.csv_deliveries import read_deliveries
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

SCHEMA = StructType([StructField("code", StringType()), StructField("year", IntegerType()), StructField("name", StringType()),
                     StructField("rate", DoubleType())])


def test_columns_are_matched_by_name_and_text_is_exact(spark, tmp_path):
    # made-up deliveries
    (tmp_path / "a.csv").write_bytes('code,year,name,rate\n001,2012,"Hill, ""Old""\r\n Park",0.1\n002,2012,"",NaN\n003,2012,,\n'.encode())
    (tmp_path / "b.csv").write_bytes("extra,name,year,code\n1,  Zoë – ñ  ,2013,001\n".encode())
    with pytest.warns(UserWarning, match=r"b\.csv lacks the columns \['rate'\]"):
        rows = read_deliveries(spark, [str(tmp_path / "b.csv"), str(tmp_path / "a.csv")], SCHEMA)
    got = sorted(map(tuple, rows.collect()), key=lambda r: (r[1], r[0]))
    assert math.isnan(got[1][3])
    got[1] = (*got[1][:3], None)
    assert got == [("001", 2012, 'Hill, "Old"\r\n Park', 0.1), ("002", 2012, "", None), ("003", 2012, None, None),
                   ("001", 2013, "  Zoë – ñ  ", None)]


def test_written_numbers_and_texts_come_back(spark, tmp_path):
    texts = ["plain", "", None, " both sides ", 'a "quote"', "comma, here", "two\nlines", "back\\slash", "é–中", '"', "null", "\\", "a\\\"b", "\r"]
    rows = [(text, i, text, value) for i, (text, value) in enumerate(zip(texts, [
        0.1, 1 / 3, 1e-300, 1.7976931348623157e308, -0.0, 5e-324, None, math.inf, -math.inf, 123456789.12345679, 1.0, 2.0, 3.0, 4.0]))]
    options = {"header": True, "escape": '"', "nullValue": "", "emptyValue": '""', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    spark.createDataFrame(rows, SCHEMA).write.options(**options).csv(str(tmp_path / "d"))
    assert sorted(map(tuple, read_deliveries(spark, [str(tmp_path / "d")], SCHEMA).collect()), key=lambda r: r[1]) == rows


def test_a_wrong_number_fails(spark, tmp_path):
    (tmp_path / "a.csv").write_text("code,year\nx,many\n")
    with pytest.warns(UserWarning), pytest.raises(Exception, match="many"):
        read_deliveries(spark, [str(tmp_path / "a.csv")], SCHEMA).collect()


def test_no_deliveries_give_an_empty_panel(spark):
    assert clean_panel(read_deliveries(spark, [], SCHEMA), ["code", "year"], ["rate"]).collect() == []
