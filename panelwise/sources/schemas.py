"""Explicit schemas of the input tables, so no scan infers types."""

from __future__ import annotations

from pyspark.sql import types as T

from panelwise.spec import PANEL_DOUBLES


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


D, S, I, L = T.DoubleType(), T.StringType(), T.IntegerType(), T.LongType()
TS, DT, B = T.TimestampType(), T.DateType(), T.BooleanType()

SURVEY_MEASURES = [
    "population", "households", "renter_households", "median_hh_income",
    "renter_median_income", "median_gross_rent", "median_contract_rent",
    "rent_burden_30plus_pct", "rent_burden_50plus_pct", "vacancy_rate",
    "unemployment_rate", "gini_coefficient", "severe_crowding_rate",
    "transit_commute_rate",
]

SCHEMAS: dict[str, T.StructType] = {
    "nta_panel": _struct(
        [("nta_code", S), ("nta_name", S), ("borough_name", S), ("borough_code", I),
         ("year", I), ("covid_year", I)] + [(c, D) for c in PANEL_DOUBLES]),
    "tract_survey": _struct(
        [("tract_id", S), ("year", I)] + [(c, D) for c in SURVEY_MEASURES]
        + [("released_at", TS)]),
    "tract_crosswalk": _struct(
        [("tract_id", S), ("nta_code", S), ("nta_name", S), ("borough_name", S)]),
    "eviction_filings": _struct(
        [("filing_id", L), ("nta_code", S), ("filed_at", TS), ("residential", B),
         ("filing_status", S), ("premises_address", S), ("ingested_at", TS)]),
    "rent_observations": _struct([("zip_code", S), ("observed_at", DT), ("zori", D)]),
    "borough_adjacency": _struct([("src", S), ("dst", S)]),
    "feature_groups": _struct([("feature", S), ("feature_group", S)]),
    "growth_scenario": _struct([("column_name", S), ("factor", D)]),
    "lag_pairs": _struct([("lag_column", S), ("source_column", S)]),
}
