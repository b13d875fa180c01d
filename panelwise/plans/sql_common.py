"""SQL fragments shared by the reference SQL of the jobs (DuckDB dialect)."""

from panelwise.spec import PANEL_COLUMNS, PANEL_DOUBLES

_CLEAN_COLS = ",\n  ".join(
    f"CASE WHEN NOT isfinite({c}) THEN NULL ELSE {c} END AS {c}" if c in PANEL_DOUBLES
    else c for c in PANEL_COLUMNS)

CLEAN_PANEL_CTE = f"clean AS (SELECT DISTINCT\n  {_CLEAN_COLS}\nFROM nta_panel)"

DERIVED_COLS = """
  1.0 / ((CASE WHEN vacancy_rate < 0.001 THEN 0.001 ELSE vacancy_rate END) + 0.005) AS market_tightness,
  median_gross_rent * 12.0 / (CASE WHEN renter_median_income < 1 THEN 1.0 ELSE renter_median_income END) AS rent_to_income_ratio,
  unemployment_rate + severe_crowding_rate AS housing_burden_composite,
  (1 - (CASE WHEN renter_income_ratio < 0 THEN 0.0 WHEN renter_income_ratio > 1 THEN 1.0 ELSE renter_income_ratio END)) * 0.5
    + unemployment_rate * 0.3 + severe_crowding_rate * 0.2 AS renter_vulnerability"""

SPLIT_CTE = f"""split AS (SELECT *, {DERIVED_COLS},
  CASE WHEN year <= 2019 THEN 'train' WHEN year = 2020 THEN 'validation' ELSE 'test' END AS split
FROM clean WHERE rent_burden_50plus_pct IS NOT NULL)"""
