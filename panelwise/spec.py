"""Column roles of a panel (one row per entity and period) and the housing preset.

Operators take column names from arguments or a :class:`PanelSpec`; the
constants below describe the neighbourhood housing panel the study runs on.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class PanelSpec:
    entity: str = "nta_code"
    period: str = "year"
    group: str = "borough_name"
    target: str = "rent_burden_50plus_pct"
    name: str = "nta_name"
    group_code: str = "borough_code"
    keys: tuple[str, ...] = field(default=("nta_code", "year"))


HOUSING = PanelSpec()

TARGET = "rent_burden_50plus_pct"

# The panel's double columns, in table order.
PANEL_DOUBLES = [
    "rent_burden_50plus_pct", "rent_burden_30plus_pct", "median_hh_income",
    "renter_median_income", "income_gap", "renter_income_ratio", "income_growth_yoy",
    "median_hh_income_lag1", "renter_median_income_lag1", "median_gross_rent",
    "median_contract_rent", "rent_growth_yoy", "median_gross_rent_lag1",
    "rent_burden_30plus_pct_lag1", "unemployment_rate", "unemployment_rate_lag1",
    "renter_share", "homeownership_rate", "vacancy_rate", "vacancy_rate_lag1",
    "severe_crowding_rate", "transit_commute_rate", "gini_coefficient",
    "eviction_rate", "zillow_rent_index",
]

PANEL_COLUMNS = ["nta_code", "nta_name", "borough_name", "borough_code", "year",
                 "covid_year"] + PANEL_DOUBLES

# Composite features computed at run time from panel columns.
DERIVED_FEATURES = ["market_tightness", "rent_to_income_ratio",
                    "housing_burden_composite", "renter_vulnerability"]

# The 30 model inputs, in the study's order.
MODEL_FEATURES = [
    "median_hh_income", "renter_median_income", "renter_income_ratio",
    "income_gap", "income_growth_yoy",
    "median_hh_income_lag1", "renter_median_income_lag1",
    "median_gross_rent", "median_contract_rent", "rent_burden_30plus_pct",
    "rent_to_income_ratio", "rent_growth_yoy",
    "median_gross_rent_lag1", "rent_burden_30plus_pct_lag1",
    "unemployment_rate", "unemployment_rate_lag1", "housing_burden_composite",
    "renter_share", "homeownership_rate", "vacancy_rate",
    "severe_crowding_rate", "market_tightness",
    "vacancy_rate_lag1", "transit_commute_rate",
    "gini_coefficient", "eviction_rate",
    "renter_vulnerability",
    "borough_code", "year", "covid_year",
]

# Six source columns whose previous-year values are model inputs.
LAG_SOURCES = ["median_hh_income", "renter_median_income", "unemployment_rate",
               "rent_burden_30plus_pct", "vacancy_rate", "median_gross_rent"]

# Survey columns in dollars; negative values there are a "not available" sentinel.
DOLLAR_COLUMNS = ["median_hh_income", "renter_median_income", "median_gross_rent",
                  "median_contract_rent"]

# Canonical spelling of the four boroughs.
BOROUGHS = ["Bronx", "Brooklyn", "Manhattan", "Queens"]

FIRST_YEAR = 2012
LAST_YEAR = 2022
TRAIN_END = 2019
VALIDATION_YEAR = 2020
PANDEMIC_YEARS = (2020, 2021)
FORECAST_HORIZON = 3
SEED = 42
