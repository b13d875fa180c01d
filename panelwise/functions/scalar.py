"""Scalar column expressions used across the panel jobs.

All of them keep NULL as NULL and never divide by zero in ANSI mode.
"""

from __future__ import annotations

import inspect

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: str | Column) -> Column:
    """NaN, +inf and -inf become NULL; other values pass."""
    x = col(c)
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(INF)), F.lit(None).cast("double")).otherwise(x)


def clip(c: str | Column, lower: float | None = None, upper: float | None = None) -> Column:
    """Clamp to [lower, upper]; unlike ``greatest``/``least`` a NULL stays NULL."""
    x = col(c)
    out = x
    if lower is not None and upper is not None:
        out = F.when(x < lower, F.lit(lower)).when(x > upper, F.lit(upper)).otherwise(x)
    elif lower is not None:
        out = F.when(x < lower, F.lit(lower)).otherwise(x)
    elif upper is not None:
        out = F.when(x > upper, F.lit(upper)).otherwise(x)
    return out.cast("double")


def market_tightness(vacancy: str | Column = "vacancy_rate") -> Column:
    """Inverse vacancy: 1 / (max(vacancy, 0.001) + 0.005)."""
    return F.lit(1.0) / (clip(vacancy, lower=0.001) + F.lit(0.005))


def rent_to_income_ratio(rent: str | Column = "median_gross_rent",
                         income: str | Column = "renter_median_income") -> Column:
    """Yearly gross rent over renter income, with income floored at 1."""
    return col(rent) * F.lit(12.0) / clip(income, lower=1.0)


def housing_burden_composite(unemployment: str | Column = "unemployment_rate",
                             crowding: str | Column = "severe_crowding_rate") -> Column:
    return col(unemployment) + col(crowding)


def renter_vulnerability(ratio: str | Column = "renter_income_ratio",
                         unemployment: str | Column = "unemployment_rate",
                         crowding: str | Column = "severe_crowding_rate") -> Column:
    """Weighted index: low renter income ratio 0.5, unemployment 0.3, crowding 0.2."""
    return ((F.lit(1.0) - clip(ratio, 0.0, 1.0)) * F.lit(0.5)
            + col(unemployment) * F.lit(0.3) + col(crowding) * F.lit(0.2))


DERIVED_EXPRESSIONS = {
    "market_tightness": market_tightness,
    "rent_to_income_ratio": rent_to_income_ratio,
    "housing_burden_composite": housing_burden_composite,
    "renter_vulnerability": renter_vulnerability,
}


def derived_inputs(name: str) -> list[str]:
    """The panel columns that a composite feature is computed from."""
    return [p.default for p in inspect.signature(DERIVED_EXPRESSIONS[name]).parameters.values()]


def rank_label(rank: str | Column, name: str | Column | None = None) -> Column:
    """'#3', or 'Bronx(#3)' when a name is given."""
    tag = F.concat(F.lit("#"), col(rank).cast("string"))
    if name is None:
        return tag
    return F.concat(col(name), F.lit("("), tag, F.lit(")"))


def classify(c: str | Column, cuts: list[tuple[str, Column]], default: str) -> Column:
    """Threshold labels: the first (label, condition) that holds, else ``default``."""
    out = None
    for label, cond in cuts:
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def sign_label(c: str | Column) -> Column:
    """'+' when the value is at least zero, else '-'."""
    return F.when(col(c) >= 0, F.lit("+")).otherwise(F.lit("-"))


def round_half_up(c: str | Column, digits: int) -> Column:
    """Round half away from zero (``F.round``), the rounding of published tables."""
    return F.round(col(c), digits)
