"""Aggregate expressions whose edge cases follow the study, not Spark's defaults."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(y: str, x: str) -> Column:
    """Pearson r over rows where both are non-NULL; NULL for n < 2 or zero variance.

    Built from ``regr_sxx/syy/sxy`` (numerically stable co-moments) so that a
    constant column gives NULL instead of a division error.
    """
    n = F.regr_count(y, x)
    sxx, syy, sxy = F.regr_sxx(y, x), F.regr_syy(y, x), F.regr_sxy(y, x)
    return F.when((n < 2) | (sxx == 0) | (syy == 0), F.lit(None).cast("double")).otherwise(
        sxy / F.sqrt(sxx * syy))


def ols_slope(y: str, x: str) -> Column:
    """Least-squares slope of y on x; NULL when x has zero variance."""
    sxx = F.regr_sxx(y, x)
    return F.when(sxx == 0, F.lit(None).cast("double")).otherwise(F.regr_sxy(y, x) / sxx)


def ols_intercept(y: str, x: str) -> Column:
    sxx = F.regr_sxx(y, x)
    return F.when(sxx == 0, F.lit(None).cast("double")).otherwise(
        F.regr_avgy(y, x) - F.regr_sxy(y, x) / sxx * F.regr_avgx(y, x))


def skewness_g1(c: str) -> Column:
    """Biased skewness m3 / m2^1.5; NULL for fewer than 3 values or zero spread."""
    n = F.count(c)
    return F.when((n < 3) | (F.var_pop(c) == 0), F.lit(None).cast("double")).otherwise(
        F.skewness(c))


def adjust_skewness(g1: Column, n: Column) -> Column:
    """Sample-adjusted skewness g1 * sqrt(n(n-1)) / (n-2)."""
    return F.when(n < 3, F.lit(None).cast("double")).otherwise(
        g1 * F.sqrt(n * (n - 1)) / (n - 2))
