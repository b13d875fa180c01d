"""Building a panel (entity x period) from raw sources, and time-series columns on it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwise.functions.scalar import DERIVED_EXPRESSIONS, derived_inputs


def clean_panel(raw: DataFrame, keys: Sequence[str], doubles: Sequence[str]) -> DataFrame:
    """Non-finite doubles to NULL, exact repeats once, and one row per key enforced.

    Rows are grouped by key in a single shuffle; a key whose rows differ after
    cleaning fails the query rather than silently picking one.
    """
    from panelwise.functions.scalar import finite

    doubles = set(doubles)
    cols = raw.columns
    cleaned = raw.select(*[finite(c).alias(c) if c in doubles else F.col(c) for c in cols])
    others = [c for c in cols if c not in keys]
    grouped = cleaned.groupBy(*keys).agg(F.collect_set(F.struct(*others)).alias("_v"))
    one = F.when(F.size("_v") == 1, F.col("_v")[0]).otherwise(F.raise_error(F.concat(
        F.lit("more than one distinct row for key "), F.to_json(F.struct(*keys)))))
    return grouped.select(*keys, one.alias("_r")).select(
        *[F.col(c) if c in keys else F.col(f"_r.{c}").alias(c) for c in cols])


def add_lags(df: DataFrame, cols: Sequence[str], entity: str, period: str,
             suffix: str = "_lag1") -> DataFrame:
    """Previous-period value per entity; NULL in the first period or after a gap.

    One window partitioned by entity: each partition holds one entity's short
    series, so no task sees more than one entity's history.
    """
    w = Window.partitionBy(entity).orderBy(period)
    prev_is_adjacent = F.lag(period).over(w) == F.col(period) - 1
    return df.select("*", *[F.when(prev_is_adjacent, F.lag(c).over(w)).alias(f"{c}{suffix}")
                            for c in cols])


def add_growth(df: DataFrame, cols: Sequence[str], entity: str, period: str,
               names: Sequence[str]) -> DataFrame:
    """x / x(previous period) - 1 per entity; NULL after a gap, on NULLs or a zero base."""
    w = Window.partitionBy(entity).orderBy(period)
    adjacent = F.lag(period).over(w) == F.col(period) - 1
    return df.select("*", *[
        F.when(adjacent, F.try_divide(F.col(c), F.lag(c).over(w)) - 1).alias(name)
        for c, name in zip(cols, names)])


def add_derived(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """The composite model features, computed row by row; without ``names`` all that the table's columns allow."""
    if names is None:
        names = [n for n in DERIVED_EXPRESSIONS if set(df.columns).issuperset(derived_inputs(n))]
    return df.select("*", *[DERIVED_EXPRESSIONS[n]().alias(n) for n in names])


def group_codes(df: DataFrame, group: str, name: str) -> DataFrame:
    """0-based code of each distinct non-NULL group value in code-point order.

    The distinct groups are few; they are ranked after aggregation.
    """
    distinct = df.select(group).where(F.col(group).isNotNull()).distinct()
    return distinct.select(group, (F.row_number().over(Window.orderBy(group)) - 1)
                           .cast("int").alias(name))


def add_identifiers(df: DataFrame, group: str, period: str, flagged: Sequence[int],
                    code_name: str, flag_name: str) -> DataFrame:
    codes = group_codes(df, group, code_name)
    out = df.drop(code_name) if code_name in df.columns else df
    out = out.drop(flag_name) if flag_name in out.columns else out
    return out.join(codes, group, "left").withColumn(
        flag_name, F.col(period).isin(list(flagged)).cast("int"))


def weighted_rollup(df: DataFrame, by: Sequence[str], cols: Sequence[str],
                    weight: str) -> DataFrame:
    """Weight-averaged measures per group; a missing value's weight is left out.

    sum(w*x) / sum(w) over rows where both are present; NULL if that weight is 0.
    """
    aggs = [F.sum(weight).alias(weight)]
    for c in cols:
        both = F.col(c).isNotNull() & F.col(weight).isNotNull()
        aggs.append(F.try_divide(F.sum(F.when(both, F.col(weight) * F.col(c))),
                                 F.sum(F.when(both, F.col(weight)))).alias(c))
    return df.groupBy(*by).agg(*aggs)


def as_of_rollup(df: DataFrame, by: Sequence[str], cols: Sequence[str], weight: str,
                 known_from: str, known_until: str, moments: Sequence[int], moment: str, count: str) -> DataFrame:
    """Weight-averaged measures per group as they were known at each of some moments.

    A row counts from the moment ``known_from`` until a later one replaces it at ``known_until`` (NULL if none does). Rows that count over the same span are added up before
    they are repeated for the moments in it, so the work hardly grows with their number. ``count`` is the number of rows.
    """
    sums = {weight: F.col(weight)}
    for c in cols:
        sums |= {f"_of_{c}": F.col(weight) * F.col(c), f"_by_{c}": F.when(F.col(c).isNotNull(), F.col(weight))}
    spans = df.groupBy(*by, known_from, known_until).agg(F.count(F.lit(1)).alias(count), *[F.sum(v).alias(n) for n, v in sums.items()])
    inside = F.filter(F.array(*map(F.lit, moments)).cast("array<int>"), lambda m: (m >= F.col(known_from)) & (
        F.col(known_until).isNull() | (m < F.col(known_until))))
    known = spans.withColumn(moment, F.explode(inside)).groupBy(moment, *by).agg(
        F.sum(count).alias(count), *[F.sum(n).alias(n) for n in sums])
    return known.select(moment, *by, count, weight, *[F.try_divide(f"_of_{c}", f"_by_{c}").alias(c) for c in cols])


def event_counts(events: DataFrame, exposure: DataFrame, keys: Sequence[str],
                 counts: dict[str, Column]) -> DataFrame:
    """Events per exposure row; exposure rows with no event get zero.

    Events are aggregated map-side first, so a hot key ships one partial count
    per partition; only then is the small count table joined to the exposure.
    """
    keys = list(keys)
    agg = events.groupBy(*keys).agg(*[F.count_if(cond).alias(name) if cond is not None
                                      else F.count(F.lit(1)).alias(name)
                                      for name, cond in counts.items()])
    out = exposure.select(*keys).distinct().join(agg, keys, "left")
    return out.select(*keys, *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n)
                               for n in counts])
