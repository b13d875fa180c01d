"""Projections, filters, keyed joins, ranking and set operations over panels."""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwise.functions.scalar import finite


def select_available(df: DataFrame, cols: Sequence[str], exclude: Sequence[str] = ()) -> DataFrame:
    """Requested columns that exist, in order, once each; warns about absent ones."""
    present = set(df.columns)
    missing = [c for c in cols if c not in present]
    if missing:
        warnings.warn(f"columns not in the table: {missing}", stacklevel=2)
    keep = [c for c in dict.fromkeys(cols) if c in present and c not in set(exclude)]
    return df.select(*keep)


def slice_panel(df: DataFrame, period: str = "year", group: str | None = None,
                group_value: str | None = None, start: int | None = None,
                end: int | None = None) -> DataFrame:
    """Equality filter on the group and an inclusive range on the period."""
    cond = F.lit(True)
    if group is not None and group_value is not None:
        cond = cond & (F.col(group) == group_value)
    if start is not None:
        cond = cond & (F.col(period) >= start)
    if end is not None:
        cond = cond & (F.col(period) <= end)
    return df.where(cond)


def drop_missing(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    return df.na.drop(subset=list(subset))


def nonfinite_to_null(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """NaN and infinities become NULL in the given (default: all double) columns."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")]
    cols = set(cols)
    return df.select(*[finite(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def temporal_split(df: DataFrame, target: str, period: str = "year", train_end: int = 2019,
                   validation_period: int = 2020, name: str = "split") -> DataFrame:
    """Drop rows without a target and label train (<= train_end), validation, test."""
    return df.where(F.col(target).isNotNull()).withColumn(
        name,
        F.when(F.col(period) <= train_end, F.lit("train"))
        .when(F.col(period) == validation_period, F.lit("validation"))
        .otherwise(F.lit("test")))


def attach_labels(df: DataFrame, lookup: DataFrame, on: str | Sequence[str],
                  label: str, default: str | None = None) -> DataFrame:
    """Left join a small lookup; unmatched rows get ``default``.

    The lookup is joined without a hint: adaptive execution broadcasts it when
    its measured size is under the broadcast threshold and shuffles otherwise.
    """
    out = df.join(lookup, on, "left")
    if default is not None:
        out = out.withColumn(label, F.coalesce(F.col(label), F.lit(default)))
    return out


def top_k_per_group(df: DataFrame, group: str | Sequence[str], order: Sequence[Column],
                    k: int, rank_name: str = "rank") -> DataFrame:
    """Highest k rows per group with a row_number rank (ties broken by ``order``).

    Spark plans this as a per-partition group limit before the shuffle, so a
    hot group sends at most k rows per input partition.
    """
    group = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def add_rank(df: DataFrame, order: Sequence[Column], by: Sequence[str] = (),
             name: str = "rank") -> DataFrame:
    """Ordinal rank with no shared ranks. Without ``by`` use only on aggregated tables."""
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def last_observation(df: DataFrame, group: str, period: str, value: str,
                     period_name: str = "last_period") -> DataFrame:
    """Each group's value at its latest period with a value (map-side aggregated)."""
    rows = df.where(F.col(value).isNotNull())
    return rows.groupBy(group).agg(F.max(period).alias(period_name),
                                   F.max_by(value, period).alias(value))


def top_k(df: DataFrame, order: Sequence[Column], k: int | None = None) -> DataFrame:
    out = df.orderBy(*order)
    return out.limit(k) if k else out


def best_row(df: DataFrame, metric: str, tie_break: str) -> DataFrame:
    return df.orderBy(F.col(metric).desc_nulls_last(), F.col(tie_break)).limit(1)


def combine_splits(*frames: DataFrame) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def features_in_any(*tops: DataFrame, col: str = "feature") -> DataFrame:
    return combine_splits(*[t.select(col) for t in tops]).distinct()


def features_in_both(a: DataFrame, b: DataFrame, col: str = "feature") -> DataFrame:
    return a.select(col).join(b.select(col), col, "left_semi").distinct()


def features_only_in(a: DataFrame, b: DataFrame, col: str = "feature") -> DataFrame:
    return a.select(col).join(b.select(col), col, "left_anti").distinct()


def pivot_periods(df: DataFrame, group: str, period: str, value: str,
                  periods: Sequence[int], prefix: str = "y") -> DataFrame:
    """Long to wide with a fixed period list; a repeated (group, period) is an error."""
    wide = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct(period).alias("_periods"),
        *[F.max(F.when(F.col(period) == p, F.col(value))).alias(f"{prefix}{p}") for p in periods])
    guard = F.when(F.col("_rows") != F.col("_periods"),
                   F.raise_error(F.lit("pivot_periods: repeated (group, period) key")))
    return wide.select(group, *[F.coalesce(guard, F.col(f"{prefix}{p}")).alias(f"{prefix}{p}")
                                for p in periods])
