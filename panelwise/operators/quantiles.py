"""Exact, linearly interpolated quantiles that never hold a whole group in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which fails when one group holds a third of a huge table.
This operator selects the exact order statistics in bounded steps:

1. per group, the count n and an approximate bracket [lo, hi] around each
   target rank from ``percentile_approx`` (a bounded sketch, merged map-side);
2. per group, the number of values below lo and the distinct values inside
   [lo, hi] with their counts (again merged map-side, spread over tasks by
   value);
3. the bracket is cut into ``buckets`` equal-width buckets; a running sum over
   the bucket counts (at most ``buckets`` + 1 rows per group and quantile)
   finds the bucket holding each target rank;
4. a running sum over the distinct values of those buckets only locates the
   exact ranks.

So no task sorts more than one bucket's values, about a ``buckets``-th of
the bracket, which itself is about 6 / ``accuracy`` of the group. The bracket
is wide enough for the sketch's rank-error guarantee; groups small enough to
fit comfortably take the whole range as bracket (one bucket). If a bracket
ever misses its rank the query fails loudly instead of returning a wrong
value. The result equals the interpolated quantile at position p*(n-1) of the
sorted values, so the median of an even count is the mean of the two middle
values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000
BUCKETS = 4_096
MAX_SORTED = 2_000_000
_INF = float("inf")


def _within(rank: str, start: str, stop: F.Column) -> F.Column:
    """The 0-based ``rank`` falls in the run of positions [start, stop)."""
    return (F.col(start) <= F.col(rank)) & (F.col(rank) < stop)


def _rank(counted: DataFrame, keys: list[str]) -> DataFrame:
    """Running count over a whole bracket per (group, quantile), below-bracket values first."""
    w = Window.partitionBy(*keys).orderBy(F.col("_val").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return counted.withColumn("_cum", F.sum("count").over(w)).withColumn(
        "_before", F.col("_cum") - F.col("count"))


def _rank_by_bucket(counted: DataFrame, bounds: DataFrame, keys: list[str], buckets: int) -> DataFrame:
    """Running count inside the buckets that hold a target rank, offset by earlier buckets."""
    lo, hi = F.col("_lo"), F.col("_hi")
    one_bucket = (lo == F.lit(-_INF)) | (hi == F.lit(_INF)) | (hi <= lo)
    bucket = F.when(F.col("_val").isNull(), F.lit(-1)).when(one_bucket, F.lit(0)).otherwise(
        F.least(F.floor((F.col("_val") - lo) / (hi - lo) * F.lit(buckets)), F.lit(buckets - 1))
    ).cast("int")
    bucketed = counted.join(bounds.select(*keys, "_lo", "_hi"), keys).select(
        *keys, "_val", "count", bucket.alias("_bk"))

    # Running count before each bucket: at most buckets + 1 rows per (group, quantile).
    per_bucket = bucketed.groupBy(*keys, "_bk").agg(F.sum("count").alias("_bc"))
    wb = Window.partitionBy(*keys).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_bb", F.coalesce(F.sum("_bc").over(wb), F.lit(0)))
    targets = per_bucket.join(bounds.select(*keys, "_klo", "_khi"), keys).where(
        (F.col("_bk") >= 0) & (_within("_klo", "_bb", F.col("_bb") + F.col("_bc"))
                               | _within("_khi", "_bb", F.col("_bb") + F.col("_bc")))).select(
        *keys, "_bk", "_bb")

    # Exact ranks inside the target buckets only.
    wv = Window.partitionBy(*keys, "_bk").orderBy("_val").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = bucketed.join(targets, keys + ["_bk"]).withColumn(
        "_cum", F.col("_bb") + F.sum("count").over(wv)).withColumn("_before", F.col("_cum") - F.col("count"))
    return ranked


def exact_quantiles(df: DataFrame, value: str, by: Sequence[str], probs: Sequence[float],
                    names: Sequence[str] | None = None, count_name: str | None = "n",
                    accuracy: int = ACCURACY, buckets: int = BUCKETS,
                    max_sorted: int = MAX_SORTED) -> DataFrame:
    """One row per group of ``by`` with the exact quantile of ``value`` at each prob.

    NULL values are ignored; groups without any value are absent. The bucket
    step runs only when the largest group's bracket could exceed ``max_sorted``
    values; below that one task ranks a whole bracket, which is then bounded.
    """
    by = list(by)
    probs = [float(p) for p in probs]
    names = list(names or [f"q{i}" for i in range(len(probs))])
    margin = 3.0 / accuracy
    small = 2 * accuracy

    base = df.select(*by, F.col(value).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v"))

    bracket_probs = []
    for p in probs:
        bracket_probs += [max(0.0, p - margin), min(1.0, p + margin)]
    sketch = base.groupBy(*by).agg(
        F.count("_v").alias("_n"),
        F.percentile_approx("_v", bracket_probs, accuracy).alias("_b"))
    # One row per (group, quantile): the bracket and the two ranks to find.
    per_q = []
    for i, p in enumerate(probs):
        pos = F.lit(p) * (F.col("_n") - 1)
        per_q.append(F.struct(
            F.lit(i).alias("_i"),
            F.when(F.col("_n") <= small, F.lit(-_INF)).otherwise(F.col("_b")[2 * i]).alias("_lo"),
            F.when(F.col("_n") <= small, F.lit(_INF)).otherwise(F.col("_b")[2 * i + 1]).alias("_hi"),
            F.floor(pos).cast("long").alias("_klo"),
            F.ceil(pos).cast("long").alias("_khi")))
    # The sketch table has one row per group and quantile; it is kept so that the
    # size check below and the plan that follows read it once.
    bounds = sketch.select(*by, "_n", F.inline(F.array(*per_q))).persist()
    keys = by + ["_i"]
    largest = bounds.agg(F.max("_n")).first()[0] or 0
    widest = largest if largest <= small else 2 * margin * largest

    # Each value contributes, per quantile, to the "below" count (value NULL) or as
    # itself when inside the bracket; values above the bracket drop out.
    joined = base.join(bounds.select(*keys, "_lo", "_hi"), by)
    tagged = joined.where(F.col("_v") <= F.col("_hi")).select(
        *keys, F.when(F.col("_v") >= F.col("_lo"), F.col("_v")).alias("_val"))
    counted = tagged.groupBy(*keys, "_val").count()

    if widest <= max_sorted:
        ranked = _rank(counted, keys)
    else:
        ranked = _rank_by_bucket(counted, bounds, keys, buckets)
    ranked = ranked.join(bounds.select(*keys, "_klo", "_khi"), keys)
    pick = []
    for i in range(len(probs)):
        here = F.col("_i") == i
        pick += [F.max(F.when(here & _within("_klo", "_before", F.col("_cum")), F.col("_val"))).alias(f"_a{i}"),
                 F.max(F.when(here & _within("_khi", "_before", F.col("_cum")), F.col("_val"))).alias(f"_z{i}")]
    found = ranked.groupBy(*by).agg(*pick)
    # Every group once (its first quantile's row), so a group whose ranks were all
    # missed still reaches the check below instead of vanishing.
    groups = bounds.where(F.col("_i") == 0).select(*by, "_n")
    picked = groups.join(found, by, "left")

    # A quantile whose bracket missed its rank fails the query.
    out = [F.col(c) for c in by]
    if count_name:
        out.append(F.col("_n").alias(count_name))
    for i, (p, name) in enumerate(zip(probs, names)):
        pos = F.lit(p) * (F.col("_n") - 1)
        frac = pos - F.floor(pos)
        a, z = F.col(f"_a{i}"), F.col(f"_z{i}")
        val = F.when(a.isNull() | z.isNull(), F.raise_error(F.lit(
            "quantile bracket missed its rank; raise the accuracy"))).otherwise(
            F.when(frac == 0, a).otherwise(a + (z - a) * frac))
        out.append(val.cast("double").alias(name))
    return picked.select(*out)


def exact_median(df: DataFrame, value: str, by: Sequence[str], name: str = "median",
                 count_name: str | None = "n") -> DataFrame:
    """Exact median per group (mean of the two middle values for an even count)."""
    return exact_quantiles(df, value, by, [0.5], [name], count_name)


def exact_medians_wide(df: DataFrame, columns: Sequence[str], by: Sequence[str],
                       count_name: str | None = None) -> DataFrame:
    """Exact median of several columns per group, returned as one column each.

    The columns are unpivoted into (column, value) rows so that one quantile job
    serves all of them; the result is pivoted back with a fixed column list.
    """
    by = list(by)
    if by:
        long = df.unpivot(by, list(columns), "_column", "_value")
    else:
        long = df.withColumn("_all", F.lit(0)).unpivot(["_all"], list(columns), "_column", "_value")
    keys = by if by else ["_all"]
    med = exact_median(long, "_value", keys + ["_column"], "_median", None)
    wide = med.groupBy(*keys).agg(*[
        F.max(F.when(F.col("_column") == c, F.col("_median"))).alias(c) for c in columns])
    if not by:
        wide = wide.drop("_all")
    return wide
