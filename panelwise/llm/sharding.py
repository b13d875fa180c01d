"""Reproducible global shuffle of a table into shards of equal row counts.

Rows are numbered in key order. A Feistel network permutes the row numbers, so
the place of a row follows from its number, the row count and the seed alone:
``shard = place % shards`` and ``slot = place // shards``. Both directions can be
computed for single rows without moving the table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwise.llm.tables import keep

ROUNDS = 8


def _halves(n: int) -> tuple[int, int]:
    """Two factors whose product is at least n and exceeds it by less than the first."""
    left = max(1, math.isqrt(max(n, 1) - 1) + 1)
    return left, -(-max(n, 1) // left)


def _permuted(x: Column, n: int, seed: int, inverse: bool = False) -> Column:
    """One pass of the Feistel network over 0 .. left * right - 1."""
    left, right = _halves(n)

    def moved(i: Column, half: Column, by: Column, size: int) -> Column:
        step = F.pmod(F.xxhash64(F.lit(seed), i, by), F.lit(size))
        return F.pmod(half - step if inverse else half + step, F.lit(size))

    def turn(state: Column, i: Column) -> Column:
        l, r = state["l"], state["r"]
        return F.struct(F.when(i % 2 == 0, moved(i, l, r, left)).otherwise(l).alias("l"),
                        F.when(i % 2 == 1, moved(i, r, l, right)).otherwise(r).alias("r"))

    turns = F.sequence(F.lit(ROUNDS - 1), F.lit(0)) if inverse else F.sequence(F.lit(0), F.lit(ROUNDS - 1))
    start = F.struct(F.call_function("div", x, F.lit(right)).alias("l"), F.pmod(x, F.lit(right)).cast("long").alias("r"))
    return F.aggregate(turns, start, turn, lambda state: state["l"] * right + state["r"])


def _walk_length(spark: SparkSession, n: int, seed: int, inverse: bool) -> int:
    """Steps after which every walk that leaves 0 .. n - 1 is back.

    Walks can only pass through the fewer than sqrt(n) + 1 numbers outside, so
    following those gives the exact length. Each step brings some of them back, until
    only closed circles are left, which no walk from inside can enter.
    """
    left, right = _halves(n)
    outside, steps = spark.range(n, left * right).withColumnRenamed("id", "_p"), 0
    count = left * right - n
    while count:
        outside = outside.select(_permuted(F.col("_p"), n, seed, inverse).alias("_p")).filter(F.col("_p") >= n)
        before, count = count, outside.count()
        if count == before:
            break
        steps += 1
    return steps


def permute(df: DataFrame, column: str, n: int, seed: int, inverse: bool = False) -> DataFrame:
    """Replace row numbers 0 .. n - 1 in ``column`` by their places, or back if ``inverse``.

    Places of n and more are sent through the network again until they fall
    below n (cycle walking), which keeps the mapping one to one.
    """
    place = _permuted(F.col(column), n, seed, inverse)
    if steps := _walk_length(df.sparkSession, n, seed, inverse):
        place = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), place, lambda p, _: F.when(p < n, p).otherwise(
            _permuted(p, n, seed, inverse)))
    return df.withColumn(column, place)


def number_rows(df: DataFrame, order: list[str]) -> tuple[DataFrame, int]:
    """Add ``row``, the gapless position in the given order, and return the row count.

    The table is range-partitioned and each partition numbers its own rows after
    the rows of the partitions before it, so no task sees the whole table. Fully
    equal rows are told apart by their place in the input.
    """
    columns = df.columns
    fixed = keep(df.withColumn("_tie", F.monotonically_increasing_id()), "rows")
    by = [F.col(c).asc_nulls_first() for c in order] + [F.col("_tie")]
    parts = keep(fixed.repartitionByRange(*by).withColumn("_part", F.spark_partition_id()), "ranges")
    counts = parts.groupBy("_part").agg(F.count("*").alias("_n"))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    before = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_part").orderBy(*by))
    # one row for each partition: bounded by the number of partitions
    rows = parts.withColumn("_place", place).join(F.broadcast(before), "_part")
    return rows.select(*columns, (F.col("_before") + F.col("_place") - 1).alias("row")), total


def shard_documents(docs: DataFrame, shards: int = 24, seed: int = 20_240_229,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Assign every document a shard and a slot in it; shard sizes differ by one row at most.

    Returns one row for each input row with the id, ``size`` (UTF-8 bytes of the
    text and 8 for the id), ``text_crc32``, ``shard`` and ``slot`` (0 to the
    shard's size, gapless). Null texts count as empty, null ids come first in the
    numbering, repeated rows get places of their own, other columns are ignored
    and an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    facts = docs.select(F.col(id_col), (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"))
    rows, n = number_rows(facts, [id_col, "text_crc32", "size"])
    placed = permute(rows, "row", n, seed)
    return placed.select(id_col, "size", "text_crc32", (F.col("row") % shards).cast("int").alias("shard"),
                         F.expr(f"row div {shards}").cast("long").alias("slot"))


def row_at(spark: SparkSession, shard: Column | int, slot: Column | int, n: int, shards: int = 24,
           seed: int = 20_240_229) -> int:
    """The row number (in id order) that lies at one slot of one shard."""
    at = spark.range(1).select(F.lit(int(slot) * shards + int(shard)).cast("long").alias("row"))
    return permute(at, "row", n, seed, inverse=True).first()["row"]
