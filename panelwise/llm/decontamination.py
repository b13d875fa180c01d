"""Finding benchmark passages in documents by a prefix-filtered set join.

A window is ``window`` consecutive words of a benchmark item, or the whole item if
it has fewer. A document that contains a window contains its rarest word, so that
word is the only one to join on: word frequencies over all documents order the
words of a window, the rarest one proposes a start in the document, length and
position bounds discard starts that cannot hold the window, and the words at the
remaining starts are compared with it.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwise.llm.tables import keep

#: Everything in ASCII that is neither a digit nor a lower-case letter, after lower-casing.
SEPARATORS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"


def words_of(text: Column) -> Column:
    """Words of a text with A-Z lower-cased; other letters keep their case."""
    text = F.coalesce(text, F.lit(""))
    lower = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.split(F.regexp_replace(lower, "^" + SEPARATORS + "|" + SEPARATORS + r"\z", ""), SEPARATORS)


def _with_words(df: DataFrame, text_col: str, *columns: Column) -> DataFrame:
    found = df.select(*columns, words_of(F.col(text_col)).alias("_words"))
    return found.withColumn("_words", F.when(F.get("_words", F.lit(0)) == "", F.array().cast("array<string>")).otherwise(
        F.col("_words")))


def item_windows(benchmark: DataFrame, window: int = 13, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The distinct windows of every item: ``item_id`` (string) and ``window`` (its words)."""
    items = _with_words(benchmark, text_col, F.col(id_col).cast("string").alias("item_id")).filter(F.size("_words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("_words") - window + 1, F.lit(1)))
    return items.select("item_id", "_words", F.explode(starts).alias("_start")).select(
        "item_id", F.slice("_words", F.col("_start"), F.lit(window)).alias("window")).distinct()


def _parts(table: DataFrame, key: str, rows: int, most: int) -> list[DataFrame]:
    """The table in as many parts as keep each near ``most`` rows, so that each can be broadcast."""
    n = max(1, -(-rows // most))
    return [table.filter(F.pmod(F.xxhash64(key), F.lit(n)) == i) for i in range(n)] if n > 1 else [table]


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13, max_percent: int = 5,
                  broadcast_rows: int = 500_000, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Words of every document that lie inside a benchmark window.

    Returns for each document its id, ``n_words``, ``n_hit`` (words inside any
    occurrence), ``items`` (sorted ids, as strings, of the items with an occurrence)
    and ``contaminated`` (some word is hit, and at least ``max_percent`` percent are).

    A table of windows beyond ``broadcast_rows`` rows is joined in several parts of
    that size, one pass over the documents each. Null and empty texts have no words;
    items with a null id still count as hits but are not listed; repeated rows are
    judged one by one; other columns are ignored; an empty benchmark hits nothing.
    """
    # written with their numbers, which a repeated task could otherwise give to other windows
    windows = keep(item_windows(benchmark, window, item_col, item_text_col).withColumn("_key", F.monotonically_increasing_id()), "windows")
    vocabulary = keep(windows.select(F.explode("window").alias("word")).distinct(), "window-words")
    texts = _with_words(docs, text_col, F.monotonically_increasing_id().alias("_row"), F.col(id_col).alias("_id"))
    spoken = texts.select(F.explode("_words").alias("word"))
    seen = None
    for part in _parts(vocabulary, "word", vocabulary.count(), broadcast_rows):
        found = spoken.join(F.broadcast(part), "word").groupBy("word").agg(F.count("*").alias("n"))
        seen = found if seen is None else seen.unionByName(found)

    each = windows.select(
        "*", F.posexplode("window").alias("place", "word")).join(seen, "word")
    # a window with a word that no document has cannot occur: it has fewer counted words than words
    rarest = each.groupBy("_key").agg(
        F.first("item_id").alias("item_id"), F.first("window").alias("window"), F.count("*").alias("known"),
        F.min(F.struct("n", "word", "place")).alias("rare")).filter(F.col("known") == F.size("window"))
    probes = keep(rarest.select(F.col("rare.word").alias("word"), F.col("rare.place").alias("place"), "item_id", "window"), "probes")

    # every document also sends an end mark (no word is empty), which always joins and so keeps its row
    ended = texts.select("*", F.posexplode(F.concat("_words", F.array(F.lit("")))).alias("at", "word"))
    mark = docs.sparkSession.range(1).select(
        F.lit("").alias("word"), F.lit(0).alias("place"), F.lit(None).cast("string").alias("item_id"),
        F.lit(None).cast("array<string>").alias("window"))
    start = F.col("at") - F.col("place")
    fits = (start >= 0) & (start + F.size("window") <= F.size("_words"))
    hits = None
    for i, part in enumerate(_parts(probes, "word", probes.count(), broadcast_rows)):
        joined = ended.join(F.broadcast(part.unionByName(mark) if i == 0 else part), "word")
        joined = joined.filter((F.col("word") == "") | (
            fits & (F.slice("_words", start + 1, F.size("window")) == F.col("window"))))
        joined = joined.select("_row", "_id", "item_id", F.when(F.col("word") == "", F.col("at")).alias("n_words"),
                               F.when(F.col("word") != "", F.struct(start.alias("start"), F.size("window").alias("n"))).alias("hit"))
        hits = joined if hits is None else hits.unionByName(joined)
    gathered = hits.groupBy("_row").agg(
        F.first("_id", ignorenulls=True).alias("_id"), F.max("n_words").cast("long").alias("n_words"),
        F.collect_set("hit").alias("_hits"), F.array_sort(F.collect_set("item_id")).alias("items"))
    covered = F.array_distinct(F.flatten(F.transform(
        "_hits", lambda h: F.sequence(h["start"], h["start"] + h["n"] - 1))))
    counted = gathered.withColumn("n_hit", F.size(covered).cast("long"))
    return counted.select(F.col("_id").alias(id_col), "n_words", "n_hit", "items", (
        (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= max_percent * F.col("n_words"))).alias("contaminated"))
