"""Quality rules for documents as a short-circuit cascade.

Every rule is a SQL condition on a text and its measures. A bounded sample tells how long each
rule takes and how many documents it rejects; rules then run in order of
rejections per second, and a document leaves at its first failed rule. The
order changes the speed only, never the verdict.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwise.llm.tables import keep

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """``fails`` is a SQL condition that is true for documents to reject."""

    name: str
    fails: str


#: Thresholds in the range that published web-corpus filters use.
RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words"),
    Rule("word_length", "word_chars not between 3 * n_words and 12 * n_words"),
    Rule("repeated_lines", "dup_line_chars > 0.3 * line_chars"),
    Rule("shouting", r"regexp_count(text, r'\p{Lu}') > 0.5 * word_chars"),
    Rule("exclamations", "regexp_count(text, '!') > 0.5 * n_words"),
    Rule("few_letters", r"regexp_count(text, r'[\p{L}\p{M}]+') < 0.7 * n_words"),
)


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text column by ``text`` (never null) and add its measures.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines``
    (lines with a word), ``n_dup_lines`` (such lines equal to an earlier one),
    ``line_chars`` and ``dup_line_chars`` (code points in either) and ``n_repeat_words`` (words inside three-word windows that occur twice or more).

    Repeated windows are found by sorting one long per window: the low bits hold
    its position and the high bits its hash, so equal windows become neighbours.
    """
    blank = F.lit(BLANKS)
    base = docs.withColumn("text", F.coalesce(F.col(text_col), F.lit("")))
    base = base.withColumn("_bare", F.btrim("text", blank))
    words = base.withColumns({
        "_words": F.when(F.col("_bare") == "", F.array().cast("array<string>")).otherwise(
            F.split("_bare", "[ \\t-\\r]+")),
        "_lines": F.filter(F.split("text", "\n"), lambda line: F.btrim(line, blank) != ""),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOLS)).cast("long"),
    }).drop("_bare")
    windows = words.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "line_chars": F.length(F.array_join("_lines", "")).cast("long"),
        "dup_line_chars": (F.length(F.array_join("_lines", "")) - F.length(F.array_join(F.array_distinct("_lines"), ""))).cast("long"),
        "_bits": F.length(F.bin(F.size("_words"))),
        "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
    }).drop("_words", "_lines")
    windows = windows.withColumn("_hashes", F.when(F.col("n_words") < 3, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.size("_hashes") - 3), lambda i: F.xxhash64(
            F.get("_hashes", i), F.get("_hashes", i + 1), F.get("_hashes", i + 2)))))
    repeats = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    ordered = windows.withColumn("_sorted", F.when(repeats, F.sort_array(F.transform(
        "_hashes", lambda h, i: F.call_function("shiftleft", h, F.col("_bits")).bitwiseOR(i.cast("long"))))).otherwise(
        F.array().cast("array<bigint>")))

    def position(x: Column) -> Column:
        return (x - F.call_function("shiftleft", F.call_function("shiftright", x, F.col("_bits")),
                                    F.col("_bits"))).cast("int")

    def same(x: Column, y: Column) -> Column:
        alike = F.call_function("shiftright", x, F.col("_bits")) == F.call_function("shiftright", y, F.col("_bits"))
        return F.coalesce(alike & (F.get("_hashes", position(x)) == F.get("_hashes", position(y))), F.lit(False))

    starts = ordered.withColumn("_starts", F.sort_array(F.transform(
        F.filter("_sorted", lambda x, i: same(x, F.get("_sorted", i - 1)) | same(x, F.get("_sorted", i + 1))),
        position))).drop("_hashes", "_sorted", "_bits")
    new = F.transform("_starts", lambda p, i: F.least(
        F.lit(3), F.coalesce(p - F.get("_starts", i - 1), F.lit(3))).cast("long"))
    return starts.withColumn("n_repeat_words", F.aggregate(new, F.lit(0).cast("long"), lambda a, b: a + b)).drop(
        "_starts")


def order_rules(measured: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = 2_000) -> list[Rule]:
    """Rules by rejected documents per second of work, estimated on ``sample_rows`` rows."""
    sample = measured.limit(sample_rows).persist()
    try:
        sample.count()
        gain = {}
        for rule in rules:
            start = time.perf_counter()
            rejected = sample.agg(F.count_if(F.expr(rule.fails))).first()[0]
            gain[rule.name] = rejected / (time.perf_counter() - start)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda r: -gain[r.name])


def _judged(docs: DataFrame, rules: tuple[Rule, ...], min_words: int, max_repeat_percent: int, sample_rows: int) -> DataFrame:
    """The measures and verdict of each text, in the column ``text``, beside the other columns."""
    measured = text_measures(docs)
    measured = measured.withColumn("base_failed", (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    verdict = F.when(F.col("base_failed"), False)
    for rule in order_rules(measured, rules, sample_rows):
        verdict = verdict.when(F.expr(rule.fails), False)
    return measured.withColumn("kept", verdict.otherwise(True))


def judge_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = 50,
                    max_repeat_percent: int = 50, sample_rows: int = 2_000, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Measures, ``base_failed`` and ``kept`` for every document.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them in repeated windows. Other documents are kept
    if they pass every rule. Null and empty texts have no words and fail; each
    repeated row is judged by itself; other columns are ignored; an empty table
    gives an empty result.
    """
    judged = _judged(docs.select(F.col(id_col), F.col(text_col).alias("text")), rules, min_words, max_repeat_percent, sample_rows)
    # written once, so that a filter on a verdict does not repeat the measuring inside it
    return keep(judged.select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"),
        "verdicts")


def drop_rejected(docs: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = 50, max_repeat_percent: int = 50,
                  sample_rows: int = 2_000, text_col: str = "text") -> DataFrame:
    """The documents that ``judge_documents`` keeps, columns unchanged, in one pass over them."""
    rows = docs.select(F.struct(*(f"`{c}`" for c in docs.columns)).alias("document"), F.col(text_col).alias("text"))
    judged = _judged(rows, rules, min_words, max_repeat_percent, sample_rows)
    # a filter can't move below a running number, where it would repeat the measuring inside it
    numbered = judged.select("document", "kept", F.monotonically_increasing_id().alias("number"))
    return numbered.filter(F.col("kept") & (F.col("number") >= 0)).select("document.*")
