"""From raw documents to training sequences, one written table after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm import decontamination, line_dedup, packing, quality_rules, simhash_dedup
from panelwise.llm.tables import keep, leave_out, read, tell_apart


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; null and empty texts don't, and repeated rows are judged one by one."""
    return quality_rules.drop_rejected(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long lines that many of them repeat; null texts stay null."""
    left = line_dedup.drop_repeated_lines(docs)
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("lines_dropped") > 0, F.length("text")).otherwise(
            F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates; all texts without a word are one group."""
    return simhash_dedup.drop_near_duplicates(docs)


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages; null and empty texts have none and stay."""
    rows, row = tell_apart(docs)
    found = decontamination.find_passages(rows, read(spark, sf_dir, "benchmark"), id_col=row)
    return leave_out(rows, found.filter("contaminated"), row)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences; null texts give their end token alone."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table documents; each result is written before the next stage reads it."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name)
    return docs
