"""Corpus jobs over a folder with the tables documents, labels and benchmark, one for each operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm import (decontamination, language_id, line_dedup, lm_score, packing, phrases, pseudonyms,
                           quality_rules, secrets, sharding, simhash_dedup, site_quality)
from panelwise.llm.tables import read


def id_class(classes: int) -> Column:
    """A fixed class of each document, for holding documents out."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(classes))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is good and not toxic, from its text and its source and language there."""
    return site_quality.rate_documents(
        read(spark, data_dir, "documents"), read(spark, data_dir, "labels"), host=F.col("source"), path=F.col("lang"),
        good=(F.col("quality") == 1) & (F.col("toxic") == 0))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without long lines that many documents repeat."""
    left = line_dedup.drop_repeated_lines(read(spark, data_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", F.col("lines_before").alias("n_lines"), F.col("lines_dropped").alias("n_dropped"),
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible shuffle of all documents into 24 shards of equal row counts."""
    placed = sharding.shard_documents(read(spark, data_dir, "documents"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    pieces = packing.pack_documents(read(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures and the verdict of the quality rules for each document."""
    return quality_rules.judge_documents(read(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    groups = simhash_dedup.near_duplicates(read(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    found = decontamination.find_passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of each document, learned from nine tenths of them."""
    return lm_score.score_documents(read(spark, data_dir, "documents"), held_out=id_class(10) == 0)


def pseudonymous_documents(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """All documents with personal numbers, dates and addresses replaced by linked pseudonyms.

    Whoever has the key can undo them. It comes from the caller or the session's setting
    ``spark.panelwise.pseudonymKey``. Without either, a random one is used and forgotten, so
    that pseudonyms are linked within this result alone.
    """
    key = key or spark.conf.get("spark.panelwise.pseudonymKey", None) or os.urandom(32).hex()
    return pseudonyms.pseudonymize_documents(read(spark, data_dir, "documents").select("doc_id", "text"), key)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    found = language_id.identify_languages(read(spark, data_dir, "documents"), training=id_class(4) != 2)
    return found.select("doc_id", (id_class(4) == 2).alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets of each known form every document has, and where all its secrets are."""
    found = secrets.find_secrets(read(spark, data_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words attract each other most."""
    return phrases.mine_phrases(read(spark, data_dir, "documents"))
