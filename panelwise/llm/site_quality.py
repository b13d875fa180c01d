"""Document quality from a text classifier and what is known about a document's site.

A logistic regression over hashed words gives each document's own evidence.
Grouped sums of it give every host and every path on it a posterior mean that is
shrunk towards the level above, the more so the fewer documents there are; how
strongly follows from how much hosts and paths differ (empirical Bayes). A
document's final odds are its own, times how its path's odds, taken without the
document, differ from all.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwise.llm.tables import keep

TOKEN = re.compile(r"\w+|[^\w\s]+")
BUCKETS = 1 << 20


def tokens(text: str | None) -> set[str]:
    """The distinct words and runs of punctuation of a text, in lower case."""
    return set(TOKEN.findall((text or "").lower()))


def features(token: str) -> set[int]:
    """Hashes of a token and of its beginnings, which words of one stem share."""
    parts = [token, *(f"^{token[:n]}" for n in (4, 5, 6) if len(token) > n)]
    return {zlib.crc32(p.encode()) % BUCKETS for p in parts}


def fit_classifier(rows: np.ndarray, columns: np.ndarray, good: np.ndarray, rounds: int = 200, step: float = 0.2,
                   penalty: float = 3.0, min_docs: int = 8, min_odds: float = 1.0) -> tuple[dict[int, float], float]:
    """Weights and constant of a logistic regression over features that tell good from bad.

    ``rows`` and ``columns`` list the features of each document. Those in fewer than
    ``min_docs`` documents or with log odds below ``min_odds`` are left out. Bad
    documents weigh as much as all good ones, but three times as much as one at most.
    """
    bad = len(good) - good.sum()
    if not bad or not good.sum():
        return {}, 0.0 if not len(good) else 5.0 if good.all() else -5.0
    yes, no = np.bincount(columns, good[rows], BUCKETS), np.bincount(columns, 1 - good[rows], BUCKETS)
    odds = np.log((yes + 0.5) / (good.sum() + 1)) - np.log((no + 0.5) / (bad + 1))
    chosen = np.flatnonzero((yes + no >= min_docs) & (np.abs(odds) > min_odds))
    place = np.full(BUCKETS, -1)
    place[chosen] = np.arange(len(chosen))
    held = place[columns] >= 0
    rows, columns = rows[held], place[columns[held]]
    weigh = np.where(good > 0, 1.0, min(3.0, good.sum() / bad))
    weights, constant, past, past_constant = np.zeros(len(chosen)), 0.0, np.full(len(chosen), 1e-6), 1e-6
    for _ in range(rounds):
        total = np.bincount(rows, weights[columns], len(good)) + constant
        error = (1 / (1 + np.exp(-np.clip(total, -30, 30))) - good) * weigh
        slope = np.bincount(columns, error[rows], len(chosen)) + penalty * weights
        past += slope * slope
        past_constant += error.sum() ** 2
        weights -= step * slope / np.sqrt(past)
        constant -= step * error.sum() / np.sqrt(past_constant)
    return dict(zip(chosen.tolist(), weights.tolist())), float(constant)


def learn_quality(docs: DataFrame, labels: DataFrame, good: Column, max_docs: int, id_col: str,
                  text_col: str) -> tuple[dict[int, float], float]:
    """Fit on about ``max_docs`` labelled documents, chosen by a hash of the id."""
    known = labels.select(F.col(id_col), good.cast("double").alias("_good")).filter("_good is not null")
    share = min(1.0, max_docs / max(known.count(), 1))
    known = known.filter(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < 1_000_000 * share)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [sorted(set().union(*map(features, tokens(t.as_py())))) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own, pa.list_(pa.int32()))], names=["good", "own"])

    found = docs.select(id_col, text_col).join(known, id_col).select("_good", text_col).mapInArrow(
        hashed, "good double, own array<int>").toArrow()
    own = found.column("own").combine_chunks()
    sizes = own.value_lengths().to_numpy(zero_copy_only=False)
    return fit_classifier(np.repeat(np.arange(len(sizes)), sizes), own.flatten().to_numpy(), found.column("good").to_numpy())


def _shrunk(total: Column, n: Column, above: Column, strength: float) -> Column:
    return (total + strength * above) / (n + strength)


def _strength(groups: DataFrame, mean: Column) -> float:
    """How many documents the level above counts for: the spread within groups over that between them."""
    n, rate = F.col("n"), F.col("total") / F.col("n")
    within = F.sum(F.col("squares") - n * rate * rate) / F.greatest(F.sum(n - 1), F.lit(1))
    row = groups.agg(within.alias("within"), F.sum(n * (rate - mean) ** 2).alias("spread"), F.count("*").alias("groups"),
                     F.sum(n).alias("n")).first()
    if not row["n"]:
        return 1.0
    between = (row["spread"] - row["groups"] * row["within"]) / row["n"]
    return float(min(max(row["within"] / max(between, 1e-9), 1.0), 1e6))


def rate_documents(docs: DataFrame, labels: DataFrame, host: Column, path: Column, good: Column, max_docs: int = 8_000,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``evidence``, ``host_quality``, ``path_quality``, ``quality`` (0 to 1) and ``kept`` for every document.

    The qualities of a document's host and path leave out its own evidence. ``good`` says of a row
    of ``labels`` whether its document is wanted. Texts are read whole. Null hosts
    and paths are sites of their own; null and empty texts have only the constant
    and their site as evidence; repeated rows are rated each; other columns are
    ignored; without labels all evidence is one half; an empty table gives no rows.
    """
    weights = docs.sparkSession.sparkContext.broadcast(learn_quality(docs, labels, good, max_docs, id_col, text_col))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (table, constant), seen = weights.value, {}
        for batch in batches:
            odds = []
            for text in batch.column(3):
                words = tokens(text.as_py())
                if len(seen) > 300_000:
                    seen = {}
                for w in words.difference(seen):
                    seen[w] = tuple(f for f in features(w) if f in table)
                own = set().union(*filter(None, map(seen.__getitem__, words)))
                odds.append(constant + sum(map(table.__getitem__, own)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(
                1 / (1 + np.exp(-np.clip(odds, -20, 20))), pa.float64())], names=["id", "host", "path", "evidence"])

    narrow = docs.select(F.col(id_col).alias("id"), host.cast("string").alias("host"), path.cast("string").alias("path"),
                         F.col(text_col).alias("text"))
    each = keep(narrow.mapInArrow(judge, narrow.select("id", "host", "path", F.lit(0.0).alias("evidence")).schema), "evidence")
    paths = keep(each.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("evidence").alias("total"),
                                                  F.sum(F.col("evidence") ** 2).alias("squares")), "paths")
    hosts = paths.groupBy("host").agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")])
    mean = paths.agg(F.sum("total") / F.sum("n")).first()[0]
    mean = F.lit(0.5 if mean is None else float(mean))
    sites = paths.join(hosts.select(F.col("host").alias("_host"), F.col("n").alias("host_n"), F.col("total").alias("host_total")),
                       F.col("host").eqNullSafe(F.col("_host")))
    between_hosts, between_paths = _strength(hosts, mean), _strength(sites, F.col("host_total") / F.col("host_n"))
    sites = sites.select("_host", F.col("path").alias("_path"), "n", "total", "host_n", "host_total")

    def odds(p: Column) -> Column:
        return F.log(p / (1 - p))

    own = F.col("evidence")
    found = each.join(sites, F.col("host").eqNullSafe(F.col("_host")) & F.col("path").eqNullSafe(F.col("_path"))).withColumn(
        "host_quality", _shrunk(F.col("host_total") - own, F.col("host_n") - 1, mean, between_hosts)).withColumn(
        "path_quality", _shrunk(F.col("total") - own, F.col("n") - 1, F.col("host_quality"), between_paths))
    total = odds(F.col("evidence")) + odds(F.col("path_quality")) - odds(mean)
    return found.select(F.col("id").alias(id_col), "evidence", "host_quality", "path_quality", (
        1 / (1 + F.exp(-total))).alias("quality"), (total >= 0).alias("kept"))
