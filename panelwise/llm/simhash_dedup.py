"""Near-duplicate documents by SimHash fingerprints and a pivot distance table.

Fingerprints are 64 bits and link when at most ``max_bits`` bits differ. Two such
fingerprints agree on some three of six bit blocks, so each distinct fingerprint
is dealt to the buckets of all twenty choices of three blocks. In a bucket, a table
of Hamming distances to fixed reference fingerprints discards pairs: two
fingerprints cannot be closer than their largest difference in that table. The
exact distance decides about the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.llm.components import connected_components
from panelwise.llm.tables import keep, leave_out, tell_apart

PIVOTS = np.random.default_rng(64).integers(0, 2**64, 16, dtype=np.uint64)
#: The bits of a byte, each in a byte of its own, so that 255 of them can be summed at once.
SPREAD = np.array([sum((v >> j & 1) << 8 * j for j in range(8)) for v in range(256)], np.uint64)


def shingle_hashes(text: str | None, words: int) -> list[int]:
    """XXH64 of every run of ``words`` words; a shorter text is one run, no word gives none."""
    found = (text or "").encode().lower().split()  # on bytes, both only know ASCII
    if not found:
        return []
    joined, ends = b" ".join(found), np.cumsum([len(w) + 1 for w in found]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    stops = ends.tolist()[min(words, len(found)) - 1:]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], 42) for a, b in zip(starts, stops)]


def fingerprints(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each document, the bits set in over half of its hashes; none gives zero."""
    out = np.zeros(len(counts), np.uint64)
    has = np.flatnonzero(counts)
    if len(has):
        n = counts[has]
        groups = -(-n // 255)
        first = np.cumsum(groups) - groups
        starts = np.repeat(np.cumsum(n) - n, groups) + 255 * (np.arange(groups.sum()) - np.repeat(first, groups))
        lanes = np.add.reduceat(SPREAD[hashes.view(np.uint8).reshape(-1, 8)], starts, axis=0)
        ones = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 64).astype(np.int64), first, axis=0)
        out[has] = np.packbits(2 * ones > n[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]
    return out


def document_fingerprints(docs: DataFrame, words: int, id_col: str, text_col: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                each = [shingle_hashes(t.as_py(), words) for t in batch.column(1)]
                flat = np.fromiter((h for own in each for h in own), np.uint64)
                prints = fingerprints(flat, np.array([len(own) for own in each], np.int64))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["id", "print"])

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return narrow.mapInArrow(run, narrow.select("id", F.lit(0).cast("long").alias("print")).schema)


def block_keys(blocks: int, agree: int) -> list[int]:
    """Masks of every choice of ``agree`` out of ``blocks`` near-equal bit blocks."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(own) for own in combinations(masks, agree)]


def link_bucket(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect whatever is connected within one bucket, at most one for each member.

    Starting from any member, its unvisited neighbours are found and searched in
    turn; members already reached are not compared again, so dense groups of
    copies cost little and never give all their pairs.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    left, links, queue = np.arange(len(prints)), [], []
    while len(left):
        if not queue:
            queue, left = [left[0]], left[1:]
        x = queue.pop()
        near = np.flatnonzero(np.abs(table[left] - table[x]).max(axis=1, initial=0) <= max_bits)
        near = near[np.bitwise_count(prints[left[near]] ^ prints[x]) <= max_bits]
        links += [(x, y) for y in left[near]]
        queue += list(left[near])
        left = np.delete(left, near)
    return links


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that connect all within ``max_bits`` bits."""
    masks = np.array(block_keys(max_bits + 3, 3), np.uint64)
    salt = np.arange(1, len(masks) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            keys = (own[:, None] & masks) * np.uint64(0xD6E8FEB86659FD93) ^ salt
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64).ravel()), pa.array(
                np.repeat(own.view(np.int64), len(masks)))], names=["key", "print"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, own = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in _with_end(batches):
            if batch is not None:
                keys = np.concatenate([keys, batch.column(0).to_numpy()])
                own = np.concatenate([own, batch.column(1).to_numpy()])
            edges = np.flatnonzero(np.diff(keys)) + 1
            done = len(keys) if batch is None else edges[-1] if len(edges) else 0  # the last bucket may go on
            bounds = np.concatenate([[0], edges[edges < done], [done]]) if done else np.zeros(1, int)
            found = []
            for i in np.flatnonzero(np.diff(bounds) > 1):
                bucket = own[bounds[i]:bounds[i + 1]]
                found += [(bucket[x], bucket[y]) for x, y in link_bucket(bucket.view(np.uint64), max_bits)]
            keys, own = keys[done:], own[done:]
            pairs = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(pairs[:, 0])), pa.array(
                np.ascontiguousarray(pairs[:, 1]))], names=["a", "b"])

    dealt = prints.select("print").mapInArrow(deal, "key long, print long")
    return dealt.repartition("key").sortWithinPartitions("key", "print").mapInArrow(link, "a long, b long")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``id_col``, ``fingerprint`` (bigint) and ``component_id`` for every document.

    ``component_id`` is the smallest id reachable over links, the document's own
    included. Texts without a word, null ones among them, have fingerprint zero and
    link like any other; null ids belong to components but never name one; repeated
    rows are returned as often as they come; other columns are ignored; an empty
    table gives an empty result.
    """
    each = keep(document_fingerprints(docs, words, id_col, text_col), "fingerprints")
    prints = keep(each.groupBy("print").agg(F.min("id").alias("first")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(prints, max_bits))
    rooted = prints.join(roots, prints["print"] == roots["node"], "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    rooted = keep(rooted, "roots")
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(least, "root").select("print", "component_id")
    return each.join(named, "print").select(
        F.col("id").alias(id_col), F.col("print").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 3, text_col: str = "text") -> DataFrame:
    """The documents, columns unchanged, with one row left of every group of near duplicates.

    Rows are told apart by their place in the table, so null and repeated ids are no matter, nor are the names
    of other columns. Of a group the first row in one file stays.
    """
    rows, row = tell_apart(docs)
    groups = near_duplicates(rows, words, max_bits, row, text_col)
    return leave_out(rows, groups.filter(F.col(row) != F.col("component_id")), row)
