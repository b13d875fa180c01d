"""Scoring texts with a word bigram model held in a log-frequency Bloom filter.

Counts of words and word pairs are quantised on a log scale. The filter holds, for
a count of level q, one entry for each of the levels 1 to q, so a count is read by
probing level after level until one is missing. The filter grows with the number of
entries. Separate tasks fill its blocks, one for each range of keys, and as many
blocks as may be broadcast at once are probed together, the next ones after them.

A pair's probability is mixed with its word's own. The weight depends on how
frequent the first word is and is fitted over all training texts, with each pair's
own occurrence taken out of the counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwise.llm.tables import keep
from panelwise.llm.words import mix, word_hashes

END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text, and before its first word
BASE = 1.5  # each level is this much more frequent than the one below
PROBES = 3
CLASSES, BINS = 48, 80


def tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, the pair that each token forms with the one before, and counts."""
    words, counts = word_hashes(texts)
    words = np.insert(words, np.cumsum(counts), END)
    before = np.roll(words, 1)
    return words, mix(before * np.uint64(3) + mix(words)), counts + 1


def ranges_of(keys: np.ndarray, ranges: int) -> np.ndarray:
    """The range that each key belongs to, of ``ranges`` equal ones in order."""
    return (keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)


def levels_of(counts: np.ndarray) -> np.ndarray:
    return (np.log(counts) / np.log(BASE) + 1e-9).astype(np.uint8) + np.uint8(1)


def bounds() -> tuple[np.ndarray, np.ndarray]:
    """For each level the least and the greatest count, equal up to 3; zero for what is not held."""
    edges = np.ceil(BASE ** np.arange(100) - 1e-6)
    return np.append(0, edges[:-1]), np.append(0, edges[1:] - 1)


def frequencies(kinds: np.ndarray) -> np.ndarray:
    """The probability of a word of each level, which add up to 1 over ``kinds`` words of each and an unknown one."""
    count = np.sqrt(np.prod(bounds(), axis=0)) + 0.1
    return count / (count @ kinds + 0.1)


class CountFilter:
    """Reads quantised counts from the blocks of a filter that start with block ``first`` of ``ranges``."""

    def __init__(self, bits: np.ndarray, first: int, block_bytes: int, ranges: int):
        self.bits, self.first, self.ranges = bits, first, ranges
        self.size, self.held = np.uint64(8 * block_bytes), len(bits) // block_bytes

    @staticmethod
    def places(keys: np.ndarray, q: np.ndarray | int, size: np.uint64) -> Iterator[np.ndarray]:
        """Bits within a key's block that stand for one level."""
        x = mix(keys + np.asarray(q, np.uint64) * np.uint64(0xD1342543DE82EF95))
        half, step = np.uint64(32), x >> np.uint64(32)
        for _ in range(PROBES):
            yield (x & np.uint64(0xFFFFFFFF)) * size >> half
            x = x + step

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Levels of the keys; zero for those in other blocks."""
        found, q = np.zeros(len(keys), np.uint8), 0
        block = ranges_of(keys, self.ranges).astype(np.int64) - self.first
        left = np.flatnonzero((block >= 0) & (block < self.held))
        keys, starts = keys[left], block[left].astype(np.uint64) * self.size
        while len(left):
            q += 1
            held = np.ones(len(left), bool)
            for place in self.places(keys, q, self.size):
                at = starts + place
                held &= (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            left, keys, starts = left[held], keys[held], starts[held]
            found[left] = q
        return found


def fill_blocks(grams: DataFrame, first: int, blocks: int, block_bytes: int) -> np.ndarray:
    """Blocks ``first`` to ``first + blocks - 1`` of the filter over the result of ``count_grams``."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words, times, pairs, levels in zip(*(c.to_pylist() for c in batch.columns)):
                keys = np.frombuffer(words + pairs, "<u8")
                most = np.append(levels_of(np.frombuffer(times, "<i8")), np.frombuffer(levels, np.uint8))
                bits, q = np.zeros(8 * block_bytes, bool), 0
                while len(keys):
                    q += 1
                    for place in CountFilter.places(keys, q, np.uint64(8 * block_bytes)):
                        bits[place] = True
                    keys, most = keys[most > q], most[most > q]
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array(
                    [np.packbits(bits, bitorder="little").tobytes()], pa.binary())], names=["block", "bits"])

    own = grams.filter(F.col("range").between(first, first + blocks - 1)).select("range", "words", "times", "pairs", "levels")
    bits = np.zeros((blocks, block_bytes), np.uint8)
    for batch in own.mapInArrow(fill, "block int, bits binary").toArrow().to_batches():
        for block, data in zip(*batch.columns):
            bits[block.as_py() - first] = np.frombuffer(data.as_buffer(), np.uint8)
    return bits.ravel()


def count_grams(docs: DataFrame, text_col: str, ranges: int, chunk_tokens: int = 1_000_000) -> DataFrame:
    """Every word and word pair, a row for each ``range`` of keys.

    ``words`` and ``pairs`` are packed keys, ``times`` the words' counts and ``levels`` the
    levels of the pairs' counts; ``total``, ``kinds`` and ``entries`` are the sum of the words' counts,
    their number and the filter entries of the range.

    Tasks count chunks of about ``chunk_tokens`` tokens and cut the sorted counts into the
    ranges, which travel as packed arrays: most pairs occur once and would each cost a row.
    """

    def packed(parts: list[np.ndarray], pair: bool) -> pa.RecordBatch:
        keys, n = np.unique(np.concatenate(parts), return_counts=True)
        edges = np.searchsorted(ranges_of(keys, ranges), np.arange(ranges + 1))
        full = np.flatnonzero(np.diff(edges))
        spans = [slice(edges[i], edges[i + 1]) for i in full]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(full), pair)), pa.array(full.astype(np.int32)), pa.array(
                [keys[s].tobytes() for s in spans], pa.binary()), pa.array([n[s].astype("<u4").tobytes() for s in spans], pa.binary())],
            names=["pair", "range", "keys", "times"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs = [], []
        for batch in batches:
            for at in range(0, batch.num_rows, 1_024):
                own, together, _ = tokens(batch.column(0).slice(at, 1_024).to_pylist())
                words.append(own)
                pairs.append(together)
                if sum(map(len, words)) >= chunk_tokens:
                    yield packed(words, False)
                    yield packed(pairs, True)
                    words, pairs = [], []
        if words:
            yield packed(words, False)
            yield packed(pairs, True)

    def add_up(group: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        def summed(pair: bool) -> tuple[np.ndarray, np.ndarray]:
            own = table.filter(pc.equal(table.column("pair"), pair))
            keys, times = (np.frombuffer(b"".join(own.column(c).to_pylist()), t) for c, t in (("keys", "<u8"), ("times", "<u4")))
            order = np.argsort(keys, kind="stable")  # sorted runs, one from each chunk
            keys, times = keys[order], times[order]
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
            return keys[first], np.add.reduceat(times, first, dtype=np.int64) if len(first) else np.empty(0, np.int64)

        (words, n), (pairs, together) = summed(False), summed(True)
        levels = levels_of(together)
        row = {"range": group[0].as_py(), "words": words.tobytes(), "times": n.tobytes(), "pairs": pairs.tobytes(),
               "levels": levels.tobytes(), "total": int(n.sum()), "kinds": len(n),
               "entries": int(levels_of(n).sum(dtype=np.int64) + levels.sum(dtype=np.int64))}
        return pa.Table.from_pylist([row], pa.schema([
            ("range", pa.int32()), *((c, pa.binary()) for c in ("words", "times", "pairs", "levels")),
            *((c, pa.int64()) for c in ("total", "kinds", "entries"))]))

    counts = docs.select(text_col).mapInArrow(count, "pair boolean, range int, keys binary, times binary")
    return keep(counts.groupBy("range").applyInArrow(
        add_up, "range int, words binary, times binary, pairs binary, levels binary, total long, kinds long, entries long"), "grams")


def word_counts(grams: DataFrame) -> DataFrame:
    """``key`` and ``n`` of every word."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, times in zip(*(c.to_pylist() for c in batch.columns)):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(words, "<i8")), pa.array(np.frombuffer(times, "<i8"))],
                                                 names=["key", "n"])

    return keep(grams.select("words", "times").mapInArrow(unpack, "key long, n long"), "words")


def ratios(levels: pa.Array, alone: np.ndarray, own: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token: log10 of its word's probability, the pair's as a multiple of it, and the level of the word before.

    ``levels`` has two bytes for each token of a text, the levels of its word and of its pair, and ``alone``
    a probability for each level of words. ``own`` occurrences are taken out of the counts. A pair counts as
    the least of its level and the word before as the greatest, so the shares after a word add up to at most 1.
    """
    q, together = np.frombuffer(b"".join(levels.to_pylist()), np.uint8).reshape(-1, 2).T
    least, greatest = bounds()
    before = np.roll(q, 1)  # every text ends with an end, which also stands before the next one's first word
    pair = np.maximum(least - own, 0)[together] / np.maximum(greatest - own, 1)[before]
    return np.log10(alone)[q], np.minimum(pair, 1) / alone[q], np.minimum(before, CLASSES - 1).astype(np.int64)


def fit_weights(training: DataFrame, alone: np.ndarray) -> np.ndarray:
    """The pair's weight for each level of the word before, by expectation maximisation over the column ``levels``."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(CLASSES * BINS, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 1_024):
                _, ratio, q = ratios(batch.column(0).slice(at, 1_024), alone, 1)
                bins = np.clip(np.log2(np.maximum(ratio, 2.0**-11)) * 3 + 31, 0, BINS - 1).astype(np.int64)
                found += np.bincount(q * BINS + bins, minlength=len(found))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(found)], names=["cell", "n"])

    cells = np.zeros(CLASSES * BINS)
    for row in training.select("levels").mapInArrow(gather, "cell long, n long").groupBy("cell").agg(
            F.sum("n").alias("n")).collect():
        cells[row["cell"]] = row["n"]
    cells, ratio = cells.reshape(CLASSES, BINS), 2.0 ** ((np.arange(BINS) - 30.5) / 3)
    ratio[0] = 0
    weight = np.full(CLASSES, 0.5)
    for _ in range(200):
        share = weight[:, None] * ratio / (weight[:, None] * ratio + 1 - weight[:, None])
        weight = np.clip((cells * share).sum(axis=1) / np.maximum(cells.sum(axis=1), 1), 0, 0.99)
    return weight


def score_documents(docs: DataFrame, held_out: Column, max_filter_bytes: int = 1 << 28, max_head: int = 500_000,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under the bigram model and under exact word frequencies.

    Learns from the documents where ``held_out`` is false. Returns the id, ``held_out``,
    ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (exact counts) and ``score`` (the model).

    A filter of more than ``max_filter_bytes`` is broadcast in several parts of that size, with
    one pass over the documents each; the scores are the same. Exact counts of the up to
    ``max_head`` most frequent words are broadcast; those of all other words are joined.
    Null texts are empty and score their end alone; repeated rows are scored each; other
    columns are ignored; an empty table gives no rows.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(True)).alias("held_out"),
                       F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("row"))
    context = docs.sparkSession.sparkContext
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grams = count_grams(docs.filter(~F.col("held_out")), "text", ranges)
    words = word_counts(grams)
    total, kinds, entries = grams.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("total", "kinds", "entries"))).first()
    block_bytes = max(1024, entries * 10 // 8 // ranges)
    blocks = max(1, max_filter_bytes // block_bytes)

    least, room = 1 << 62, max_head
    for row in words.groupBy(F.length(F.bin("n")).alias("digits")).count().orderBy(F.desc("digits")).collect():
        room -= row["count"]
        if room < 0:
            break
        least = 1 << (row["digits"] - 1)
    frequent = words.filter(F.col("n") >= least).select("key", "n").toArrow()
    order = np.argsort(keys := frequent.column("key").to_numpy().view(np.uint64))
    head = context.broadcast((keys[order], frequent.column("n").to_numpy()[order]))

    def look_up(bits, first: int, last: bool):
        """Add the levels that some blocks hold; the last time, exact counts take the place of the text."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model, (known, times) = CountFilter(bits.value, first, block_bytes, ranges), head.value
            for whole in batches:
                for at in range(0, whole.num_rows, 1_024):
                    batch = whole.slice(at, 1_024)
                    own, pairs, counts = tokens(batch.column(3).to_pylist())
                    distinct, at_word = np.unique(own, return_inverse=True)
                    pairs, at_pair = np.unique(pairs, return_inverse=True)
                    levels = np.stack([model.levels(distinct)[at_word], model.levels(pairs)[at_pair]], axis=1)
                    if first:
                        levels |= np.frombuffer(b"".join(batch.column(4).to_pylist()), np.uint8).reshape(-1, 2)
                    ends = np.append(0, 2 * np.cumsum(counts)).astype(np.int32)
                    levels = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(levels)])
                    if not last:
                        yield pa.RecordBatch.from_arrays([*batch.columns[:4], levels], names=["id", "held_out", "row", "text", "levels"])
                        continue
                    document = np.repeat(np.arange(len(counts)), counts)
                    place = np.minimum(np.searchsorted(known, distinct), max(len(known) - 1, 0))
                    held = known[place] == distinct if len(known) else np.zeros(len(distinct), bool)
                    exact = np.where(held, times[place] if len(known) else 0, 0)
                    exact = np.log10((exact + 0.1) / (total + 0.1 * (kinds + 1)))
                    found, exact = held[at_word], exact[at_word[held[at_word]]]
                    rest, n = np.unique(np.stack([document[~found].astype(np.uint64), own[~found]]), axis=1, return_counts=True) \
                        if not found.all() else (np.empty((2, 0), np.uint64), np.empty(0, np.int64))
                    each = np.bincount(rest[0].astype(np.int64), minlength=len(counts))
                    lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(each)), pa.int32()), pa.StructArray.from_arrays(
                        [pa.array(rest[1].view(np.int64)), pa.array(n.astype(np.int64))], names=["key", "times"]))
                    yield pa.RecordBatch.from_arrays(
                        [*batch.columns[:3], pa.array(counts.astype(np.int64)),
                         pa.array(np.bincount(document[found], minlength=len(counts)).astype(np.int64)),
                         pa.array(np.bincount(document[found], exact, len(counts))), levels, lists],
                        names=["id", "held_out", "row", "n_tokens", "n_head", "head_score", "levels", "rest"])

        return run

    zero, none = F.lit(0).cast("long"), F.lit(None)
    seen = docs.select("id", "held_out", "row", "text", none.cast("binary").alias("levels"))
    counted = docs.select("id", "held_out", "row", zero.alias("n_tokens"), zero.alias("n_head"), F.lit(0.0).alias("head_score"),
                          none.cast("binary").alias("levels"), none.cast("array<struct<key:bigint,times:bigint>>").alias("rest"))
    for first in range(0, ranges, blocks):
        last = first + blocks >= ranges
        bits = context.broadcast(fill_blocks(grams, first, min(blocks, ranges - first), block_bytes))
        seen = keep(seen.mapInArrow(look_up(bits, first, last), (counted if last else seen).schema), "levels")
        bits.destroy()
    per_level = np.zeros(100)
    for row in words.groupBy(F.floor(F.log("n") / float(np.log(BASE)) + 1e-9).cast("int").alias("level")).count().collect():
        per_level[row["level"] + 1] = row["count"]
    frequency = frequencies(per_level)
    weights = fit_weights(seen.filter(~F.col("held_out")), frequency)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1_024):
                batch = whole.slice(at, 1_024)
                alone, ratio, q = ratios(batch.column(6), frequency, 0)
                counts = batch.column(3).to_numpy()
                value = np.add.reduceat(alone + np.log10(1 - weights[q] + weights[q] * ratio), np.cumsum(counts) - counts)
                yield pa.RecordBatch.from_arrays([*batch.columns[:6], pa.array(value)], names=[*batch.schema.names[:6], "score"])

    scored = seen.drop("rest").mapInArrow(score, counted.drop("levels", "rest").withColumn("score", F.lit(0.0)).schema)
    value = F.log10((F.coalesce("n", F.lit(0)) + 0.1) / (total + 0.1 * (kinds + 1)))
    rare = seen.select("row", F.explode("rest").alias("word")).select("row", "word.*").join(
        words.filter(F.col("n") < least).select("key", "n"), "key", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times"))).alias("n_rare"), F.sum(F.col("times") * value).alias("rare_score"))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("n_head") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("head_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"), "score")
