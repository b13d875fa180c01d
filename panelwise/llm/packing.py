"""Packing documents into training sequences together with their lexical neighbours.

Every document goes to the most similar of some sampled ones, and those of one sample
lie together in shards of bounded size. Each shard has a BM25 inverted index over its
token ids, with document frequencies and the mean length of the whole table. The next unused document seeds a sequence, the index
ranks the unused rest by similarity to it, and the best ones fill the sequence
greedily. The one that no longer fits is cut, and its rest seeds the next
sequence, so only the last sequence of a shard can need padding.
"""

from __future__ import annotations

import itertools
import os
import string
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from panelwise.llm.tables import keep

SEPARATES = np.zeros(256, bool)
SEPARATES[[10, 32]] = True


def _rest(texts: pa.StringArray, skip: np.ndarray) -> pa.StringArray:
    """What is left of each string without its first ``skip`` bytes."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    left = np.diff(ends) - skip
    stops = np.cumsum(left)
    at = np.arange(stops[-1] if len(left) else 0) + np.repeat(ends[1:] - stops, left)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at]
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(np.append(0, stops).astype(np.int32)), pa.py_buffer(data))


class WordEncoder:
    """Token ids of texts, remembering words.

    Made for lower-casing byte-pair tokenizers that drop white space, never look across it
    and mark the ends of words; for any other tokenizer, texts are encoded as a whole. Letters with or
    without punctuation after them, the bulk of any text, skip the tokenizer's costly pattern
    matching. Up to about ``size`` words are remembered, which bounds memory.
    """

    def __init__(self, path: str, size: int = 500_000):
        self.tokenizer, self.size = Tokenizer.from_file(path), size
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.ends = np.zeros(max(self.tokenizer.get_vocab().values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.stems: dict[str, bytes] = {"": b""}
        self.other: dict[str, bytes] = {}
        trial = ["The  quick\nBrown fox, it's 12.5 (\N{LATIN SMALL LETTER E WITH ACUTE}t\N{LATIN SMALL LETTER E WITH ACUTE}) a-b!"]
        self.by_word = bool(self.ends.any()) and self._by_word(trial) == self._by_text(trial)

    def _by_text(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, stems: set[str], others: set[str]) -> None:
        new = list(stems.difference(self.stems))
        if len(self.stems) + len(new) > self.size:
            self.stems, new = {"": b""}, list(stems)
        for at in range(0, len(new), 2_000):
            some = new[at:at + 2_000]
            ids = np.array(self.letters.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, "<u4")
            data, stops = ids.tobytes(), (4 * np.flatnonzero(self.ends[ids]) + 4).tolist()
            self.stems.update(zip(some, (data[a:b] for a, b in zip([0, *stops], stops))))
        new = list(others.difference(self.other))
        if len(self.other) + len(new) > self.size // 5:
            self.other, new = {}, list(others)
        self.other.update(zip(new, self._by_text(new)))

    def _words(self, words: pa.StringArray) -> pa.Array:
        """The ids of distinct words."""
        low = pc.ascii_lower(words)
        foreign = ~pc.string_is_ascii(words).to_numpy(zero_copy_only=False)
        # strings leave and enter Arrow through NumPy, as to_pylist() makes an object of its own for each
        texts = words.filter(pa.array(foreign)).to_numpy(zero_copy_only=False).tolist()
        lowered = pa.array([unicodedata.normalize("NFC", t).lower() for t in texts], pa.string())
        low = pc.replace_with_mask(low, pa.array(foreign), lowered)
        stem = pc.ascii_rtrim(low, characters=string.punctuation)
        plain = pc.utf8_is_alpha(stem).to_numpy(zero_copy_only=False)
        # how a capital sigma is lowered depends on its place, and the tokenizer does not look there
        plain[np.flatnonzero(foreign)[["\N{GREEK CAPITAL LETTER SIGMA}" in t for t in texts]]] = False
        mask = pa.array(plain)
        tail = pc.if_else(mask, _rest(low, pc.binary_length(stem).to_numpy()), words).dictionary_encode()
        stem = pc.if_else(mask, stem, "").dictionary_encode()
        stems, tails = (x.dictionary.to_numpy(zero_copy_only=False).tolist() for x in (stem, tail))
        self._learn(set(stems) - {""}, set(tails))
        known = (pa.array([ids[t] for t in own], pa.binary()) for ids, own in ((self.stems, stems), (self.other, tails)))
        return pc.binary_join_element_wise(*(k.take(x.indices) for k, x in zip(known, (stem, tail))), b"")

    def _by_word(self, texts: list[str]) -> list[bytes]:
        coded = [t.encode() for t in texts]
        data = np.frombuffer(b"\n".join(coded) + b"\n", np.uint8)
        letter = ~SEPARATES[data]
        edges = np.flatnonzero(np.diff(letter.view(np.int8), prepend=0))
        starts, stops = edges[::2], edges[1::2]
        offsets = np.append(0, np.cumsum(stops - starts)).astype(np.int32)
        words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[letter])).dictionary_encode()
        ids = self._words(words.dictionary).take(words.indices)  # the ids of all words, end to end
        ends = np.frombuffer(ids.buffers()[1], np.int32)[ids.offset:ids.offset + len(ids) + 1]
        whole = memoryview(ids.buffers()[2] or b"")
        at = ends[np.searchsorted(starts, np.append(0, np.cumsum([len(c) + 1 for c in coded])))].tolist()
        return [bytes(whole[a:b]) for a, b in zip(at, at[1:])]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit bytes."""
        return self._by_word(texts) if self.by_word else self._by_text(texts)


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


class Bm25Index:
    """Inverted index over the token ids of some texts.

    ``whole`` has the number of texts, the texts with each token and the mean length in the table that these are from.
    """

    def __init__(self, texts: list[np.ndarray], whole: tuple[int, np.ndarray, float] | None = None, k1: float = 1.2,
                 b: float = 0.75):
        n, sizes = len(texts), np.array([len(t) for t in texts])
        keys = np.concatenate(texts).astype(np.int64) * n + np.repeat(np.arange(n), sizes)
        keys.sort()
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        times = np.diff(first, append=len(keys))
        terms, self.docs = np.divmod(keys[first], n)
        self.starts = np.searchsorted(terms, np.arange(terms[-1] + 2))
        every, found, mean = whole or (n, np.diff(self.starts), sizes.mean())
        rarity = np.maximum(np.log((every - found + 0.5) / (found + 0.5)), 0)
        self.useful = rarity > 0
        self.weights = rarity[terms] * times * (k1 + 1) / (times + k1 * (1 - b + b * sizes[self.docs] / mean))
        self.n = n

    def table(self, vocabulary: int) -> np.ndarray:
        """The weights of every text (columns) for every token id (rows), for an index over few texts."""
        whole = np.zeros((vocabulary, self.n), np.float32)
        terms = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        whole[terms, self.docs] = np.where(self.useful[terms], self.weights, 0)
        return whole

    def scores(self, text: np.ndarray) -> np.ndarray:
        """Similarity of every text to this one."""
        terms = np.unique(text)
        terms = terms[:np.searchsorted(terms, len(self.starts) - 1)]
        terms = terms[self.useful[terms]]
        if not len(terms):
            return np.zeros(self.n)
        spans = [slice(a, b) for a, b in zip(self.starts[terms].tolist(), self.starts[terms + 1].tolist())]
        return np.bincount(np.concatenate([self.docs[s] for s in spans]),
                           np.concatenate([self.weights[s] for s in spans]), self.n)


def fill_sequences(texts: list[np.ndarray], length: int, table: tuple[int, np.ndarray, float] | None = None) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences as lists of (text, start, stop) that hold every token once."""
    rests = []
    for i, text in enumerate(texts):
        whole = len(text) - len(text) % length
        for at in range(0, whole, length):
            yield [(i, at, at + length)]
        if whole < len(text):
            rests.append((i, whole))
    if not rests:
        return
    tails = [texts[i][at:] for i, at in rests]
    index, free, seed, cut = Bm25Index(tails, table), np.ones(len(rests), bool), 0, 0
    while seed is not None:
        free[seed] = False
        i, at = rests[seed]
        sequence, room = [(i, at + cut, len(texts[i]))], length - (len(tails[seed]) - cut)
        scores = np.where(free, index.scores(tails[seed]), -1.0) if room else None
        seed = None
        while room:
            best = int(scores.argmax())
            if scores[best] < 0:
                break
            scores[best], free[best] = -1.0, False
            i, at = rests[best]
            part = min(room, len(tails[best]))
            sequence.append((i, at, at + part))
            room -= part
            if part < len(tails[best]):
                seed, cut = best, part
        yield sequence
        if seed is None and free.any():
            seed, cut = int(free.argmax()), 0


def pack_documents(docs: DataFrame, length: int = 4096, end_id: int = 2, tokenizer_path: str | None = None,
                   shard_tokens: int = 2_000_000, samples: int = 256, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens.

    Returns one row for each piece of a document: its id, ``start`` (tokens of the
    document before the piece), ``length``, ``ids`` (little-endian unsigned 32-bit
    token ids), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. A
    document's tokens are those of its text and ``end_id``.

    ``tokenizer_path`` defaults to word_bpe_49k.json in the folder TOKENIZER_DIR.
    Null texts are empty and give the end token alone; repeated rows are packed each;
    null ids stay null; other columns are ignored; an empty table gives no rows.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end = np.array([end_id], "<u4").tobytes()

    def tail(data: bytes) -> np.ndarray:
        return np.frombuffer(data, "<u4")[len(data) // 4 // length * length:]

    docs = docs.select(id_col, text_col, F.monotonically_increasing_id().alias("_row"))
    sampled = [r[0] or "" for r in docs.orderBy(F.xxhash64("_row")).limit(samples).select(text_col).collect()]
    sampled = [t for data in _encoder(path).encode(sampled) if len(t := tail(data + end))]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Token ids and the most similar sample of every document; last, with sample -1, the counts for the index."""
        encoder = _encoder(path)
        vocabulary = max(len(encoder.ends), end_id + 1)
        weights = Bm25Index(sampled).table(vocabulary) if sampled else np.zeros((vocabulary, 1), np.float32)
        found, texts, tokens, schema = np.zeros(vocabulary, np.int64), 0, 0, None
        for batch in batches:
            schema = pa.schema([batch.schema.field(0), ("row", pa.int64()), ("sample", pa.int32()), ("ids", pa.binary())])
            for at in range(0, batch.num_rows, 2_048):
                some, nearest = batch.slice(at, 2_048), []
                coded = [data + end for data in encoder.encode([t or "" for t in some.column(1).to_pylist()])]
                for rest in map(tail, coded):
                    terms = np.unique(rest)
                    found[terms] += 1
                    texts, tokens = texts + (len(rest) > 0), tokens + len(rest)
                    nearest.append(int(weights[terms].sum(axis=0).argmax()))
                yield pa.RecordBatch.from_arrays([some.column(0), some.column(2), pa.array(nearest, pa.int32()), pa.array(
                    coded, pa.binary())], schema=schema)
        if schema:
            yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(
                (None, 0, -1, np.append(found, [texts, tokens]).tobytes()), schema)], schema=schema)

    empty = F.lit(None)
    coded = keep(docs.mapInArrow(encode, docs.select(F.when(F.lit(True), F.col(id_col)).alias("id"), empty.cast("long").alias(
        "row"), empty.cast("int").alias("sample"), empty.cast("binary").alias("ids")).schema), "tokens")
    counts = sum(np.frombuffer(r["ids"], np.int64) for r in coded.filter("sample < 0").select("ids").collect())
    whole = (int(counts[-2]), counts[:-2], counts[-1] / max(counts[-2], 1)) if np.ndim(counts) else None
    coded = coded.filter("sample >= 0")
    tokens = coded.agg(F.coalesce(F.sum(F.length("ids")), F.lit(0))).first()[0] // 4
    # a little less than a shard for each task, as their sizes vary
    dealt = coded.repartitionByRange(1 + 5 * tokens // (4 * shard_tokens), "sample", "row").select("id", "ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, shard, size = TaskContext.get().partitionId() << 40, [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal made
            texts, rows = [np.frombuffer(data, "<u4") for _, data in shard], []
            for sequence in fill_sequences(texts, length, whole):
                offset = 0
                for i, a, b in sequence:
                    rows.append((shard[i][0], a, b - a, shard[i][1][4 * a:4 * b], len(texts[i]), made, offset))
                    offset += b - a
                made += 1
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)],
                                             schema=schema)

        for batch in batches:
            schema = pa.schema([batch.schema.field(0).with_name(id_col), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                                ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
            for own, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                shard.append((own, data))
                size += len(data) // 4
                if size >= shard_tokens:
                    yield from packed()
                    shard, size = [], 0
        if shard:
            yield from packed()

    zero = F.lit(0).cast("long")
    schema = docs.select(id_col, zero.alias("start"), zero.alias("length"), F.lit(b"").alias("ids"),
                         zero.alias("doc_tokens"), zero.alias("sequence_id"), zero.alias("offset")).schema
    return dealt.mapInArrow(run, schema)
