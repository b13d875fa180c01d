"""Mining phrases whose words occur together far more often than by chance.

Phrases are counted word by word: a phrase can only be frequent if the phrases without
its first and without its last word are. Every frequent word and phrase has a number, so that a
longer phrase is packed as the number of all its words but the last and that of the last
word, in as few bits as both need.

Counts are kept in counting quotient filters. A permutation of the packed numbers spreads
them evenly. Their upper bits, the quotient, tell where a counter lies, and only the lower bits,
the remainder, are stored with it. As the permutation can be undone and the whole remainder is
kept, no two phrases share a counter. Tasks write one filter for each range of quotients, and the filters of a
range are merged by their sorted entries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwise.llm.tables import keep

LETTER, BLANK, BREAK = range(3)
KIND = np.zeros(256, np.uint8)
KIND[list(b" \t")] = BLANK
KIND[list(b".,;:!?\n\x0b\x0c\r")] = BREAK


# --- words -----------------------------------------------------------------------------------

def split_words(texts: list[bytes]) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """All words of some texts with A-Z lower-cased, whether each starts a new piece, and the words of each text.

    Blanks and tabs part words; punctuation, line breaks and ends of texts also part pieces.
    """
    data = np.frombuffer((b"\n".join(texts) + b"\n").lower(), np.uint8)  # on bytes, lower() only knows ASCII
    kind = KIND[data]
    letter = kind == LETTER
    edges = np.flatnonzero(np.diff(letter.view(np.int8), prepend=0))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[letter]))
    breaks = np.flatnonzero(kind == BREAK)
    piece = np.searchsorted(breaks, starts)
    counts = np.diff(np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts])), prepend=0)
    return words, np.append(True, piece[1:] != piece[:-1])[:len(piece)], counts


def _slices(batch: pa.RecordBatch, column: str, most_bytes: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with about ``most_bytes`` in one column, or a single longer row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(ends, before + most_bytes)))
        yield batch.slice(at, upto - at)
        at = upto


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray, list[bytes]]]:
    """The rows of each language in a batch, and their texts as bytes."""
    languages = batch.column("lang").dictionary_encode()
    texts = batch.column("text").cast(pa.binary())
    for code, language in enumerate(languages.dictionary.to_pylist()):
        rows = np.flatnonzero(languages.indices.to_numpy() == code)
        yield language, rows, texts.take(pa.array(rows)).to_pylist()


def count_words(docs: DataFrame, min_count: int, chunk_words: int = 1 << 22) -> tuple[DataFrame, DataFrame]:
    """Words found at least ``min_count`` times in a language (``lang``, ``word``, ``f``), and all words of each (``lang``, ``n``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[pa.Array]] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for language, parts in held.items():
                found = pa.chunked_array(parts, pa.string()).value_counts()
                words, times = found.field("values"), found.field("counts")
                # the sum over all words comes as a row without a word
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * (len(words) + 1), pa.string()), pa.concat_arrays([words, pa.nulls(1, pa.string())]),
                     pa.concat_arrays([times, pa.array([sum(map(len, parts))], pa.int64())])], names=["lang", "word", "f"])
            held.clear()

        for batch in batches:
            for part in _slices(batch, "text"):
                for language, _, texts in _by_language(part):
                    held.setdefault(language, []).append(split_words(texts)[0])
                if sum(len(p) for parts in held.values() for p in parts) >= chunk_words:
                    yield from counted()
        yield from counted()

    counts = docs.mapInArrow(count, "lang string, word string, f long").groupBy("lang", "word").agg(F.sum("f").alias("f"))
    frequent = keep(counts.filter(F.col("word").isNull() | (F.col("f") >= min_count)), "words")
    return frequent.filter("word IS NOT NULL"), frequent.filter("word IS NULL").select("lang", F.col("f").alias("n"))


def number_words(words: DataFrame) -> tuple[DataFrame, int]:
    """Number the words from 0, gapless, in parts that tasks number on their own."""
    placed = keep(words.withColumn("_at", F.monotonically_increasing_id()), "placed")
    part = F.shiftright("_at", 33)
    before, total = {}, 0
    for row in placed.groupBy(part.alias("part")).count().orderBy("part").collect():  # one row for each partition
        before[row["part"]], total = total, total + row["count"]
    starts = placed.sparkSession.createDataFrame(list(before.items()) or [(0, 0)], "_part long, _before long")
    numbered = placed.join(F.broadcast(starts), part == F.col("_part"))
    return keep(numbered.select((F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1)).alias("id"), *words.columns), "numbered"), total


def _dtype(total: int) -> str:
    return "<i4" if total < 1 << 31 else "<i8"


def encode_texts(docs: DataFrame, words: DataFrame, total: int, most_words: int) -> DataFrame:
    """Every text as packed numbers of its frequent words, with -1 between pieces and for other words.

    Up to ``most_words`` words are broadcast at once; if there are more, the texts are read again for
    each further part, which fills in the words that it knows.
    """
    context, dtype = docs.sparkSession.sparkContext, _dtype(total)
    encoded = docs.select("lang", "text", F.lit(None).cast("binary").alias("words"))
    for first in range(0, max(total, 1), most_words):
        last = first + most_words >= total
        part = words.filter(F.col("id").between(first, first + most_words - 1)).select("lang", "word", "id").toArrow()
        known = {}
        for language in pc.unique(part.column("lang")).to_pylist():
            own = part.filter(pc.equal(part.column("lang"), language))
            known[language] = own.column("word").combine_chunks(), own.column("id").to_numpy()
        known = context.broadcast(known)

        def encode(batches: Iterator[pa.RecordBatch], known=known, first=first, last=last) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in _slices(batch, "text"):
                    found: list[bytes] = [b""] * part.num_rows
                    for language, rows, texts in _by_language(part):
                        own, starts, counts = split_words(texts)
                        values, numbers = known.value.get(language, (pa.array([], pa.string()), np.empty(0, np.int64)))
                        at = pc.fill_null(pc.index_in(own, value_set=values), -1).to_numpy()
                        ids = np.append(numbers, -1)[at].astype(dtype)
                        ends = np.cumsum(counts)
                        moved = np.cumsum(starts)[np.maximum(ends, 1) - 1] * (ends > 0) if len(own) else ends
                        ids, ends = np.insert(ids, np.flatnonzero(starts), -1), ends + moved
                        for row, a, b in zip(rows, np.append(0, ends), ends):
                            found[row] = ids[a:b].tobytes()
                    if first:
                        before = part.column("words").to_pylist()
                        found = [np.maximum(np.frombuffer(a, dtype), np.frombuffer(b, dtype)).tobytes() for a, b in zip(before, found)]
                    arrays = [pa.array(found, pa.binary())]
                    yield pa.RecordBatch.from_arrays(arrays if last else [part.column("lang"), part.column("text"), *arrays],
                                                     names=["words"] if last else ["lang", "text", "words"])

        encoded = keep(encoded.mapInArrow(encode, "words binary" if last else encoded.schema), "encoded")
        known.destroy()
    return encoded


# --- counting quotient filters ---------------------------------------------------------------

class Permutation:
    """A mapping of the numbers below ``2 ** bits`` onto themselves that spreads them evenly."""

    def __init__(self, bits: int):
        self.mask, self.half = np.uint64((1 << bits) - 1), np.uint64((bits + 1) // 2)
        self.factor = 0x9E3779B97F4A7C15 & int(self.mask) | 1
        self.inverse = pow(self.factor, -1, 1 << bits)

    def _turn(self, x: np.ndarray, factor: int) -> np.ndarray:
        x = x ^ (x >> self.half)  # undoes itself, as it moves by half of the bits or more
        x = (x * np.uint64(factor)) & self.mask
        return x ^ (x >> self.half)

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self._turn(x, self.factor)

    def undo(self, x: np.ndarray) -> np.ndarray:
        return self._turn(x, self.inverse)


def pack_filter(entries: np.ndarray, counts: np.ndarray, bits: int) -> dict:
    """A counting quotient filter of sorted distinct numbers below ``2 ** bits``.

    ``runs`` has a bit 1 for each entry and a bit 0 after the last entry of each quotient;
    ``remainders`` has whole bytes for each entry and ``counts`` one byte, where 255 stands for the next of ``large``.
    """
    width = math.ceil(max(0, bits - math.log2(len(entries) + 1)) / 8)
    quotients = max(0, bits - 8 * width)
    ones = np.zeros(len(entries) + (1 << quotients), np.uint8)
    ones[(entries >> np.uint64(8 * width)).astype(np.int64) + np.arange(len(entries)) if width < 8 else np.arange(len(entries))] = 1
    remainders = entries.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    return {"entries": len(entries), "runs": np.packbits(ones).tobytes(), "remainders": remainders.tobytes(),
            "counts": np.minimum(counts, 255).astype(np.uint8).tobytes(), "large": counts[counts >= 255].astype("<i8").tobytes()}


def unpack_filter(packed: dict, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted entries of a filter and their counts."""
    n = packed["entries"]
    width = math.ceil(max(0, bits - math.log2(n + 1)) / 8)
    ones = np.flatnonzero(np.unpackbits(np.frombuffer(packed["runs"], np.uint8)))
    whole = np.zeros((n, 8), np.uint8)
    whole[:, :width] = np.frombuffer(packed["remainders"], np.uint8).reshape(n, width)
    entries = whole.view("<u8").ravel()
    if width < 8:
        entries = entries | ((ones - np.arange(n)).astype(np.uint64) << np.uint64(8 * width))
    counts = np.frombuffer(packed["counts"], np.uint8).astype(np.int64)
    counts[counts == 255] = np.frombuffer(packed["large"], "<i8")
    return entries, counts


FILTER = "range int, entries long, runs binary, remainders binary, counts binary, large binary"


def merge_filters(filters: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Add up the counts of equal entries."""
    entries, counts = (np.concatenate(x) for x in zip(*filters))
    order = np.argsort(entries, kind="stable")  # quick, as it consists of sorted runs
    entries, counts = entries[order], counts[order]
    first = np.flatnonzero(np.append(True, entries[1:] != entries[:-1])[:len(entries)])
    return entries[first], np.add.reduceat(counts, first) if len(first) else counts


# --- phrases ---------------------------------------------------------------------------------

COUNTED = "range int, kinds long, entries binary, counts binary"
ARROW = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}


def _arrow(schema: str) -> pa.Schema:
    return pa.schema([(name, ARROW[kind]) for name, kind in (c.split() for c in schema.split(", "))])


class Packing:
    """How phrases of ``size`` words are packed, given how many words and phrases of one word less there are."""

    def __init__(self, size: int, words: int, shorter: int, ranges: int):
        self.size, self.word_bits = size, max(1, (words - 1).bit_length())
        self.bits = self.word_bits + max(1, (shorter - 1).bit_length())
        if self.bits > 64:
            raise ValueError(f"{words} words and {shorter} phrases don't fit into 64 bits; raise min_count")
        self.range_bits = min(self.bits, (ranges - 1).bit_length())
        self.low = self.bits - self.range_bits
        self.words_type, self.phrases_type = _dtype(words), _dtype(shorter)
        self.turn = Permutation(self.bits)

    def read(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """The words of all texts in a batch, one after the other, and the phrase that begins with each."""
        words = np.frombuffer(b"".join(batch.column("words").to_pylist()), self.words_type)
        if self.size == 2:
            return words, words
        return words, np.frombuffer(b"".join(batch.column("phrases").to_pylist()), self.phrases_type)

    def longer(self, words: np.ndarray, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where both shorter phrases in one of ``size`` words are frequent, and its permuted number."""
        n = max(0, len(words) - self.size + 1)
        at = np.flatnonzero((phrases[:n] >= 0) & (phrases[1:n + 1] >= 0))
        packed = phrases[at].astype(np.uint64) << np.uint64(self.word_bits) | words[at + self.size - 1].astype(np.uint64)
        return at, self.turn.apply(packed)

    def parts(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The shorter phrase and the last word of permuted numbers."""
        packed = self.turn.undo(entries)
        return (packed >> np.uint64(self.word_bits)).astype(np.int64), (packed & np.uint64((1 << self.word_bits) - 1)).astype(np.int64)


def count_phrases(encoded: DataFrame, packing: Packing, min_count: int, chunk_words: int = 1 << 23) -> DataFrame:
    """The phrases found at least ``min_count`` times: a row for each range with their permuted numbers and counts."""
    low, last = packing.low, 1 << packing.range_bits

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def counted() -> Iterator[pa.RecordBatch]:
            entries, counts = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            edges = [0, *np.searchsorted(entries, np.arange(1, last, dtype=np.uint64) << np.uint64(low % 64)), len(entries)]
            rows = [{"range": i, **pack_filter(entries[a:b] & np.uint64((1 << low) - 1), counts[a:b], low)}
                    for i, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _arrow(FILTER))

        for batch in batches:
            for part in _slices(batch, "words"):
                held.append(packing.longer(*packing.read(part))[1])
                if sum(map(len, held)) >= chunk_words:
                    yield from counted()
        if held:
            yield from counted()

    def merge(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        entries, counts = merge_filters([unpack_filter(row, low) for row in table.to_pylist()])
        often = counts >= min_count
        entries = entries[often] | np.uint64(key[0].as_py() << low)
        return pa.Table.from_pylist([{"range": key[0].as_py(), "kinds": len(entries), "entries": entries.astype("<u8").tobytes(),
                                      "counts": counts[often].astype("<i8").tobytes()}], _arrow(COUNTED))

    return keep(encoded.mapInArrow(count, FILTER).groupBy("range").applyInArrow(merge, COUNTED), "phrases")


def number_phrases(encoded: DataFrame, counted: DataFrame, packing: Packing, starts: dict[int, int], total: int,
                   most_phrases: int) -> DataFrame:
    """The texts with the numbers of their frequent phrases of ``packing.size`` words.

    ``starts`` has the number of the first phrase of each range. Words in no such phrase are left out. Ranges
    with up to ``most_phrases`` phrases are broadcast at once; if there are more, the next ones follow.
    """
    context, dtype, size = encoded.sparkSession.sparkContext, _dtype(total), packing.size
    parts: list[list[int]] = []
    for own, start in starts.items():
        if not parts or start - starts[parts[-1][0]] >= most_phrases:
            parts.append([])
        parts[-1].append(own)
    found = encoded.withColumn("longer", F.lit(None).cast("binary"))
    for ranges in parts:
        rows = counted.filter(F.col("range").between(ranges[0], ranges[-1])).select("range", "entries").toArrow().to_pylist()
        rows.sort(key=lambda r: r["range"])
        known = context.broadcast(np.frombuffer(b"".join(r["entries"] for r in rows), "<u8"))
        start, again, last = starts[ranges[0]], ranges is not parts[0], ranges is parts[-1]

        def number(batches: Iterator[pa.RecordBatch], known=known, start=start, again=again, last=last) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in _slices(batch, "words"):
                    words, phrases = packing.read(part)
                    longer = np.full(len(words), -1, dtype)
                    if again:
                        longer = np.frombuffer(b"".join(part.column("longer").to_pylist()), dtype).copy()
                    at, entries = packing.longer(words, phrases)
                    place = np.searchsorted(known.value, entries)
                    hit = known.value[np.minimum(place, len(known.value) - 1)] == entries if len(known.value) else place < 0
                    longer[at[hit]] = start + place[hit]
                    if last:
                        change = np.zeros(len(words) + size + 1, np.int32)
                        starting = np.flatnonzero(longer >= 0)
                        change[starting + 1] += 1
                        change[starting + size + 1] -= 1
                        covered = np.cumsum(change)[:len(words) + 1] > 0  # moved by one, as -1 comes first
                        left = covered | np.append(True, covered[:-1])
                        words = np.where(covered, np.append(words[:1], words), -1)[left].astype(packing.words_type)
                        longer = np.where(covered, np.append(longer[:1], longer), -1)[left].astype(dtype)
                        columns = {"words": [words.tobytes()], "phrases": [longer.tobytes()]}
                    else:
                        ends = np.cumsum([len(w) for w in part.column("words").to_pylist()]) // words.itemsize
                        columns = {c: part.column(c) for c in part.schema.names if c != "longer"}
                        columns["longer"] = [longer[a:b].tobytes() for a, b in zip(np.append(0, ends), ends)]
                    yield pa.RecordBatch.from_pydict(columns, pa.schema([(c, pa.binary()) for c in columns]))

        found = keep(found.mapInArrow(number, "words binary, phrases binary" if last else found.schema), "numbered")
        known.destroy()
    return found


def list_phrases(counted: DataFrame, packing: Packing, starts: dict[int, int], shorter: DataFrame) -> DataFrame:
    """A row for each frequent phrase with its words and the counts of its parts.

    ``heads`` has the counts of its first word, its first two and so on, ``tails`` those of the words after them.
    ``prefix`` and ``suffix`` are the phrases without its last and without its first word.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                prefix, last = packing.parts(np.frombuffer(row["entries"], "<u8"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(starts[row["range"]] + np.arange(len(prefix))), pa.array(prefix), pa.array(last),
                     pa.array(np.frombuffer(row["counts"], "<i8"))], names=["id", "prefix", "last", "f"])

    rows = counted.mapInArrow(unpack, "id long, prefix long, last long, f long")
    head = shorter.select(F.col("id").alias("prefix"), "lang", F.col("suffix").alias("middle"), F.col("words").alias("first_words"),
                          F.array_append("heads", F.col("f")).alias("heads"))
    tail = shorter.select(F.col("prefix").alias("middle"), "last", F.col("id").alias("suffix"), F.element_at("words", -1).alias("word"),
                          F.array_prepend("tails", F.col("f")).alias("tails"))
    return keep(rows.join(head, "prefix").join(tail, ["middle", "last"]).select(
        "id", "prefix", "suffix", "last", "lang", F.array_append("first_words", F.col("word")).alias("words"), "f", "heads", "tails"), "listed")


def weakest_cut(n: str) -> Column:
    """``score``, ``k``, ``l`` and ``r`` of the cut at which a phrase holds together least; all counts stay exact."""

    def cut(k: Column) -> Column:
        left, right = F.element_at("heads", k), F.element_at("tails", k)
        whole = F.lit(1000).cast("decimal(38,0)") * F.col("f") * F.col(n)
        return F.struct(F.call_function("div", whole, left.cast("decimal(38,0)") * right).alias("score"), k.alias("k"),
                        left.alias("l"), right.alias("r"))

    return F.array_min(F.transform(F.sequence(F.lit(1), F.size("heads")), cut))


def mine_phrases(docs: DataFrame, min_count: int = 100, max_words: int = 5, top: int = 2000, most_broadcast: int = 1 << 24,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of 2 to ``max_words`` words of each language by how much their words attract each other.

    A phrase lies within one piece of text between punctuation marks or line breaks and occurs at
    least ``min_count`` times. Cut into two parts found ``l`` and ``r`` times, it scores
    ``1000 * a * n / (l * r)``, rounded down, for ``a`` occurrences among ``n`` words; its weakest cut counts.
    Phrases that only occur inside one longer phrase are left out. Returns ``lang``, ``rank``, ``phrase``,
    ``a``, ``l``, ``r``, ``n`` and ``score``; equal scores are ordered by ``a`` and then by phrase.

    Null languages count as ``und`` and null texts as empty. Whole texts count, however long, and
    repeated rows count each. Other columns are ignored; an empty table gives an empty result. Up to ``most_broadcast``
    words or phrases are broadcast at once; each further part costs another pass over the encoded texts.
    """
    docs = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    frequent, totals = count_words(docs, min_count)
    words, kinds = number_words(frequent)
    encoded = encode_texts(docs, words, kinds, most_broadcast)
    none = F.array().cast("array<bigint>")
    shorter = words.select("id", F.lit(-1).cast("long").alias("prefix"), F.lit(-1).cast("long").alias("suffix"), F.col("id").alias("last"),
                           "lang", F.array("word").alias("words"), "f", none.alias("heads"), none.alias("tails"))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = max(4 * partitions, (totals.agg(F.sum("n")).first()[0] or 0) >> 22)
    found, total = None, kinds
    for size in range(2, max_words + 1):
        packing = Packing(size, kinds, total, ranges)
        counted = count_phrases(encoded, packing, min_count)
        starts, total = {}, 0
        for row in counted.select("range", "kinds").orderBy("range").collect():  # one row for each range
            starts[row["range"]], total = total, total + row["kinds"]
        longer = list_phrases(counted, packing, starts, shorter)
        if size > 2:
            # a longer phrase as frequent as a part of it is the only place where that part occurs
            inside = longer.select(F.explode(F.array(
                F.when(F.element_at("heads", -1) == F.col("f"), F.col("prefix")),
                F.when(F.element_at("tails", 1) == F.col("f"), F.col("suffix")))).alias("id")).filter("id IS NOT NULL")
            alone = shorter.join(inside, "id", "left_anti")
            found = alone if found is None else found.unionByName(alone)
        shorter = longer
        if not total:
            break
        if size < max_words:
            encoded = number_phrases(encoded, counted, packing, starts, total, most_broadcast)
    found = shorter if found is None else found.unionByName(shorter)
    scored = found.join(totals, "lang").select("lang", F.array_join("words", " ").alias("phrase"), F.col("f").alias("a"), "n",
                                               weakest_cut("n").alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
