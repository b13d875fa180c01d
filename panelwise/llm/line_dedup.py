"""Removing lines that many documents repeat, with an index of levelled sorted runs.

The index holds one row per line key and run: how many documents had the line and
the largest id among them. Each batch of documents writes its keys as a new run of
level 0, sorted by key. When a level has ``fanout`` runs, they are merged into one
run of the next level, so that a key lies in few runs however many batches came.
Lines are then looked up by a merge join of the sorted keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.llm.tables import keep

KEY = ["h1", "h2"]


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """128-bit hash of a line without outer white space and with A-Z lower-cased; None if it is short."""
    key = line.strip().lower()  # on bytes, both only know ASCII
    if len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode()) < min_chars):
        return None
    return xxhash.xxh3_128_digest(key)


def document_lines(docs: DataFrame, min_chars: int, id_col: str, text_col: str) -> DataFrame:
    """The distinct keys of the long lines of every document: ``doc``, ``h1``, ``h2``."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, counts, found = batch.column(0), [], []
            for text in batch.column(1):
                own = {line_key(x, min_chars) for x in (text.as_py() or "").encode().split(b"\n")} - {None}
                counts.append(len(own))
                found.extend(own)
            both = np.frombuffer(b"".join(found), "<i8").reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(np.repeat(np.arange(len(ids)), counts))),
                 pa.array(np.ascontiguousarray(both[:, 0])), pa.array(np.ascontiguousarray(both[:, 1]))],
                names=["doc", *KEY])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(keys, "doc long, h1 long, h2 long")


def _merged(runs: list[DataFrame]) -> DataFrame:
    rows = runs[0]
    for run in runs[1:]:
        rows = rows.unionByName(run)
    return rows.groupBy(*KEY).agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))


class LineRuns:
    """The levelled runs of one index."""

    def __init__(self, fanout: int = 4):
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []

    def _write(self, rows: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(keep(rows.repartition(*KEY).sortWithinPartitions(*KEY), f"lines-{level}"))
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._write(_merged(full), level + 1)

    def add(self, lines: DataFrame) -> None:
        """Add the lines of one batch of documents that the index has not had yet."""
        self._write(lines.groupBy(*KEY).agg(F.count("*").alias("docs"), F.max("doc").alias("last")), 0)

    def frequent(self, min_docs: int) -> DataFrame:
        """Keys found in at least ``min_docs`` documents, with the largest id."""
        return _merged([run for level in self.levels for run in level]).filter(F.col("docs") >= min_docs)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the long lines that other documents repeat.

    A line of at least ``min_chars`` characters found in at least ``min_docs``
    documents stays only in the one with the largest id. The other columns pass
    through; the text changes, and ``lines_before`` and ``lines_dropped`` are added
    (input columns of these names are replaced).

    Null texts stay null and count as one empty line. Documents with a null id rank
    below all others, and a line that only they hold stays; rows that share the
    largest id all keep the line; an empty table gives an empty result.
    """
    docs = docs.drop("lines_before", "lines_dropped")
    batch = F.pmod(F.xxhash64("doc"), F.lit(batches))
    lines = keep(document_lines(docs, min_chars, id_col, text_col), "lines")
    runs = LineRuns()
    for i in range(batches):
        runs.add(lines.filter(batch == i))
    # merge join of all lines with the runs; what matches is dropped, what doesn't stays
    dropped = lines.join(runs.frequent(min_docs), KEY).filter(F.col("doc").isNull() & F.col("last").isNotNull() | (
        F.col("doc") < F.col("last")))
    dropped = dropped.groupBy("doc").agg(F.collect_set(F.struct(*KEY)).alias("_drop"))
    columns = docs.columns
    joined = docs.join(dropped, F.col(id_col).cast("long").eqNullSafe(dropped["doc"]), "left").select(
        *[docs[c] for c in columns], "_drop")
    place = columns.index(text_col)

    def rewrite(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts, before, gone = [], [], []
            for text, drop in zip(part.column(place), part.column(len(columns))):
                text, drop = text.as_py(), drop.as_py()
                if drop:
                    keys = {np.array([k["h1"], k["h2"]], "<i8").tobytes() for k in drop}
                    every = (text or "").encode().split(b"\n")
                    left = [x for x in every if line_key(x, min_chars) not in keys]
                    texts.append(b"\n".join(left).decode())
                    before.append(len(every))
                    gone.append(len(every) - len(left))
                else:
                    texts.append(text)
                    before.append((text or "").count("\n") + 1)
                    gone.append(0)
            arrays = [pa.array(texts, pa.string()) if i == place else part.column(i) for i in range(len(columns))]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(before, pa.int64()), pa.array(gone, pa.int64())],
                                             names=[*columns, "lines_before", "lines_dropped"])

    schema = docs.select(*columns, F.lit(0).cast("long").alias("lines_before"),
                         F.lit(0).cast("long").alias("lines_dropped")).schema
    return joined.mapInArrow(rewrite, schema)
