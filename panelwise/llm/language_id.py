"""Language identification that knows words first and falls back to character n-grams.

A known word scores by its log frequency in each language. An unseen word is cut
into character n-grams: at each place the longest known one scores, from four
characters down to one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
LONGEST = 4


def pieces(word: str) -> Iterator[str]:
    """All character n-grams of a word with its ends marked, each with its length in front."""
    marked = f"<{word}>"
    for n in range(1, LONGEST + 1):
        for i in range(len(marked) - n + 1):
            yield f"{n}{marked[i:i + n]}"


class LanguageModel:
    """Log frequencies of words and n-grams, a column for each language.

    ``counts`` has a row for each of the distinct ``terms`` and a column for each language. A term
    is a word after the digit 0, or an n-gram after its length.
    """

    def __init__(self, terms: list[str], counts: np.ndarray, languages: list[str], smoothing: float = 0.5):
        self.languages, self.table = languages, counts + smoothing
        kinds = np.array([int(term[0]) for term in terms], int)
        for kind in range(LONGEST + 1):
            own = self.table[kinds == kind]
            self.table[kinds == kind] = np.log(own / own.sum(axis=0))
        self.words = {term[1:]: i for i, term in enumerate(terms) if term[0] == "0"}
        self.grams = {term[1:]: i for i, term in enumerate(terms) if term[0] != "0"}
        self.places: dict[str, int] = {}
        self.evidence: list[np.ndarray] = []

    def word(self, word: str) -> np.ndarray:
        """Evidence of one word for each language."""
        if word in self.words:
            return self.table[self.words[word]]
        marked, total, kinds = f"<{word}>", np.zeros(len(self.languages)), 0
        for at in range(0, len(marked), 4_096):  # scripts without blanks have long runs of letters
            found = []
            for i in range(at, min(at + 4_096, len(marked))):
                for n in range(min(LONGEST, len(marked) - i), 0, -1):
                    if (row := self.grams.get(marked[i:i + n])) is not None:
                        found.append(row)
                        break
            if found:
                total, kinds = total + self.table[found].sum(axis=0), kinds + len(found)
        return 2 * total / max(kinds, 1)

    def scores(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """For each text the likeliest language and its probability; ``und`` and 0 without a letter."""
        split = [WORD.findall((text or "").lower()) for text in texts]
        if len(self.places) > 300_000:
            self.places, self.evidence = {}, []
        for w in set().union(*split).difference(self.places):
            self.places[w] = len(self.evidence)
            self.evidence.append(self.word(w))
        table, out = np.array(self.evidence).reshape(len(self.evidence), len(self.languages)), []
        for words in split:
            if not self.languages or not any(c.isalpha() for w in words for c in w):
                out.append(("und", 0.0))
                continue
            total = table[list(map(self.places.__getitem__, words))].sum(axis=0)
            share = np.exp(total - total.max())
            best = int(share.argmax())
            out.append((self.languages[best], float(share[best] / share.sum())))
        return out


def learn_languages(docs: DataFrame, max_docs: int = 5_000, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang") -> LanguageModel:
    """Fit a model on about ``max_docs`` of the labelled documents, chosen by a hash of the id.

    It keeps all words and n-grams of theirs.
    """
    known = docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    n = known.select(lang_col).count()
    known = known.filter(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < 1_000_000 * min(1.0, max_docs / max(n, 1)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, Counter] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found.setdefault(lang, Counter()).update(WORD.findall(text.lower()))
            for lang, words in found.items():
                terms = Counter({f"0{w}": n for w, n in words.items()})
                for w, n in words.items():
                    for piece in pieces(w):
                        terms[piece] += n
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(terms), pa.string()), pa.array(terms.keys(), pa.string()),
                     pa.array(terms.values(), pa.int64())], names=["lang", "term", "n"])

    counts = known.select(F.col(lang_col).cast("string"), text_col).mapInArrow(count, "lang string, term string, n long")
    found = counts.groupBy("term", "lang").agg(F.sum("n").alias("n")).toArrow()
    terms, langs = (found.column(c).combine_chunks().dictionary_encode() for c in ("term", "lang"))
    order = np.argsort(names := np.array(langs.dictionary.to_pylist(), object))
    table = np.zeros((len(terms.dictionary), len(order)))
    table[terms.indices.to_numpy(), np.argsort(order)[langs.indices.to_numpy()]] = found.column("n").to_numpy()
    return LanguageModel(terms.dictionary.to_pylist(), table, names[order].tolist())


def identify_languages(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang", max_docs: int = 5_000) -> DataFrame:
    """``lang_pred`` and ``score`` for every document, learned from the rows where ``training`` holds.

    Predictions use the text alone. Texts that are null or have no letter, and all
    texts if nothing could be learned, get ``und`` and 0. Among equally likely languages the
    first in alphabetical order wins. Texts are read whole. Repeated rows get equal results; other columns are ignored; an empty table gives an empty result.
    """
    model = docs.sparkSession.sparkContext.broadcast(learn_languages(
        docs.filter(training), max_docs, id_col=id_col, text_col=text_col, lang_col=lang_col))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            found = [x for at in range(0, len(texts), 2_048) for x in model.value.scores(texts[at:at + 2_048])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([lang for lang, _ in found], pa.string()), pa.array(
                [p for _, p in found], pa.float64())], names=[id_col, "lang_pred", "score"])

    schema = docs.select(id_col, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return docs.select(id_col, text_col).mapInArrow(run, schema)
