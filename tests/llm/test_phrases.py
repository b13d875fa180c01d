"""Phrase mining against plain counting, and counting quotient filters against their input."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pytest

from panelwise.llm import phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_phrases(rows, min_count, top):
    """Count every run of up to five words and score each cut with whole numbers."""
    found, n = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, 6):
                found[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in found.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1)
                  if j - i < len(p) and f[p[i:j]] == a}
        scored = []
        for p in often.keys() - inside:
            score, k = min((1000 * f[p] * n[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, n[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with fixed phrases, rare words, nulls, blanks, other alphabets and one long text."""
    rng = random.Random(11)
    pool = ["New York City", "new york", "straße zum ÉTÉ", "a", "a a a", "the", "The end", "x\ty", "été", "und", "rare", "of the"]
    rows = [(None, "one two three. ONE two, three"), ("en", None), (None, None), ("en", ""), ("de", "  \n\t "), ("", "no name no name")]
    for i in range(120):
        words = rng.choices(pool, k=rng.randint(1, 30)) + [f"only{i}"]
        rows.append((rng.choice(["en", "en", "en", "de", None]), rng.choice([" ", "  ", ". ", "\n"]).join(words)))
    return rows + rows[20:30] + [("en", " ".join(rng.choices(pool, k=20_000)))]


@pytest.mark.parametrize("most_broadcast, top", [(1 << 24, 2000), (3, 2000), (1 << 24, 4)])
def test_phrases_match_plain_counting(spark, texts, most_broadcast, top):
    docs = spark.createDataFrame([(*r, 1, "x") for r in texts], "lang string, text string, id int, word string").repartition(3)
    got = phrases.mine_phrases(docs, min_count=6, top=top, most_broadcast=most_broadcast)
    assert sorted(map(tuple, got.collect())) == plain_phrases(texts, 6, top)


def test_no_texts_give_no_phrases(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "lang string, text string")).collect() == []


@pytest.mark.parametrize("bits", [1, 2, 7, 16, 33, 63, 64])
def test_filters_keep_every_entry_and_count(bits):
    rng = np.random.default_rng(bits)
    entries = np.unique(rng.integers(0, 1 << bits, 500, dtype=np.uint64, endpoint=False) if bits < 64 else
                        rng.integers(0, 1 << 64, 500, dtype=np.uint64))
    turn = phrases.Permutation(bits)
    assert len(np.unique(turn.apply(entries))) == len(entries) and (turn.undo(turn.apply(entries)) == entries).all()
    counts = rng.choice([1, 2, 254, 255, 256, 1 << 40], len(entries))
    back = phrases.unpack_filter(phrases.pack_filter(entries, counts, bits), bits)
    assert (back[0] == entries).all() and (back[1] == counts).all()
    half = phrases.merge_filters([(entries, counts), (entries[::2], counts[::2])])
    assert (half[0] == entries).all() and (half[1] == counts * np.where(np.arange(len(entries)) % 2, 1, 2)).all()
