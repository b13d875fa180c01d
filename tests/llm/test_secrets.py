"""Secret scans on made-up credentials, and windows of random characters against their plain entropy."""

from __future__ import annotations

import collections
import math
import random

from panelwise.llm import secrets


def entropy(text):
    return -sum(n / len(text) * math.log2(n / len(text)) for n in collections.Counter(text).values())


def test_windows_match_their_entropy():
    rng = random.Random(3)
    for _ in range(500):
        text = "".join(rng.choices("ab01cdef"[:rng.randint(1, 8)], k=rng.randint(0, 40)))
        window, least = rng.randint(1, 12), rng.choice([0.0, 0.5, 1.0, 1.5, 2.0, 2.5])
        want = {i for a in range(len(text) - window + 1) if entropy(text[a:a + window]) >= least - 1e-9 for i in range(a, a + window)}
        assert {i for a, b in secrets.random_parts(text, window, least) for i in range(a, b)} == want


def test_secrets_of_every_kind(spark):
    # none of these credentials is real
    key, number = "9f8A7d6C5b4e3D2c1Ba0ZyXwVu19Qq", "0123456789abcdef"
    cases = {
        f"é my Password = 'abcdefgh1234' {number}": [("assign", 5, 29), ("hex", 31, 47)],
        f"token:{number}": [("assign", 0, 22), ("hex", 6, 22)],
        "token: short password:abcdefgh1234": [("assign", 13, 34)],
        "token:password:abcdefgh1234": [],  # the first match takes the second key word and is too short
        "AKIAABCDEFGHIJKLMN AKIAABCDEFGHIJKLM": [("access", 0, 18)],
        f"see {key}.": [("entropy", 4, 34)],
        f"https://example.org/{key} 123e4567-e89b-12d3-a456-426614174000": [],
        "GB82WEST12345698765432 report_2024_final_version_12_of_the_year zzzzzzzzzzzzzzzzzzzzzzzzzzzz1": [],
        "": [], None: [], "x" * 300_000 + " " + number: [("hex", 300_001, 300_017)],
    }
    rows = [(None if i == 0 else i, text, "clash") for i, text in enumerate(cases)]
    found = secrets.find_secrets(spark.createDataFrame(rows + rows[:1], "doc_id long, text string, spans string")).collect()
    assert sorted((r["doc_id"] or 0, [tuple(s) for s in r["spans"]]) for r in found) == sorted(
        (i, spans) for i, spans in [*enumerate(cases.values()), (0, next(iter(cases.values())))])
    every = secrets.find_secrets(spark.createDataFrame([(1, f"https://example.org/{key}")], "doc_id int, text string"), allowed=())
    assert [s["kind"] for s in every.first()["spans"]] == ["entropy"]


def test_empty_table_has_no_secrets(spark):
    assert secrets.find_secrets(spark.createDataFrame([], "doc_id long, text string")).collect() == []
