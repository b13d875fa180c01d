"""Finding passwords, access keys and tokens in texts.

Known forms are found by patterns. Other secrets give themselves away by their
randomness: a window slides over every long string, and where the Shannon entropy
inside it is near what random characters of its class would have, the string is taken
for a secret. The window keeps counts of its characters and corrects them at each step.
"""

from __future__ import annotations

import itertools
import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
LOWER_HEX = re.compile(r"[0-9a-f]{16,}")
#: Every hexadecimal or random string lies in one of these, so that texts are searched for them only once.
LONG = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
KINDS = ("assign", "access", "hex", "entropy")


@dataclass(frozen=True)
class CharacterClass:
    """Strings of these characters; ``least`` is the entropy in bits that a window of a secret has."""

    pattern: re.Pattern
    window: int
    least: float


#: Random hexadecimal digits reach about 3.4 bits in 20 characters, random letters and digits 4.2 bits in 24.
CLASSES = (
    CharacterClass(re.compile(r"(?<![0-9A-Za-z])(?:[0-9a-f]{20,}|[0-9A-F]{20,})(?![0-9A-Za-z])"), 20, 3.0),
    CharacterClass(re.compile(r"[A-Za-z0-9+/_=-]{24,}"), 24, 3.9),
)

#: Strings that look random but are no secrets: addresses of pages and files, UUIDs and embedded images.
ALLOWED = (r"\b[a-z][a-z0-9+.-]*://[^\s\"'<>]+", r"\b[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}\b",
           r"\bdata:[a-z]+/[a-z0-9.+-]+;base64,[A-Za-z0-9+/=]+")

Span = tuple[int, int]


def random_parts(text: str, window: int, least: float) -> list[Span]:
    """The parts of a string covered by windows with an entropy of at least ``least`` bits."""
    if len(text) < window:
        return []
    gain = [k * math.log2(k) if k else 0.0 for k in range(window + 1)]
    limit = window * (math.log2(window) - least) + 1e-9  # entropy = log2(window) - sum(gain) / window
    counts: dict[str, int] = {}
    total, found = 0.0, []
    for end, new in enumerate(text, 1):
        n = counts.get(new, 0)
        counts[new] = n + 1
        total += gain[n + 1 if n < window else n] - gain[n]
        if end > window:
            old = text[end - window - 1]
            n = counts[old]
            counts[old] = n - 1
            total += gain[n - 1] - gain[min(n, window)]
        if end >= window and total <= limit:
            if found and found[-1][1] >= end - window:
                found[-1] = found[-1][0], end
            else:
                found.append((end - window, end))
    return found


def _is_name(text: str) -> bool:
    """Whether a string is a row of words and numbers, such as a file name or a path."""
    return all(part.isalpha() or part.isdigit() for part in re.split(r"[-_/+=]+", text) if part)


def _is_account(text: str) -> bool:
    """Whether a string is a bank account number (IBAN) with a right check number."""
    if not re.fullmatch(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", text):
        return False
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def random_strings(text: str, long: list[Span], allowed: re.Pattern | None) -> list[Span]:
    """Where the long strings of a text are random, apart from allowed ones, names and account numbers."""
    spans, passes = [], None
    for kind, (first, last) in itertools.product(CLASSES, long):
        for match in kind.pattern.finditer(text, first, last):
            own = match.group()
            if _is_name(own) or _is_account(own):
                continue
            parts = random_parts(own, kind.window, kind.least)
            if parts and passes is None:
                passes = [m.span() for m in allowed.finditer(text)] if allowed else []
            spans += [(match.start() + a, match.start() + b) for a, b in parts
                      if not any(x < match.start() + b and match.start() + a < y for x, y in passes)]
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start < merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def secret_spans(text: str, allowed: re.Pattern | None = None) -> list[tuple[str, int, int]]:
    """All secrets of a text as kind, start and end in characters, by start and then in the order of ``KINDS``."""
    spans = []
    if ":" in text or "=" in text:
        spans = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= 12]
    long = [m.span() for m in LONG.finditer(text)]
    for kind, pattern in ((1, ACCESS_KEY), (2, LOWER_HEX)):
        spans += [(m.start(), kind, m.end()) for a, b in long for m in pattern.finditer(text, a, b)]
    known = list(spans)
    spans += [(a, 3, b) for a, b in random_strings(text, long, allowed) if not any(x <= a and b <= y for x, _, y in known)]
    return [(KINDS[kind], start, end) for start, kind, end in sorted(spans)]


def find_secrets(docs: DataFrame, allowed: Sequence[str] = ALLOWED, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The secrets of every document: its id and ``spans`` with ``kind``, ``start`` and ``end`` (exclusive, in characters).

    Kinds are ``assign`` (a value given to a password, secret, token or key), ``access``
    (access key ids), ``hex`` (16 or more hexadecimal digits) and ``entropy`` (other random
    strings that no span above covers). Random strings that touch a match of the ``allowed``
    patterns are left out; known forms are always reported.

    Whole texts are searched, however long, in time proportional to their length. Null and
    empty texts have no spans, repeated rows are searched each, null ids stay, other columns are ignored
    and an empty table gives an empty result.
    """
    passes = re.compile("|".join(f"(?:{p})" for p in allowed)) if allowed else None

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(text.as_py() or "", passes)] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], names=[id_col, "spans"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(search, f"`{id_col}` {id_type}, spans array<struct<kind:string,start:bigint,end:bigint>>")
