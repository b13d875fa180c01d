"""Format-preserving pseudonyms for personal numbers, dates, addresses and secrets.

A value found in a text becomes a number within the range of its format, a keyed
Feistel network permutes that range, and the result is written back in the same
format: a card number stays valid, a date stays a date, separators stay where they
were. The mapping is one to one and depends on the value, its
format and the key alone, so equal values stay linked across documents.
"""

from __future__ import annotations

import datetime
import hashlib
import math
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIGITS, LOWER, UPPER, HEX = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789abcdef"
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()

PATTERN = re.compile(r"""
    (?P<email>(?<![\w.+-])[\w.+-]{1,64}@(?=[\w-]{1,63}\.[\w.-]{1,190}))
  | (?P<secret>(?<![0-9A-Za-z])(?=[A-Fa-f]*[0-9])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![0-9A-Za-z]))
  | (?<![0-9A-Za-z])(?P<access>AKIA[0-9A-Z]{12,124})(?![0-9A-Za-z])
  | (?<![0-9A-Za-z])(?P<account>[A-Z]{2}\d\d(?:\ ?[0-9A-Z]{4}){2,7}(?:\ ?[0-9A-Z]{1,3})?)(?![0-9A-Za-z])
  | (?P<phone>\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}(?!\d))
  | (?P<national>(?:\([2-9]\d\d\)\ ?|(?<![\d.-])[2-9]\d\d[.-])[2-9]\d\d[.-]\d{4}(?![\d-]))
  | (?<![\d.])(?P<address>\d{1,3}(?:\.\d{1,3}){3})(?!\.?\d)
  | (?<!\d)(?P<date>\d{4}(?P<mark>[-./])\d\d(?P=mark)\d\d|\d\d(?P<sign>[-./])\d\d(?P=sign)\d{4})(?!\d)
  | (?<!\d)(?P<social>\d{3}-\d\d-\d{4})(?![\d-])
  | (?<!\d)(?P<card>\d(?:[ -]?\d){12,18})(?!\d)
""", re.VERBOSE | re.ASCII)


#: Every value holds one of these and lies within a line.
HINT = re.compile("[0-9@]|AKIA")


def permute(value: int, size: int, key: bytes, tweak: str) -> int:
    """A keyed one-to-one mapping of 0 .. size - 1: eight Feistel rounds, repeated while outside."""
    left = math.isqrt(max(size - 1, 0)) + 1
    right = -(-size // left)

    def mix(i: int, half: int) -> int:
        return int.from_bytes(hashlib.blake2b(f"{tweak}/{i}/{half}".encode(), key=key).digest(), "big")

    while True:
        a, b = divmod(value, right)
        for i in range(0, 8, 2):
            a = (a + mix(i, b)) % left
            b = (b + mix(i + 1, a)) % right
        value = a * right + b
        if value < size:
            return value


def _letters(text: str, key: bytes, kind: str, alphabets: tuple[str, ...]) -> str:
    """Permute the characters that belong to an alphabet, each within its own; others stay."""
    own = [next((a for a in alphabets if c in a), "") for c in text]
    value, size = 0, 1
    for c, alphabet in zip(text, own):
        if alphabet:
            value, size = value * len(alphabet) + alphabet.index(c), size * len(alphabet)
    value = permute(value, size, key, f"{kind}:{','.join(str(len(a)) for a in own if a)}")
    out = []
    for c, alphabet in zip(reversed(text), reversed(own)):
        if alphabet:
            value, place = divmod(value, len(alphabet))
            c = alphabet[place]
        out.append(c)
    return "".join(reversed(out))


def luhn(digits: str) -> int:
    """The digit that makes a number valid when it follows these digits."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return -sum(d // 10 + d % 10 for d in doubled) % 10


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if luhn(digits[:-1]) != int(digits[-1]):
        return None
    new = _letters(digits[:-1], key, "card", (DIGITS,))
    left = iter(new + str(luhn(new)))
    return re.sub(r"\d", lambda _: next(left), text)


def account_check(country: str, account: str) -> str:
    """The two check digits of an international bank account number."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country) + '00') % 97:02}"


def is_account(text: str) -> bool:
    plain = text.replace(" ", "")
    return len(plain) >= 15 and account_check(plain[:2], plain[4:]) == plain[2:4]


def _account(text: str, key: bytes) -> str | None:
    if not is_account(text):
        return None
    plain = text.replace(" ", "")
    new = _letters(plain[4:], key, f"account {plain[:2]}", (DIGITS, UPPER))
    left = iter(plain[:2] + account_check(plain[:2], new) + new)
    return re.sub("[^ ]", lambda _: next(left), text)


def _date(text: str, key: bytes) -> str | None:
    """Another day of 1900 to 2099; None if no day is written so, or one outside.

    A date with the year last is read day first unless only month first makes a day. The days 1 to
    12 of the months are permuted among themselves, so that the result is read the same way.
    """
    if text[4] in "-./":
        year, month, day = text[:4], text[5:7], text[8:]
        form = f"{{0:04}}{text[4]}{{1:02}}{text[4]}{{2:02}}"
    else:
        day, month, year = text[:2], text[3:5], text[6:]
        form = f"{{2:02}}{text[2]}{{1:02}}{text[2]}{{0:04}}"
        if int(month) > 12:
            day, month, form = month, day, f"{{1:02}}{text[2]}{{2:02}}{text[2]}{{0:04}}"
    try:
        new = datetime.date(int(year), int(month), int(day))
    except ValueError:
        return None
    if not FIRST_DAY <= new.toordinal() <= LAST_DAY:
        return None
    while True:
        new = datetime.date.fromordinal(FIRST_DAY + permute(new.toordinal() - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date"))
        if (new.day > 12) == (int(day) > 12):
            return form.format(new.year, new.month, new.day)


def _address(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    new = permute(int.from_bytes(bytes(parts), "big"), 2**32, key, "address")
    return ".".join(map(str, new.to_bytes(4, "big")))


def _social(text: str, key: bytes) -> str | None:
    def valid(t: str) -> bool:
        return t[:3] not in ("000", "666") and t[0] != "9" and t[4:6] != "00" and t[7:] != "0000"

    if not valid(text):
        return None
    while True:
        text = _letters(text, key, "social", (DIGITS,))
        if valid(text):
            return text


def _country(phone: str) -> str:
    return re.match(r"\+\d{1,3}?(?=\D|\d{9,10}$)|\+\d|", phone).group()


def _phone(text: str, key: bytes) -> str:
    """Another number of the same country; one of country code 1 changes alike with and without that code."""
    def valid(number: str) -> bool:
        digits = re.sub(r"\D", "", number)
        return len(digits) == 10 and digits[0] > "1" and digits[3] > "1"

    country = _country(text)
    number = new = text[len(country):]
    while True:
        new = _letters(new, key, "phone", (DIGITS,))
        if country not in ("", "+1") or valid(new) == valid(number):
            return country + new


CHANGE: dict[str, Callable[[str, bytes], str | None]] = {
    "email": lambda t, key: _letters(t, key, "email", (DIGITS, LOWER, UPPER)),
    "secret": lambda t, key: _letters(t, key, "secret", (HEX,)) if t == t.lower() else _letters(
        t.lower(), key, "secret", (HEX,)).upper(),
    "access": lambda t, key: "AKIA" + _letters(t[4:], key, "access", (DIGITS, UPPER)),
    "account": _account, "phone": _phone, "national": _phone, "address": _address, "date": _date, "social": _social, "card": _card,
}


def _own_part(found: re.Match) -> str:
    """A phone, card or account number without blank-separated parts after it that are not its own.

    It ends at the first blank where it is complete (a phone number with ten digits after the
    country code, a card number with a right check digit) or where another value
    starts that goes on past the match.
    """
    text = found.group()
    if found.lastgroup == "account":
        ends = [len(text), *(blank.start() for blank in reversed(list(re.finditer(" ", text))))]
        return next((text[:end] for end in ends if is_account(text[:end])), text[:4])
    for blank in re.finditer(" ", text) if found.lastgroup in ("phone", "card") else ():
        own = text[:blank.start()]
        if found.lastgroup == "phone":
            digits = re.sub(r"\D", "", own[len(_country(own)):])
            enough, complete = len(digits) >= 7, len(digits) >= 10
        else:
            digits = re.sub(r"\D", "", own)
            enough = len(digits) >= 13
            complete = enough and luhn(digits[:-1]) == int(digits[-1])
        if complete or enough and (other := PATTERN.match(found.string, found.start() + blank.end())) and other.end() > found.end():
            return own
    return text


def pseudonymize_text(text: str, key: bytes) -> tuple[str, int]:
    """The text with every value replaced, and how many were."""
    count = 0

    def change(line: str) -> str:
        nonlocal count
        out, at = [], 0
        while found := PATTERN.search(line, at):
            own = _own_part(found)
            new = CHANGE[found.lastgroup](own, key)
            count += new is not None
            out += [line[at:found.start()], own if new is None else new]
            at = found.start() + len(own)
        return "".join(out) + line[at:]

    if not HINT.search(text):
        return text, 0
    lines = [change(line) if HINT.search(line) else line for line in text.split("\n")]
    return "\n".join(lines), count


def pseudonymize_documents(docs: DataFrame, key: str, text_col: str = "text", count_col: str = "n_replaced") -> DataFrame:
    """Documents with their text changed and ``count_col`` added (an input column of that name is replaced).

    Covers the local part of e-mail addresses, long hexadecimal secrets, access keys,
    phone numbers with a country code or in North American form, IPv4 addresses, dates of
    1900 to 2099, social security numbers, and card and bank account numbers with right
    check digits. Things that only look alike, such as an address with a part over 255 or
    a long number with a wrong check digit, stay. Texts are changed whole, line by line. Null texts stay null; other
    columns pass through; repeated rows change alike; an empty table stays empty.
    """
    docs = docs.drop(count_col)
    place, secret = docs.columns.index(text_col), hashlib.blake2b(key.encode()).digest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                new = [(t, 0) if t is None else pseudonymize_text(t, secret) for t in part.column(place).to_pylist()]
                columns = [*part.columns, pa.array([n for _, n in new], pa.int64())]
                columns[place] = pa.array([t for t, _ in new], pa.string())
                yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, count_col])

    return docs.mapInArrow(run, docs.withColumn(count_col, F.lit(0).cast("long")).schema)
