"""Personal data replaced by pseudonyms of the same format.

Card numbers, bank accounts, social security numbers, phone numbers, network
addresses, e-mail addresses, hexadecimal keys and dates are found by pattern,
checked (check digits, ranges, the calendar), turned into a number below the
count of values their format has, and permuted by a Feistel network under a
secret key.  The result is a valid value of the format.  Equal values get equal
pseudonyms in all documents, and whoever has the key can restore them.  Only a
card or account number whose neighbours could belong to it may get another one.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from functools import cache
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame

from clubtally.llm.tables import with_text

ROUNDS = 8
_FIRST_DAY, _LAST_DAY = date(1900, 1, 1), date(2099, 12, 31)
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_ACCENTED = "".join(chr(c) for c in range(0xE0, 0x100) if c != 0xF7)
_CLASSES = ("0123456789", _LETTERS, _ACCENTED)


class Permutation:
    """A keyed permutation of the numbers below any given bound."""

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key, digest_size=32).digest()

    def _round(self, tweak: str, number: int, half: int) -> int:
        data = f"{tweak}/{number}/{half}".encode()
        return int.from_bytes(hashlib.blake2b(data, key=self.key, digest_size=64).digest(), "big")

    def apply(self, value: int, count: int, tweak: str, back: bool = False) -> int:
        """The image of ``value``, or its origin if ``back``; results out of range are permuted on."""
        side = isqrt(max(count - 1, 0)) + 1
        while True:
            left, right = divmod(value, side)
            for i in range(ROUNDS):
                if back:
                    left, right = (right - self._round(tweak, ROUNDS - 1 - i, left)) % side, left
                else:
                    left, right = right, (left + self._round(tweak, i, right)) % side
            value = left * side + right
            if value < count:
                return value


def _luhn(digits: str) -> int:
    """The check digit that completes ``digits``."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        total += int(d) if i % 2 else sum(divmod(2 * int(d), 10))
    return -total % 10


def _refill(text: str, digits: str) -> str:
    """``text`` with its digits replaced in order."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in text)


def _digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def _card(text: str, turn: Callable) -> str | None:
    digits = _digits(text)
    if _luhn(digits[:-1]) != int(digits[-1]) or not int(digits):
        return None
    size = len(digits) - 1
    body = f"{turn(int(digits[:-1]), 10**size, f'card{size}'):0{size}}"
    return _refill(text, f"{body}{_luhn(body)}")


def _account(text: str, turn: Callable) -> str | None:
    plain = text.replace(" ", "")
    number = lambda s: int("".join(str(int(c, 36)) for c in s))
    if number(plain[4:] + plain[:4]) % 97 != 1:
        return None
    body = _characters(plain[4:], turn, f"account{plain[:2]}")
    new = iter(f"{plain[:2]}{98 - number(body + plain[:2] + '00') % 97:02}{body}")
    return "".join(c if c == " " else next(new) for c in text)


def _social(text: str, turn: Callable) -> str | None:
    area, group, serial = map(int, text.split("-"))
    if area in (0, 666) or area > 899 or not group or not serial:
        return None
    areas = [a for a in range(1, 900) if a != 666]
    value = turn((areas.index(area) * 99 + group - 1) * 9999 + serial - 1, 898 * 99 * 9999, "social")
    rest, serial = divmod(value, 9999)
    return f"{areas[rest // 99]:03}-{rest % 99 + 1:02}-{serial + 1:04}"


def _phone(text: str, turn: Callable) -> str:
    """The country code stays."""
    code = re.match(r"\+\d{1,3}(?=\D)|\+\d{2}|", text)[0]
    digits = _digits(text[len(code):])
    return code + _refill(text[len(code):], f"{turn(int(digits), 10 ** len(digits), f'phone{len(digits)}'):0{len(digits)}}")


def _address(text: str, turn: Callable) -> str | None:
    parts = [int(x) for x in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, turn(int.from_bytes(bytes(parts), "big"), 1 << 32, "address").to_bytes(4, "big")))


def _characters(text: str, turn: Callable, tweak: str, classes: tuple[str, ...] = _CLASSES) -> str:
    """Letters and digits permuted together, each staying in its class and case."""
    value, count, places = 0, 1, []
    for i, c in enumerate(text):
        low = c.lower()
        if own := next((x for x in classes if low in x), None):
            value, count = value * len(own) + own.index(low), count * len(own)
            places.append((i, own, c != low))
    value, out = turn(value, count, f"{tweak}{count}"), list(text)
    for i, own, capital in reversed(places):
        value, at = divmod(value, len(own))
        out[i] = own[at].upper() if capital else own[at]
    return "".join(out)


def _email(text: str, turn: Callable) -> str:
    """The top-level domain stays."""
    body, _, top = text.rpartition(".")
    return f"{_characters(body, turn, 'email')}.{top}"


def _key(text: str, turn: Callable) -> str | None:
    if text.isdigit() or text.isalpha():
        return None
    value = f"{turn(int(text, 16), 16 ** len(text), f'key{len(text)}'):0{len(text)}x}"
    return value.upper() if text.upper() == text else value


def _date(numbers: list[str], order: tuple[int, int, int]) -> date | None:
    try:
        day = date(*(int(numbers[i]) for i in order))
    except ValueError:
        return None
    return day if _FIRST_DAY <= day <= _LAST_DAY else None


@cache
def _days_like(month: str, day: str, month_first: bool) -> list[int]:
    """Days since the first one that can be written like this month and day.

    If one of the two has a single digit, both keep their number of digits and
    leading zeros.  Month-first dates are those that make no sense day-first.
    """
    def like(number: int, form: str) -> bool:
        return len(month) == len(day) == 2 or (number > 9) == (len(form) == 2 and form[0] != "0")

    days = ((i, _FIRST_DAY + timedelta(i)) for i in range((_LAST_DAY - _FIRST_DAY).days + 1))
    return [i for i, d in days if like(d.month, month) and like(d.day, day) and (d.day > 12 or not month_first)]


def _day(text: str, turn: Callable) -> str | None:
    """Read day-first unless the year leads or only month-first is valid."""
    numbers = re.findall(r"\d+", text)
    orders = ((0, 1, 2),) if len(numbers[0]) == 4 else ((2, 1, 0), (2, 0, 1))
    order, day = next(((o, d) for o in orders if (d := _date(numbers, o))), (None, None))
    if day is None:
        return None
    month_first = order == (2, 0, 1)
    # Equal forms share a list: only the number of digits and a leading zero matter.
    forms = ["0" + "1" * (len(n) - 1) if n[0] == "0" else "1" * len(n) for n in (numbers[order[1]], numbers[order[2]])]
    days = _days_like(*forms, month_first)
    day = _FIRST_DAY + timedelta(days[turn(bisect_left(days, (day - _FIRST_DAY).days), len(days), "day")])
    new = dict(zip(order, (day.year, day.month, day.day), strict=True))
    parts = iter([f"{new[i]:0{len(numbers[i])}}" for i in range(3)])
    return re.sub(r"\d+", lambda m: next(parts), text)


# Kinds in the order in which they are tried at a place.
_NUMBERS = {
    "account": (r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?", _account),
    "key": (r"[0-9a-f]{32,64}|[0-9A-F]{32,64}", _key),
    "phone": (r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4}", _phone),
    "day": (r"\d{4}-\d{2}-\d{2}|\d{1,2}([./])\d{1,2}\1\d{4}", _day),
    "social": (r"\d{3}-\d{2}-\d{4}", _social),
    "address": (r"\d{1,3}(?:\.\d{1,3}){3}", _address),
    "card": (r"\d(?:[ -]?\d){12,18}", _card),
}
_PATTERNS = {kind: (re.compile(rf"(?<![\w+])(?:{pattern})(?!\w)", re.ASCII), change)
             for kind, (pattern, change) in _NUMBERS.items()}
# Kinds whose numbers may be written in groups, so that a neighbour can look like one more group.
_GROUPED = ("account", "card")
# More characters than such a number and what its pattern looks at behind it can have.
_GROUPED_REACH = 64
_USUAL_CARD = re.compile(r"(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5})(?!\w)", re.ASCII)
_EMAIL = re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![A-Za-z0-9])")
_FOUND = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _readings(kind: str, pattern: re.Pattern, text: str, at: int) -> Iterator[re.Match]:
    """Matches from ``at`` on; of grouped numbers also the shorter ones that end at a separator.

    A card in one of the usual layouts comes before longer readings.  Only such
    cards may start inside a longer match, or rows of small numbers would pass.
    """
    if kind not in _GROUPED:
        yield from pattern.finditer(text, at)
        return
    reach = at
    while m := pattern.search(text, at):
        at, inside, reach = m.start() + 1, m.start() < reach, max(reach, m.end())
        if kind == "card" and (usual := _USUAL_CARD.match(text, m.start())):
            yield usual
        while m and not (kind == "card" and inside):
            yield m
            cut = max(m[0].rfind(" "), m[0].rfind("-"))
            m = pattern.match(text, m.start(), m.start() + cut) if cut > 0 else None


def replace_values(text: str, permutation: Permutation, back: bool = False) -> tuple[str, list[tuple[str, int, int]]]:
    """The text with pseudonyms, and ``(kind, start, end)`` of each in the new text."""
    turn = lambda value, count, tweak: permutation.apply(value, count, tweak, back)
    found: list[tuple[int, int, str, str]] = []
    # Ranges that earlier kinds took, in order.
    taken: list[tuple[int, int]] = []

    def is_free(start: int, end: int) -> bool:
        before = bisect_left(taken, (end,)) - 1
        return before < 0 or taken[before][1] <= start

    def first(kind: str, pattern: re.Pattern, change: Callable, text: str, at: int, shift: int = 0) -> tuple[int, int, str] | None:
        """The first value from ``at`` on; its range starts ``shift`` characters further on than in ``text``."""
        for m in _readings(kind, pattern, text, at):
            if is_free(m.start() + shift, m.end() + shift) and (new := change(m[0], turn)) is not None:
                return m.start() + shift, m.end() + shift, new
        return None

    def take(kind: str, pattern: re.Pattern, change: Callable) -> None:
        at, own = 0, []
        while value := first(kind, pattern, change, text, at):
            start, end, new = value
            if kind in _GROUPED:
                # A pseudonym that would be read together with its neighbours could not be restored; the next one is taken.
                low = max(at - 1, 0)
                before, after = text[low:start], text[end : end + _GROUPED_REACH]
                while first(kind, pattern, change, before + new + after, at - low, low)[:2] != (start, end):
                    new = change(new, turn)
            own.append((start, end, kind, new))
            at = end
        found.extend(own)
        taken[:] = sorted(taken + [x[:2] for x in own])

    if "@" in text:
        take("email", _EMAIL, _email)
    if re.search(r"\d", text):
        for kind, (pattern, change) in _PATTERNS.items():
            take(kind, pattern, change)
    out, spans, at, size = [], [], 0, 0
    for start, end, kind, new in sorted(found):
        out += [text[at:start], new]
        size += start - at
        spans.append((kind, size, size + len(new)))
        at, size = end, size + len(new)
    return "".join([*out, text[at:]]), spans


def pseudonymise(docs: DataFrame, key: bytes, *columns: str, back: bool = False) -> DataFrame:
    """The given columns, ``text`` with pseudonyms, and ``found``.

    ``found`` lists kind and range, in characters of the new text, of each
    pseudonym.  A null text stays null and an empty one empty, without any.
    The time for a text grows with its length, however many values it has.
    Values that fail their check are left as they are.  With ``back`` and the
    same key, pseudonyms turn into the values they stand for.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        permutation = Permutation(key)
        for batch in batches:
            texts, spans = [], []
            for data in batch.column("text").to_pylist():
                text, own = replace_values((data or b"").decode(), permutation, back)
                texts.append(None if data is None else text)
                spans.append([{"kind": k, "start": a, "end": b} for k, a, b in own])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(spans, _FOUND)],
                [*batch.schema.names[:-1], "text", "found"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*columns).schema)
    return with_text(docs, *columns).mapInArrow(
        run, f"{kept}, text string, found array<struct<kind:string,start:int,end:int>>")
