"""Counts that describe how a text is written, taken in Python tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from clubtally.llm.words import BLANK_SEPARATED, window_hashes, word_blocks

WINDOW = 5
SYMBOLS = b"#*$%&|<>"
_BLANKS = b" \t\n\r\x0b\x0c"
_INNER = bytes(range(0x80, 0xC0))  # bytes that continue a UTF-8 character
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_DIGITS = b"0123456789"
_MARKS = b"!?"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_distinct", "n_capitals", "n_digits", "n_marks", "n_double_words")
SCHEMA = ", ".join(f"{c} bigint" for c in COUNTS)


def _others(text: bytes, some: bytes) -> int:
    return len(text.translate(None, some))


def _repeats(words: np.ndarray) -> int:
    """Words inside five-word windows that the text has more than once."""
    windows = window_hashes(words, WINDOW)
    if len(windows) < 2:
        return 0
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    again = np.zeros(len(words), bool)
    at = np.concatenate([order[1:][same], order[:-1][same]])
    for j in range(WINDOW):
        again[at + j] = True
    return int(again.sum())


def repeated_lines(lines: list[bytes]) -> int:
    """Lines with a word that equal an earlier line."""
    worded = [x for x in lines if not x.isspace() and x]
    return len(worded) - len(set(worded))


def counts(text: bytes, words: np.ndarray) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text and its word hashes."""
    lines = text.split(b"\n")
    return (len(words), _others(text, _BLANKS + _INNER), len(text) - _others(text, SYMBOLS), repeated_lines(lines),
            _repeats(words), len(lines), len(np.unique(words)), len(text) - _others(text, _CAPITALS),
            len(text) - _others(text, _DIGITS), len(text) - _others(text, _MARKS),
            int((words[1:] == words[:-1]).sum()))


def each_text(texts: list[bytes | None]) -> Iterator[tuple[int, bytes, np.ndarray]]:
    """``(position, text, word hashes)``; a null text counts as empty."""
    for first, hashes, bounds in word_blocks(texts, BLANK_SEPARATED):
        for i in range(len(bounds) - 1):
            yield first + i, texts[first + i] or b"", hashes[bounds[i] : bounds[i + 1]]


def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Puts the counts in the place of the last column, ``text``."""
    for batch in batches:
        rows = [counts(text, words) for _, text, words in each_text(batch.column("text").to_pylist())]
        values = np.array(rows, np.int64).reshape(-1, len(COUNTS)).T
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, values)],
                                         [*batch.schema.names[:-1], *COUNTS])
