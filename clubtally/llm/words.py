"""Words of texts as 64-bit hashes, computed for a block of texts at a time.

Hashing words in numpy costs a few nanoseconds a byte, so jobs that compare
word sequences never build Python strings for single words.  Memory is bounded
by the block size, or by one text's word count when a text is longer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK_BYTES = 1 << 20
_SPACE = 32
_U = np.uint64


def _table(delimiters: set[int], lower: bool) -> bytes:
    out = bytearray(range(256))
    if lower:
        for c in range(ord("A"), ord("Z") + 1):
            out[c] = c + 32
    for c in range(256):
        if out[c] in delimiters:
            out[c] = _SPACE
    return bytes(out)


_BLANKS = {0x20, *range(0x09, 0x0E)}
_NON_ALNUM = {*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)}
# How bytes of a UTF-8 text map before it is split at spaces.
BLANK_SEPARATED = _table(_BLANKS, lower=False)
BLANK_SEPARATED_LOWER = _table(_BLANKS, lower=True)
ALPHANUMERIC_LOWER = _table(_NON_ALNUM, lower=True)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the finaliser of splitmix64)."""
    x = x ^ (x >> _U(30))
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


_GOLDEN = _U(0x9E3779B97F4A7C15)
_BYTE = mix(np.arange(1, 257, dtype=_U) * _GOLDEN)
_PLACE = mix(np.arange(1001, 1065, dtype=_U) * _GOLDEN) | _U(1)
_BASE = 0x5851F42D4C957F2D
_powers = np.ones(1, _U), np.ones(1, _U)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 4096)
        steps = np.full((2, size), _U(1))
        steps[0, 1:] = _U(_BASE)
        steps[1, 1:] = _U(pow(_BASE, -1, 1 << 64))
        _powers = np.cumprod(steps[0]), np.cumprod(steps[1])
    return _powers


def _hash_buffer(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every space-separated word."""
    chars = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(chars) + 2, bool)
    np.not_equal(chars, _SPACE, out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[0::2], edges[1::2]
    power, inverse = _power_tables(len(chars) + 1)
    sums = np.zeros(len(chars) + 1, _U)
    np.cumsum(_BYTE[chars] * power[: len(chars)], out=sums[1:])
    value = (sums[ends] - sums[starts]) * inverse[starts]
    return starts, mix(value + (ends - starts).astype(_U) * _GOLDEN)


def _pieces(data: bytes) -> Iterator[bytes]:
    """A long text in parts that end between words."""
    at = 0
    while at < len(data):
        end = at + BLOCK_BYTES
        if end < len(data):
            cut = data.rfind(b" ", at, end)
            cut = cut if cut > at else data.find(b" ", end)
            end = cut if cut > at else len(data)
        yield data[at:end]
        at = end


def word_blocks(texts: list[bytes | None], table: bytes) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first text, word hashes, bounds)`` of consecutive blocks of texts.

    Text ``first + i`` has the hashes ``bounds[i]`` to ``bounds[i + 1]``.
    """
    block: list[bytes] = []
    first = size = 0
    for i, text in enumerate(texts):
        data = (text or b"").translate(table)
        if block and size + len(data) > BLOCK_BYTES:
            yield first, *_joined(block)
            block, first, size = [], i, 0
        if len(data) > BLOCK_BYTES:
            hashes = np.concatenate([_hash_buffer(p)[1] for p in _pieces(data)])
            yield i, hashes, np.array([0, len(hashes)])
            first = i + 1
            continue
        block.append(data)
        size += len(data) + 1
    if block:
        yield first, *_joined(block)


def _joined(block: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    starts, hashes = _hash_buffer(b" ".join(block))
    offsets = np.cumsum([0] + [len(b) + 1 for b in block])
    return hashes, np.searchsorted(starts, offsets)


def window_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash of the ``k`` words from each position on; empty if there are fewer."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, _U)
    out = np.full(n, k, _U) * _GOLDEN
    for j in range(k):
        out += hashes[j : j + n] * _PLACE[j]
    return mix(out)
