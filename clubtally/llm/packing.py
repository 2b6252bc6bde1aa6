"""Token sequences for training that never cross documents.

Each document's tokens are cut into pieces whose lengths are powers of two,
longest first, as the binary digits of its length say (after Pouransari et al.,
"Dataset decomposition", 2024).  A piece is a sequence of its own, so nothing is
padded and attention never spans two documents.  Batches draw from one
``bucket``, that is, from sequences of one length.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubtally.llm.tables import with_text

LONGEST = 2048
END_OF_DOCUMENT = 1
# Memory for the words whose ids a task remembers before it starts anew, and what one
# takes besides its letters and ids.
KNOWN_BYTES, WORD_BYTES = 224 << 20, 190
# Letters and numbers up to U+00FF, and words of characters up to there.
_LETTERS, _NUMBERS = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼-¾"
_PLAIN = re.compile(r"[!-~¡-ÿ]+")
# How the tokenizer cuts words before it encodes each part.
_PARTS = re.compile(rf"'(?:s|t|re|ve|m|ll|d)|[{_LETTERS}]+|[{_NUMBERS}]|[^{_LETTERS}{_NUMBERS}]+")
_BEYOND = re.compile(rb"[\xc4-\xff]")


class WordEncoder:
    """Ids of whole texts, encoded word by word.

    The tokenizer drops white space and never joins letters across it, so a
    text's ids are those of its blank-separated words.  Most words of a corpus
    recur, and encoding is by far the slowest step.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        # The same model without the steps that look for special tokens, capitals and parts.
        self.model = Tokenizer(self.tokenizer.model)
        self.model.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, bytes] = {}
        self.room = KNOWN_BYTES

    def words(self, text: bytes) -> list[bytes]:
        """Parts of a text whose ids don't depend on each other."""
        # The tokenizer reads capitals as small letters, but marks special tokens before
        # that.  Beyond U+00FF it may also join letters and accents before.
        if b"<|" not in text:
            if text.isascii():
                text = text.lower()
            elif not _BEYOND.search(text):
                text = text.decode().lower().encode()
        return text.split()

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        if self.room < 0:
            self.forget()
        split = [self.words(t) for t in texts]
        # Looking words up takes most of the time, so each is looked up once.
        coded = [[*map(self.known.get, words)] for words in split]
        new = self.encode_words({w for words, ids in zip(split, coded, strict=True) for w, i in zip(words, ids, strict=True) if i is None})
        self.known.update(new)
        self.room -= sum(map(len, new)) + sum(map(len, new.values())) + WORD_BYTES * len(new)
        return [np.frombuffer(b"".join([new[w] if i is None else i for w, i in zip(words, ids, strict=True)]), "<u4")
                for words, ids in zip(split, coded, strict=True)]

    def encode_words(self, words: set[bytes]) -> dict[bytes, bytes]:
        """Ids of words not remembered, and of their parts; only new parts are encoded."""
        cut = {w: self.parts(w) for w in words}
        new = {p for parts in cut.values() for p in parts if p not in self.known}
        found = self._ids(self.model, new) | self._ids(self.tokenizer, [w for w, parts in cut.items() if not parts])
        for word, parts in cut.items():
            if word not in found:
                found[word] = b"".join([found.get(p) or self.known[p] for p in parts])
        return found

    def parts(self, word: bytes) -> list[bytes]:
        """What the tokenizer encodes apart, each part as a word; nothing if the whole tokenizer has to look at the word."""
        if word.isalpha() and word.islower():
            return [word]
        text = word.decode()
        return [p.encode() for p in _PARTS.findall(text.lower())] if _PLAIN.fullmatch(text) and "<|" not in text else []

    def _ids(self, tokenizer, words: Iterable[bytes]) -> dict[bytes, bytes]:
        coded = tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        return {w: array("I", c.ids).tobytes() for w, c in zip(words, coded, strict=True)}


_encoders: dict[tuple[type, str], WordEncoder] = {}


@contextmanager
def task_encoder(path: str, kind: type[WordEncoder] = WordEncoder, keep_words: bool = False) -> Iterator[WordEncoder]:
    """An encoder whose tokenizer is read once a Python worker; unless ``keep_words``, its words are forgotten when the task ends."""
    if (kind, path) not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoders[kind, path] = kind(path)
    try:
        yield _encoders[kind, path]
    finally:
        if not keep_words:
            _encoders[kind, path].forget()


def piece_lengths(n: int, longest: int = LONGEST) -> list[int]:
    """Powers of two that add up to ``n``, none above ``longest``, in falling order."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


SCHEMA = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "bucket int, ids array<int>")


def text_groups(texts: list[bytes], most: int = 1 << 20) -> Iterator[tuple[int, list[bytes]]]:
    first = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield first, texts[first:i]
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield first, texts[first:]


def pack(docs: DataFrame, tokenizer: str, longest: int = LONGEST, end: int = END_OF_DOCUMENT,
         with_ids: bool = True, keep_words: bool = False) -> DataFrame:
    """One row for each piece of each row of ``docs``.

    The columns are those of ``SCHEMA`` with ``sequence_id`` and ``offset``; the
    piece starts at token ``start`` of the document and at ``offset`` 0 of its
    sequence.

    ``tokenizer`` is the path of a tokenizer file that every task can open.
    ``bucket`` is the binary logarithm of ``length``.  ``ids`` is null unless
    ``with_ids``.  With ``keep_words`` later tasks find the words of earlier ones, which is
    faster but takes memory from whatever runs next.  A null or empty text is the end mark alone.  Repeated rows
    are packed each.  There is no shuffle: a lost task is simply run again, and
    ``sequence_id`` follows from the row's place in the input.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with task_encoder(tokenizer, keep_words=keep_words) as encoder:
            for batch in batches:
                for first, texts in text_groups([t or b"" for t in batch.column("text").to_pylist()]):
                    yield _pieces(batch.column("doc_id"), first, encoder.encode(texts))

    def _pieces(doc_ids: pa.Array, first: int, encoded: list[np.ndarray]) -> pa.RecordBatch:
        at, cells, parts = [], [], []
        for i, ids in enumerate(encoded):
            ids = np.append(ids, np.uint32(end))
            start = 0
            for length in piece_lengths(len(ids), longest):
                own = ids[start : start + length]
                at.append(first + i)
                cells.append((start, length, zlib.crc32(own.tobytes()), len(ids)))
                if with_ids:
                    parts.append(own.view(np.int32))
                start += length
        at = np.array(at)
        start, length, crc, total = np.array(cells, np.int64).T
        ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
        lists = (pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts)))
                 if with_ids else pa.nulls(len(at), pa.list_(pa.int32())))
        return pa.RecordBatch.from_arrays(
            [doc_ids.take(pa.array(at)), pa.array(start), pa.array(length), pa.array(crc),
             pa.array(total), pa.array(np.log2(length).astype(np.int32)), lists],
            ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "bucket", "ids"])

    pieces = with_text(docs, "doc_id").mapInArrow(run, SCHEMA)
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("bigint")})
