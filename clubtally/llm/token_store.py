"""Documents as token ids in compact files, from which single documents can be read.

Each document's ids are compressed on their own, so that one can be read without
its neighbours.  Short texts compress badly that way; a zstandard dictionary that
all documents share, trained on ids of some of them, makes up for it.

A store is a folder of three tables:

* ``blocks``: documents in ascending order of ``doc_id``, some hundred a row:
  ``frames`` holds their compressed ids one behind the other, ``offsets`` where
  each ends, ``doc_ids`` and ``sizes`` their ids and numbers of tokens,
  ``dictionary`` the hash of the dictionary they need, ``first_doc`` and
  ``last_doc`` what to look for;
* ``parts``: the number of tokens before each part, a part being what one task wrote;
* ``dictionary``: the dictionary and its hash.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubtally.llm.packing import WORD_BYTES, WordEncoder, task_encoder, text_groups
from clubtally.llm.tables import with_text

END_OF_DOCUMENT = 0
# Documents that the dictionary learns from, at most, and their characters; it serves short ones.
SAMPLE, SAMPLE_CHARS = 2000, 8000
DICTIONARY_BYTES = 64 << 10
LEVEL = 3
# A block is full with so many bytes of compressed ids.
BLOCK_BYTES = 256 << 10
_BLOCKS = ("part int, start bigint, first_doc bigint, last_doc bigint, tokens bigint, doc_ids array<bigint>, sizes array<bigint>, "
           "offsets array<bigint>, width int, dictionary string, frames binary")
# White space whose cuts depend on what is around it, and how to cut texts that have some.
_RUNS = (b"  ", b"\n\n", b" \n", b"\n ", b"\t", b"\r", b"\v", b"\f")
_WIDE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
_CUTS = re.compile(r"(?=[ \n]\S)|(?<=\n)(?=\S)")
# White space, or letters that may be some, or a special token.
_ODD = re.compile(rb"[\x00-\x20]|<\||" + _WIDE.pattern)
_JOINED = 64
# Bytes of text whose words are looked up together.
_TOGETHER = 4 << 20
# An apostrophe may belong to a contraction, an angle bracket to a special token.
_MARKS = b"!\"#$%&()*+,-./:;=?@[\\]^_`{|}~"


class ByteLevelEncoder(WordEncoder):
    """For tokenizers that keep white space and put a single blank before the word behind it.

    A word is a stretch of text with the blank before it, so a text is its words
    one behind the other.
    """

    def words(self, text: bytes) -> list[bytes] | None:
        """The words of a text with special tokens or unusual white space; none for others, which are cut at blanks and line breaks."""
        if b"<|" in text:
            return [text]
        if not any(run in text for run in _RUNS) and (text.isascii() or not _WIDE.search(text)):
            return None
        return [p.encode() for p in _CUTS.split(text.decode()) if p]

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Looks up each distinct word of all ``texts`` once."""
        if self.room < 0:
            self.forget()
        data = b"".join(texts)
        letters, firsts = np.frombuffer(data, np.uint8), np.cumsum([0, *map(len, texts)])
        cut = (letters == 32) | (letters == 10)
        cut[1:] |= (letters[:-1] == 10) & (letters[1:] > 32)
        cut[firsts[firsts < len(data)]] = True
        for text, first in zip(texts, firsts.tolist(), strict=False):
            if words := self.words(text):
                cut[first : first + len(text)] = False
                cut[first + np.cumsum([0, *map(len, words[:-1])])] = True
        starts = np.flatnonzero(cut)
        ends = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
        words = pa.Array.from_buffers(pa.binary(), len(starts), [None, ends, pa.py_buffer(data)]).dictionary_encode()
        # Far faster than a list made by Arrow.
        _, ends, letters = words.dictionary.buffers()
        ends, letters = np.frombuffer(ends, np.int32)[: len(words.dictionary) + 1].tolist(), letters.to_pybytes() if letters else b""
        distinct = [letters[a:b] for a, b in zip(ends, ends[1:], strict=False)]
        ids = [*map(self.known.get, distinct)]
        new = self.encode_words({w for w, i in zip(distinct, ids, strict=True) if i is None})
        self.known.update(new)
        self.room -= sum(map(len, new)) + sum(map(len, new.values())) + WORD_BYTES * len(new)
        ids = [new[w] if i is None else i for w, i in zip(distinct, ids, strict=True)]
        sizes = np.append(0, np.cumsum(np.array([*map(len, ids)], np.int64)[words.indices.to_numpy()])) // 4
        found = np.frombuffer(pa.array(ids, pa.binary()).take(words.indices).buffers()[2] or b"", "<u4")
        at = sizes[np.searchsorted(starts, firsts)].tolist()
        return [found[a:b] for a, b in zip(at, at[1:], strict=False)]

    def encode_words(self, words: set[bytes]) -> dict[bytes, bytes]:
        """Ids of words not remembered; marks behind a letter or digit are encoded apart from it."""
        whole, marked = set(), []
        for word in words:
            core = word.rstrip(_MARKS)
            if len(core) < len(word) and core[-1:].isalnum():
                marks = word[len(core):]
                marked.append((word, core, marks))
                whole.update(p for p in (core, marks) if p not in self.known)
            else:
                whole.add(word)
        found = self.encode_whole(list(whole))
        for word, core, marks in marked:
            found[word] = (found.get(core) or self.known[core]) + (found.get(marks) or self.known[marks])
        return found

    def encode_whole(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Encodes words without white space but the blank before them many at a time, a line break between each two."""
        plain = [w for w in words if w != b" " and not _ODD.search(w, w[:1] == b" ")]
        coded = self.tokenizer.encode_batch_fast(
            [b"\n".join([*plain[i : i + _JOINED], b""]).decode() for i in range(0, len(plain), _JOINED)], add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(c.ids for c in coded), np.uint32)
        line_break = self.tokenizer.token_to_id("\u010a")
        ends = (4 * np.flatnonzero(ids == line_break)).tolist()
        data = ids.tobytes()
        found = {w: data[a:b] for w, a, b in zip(plain, [0, *(e + 4 for e in ends[:-1])], ends, strict=True)} if plain else {}
        rest = [w for w in words if w not in found]
        coded = self.tokenizer.encode_batch_fast([w.decode() for w in rest], add_special_tokens=False)
        return found | {w: np.array(c.ids, np.uint32).tobytes() for w, c in zip(rest, coded, strict=True)}


def _serialised(encoder: WordEncoder, texts: list[bytes], end: int) -> list[bytes]:
    kind = f"<u{_width(encoder)}"
    return [np.append(ids, np.uint32(end)).astype(kind).tobytes() for ids in encoder.encode(texts)]


def _width(encoder: WordEncoder) -> int:
    """Bytes of an id."""
    return 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else 4


def train_dictionary(docs: DataFrame, tokenizer: str, end: int = END_OF_DOCUMENT) -> bytes:
    """A dictionary from up to ``SAMPLE`` short documents, spread by a hash over the whole table.

    It bears on the size of the files alone.  Without such documents it is empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with task_encoder(tokenizer, ByteLevelEncoder) as encoder:
            for batch in batches:
                yield pa.RecordBatch.from_arrays([pa.array(_serialised(encoder, batch.column("text").to_pylist(), end), pa.binary())], ["ids"])

    every = max(1, docs.count() // SAMPLE)
    some = docs.where(F.char_length("text").between(1, SAMPLE_CHARS) & (F.pmod(F.xxhash64("doc_id", "text"), F.lit(every)) == 0))
    samples = sorted(bytes(r[0]) for r in with_text(some.limit(SAMPLE)).mapInArrow(run, "ids binary").collect())
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        # Too few samples to find what they have in common: they serve as they are.
        content = b"".join(samples)[-DICTIONARY_BYTES:]
        return content if len(content) >= 8 else b""


def _codec(dictionary: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def _hash(dictionary: bytes) -> str:
    return hashlib.sha256(dictionary).hexdigest()


def _write_blocks(tokenizer: str, dictionary: bytes, end: int, keep_words: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=LEVEL, **_codec(dictionary)).compress
        part, start = TaskContext.get().partitionId(), 0
        doc_ids, sizes, frames, full = [], [], [], 0

        def block() -> pa.RecordBatch:
            known = [d for d in doc_ids if d is not None]
            row = {"part": part, "start": start, "first_doc": known[0] if known else None, "last_doc": known[-1] if known else None,
                   "tokens": sum(sizes), "doc_ids": doc_ids, "sizes": sizes, "offsets": np.cumsum([len(f) for f in frames]),
                   "width": width, "dictionary": _hash(dictionary), "frames": b"".join(frames)}
            kinds = {"part": pa.int32(), "width": pa.int32(), "doc_ids": pa.list_(pa.int64()), "sizes": pa.list_(pa.int64()),
                     "offsets": pa.list_(pa.int64()), "dictionary": pa.string(), "frames": pa.binary()}
            return pa.RecordBatch.from_arrays([pa.array([v], kinds.get(k, pa.int64())) for k, v in row.items()], list(row))

        with task_encoder(tokenizer, ByteLevelEncoder, keep_words) as encoder:
            width = _width(encoder)
            for batch in batches:
                ids = batch.column("doc_id").to_pylist()
                for first, texts in text_groups([t or b"" for t in batch.column("text").to_pylist()], _TOGETHER):
                    for i, data in enumerate(_serialised(encoder, texts, end), first):
                        doc_ids.append(ids[i])
                        sizes.append(len(data) // width)
                        frames.append(compress(data))
                        full += len(frames[-1])
                        if full >= BLOCK_BYTES:
                            yield block()
                            start += sum(sizes)
                            doc_ids, sizes, frames, full = [], [], [], 0
            if doc_ids:
                yield block()
    return run


def write_token_store(docs: DataFrame, tokenizer: str, folder: str, end: int = END_OF_DOCUMENT, keep_words: bool = False) -> None:
    """Encodes every row of ``docs`` and replaces the store in ``folder``.

    ``tokenizer`` is the path of a byte-level tokenizer file that every task can
    open; ``end`` follows each document.  Null and empty texts are that id alone.
    Repeated rows are kept; rows without a ``doc_id`` come first.  With
    ``keep_words`` later tasks find the words of earlier ones, which is faster but
    takes memory from whatever runs next.
    """
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, tokenizer, end)
    ordered = (with_text(docs.repartitionByRange("doc_id", F.xxhash64("text")), "doc_id")
               .sortWithinPartitions("doc_id", F.xxhash64("text")))
    ordered.mapInArrow(_write_blocks(tokenizer, dictionary, end, keep_words), _BLOCKS).write.mode("overwrite").parquet(f"{folder}/blocks")
    # A row for each task that wrote.
    totals = spark.read.parquet(f"{folder}/blocks").groupBy("part").agg(F.sum("tokens")).orderBy("part").collect()
    before = np.cumsum([0, *(n for _, n in totals)]).tolist()
    starts = [(part, start) for (part, _), start in zip(totals, before, strict=False)]
    spark.createDataFrame(starts, "part int, part_start bigint").coalesce(1).write.mode("overwrite").parquet(f"{folder}/parts")
    spark.createDataFrame([(_hash(dictionary), bytearray(dictionary))], "hash string, content binary").write.mode("overwrite").parquet(f"{folder}/dictionary")


def read_token_store(spark: SparkSession, folder: str, only: list[int] | None = None, with_ids: bool = True) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32, ids`` of the documents in a store.

    ``start`` counts the tokens of all documents before, ``ids_crc32`` is that of
    the ids as little-endian 32-bit numbers, ``ids`` is null unless ``with_ids``.
    With ``only`` just the blocks that may hold these documents are read, and just
    their ids are decompressed.
    """
    wanted = None if only is None else frozenset(only)
    known, content = spark.read.parquet(f"{folder}/dictionary").first()
    content = bytes(content)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor(**_codec(content)).decompress
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary"] != known:
                    raise ValueError(f"a block needs the dictionary {row['dictionary']}; the store has {known}")
                starts = row["part_start"] + row["start"] + np.cumsum([0, *row["sizes"]])
                ends, found = row["offsets"], ([], [], [], [], [])
                for i, doc_id in enumerate(row["doc_ids"]):
                    if wanted is None or doc_id in wanted:
                        data = decompress(row["frames"][ends[i - 1] if i else 0 : ends[i]])
                        ids = np.frombuffer(data, f"<u{row['width']}").astype("<u4")
                        for column, value in zip(found, (doc_id, starts[i], len(ids), zlib.crc32(ids.tobytes()), ids if with_ids else None), strict=True):
                            column.append(value)
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, pa.int64()) for c in found[:4]), pa.array(found[4], pa.list_(pa.int32()))],
                    ["doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    blocks = spark.read.parquet(f"{folder}/blocks")
    if wanted is not None:
        inside = [F.lit(d).between(F.col("first_doc"), F.col("last_doc")) for d in sorted(wanted)]
        blocks = blocks.where(F.lit(False) if not inside else F.array_contains(F.array(*inside), True))
    return blocks.join(spark.read.parquet(f"{folder}/parts"), "part").mapInArrow(
        run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, ids array<int>")
