"""Probability of texts under a subword unigram model, summed over all segmentations.

The pieces come from an existing tokenizer's vocabulary, their probabilities
from how often that tokenizer uses them in the training documents.  A word is a
lattice of all ways to write it in pieces, single bytes included; a forward
recursion in log space adds up their probabilities (Kudo, "Subword
regularization", 2018).  No piece spans two words, so a text's probability is
the product over its words and an end mark, and each distinct word is worked out
once.

The same pass gives a word unigram model with one added to each count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubtally.llm.tables import with_text
from clubtally.llm.words import BLANK_SEPARATED_LOWER, mix, word_blocks

# Up to so many of the most frequent words have their values in every task; the others are joined.
SHARED_WORDS = 500_000
# Counts are told apart in so many steps for each doubling when the frequent words are chosen.
COUNT_STEPS = 8
_U = np.uint64
_BASE = _U(0x2545F4914F6CDD1D)


class Pieces:
    """A vocabulary's pieces as bytes, a leading blank marking the start of a word."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.texts: list[bytes | None] = []
        for i in range(self.model.get_piece_size()):
            if self.model.is_byte(i):
                self.texts.append(bytes([int(self.model.id_to_piece(i)[3:5], 16)]))
            elif self.model.is_control(i) or self.model.is_unknown(i):
                self.texts.append(None)
            else:
                self.texts.append(self.model.id_to_piece(i).replace("▁", " ").encode())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their places in training texts, added up for some texts at a time."""
    for batch in batches:
        counts = {True: Counter(), False: Counter()}
        size = 0
        texts = batch.column("text").to_pylist()
        for i, (text, train) in enumerate(zip(texts, batch.column("train").to_pylist(), strict=True)):
            data = (text or b"").translate(BLANK_SEPARATED_LOWER)
            counts[train].update(data.split())
            size += len(data)
            if size > 1 << 25 or i == len(texts) - 1:
                seen, other = counts[True], counts[False].keys() - counts[True].keys()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([*seen, *other], pa.binary()), pa.array([*seen.values(), *[0] * len(other)], pa.int64())],
                    ["word", "count"])
                counts, size = {True: Counter(), False: Counter()}, 0


def _count_pieces(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(path)
        totals = np.zeros(len(pieces.texts))
        for batch in batches:
            words = [w.decode() for w in batch.column("word").to_pylist()]
            ids = pieces.model.encode(words, num_threads=1)
            sizes = [len(x) for x in ids]
            flat = np.fromiter((i for x in ids for i in x), np.int64, sum(sizes))
            totals += np.bincount(flat, np.repeat(batch.column("count").to_numpy(), sizes), len(totals))
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used].astype(np.int64))], ["piece", "count"])
    return run


class Lattice:
    """Log probabilities of words, each over all of its segmentations."""

    def __init__(self, logs: dict[bytes, float]):
        keys = np.array([self._key(p) for p in logs], _U)
        order = np.argsort(keys)
        self.keys = np.append(keys[order], [_U(2**64 - 1)] * 4)
        self.logs = np.append(np.array(list(logs.values()))[order], [-np.inf] * 4)
        self.first = np.searchsorted(self.keys, np.arange(1 << 20, dtype=_U) << _U(44)).astype(np.int32)
        slots = np.bincount((keys >> _U(44)).astype(np.int64))
        self.most = int(slots.max(initial=1))
        self.longest = max(map(len, logs))

    @staticmethod
    def _key(piece: bytes) -> int:
        value = 0
        for c in piece:
            value = (value * int(_BASE) + c + 1) % 2**64
        return int(mix(np.array([value], _U))[0])

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        at = self.first[keys >> _U(44)]
        out = np.full(keys.shape, -np.inf)
        for step in range(self.most):
            near = np.minimum(at + step, len(self.keys) - 1)
            out = np.where(self.keys[near] == keys, self.logs[near], out)
        return out

    def words(self, words: list[bytes]) -> np.ndarray:
        """Words of one length at a time, as a matrix of bytes."""
        out = np.empty(len(words))
        sizes = np.array([len(w) for w in words], np.int64)
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            chars = np.frombuffer(b"".join([words[i] for i in at]), np.uint8).reshape(len(at), size)
            out[at] = self._forward(np.concatenate([np.full((len(at), 1), 32, np.uint8), chars], axis=1))
        return out

    def _forward(self, chars: np.ndarray) -> np.ndarray:
        count, size = chars.shape
        sums = np.full((count, size + 1), -np.inf)
        sums[:, 0] = 0
        # Values of the pieces that end at the current byte, by where they start.
        values = np.zeros((count, 0), _U)
        for end in range(1, size + 1):
            values = np.concatenate([values, np.zeros((count, 1), _U)], axis=1)[:, -self.longest:]
            values = values * _BASE + (chars[:, end - 1 : end].astype(_U) + _U(1))
            paths = sums[:, end - values.shape[1] : end] + self._look_up(mix(values))
            best = paths.max(axis=1)
            sums[:, end] = best + np.log(np.exp(paths - best[:, None]).sum(axis=1))
        return sums[:, size]


def _score_words(lattice: Lattice):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            hashes = [h for _, h, _ in word_blocks([b" ".join(words)], BLANK_SEPARATED_LOWER)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(hashes).view(np.int64)), batch.column("count"), pa.array(lattice.words(words) / np.log(10))],
                ["word", "count", "log_lattice"])
    return run


def _score_texts(shared):
    """Sums over each text's frequent words, and a row for each other word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, values = shared.value
        for batch in batches:
            rows = batch.column("row").to_numpy()
            for first, hashes, bounds in word_blocks(batch.column("text").to_pylist(), BLANK_SEPARATED_LOWER):
                size = len(bounds) - 1
                doc = np.repeat(np.arange(size), np.diff(bounds))
                at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
                found = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
                sums = [np.bincount(doc[found], values[i][at[found]], size) for i in range(3)]
                own = rows[first : first + size]
                # A text's own row carries its sums; its word matches no other.
                rare_doc, rare = doc[~found], hashes[~found]
                word = np.concatenate([mix(own.astype(_U)), rare]).view(np.int64)
                pad = lambda x: np.concatenate([x, np.zeros(len(rare), x.dtype)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([own, own[rare_doc]])),
                     *(pa.concat_arrays([batch.column(c).slice(first, size), pa.nulls(len(rare), batch.column(c).type)])
                       for c in ("doc_id", "held_out")), pa.array(word),
                     pa.array(np.concatenate([np.zeros(size, bool), np.ones(len(rare), bool)])),
                     pa.array(pad(np.diff(bounds).astype(np.int64))), pa.array(pad(sums[0].astype(np.int64))),
                     pa.array(pad(sums[1])), pa.array(pad(sums[2]))],
                    ["row", "doc_id", "held_out", "word", "rare", "n_words", "n_known", "log_words", "log_lattice"])
    return run


def frequent_words(values: DataFrame, most: int = SHARED_WORDS) -> DataFrame:
    """The words above some count, chosen so that they are at most ``most``."""
    step = F.floor(F.log2(F.col("count") + 1) * COUNT_STEPS)
    room, lowest = most, None
    for at, words in values.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        room -= words
        if room < 0:
            break
        lowest = at
    return values.where(F.lit(False) if lowest is None else step >= lowest)


def score_texts(docs: DataFrame, held_out: Column, vocabulary: str) -> DataFrame:
    """Log10 probabilities of every row of ``docs`` under both models.

    ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.
    Words are separated by blanks, without regard to the case of A-Z, and an end
    mark follows them.  Both models learn from the rows that are not held out.
    ``vocabulary`` is the path of a piece model that every task can open.  Null
    and empty texts are an end mark alone; repeated rows count each time.
    """
    spark = docs.sparkSession
    words = (with_text(docs, (~held_out).alias("train")).mapInArrow(_count_words, "word binary, count bigint")
             .groupBy("word").agg(F.sum("count").alias("count")).checkpoint())
    ends = docs.where(~held_out).count()
    distinct, total = words.where("count > 0").agg(F.count("*"), F.coalesce(F.sum("count"), F.lit(0))).first()
    distinct, total = distinct + (ends > 0), total + ends

    pieces = Pieces(vocabulary)
    used = np.ones(len(pieces.texts) + 1)
    for piece, count in (words.where("count > 0").mapInArrow(_count_pieces(vocabulary), "piece bigint, count bigint")
                         .groupBy("piece").agg(F.sum("count")).collect()):
        used[piece] += count
    used[-1] += ends
    logs = np.log(used / used.sum())
    # A character may be both a piece and a byte; the two ways add up.
    table: dict[bytes, float] = {}
    for text, log in zip(pieces.texts, logs, strict=False):
        if text is not None:
            table[text] = np.logaddexp(table.get(text, -np.inf), log)

    scale = float(np.log10(total + distinct + 1))
    values = (words.mapInArrow(_score_words(Lattice(table)), "word bigint, count bigint, log_lattice double")
              .withColumn("log_word", F.log10(F.col("count") + 1) - F.lit(scale)).checkpoint())
    top = frequent_words(values).toArrow()
    keys = top["word"].to_numpy().view(_U)
    order = np.argsort(keys)
    shared = spark.sparkContext.broadcast((keys[order], [
        (top["count"].to_numpy() > 0).astype(float)[order], top["log_word"].to_numpy()[order],
        top["log_lattice"].to_numpy()[order]]))

    parts = with_text(docs, F.monotonically_increasing_id().alias("row"), "doc_id", held_out.alias("held_out")).mapInArrow(
        _score_texts(shared), "row bigint, doc_id bigint, held_out boolean, word bigint, rare boolean, n_words bigint, "
                              "n_known bigint, log_words double, log_lattice double")
    rare = values.select(F.col("word").alias("key"), "count", "log_word", F.col("log_lattice").alias("lattice"))
    sums = (parts.join(rare, (F.col("word") == F.col("key")) & F.col("rare"), "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"),
        F.sum("n_words").alias("n_words"),
        F.sum(F.col("n_known") + F.when(F.col("count") > 0, 1).otherwise(0)).alias("n_known"),
        F.sum(F.col("log_words") + F.coalesce("log_word", F.lit(0.0))).alias("log_words"),
        F.sum(F.col("log_lattice") + F.coalesce("lattice", F.lit(0.0))).alias("log_lattice")))
    end = float(np.log10(ends + 1)) - scale
    return sums.select(
        "doc_id", "held_out", (F.col("n_words") + 1).alias("n_tokens"), (F.col("n_known") + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"), (F.col("log_words") + end).alias("base_score"),
        (F.col("log_lattice") + float(logs[-1] / np.log(10))).alias("score"))
