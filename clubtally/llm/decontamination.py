"""Words of documents that benchmark items contain, found by winnowing.

A benchmark window is ``window`` consecutive words of an item (the whole item
if it is shorter).  Of the k-grams in a window only the one with the smallest
hash is kept, as its fingerprint.  A document window that equals an item's
window has the same smallest k-gram, so comparing fingerprints misses no shared
span of ``window`` words or more.  Windows whose fingerprint is known are
compared by their full hash; overlapping hits join into spans.

The fingerprints travel to the tasks as a bit table of fixed size.  It only
spares windows that cannot match; a join decides.  A benchmark too large for
the table makes the join larger, not the result different.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubtally.llm.tables import marked, marks, with_text
from clubtally.llm.words import ALPHANUMERIC_LOWER, mix, window_hashes, word_blocks

WINDOW = 10
GRAM = 5
_U = np.uint64


def _fingerprints(hashes: np.ndarray, size: int, window: int) -> np.ndarray:
    """The smallest k-gram hash of each window; a short item's window stands for itself."""
    if size < window or window < GRAM:
        return window_hashes(hashes, size)
    grams = window_hashes(hashes, GRAM)
    n = max(0, len(hashes) - size + 1)
    out = grams[:n].copy()
    for j in range(1, size - GRAM + 1):
        np.minimum(out, grams[j : j + n], out=out)
    return out


def _item_windows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            for first, hashes, bounds in word_blocks(texts, ALPHANUMERIC_LOWER):
                for i in range(len(bounds) - 1):
                    own = hashes[bounds[i] : bounds[i + 1]]
                    if not len(own):
                        continue
                    size = min(window, len(own))
                    full = window_hashes(own, size)
                    yield pa.RecordBatch.from_arrays([
                        pa.array([ids[first + i].as_py()] * len(full), ids.type),
                        pa.array(np.full(len(full), size, np.int32)),
                        pa.array(full.view(np.int64)),
                        pa.array(_fingerprints(own, size, window).view(np.int64)),
                    ], ["item_id", "size", "window", "fingerprint"])
    return run


def _candidates(window: int, sizes: list[int], shared):
    """One row a document with its word count (size 0), and one for each window worth joining."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            rows, texts = batch.column("row").to_numpy(), batch.column("text").to_pylist()
            for first, hashes, bounds in word_blocks(texts, ALPHANUMERIC_LOWER):
                docs = np.arange(len(bounds) - 1)
                parts = [(docs, np.diff(bounds), np.zeros(len(docs), np.int32), mix(rows[first + docs].astype(_U)))]
                for size in sizes:
                    at = np.flatnonzero(marked(table, _fingerprints(hashes, size, window)))
                    doc = np.searchsorted(bounds, at, side="right") - 1
                    inside = at + size <= bounds[doc + 1]
                    at, doc = at[inside], doc[inside]
                    parts.append((doc, at - bounds[doc], np.full(len(at), size, np.int32),
                                  window_hashes(hashes, size)[at]))
                doc, at, size, value = (np.concatenate(x) for x in zip(*parts, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows[first + doc]), batch.column("doc_id").take(pa.array(first + doc)),
                     pa.array(at.astype(np.int64)), pa.array(size), pa.array(value.view(np.int64))],
                    ["row", "doc_id", "at", "size", "window"])
    return run


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row of ``docs``: its words, the spans shared with items, and those items.

    ``doc_id, n_words, n_hit, items, spans``: ``n_hit`` counts words inside any
    shared window, ``items`` lists the ``item_id`` in no order, ``spans`` has the
    word ranges ``[start, end)``.  Null and empty texts have no words and no
    hits; repeated rows are judged one by one; items without an id or without
    words match nothing.
    """
    windows = (with_text(benchmark.where("item_id IS NOT NULL"), "item_id")
               .mapInArrow(_item_windows(window), "item_id bigint, size int, window bigint, fingerprint bigint")
               .distinct().checkpoint())
    sizes = sorted(r[0] for r in windows.select("size").distinct().collect())
    shared = docs.sparkSession.sparkContext.broadcast(marks(windows.select("fingerprint")))
    found = with_text(docs, F.monotonically_increasing_id().alias("row"), "doc_id").mapInArrow(
        _candidates(window, sizes, shared), "row bigint, doc_id bigint, at bigint, size int, window bigint")
    items = windows.select(F.col("size").alias("size_"), F.col("window").alias("window_"), "item_id").distinct()
    hits = found.join(items, (F.col("size") > 0) & (F.col("size") == F.col("size_"))
                      & (F.col("window") == F.col("window_")), "left")
    per_doc = hits.groupBy("row").agg(
        F.max(F.when(F.col("size") == 0, F.col("doc_id"))).alias("doc_id"),
        F.max(F.when(F.col("size") == 0, F.col("at"))).alias("n_words"),
        F.collect_set("item_id").alias("items"),
        F.array_sort(F.collect_set(F.when(F.col("item_id").isNotNull(), F.struct("at", (F.col("at") + F.col("size")).alias("end"))))).alias("found"))
    return per_doc.select("doc_id", "n_words", "items", _joined_spans("found").alias("spans")).select(
        "doc_id", "n_words",
        F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.start)").alias("n_hit"), "items", "spans")


def _joined_spans(found: str) -> F.Column:
    """Sorted word ranges with those that touch or overlap made one."""
    return F.expr(f"""
        aggregate({found}, CAST(array() AS array<struct<start:bigint, end:bigint>>), (spans, x) ->
            CASE WHEN size(spans) > 0 AND element_at(spans, -1).end >= x.at
                 THEN concat(slice(spans, 1, size(spans) - 1),
                             array(named_struct('start', element_at(spans, -1).start,
                                                'end', greatest(element_at(spans, -1).end, x.end))))
                 ELSE concat(spans, array(named_struct('start', x.at, 'end', x.end))) END)""")
