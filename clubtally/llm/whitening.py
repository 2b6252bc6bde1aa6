"""Whitening of embeddings, from exact covariances of their rounded entries.

Entries become whole numbers.  Each dimension's numbers are cut into bit planes,
and a plane's bits are packed across rows into 64-bit words.  The number of ones
in the AND of two planes, weighted by the planes' powers of two, adds up to the
exact cross-product of two dimensions.  Sums stay whole numbers until they are
centred, so neither the order of rows nor the number of tasks changes a result,
and no precision is lost to a large mean.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubtally.llm.tables import ship_package, stored

# An entry c becomes floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 64, 1_000_000
COMPONENTS = 16
# Rows whose planes are packed at once: so many that the planes of 64 dimensions fit a processor's cache.
BLOCK_ROWS = 8192
# Sums are sent as multiples of this and a rest, since decimals hold 38 digits.
_HIGH = 1 << 62
_TOTALS = "cell int, high decimal(38,0), low decimal(38,0)"


@dataclass(frozen=True)
class Whitening:
    """What is learned from ``n`` different vectors.

    ``sums`` are each dimension's sums of whole numbers less ``SHIFT``, ``axes``
    has a unit eigenvector in each column, by falling ``eigenvalues``, and
    ``explained`` their shares of the total variance.  ``identity_error`` is the
    largest absolute entry of the whitened vectors' covariance minus the identity.
    """

    n: int
    sums: tuple[int, ...]
    axes: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0


def whole_numbers(vectors: DataFrame, *columns: str) -> DataFrame:
    """The given columns and ``x``, each usable ``embedding`` as whole numbers.

    Vectors that are null or empty, or hold a null, an infinite or no number, are
    left out, and so are those with an entry beyond 2**56.
    """
    usable = f"size(embedding) > 0 AND forall(embedding, c -> c IS NOT NULL AND abs({SCALE}D * c) < {float(1 << 62)!r}D)"
    return vectors.where(f"coalesce({usable}, false)").select(
        *columns, F.expr(f"transform(embedding, c -> floor({SCALE}D * c) + {SHIFT}L)").alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    """A row for each vector, less ``SHIFT``."""
    return column.flatten().to_numpy().reshape(len(column), -1) - SHIFT


def cross_products(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums of the columns, and of the products of each two of them (upper half), as Python integers."""
    rows, size = values.shape
    low = values.min(axis=0)
    above = np.zeros((size, -(-rows // 64) * 64), np.uint64)
    above[:, :rows] = (values - low).T.view(np.uint64)
    widths = [int(x).bit_length() for x in above.max(axis=1)]
    planes = np.empty((size, max(widths, default=0), above.shape[1] // 64), np.uint64)
    for bit in range(planes.shape[1]):
        planes[:, bit] = np.packbits((above >> np.uint64(bit) & np.uint64(1)).astype(np.uint8), axis=1).view(np.uint64)
    planes = np.concatenate([planes[i, :w] for i, w in enumerate(widths)])
    starts = np.cumsum([0, *widths])
    weight = np.array([1 << b for w in widths for b in range(w)], object)

    def by_dimension(counts: np.ndarray, first: int) -> list[int]:
        """Weighted sums over the planes of each dimension from ``first`` on."""
        part = counts * weight[starts[first]:]
        return [part[a - starts[first] : b - starts[first]].sum() for a, b in zip(starts[first:-1], starts[first + 1 :], strict=True)]

    sums = np.array(by_dimension(np.bitwise_count(planes).sum(axis=1, dtype=np.int64), 0), object)
    products = np.zeros((size, size), object)
    for i in range(size):
        found = np.zeros(len(planes) - starts[i], object)
        for p in range(starts[i], starts[i + 1]):
            found += np.bitwise_count(planes[p] & planes[starts[i]:]).sum(axis=1, dtype=np.int64).astype(object) * weight[p]
        products[i, i:] = by_dimension(found, i)
    low = low.astype(object)
    products += np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)
    return sums + rows * low, products


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each sum of a task: the number of rows, sums of dimensions, then products."""
    total, waiting, rows = None, [], 0
    upper = None

    def counted(parts: list[np.ndarray]) -> np.ndarray:
        nonlocal upper
        values = np.concatenate(parts)
        sums, products = cross_products(values)
        upper = np.triu_indices(len(sums)) if upper is None else upper
        return np.concatenate([[len(values)], sums, products[upper]])

    for batch in batches:
        waiting.append(_matrix(batch.column("x")))
        rows += len(waiting[-1])
        if rows >= BLOCK_ROWS:
            total = counted(waiting) + (0 if total is None else total)
            waiting, rows = [], 0
    if rows:
        total = counted(waiting) + (0 if total is None else total)
    if total is not None:
        parts = [divmod(int(v), _HIGH) for v in total]
        number = lambda k: pa.array([Decimal(p[k]) for p in parts], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts), dtype=np.int32)), number(0), number(1)], ["cell", "high", "low"])


def _centred(values: np.ndarray, model: Whitening) -> np.ndarray:
    """``n`` times each number less its dimension's sum, exactly; as Python integers where 64 bits could overflow."""
    most = model.n * int(np.abs(values).max(initial=0)) + max(map(abs, model.sums))
    kind = np.int64 if most**2 * values.shape[1] < 1 << 63 else object
    return values.astype(kind) * model.n - np.array(model.sums, kind)


def _whitened(centred: np.ndarray, model: Whitening) -> np.ndarray:
    """Not a number for components without variance."""
    with np.errstate(divide="ignore", invalid="ignore"):
        scale = np.where(model.eigenvalues > 0, 1 / np.sqrt(model.eigenvalues), np.nan)
    return (centred / model.n).astype(float) @ model.axes * scale


def _square_sums(model: Whitening):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                values = _whitened(_centred(_matrix(batch.column("x")), model), model)
                total = total + np.concatenate([values.sum(axis=0), (values.T @ values).ravel()])
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["cell", "sum"])
    return run


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Learns from each different vector in ``embedding`` once, however often it occurs.

    Vectors of another length than most are ignored.  Without a usable vector
    ``n`` is 0.  Only sums reach Spark's driver, about half the square of the length.
    """
    ship_package(vectors.sparkSession)
    with stored(whole_numbers(vectors).distinct(), "vectors") as fitted:
        sizes = fitted.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
        if sizes is None:
            return Whitening(0, (), np.zeros((0, 0)), np.zeros(0), np.zeros(0))
        size = sizes["size"]
        fitted = fitted.where(F.size("x") == size)
        cells = fitted.mapInArrow(_add_up, _TOTALS).groupBy("cell").agg(F.sum("high"), F.sum("low")).orderBy("cell").collect()
        n, *totals = [int(high) * _HIGH + int(low) for _, high, low in cells]
        sums = np.array(totals[:size], object)
        scatter = np.zeros((size, size), object)
        scatter[np.triu_indices(size)] = totals[size:]
        scatter = n * scatter - np.outer(sums, sums)
        # Whole numbers up to here; the quotient of two of them is rounded once.
        covariance = np.triu(scatter / (n * n)).astype(float)
        covariance += np.triu(covariance, 1).T
        values, axes = np.linalg.eigh(covariance)
        values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
        trace = float(np.trace(covariance))
        values = np.where(values > trace * size * np.finfo(float).eps, values, 0.0)
        model = Whitening(n, tuple(sums), axes, values, values / trace if trace else values)
        known = values > 0
        if not known.any():
            return model
        found = fitted.mapInArrow(_square_sums(model), "cell int, sum double").groupBy("cell").agg(F.sum("sum")).orderBy("cell").collect()
        found = np.array([v for _, v in found]) / n
        k = len(values)
        difference = found[k:].reshape(k, k) - np.outer(found[:k], found[:k]) - np.eye(k)
        return Whitening(n, model.sums, axes, values, model.explained, float(np.abs(difference[np.ix_(known, known)]).max()))


def whiten(vectors: DataFrame, model: Whitening, id_column: str = "vec_id") -> DataFrame:
    """``id_column``, ``deviation`` and ``whitened`` of every row with a usable vector of the model's length.

    ``deviation`` is the exact sum over dimensions of ``(n * x - sum)**2``, null
    beyond 38 digits.  ``whitened`` has a number for each component, null for
    those without variance.  Repeated rows are kept.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            centred = _centred(_matrix(batch.column("x")), model)
            squares = [int(v) for v in (centred * centred).sum(axis=1)]
            values = _whitened(centred, model)
            flat = pa.array(values.ravel(), mask=np.isnan(values.ravel()))
            ends = pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([Decimal(v) if v < 10**38 else None for v in squares], pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(ends, flat)], [id_column, "deviation", "whitened"])

    ship_package(vectors.sparkSession)
    rows = whole_numbers(vectors, id_column).where(F.size("x") == len(model.sums))
    kind = rows.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_column}` {kind}, deviation decimal(38,0), whitened array<double>")
