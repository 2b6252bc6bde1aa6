"""Reading the document tables and handing texts to Python tasks."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import clubtally
from clubtally.config import checkpoint_root

# Bits of a table that marks 64-bit values, and so what a task holds of it: 2 MB.
MARK_BITS = 1 << 24

_shipped: set[str] = set()


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


@contextmanager
def stored(rows: DataFrame, name: str) -> Iterator[DataFrame]:
    """``rows`` written once to the shared checkpoint folder and read back; the files go on leaving."""
    spark = rows.sparkSession
    folder = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    try:
        rows.write.parquet(folder)
        yield spark.read.schema(rows.schema).parquet(folder)
    finally:
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def ship_package(spark: SparkSession) -> None:
    """Sends this package to the executors, once an application, in case it isn't installed there."""
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    top = Path(clubtally.__file__).parent
    archive = os.path.join(tempfile.mkdtemp(prefix="clubtally-"), "clubtally.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for file in sorted(top.rglob("*.py")):
            out.write(file, file.relative_to(top.parent))
    context.addPyFile(archive)
    _shipped.add(context.applicationId)


def with_text(docs: DataFrame, *columns: str | F.Column) -> DataFrame:
    """The given columns and ``text`` as UTF-8 bytes, for a Python task to read."""
    ship_package(docs.sparkSession)
    return docs.select(*columns, F.col("text").cast("binary").alias("text"))


def doc_hash_remainder(modulus: int) -> F.Column:
    """crc32 of the id's decimal text modulo ``modulus``; an absent id counts as empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % modulus


def marks(values: DataFrame) -> np.ndarray:
    """A bit for each hash of the only column, a bigint.

    The table spares tasks most values that are not there; it can take others for
    present, so a join has to follow.  At most ``MARK_BITS / 64`` rows reach the
    driver, however many values there are.
    """
    value = F.pmod(F.col(values.columns[0]), F.lit(MARK_BITS))
    cells = (values.select((value / 64).cast("int").alias("cell"), (value % 64).cast("int").alias("bit"))
             .groupBy("cell").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).collect())
    table = np.zeros(MARK_BITS // 64, np.int64)
    for cell, bits in cells:
        table[cell] = bits
    return table.view(np.uint8)


def marked(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of the hashes (uint64) may be in the table."""
    bits = values % np.uint64(MARK_BITS)
    return (table[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 == 1
