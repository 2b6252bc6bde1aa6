"""Running a file stream through a micro-batch function, exactly once.

Rows land as files in a folder.  ``run_file_stream`` reads them with the
file stream source and hands each micro-batch, with its id, to a function
that writes its results under ``batch_id=<id>`` with overwrite.  The
stream's checkpoint records which files each batch holds, so after a stop
the same batch id is replayed with the same files, and the overwrite makes
the replay harmless: nothing is lost and nothing counted twice.
"""

from __future__ import annotations

import hashlib
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clubtally.config import lasting_root


def stream_location(spark: SparkSession, name: str, source: str) -> str:
    """Default state folder of a named stream over ``source``.

    It lies under ``spark.checkpoint.dir`` and is keyed by the source path, so
    a later session that runs the job over the same source resumes where it stopped.
    """
    key = hashlib.sha256(source.encode()).hexdigest()[:16]
    return f"{lasting_root(spark)}/clubtally-streams/{name}-{key}"


def landed_schema(spark: SparkSession, source: str, options: dict) -> T.StructType:
    """Schema of the files already landed at ``source``."""
    fmt = options.get("fmt", "parquet")
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(header="true", escape='"', multiLine="true")
    return reader.load(source).schema


def run_file_stream(spark: SparkSession, source: str, schema: T.StructType,
                    process: Callable[[DataFrame, int], None], state: str,
                    fmt: str = "parquet", max_files_per_trigger: int | None = None,
                    once: bool = True, timeout: float | None = None) -> None:
    """Process every file that has landed at ``source``, then stop.

    ``state`` holds the stream checkpoint (``_checkpoint``); ``process``
    receives each micro-batch and its id.  With ``once`` the query drains
    what is available and stops; otherwise it keeps running until
    ``timeout`` seconds pass.
    """
    source = _as_stream_path(spark, source)
    # Landed batches may be folders of files; hidden and underscore-prefixed
    # entries (writers' temporary files) are skipped by the file source.
    reader = spark.readStream.schema(schema).format(fmt).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "csv":
        reader = reader.options(header="true", escape='"', multiLine="true")
    stream = reader.load(source)
    writer = (stream.writeStream.foreachBatch(process)
                    .option("checkpointLocation", f"{state.rstrip('/')}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    try:
        query.awaitTermination(timeout)
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"stream over {source} failed: {query.exception()}")


def _as_stream_path(spark: SparkSession, source: str) -> str:
    """The file stream source watches folders; a single file becomes a glob
    that matches exactly that file."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        return f"{source[:-1]}[{source[-1]}]"
    return source


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def read_log(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All batches written under ``root`` (empty when none landed yet)."""
    from clubtally.sources.publish import path_exists
    if not path_exists(spark, root):
        return spark.createDataFrame([], T.StructType(schema.fields).add("batch_id", T.LongType()))
    return spark.read.parquet(root)


# Batches between two compactions of a log.
COMPACT_EVERY = 32


def _compactions(spark: SparkSession, root: str) -> list[int]:
    """Batch ids up to which complete compactions of ``root`` exist."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(f"{root}_compact")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    found = []
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if name.startswith("upto=") and fs.exists(done):
            found.append(int(name[len("upto="):]))
    return sorted(found)


def read_compacted(spark: SparkSession, root: str, schema: T.StructType,
                   upto: int | None = None) -> DataFrame:
    """Rows of the log up to batch ``upto``: the newest compaction at or below
    it plus the batches written after that compaction.

    Without compactions this is the whole log.  The result has the log's
    columns, ``batch_id`` included (compacted rows carry the compaction's
    batch id).
    """
    log = read_log(spark, root, schema)
    if upto is not None:
        log = log.where(F.col("batch_id") <= upto)
    points = [c for c in _compactions(spark, root) if upto is None or c <= upto]
    if not points:
        return log
    last = points[-1]
    compacted = spark.read.parquet(f"{root}_compact/upto={last}").withColumn(
        "batch_id", F.lit(last).cast("bigint"))
    return compacted.unionByName(log.where(F.col("batch_id") > last))


def maybe_compact(spark: SparkSession, root: str, schema: T.StructType, batch_id: int,
                  combine: Callable[[DataFrame], DataFrame], every: int = COMPACT_EVERY) -> None:
    """Every ``every`` batches, write ``combine`` of the log up to this batch.

    ``combine`` folds the rows (which carry ``batch_id``) to an equivalent
    smaller set with the log's columns, ``batch_id`` left out (sums per key,
    newest version per key).  The compaction of batch
    N is a pure function of batches up to N, so rewriting it on a replay
    gives the same rows.
    """
    if every and (batch_id + 1) % every == 0:
        rows = combine(read_compacted(spark, root, schema, upto=batch_id))
        rows.write.mode("overwrite").parquet(f"{root}_compact/upto={batch_id}")
