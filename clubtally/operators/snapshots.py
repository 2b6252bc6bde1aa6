"""Current-state table of shared expenses, maintained by merging batches.

The table is partitioned into hash buckets of ``expense_id``.  Merging a
batch reads only the buckets the batch touches (dynamic partition pruning
on the bucket column), keeps the newest version of each expense, and
replaces just those buckets (dynamic partition overwrite).  Taking the
newest version is idempotent and order-free, so replaying a batch changes
nothing and a late older version never replaces a newer stored one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubtally.config import checkpoint_root
from clubtally.operators.loading import latest_versions, type_expenses
from clubtally.sources.publish import path_exists

DEFAULT_BUCKETS = 64
TASKS_PER_BUCKET = 4


def _bucket(n: int):
    return F.pmod(F.xxhash64("expense_id"), F.lit(n)).cast("int")


def merge_expense_batch(spark: SparkSession, batch: DataFrame, target: str,
                        buckets: int = DEFAULT_BUCKETS) -> None:
    """Upsert landed expense rows into the current-state table at ``target``."""
    checkpoint_root(spark)
    rows = type_expenses(batch).withColumn("bucket", _bucket(buckets))
    if path_exists(spark, target):
        touched = rows.select("bucket").distinct()
        stored = spark.read.parquet(target).join(F.broadcast(touched), "bucket", "left_semi")
        rows = stored.unionByName(rows)
    # One shuffle both finds the newest versions and gathers each bucket in few
    # tasks, so that no task writes a small file into every bucket.
    part = F.pmod(F.xxhash64("expense_id", F.lit("part")), F.lit(TASKS_PER_BUCKET))
    keys = ("bucket", "part", "expense_id")
    newest = latest_versions(rows.withColumn("part", part).repartition(*keys[:2]), keys).drop("part")
    # Materialise before writing: the merged rows must not be read lazily
    # from the buckets that the write replaces.
    merged = newest.checkpoint(eager=True)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy("bucket").parquet(target))


def read_snapshot(spark: SparkSession, target: str) -> DataFrame:
    """The current-state table: one row per expense_id."""
    return spark.read.parquet(target).drop("bucket")
