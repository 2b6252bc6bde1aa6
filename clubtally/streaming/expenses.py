"""Expense versions arriving as a stream: pair debts and monthly ledgers.

Each micro-batch keeps, per expense, its newest version within the batch
and appends the typed rows to a version log under the batch id.  The
current state of an expense is its newest version over the log, so a late
older version changes nothing and exact repeats collapse.  For the
expenses a batch touched, the job compares the state before the batch
with the state after it:

* pair debts: the pair nets of the new versions minus those of the old
  ones are appended as deltas; the current nets are the sums of deltas;
* ledgers: the ledger rows of the new versions are appended, in place of
  those that earlier batches logged for them, and the CSV exports of every month the old or new
  versions fall in are rewritten from the current rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clubtally.config import (
    DEFAULT_LEDGER, LEDGER_COLUMNS, LEDGER_HEADERS, SUM_MONEY_TYPE, output_root,
)
from clubtally.operators import ledger, loading, settlement
from clubtally.sources.publish import write_ledger
from clubtally.sources.sheets import read_table
from clubtally.streaming.runner import (
    COMPACT_EVERY, batch_path, landed_schema, maybe_compact, read_compacted, run_file_stream,
    stream_location,
)

PAIR_SCHEMA = T.StructType([
    T.StructField("user_a", T.LongType()), T.StructField("user_b", T.LongType()),
    T.StructField("net", T.DecimalType(28, 2)), T.StructField("n", T.LongType()),
])


def _newest(rows: DataFrame) -> DataFrame:
    return loading.latest_versions(rows.drop("batch_id"))


def _log_versions(batch: DataFrame, batch_id: int, state: str, compact_every: int) -> DataFrame:
    """Log the newest versions within the batch; they stay cached until the batch is done."""
    typed = loading.type_expenses(loading.latest_versions(batch)).persist()
    typed.write.mode("overwrite").parquet(batch_path(f"{state}/versions", batch_id))
    maybe_compact(batch.sparkSession, f"{state}/versions", typed.schema, batch_id, _newest,
                  compact_every)
    return typed


def current_versions(spark: SparkSession, state: str, upto: int | None = None,
                     below: int | None = None) -> DataFrame:
    """Newest version of every expense in the log (optionally up to a batch)."""
    bound = below - 1 if below is not None else upto
    schema = spark.read.parquet(f"{state}/versions").drop("batch_id").schema
    return _newest(read_compacted(spark, f"{state}/versions", schema, bound))


def _before_after(spark: SparkSession, state: str, batch_id: int, typed: DataFrame):
    """State of the batch's expenses before and after it; the first batch finds none."""
    if batch_id == 0:
        return typed.limit(0), typed
    before = current_versions(spark, state, below=batch_id).join(typed.select("expense_id"), "expense_id", "left_semi")
    return before, _newest(before.unionByName(typed))


def _sum_pairs(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("user_a", "user_b")
                .agg(F.sum("net").cast(SUM_MONEY_TYPE).alias("net"), F.sum("n").alias("n")))


def stream_pair_debts(spark: SparkSession, source: str, state: str,
                      compact_every: int = COMPACT_EVERY, **stream_options) -> DataFrame:
    """Keep net debts between user pairs current as expense versions land."""
    schema = stream_options.pop("schema", None) or landed_schema(spark, source, stream_options)

    def process(batch: DataFrame, batch_id: int) -> None:
        typed = _log_versions(batch, batch_id, state, compact_every)
        before, after = _before_after(spark, state, batch_id, typed)
        new = settlement.pairwise_debts(after)
        old = settlement.pairwise_debts(before).select(
            "user_a", "user_b", (-F.col("net")).alias("net"), (-F.col("n")).alias("n"))
        delta = (new.unionByName(old).groupBy("user_a", "user_b")
                    .agg(F.sum("net").cast(SUM_MONEY_TYPE).alias("net"), F.sum("n").alias("n"))
                    .where((F.col("net") != 0) | (F.col("n") != 0)))
        delta.write.mode("overwrite").parquet(batch_path(f"{state}/pair_deltas", batch_id))
        maybe_compact(spark, f"{state}/pair_deltas", PAIR_SCHEMA, batch_id, _sum_pairs,
                      compact_every)
        typed.unpersist()

    run_file_stream(spark, source, schema, process, state, **stream_options)
    return current_pair_debts(spark, state)


def current_pair_debts(spark: SparkSession, state: str) -> DataFrame:
    deltas = read_compacted(spark, f"{state}/pair_deltas", PAIR_SCHEMA)
    return _sum_pairs(deltas).where(F.col("n") > 0)


def streaming_pair_debts(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Pair debts maintained over the landed expense versions read as a stream."""
    source = f"{root.rstrip('/')}/shared_expenses.parquet"
    state = state or stream_location(spark, "pair_debts", source)
    return stream_pair_debts(spark, source, state)


def stream_ledgers(spark: SparkSession, source: str, users: DataFrame, state: str,
                   exports: str, first: str, last: str, settings=DEFAULT_LEDGER,
                   compact_every: int = COMPACT_EVERY, **stream_options) -> DataFrame:
    """Keep every user's monthly ledgers and CSV exports current."""
    schema = stream_options.pop("schema", None) or landed_schema(spark, source, stream_options)
    users = users.checkpoint(eager=True)
    headers = {c: h for h, c in LEDGER_HEADERS}

    def process(batch: DataFrame, batch_id: int) -> None:
        typed = _log_versions(batch, batch_id, state, compact_every)
        before, after = _before_after(spark, state, batch_id, typed)
        rows = ledger.ledger_backfill(after, users, first, last, settings)
        rows.write.mode("overwrite").parquet(batch_path(f"{state}/ledger", batch_id))
        maybe_compact(spark, f"{state}/ledger", rows.schema, batch_id,
                      lambda log: _current_rows(spark, state, log, batch_id), compact_every)
        months = (before.unionByName(after)
                        .select(F.last_day(F.to_date("expense_time")).alias("export_date"))
                        .where(F.col("export_date").isNotNull()).distinct())
        changed = current_ledgers(spark, state, upto=batch_id).join(F.broadcast(months), "export_date", "left_semi")
        changed = changed.checkpoint(eager=True)
        # The touched months of one batch are bounded by the calendar.
        write_ledger(changed, exports, ("export_date",), headers,
                     [row.export_date for row in months.collect()], compression="gzip")
        typed.unpersist()

    run_file_stream(spark, source, schema, process, state, **stream_options)
    return current_ledgers(spark, state)


def _current_rows(spark: SparkSession, state: str, rows: DataFrame, upto) -> DataFrame:
    """Logged ledger rows from the last batch that held a version of their expense.

    Each batch logs the rows of all its expenses anew, so those of the newest
    batch are current as they are, and only older ones are looked up.
    """
    logged = spark.read.parquet(f"{state}/versions").select("expense_id", "batch_id")
    if upto is not None:
        logged = logged.where(F.col("batch_id") <= upto)
    newest = logged.agg(F.max("batch_id")).first()[0] or 0
    last = logged.groupBy("expense_id").agg(F.max("batch_id").alias("last_batch"))
    older = rows.where(F.col("batch_id") < newest).join(last, "expense_id").where(F.col("batch_id") >= F.col("last_batch"))
    return rows.where(F.col("batch_id") >= newest).unionByName(older.drop("last_batch")).drop("batch_id")


def current_ledgers(spark: SparkSession, state: str, upto: int | None = None) -> DataFrame:
    """Ledger rows of every expense's newest version."""
    schema = spark.read.parquet(f"{state}/ledger").drop("batch_id").schema
    rows = read_compacted(spark, f"{state}/ledger", schema, upto)
    return (_current_rows(spark, state, rows, upto)
            .select("export_date", "user_id", "expense_id", *LEDGER_COLUMNS))


def streaming_ledger(spark: SparkSession, root: str, state: str | None = None,
                     exports: str | None = None, first="2022-01-31", last="2024-12-31") -> DataFrame:
    """Every user's monthly ledgers maintained as expense versions land."""
    source = f"{root.rstrip('/')}/shared_expenses.parquet"
    state = state or stream_location(spark, "ledger", source)
    exports = exports or output_root(spark) + "/streamed_ledger"
    users = read_table(spark, root, "split_users")
    return stream_ledgers(spark, source, users, state, exports, first, last)
