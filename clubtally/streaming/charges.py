"""Charge rows arriving as a stream: item usage totals and account summary.

Each micro-batch is validated with the charge loader against the static
member table, folded to partial sums per member and item, and appended to a
usage log under its batch id; rejected rows go to a quarantine log.  The
running totals are the sums over the log, and the account summary is worked out
from them when it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clubtally.config import QTY_TYPE
from clubtally.operators import billing, loading
from clubtally.plans.books import Books, load_books, read_sheets
from clubtally.sources.sheets import read_table
from clubtally.streaming.runner import (
    COMPACT_EVERY, batch_path, landed_schema, maybe_compact, read_compacted, run_file_stream,
    stream_location,
)

USAGE_LOG_SCHEMA = T.StructType([
    T.StructField("member_id", T.StringType()), T.StructField("item", T.StringType()),
    T.StructField("qty", T.DecimalType(24, 12)), T.StructField("n_lines", T.LongType()),
])

def _sum_usage(rows: DataFrame) -> DataFrame:
    return rows.groupBy("member_id", "item").agg(
        F.sum("qty").cast(QTY_TYPE).alias("qty"), F.sum("n_lines").alias("n_lines"))


def usage_totals(spark: SparkSession, state: str, upto: int | None = None) -> DataFrame:
    """Current totals per member and item: the sums over every batch."""
    return _sum_usage(read_compacted(spark, f"{state}/usage", USAGE_LOG_SCHEMA, upto))


def _fold_charges(batch: DataFrame, batch_id: int, members: DataFrame, state: str,
                  compact_every: int = COMPACT_EVERY) -> DataFrame:
    loaded = loading.load_charges(batch, members)
    partial = billing.item_usage_totals(loaded.table)
    partial.write.mode("overwrite").parquet(batch_path(f"{state}/usage", batch_id))
    loaded.rejected.write.mode("overwrite").parquet(batch_path(f"{state}/quarantine", batch_id))
    maybe_compact(partial.sparkSession, f"{state}/usage", USAGE_LOG_SCHEMA, batch_id, _sum_usage,
                  compact_every)
    return partial


def stream_item_usage(spark: SparkSession, source: str, members: DataFrame,
                      state: str, compact_every: int = COMPACT_EVERY,
                      **stream_options) -> DataFrame:
    """Fold every landed charge file into the usage log; return the totals."""
    schema = stream_options.pop("schema", None) or landed_schema(spark, source, stream_options)
    members = members.checkpoint(eager=True)

    def process(batch: DataFrame, batch_id: int) -> None:
        _fold_charges(batch, batch_id, members, state, compact_every)

    run_file_stream(spark, source, schema, process, state, **stream_options)
    return usage_totals(spark, state)


def streaming_item_usage(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Running usage totals over the charge sheet read as a stream."""
    source = f"{root.rstrip('/')}/charge_sheet.parquet"
    state = state or stream_location(spark, "item_usage", source)
    members = loading.load_roster(read_table(spark, root, "roster")).table
    return stream_item_usage(spark, source, members, state)


def _static_books(spark: SparkSession, root: str) -> Books:
    books = load_books(read_sheets(spark, root))
    for name in ("members", "attendance", "dues", "prices", "payments"):
        setattr(books, name, books.table(name).checkpoint(eager=True))
    return books


def summary_for(books: Books, totals: DataFrame, as_of) -> DataFrame:
    lines = billing.priced_lines(books.members, books.attendance, books.dues, books.prices,
                                 None, as_of, item_totals=totals)
    return billing.account_summary(lines, books.payments)


def stream_account_summary(spark: SparkSession, source: str, books: Books, state: str,
                           as_of, compact_every: int = COMPACT_EVERY,
                           **stream_options) -> DataFrame:
    """The account summary over every charge file that has landed.

    Only usage totals are kept between runs; prices, dues, payments and members
    are those of ``books``, so a change in them shows in the next summary.
    """
    totals = stream_item_usage(spark, source, books.members, state, compact_every, **stream_options)
    return summary_for(books, totals, as_of)


def streaming_account_summary(spark: SparkSession, root: str, state: str | None = None,
                              as_of="2024-12-10") -> DataFrame:
    """The account summary maintained over the charge sheet read as a stream."""
    source = f"{root.rstrip('/')}/charge_sheet.parquet"
    state = state or stream_location(spark, "account_summary", source)
    books = _static_books(spark, root)
    return stream_account_summary(spark, source, books, state, as_of)
