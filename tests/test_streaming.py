"""Streams over files landing in phases equal the batch results."""

from pyspark.sql import functions as F

from clubtally.operators import billing, ledger, loading, settlement
from clubtally.plans.books import load_books, read_sheets
from clubtally.streaming import charges as streamed_charges
from clubtally.streaming import expenses as streamed_expenses


def _land(parts, landing, start=0):
    for i, part in enumerate(parts, start):
        part.coalesce(1).write.mode("overwrite").parquet(f"{landing}/part-{i:03d}")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_item_usage_stream_resumes_without_loss_or_repeats(spark, data_dir, scratch):
    sheet = spark.read.parquet(f"{data_dir}/odd/charge_sheet.parquet")
    members = loading.load_roster(spark.read.parquet(f"{data_dir}/odd/roster.parquet")).table
    parts = sheet.randomSplit([1.0, 1.0, 1.0], seed=3)
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    _land(parts[:2], landing)
    opts = dict(schema=sheet.schema, max_files_per_trigger=1, compact_every=2)
    streamed_charges.stream_item_usage(spark, landing, members, state, **dict(opts))
    _land(parts[2:], landing, start=2)
    totals = streamed_charges.stream_item_usage(spark, landing, members, state, **dict(opts))
    want = billing.item_usage_totals(loading.load_charges(sheet, members).table)
    assert _rows(totals) == _rows(want)
    again = streamed_charges.stream_item_usage(spark, landing, members, state, **dict(opts))
    assert _rows(again) == _rows(want)


def test_account_summary_stream_equals_batch(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    sheet = spark.read.parquet(f"{root}/charge_sheet.parquet")
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    _land(sheet.randomSplit([1.0, 1.0], seed=5), landing)
    books = streamed_charges._static_books(spark, root)
    got = streamed_charges.stream_account_summary(
        spark, landing, books, state, "2024-12-10", schema=sheet.schema, max_files_per_trigger=1,
        compact_every=2)
    full = load_books(read_sheets(spark, root))
    lines = billing.priced_lines(full.members, full.attendance, full.dues, full.prices,
                                 full.charges, "2024-12-10")
    assert _rows(got) == _rows(billing.account_summary(lines, full.payments))
    # Payments that come in later count in the next run, which finds no new charges.
    books.payments = full.payments.unionAll(full.payments)
    again = streamed_charges.stream_account_summary(spark, landing, books, state, "2024-12-10", schema=sheet.schema)
    assert _rows(again) == _rows(billing.account_summary(lines, books.payments)) != _rows(got)


def _versions_in_batches(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/odd/shared_expenses.parquet")
    newest_first = raw.orderBy(F.col("updated_at").desc())
    return raw, newest_first.randomSplit([1.0, 1.0, 1.0], seed=11)


def test_pair_debts_stream_ignores_late_older_versions(spark, data_dir, scratch):
    raw, parts = _versions_in_batches(spark, data_dir)
    landing, state = f"{scratch}/landing", f"{scratch}/state"
    _land(parts[:2], landing)
    streamed_expenses.stream_pair_debts(spark, landing, state, schema=raw.schema,
                                        max_files_per_trigger=1, compact_every=2)
    _land(parts[2:] + [parts[0]], landing, start=2)
    got = streamed_expenses.stream_pair_debts(spark, landing, state, schema=raw.schema,
                                              max_files_per_trigger=1, compact_every=2)
    want = settlement.pairwise_debts(loading.load_shared_expenses(raw))
    assert _rows(got) == _rows(want)


def test_ledger_stream_equals_backfill(spark, data_dir, scratch):
    raw, parts = _versions_in_batches(spark, data_dir)
    users = spark.read.parquet(f"{data_dir}/odd/split_users.parquet")
    landing, state, exports = f"{scratch}/landing", f"{scratch}/state", f"{scratch}/exports"
    _land(parts, landing)
    got = streamed_expenses.stream_ledgers(spark, landing, users, state, exports, "2022-01-31",
                                           "2024-12-31", schema=raw.schema,
                                           max_files_per_trigger=1, compact_every=2)
    want = ledger.ledger_backfill(loading.load_shared_expenses(raw), users, "2022-01-31",
                                  "2024-12-31")
    assert _rows(got) == _rows(want)
    written = spark.read.options(header="true", multiLine="true", escape='"').csv(exports)
    assert written.count() == want.count()


def test_ledger_stream_empties_a_month_that_loses_its_rows(spark, scratch):
    import datetime as dt
    from tests.expense_rows import expense_frame, users_frame
    landing, state, exports = f"{scratch}/landing", f"{scratch}/state", f"{scratch}/exports"
    # Made-up expense that moves from June to July in a later version.
    june = [(50, "Moved", "Taxi", "100", "2023-06-10T10:00:00Z", [(1, 2, "50")])]
    july = [(50, "Moved", "Taxi", "100", "2023-07-10T10:00:00Z", [(1, 2, "50")])]
    first = expense_frame(spark, rows=june, updated_at=dt.datetime(2023, 6, 11))
    second = expense_frame(spark, rows=july, updated_at=dt.datetime(2023, 7, 11))
    users = users_frame(spark)
    _land([first], landing)
    streamed_expenses.stream_ledgers(spark, landing, users, state, exports, "2023-01-31",
                                     "2023-12-31", schema=first.schema, max_files_per_trigger=1)
    _land([second], landing, start=1)
    got = streamed_expenses.stream_ledgers(spark, landing, users, state, exports, "2023-01-31",
                                           "2023-12-31", schema=first.schema,
                                           max_files_per_trigger=1)
    assert sorted((str(r.export_date), r.user_id) for r in got.collect()) == [
        ("2023-07-31", 1), ("2023-07-31", 2)]
    written = spark.read.options(header="true", escape='"', multiLine="true").csv(exports)
    assert sorted(str(r.export_date) for r in written.collect()) == ["2023-07-31", "2023-07-31"]
