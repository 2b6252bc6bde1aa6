"""Publishing, refresh, restart, database transfer and snapshot merge."""

import datetime as dt
import glob
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clubtally.config import output_root
from clubtally.operators import loading
from clubtally.operators.snapshots import merge_expense_batch, read_snapshot
from clubtally.sources.sheets import read_table
from clubtally.streaming.runner import stream_location
from tests.expense_rows import expense_frame


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_expenses_landed_as_json_lines(spark, scratch):
    expense_frame(spark).write.json(f"{scratch}/shared_expenses.json")
    got = read_table(spark, scratch, "shared_expenses")
    assert _sorted(loading.load_shared_expenses(got)) == _sorted(loading.load_shared_expenses(expense_frame(spark)))


def test_state_and_outputs_stay_in_the_configured_folder(spark, monkeypatch):
    # Spark gives each session its own checkpoint folder below the setting.
    monkeypatch.setattr(type(spark.conf), "get", lambda _, key, default=None: {"spark.checkpoint.dir": "/shared/"}.get(key, default))
    assert stream_location(spark, "ledger", "/in").startswith("/shared/clubtally-streams/ledger-")
    assert output_root(spark) == "/shared/clubtally-output"


def test_snapshot_merge_is_order_free_and_idempotent(spark, scratch):
    newer = {1: dt.datetime(2023, 8, 1)}
    v1 = expense_frame(spark)
    v2 = expense_frame(spark, updated_at=newer).where("expense_id = 1").withColumn(
        "cost", F.lit("999"))
    batches = [v1.where("expense_id <= 5"), v2, v1.where("expense_id > 5"), v1]
    target = f"{scratch}/snapshot"
    for b in batches + [batches[1]]:
        merge_expense_batch(spark, b, target, buckets=4)
    got = read_snapshot(spark, target)
    want = loading.load_shared_expenses(v1.unionByName(v2))
    assert sorted(got.select(*want.columns).collect()) == sorted(want.collect())
    assert got.where("expense_id = 1").first().cost == Decimal("999.00")


def test_typed_csv_reads_by_header_and_nulls_na_tokens(spark, scratch):
    from pyspark.sql import types as T
    from clubtally.sources.sheets import scan_typed_csv
    path = f"{scratch}/sheet.csv"
    # Made-up sheet: columns out of order, NA tokens and a text phone number.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('PHONE,QTY,NAME\n0912,1.5,"Lee, Ann"\nNA,N/A,Bo\n,bad,\n')
    schema = T.StructType([T.StructField("NAME", T.StringType()),
                           T.StructField("QTY", T.DoubleType()),
                           T.StructField("PHONE", T.StringType())])
    rows = [tuple(r) for r in scan_typed_csv(spark, path, schema).collect()]
    assert rows == [("Lee, Ann", 1.5, "0912"), ("Bo", None, None), (None, None, None)]
