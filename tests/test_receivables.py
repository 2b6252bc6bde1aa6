"""Past billing runs, aged balances and statements against worked examples and the account summary."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clubtally.operators import billing, receivables
from clubtally.plans import club
from clubtally.plans.books import load_books
from tests.sheets import AS_OF, LABELS, club_sheets


def _tables(b):
    return b.members, b.attendance, b.dues, b.prices, b.charges, b.payments


def test_history_matches_worked_example(spark):
    b = load_books(club_sheets(spark))
    got = {(str(r.run_date), r.member_id): (r.tier, r.total_amount, r.paid_amount, r.is_debtor)
           for r in receivables.billing_run_history(*_tables(b), "2022-04-30", "2023-12-31", LABELS).collect()}
    # M1 paid dues in May of both years; the dinner of August 2022 costs 250.25.
    assert got["2022-08-31", "M1"] == ("member", Decimal("250.25"), None, True)
    assert ("2022-07-31", "M1") not in got and ("2023-01-31", "M1") not in got
    assert got["2023-12-31", "M1"] == ("member", Decimal("522.5"), None, True)
    assert got["2023-12-31", "M2"] == ("guest", Decimal("800"), Decimal("799"), False)
    assert got["2023-08-31", "M2"] == ("guest", Decimal("800"), None, True)
    assert got["2023-12-31", "M5"] == ("member", Decimal("300"), Decimal("200"), True)
    assert got["2023-03-31", "M7"] == ("guest", Decimal("200"), None, True)
    assert got["2023-12-31", "M7"] == ("guest", Decimal("400"), None, True)


def test_each_run_equals_a_summary_of_the_rows_dated_by_then(spark, data_dir):
    root = f"{data_dir}/odd"
    history = club.billing_run_history(spark, root).checkpoint()
    b = club._books(spark, root)
    for run in ("2022-01-31", "2023-06-30", "2024-12-31"):
        seen = lambda df, c: df.where(F.col(c).isNull() | (F.col(c) <= F.lit(run)))
        lines = billing.priced_lines(b.members, seen(b.attendance, "practice_date"), seen(b.dues, "paid_date"), b.prices,
                                     seen(b.charges, "update_date"), run)
        want = billing.outstanding_balances(billing.account_summary(lines, seen(b.payments, "payment_date")),
                                            keep=("tier", "total_amount", "paid_amount"))
        columns = ["member_id", "tier", "total_amount", "paid_amount", "balance", "is_debtor"]
        own = history.where(F.col("run_date") == F.lit(run))
        assert sorted(map(str, own.select(columns).collect())) == sorted(map(str, want.select(columns).collect())) != []


def test_rollforward_explains_every_change(spark, data_dir):
    rows = club.receivables_rollforward(spark, f"{data_dir}/odd").orderBy("run_date").collect()
    assert len(rows) == 36 and rows[0].opening == 0
    for before, r in zip([None, *rows], rows):
        assert before is None or r.opening == before.closing
        assert r.opening + r.joined + r.dropped + r.retiered + r.usage + r.paid == r.closing
    assert all(any(r[c] for r in rows) for c in ("joined", "dropped", "retiered", "usage", "paid"))


def test_rollforward_splits_by_member(spark):
    # Made-up balances of two runs; the third run bills nobody.
    rows = [("2023-01-31", "A", "guest", 10, 4), ("2023-01-31", "B", "guest", 7, None), ("2023-01-31", "C", "guest", 5, 0),
            ("2023-02-28", "A", "guest", 15, 6), ("2023-02-28", "C", "member", 3, 1), ("2023-02-28", "D", "guest", 2, None)]
    history = spark.createDataFrame([(dt.date.fromisoformat(d), m, t, a, p, a - (p or 0)) for d, m, t, a, p in rows],
                                    "run_date date, member_id string, tier string, total_amount int, paid_amount int, balance int")
    got = receivables.receivables_rollforward(history.withColumn("balance", F.col("balance").cast("decimal(38,12)")), "2023-01-31", "2023-03-31")
    assert [tuple(map(int, r[1:])) for r in got.orderBy("run_date").collect()] == [
        (0, 18, 0, 0, 0, 0, 18), (18, 2, -7, -2, 5, -3, 13), (13, 0, -13, 0, 0, 0, 0)]


def test_balances_fall_on_the_newest_usage(spark):
    b = load_books(club_sheets(spark, charge_sheet=[
        ("乙", "M2", "shirt", "1", "2023-11-20"), ("乙", "M2", "shirt", "2", "2023-09-15"), ("乙", "M2", "shirt", "1", None),
        ("甲", "M1", "cake", "2", "2023-12-11"), ("甲", "M1", "cake", "-9", "2023-10-01"), ("甲", "M1", "dinner", "1", "2023-01-01")]))
    owed = billing.outstanding_balances(billing.account_summary(
        billing.priced_lines(b.members, b.attendance, b.dues, b.prices, b.charges, AS_OF, LABELS), b.payments), keep=("tier",))
    aged = receivables.receivables_aging(owed.where("is_debtor"), b.attendance, b.charges, b.prices, AS_OF, LABELS)
    got = {r.member_id: tuple(map(float, r[1:])) for r in aged.collect()}
    # M2 owes 4 shirts at 400 and 2 sessions at 200, and paid 799; M1 gets more back than the newer cakes cost.
    assert got["M2"] == (1201.0, 400.0, 800.0, 1.0)
    assert got["M1"] == (1001 - 7 * 22, 44.0, 0.0, 1001 - 9 * 22)


@pytest.mark.parametrize("sheets", ["example", "odd"])
def test_statements_add_up_to_balances(spark, data_dir, sheets):
    if sheets == "example":
        b = load_books(club_sheets(spark))
        rows = receivables.member_statement(*_tables(b), AS_OF, LABELS).collect()
        summary = billing.account_summary(billing.priced_lines(*_tables(b)[:5], AS_OF, LABELS), b.payments)
        own = {(r.kind, r.item, float(r.qty or 0), r.price, float(r.amount)) for r in rows if r.member_id == "M5"}
        assert own == {("usage", "shirt", 1.0, 300, 300.0), ("payment", "deposit", 2.0, None, -200.0), ("balance", None, 0.0, None, 100.0)}
    else:
        rows = club.member_statement(spark, f"{data_dir}/odd").collect()
        summary = club.account_summary(spark, f"{data_dir}/odd")
    want = {r.member_id: r.balance for r in billing.outstanding_balances(summary).collect()}
    sums, balances = defaultdict(Decimal), {}
    for r in rows:
        if r.kind == "balance":
            assert r.member_id not in balances
            balances[r.member_id] = r.amount
        else:
            sums[r.member_id] += r.amount or 0
    assert balances == want and {m: sums[m] for m in balances} == want and set(sums) <= set(balances)


def test_ages_add_up_to_balances(spark, data_dir):
    rows = club.receivables_aging(spark, f"{data_dir}/odd").collect()
    want = {r.member_id: r.balance for r in club.outstanding_balances(spark, f"{data_dir}/odd").where("is_debtor").collect()}
    assert {r.member_id: r.balance for r in rows} == want
    assert all(r.due_30 + r.due_90 + r.due_older == r.balance and min(r.due_30, r.due_90, r.due_older) >= 0 for r in rows)
    assert any(r.due_30 for r in rows) and any(r.due_90 for r in rows)
