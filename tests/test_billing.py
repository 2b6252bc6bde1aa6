from decimal import Decimal

import datetime as dt
from pyspark.sql import functions as F

from clubtally.operators import billing, reminders
from clubtally.operators.loading import load_announcements
from clubtally.plans.books import load_books
from tests.sheets import AS_OF, LABELS, club_sheets


def _books(spark, **overrides):
    return load_books(club_sheets(spark, **overrides))


def _lines(books, as_of=AS_OF):
    return billing.priced_lines(books.members, books.attendance, books.dues, books.prices,
                                books.charges, as_of, LABELS)


def test_cleaning_results(spark):
    b = _books(spark)
    members = {r.member_id: r for r in b.members.collect()}
    assert members["M1"].birthday == dt.date(1990, 1, 5)
    assert members["M3"].birthday == dt.date(1, 1, 1)
    assert members["M3"].local_name == "" and members["M1"].phone == "0000000001"
    assert b.attendance.count() == 10
    assert b.dues.count() == 5
    assert billing.attendance_report(b.members, b.attendance).count() == 12


def test_expense_detail_matches_worked_example(spark):
    b = _books(spark)
    got = sorted((r.member_id, r.tier, r.item, float(r.qty), r.amount)
                 for r in billing.expense_detail(_lines(b)).collect())
    want = sorted([
        ("M1", "member", "practice", 1.0, 0), ("M1", "member", "dinner", 0.5, 1001),
        ("M1", "member", "cake", 1.0, 10), ("M1", "member", "cake", 1.0, 12),
        ("M2", "guest", "practice", 2.0, 200), ("M2", "guest", "shirt", 1.0, 400),
        ("M3", "guest", "practice", 2.0, 200), ("M5", "member", "shirt", 1.0, 300),
        ("M5", "member", "shirt", 1.0, 300), ("M7", "guest", "practice", 1.0, 200),
    ])
    assert got == want


def test_account_summary_matches_worked_example(spark):
    b = _books(spark)
    summary = billing.account_summary(_lines(b), b.payments)
    balances = {r.member_id: r for r in billing.outstanding_balances(summary).collect()}
    got = {r.member_id: (r.tier, r.total_amount, r.paid_amount) for r in summary.collect()}
    assert got == {
        "M1": ("member", Decimal("522.5"), None),
        "M2": ("guest", Decimal("800"), Decimal("799")),
        "M3": ("guest", Decimal("400"), Decimal("450")),
        "M5": ("member", Decimal("300"), Decimal("200")),
        "M7": ("guest", Decimal("400"), None),
    }
    assert balances["M2"].balance == 1 and not balances["M2"].is_debtor
    assert balances["M1"].rounded == 522 and balances["M1"].is_debtor


def test_summary_keeps_types_and_one_row_per_member(spark):
    b = _books(spark)
    summary = billing.account_summary(_lines(b), b.payments)
    assert dict(summary.dtypes)["total_amount"] == "decimal(24,12)"
    assert dict(summary.dtypes)["paid_amount"] == "decimal(18,2)"
    assert summary.groupBy("member_id").count().where("count > 1").count() == 0


def test_summary_does_not_depend_on_partitioning(spark):
    b = _books(spark)
    summary = billing.account_summary(_lines(b), b.payments)
    expected = sorted(summary.collect())
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        again = sorted(billing.account_summary(_lines(_books(spark)), _books(spark).payments).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert again == expected


def test_tiers_and_lapsed_and_multi_dues(spark):
    b = _books(spark)
    tiers = {r.member_id: (r.tier, r.n_current) for r in
             billing.membership_tiers(b.members, b.dues, AS_OF, LABELS).collect()}
    assert tiers["M1"] == ("member", 1) and tiers["M4"] == (None, 0)
    assert tiers["M5"] == ("member", 2) and tiers["M2"] == ("guest", 0)
    lapsed = [r.member_id for r in billing.lapsed_members(b.members, b.dues, AS_OF).collect()]
    assert lapsed == ["M4"]
    multi = billing.multi_dues_members(b.members, b.dues, AS_OF).collect()
    assert [(r.member_id, r.n_current) for r in multi] == [("M5", 2)]


def test_unpriced_and_mismatch_and_paid_but_unbilled(spark):
    b = _books(spark)
    unpriced = {(r.member_id, r.item) for r in
                billing.unpriced_usage(b.members, b.attendance, b.dues, b.prices, b.charges,
                                       AS_OF, LABELS).collect()}
    assert ("M2", "dinner") in unpriced
    lines = _lines(b)
    mismatch = {r.member_id: r.difference for r in billing.detail_summary_mismatch(
        billing.expense_detail(lines), billing.account_summary(lines, b.payments)).collect()}
    assert mismatch == {"M5": Decimal("300"), "M7": Decimal("-200")}
    unbilled = billing.paid_but_unbilled(
        b.members, b.payments, billing.account_summary(lines, b.payments)).collect()
    assert [(r.member_id, r.paid_total) for r in unbilled] == [("M6", Decimal("50.00"))]


def test_negative_practice_line(spark):
    grid = [("M1", "Ada", None, None, None)]
    charges = [("甲", "M1", "practice", "0.5", "2023-08-01")]
    b = _books(spark, attendance_grid=grid, charge_sheet=charges)
    negative = billing.negative_practice_lines(_lines(b)).collect()
    assert [(r.member_id, r.qty_adjusted) for r in negative] == [("M1", Decimal("-0.5"))]


def test_member_usage_never_merges_sources(spark):
    b = _books(spark)
    usage = billing.member_usage(billing.item_usage_totals(b.charges),
                                 billing.session_counts(b.attendance), LABELS)
    m7 = sorted((r.item, r.source, r.qty) for r in usage.where("member_id = 'M7'").collect())
    assert m7 == [("practice", "attendance", Decimal("2")), ("practice", "charges", Decimal("2"))]


def _digest(spark, b, as_of, keep=None):
    summary = billing.account_summary(_lines(b), b.payments)
    if keep:
        summary = summary.where(F.col("member_id").isin(*keep))
    notices = load_announcements(club_sheets(spark).notice_board)
    return reminders.reminder_digest(billing.outstanding_balances(summary), notices, as_of).collect()


def test_reminder_lines_sorted_by_code_point(spark):
    b = _books(spark)
    summary = billing.account_summary(_lines(b), b.payments)
    lines = reminders.debtor_reminder_lines(billing.outstanding_balances(summary)).collect()
    assert sorted(r.line for r in lines) == [
        "*Ada* 須繳納 $522", "*Eve* 須繳納 $100", "*Gus* 須繳納 $400"]


def test_digest_branches(spark):
    b = _books(spark)
    (both,) = _digest(spark, b, AS_OF)
    assert both.kind == "reminder"
    assert both.text.startswith("早安，\n以下名單有未結清帳款：\n\n*Ada* 須繳納 $522\n*Eve*")
    assert both.text.endswith("`今日公告事項：` \nMeet at the dock\nBring water, and a hat")
    (only_reminder,) = _digest(spark, b, "2023-12-11")
    assert only_reminder.kind == "reminder" and "公告" not in only_reminder.text
    (only_notice,) = _digest(spark, b, AS_OF, keep=["M1"])
    assert only_notice.kind == "announcement"
    assert only_notice.text == "`今日公告事項：` \n Meet at the dock\nBring water, and a hat"
    assert _digest(spark, b, "2023-12-11", keep=["M1"]) == []
    import json
    assert json.loads(both.payload) == {"text": both.text}


def test_digest_by_tier_gives_one_message_per_tier(spark):
    b = _books(spark)
    summary = billing.account_summary(_lines(b), b.payments)
    balances = billing.outstanding_balances(summary, keep=("tier",))
    notices = load_announcements(club_sheets(spark).notice_board)
    rows = {r.tier: r for r in reminders.reminder_digest(balances, notices, AS_OF,
                                                         by=("tier",)).collect()}
    assert rows["member"].kind == "reminder"
    assert rows["guest"].kind == "announcement"


def test_null_totals_count_as_zero(spark):
    from clubtally.operators.billing import outstanding_balances
    # A member whose charges have no quantity, and who was refunded 50.
    summary = spark.sql("SELECT * FROM VALUES ('M1', 'A', CAST(NULL AS decimal(18,2)), -50.00), ('M2', 'B', 7.00, NULL), "
                        "('M3', 'C', NULL, NULL) AS t(member_id, display_name, total_amount, paid_amount)")
    got = {r.member_id: (int(r.balance), r.is_debtor) for r in outstanding_balances(summary).collect()}
    assert got == {"M1": (50, True), "M2": (7, True), "M3": (0, False)}
