import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from clubtally.operators import ledger, loading, settlement
from tests.expense_rows import EXPENSES, expense_frame, users_frame

AS_OF = "2023-05-31"


def _expenses(spark, **kw):
    return loading.load_shared_expenses(expense_frame(spark, **kw))


def test_monthly_ledger_matches_worked_example(spark):
    rows = ledger.monthly_ledger(_expenses(spark), users_frame(spark), AS_OF, user_id=1).collect()
    got = {}
    for r in rows:
        assert r.detail.startswith("Shared expense: - Original Cost: ")
        payer = r.detail.split(", Paid by ")[1].split(", split by ")[0]
        split_by = r.detail.split(", split by ")[1]
        got[r.expense_id] = (r.category, r.subcategory, r.amount, r.date, r.time, payer, split_by)
    assert got == {
        1: ("飲食", "晚餐", Decimal("-300"), "2023-05-01", "00:00:00", "Ada", "Ben/Cy/Ada"),
        2: ("交通", "計程車", Decimal("-100"), "2023-05-02", "18:30:00", "Ben", "Ada/Ben"),
        5: ("購物", "市場", Decimal("-150"), "2023-05-05", "10:00:00", "Cy", "Ben/Ada/Cy"),
        6: ("交通", "加油費", Decimal("-450"), "2023-05-06", "10:00:00", "Ada", "Ada/Ben/Ada"),
        7: ("飲食", "酒類", Decimal("0"), "2023-05-07", "10:00:00", "Ada", "Ben/Cy/Ada"),
        8: ("個人", "稅金", Decimal("-70"), "2023-05-08", "10:00:00", "Ben", "Ada/Ben"),
        10: ("購物", "衣物", Decimal("-12.5"), "2023-05-31", "23:59:59", "Cy", "Ada/Cy"),
    }
    first = [r for r in rows if r.expense_id == 1][0]
    assert (first.account, first.currency, first.record_type, first.fee, first.merchant) == \
        ("錢包", "TWD", "支出", 0, "")


def test_one_user_equals_their_slice_of_all_users(spark):
    every = ledger.monthly_ledger(_expenses(spark), users_frame(spark), AS_OF)
    for uid in (1, 2, 3):
        mine = ledger.monthly_ledger(_expenses(spark), users_frame(spark), AS_OF, user_id=uid)
        assert sorted(mine.collect()) == sorted(every.where(F.col("user_id") == uid).collect())


def test_missing_name_renders_as_id(spark):
    rows = ledger.monthly_ledger(_expenses(spark), users_frame(spark, [(1, "Ada")]), AS_OF,
                                 user_id=1).where("expense_id = 2").collect()
    assert rows[0].detail.endswith("Paid by 2, split by Ada/3/2") is False
    assert "Paid by 2" in rows[0].detail and rows[0].detail.endswith("split by Ada/2")


def test_window_bounds_clamp_to_month_end(spark):
    rows = ledger.trailing_month_expenses(_expenses(spark), "2023-03-30").limit(1).collect()
    assert rows == [] or rows[0].window_start == dt.date(2023, 2, 28)
    bounds = spark.range(1).select(*[c.alias(n) for c, n in zip(
        __import__("clubtally.functions.dates", fromlist=["x"]).trailing_month_bounds("2024-03-30"),
        ("lo", "hi"))]).first()
    assert (bounds.lo, bounds.hi) == (dt.date(2024, 2, 29), dt.date(2024, 3, 31))


def test_relevant_repayments_drop_whole_cost_leg(spark):
    legs = ledger.relevant_repayments(_expenses(spark)).where("expense_id = 3").collect()
    assert [(r.user_id, r.pos) for r in legs] == [(2, 0)]


def test_latest_version_wins_and_repeats_collapse(spark):
    newer = dt.datetime(2023, 7, 1)
    raw = expense_frame(spark).unionByName(expense_frame(spark)).unionByName(
        expense_frame(spark, rows=[(1, "Noodles", "Dining out", "990", "2023-05-01T00:00:00Z",
                                    [(2, 1, "330")])], updated_at=newer))
    loaded = loading.load_shared_expenses(raw)
    assert loaded.count() == len(EXPENSES)
    first = loaded.where("expense_id = 1").first()
    assert first.cost == Decimal("990.00") and first.cost_text == "990"
    assert first.expense_time == dt.datetime(2023, 5, 1)


def test_capped_latest_keeps_newest_n_per_user(spark):
    ranked = ledger.capped_latest_expenses(_expenses(spark), AS_OF, n=2).collect()
    mine = sorted((r.rank, r.expense_id) for r in ranked if r.user_id == 1)
    assert mine == [(1, 10), (2, 8)]


def _brute_force_pairs(expenses):
    nets = {}
    for e in expenses.collect():
        for r in e.repayments:
            if None in (r.from_user, r.to_user, r.amount) or r.from_user == r.to_user:
                continue
            a, b = sorted((r.from_user, r.to_user))
            sign = 1 if r.from_user == a else -1
            net, n = nets.get((a, b), (Decimal(0), 0))
            nets[(a, b)] = (net + sign * r.amount, n + 1)
    return nets


def test_pairwise_debts_and_net_positions(spark):
    expenses = _expenses(spark)
    got = {(r.user_a, r.user_b): (r.net, r.n) for r in settlement.pairwise_debts(expenses).collect()}
    assert got == _brute_force_pairs(expenses)
    nets = settlement.user_net_position(expenses).collect()
    assert sum(r.net for r in nets) == 0


def test_settle_up_plan_obeys_its_laws(spark, data_dir):
    expenses = loading.load_shared_expenses(spark.read.parquet(f"{data_dir}/odd/shared_expenses.parquet"))
    nets = settlement.user_net_position(expenses)
    groups = settlement.expense_groups(expenses)
    plan = settlement.settle_up_plan(nets, groups).collect()
    group_of = {r.user_id: r.group_id for r in groups.collect()}
    want = {r.user_id: r.net for r in nets.collect()}
    balance = {}
    for t in plan:
        assert t.amount > 0 and t.from_user != t.to_user
        assert group_of[t.from_user] == group_of[t.to_user]
        balance[t.to_user] = balance.get(t.to_user, 0) + t.amount
        balance[t.from_user] = balance.get(t.from_user, 0) - t.amount
    for uid, net in want.items():
        assert balance.get(uid, 0) == net
    nonzero = {}
    for uid, net in want.items():
        if net != 0:
            nonzero.setdefault(group_of[uid], 0)
            nonzero[group_of[uid]] += 1
    per_group = {}
    for t in plan:
        per_group[group_of[t.from_user]] = per_group.get(group_of[t.from_user], 0) + 1
    for g, count in per_group.items():
        assert count <= nonzero[g] - 1


def test_connected_components_match_union_find(spark):
    edges = [(1, 2), (2, 3), (4, 5), (6, 6), (7, 8), (8, 9), (9, 7), (10, 3), (11, 12), (12, 10)]
    from clubtally.operators.graph import connected_components
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    v = spark.createDataFrame([(i,) for i in range(1, 14)], "id bigint")
    got = {r.id: r.component for r in connected_components(e, v).collect()}
    parent = {i: i for i in range(1, 14)}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    want = {}
    for i in range(1, 14):
        root = find(i)
        members = [j for j in range(1, 14) if find(j) == root]
        want[i] = min(members)
    assert got == want


def test_groups_on_generated_data_match_union_find(spark, data_dir):
    expenses = loading.load_shared_expenses(
        spark.read.parquet(f"{data_dir}/sf0.001/shared_expenses.parquet"))
    got = {r.user_id: r.group_id for r in settlement.expense_groups(expenses).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for e in expenses.collect():
        for r in e.repayments:
            if r.from_user is None or r.to_user is None:
                continue
            ra, rb = find(r.from_user), find(r.to_user)
            parent[max(ra, rb)] = min(ra, rb)
    assert got == {u: find(u) for u in parent}


def test_stale_months_use_utc_instants(spark):
    on_time = {e[0]: dt.datetime(2023, 5, 31, 23, 59, 59) for e in EXPENSES}
    on_time[11] = dt.datetime(2023, 7, 1, 0, 0, 0)
    raw = expense_frame(spark, updated_at=on_time)
    months = {r.month: r.late_versions for r in ledger.stale_ledger_months(raw).collect()}
    assert months == {dt.date(2023, 6, 1): 1}


def test_ledger_limit_keeps_each_users_newest(spark):
    capped = ledger.monthly_ledger(_expenses(spark), users_frame(spark), AS_OF, user_id=1, limit=2)
    assert sorted(r.expense_id for r in capped.collect()) == [8, 10]
