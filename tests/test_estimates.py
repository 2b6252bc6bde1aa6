"""Approximate answers meet their stated error bounds against exact answers."""

from pyspark.sql import functions as F

from clubtally.plans import club, expenses


def _rank_ok(values, q, estimate, tolerance=0.01):
    """Fractions at-or-below and strictly-below bracket a value near q."""
    n = len(values)
    at_or_below = sum(1 for v in values if v <= estimate) / n
    below = sum(1 for v in values if v < estimate) / n
    return below - tolerance <= q <= at_or_below + tolerance


def test_balance_quantiles_meet_rank_rule(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    balances = [float(r.balance) for r in club.outstanding_balances(spark, root).collect()]
    rows = club.approx_balance_quantiles(spark, root).collect()
    assert sorted(r.q for r in rows) == [0.5, 0.9, 0.99]
    for r in rows:
        assert _rank_ok(balances, r.q, r.balance_estimate)


def test_cost_quantiles_meet_rank_rule(spark, data_dir):
    root = f"{data_dir}/odd"
    loaded = expenses.load_shared_expenses(spark, root).where("cost IS NOT NULL")
    groups = {}
    for r in loaded.select("category_name", "cost").collect():
        groups.setdefault(r.category_name, []).append(float(r.cost))
    for r in expenses.approx_cost_quantiles(spark, root).collect():
        values = groups[r.category_name]
        assert r.n == len(values)
        assert _rank_ok(values, 0.5, r.p50) and _rank_ok(values, 0.9, r.p90)


def test_monthly_attendees_within_five_percent(spark, data_dir):
    root = f"{data_dir}/odd"
    exact = {r.month: r.n for r in club.unpivot_attendance(spark, root)
             .groupBy(F.trunc("practice_date", "month").alias("month"))
             .agg(F.count_distinct("member_id").alias("n")).collect()}
    got = {r.month: r.members_estimate for r in club.approx_monthly_attendees(spark, root).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n
