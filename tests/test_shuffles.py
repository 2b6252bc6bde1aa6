"""How much the jobs on large tables move between tasks and hold in one."""

import datetime as dt
import glob

from pyspark.sql import functions as F

from clubtally.functions.parsing import parse_date
from clubtally.operators import billing, loading, models, receivables
from clubtally.plans import club
from clubtally.plans.books import load_books
from tests.expense_rows import expense_frame
from tests.sheets import LABELS, club_sheets


def steps(df) -> list[str]:
    """The plan's steps, last one first."""
    lines = df._jdf.queryExecution().sparkPlan().toString() + df._jdf.queryExecution().executedPlan().toString()
    return [line.strip(" :+-*").split(" ")[0].split("(")[0] for line in lines[lines.index("AdaptiveSparkPlan"):].splitlines()]


def test_charge_rows_are_counted_after_the_shuffle(spark):
    row = ("Ada", "M1", "tea", 1, dt.date(2024, 1, 1))
    charges = spark.createDataFrame([row, row, (None, None, "ink", 2, None)], "local_name string, member_id string, item string, qty int, update_date date")
    repeated = billing.repeated_charge_rows(charges)
    assert [tuple(r) for r in repeated.collect()] == [(*row, 2)]
    plan = steps(billing.repeated_charge_rows(charges))
    assert "HashAggregate" not in plan[plan.index("Exchange"):]


def test_newest_versions_stay_where_their_bucket_was_gathered(spark):
    rows = expense_frame(spark).withColumn("bucket", F.col("expense_id") % 2).repartition("bucket")
    newest = loading.latest_versions(rows, ("bucket", "expense_id"))
    assert steps(newest).count("Exchange") == 1
    assert newest.count() == rows.select("expense_id").distinct().count()


def test_a_members_runs_are_worked_out_where_its_rows_meet(spark):
    b = load_books(club_sheets(spark))
    plan = steps(receivables.billing_run_history(b.members, b.attendance, b.dues, b.prices, b.charges, b.payments, "2023-01-31", "2023-12-31", LABELS))
    after = plan[plan.index("Window"):plan.index("Union")]
    assert after.count("Exchange") == 1 and not any("Join" in step for step in after)


def test_risk_features_read_a_finished_history(spark, data_dir, monkeypatch):
    seen, own = [], models.run_features
    monkeypatch.setattr(models, "run_features", lambda history: seen.append(history) or own(history))
    assert not club.debtor_risk_model(spark, f"{data_dir}/odd").isEmpty()
    assert "Exchange" not in seen[0]._jdf.queryExecution().executedPlan().toString()


def test_a_date_takes_one_pattern_match(spark):
    # Made-up cells: two real days, and texts that are none.
    cells = ["2023/1-5", " 2024-02-29\n", "2023-02-29", "2023", "2023-01-05T00:00", "2023-01-05 x", ""]
    dates = spark.createDataFrame([(c,) for c in cells], "cell string").select(parse_date("cell").alias("day"))
    assert [r[0] for r in dates.collect()] == [dt.date(2023, 1, 5), dt.date(2024, 2, 29), *[None] * 5]
    assert dates._jdf.queryExecution().optimizedPlan().toString().count("[-/]") == 2


def test_books_are_loaded_without_holding_rows(spark):
    b = load_books(club_sheets(spark))
    # The plan's last step comes first: members are looked up and their grid rows merged before sessions get rows.
    attendance = steps(b.attendance)
    assert "Generate" in attendance and "HashAggregate" not in attendance[:attendance.index("Generate")]
    for table in (b.attendance, b.dues, b.charges, b.payments):
        plan = steps(table)
        assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
