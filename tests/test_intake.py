"""Landed files, expense versions and mail attachments, on rows made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from clubtally.operators import ledger
from clubtally.operators.loading import load_shared_expenses
from clubtally.operators.versions import expense_versions_audit
from clubtally.plans.intake import books_cells, load_csv_exports, load_expense_lines, plain_number
from clubtally.sources.sheets import SHARED_EXPENSE_SCHEMA, has_line_breaks, scan_sheet
from tests.expense_rows import expense_frame, users_frame


def test_csv_exports_are_read_by_header_name(spark, tmp_path):
    files = {
        "roster": 'phone,member_id,local_name,display_name,id_number,birthday,is_employee,competes\n'
                  '0007,M1,"甲, 乙"," A ""x""\nB ",,1990/1/5,1,Y\n',
        "attendance_grid": "member_id,name,day_2023_03_04\nM1,,v\n", "dues_sheet": "paid_date,member_id\n2023/5/6,M1\n",
        "price_sheet": "item,amount,tier\ncake,10,member,\ncake,12.5,member,\n",
        "charge_sheet": "member_id,item,qty,update_date,local_name\nM1,cake,0.50,,\nM1,cake,0.50,,\nM1,cake,-1,,\nM1,,200.0,,\nM1,x\n",
        "payment_sheet": "member_id,description,paid_amount,payment_date\n,,0.00,2023-1-2\n"}
    for name, text in files.items():
        (tmp_path / f"{name}.csv").write_text(text, encoding="utf-8")
    got = [(r.table_name, r.cells) for r in books_cells(load_csv_exports(spark, str(tmp_path))).collect()]
    assert dict(got)["members"] == {"member_id": "M1", "local_name": "甲, 乙", "display_name": ' A "x"\nB ', "id_number": "", "phone": "0007",
                                    "birthday": "1990-01-05", "is_employee": "1", "competes": "Y"}
    assert ("dues", {"member_id": "M1", "paid_date": "2023-05-06"}) in got and ("attendance", {"member_id": "M1", "practice_date": "2023-03-04"}) in got
    assert [c for t, c in got if t == "prices"] == [{"item": "cake", "amount": "10", "tier": "member"}]
    assert sorted(c.get("qty", "") for t, c in got if t == "charges") == ["", "-1", "0.5", "0.5", "200"]
    assert [c for t, c in got if t == "payments"] == [{"paid_amount": "0", "payment_date": "2023-01-02"}]
    assert has_line_breaks(spark, str(tmp_path / "roster.csv")) and not has_line_breaks(spark, str(tmp_path / "charge_sheet.csv"))


def test_large_files_without_line_breaks_are_split(spark, tmp_path):
    (tmp_path / "long.csv").write_text("a,b\n" + '"x, y",2\n' * 40_000)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        rows = scan_sheet(spark, str(tmp_path / "long.csv"))
        assert rows.select(F.spark_partition_id()).distinct().count() > 2 and rows.distinct().count() == 1 and rows.count() == 40_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_plain_numbers(spark):
    values = ["0.5", "200", "-1", "0", "0.000000000001", "-0.25", "123456789012.1", "100.010"]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select(F.col("v").cast("decimal(24,12)").alias("v"))
    assert [r[0] for r in rows.select(plain_number("v")).collect()] == [*values[:-1], "100.01"]


def test_unreadable_expense_lines_are_kept(spark, tmp_path):
    good = {"updated_at": "2024-01-02T03:04:05.000007Z", "cost": "12.50", "expense_id": 5, "extra": [1], "description": ' "q" \\ \n😀 ',
            "repayments": [{"to_user": 1, "from_user": 2, "amount": "6.25"}], "date": "2024-01-01T00:00:00Z"}
    older = good | {"updated_at": "2024-01-01T00:00:00Z", "cost": "9"}
    bad = ["not json", '{"expense_id": 6}', '{"expense_id": 7, "updated_at": "2024-01-02T03:04:05Z", "cost": "5', "[1]", "7", json.dumps([good]),
           '{"updated_at": "2024-01-02T03:04:05Z"}', '{"expense_id": 8, "updated_at": "soon"}']
    for i, lines in enumerate([[json.dumps(good), bad[0], bad[1]], [*bad[2:], json.dumps(older, ensure_ascii=False)]]):
        (tmp_path / f"lines-{i}.json").write_text("\n".join(lines) + "\n", encoding="utf-8")
    rows = load_expense_lines(spark, f"{tmp_path}/*.json", f"{tmp_path}/bad").collect()
    assert len(rows) == 1 and rows[0].description == good["description"] and rows[0].cost_text == "12.50" and rows[0].category_name is None
    assert rows[0].repayments[0].from_user == 2
    assert sorted(r.line for r in spark.read.parquet(f"{tmp_path}/bad").collect()) == sorted(bad)


def test_versions_name_what_changed(spark):
    at = lambda day: dt.datetime(2024, 1, day)
    legs = [{"from_user": 1, "to_user": 2, "amount": "5"}, {"from_user": 3, "to_user": 2, "amount": "5"}]
    rows = [(1, "a", "12.5", None, None, None, at(1)), (1, "a", "12.50", None, {"name": None}, [], at(2)), (1, "a", "12.50", None, {"name": None}, [], at(2)),
            (1, "A", "12.50", "x", {"name": "Taxi"}, legs, at(4)), (1, "A", "12.50", "x", {"name": "Taxi"}, legs, at(5)),
            (1, None, "12.50", "x", {"name": "Taxi"}, legs[::-1], at(6)), (2, "b", "1", None, None, None, at(3))]
    audit = expense_versions_audit(spark.createDataFrame(rows[::-1], SHARED_EXPENSE_SCHEMA)).orderBy("expense_id", "version").collect()
    assert [(r.expense_id, r.version, r.updated_at.day, r.copies, r.previous_cost, r.changed) for r in audit] == [
        (1, 1, 1, 1, None, []), (1, 2, 2, 2, "12.5", ["cost"]), (1, 3, 4, 1, "12.50", ["description", "date", "category", "repayments"]),
        (1, 4, 5, 1, "12.50", []), (1, 5, 6, 1, "12.50", ["description", "repayments"]), (2, 1, 3, 1, None, [])]


def test_attachments_are_exact_csv(spark):
    legs = [(2, 1, "10.5")]
    rows = [(i, text, "Taxi", "21", f"2023-05-0{day}T10:00:00Z", legs) for i, text, day in
            [(12, 'say "hi"', 3), (9, " pad ", 3), (10, "a,b\nc", 4), (11, None, 1)]]
    books = ledger.monthly_ledger(load_shared_expenses(expense_frame(spark, rows=rows)), users_frame(spark), "2023-05-31")
    got = {r.user_id: r for r in ledger.ledger_attachments(books).collect()}
    lines = got[2].attachment.split("\n")
    assert got[2].n_rows == 4 and lines[0] == "帳戶,幣種,記錄類型,主類別,子類別,金額,手續費,折扣,名稱,商家,日期,時間,專案,描述,標籤,對象"
    assert got[2].attachment.endswith(",,\n") and [x.split(",")[8] for x in lines[3:6]] == [" pad ", '"say ""hi"""', ""]
    assert lines[1] == '錢包,TWD,支出,交通,計程車,-10.50,0,0,"a,b' and lines[2].startswith('c",,2023-05-04,10:00:00,,"Shared expense: - Original Cost: 21, Paid by Ada')
