"""Invented shared-expense rows (users, amounts and texts are made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from clubtally.sources.sheets import SHARED_EXPENSE_SCHEMA

USERS = [(1, "Ada"), (2, "Ben"), (3, "Cy")]

# expense_id, description, category, cost, date, repayments as (from, to, amount)
EXPENSES = [
    (1, "Noodles, large", "Dining out", "900", "2023-05-01T00:00:00Z", [(2, 1, "300"), (3, 1, "300")]),
    (2, "Ride", "Taxi", "300", "2023-05-02T18:30:00Z", [(1, 2, "100"), (3, 2, "100")]),
    (3, "Coat for Ben", "Clothing", "500", "2023-05-03T10:00:00Z", [(2, 1, "500")]),
    (4, "Not mine", "Taxes", "80", "2023-05-04T10:00:00Z", [(3, 2, "40")]),
    (5, "Mixed", "Rent", "600", "2023-05-05T10:00:00Z", [(2, 1, "100"), (1, 3, "50")]),
    (6, "Mixed reversed", "Gas/fuel", "600", "2023-05-06T10:00:00Z", [(1, 3, "50"), (2, 1, "100")]),
    (7, "Their round", "Food and drink - Other", "200", "2023-05-07T10:00:00Z",
     [(2, 1, "100"), (3, 1, "100")]),
    (8, "Stamp duty", "Taxes", "70", "2023-05-08T10:00:00Z", [(1, 2, "70")]),
    (9, "Unshared", "Taxi", "50", "2023-05-09T10:00:00Z", []),
    (10, "Socks", "Clothing", "25", "2023-05-31T23:59:59Z", [(1, 3, "12.50")]),
    (11, "Too late", "Taxi", "100", "2023-06-01T00:00:00Z", [(1, 2, "50")]),
]

WRITTEN = dt.datetime(2023, 6, 2, 12, 0, 0)


def expense_frame(spark: SparkSession, rows=EXPENSES, updated_at=WRITTEN):
    data = []
    for eid, desc, cat, cost, date, reps in rows:
        stamp = updated_at if not isinstance(updated_at, dict) else updated_at.get(eid, WRITTEN)
        data.append((eid, desc, cost, date, {"name": cat},
                     [{"from_user": f, "to_user": t, "amount": a} for f, t, a in reps], stamp))
    return spark.createDataFrame(data, SHARED_EXPENSE_SCHEMA)


def users_frame(spark: SparkSession, rows=USERS):
    return spark.createDataFrame(rows, "user_id bigint, first_name string")
