"""Shared-expense ledger: repayment legs, users' shares and the export layout.

An expense carries an ordered list of repayments (who owes whom how much).
A user's legs of an expense are the usable repayments that name them,
except one they receive for the whole cost.  Their share is the sum of the
kept amounts, or the cost minus that sum when the last kept leg pays them.
Legs are exploded in place (a narrow generator) and folded per expense and
user in one aggregation that also carries the expense's attributes, so no
join back to the expense table is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubtally.config import (
    CATEGORY_MAP, DEFAULT_LEDGER, LEDGER_COLUMNS, LEDGER_HEADERS, MONEY_TYPE, SUM_MONEY_TYPE, LedgerSettings,
)
from clubtally.functions.dates import _date, parse_service_time, split_timestamp, trailing_month_bounds
from clubtally.functions.text import map_category, split_description

LEG_NAMES = ("_from_name", "_to_name")
EXPENSE_ATTRS = ("cost", "cost_text", "expense_time", "description", "category_name")


def in_window(expenses: DataFrame, start, end) -> DataFrame:
    """Expenses whose time lies in ``[start, end)``; both bounds at midnight."""
    t = F.col("expense_time")
    return expenses.where((t >= start.cast("timestamp_ntz")) & (t < end.cast("timestamp_ntz")))


def trailing_month_expenses(expenses: DataFrame, as_of) -> DataFrame:
    """Expenses in the month that ends the day after ``as_of``."""
    start, end = trailing_month_bounds(as_of)
    return in_window(expenses, start, end).select(
        "expense_id", "expense_time", start.alias("window_start"), end.alias("window_end"))


def repayment_legs(expenses: DataFrame, keep_attrs: bool = False, named: bool = False) -> DataFrame:
    """Usable repayments with their list position, one row per repayment.

    With ``named``, the repayments carry both users' names (``_with_names``).
    """
    attrs = list(EXPENSE_ATTRS) if keep_attrs else ["cost"]
    legs = expenses.select("expense_id", *attrs, F.posexplode("repayments").alias("pos", "_r"))
    return legs.select(
        "expense_id", *attrs, F.col("pos").cast("int").alias("pos"),
        F.col("_r.from_user").alias("from_user"), F.col("_r.to_user").alias("to_user"),
        F.col("_r.amount").alias("amount"), *[F.col(f"_r.{c}").alias(c) for c in LEG_NAMES if named],
    ).where(F.col("from_user").isNotNull() & F.col("to_user").isNotNull()
            & F.col("amount").isNotNull())


def relevant_repayments(expenses: DataFrame, user_id=None, keep_attrs: bool = False, named: bool = False) -> DataFrame:
    """Legs that concern each user, dropping a leg received for the whole cost.

    One row per expense, position and user named by the repayment (a
    repayment from a user to themself gives one row).  ``user_id`` restricts
    the result to one user.
    """
    legs = repayment_legs(expenses, keep_attrs, named)
    parties = F.array_distinct(F.array(F.col("from_user"), F.col("to_user")))
    exploded = legs.withColumn("user_id", F.explode(parties))
    if user_id is not None:
        exploded = exploded.where(F.col("user_id") == F.lit(user_id))
    whole_cost = (F.col("to_user") == F.col("user_id")) & F.coalesce(
        F.col("amount") == F.col("cost"), F.lit(False))
    kept = exploded.where(~whole_cost)
    extra = [*(EXPENSE_ATTRS if keep_attrs else ()), *(LEG_NAMES if named else ())]
    return kept.select("expense_id", "pos", "user_id", "from_user", "to_user", "amount", *extra)


def _fold_legs(legs: DataFrame, named: bool) -> DataFrame:
    """Per expense and user: payer, kept sum, debtors in list order, attrs."""
    aggs = [
        F.max_by(F.col("to_user"), F.col("pos")).alias("payer"),
        F.sum("amount").alias("_kept"),
        F.sort_array(F.collect_list(F.struct("pos", "from_user", *(["_from_name"] if named else []))))
         .alias("_debtors"),
        F.count("*").alias("n_kept"),
        *[F.first(c).alias(c) for c in EXPENSE_ATTRS],
    ]
    if named:
        aggs.append(F.max_by(F.col("_to_name"), F.col("pos")).alias("payer_name"))
    folded = legs.groupBy("expense_id", "user_id").agg(*aggs)
    share = F.when(F.col("payer") == F.col("user_id"), F.col("cost") - F.col("_kept")) \
             .otherwise(F.col("_kept")).cast(MONEY_TYPE)
    out = folded.withColumn("share", share).withColumn(
        "debtors", F.transform("_debtors", lambda d: d["from_user"]))
    if named:
        out = out.withColumn("debtor_names", F.transform("_debtors", lambda d: d["_from_name"]))
    return out.drop("_debtors", "_kept")


def expense_user_shares(expenses: DataFrame, user_id=None) -> DataFrame:
    """Each user's own share of each expense, with payer and debtors in order."""
    folded = _fold_legs(relevant_repayments(expenses, user_id, keep_attrs=True), named=False)
    return folded.select(
        "expense_id", "user_id", "payer", "share", "debtors", "n_kept", "expense_time",
        "cost_text", "description", "category_name")


def user_names(users: DataFrame) -> DataFrame:
    """``user_id -> first_name`` with one row per id."""
    return users.groupBy("user_id").agg(F.first("first_name", ignorenulls=True).alias("first_name"))


def _with_names(expenses: DataFrame, users: DataFrame) -> DataFrame:
    """Expenses whose repayments carry the names of both users; a missing name is the id.

    Only the ids of an expense's users are sent to the user table, and their
    names come back to the expense, so its texts stay where they are.
    """
    parties = F.array_distinct(F.flatten(F.transform("repayments", lambda r: F.array(r["from_user"], r["to_user"]))))
    found = (expenses.select("expense_id", F.explode(parties).alias("user_id")).join(user_names(users), "user_id")
             .where(F.col("first_name").isNotNull()).groupBy("expense_id")
             .agg(F.map_from_entries(F.collect_set(F.struct("user_id", "first_name"))).alias("_names")))
    name = lambda user: F.coalesce(F.try_element_at(F.col("_names"), user), user.cast("string"))
    named = F.transform("repayments", lambda r: r.withField("_from_name", name(r["from_user"])).withField("_to_name", name(r["to_user"])))
    return expenses.join(found, "expense_id", "left").withColumn("repayments", named).drop("_names")


def named_shares(expenses: DataFrame, users: DataFrame, user_id=None) -> DataFrame:
    """Shares with the payer's and debtors' display names, in list order."""
    if user_id is not None:
        expenses = expenses.where(F.exists("repayments", lambda r: (r["from_user"] == F.lit(user_id)) | (r["to_user"] == F.lit(user_id))))
    return _fold_legs(relevant_repayments(_with_names(expenses, users), user_id, keep_attrs=True, named=True), named=True)


def ledger_layout(shares: DataFrame, settings: LedgerSettings = DEFAULT_LEDGER,
                  mapping: dict | None = None, keep=()) -> DataFrame:
    """The 16 bookkeeping columns, keyed by user_id and expense_id.

    ``keep`` names extra columns of ``shares`` placed before the keys.
    """
    category, subcategory = map_category(F.col("category_name"), mapping)
    date_text, time_text = split_timestamp(F.col("expense_time"))
    detail = split_description(settings.detail_prefix, F.col("cost_text"),
                               F.col("payer_name"), F.col("debtor_names"))
    empty = F.lit("")
    return shares.select(
        *keep, "user_id", "expense_id",
        F.lit(settings.account).alias("account"), F.lit(settings.currency).alias("currency"),
        F.lit(settings.record_type).alias("record_type"),
        category.alias("category"), subcategory.alias("subcategory"),
        (-F.col("share")).cast(MONEY_TYPE).alias("amount"),
        F.lit(0).alias("fee"), F.lit(0).alias("discount"),
        F.col("description").alias("name"), empty.alias("merchant"),
        date_text.alias("date"), time_text.alias("time"), empty.alias("project"),
        detail.alias("detail"), empty.alias("tags"), empty.alias("counterparty"),
    )


def monthly_ledger(expenses: DataFrame, users: DataFrame, as_of, user_id=None,
                   settings: LedgerSettings = DEFAULT_LEDGER, limit: int | None = None) -> DataFrame:
    """Ledger rows of one user (or all users) for the month ending ``as_of``.

    With ``limit``, each user's ledger covers only their ``limit`` newest
    expenses of the month (as a capped fetch from the service would).
    """
    start, end = trailing_month_bounds(as_of)
    window = in_window(expenses, start, end)
    shares = named_shares(window, users, user_id)
    if limit is not None:
        capped = capped_latest_expenses(window, as_of, limit).select("user_id", "expense_id")
        shares = shares.join(capped, ["expense_id", "user_id"], "left_semi")
    return ledger_layout(shares, settings)


def _csv_field(name: str) -> F.Column:
    """A CSV field, quoted only if it has to be; null is an empty one."""
    text = F.coalesce(F.col(name).cast("string"), F.lit(""))
    return F.when(text.rlike('[,"\r\n]'), F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(text)


def ledger_attachments(rows: DataFrame) -> DataFrame:
    """``user_id, n_rows, attachment``: each user's ledger as one CSV text, newest expenses first.

    A user's text is a single value, so it is built in one place; each row becomes
    its line of text before it moves there.
    """
    line = F.concat_ws(",", *[_csv_field(c) for c in LEDGER_COLUMNS])
    # Sorted in falling order, so the smaller of two ids has to count as the larger.
    record = F.struct("date", "time", (-F.col("expense_id")).alias("order"), line.alias("line"))
    lines = F.transform(F.sort_array(F.collect_list(record), asc=False), lambda r: r["line"])
    header = ",".join(h for h, _ in LEDGER_HEADERS) + "\n"
    return rows.groupBy("user_id").agg(F.count("*").alias("n_rows"), lines.alias("lines")).select(
        "user_id", "n_rows", F.concat(F.lit(header), F.array_join("lines", "\n"), F.lit("\n")).alias("attachment"))


def month_ends(first: str, last: str) -> list[dt.date]:
    """Last days of the months from ``first`` to ``last``, inclusive."""
    a = dt.date.fromisoformat(first).replace(day=1)
    b = dt.date.fromisoformat(last).replace(day=1)
    out = []
    while a <= b:
        nxt = (a.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        out.append(nxt - dt.timedelta(days=1))
        a = nxt
    return out


def ledger_backfill(expenses: DataFrame, users: DataFrame, first_export: str, last_export: str,
                    settings: LedgerSettings = DEFAULT_LEDGER) -> DataFrame:
    """All users' ledgers for every month-end export date in a range, at once.

    The month-end windows tile the calendar, so instead of one job per
    month each expense is tagged with the last day of its month.
    """
    ends = month_ends(first_export, last_export)
    start = _date(ends[0].replace(day=1).isoformat())
    end = F.date_add(_date(ends[-1].isoformat()), 1)
    shares = named_shares(in_window(expenses, start, end), users)
    tagged = shares.withColumn("export_date", F.last_day(F.to_date("expense_time")))
    return ledger_layout(tagged, settings, keep=("export_date",))


def monthly_category_spend(backfill: DataFrame) -> DataFrame:
    """Spending per user, export month, category and subcategory."""
    return backfill.groupBy("user_id", "export_date", "category", "subcategory").agg(
        F.sum(-F.col("amount")).cast(SUM_MONEY_TYPE).alias("spend"),
        F.count("*").alias("n_expenses"))


def expense_parties(expenses: DataFrame) -> DataFrame:
    """(expense, user) for every user a repayment names, usable or not."""
    named = F.array_distinct(F.flatten(F.transform(
        "repayments", lambda r: F.array(r["from_user"], r["to_user"]))))
    return (expenses.select("expense_id", "expense_time", F.explode(named).alias("user_id"))
                    .where(F.col("user_id").isNotNull()))


def capped_latest_expenses(expenses: DataFrame, as_of, n: int = 60) -> DataFrame:
    """Per user, the ``n`` newest expenses of the month that name them.

    The rank filter becomes a per-partition top-n before the shuffle
    (window group limit), so a user named in many expenses only sends
    ``n`` rows per task.
    """
    start, end = trailing_month_bounds(as_of)
    parties = expense_parties(in_window(expenses, start, end))
    w = Window.partitionBy("user_id").orderBy(F.col("expense_time").desc(), F.col("expense_id").asc())
    return (parties.withColumn("rank", F.row_number().over(w))
                   .where(F.col("rank") <= n)
                   .select("user_id", "expense_id", F.col("rank").cast("int").alias("rank")))


def unmapped_categories(expenses: DataFrame, mapping: dict | None = None) -> DataFrame:
    """Category names that fall to the default bookkeeping category."""
    known = list((CATEGORY_MAP if mapping is None else mapping).keys())
    name = F.col("category_name")
    return (expenses.where(name.isNull() | ~name.isin(*known))
                    .groupBy("category_name").agg(F.count("*").alias("n_expenses")))


def stale_ledger_months(raw: DataFrame) -> DataFrame:
    """Expense months with versions written after the month closed.

    ``updated_at`` is compared as an instant with midnight UTC of the first
    day of the next month, independent of the session time zone.
    """
    month = F.trunc(F.to_date(parse_service_time("date")), "month")
    closes_micros = F.unix_date(F.add_months(month, 1)).cast("bigint") * F.lit(86_400_000_000)
    late = F.unix_micros(F.col("updated_at")) >= closes_micros
    return (raw.select(month.alias("month"), late.alias("_late"), "expense_id")
               .where(F.col("month").isNotNull() & F.col("_late"))
               .groupBy("month")
               .agg(F.count("*").alias("late_versions"),
                    F.count_distinct("expense_id").alias("expenses")))


def share_sum_mismatch(expenses: DataFrame) -> DataFrame:
    """Expenses whose users' shares do not add up to the cost."""
    folded = _fold_legs(relevant_repayments(expenses, keep_attrs=True), named=False)
    per_expense = folded.groupBy("expense_id").agg(
        F.sum("share").cast(SUM_MONEY_TYPE).alias("shares_total"),
        F.first("cost").alias("cost"),
        F.max(F.col("share").isNull().cast("int")).alias("_null_share"))
    diff = (F.col("shares_total") - F.col("cost")).cast(SUM_MONEY_TYPE)
    return (per_expense.withColumn("difference", diff)
                       .where((F.col("difference") != 0) | F.col("cost").isNull()
                              | (F.col("_null_share") == 1))
                       .select("expense_id", "shares_total", "cost", "difference"))
