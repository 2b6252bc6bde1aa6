"""What members owe, and how it came about: past runs, age, and itemised statements.

A billing run sums priced usage and payments.  These reports need the same sums
at many dates or split by date, so each usage row is worth its quantity times the
prices of its item, once for members and once for non-members, and the rows of a
member are added up before the member's tier picks one of the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clubtally.config import BALANCE_TYPE, DEFAULT_LABELS, MONEY_TYPE, QTY_TYPE, BillingLabels
from clubtally.functions.dates import same_year
from clubtally.operators import billing
from clubtally.operators.ledger import month_ends

TIERS = ("member", "guest")
# Differences of decimals with more digits than this would lose fraction digits.
PART_TYPE = "decimal(30,12)"


def item_prices(prices: DataFrame, labels: BillingLabels = DEFAULT_LABELS) -> DataFrame:
    """``item, member_price, guest_price``: an item's prices in each tier, added up; null without any."""
    tier = {"member": labels.member, "guest": labels.non_member}
    return prices.groupBy("item").agg(*[
        F.sum(F.when(F.col("tier") == tier[t], F.col("amount"))).cast("decimal(12,0)").alias(f"{t}_price") for t in TIERS])


def _usage_rows(charges: DataFrame, attendance: DataFrame, bucket, labels: BillingLabels) -> DataFrame:
    """``member_id, item, bucket, qty, rows, values, attended``: every charge, and sessions by ``bucket`` of their date."""
    charged = charges.where(F.col("member_id").isNotNull() & F.col("item").isNotNull()).select(
        "member_id", "item", bucket(F.col("update_date")).alias("bucket"), "qty", F.lit(1).cast("bigint").alias("rows"),
        F.col("qty").isNotNull().cast("bigint").alias("values"), F.lit(False).alias("attended"))
    attended = (attendance.groupBy("member_id", bucket(F.col("practice_date")).alias("bucket"))
                .agg(F.count_distinct("practice_date").alias("rows"))
                .select("member_id", F.lit(labels.practice_item).alias("item"), "bucket", F.col("rows").cast(QTY_TYPE).alias("qty"),
                        "rows", F.col("rows").alias("values"), F.lit(True).alias("attended")))
    return charged.unionByName(attended)


def _run_of(date: Column, first, last) -> Column:
    """The first month-end run that sees a row of this date; undated rows are seen by every run."""
    first, last = F.lit(first).cast("date"), F.lit(last).cast("date")
    run = F.greatest(F.last_day(F.coalesce(date, first)), first)
    return F.when(run <= last, run)


def billing_run_history(members: DataFrame, attendance: DataFrame, dues: DataFrame, prices: DataFrame, charges: DataFrame,
                        payments: DataFrame, first: str, last: str, labels: BillingLabels = DEFAULT_LABELS) -> DataFrame:
    """The account summary and balance of every month-end run from ``first`` to ``last``.

    The run of a date sees the dues, sessions, charges and payments dated by then
    and undated charges and payments, with today's members and prices.  All rows
    are summed per member and month once; running sums then give every run.
    Members whom a run doesn't bill have no row in it.
    """
    ends = month_ends(first, last)
    run_of = lambda date: _run_of(date, ends[0], ends[-1])
    usage = _usage_rows(charges, attendance, run_of, labels).join(item_prices(prices, labels), "item")
    practice = F.col("item") == labels.practice_item
    sums = {}
    for t in TIERS:
        price = F.col(f"{t}_price")
        sums |= {f"{t}_worth": F.sum(F.col("qty") * price).cast(BALANCE_TYPE),
                 f"{t}_lines": F.sum(F.when(price.isNotNull(), F.col("rows"))),
                 f"{t}_values": F.sum(F.when(price.isNotNull(), F.col("values"))),
                 f"{t}_practice": F.max(F.when(practice, price))}
    sums |= {"sessions": F.sum(F.when(F.col("attended"), F.col("values"))),
             "practice_charges": F.sum(F.when(practice & ~F.col("attended"), F.col("values")))}
    used = usage.groupBy("member_id", F.col("bucket").alias("run_date")).agg(*[v.alias(k) for k, v in sums.items()])
    paid = (payments.where(F.col("member_id").isNotNull()).groupBy("member_id", run_of(F.col("payment_date")).alias("run_date"))
            .agg(F.sum("paid_amount").alias("paid")))
    joined = dues.select("member_id", "paid_date", run_of(F.col("paid_date")).alias("run_date")).groupBy("member_id", "run_date").agg(
        F.count("*").alias("dues"), F.sum((F.year("paid_date") == F.year("run_date")).cast("bigint")).alias("dues_now"))

    months = used.unionByName(paid, allowMissingColumns=True).unionByName(joined, allowMissingColumns=True).where("run_date IS NOT NULL")
    facts = [c for c in months.columns if c not in ("member_id", "run_date")]
    # All rows of a member meet in one shuffle; there the member's own row becomes one for each run.
    people = members.select("member_id", "is_employee", F.lit(True).alias("known"))
    runs = F.when(F.col("known"), F.array(*[F.lit(d) for d in ends])).otherwise(F.array("run_date"))
    rows = (months.unionByName(people, allowMissingColumns=True).repartition("member_id")
            .withColumn("run_date", F.explode(runs)).withColumn("year", F.year("run_date")))
    # Running sums take in all rows of the same date.  Both windows need the same order, so the rows are sorted once.
    so_far = Window.partitionBy("member_id").orderBy("year", "run_date")
    this_year = Window.partitionBy("member_id", "year").orderBy("run_date")
    grown = rows.withColumns(
        {c: (F.max(c) if c.endswith("_practice") else F.sum(c)).over(this_year if c == "dues_now" else so_far) for c in facts}).where("known")

    tier = F.when(F.col("dues_now") > 0, labels.member).when(F.col("dues").isNull(), labels.non_member)
    own = lambda what: F.when(F.col("tier") == labels.member, F.col(f"member_{what}")).otherwise(F.col(f"guest_{what}"))
    # An employee's free session comes off each practice line that has a quantity.
    free = F.when(F.col("is_employee") == labels.employee_flag, F.coalesce((F.col("sessions") > 0).cast("int"), F.lit(0))
                  + F.coalesce((F.col("practice_charges") > 0).cast("int"), F.lit(0))).otherwise(0)
    total = F.when(own("values") > 0, own("worth").cast(QTY_TYPE) - free * F.coalesce(own("practice"), F.lit(0)))
    summary = grown.withColumn("tier", tier).where(F.col("tier").isNotNull() & (own("lines") > 0)).select(
        "run_date", "member_id", "tier", total.cast(QTY_TYPE).alias("total_amount"),
        (F.col("paid") * F.greatest(F.coalesce("dues_now", F.lit(1)), F.lit(1))).cast(MONEY_TYPE).alias("paid_amount"))
    owed = billing.outstanding_balances(summary.withColumn("display_name", F.lit("")), keep=("run_date", "tier", "total_amount", "paid_amount"))
    return owed.select("run_date", "member_id", "tier", "total_amount", "paid_amount", "balance", "is_debtor")


def receivables_rollforward(history: DataFrame, first: str, last: str) -> DataFrame:
    """Why the total owed moved from one run of ``history`` to the next.

    Members new to a run count under ``joined``, those missing from it under
    ``dropped``; for the others a changed total is ``retiered`` if their tier
    changed and ``usage`` if not, and payments are ``paid``.  The parts add up to
    ``closing`` exactly.  A run without members has a row too.
    """
    zero = F.lit(0).cast(PART_TYPE)
    ends = month_ends(first, last)
    rows = history.select("run_date", "member_id", "tier", F.coalesce(F.col("total_amount").cast(PART_TYPE), zero).alias("total"),
                          F.coalesce(F.col("paid_amount").cast(PART_TYPE), zero).alias("money"), F.col("balance").cast(PART_TYPE))
    own = Window.partitionBy("member_id").orderBy("run_date")
    following = F.last_day(F.date_add("run_date", 1))
    steps = rows.withColumns({"following": following, "stays": F.coalesce(F.lead("run_date").over(own) == following, F.lit(False)),
                              **{f"old_{c}": F.lag(c).over(own) for c in ("run_date", "tier", "total", "money")}})
    new = F.col("old_run_date").isNull() | (F.last_day(F.date_add("old_run_date", 1)) != F.col("run_date"))
    same = F.col("tier") == F.col("old_tier")
    change = F.col("total") - F.col("old_total")
    here = {"joined": F.when(new, F.col("balance")), "retiered": F.when(~new & ~same, change), "usage": F.when(~new & same, change),
            "paid": F.when(~new, F.col("old_money") - F.col("money")), "closing": F.col("balance")}
    # What a run closes with, and whom it has last, count in the run after it.
    later = {"opening": F.col("balance"), "dropped": F.when(~F.col("stays"), -F.col("balance"))}
    sums = steps.groupBy("run_date", "following").agg(*[F.sum(v).alias(k) for k, v in (here | later).items()]).checkpoint()
    both = sums.select("run_date", *here).unionByName(sums.select(F.col("following").alias("run_date"), *later), allowMissingColumns=True)
    runs = history.sparkSession.createDataFrame([(d,) for d in ends], "run_date date")
    parts = ("opening", "joined", "dropped", "retiered", "usage", "paid", "closing")
    return runs.join(both, "run_date", "left").groupBy("run_date").agg(*[F.coalesce(F.sum(c), zero).cast(BALANCE_TYPE).alias(c) for c in parts])


def receivables_aging(debtors: DataFrame, attendance: DataFrame, charges: DataFrame, prices: DataFrame, as_of,
                      labels: BillingLabels = DEFAULT_LABELS) -> DataFrame:
    """How much of each debtor's balance stems from the last 30 days, the 60 before, or earlier.

    ``debtors`` has ``member_id, tier, balance``.  Payments settle the oldest
    usage first, so a balance falls on the newest.  Undated usage is old.
    """
    day = F.lit(str(as_of)).cast("date")
    band = lambda date: F.when(date >= F.date_sub(day, 30), 30).when(date >= F.date_sub(day, 90), 90)
    recent = _usage_rows(charges, attendance, band, labels).where("bucket IS NOT NULL").join(item_prices(prices, labels), "item")
    worth = {f"{t}_{b}": F.sum(F.when(F.col("bucket") == b, F.col("qty") * F.col(f"{t}_price"))) for t in TIERS for b in (30, 90)}
    used = recent.groupBy("member_id").agg(*[v.alias(k) for k, v in worth.items()])
    zero = F.lit(0).cast(PART_TYPE)
    own = lambda b: F.greatest(F.coalesce(
        F.when(F.col("tier") == labels.member, F.col(f"member_{b}")).otherwise(F.col(f"guest_{b}")).cast(PART_TYPE), zero), zero)
    aged = debtors.withColumn("balance", F.col("balance").cast(PART_TYPE)).join(used, "member_id", "left").withColumn("due_30", F.least("balance", own(30)))
    aged = aged.withColumn("due_90", F.least((F.col("balance") - F.col("due_30")).cast(PART_TYPE), own(90)))
    aged = aged.withColumn("due_older", F.col("balance") - F.col("due_30") - F.col("due_90"))
    return aged.select("member_id", *[F.col(c).cast(BALANCE_TYPE).alias(c) for c in ("balance", "due_30", "due_90", "due_older")])


def member_statement(members: DataFrame, attendance: DataFrame, dues: DataFrame, prices: DataFrame, charges: DataFrame,
                     payments: DataFrame, as_of, labels: BillingLabels = DEFAULT_LABELS) -> DataFrame:
    """Every billed member's usage and payments, row by row, and the balance that they add up to.

    Members with several dues in the year are billed alike for each, and their
    payments count that often, as in the account summary.
    """
    current = same_year(F.col("paid_date"), as_of)
    one_each = dues.groupBy("member_id", current.alias("current")).agg(F.min("paid_date").alias("paid_date"))
    times = dues.where(current).groupBy("member_id").agg(F.count("*").alias("times"))
    lines = billing.priced_lines(members, attendance, one_each, prices, charges, as_of, labels).select(
        "member_id", "display_name", "tier", "item", "qty_adjusted", "amount").checkpoint()
    worth = (F.col("qty_adjusted") * F.col("amount")).cast(BALANCE_TYPE)
    billed = (lines.groupBy("member_id", "display_name", "tier").agg(F.sum(worth).cast(QTY_TYPE).alias("used"))
              .join(times, "member_id", "left").withColumn("times", F.coalesce("times", F.lit(1))))
    received = payments.where(F.col("member_id").isNotNull())
    paid = received.groupBy("member_id").agg(F.sum("paid_amount").alias("paid"))
    zero = F.lit(0)
    blank = lambda kind: F.lit(None).cast(kind)

    def rows(source: DataFrame, kind: str, item: Column, date: Column, qty: Column, price: Column, amount: Column) -> DataFrame:
        return source.select("member_id", "display_name", "tier", F.lit(kind).alias("kind"), item.alias("item"), date.alias("date"),
                             qty.cast(QTY_TYPE).alias("qty"), price.cast("int").alias("price"), amount.cast(BALANCE_TYPE).alias("amount"))

    usage = rows(lines, "usage", F.col("item"), blank("date"), F.col("qty_adjusted"), F.col("amount"), worth)
    settled = rows(received.join(billed, "member_id"), "payment", F.col("description"), F.col("payment_date"), F.col("times"), blank("int"),
                   -(F.col("times") * F.col("paid_amount")))
    owed = F.coalesce("used", zero) - F.coalesce((F.col("times") * F.col("paid")).cast(MONEY_TYPE), zero)
    balance = rows(billed.join(paid, "member_id", "left"), "balance", blank("string"), F.lit(str(as_of)).cast("date"), blank(QTY_TYPE),
                   blank("int"), owed)
    return usage.unionByName(settled).unionByName(balance)
