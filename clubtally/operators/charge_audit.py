"""What becomes of charge rows: whom they belong to, and whether they reach a bill."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubtally.config import DEFAULT_LABELS, QTY_TYPE, BillingLabels
from clubtally.functions.parsing import na_to_null
from clubtally.operators import billing
from clubtally.operators.loading import load_charges

CHARGE_COLUMNS = ("local_name", "member_id", "item", "qty", "update_date")


def charge_owner_match(charge_sheet: DataFrame, roster: DataFrame) -> DataFrame:
    """Charges without a member id of the roster, and whom the name beside them belongs to.

    ``n_candidates`` counts the ids of all roster rows with that name, also of
    rows that can't be loaded.  ``matched_id`` is the only candidate; a shared
    name decides nothing.
    """
    people = roster.select(na_to_null("member_id").alias("known_id"), F.trim(na_to_null("local_name")).alias("name")).where("known_id IS NOT NULL")
    charges = charge_sheet.select(*[na_to_null(c).alias(c) for c in CHARGE_COLUMNS])
    ids = people.select("known_id").distinct()
    ownerless = charges.join(ids, charges["member_id"] == ids["known_id"], "left_anti")
    names = people.where("name != ''").groupBy("name").agg(F.count_distinct("known_id").alias("n"), F.min("known_id").alias("candidate"))
    return ownerless.join(names, F.trim("local_name") == F.col("name"), "left").select(
        *CHARGE_COLUMNS, F.coalesce("n", F.lit(0)).cast("bigint").alias("n_candidates"),
        F.when(F.col("n") == 1, F.col("candidate")).alias("matched_id"))


def charge_billing_coverage(charge_sheet: DataFrame, members: DataFrame, dues: DataFrame, prices: DataFrame, as_of,
                            labels: BillingLabels = DEFAULT_LABELS) -> DataFrame:
    """Charge rows, members and quantities by item and by what becomes of them.

    The outcomes, of which the first that applies counts: ``rejected`` by the
    loader, ``no_member``, ``no_item``, ``lapsed``, ``no_price`` in the member's
    tier, and ``billed``.  Rows are summed per member and item before any join,
    so several prices or dues never count a charge twice.
    """
    loaded = load_charges(charge_sheet, None)
    kept = loaded.table.groupBy("item", "member_id").agg(F.count("*").alias("rows"), F.sum("qty").alias("qty")).withColumn("bad", F.lit(False))
    cell = lambda name: na_to_null(F.try_element_at("cells", F.lit(name))).alias(name)
    refused = (loaded.rejected.select(cell("item"), cell("member_id")).groupBy("item", "member_id").agg(F.count("*").alias("rows"))
               .withColumns({"qty": F.lit(None).cast(QTY_TYPE), "bad": F.lit(True)}))
    tiers = billing.membership_tiers(members, dues, as_of, labels).select("member_id", "tier", F.lit(True).alias("known"))
    priced = prices.select("item", "tier").distinct().withColumn("priced", F.lit(True))
    absent = lambda c: F.col(c).isNull()
    outcome = (F.when(F.col("bad") | (~absent("member_id") & absent("known")), "rejected").when(absent("member_id"), "no_member")
               .when(absent("item"), "no_item").when(absent("tier"), "lapsed").when(absent("priced"), "no_price").otherwise("billed"))
    judged = (kept.unionByName(refused).join(tiers, "member_id", "left").join(priced, ["item", "tier"], "left")
              .select("item", "member_id", outcome.alias("outcome"), "rows", "qty"))
    each = judged.groupBy("item", "outcome", "member_id").agg(F.sum("rows").alias("rows"), F.sum("qty").alias("qty"))
    qty = F.sum(F.when(F.col("outcome") != "rejected", F.col("qty")))
    return each.groupBy("item", "outcome").agg(F.sum("rows").alias("n_rows"), F.count("member_id").alias("members"), qty.cast(QTY_TYPE).alias("qty"))
