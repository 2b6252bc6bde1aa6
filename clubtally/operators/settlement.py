"""Debts between users: pair nets, net positions, groups and settle-up plans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubtally.config import SUM_MONEY_TYPE
from clubtally.operators.graph import connected_components


def transfers(expenses: DataFrame) -> DataFrame:
    """Usable repayments between two different users: from, to, amount."""
    r = expenses.select(F.explode("repayments").alias("_r")).select("_r.*")
    return r.where(F.col("from_user").isNotNull() & F.col("to_user").isNotNull()
                   & F.col("amount").isNotNull() & (F.col("from_user") != F.col("to_user")))


def pairwise_debts(expenses: DataFrame) -> DataFrame:
    """Net owed per unordered user pair; positive means user_a owes user_b."""
    t = transfers(expenses)
    a = F.least("from_user", "to_user")
    signed = F.when(F.col("from_user") == a, F.col("amount")).otherwise(-F.col("amount"))
    return (t.select(a.alias("user_a"), F.greatest("from_user", "to_user").alias("user_b"),
                     signed.alias("_signed"))
             .groupBy("user_a", "user_b")
             .agg(F.sum("_signed").cast(SUM_MONEY_TYPE).alias("net"), F.count("*").alias("n")))


def user_net_position(expenses: DataFrame) -> DataFrame:
    """Per user: amounts sent (owes), received (owed) and the net."""
    t = transfers(expenses)
    zero = F.lit(0).cast("decimal(18,2)")
    sides = F.array(
        F.struct(F.col("from_user").alias("user_id"), F.col("amount").alias("owes"), zero.alias("owed")),
        F.struct(F.col("to_user").alias("user_id"), zero.alias("owes"), F.col("amount").alias("owed")),
    )
    per_user = t.select(F.inline(sides)).groupBy("user_id").agg(
        F.sum("owes").cast(SUM_MONEY_TYPE).alias("owes"),
        F.sum("owed").cast(SUM_MONEY_TYPE).alias("owed"),
        F.count("*").alias("n_repayments"))
    return per_user.select("user_id", "owes", "owed",
                           (F.col("owed") - F.col("owes")).cast(SUM_MONEY_TYPE).alias("net"),
                           "n_repayments")


def expense_groups(expenses: DataFrame, checkpoint_every: int = 1) -> DataFrame:
    """Users grouped into connected circles through repayments.

    Every repayment with both users links them; the groups are the
    connected components, labelled by their smallest user id.
    """
    r = expenses.select(F.explode("repayments").alias("_r")).select("_r.from_user", "_r.to_user")
    links = r.where(F.col("from_user").isNotNull() & F.col("to_user").isNotNull())
    users = (links.select(F.col("from_user").alias("id"))
                  .union(links.select(F.col("to_user").alias("id"))).distinct())
    labels = connected_components(
        links.select(F.col("from_user").alias("src"), F.col("to_user").alias("dst")), users,
        checkpoint_every=checkpoint_every)
    sizes = labels.groupBy("component").agg(F.count("*").alias("group_size"))
    return (labels.join(sizes, "component")
                  .select(F.col("id").alias("user_id"), F.col("component").alias("group_id"),
                          "group_size"))


def settle_up_plan(nets: DataFrame, groups: DataFrame) -> DataFrame:
    """Transfers that settle every user's net within their group.

    In each group the user with a non-zero net and the smallest id acts as
    the hub: every other debtor pays the hub and the hub pays every other
    creditor.  Since a group's nets add up to zero, the hub ends settled
    too; a group with k users of non-zero net needs k - 1 transfers.  The
    plan is one aggregation and one join, with no pairing of users.
    """
    owing = (nets.where(F.col("net") != 0).select("user_id", "net")
                 .join(groups.select("user_id", "group_id"), "user_id"))
    hubs = owing.groupBy("group_id").agg(F.min("user_id").alias("hub"))
    legs = owing.join(hubs, "group_id").where(F.col("user_id") != F.col("hub"))
    debtor = F.col("net") < 0
    return legs.select(
        F.when(debtor, F.col("user_id")).otherwise(F.col("hub")).alias("from_user"),
        F.when(debtor, F.col("hub")).otherwise(F.col("user_id")).alias("to_user"),
        F.abs(F.col("net")).cast(SUM_MONEY_TYPE).alias("amount"),
    )
