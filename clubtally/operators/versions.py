"""Audit trail of shared expenses: what changed from one landed version to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COMPARED = ("description", "cost", "date", "category", "repayments")


def expense_versions_audit(raw: DataFrame) -> DataFrame:
    """``expense_id, version, updated_at, copies, cost, previous_cost, changed`` of every version.

    Rows equal in ``expense_id`` and ``updated_at`` are copies of one version.
    ``changed`` names the differing columns in the order of ``COMPARED``; it is
    empty for a first version.  Texts compare exactly, a category by its name,
    and an absent list of repayments equals an empty one.
    """
    no_list = F.array().cast(raw.schema["repayments"].dataType)
    fields = raw.select("expense_id", "updated_at", "description", "cost", "date", F.col("category.name").alias("category"),
                        F.coalesce("repayments", no_list).alias("repayments"))
    versions = fields.groupBy("expense_id", "updated_at").agg(
        F.count("*").alias("copies"), F.min(F.struct(*COMPARED)).alias("now"))
    order = Window.partitionBy("expense_id").orderBy("updated_at")
    numbered = versions.withColumns({"version": F.row_number().over(order).cast("bigint"), "before": F.lag("now").over(order)})
    differs = [F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in COMPARED]
    changed = F.when(F.col("version") > 1, F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    return numbered.select("expense_id", "version", "updated_at", "copies", F.col("now.cost").alias("cost"),
                           F.col("before.cost").alias("previous_cost"), changed.alias("changed"))
