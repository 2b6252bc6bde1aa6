"""Profiles of attendance, balances and costs, exact and approximate.

Approximate answers use Spark's sketches: HyperLogLog++ for distinct counts
(``approx_count_distinct``) and the Greenwald-Khanna summary behind
``percentile_approx``; both merge partial sketches, so no group is gathered
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubtally.operators.loading import grid_cells

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1 / accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def session_headcounts(attendance: DataFrame) -> DataFrame:
    """Distinct members present at each practice session."""
    return attendance.groupBy("practice_date").agg(
        F.count_distinct("member_id").alias("members"))


def unusual_attendance_marks(grid: DataFrame, usual: str = "v") -> DataFrame:
    """Every non-null mark other than ``usual``: cells and distinct members.

    NA tokens count as marks here, though loading treats them as absent.
    """
    cells = grid_cells(grid, na_marks_absent=False).where(F.col("mark") != usual)
    return cells.groupBy("mark").agg(
        F.count("*").alias("cells"), F.count_distinct("raw_member_id").alias("members"))


def approx_monthly_attendees(attendance: DataFrame) -> DataFrame:
    """Approximate distinct members attending per calendar month."""
    return (attendance.groupBy(F.trunc("practice_date", "month").alias("month"))
                      .agg(F.approx_count_distinct("member_id", DISTINCT_RSD)
                           .cast("double").alias("members_estimate")))


def approx_quantiles_long(df: DataFrame, column: str, qs, value_name: str = "estimate") -> DataFrame:
    """One row per quantile ``q`` with an estimate of ``column`` at ``q``."""
    qs = [float(q) for q in qs]
    est = F.percentile_approx(F.col(column).cast("double"), qs, QUANTILE_ACCURACY)
    agg = df.agg(est.alias("_est"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_est").alias("v"))
    return agg.select(F.inline(pairs)).select(
        F.col("q").cast("double").alias("q"), F.col("v").cast("double").alias(value_name))


def approx_grouped_quantiles(df: DataFrame, by: str, column: str, qs=(0.5, 0.9),
                             names=("p50", "p90")) -> DataFrame:
    """Per group of ``by``: exact row count and estimated quantiles."""
    est = F.percentile_approx(F.col(column).cast("double"), [float(q) for q in qs],
                              QUANTILE_ACCURACY)
    agg = df.groupBy(by).agg(F.count("*").alias("n"), est.alias("_est"))
    return agg.select(by, "n", *[F.col("_est")[i].alias(name) for i, name in enumerate(names)])
