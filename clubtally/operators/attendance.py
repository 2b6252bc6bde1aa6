"""Members' attendance records over the sessions that were held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubtally.functions.parsing import normalize_mark
from clubtally.operators.loading import grid_cells


def attendance_record(grid: DataFrame, attendance: DataFrame) -> DataFrame:
    """``member_id, sessions, held, longest_run, marks`` of everybody who attended.

    A session was held on each date on which anybody attended.  ``held`` counts
    those from the member's first one on, ``longest_run`` the most of them in a
    row that the member attended.  ``marks`` counts the member's cells by mark.
    """
    # One row for each date of the calendar, so a single task can number them.
    held = attendance.select("practice_date").distinct().withColumn("number", F.row_number().over(Window.orderBy("practice_date")))
    last = held.agg(F.max("number").alias("last"))
    own = Window.partitionBy("member_id").orderBy("number")
    # Sessions in a row keep the same distance between their number and the member's own count.
    runs = (attendance.join(held, "practice_date").withColumn("run", F.col("number") - F.row_number().over(own))
            .groupBy("member_id", "run").agg(F.count("*").alias("length"), F.min("number").alias("first")))
    records = runs.groupBy("member_id").agg(F.sum("length").alias("sessions"), F.min("first").alias("first"), F.max("length").alias("longest_run"))
    marks = (grid_cells(grid).where("member_id IS NOT NULL").groupBy("member_id", normalize_mark("mark").alias("mark"))
             .agg(F.count("*").alias("n")).groupBy("member_id").agg(F.map_from_entries(F.collect_list(F.struct("mark", "n"))).alias("marks")))
    return (records.join(marks, "member_id").crossJoin(F.broadcast(last))
            .select("member_id", "sessions", (F.col("last") - F.col("first") + 1).cast("bigint").alias("held"), "longest_run", "marks"))
