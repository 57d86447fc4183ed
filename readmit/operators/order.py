"""Positions and running totals in a sorted table, without one task that sorts a whole group.

The rows are cut into ranges of the sort order, one partition each. What lies before a range
follows from one total per range; inside a range the rows are added up by themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cut_ranges(df: DataFrame, group: str, by: str, weight: str | None = None) -> tuple[DataFrame, DataFrame]:
    """``df`` with a ``_range`` number, and per group and range its ``_sum`` of weights and what lies ``_before`` it.

    Equal rows share a range, and the ranges are checkpointed, so that they stay as they are. The second
    table has at most one row per partition and group.
    """
    weight = F.col(weight) if weight else F.lit(1)
    rows = df.repartitionByRange(group, by).withColumn("_range", F.spark_partition_id()).checkpoint()
    order = Window.partitionBy(group).orderBy("_range")
    sums = rows.groupBy(group, "_range").agg(F.sum(weight).cast("bigint").alias("_sum"))
    return rows, sums.withColumn("_before", F.sum("_sum").over(order) - F.col("_sum"))


def number_within(ranges: DataFrame, sums: DataFrame, group: str, by: str, weight: str | None = None) -> DataFrame:
    """The rows of the ranges that ``sums`` lists, with the total weight ``_before`` each row in its group."""
    weight = F.col(weight) if weight else F.lit(1)
    inside = F.sum(weight).over(Window.partitionBy(group, "_range").orderBy(by).rowsBetween(Window.unboundedPreceding, 0)) - weight
    return (ranges.join(F.broadcast(sums), [group, "_range"])
            .withColumn("_before", (F.col("_before") + inside).cast("bigint")).drop("_range", "_sum"))
