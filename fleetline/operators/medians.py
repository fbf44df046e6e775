"""Exact medians of whole numbers per group, for groups of any size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(rows: DataFrame, keys: list[str], value: str, width: int) -> DataFrame:
    """Per group: ``rows``, and the ``mean`` and exact ``median`` of the non-null whole numbers in ``value``.

    Equal values are counted first, so a busy group is spread over many tasks.  Counts
    per range of ``width`` numbers then tell in which range the middle lies, and only the
    distinct values of that range are put in order.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("range", F.floor(F.col(value) / F.lit(width)))
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy(*keys, "range").agg(F.sum("n").alias("in_range"), F.sum(F.col("n") * F.col(value)).alias("total"))
    ranges = ranges.select(
        *[F.col(k).alias(f"_{k}") for k in keys], F.col("range").alias("_range"), "in_range",
        F.coalesce(F.sum("in_range").over(earlier), F.lit(0)).alias("before"),
        F.sum("in_range").over(group).alias("rows"), F.sum("total").over(group).alias("sum"))
    low, high = F.floor((F.col("rows") + 1) / 2), F.floor(F.col("rows") / 2) + 1
    up_to = F.col("before") + F.col("in_range")
    middle = ranges.where((F.col("before") < high) & (up_to >= low))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in [*keys, "range"]])
    running = Window.partitionBy(*keys, "range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    placed = counts.join(middle, same).withColumn("place", F.col("before") + F.sum("n").over(running))
    return placed.groupBy(*keys).agg(
        F.first("rows").alias("rows"), (F.first("sum") / F.first("rows")).alias("mean"),
        ((F.min(F.when(F.col("place") >= low, F.col(value))) + F.min(F.when(F.col("place") >= high, F.col(value)))) / 2)
        .alias("median"))
