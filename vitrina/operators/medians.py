"""Exact medians of groups of any size.

A median needs one or two values of a group, those in the middle.  So values are
first counted per range of values.  The counts tell which range holds the
middle, and only that range is put in order.  A task never holds more than the
distinct values of one range, even if one group holds most of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(rows: DataFrame, keys: list[str], value: str, width: float, name: str) -> DataFrame:
    """(keys, `name`): the interpolated median of `value` per group, as a double.

    Null values are left out; a group of nulls only gives no row.  Keys must not
    be null.  `width` is the width of a range, in units of `value`.
    """
    distinct = rows.filter(F.col(value).isNotNull()).groupBy(
        *keys, F.floor(F.col(value) / F.lit(width)).alias("_range"), F.col(value).alias("_value")
    ).agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*keys)
    ranges = distinct.groupBy(*keys, "_range").agg(F.sum("_n").alias("_in_range")).withColumns({
        "_all": F.sum("_in_range").over(group),
        "_before": F.sum("_in_range").over(group.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_in_range"),
    })
    # places of the two middle values, counted from 0; they are one value if the count is odd
    low, high = F.floor((F.col("_all") - 1) / 2), F.floor(F.col("_all") / 2)
    middle = ranges.filter((F.col("_before") <= high) & (F.col("_before") + F.col("_in_range") > low)).drop("_in_range")
    in_order = Window.partitionBy(*keys, "_range").orderBy("_value").rowsBetween(Window.unboundedPreceding, 0)
    placed = distinct.join(middle, [*keys, "_range"]).withColumn("_end", F.col("_before") + F.sum("_n").over(in_order))
    covers = lambda place: ((F.col("_end") - F.col("_n") <= place) & (place < F.col("_end"))).cast("int")
    return placed.groupBy(*keys).agg((F.sum(F.col("_value") * (covers(low) + covers(high))).cast("double") / 2).alias(name))
