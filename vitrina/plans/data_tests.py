"""Data tests that grow with each day instead of reading all history again.

Tests for missing values add up over the days.  For unique values, the values
of the tested days are stored in order.  A new day's values are looked up among
those of earlier days, and only in files whose range of values they can lie in;
ids and days that keep rising touch hardly any.

Every run stores its values and results as one version each, the results last.
For a day that was tested more than once, the newest run counts.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.sources import storage


@dataclass(frozen=True)
class CheckedTable:
    """A table with the day each row landed on, and what must hold in it."""

    name: str
    rows: DataFrame
    day: Column
    not_null: list[str]
    unique: list[list[str]]

    def rules(self) -> list[str]:
        named = [f"not_null_{self.name}_{c}" for c in self.not_null]
        return named + [f"unique_{self.name}_{'_'.join(c)}" for c in self.unique]


def _ordered_text(rows: DataFrame, columns: list[str]) -> Column:
    """One text per combination of values that rises with the last column, then the others."""
    whole = {"int", "bigint"}
    kinds = dict(rows.dtypes)
    texts = [F.lpad(F.col(c).cast("string"), 20, "0") if kinds[c] in whole else F.col(c).cast("string") for c in reversed(columns)]
    return F.to_json(F.array(*texts))


def _missing(table: CheckedTable, days: list[date]) -> DataFrame:
    """(day, rule, new_failures): rows without a value, per column."""
    counts = table.rows.withColumn("_day", table.day).filter(F.col("_day").isin(days)).groupBy("_day").agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in table.not_null]
    )
    rules = F.array(*[F.struct(F.lit(f"not_null_{table.name}_{c}").alias("rule"), F.col(c).alias("new_failures")) for c in table.not_null])
    return counts.select(F.col("_day").alias("day"), F.explode(rules).alias("r")).select("day", "r.*")


def _values(table: CheckedTable, days: list[date]) -> list[DataFrame]:
    """(day, rule, value, n) of each unique rule: how often a value landed on a day."""
    rows = table.rows.withColumn("_day", table.day).filter(F.col("_day").isin(days))
    return [
        rows.dropna(subset=columns).groupBy(
            F.col("_day").alias("day"), F.lit(f"unique_{table.name}_{'_'.join(columns)}").alias("rule"), _ordered_text(rows, columns).alias("value")
        ).agg(F.count(F.lit(1)).alias("n"))
        for columns in table.unique
    ]


def _earlier_counts(values: DataFrame, stored: DataFrame) -> DataFrame:
    """(rule, value, before): how often the new `values` had landed before."""
    ranges = values.groupBy("rule").agg(F.min("value").alias("low"), F.max("value").alias("high")).collect()  # one row per rule
    within = [(F.col("rule") == r["rule"]) & F.col("value").between(r["low"], r["high"]) for r in ranges]
    near = stored.filter(reduce(lambda a, b: a | b, within, F.lit(False)))
    known = near.join(values.select("rule", "value").distinct(), ["rule", "value"], "left_semi")
    return known.groupBy("rule", "value").agg(F.sum("n").alias("before"))


def run_data_tests(spark: SparkSession, root: str, tables: list[CheckedTable], days: list[date]) -> None:
    """Test the rows that landed on `days` and store each day's results under `root`.

    Rows of other days are not read.  A day that is tested again replaces its
    results; days after it keep theirs until they are tested again too.
    """
    if not days:
        return
    run = f"run={time.time_ns()}"
    values = reduce(DataFrame.unionByName, [v for table in tables for v in _values(table, days)])
    in_order = values.repartitionByRange("rule", "value").sortWithinPartitions("rule", "value")
    new = spark.read.parquet(storage.publish_version(in_order, f"{root}/values", run))
    landed = F.sum("n").over(Window.partitionBy("rule", "value").orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    earlier = _current(spark, root, "values")
    if earlier is not None:
        before = _earlier_counts(new, earlier.filter(F.col("day") < F.lit(min(days))))
        new = new.join(before, ["rule", "value"], "left")
        landed = landed + F.coalesce("before", F.lit(0))
    repeated = new.withColumn("landed", landed).filter((F.col("landed") > 1) & (F.col("landed") - F.col("n") <= 1))
    found = [_missing(table, days) for table in tables]
    found.append(repeated.groupBy("day", "rule").agg(F.count(F.lit(1)).alias("new_failures")))
    rules = F.array(*[F.lit(r) for table in tables for r in table.rules()])
    every = spark.createDataFrame([(d,) for d in days], "day date").select("day", F.explode(rules).alias("rule"))
    results = every.join(reduce(DataFrame.unionByName, found), ["day", "rule"], "left").fillna(0, ["new_failures"])
    storage.publish_version(results, f"{root}/results", run)


def _current(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The stored values or results, each day's from the newest run that finished."""
    runs = storage.completed_versions(spark, f"{root}/results")
    if not runs:
        return None
    read = lambda part: spark.read.option("basePath", f"{root}/{part}").parquet(*[f"{root}/{part}/{r}" for r in runs])
    newest = read("results").groupBy("day").agg(F.max("run").alias("run"))
    return read(name).join(newest, ["day", "run"], "left_semi").drop("run")


def results_by_day(spark: SparkSession, root: str) -> DataFrame:
    """(day, rule, failures, new_failures, status) of every tested day.

    `failures` counts everything that had landed by the end of the day.
    """
    so_far = F.sum("new_failures").over(Window.partitionBy("rule").orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    counted = _current(spark, root, "results").select("day", "rule", so_far.alias("failures"), "new_failures")
    return counted.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def failing_rules(spark: SparkSession, root: str) -> list[str]:
    """The rules that fail over everything tested so far, with their failures."""
    totals = _current(spark, root, "results").groupBy("rule").agg(F.sum("new_failures").alias("n")).filter("n > 0")
    return [f"{r['rule']}: {r['n']} failures" for r in totals.orderBy("rule").collect()]
