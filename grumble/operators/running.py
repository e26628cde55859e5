"""Running sums over sorted tables of any size."""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grumble.sources import store


def running_sums(df: DataFrame, sums: Sequence[str], order: Sequence[str], by: Sequence[str] = (),
                 totals: bool = False) -> DataFrame:
    """Add ``<name>_before`` for each numeric column in ``sums``: its sum over the earlier rows
    of the same group ``by``, in ascending ``order`` (nulls first); 0 for the first row. With
    ``totals``, also add ``<name>_total``, its sum over the whole group.

    Rows are dealt into ranges of (by, order). Each range sums its own rows, and the totals of
    the ranges before it are added, so no task holds a whole group. Rows equal in ``order`` may
    take either place; only one key's equal rows must fit into a task.
    """
    ranges = store.snapshot(
        df.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    by_range = ranges.groupBy("_range", *by).agg(*(F.sum(x).alias(x) for x in sums))
    earlier_ranges = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    earlier_rows = Window.partitionBy("_range", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_range.select(
        F.col("_range").alias("_at"), *(F.col(x).alias(f"_by_{i}") for i, x in enumerate(by)),
        *(F.coalesce(F.sum(x).over(earlier_ranges), F.lit(0)).alias(f"_{x}_offset") for x in sums),
        *(F.sum(x).over(Window.partitionBy(*by)).alias(f"{x}_total") for x in sums if totals))
    same = [F.col("_range") == F.col("_at"), *(F.col(x).eqNullSafe(F.col(f"_by_{i}")) for i, x in enumerate(by))]
    within = ranges.select("*", *(F.coalesce(F.sum(x).over(earlier_rows), F.lit(0)).alias(f"_{x}_within") for x in sums))
    return within.join(offsets, functools.reduce(operator.and_, same)).select(
        *df.columns, *((F.col(f"_{x}_offset") + F.col(f"_{x}_within")).alias(f"{x}_before") for x in sums),
        *(f"{x}_total" for x in sums if totals))


def interpolated_percentile(df: DataFrame, value: str, shares: float | Sequence[float], by: Sequence[str] = (),
                            times: str | None = None) -> DataFrame:
    """(by..., share, percentile): for each share, the value at position share * (n - 1) of each
    group's n ascending values, interpolated linearly. Nulls don't count. A row's value counts as
    often as its column ``times`` says, or once."""
    shares = [shares] if isinstance(shares, float) else shares
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, F.col(value).cast("double").alias("_value")).agg(
        (F.sum(times) if times else F.count("*")).alias("_n"))
    placed = running_sums(counts, ["_n"], ["_value"], by, totals=True).withColumn(
        "share", F.explode(F.array(*map(F.lit, shares)))).withColumn("_at", F.col("share") * (F.col("_n_total") - 1))
    holds = lambda place: place.between(F.col("_n_before"), F.col("_n_before") + F.col("_n") - 1)
    low, high = F.floor("_at"), F.ceil("_at")
    return placed.where(holds(low) | holds(high)).groupBy(*by, "share").agg(
        F.max(F.when(holds(low), F.col("_value"))).alias("_low"), F.max(F.when(holds(high), F.col("_value"))).alias("_high"),
        F.first(F.col("_at") - low).alias("_part")).select(
        *by, "share", (F.col("_low") + (F.col("_high") - F.col("_low")) * F.col("_part")).alias("percentile"))
