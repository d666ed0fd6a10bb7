"""Exact order statistics computed from (group, value, count) triples.

Rows are first reduced to one count per distinct value in each group, which Spark aggregates
partially before the shuffle, so a hot group costs no more than its number of distinct values.
The position of every (group, value) within its group then comes from one running count over
the global (group, value) order (:func:`prefix_scan`), minus the rows of all earlier groups, so
no group, however many distinct values it has, is sorted by a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .prefix import materialize, prefix_scan


def value_counts(df: DataFrame, groups: list[str], value: str) -> DataFrame:
    """(groups..., value, _cnt) for non-NULL values, written once to the shared folder.

    Every statistic below reads this table, so the input's plan runs a single time.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(
        F.count(F.lit(1)).alias("_cnt")
    )
    return materialize(counts, "value-counts")


def median_of_counts(counts: DataFrame, groups: list[str], value: str, out: str = "median") -> DataFrame:
    """One row per group: the middle value (mean of the two middles) from :func:`value_counts`."""
    group_order = [F.col(g).asc_nulls_first() for g in groups]
    before = prefix_scan(counts, [*group_order, F.col(value).asc()], "_cnt", "_before")
    # A group's rows are contiguous in that order, so its first running count is the number of
    # rows in all earlier groups.
    starts = before.groupBy(*groups).agg(
        F.min("_before").alias("_start"), F.sum("_cnt").alias("_n")
    )
    renamed = starts.select(*[F.col(g).alias(f"_g_{g}") for g in groups], "_n", "_start")
    same = [F.col(g).eqNullSafe(F.col(f"_g_{g}")) for g in groups]
    cond = reduce(lambda a, b: a & b, same) if same else F.lit(True)
    placed = before.join(renamed, cond)
    upto = F.col("_before") - F.col("_start") + F.col("_cnt")
    start = upto - F.col("_cnt") + 1
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.ceil((F.col("_n") + 1) / 2)
    covers_lo = (start <= lo) & (lo <= upto)
    covers_hi = (start <= hi) & (hi <= upto)
    v = F.col(value).cast("double")
    return placed.groupBy(*groups).agg(
        ((F.max(F.when(covers_lo, v)) + F.max(F.when(covers_hi, v))) / 2).alias(out)
    )


def exact_median(df: DataFrame, groups: list[str], value: str, out: str = "median") -> DataFrame:
    """One row per group: the middle of the sorted non-NULL ``value``s (mean of the two middles)."""
    return median_of_counts(value_counts(df, groups, value), groups, value, out)


def summarize(df: DataFrame, groups: list[str], value: str) -> DataFrame:
    """Per group: ``n``, ``mean`` (double), ``min``, ``max`` and exact ``median`` of non-NULL values.

    All five come from one pass over ``df`` (its distinct values with counts).
    """
    counts = value_counts(df, groups, value)
    v = F.col(value)
    basic = counts.groupBy(*groups).agg(
        F.sum("_cnt").alias("n"),
        (F.sum(v.cast("long") * F.col("_cnt")).cast("double") / F.sum("_cnt")).alias("mean"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )
    med = median_of_counts(counts, groups, value, "median")
    renamed = med.select(*[F.col(g).alias(f"_m_{g}") for g in groups], "median")
    same = [F.col(g).eqNullSafe(F.col(f"_m_{g}")) for g in groups]
    cond = reduce(lambda a, b: a & b, same) if same else F.lit(True)
    return basic.join(renamed, cond, "left").select(*groups, "n", "mean", "min", "max", "median")
