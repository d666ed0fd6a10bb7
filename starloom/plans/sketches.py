"""Approximate reports backed by mergeable sketches, and random sampling of the fact.

Each sketch is a Spark aggregate with a bounded buffer that tasks merge, so the cost per group is
fixed however many rows the group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import month_start
from ..functions.text import fold

# HyperLogLog++ relative standard deviation; 0.01 keeps month estimates well inside 5 %.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_month(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buying customers per order month from HyperLogLog++ sketches (relative
    standard deviation ``rsd``), merged across tasks.
    """
    return (
        sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull())
        .groupBy(month_start(F.col("sls_order_dt")).alias("order_month"))
        .agg(F.approx_count_distinct("sls_cust_id", rsd).cast("double").alias("estimated_customers"))
    )


def approx_sales_amount_quantiles(sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amounts per order year from mergeable
    quantile sketches, with the exact line count.
    """
    q = F.percentile_approx("sls_sales", [0.5, 0.9, 0.99], accuracy)
    return (
        sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_sales").isNotNull())
        .groupBy(F.year("sls_order_dt").alias("year"))
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
        .select(
            "year", "lines",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
            F.col("_q")[2].cast("int").alias("p99"),
        )
    )


def approx_top_products(sales: DataFrame, support: float = 0.01) -> DataFrame:
    """Products holding at least ``support`` of all sales lines, with their line counts.

    Counting per product is a partially aggregated shuffle whose size is the number of distinct
    products, so the counts are exact at no extra cost over a frequency sketch.
    """
    lines = sales.where(F.col("sls_prd_key").isNotNull()).select(fold(F.col("sls_prd_key")).alias("product"))
    counts = lines.groupBy("product").agg(F.count(F.lit(1)).alias("estimated_lines"))
    total = lines.count()
    return counts.where(F.col("estimated_lines") >= F.lit(support * total))


def sample_rows(df: DataFrame, identity: list[str], fraction: float = 0.01, seed: int = 20250101) -> DataFrame:
    """Bernoulli sample: each row kept independently with probability ``fraction``.

    A row's draw is a hash of the seed and its ``identity`` columns, so it doesn't depend on how the
    rows were joined or partitioned.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), *identity), F.lit(1 << 40))
    return df.where(draw < int(fraction * (1 << 40)))
