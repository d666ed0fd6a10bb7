"""Which parts of the business carry the change in sales from one year to the next."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.prefix import materialize
from .gold import GOLD_CTES

DIMENSIONS = ("country", "category", "gender", "marital_status")
LEAST_SHARE = 20  # a segment is told if it carries a twentieth of all changes


def sales_change_drivers(flat: DataFrame) -> DataFrame:
    """Segments whose sales changed by at least a twentieth of all changes, for each year and the one before.

    A segment fixes one to four of country, category, gender and marital status (``fixed_columns``); NULL
    is a value of its own.  ``share`` compares its change with the sum of the absolute changes of the
    finest segments.  Years whose previous year has no sales lines are left out.

    Sales are added up to the finest segments once, and all others come from these.
    """
    finest = materialize(
        flat.where("order_date IS NOT NULL").groupBy(F.year("order_date").alias("order_year"), *DIMENSIONS)
        .agg(F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("bigint").alias("sold")),
        "yearly-segments",
    )
    years = finest.select("order_year").distinct()
    compared = years.join(years.select((F.col("order_year") + 1).alias("order_year")), "order_year", "left_semi")
    zero = F.lit(0).cast("bigint")
    now = finest.select("order_year", *DIMENSIONS, zero.alias("previous_amount"), F.col("sold").alias("amount"))
    then = finest.select(F.col("order_year") + 1, *DIMENSIONS, "sold", zero).toDF(*now.columns)
    both = now.unionByName(then).join(F.broadcast(compared), "order_year")

    fixed = [names for size in range(1, len(DIMENSIONS) + 1) for names in combinations(DIMENSIONS, size)]
    segments = F.array(*[
        F.struct(F.lit(",".join(names)).alias("fixed_columns"),
                 *[(F.col(c) if c in names else F.lit(None).cast("string")).alias(c) for c in DIMENSIONS])
        for names in fixed
    ])
    changes = (
        both.select("order_year", "previous_amount", "amount", F.inline(segments))
        .groupBy("order_year", "fixed_columns", *DIMENSIONS)
        .agg(F.sum("previous_amount").alias("previous_amount"), F.sum("amount").alias("amount"))
        .withColumn("change", F.col("amount") - F.col("previous_amount"))
    )
    changes = materialize(changes, "segment-changes")
    gross = changes.where(F.col("fixed_columns") == ",".join(DIMENSIONS)).groupBy("order_year").agg(F.sum(F.abs("change")).alias("gross"))
    return (
        changes.join(F.broadcast(gross), "order_year")
        .where((F.col("gross") > 0) & (F.abs("change") * LEAST_SHARE >= F.col("gross")))
        .select("order_year", "fixed_columns", *DIMENSIONS, "previous_amount", "amount", "change", (F.col("change") / F.col("gross")).alias("share"))
    )


_FIXED_SQL = ", ".join(f"CASE WHEN grouping({c}) = 0 THEN '{c}' END" for c in DIMENSIONS)

SALES_CHANGE_DRIVERS_SQL = f"""WITH {GOLD_CTES},
y AS (SELECT year(order_date) AS order_year, * FROM sales_flat WHERE order_date IS NOT NULL),
c AS (
    SELECT order_year, {', '.join(DIMENSIONS)}, 0 AS before, coalesce(sales_amount, 0) AS now FROM y
    UNION ALL SELECT order_year + 1, {', '.join(DIMENSIONS)}, coalesce(sales_amount, 0), 0 FROM y
),
s AS (
    SELECT order_year, concat_ws(',', {_FIXED_SQL}) AS fixed_columns, {', '.join(DIMENSIONS)},
           CAST(sum(before) AS BIGINT) AS previous_amount, CAST(sum(now) AS BIGINT) AS amount
    FROM c WHERE order_year IN (SELECT order_year FROM y) AND order_year - 1 IN (SELECT order_year FROM y)
    GROUP BY order_year, CUBE ({', '.join(DIMENSIONS)})
),
g AS (SELECT order_year, sum(abs(amount - previous_amount)) AS gross FROM s WHERE fixed_columns = '{",".join(DIMENSIONS)}' GROUP BY 1)
SELECT s.*, amount - previous_amount AS change, (amount - previous_amount) / gross AS share
FROM s JOIN g USING (order_year) WHERE fixed_columns <> '' AND gross > 0 AND abs(amount - previous_amount) * {LEAST_SHARE} >= gross"""
