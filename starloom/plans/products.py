"""Product-version reports over the cleaned product table and sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import fold
from ..operators.stats import median_of_counts, value_counts
from .gold import GOLD_CTES
from .silver import SILVER_CTES


def product_version_counts(products: DataFrame) -> DataFrame:
    """Per folded product number: versions (rows), distinct version ids, categories, first and last
    start dates and versions still current.
    """
    return products.groupBy(fold(F.col("prd_key")).alias("product_number_folded")).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("prd_id").alias("distinct_ids"),
        F.count_distinct("cat_id").alias("categories"),
        F.min("prd_start_dt").alias("first_start"),
        F.max("prd_start_dt").alias("last_start"),
        F.count(F.when(F.col("prd_end_dt").isNull(), 1)).alias("current_rows"),
    )


def products_with_several_current_versions(products: DataFrame) -> DataFrame:
    """Folded product numbers with two or more current versions (each multiplies its sales in the
    fact), and how many category ids those versions carry.
    """
    return (
        products.where(F.col("prd_end_dt").isNull())
        .groupBy(fold(F.col("prd_key")).alias("product_number_folded"))
        .agg(
            F.count(F.lit(1)).alias("current_rows"),
            F.count_distinct("cat_id").alias("category_ids"),
        )
        .where(F.col("current_rows") >= 2)
    )


def product_versions_ending_before_start(products: DataFrame) -> DataFrame:
    """Cleaned product versions whose derived end date precedes their start (equal start dates or
    repeated rows).
    """
    return products.where(
        F.col("prd_start_dt").isNotNull()
        & F.col("prd_end_dt").isNotNull()
        & (F.col("prd_end_dt") < F.col("prd_start_dt"))
    ).select("prd_id", "cat_id", "prd_key", "prd_start_dt", "prd_end_dt")


def product_cost_history(products: DataFrame) -> DataFrame:
    """Each distinct version's cost beside the previous version's (versions share fold(prd_key))."""
    versions = products.distinct()
    order = [
        F.col(c).asc_nulls_first()
        for c in ["prd_start_dt", "prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line",
                  "prd_end_dt", "dwh_create_date"]
    ]
    w = Window.partitionBy(fold(F.col("prd_key"))).orderBy(*order)
    previous = F.lag("prd_cost").over(w)
    return versions.select(
        "prd_id",
        "prd_key",
        "prd_start_dt",
        "prd_cost",
        previous.alias("previous_cost"),
        (F.col("prd_cost") - previous).alias("cost_change"),
        F.row_number().over(w).alias("version_no"),
    )


# Orders with more distinct products than this have their pairs generated by several tasks.
LARGE_ORDER_PRODUCTS = 256
# How many tasks share the pairs of one large order.
LARGE_ORDER_SPLITS = 32


def product_pairs_same_order(
    sales: DataFrame,
    large_order: int = LARGE_ORDER_PRODUCTS,
    splits: int = LARGE_ORDER_SPLITS,
) -> DataFrame:
    """Orders containing each pair of distinct products (products compared after fold).

    Pairs are formed by joining each order's distinct products with themselves; every pair of
    an order is part of the answer, so the work is bounded by the pairs themselves.  An order
    with more than ``large_order`` products would put all of its pairs in one task, so its rows
    are spread over ``splits`` salted join keys (one side split by product hash, the other
    replicated per salt); the counts are exact either way.  Per-pair counts are aggregated
    partially before their shuffle.
    """
    items = (
        sales.where(F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull())
        .select("sls_ord_num", fold(F.col("sls_prd_key")).alias("p"))
        .distinct()
    )
    sizes = items.groupBy("sls_ord_num").agg(F.count(F.lit(1)).alias("_d"))
    tagged = items.join(sizes, "sls_ord_num")
    big = F.col("_d") > large_order
    left = tagged.select(
        F.col("sls_ord_num").alias("o"),
        F.col("p").alias("product_a"),
        F.when(big, F.pmod(F.xxhash64("p"), F.lit(splits))).otherwise(F.lit(0)).alias("_salt"),
    )
    right = tagged.select(
        F.col("sls_ord_num").alias("o2"),
        F.col("p").alias("product_b"),
        F.explode(
            F.when(big, F.sequence(F.lit(0), F.lit(splits - 1))).otherwise(F.array(F.lit(0)))
        ).alias("_salt2"),
    )
    pairs = left.join(
        right,
        (F.col("o") == F.col("o2"))
        & (F.col("_salt") == F.col("_salt2"))
        & (F.col("product_a") < F.col("product_b")),
    )
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))


def price_outliers_by_product(sales: DataFrame) -> DataFrame:
    """Per product: lines, exact median price and lines priced over twice or under half of it.

    Prices are reduced to (product, price, lines) once; the median and the outlier count both
    read that table.
    """
    priced = sales.where(F.col("sls_prd_key").isNotNull() & F.col("sls_price").isNotNull()).select(
        fold(F.col("sls_prd_key")).alias("product"), "sls_price"
    )
    counts = value_counts(priced, ["product"], "sls_price")
    med = median_of_counts(counts, ["product"], "sls_price", "median_price")
    far = (F.col("sls_price") > 2 * F.col("median_price")) | (F.col("sls_price") < 0.5 * F.col("median_price"))
    return (
        counts.join(med, "product")
        .groupBy("product", "median_price")
        .agg(
            F.sum("_cnt").cast("long").alias("lines"),
            F.coalesce(F.sum(F.when(far, F.col("_cnt"))), F.lit(0)).cast("long").alias("outliers"),
        )
        .select("product", "lines", "median_price", "outliers")
    )


def fact_sales_as_of_version(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales linked to the product version valid on the order date (not the current one)."""
    p = products.select(
        fold(F.col("prd_key")).alias("_pkey"),
        F.col("prd_start_dt").alias("_start"),
        F.col("prd_end_dt").alias("_end"),
        "prd_id", "cat_id", "prd_cost", "prd_line",
    )
    cond = (
        (fold(F.col("sls_prd_key")) == F.col("_pkey"))
        & (F.col("_start") <= F.col("sls_order_dt"))
        & (F.col("_end").isNull() | (F.col("_end") >= F.col("sls_order_dt")))
    )
    return sales.join(p, cond, "left").select(*sales.columns, "prd_id", "cat_id", "prd_cost", "prd_line")


def products_never_sold(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Product numbers of the product dimension that no sales line names (after folding), with their
    smallest category id and latest start date.
    """
    # An anti-join cannot split a hot key of its right side, so each product is kept once.
    sold = sales.select(fold(F.col("sls_prd_key")).alias("_sold")).distinct()
    unsold = products.join(sold, fold(F.col("product_number")) == F.col("_sold"), "left_anti")
    return unsold.groupBy("product_number").agg(
        F.min("category_id").alias("category_id"), F.max("start_date").alias("start_date")
    )


# DuckDB statements over the bronze tables stating what each product report returns.
PRODUCT_VERSION_COUNTS_SQL = f"""WITH {SILVER_CTES}
SELECT upper(rtrim(prd_key, ' ')) AS product_number_folded, count(*) AS versions,
       count(DISTINCT prd_id) AS distinct_ids, count(DISTINCT cat_id) AS categories,
       min(prd_start_dt) AS first_start, max(prd_start_dt) AS last_start,
       count(*) FILTER (WHERE prd_end_dt IS NULL) AS current_rows
FROM silver_products GROUP BY 1"""

PRODUCTS_WITH_SEVERAL_CURRENT_VERSIONS_SQL = f"""WITH {SILVER_CTES}
SELECT upper(rtrim(prd_key, ' ')) AS product_number_folded, count(*) AS current_rows,
       count(DISTINCT cat_id) AS category_ids
FROM silver_products WHERE prd_end_dt IS NULL GROUP BY 1 HAVING count(*) >= 2"""

PRODUCT_VERSIONS_ENDING_BEFORE_START_SQL = f"""WITH {SILVER_CTES}
SELECT prd_id, cat_id, prd_key, prd_start_dt, prd_end_dt FROM silver_products
WHERE prd_start_dt IS NOT NULL AND prd_end_dt IS NOT NULL AND prd_end_dt < prd_start_dt"""

PRODUCT_COST_HISTORY_SQL = f"""WITH {SILVER_CTES},
v AS (SELECT DISTINCT * FROM silver_products)
SELECT prd_id, prd_key, prd_start_dt, prd_cost, lag(prd_cost) OVER w AS previous_cost,
       prd_cost - lag(prd_cost) OVER w AS cost_change,
       CAST(row_number() OVER w AS INTEGER) AS version_no
FROM v
WINDOW w AS (PARTITION BY upper(rtrim(prd_key, ' '))
             ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, cat_id NULLS FIRST,
                      prd_key NULLS FIRST, prd_nm NULLS FIRST, prd_cost NULLS FIRST,
                      prd_line NULLS FIRST, prd_end_dt NULLS FIRST, dwh_create_date NULLS FIRST)"""

PRODUCT_PAIRS_SAME_ORDER_SQL = f"""WITH {SILVER_CTES},
i AS (
    SELECT DISTINCT sls_ord_num, upper(rtrim(sls_prd_key, ' ')) AS p FROM silver_sales
    WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
)
SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders
FROM i a JOIN i b ON a.sls_ord_num = b.sls_ord_num AND a.p < b.p GROUP BY 1, 2"""

PRICE_OUTLIERS_BY_PRODUCT_SQL = f"""WITH {SILVER_CTES},
p AS (
    SELECT upper(rtrim(sls_prd_key, ' ')) AS product, sls_price FROM silver_sales
    WHERE sls_prd_key IS NOT NULL AND sls_price IS NOT NULL
),
m AS (SELECT product, count(*) AS lines, CAST(median(sls_price) AS DOUBLE) AS median_price
      FROM p GROUP BY product)
SELECT m.product, m.lines, m.median_price,
       count(*) FILTER (WHERE p.sls_price > 2 * m.median_price OR p.sls_price < 0.5 * m.median_price)
           AS outliers
FROM m JOIN p ON p.product = m.product GROUP BY m.product, m.lines, m.median_price"""

FACT_SALES_AS_OF_VERSION_SQL = f"""WITH {SILVER_CTES}
SELECT s.*, p.prd_id, p.cat_id, p.prd_cost, p.prd_line
FROM silver_sales s LEFT JOIN silver_products p
  ON upper(rtrim(p.prd_key, ' ')) = upper(rtrim(s.sls_prd_key, ' '))
 AND p.prd_start_dt <= s.sls_order_dt
 AND (p.prd_end_dt IS NULL OR p.prd_end_dt >= s.sls_order_dt)"""

PRODUCTS_NEVER_SOLD_SQL = f"""WITH {GOLD_CTES}
SELECT product_number, min(category_id) AS category_id, max(start_date) AS start_date
FROM dim_products d
WHERE NOT EXISTS (SELECT 1 FROM silver_sales s
                  WHERE upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(d.product_number, ' ')))
GROUP BY product_number"""
