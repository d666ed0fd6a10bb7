"""Gold layer: the customer and product dimensions, the sales fact and the two derived tables.

Natural keys are compared after ``fold`` (upper case, no trailing spaces).  All joins are left
outer joins, so orphan sales survive with NULL keys and repeated natural keys multiply rows.
Dimension joins carry no broadcast hint: their size grows with the data.  The fact's joins hash the
dimension rows and stream the sales lines past them, so that a customer or product with very many
lines takes no more memory than any other, and no sales line is sorted.  Products are joined last, so
that the lines of such a customer are spread over all tasks again before a report groups them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.cleansing import prefer_source
from ..functions.dates import month_start
from ..functions.text import fold
from ..operators.joins import lookup
from ..operators.keys import dense_key
from .silver import SILVER_CTES, Silver

DIM_CUSTOMERS_COLUMNS = [
    "customer_key", "customer_id", "customer_number", "first_name", "last_name",
    "marital_status", "country", "gender", "birthdate", "create_date",
]
DIM_PRODUCTS_COLUMNS = [
    "product_key", "product_id", "product_number", "product_name", "category_id", "category",
    "subcategory", "maintenance", "production_cost", "production_line", "start_date",
]
FACT_COLUMNS = [
    "order_number", "product_key", "customer_key", "order_date", "shipping_date", "due_date",
    "sales_amount", "quantity", "price",
]


def enrich_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Attach ERP birth date, gender fallback and country to each cleaned CRM customer row."""
    d = demographics.select(F.col("cid").alias("d_cid"), "bdate", F.col("gen").alias("d_gen"))
    loc = locations.select(F.col("cid").alias("l_cid"), "cntry")
    with_demo = lookup(customers, d, F.col("cst_key"), F.col("d_cid"))
    joined = lookup(with_demo, loc, F.col("cst_key"), F.col("l_cid"))
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cst_marital_status").alias("marital_status"),
        F.col("cntry").alias("country"),
        prefer_source(F.col("cst_gndr"), F.col("d_gen")).alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension, keyed 1..N by customer id."""
    rows = enrich_customers(customers, demographics, locations)
    keyed = dense_key(rows, [F.col("customer_id").asc_nulls_first()], "customer_key")
    return keyed.select(*DIM_CUSTOMERS_COLUMNS)


def current_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions (no end date) with their category attributes."""
    current = products.where(F.col("prd_end_dt").isNull())
    k = categories.select(F.col("id").alias("k_id"), "cat", "subcat", "maintenance")
    joined = lookup(current, k, F.col("cat_id"), F.col("k_id"))
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance"),
        F.col("prd_cost").alias("production_cost"),
        F.col("prd_line").alias("production_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension of current versions, keyed 1..N by start date, number and id."""
    rows = current_products(products, categories)
    order = [
        F.col("start_date").asc_nulls_first(),
        F.col("product_number").asc_nulls_first(),
        F.col("product_id").asc_nulls_first(),
    ]
    return dense_key(rows, order, "product_key").select(*DIM_PRODUCTS_COLUMNS)


def enriched_fact(sales: DataFrame, products: DataFrame, customers: DataFrame,
                  keep: tuple[str | Column, ...] = ()) -> DataFrame:
    """Sales lines joined to the dimension rows of their natural keys, surrogate keys and
    attributes together.  Columns of ``sales`` in ``keep`` pass through at the end.

    The fact and the flat table are both projections of this one plan, so the flat table does
    not join the fact back to the dimensions on surrogate keys: each sales line crosses the
    network once per dimension.  Unused attributes are pruned by the optimizer.
    """
    p = products.select(
        fold(F.col("product_number")).alias("_pnum"), "product_key", "product_number",
        "product_name", "category", "subcategory", "production_line",
    ).hint("shuffle_hash")
    c = customers.select(
        F.col("customer_id").alias("_cid"), "customer_key", "customer_id", "customer_number",
        "country", "gender", "marital_status", "birthdate",
    ).hint("shuffle_hash")
    joined = sales.join(c, F.col("sls_cust_id") == F.col("_cid"), "left").join(
        p, fold(F.col("sls_prd_key")) == F.col("_pnum"), "left"
    )
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        "customer_id", "customer_number", "country", "gender", "marital_status", "birthdate",
        "product_number", "product_name", "category", "subcategory", "production_line", *keep,
    )


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales lines with product and customer natural keys swapped for surrogate keys."""
    return enriched_fact(sales, products, customers).select(*FACT_COLUMNS)


def fact_with_sources(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """The sales fact as it is saved: each row also has the delivery and the natural keys of its line.

    ``sales`` has ``delivery_id``, NULL for lines of the full extract.
    """
    sources = ("delivery_id", F.col("sls_prd_key").alias("sold_product"), F.col("sls_cust_id").alias("sold_customer"))
    return enriched_fact(sales, products, customers, keep=sources).select(
        *FACT_COLUMNS, "delivery_id", "sold_product", "sold_customer"
    )


SALES_FLAT_COLUMNS = [
    "order_number", "order_date", "shipping_date", "due_date", "sales_amount", "quantity", "price",
    "customer_id", "customer_number", "country", "gender", "marital_status", "birthdate",
    "product_number", "product_name", "category", "subcategory", "production_line",
]


def sales_flat(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every fact row with its customer and product attributes (surrogate keys are unique).

    For saved gold tables; within one build :attr:`Star.sales_flat` projects the enriched fact.
    """
    c = customers.select(
        F.col("customer_key").alias("_ck"), "customer_id", "customer_number", "country", "gender",
        "marital_status", "birthdate",
    ).hint("shuffle_hash")
    p = products.select(
        F.col("product_key").alias("_pk"), "product_number", "product_name", "category",
        "subcategory", "production_line",
    ).hint("shuffle_hash")
    joined = fact.join(c, F.col("customer_key") == F.col("_ck"), "left").join(
        p, F.col("product_key") == F.col("_pk"), "left"
    )
    return joined.select(*SALES_FLAT_COLUMNS)


def sales_summary(flat: DataFrame) -> DataFrame:
    """Sales amount, quantity, distinct orders and lines by order month, country and category."""
    return (
        flat.withColumn("order_month", month_start(F.col("order_date")))
        .groupBy("order_month", "country", "category")
        .agg(
            F.sum("sales_amount").cast("long").alias("sales_amount"),
            F.sum("quantity").cast("long").alias("quantity"),
            F.count_distinct("order_number").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


class Star:
    """The gold star schema built from one consistent silver set.

    Each dimension is numbered on first use and then reused, so a report that needs only one
    dimension does not pay for the other.
    """

    def __init__(self, silver: Silver):
        self.silver = silver

    @classmethod
    def build(cls, silver: Silver) -> "Star":
        return cls(silver)

    @cached_property
    def dim_customers(self) -> DataFrame:
        s = self.silver
        return dim_customers(s.crm_cust_info, s.erp_cust_az12, s.erp_loc_a101)

    @cached_property
    def dim_products(self) -> DataFrame:
        return dim_products(self.silver.crm_prod_info, self.silver.erp_px_cat_g1v2)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return fact_sales(self.silver.crm_sales_details, self.dim_products, self.dim_customers)

    @property
    def sales_flat(self) -> DataFrame:
        enriched = enriched_fact(self.silver.crm_sales_details, self.dim_products, self.dim_customers)
        return enriched.select(*SALES_FLAT_COLUMNS)


# DuckDB statements over the bronze tables stating what the gold tables hold.  Surrogate keys
# follow the same total order as :func:`dense_key`: the declared order, then every column.
GOLD_CTES = SILVER_CTES + """,
customer_rows AS (
    SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
           c.cst_lastname AS last_name, c.cst_marital_status AS marital_status,
           l.cntry AS country,
           CASE WHEN c.cst_gndr IS NOT NULL AND upper(rtrim(c.cst_gndr, ' ')) <> 'N/A'
                THEN c.cst_gndr ELSE coalesce(d.gen, 'n/a') END AS gender,
           d.bdate AS birthdate, c.cst_create_date AS create_date
    FROM silver_customers c
    LEFT JOIN silver_demographics d ON upper(rtrim(d.cid, ' ')) = upper(rtrim(c.cst_key, ' '))
    LEFT JOIN silver_locations l ON upper(rtrim(l.cid, ' ')) = upper(rtrim(c.cst_key, ' '))
),
dim_customers AS (
    SELECT CAST(row_number() OVER (
               ORDER BY customer_id NULLS FIRST, customer_number NULLS FIRST, first_name NULLS FIRST,
                        last_name NULLS FIRST, marital_status NULLS FIRST, country NULLS FIRST,
                        gender NULLS FIRST, birthdate NULLS FIRST, create_date NULLS FIRST)
               AS BIGINT) AS customer_key,
           customer_id, customer_number, first_name, last_name, marital_status, country, gender,
           birthdate, create_date
    FROM customer_rows
),
product_rows AS (
    SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
           p.cat_id AS category_id, k.cat AS category, k.subcat AS subcategory, k.maintenance,
           p.prd_cost AS production_cost, p.prd_line AS production_line, p.prd_start_dt AS start_date
    FROM silver_products p
    LEFT JOIN silver_categories k ON upper(rtrim(k.id, ' ')) = upper(rtrim(p.cat_id, ' '))
    WHERE p.prd_end_dt IS NULL
),
dim_products AS (
    SELECT CAST(row_number() OVER (
               ORDER BY start_date NULLS FIRST, product_number NULLS FIRST, product_id NULLS FIRST,
                        product_name NULLS FIRST, category_id NULLS FIRST, category NULLS FIRST,
                        subcategory NULLS FIRST, maintenance NULLS FIRST,
                        production_cost NULLS FIRST, production_line NULLS FIRST)
               AS BIGINT) AS product_key,
           product_id, product_number, product_name, category_id, category, subcategory,
           maintenance, production_cost, production_line, start_date
    FROM product_rows
),
fact_sales AS (
    SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key,
           s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
           s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
    FROM silver_sales s
    LEFT JOIN dim_products p ON upper(rtrim(p.product_number, ' ')) = upper(rtrim(s.sls_prd_key, ' '))
    LEFT JOIN dim_customers c ON c.customer_id = s.sls_cust_id
),
sales_flat AS (
    SELECT f.order_number, f.order_date, f.shipping_date, f.due_date, f.sales_amount, f.quantity,
           f.price, c.customer_id, c.customer_number, c.country, c.gender, c.marital_status,
           c.birthdate, p.product_number, p.product_name, p.category, p.subcategory,
           p.production_line
    FROM fact_sales f
    LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
    LEFT JOIN dim_products p ON p.product_key = f.product_key
)"""

DIM_CUSTOMERS_SQL = f"WITH {GOLD_CTES}\nSELECT * FROM dim_customers"
DIM_PRODUCTS_SQL = f"WITH {GOLD_CTES}\nSELECT * FROM dim_products"
FACT_SALES_SQL = f"WITH {GOLD_CTES}\nSELECT * FROM fact_sales"
SALES_FLAT_SQL = f"WITH {GOLD_CTES}\nSELECT * FROM sales_flat"
SALES_SUMMARY_SQL = f"""WITH {GOLD_CTES}
SELECT date_trunc('month', order_date)::DATE AS order_month, country, category,
       CAST(sum(sales_amount) AS BIGINT) AS sales_amount, CAST(sum(quantity) AS BIGINT) AS quantity,
       count(DISTINCT order_number) AS orders, count(*) AS lines
FROM sales_flat GROUP BY ALL"""
