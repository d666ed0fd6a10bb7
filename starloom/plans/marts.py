"""Sales marts over the gold fact and flat table.

Every report is a grouped aggregation that Spark computes partially before its shuffle, so a hot
customer, product or country costs one partial row per task.  Windows appear only over
aggregated rows whose count the calendar or a code list bounds (months, years, countries,
categories); rankings over unbounded sets use window group limits or prefix scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_start, whole_years_between
from ..operators.ranking import top_k_with_ties
from ..operators.stats import summarize
from .gold import GOLD_CTES
from .silver import SILVER_CTES

AS_OF_DATE = dt.date(2025, 1, 1)


def _sum_long(c: str) -> F.Column:
    return F.sum(c).cast("long")


def sales_by_month(fact: DataFrame) -> DataFrame:
    """Fact rows per order month (NULL dates form one NULL month): lines, distinct orders and customer
    keys, and summed amount and quantity (NULL when no value). Fan-out rows count as the fact holds
    them.
    """
    return (
        fact.groupBy(month_start(F.col("order_date")).alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("order_number").alias("orders"),
            F.count_distinct("customer_key").alias("customers"),
            _sum_long("sales_amount").alias("sales_amount"),
            _sum_long("quantity").alias("quantity"),
        )
    )


def sales_by_country(flat: DataFrame) -> DataFrame:
    """Totals per stored country value; share of all sales (countries are a bounded list)."""
    per = flat.groupBy("country").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_number").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        _sum_long("sales_amount").alias("sales_amount"),
    )
    total = F.sum("sales_amount").over(Window.partitionBy())
    return per.withColumn("share", F.try_divide(F.col("sales_amount").cast("double"), total))


def sales_by_category(flat: DataFrame) -> DataFrame:
    """Flat rows per exact (category, subcategory), NULL a value of its own: lines, distinct orders and
    product numbers, summed amount and quantity.
    """
    return flat.groupBy("category", "subcategory").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_number").alias("orders"),
        F.count_distinct("product_number").alias("products"),
        _sum_long("sales_amount").alias("sales_amount"),
        _sum_long("quantity").alias("quantity"),
    )


def sales_by_product_line(flat: DataFrame) -> DataFrame:
    """Flat rows per production line (NULL for unmatched products): lines, summed amount and quantity,
    and the mean of non-NULL prices.
    """
    return flat.groupBy("production_line").agg(
        F.count(F.lit(1)).alias("lines"),
        _sum_long("sales_amount").alias("sales_amount"),
        _sum_long("quantity").alias("quantity"),
        F.avg("price").cast("double").alias("avg_price"),
    )


def sales_by_gender_marital(flat: DataFrame) -> DataFrame:
    """Flat rows per exact (gender, marital status): distinct customer ids, lines and summed amount;
    NULL (unmatched customers) is a value of its own.
    """
    return flat.groupBy("gender", "marital_status").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("lines"),
        _sum_long("sales_amount").alias("sales_amount"),
    )


def top_products_by_revenue(fact: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue (competition rank, ties kept)."""
    per = (
        fact.where(F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(_sum_long("sales_amount").alias("revenue"), F.count(F.lit(1)).alias("lines"))
        .where(F.col("revenue").isNotNull())
    )
    top = top_k_with_ties(per, F.col("revenue"), k)
    names = products.select("product_key", "product_number", "product_name")
    return top.join(names, "product_key", "left").select(
        "product_key", "product_number", "product_name", "revenue", "lines",
        F.col("rank").cast("int").alias("rank"),
    )


def top_customers_by_country(flat: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest-spending customers of each exact country value (NULL included), ties kept:
    revenue, distinct orders and competition rank within the country.
    """
    per = (
        flat.where(F.col("customer_id").isNotNull())
        .groupBy("country", "customer_id")
        .agg(
            _sum_long("sales_amount").alias("revenue"),
            F.count_distinct("order_number").alias("orders"),
        )
        .where(F.col("revenue").isNotNull())
    )
    top = top_k_with_ties(per, F.col("revenue"), k, partition=["country"])
    return top.select(
        "country", "customer_id", "revenue", "orders", F.col("rank").cast("int").alias("rank")
    )


def running_sales_by_year(fact: DataFrame) -> DataFrame:
    """Monthly sales with a year-to-date total and the previous calendar month's sales."""
    monthly = (
        fact.where(F.col("order_date").isNotNull())
        .groupBy(month_start(F.col("order_date")).alias("order_month"))
        .agg(F.coalesce(_sum_long("sales_amount"), F.lit(0).cast("long")).alias("sales_amount"))
        .withColumn("year", F.year("order_month"))
    )
    in_year = Window.partitionBy("year").orderBy("order_month")
    prev_month = F.lag("order_month").over(in_year)
    return monthly.select(
        "year",
        "order_month",
        "sales_amount",
        F.sum("sales_amount").over(in_year.rowsBetween(Window.unboundedPreceding, 0)).alias("year_to_date"),
        F.when(
            prev_month == F.add_months(F.col("order_month"), -1), F.lag("sales_amount").over(in_year)
        ).alias("previous_month"),
    )


def sales_yoy_by_category(flat: DataFrame) -> DataFrame:
    """Yearly sales per exact category with the previous calendar year's figure (NULL when that year
    has no row) and growth (NULL when the prior figure is NULL or 0).
    """
    yearly = (
        flat.where(F.col("order_date").isNotNull())
        .groupBy("category", F.year("order_date").alias("year"))
        .agg(F.coalesce(_sum_long("sales_amount"), F.lit(0).cast("long")).alias("sales_amount"))
    )
    w = Window.partitionBy("category").orderBy("year")
    prior = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("sales_amount").over(w))
    out = yearly.withColumn("prior_year_sales", prior)
    growth = F.when(
        F.col("prior_year_sales").isNotNull() & (F.col("prior_year_sales") != 0),
        (F.col("sales_amount") - F.col("prior_year_sales")).cast("double") / F.col("prior_year_sales"),
    )
    return out.select("category", "year", "sales_amount", "prior_year_sales", growth.alias("growth"))


def shipping_lead_time(flat: DataFrame) -> DataFrame:
    """Days from order to shipment per production line: count, mean, extremes and exact median."""
    shipped = flat.where(F.col("order_date").isNotNull() & F.col("shipping_date").isNotNull()).select(
        "production_line", F.datediff("shipping_date", "order_date").alias("d")
    )
    return summarize(shipped, ["production_line"], "d").select(
        "production_line",
        F.col("n").alias("lines"),
        F.col("mean").alias("avg_days"),
        F.col("min").alias("min_days"),
        F.col("max").alias("max_days"),
        F.col("median").alias("median_days"),
    )


AGE_BANDS = [(25, "<25"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64")]


def age_band(birthdate, on: dt.date = AS_OF_DATE):
    """Age band on ``on`` of a birth date: 'unknown' for NULL, else '<25', '25-34', '35-44', '45-54',
    '55-64' or '65+'.
    """
    age = whole_years_between(birthdate, F.lit(on))
    expr = F.when(birthdate.isNull(), F.lit("unknown"))
    for upper, label in AGE_BANDS:
        expr = expr.when(age < upper, F.lit(label))
    return expr.otherwise(F.lit("65+"))


def customer_age_bands(customers: DataFrame, flat: DataFrame, on: dt.date = AS_OF_DATE) -> DataFrame:
    """Customers of the dimension and flat-table sales per age band on ``on``; a customer with rows in
    several bands counts in each, and unmatched fact rows fall in 'unknown'.
    """
    people = customers.groupBy(age_band(F.col("birthdate"), on).alias("band")).agg(
        F.count_distinct("customer_id").alias("customers")
    )
    sales = flat.groupBy(age_band(F.col("birthdate"), on).alias("band")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(_sum_long("sales_amount"), F.lit(0).cast("long")).alias("sales_amount"),
    )
    zero = F.lit(0).cast("long")
    return people.join(sales, "band", "full").select(
        "band",
        F.coalesce("customers", zero).alias("customers"),
        F.coalesce("lines", zero).alias("lines"),
        F.coalesce("sales_amount", zero).alias("sales_amount"),
    )


def sales_rollup_country_year(flat: DataFrame) -> DataFrame:
    """Lines and summed amount by (country, order year), per country and in total; ``level`` names the
    grouping so NULL data values never mix with subtotals.
    """
    rolled = flat.rollup("country", F.year("order_date").alias("year")).agg(
        F.count(F.lit(1)).alias("lines"),
        _sum_long("sales_amount").alias("sales_amount"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("country_year"))
        .when(F.col("_gid") == 1, F.lit("country"))
        .otherwise(F.lit("total"))
    )
    return rolled.select(level.alias("level"), "country", "year", "lines", "sales_amount")



def order_size_distribution(sales: DataFrame) -> DataFrame:
    """How many orders (exact order numbers) have each number of sales lines, repeated lines included,
    with each count's share of all orders.
    """
    sizes = (
        sales.where(F.col("sls_ord_num").isNotNull())
        .groupBy("sls_ord_num")
        .agg(F.count(F.lit(1)).alias("lines_per_order"))
    )
    per = sizes.groupBy("lines_per_order").agg(F.count(F.lit(1)).alias("orders"))
    return per.withColumn("share", F.col("orders") / F.sum("orders").over(Window.partitionBy()))


def sales_by_weekday(sales: DataFrame) -> DataFrame:
    """Dated sales lines per ISO weekday of the order (1 = Monday): lines, distinct orders and summed
    amount (0 when none).
    """
    dated = sales.where(F.col("sls_order_dt").isNotNull())
    return dated.groupBy((F.weekday("sls_order_dt") + 1).alias("weekday")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("sls_ord_num").alias("orders"),
        F.coalesce(_sum_long("sls_sales"), F.lit(0).cast("long")).alias("sales_amount"),
    )


def gross_margin_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per order year, category and subcategory: what sales earn after production cost.

    The cleansing writes 0 for an unknown cost, so sums cover only lines whose product has a cost above 0
    and which have an amount and a quantity (``costed_lines``).  Lines without a product are of category
    NULL.  ``margin_rate`` is NULL where the amount is 0.

    Lines are added up per year and product before they meet the products, so none is sorted or sent
    to find its cost.
    """
    known = products.select("product_key", "category", "subcategory", "production_cost")
    usable = F.col("sales_amount").isNotNull() & F.col("quantity").isNotNull()
    sold = fact.groupBy(F.year("order_date").alias("order_year"), "product_key").agg(
        F.count("*").alias("lines"), F.count_if(usable).alias("usable_lines"),
        F.sum(F.when(usable, F.col("sales_amount"))).alias("amount"),
        F.sum(F.when(usable, F.col("quantity"))).alias("quantity"),
    )

    def total(value: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("production_cost") > 0, value)), F.lit(0)).cast("long")

    sums = sold.join(known, "product_key", "left").groupBy("order_year", "category", "subcategory").agg(
        F.sum("lines").alias("lines"), total(F.col("usable_lines")).alias("costed_lines"),
        total(F.col("amount")).alias("sales_amount"), total(F.col("quantity") * F.col("production_cost")).alias("cost_amount"),
    )
    margin = F.col("sales_amount") - F.col("cost_amount")
    return sums.withColumn("margin", margin).withColumn("margin_rate", F.try_divide(margin.cast("double"), F.col("sales_amount")))


# DuckDB statements over the bronze tables stating what each mart returns.

SALES_BY_MONTH_SQL = f"""WITH {GOLD_CTES}
SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS lines,
       count(DISTINCT order_number) AS orders, count(DISTINCT customer_key) AS customers,
       CAST(sum(sales_amount) AS BIGINT) AS sales_amount, CAST(sum(quantity) AS BIGINT) AS quantity
FROM fact_sales GROUP BY 1"""

SALES_BY_COUNTRY_SQL = f"""WITH {GOLD_CTES}
SELECT country, count(*) AS lines, count(DISTINCT order_number) AS orders,
       count(DISTINCT customer_id) AS customers, CAST(sum(sales_amount) AS BIGINT) AS sales_amount,
       CAST(sum(sales_amount) AS DOUBLE) / sum(sum(sales_amount)) OVER () AS share
FROM sales_flat GROUP BY country"""

SALES_BY_CATEGORY_SQL = f"""WITH {GOLD_CTES}
SELECT category, subcategory, count(*) AS lines, count(DISTINCT order_number) AS orders,
       count(DISTINCT product_number) AS products, CAST(sum(sales_amount) AS BIGINT) AS sales_amount,
       CAST(sum(quantity) AS BIGINT) AS quantity
FROM sales_flat GROUP BY category, subcategory"""

SALES_BY_PRODUCT_LINE_SQL = f"""WITH {GOLD_CTES}
SELECT production_line, count(*) AS lines, CAST(sum(sales_amount) AS BIGINT) AS sales_amount,
       CAST(sum(quantity) AS BIGINT) AS quantity, CAST(avg(price) AS DOUBLE) AS avg_price
FROM sales_flat GROUP BY production_line"""

SALES_BY_GENDER_MARITAL_SQL = f"""WITH {GOLD_CTES}
SELECT gender, marital_status, count(DISTINCT customer_id) AS customers, count(*) AS lines,
       CAST(sum(sales_amount) AS BIGINT) AS sales_amount
FROM sales_flat GROUP BY gender, marital_status"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""WITH {GOLD_CTES},
per AS (
    SELECT product_key, CAST(sum(sales_amount) AS BIGINT) AS revenue, count(*) AS lines
    FROM fact_sales WHERE product_key IS NOT NULL
    GROUP BY product_key HAVING sum(sales_amount) IS NOT NULL
),
ranked AS (SELECT *, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS rank FROM per)
SELECT r.product_key, p.product_number, p.product_name, r.revenue, r.lines, r.rank
FROM ranked r LEFT JOIN dim_products p ON p.product_key = r.product_key
WHERE r.rank <= 10"""

TOP_CUSTOMERS_BY_COUNTRY_SQL = f"""WITH {GOLD_CTES},
per AS (
    SELECT country, customer_id, CAST(sum(sales_amount) AS BIGINT) AS revenue,
           count(DISTINCT order_number) AS orders
    FROM sales_flat WHERE customer_id IS NOT NULL
    GROUP BY country, customer_id HAVING sum(sales_amount) IS NOT NULL
),
ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY country ORDER BY revenue DESC) AS INTEGER) AS rank
    FROM per
)
SELECT country, customer_id, revenue, orders, rank FROM ranked WHERE rank <= 3"""

RUNNING_SALES_BY_YEAR_SQL = f"""WITH {GOLD_CTES},
m AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month,
           coalesce(CAST(sum(sales_amount) AS BIGINT), 0) AS sales_amount
    FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
)
SELECT CAST(year(m.order_month) AS INTEGER) AS year, m.order_month, m.sales_amount,
       CAST(sum(m.sales_amount) OVER (PARTITION BY year(m.order_month) ORDER BY m.order_month
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
           AS year_to_date,
       p.sales_amount AS previous_month
FROM m LEFT JOIN m p
  ON p.order_month = CAST(m.order_month - INTERVAL 1 MONTH AS DATE)
 AND year(p.order_month) = year(m.order_month)"""

SALES_YOY_BY_CATEGORY_SQL = f"""WITH {GOLD_CTES},
y AS (
    SELECT category, CAST(year(order_date) AS INTEGER) AS year,
           coalesce(CAST(sum(sales_amount) AS BIGINT), 0) AS sales_amount
    FROM sales_flat WHERE order_date IS NOT NULL GROUP BY 1, 2
)
SELECT a.category, a.year, a.sales_amount, b.sales_amount AS prior_year_sales,
       CASE WHEN b.sales_amount IS NOT NULL AND b.sales_amount <> 0
            THEN CAST(a.sales_amount - b.sales_amount AS DOUBLE) / b.sales_amount END AS growth
FROM y a LEFT JOIN y b ON a.category IS NOT DISTINCT FROM b.category AND b.year = a.year - 1"""

SHIPPING_LEAD_TIME_SQL = f"""WITH {GOLD_CTES},
d AS (
    SELECT production_line, datediff('day', order_date, shipping_date) AS d
    FROM sales_flat WHERE order_date IS NOT NULL AND shipping_date IS NOT NULL
)
SELECT production_line, count(*) AS lines, CAST(avg(d) AS DOUBLE) AS avg_days,
       CAST(min(d) AS INTEGER) AS min_days, CAST(max(d) AS INTEGER) AS max_days,
       CAST(median(d) AS DOUBLE) AS median_days
FROM d GROUP BY production_line"""

_AGE_BAND_SQL = """CASE WHEN {b} IS NULL THEN 'unknown'
     WHEN 2025 - year({b}) - CASE WHEN month({b}) > 1 OR day({b}) > 1 THEN 1 ELSE 0 END < 25 THEN '<25'
     WHEN 2025 - year({b}) - CASE WHEN month({b}) > 1 OR day({b}) > 1 THEN 1 ELSE 0 END < 35 THEN '25-34'
     WHEN 2025 - year({b}) - CASE WHEN month({b}) > 1 OR day({b}) > 1 THEN 1 ELSE 0 END < 45 THEN '35-44'
     WHEN 2025 - year({b}) - CASE WHEN month({b}) > 1 OR day({b}) > 1 THEN 1 ELSE 0 END < 55 THEN '45-54'
     WHEN 2025 - year({b}) - CASE WHEN month({b}) > 1 OR day({b}) > 1 THEN 1 ELSE 0 END < 65 THEN '55-64'
     ELSE '65+' END"""

CUSTOMER_AGE_BANDS_SQL = f"""WITH {GOLD_CTES},
people AS (
    SELECT {_AGE_BAND_SQL.format(b="birthdate")} AS band, count(DISTINCT customer_id) AS customers
    FROM dim_customers GROUP BY 1
),
sales AS (
    SELECT {_AGE_BAND_SQL.format(b="birthdate")} AS band, count(*) AS lines,
           coalesce(CAST(sum(sales_amount) AS BIGINT), 0) AS sales_amount
    FROM sales_flat GROUP BY 1
)
SELECT coalesce(p.band, s.band) AS band, coalesce(p.customers, 0) AS customers,
       coalesce(s.lines, 0) AS lines, coalesce(s.sales_amount, 0) AS sales_amount
FROM people p FULL OUTER JOIN sales s ON p.band = s.band"""

SALES_ROLLUP_COUNTRY_YEAR_SQL = f"""WITH {GOLD_CTES}
SELECT CASE WHEN grouping(country) = 0 AND grouping(year) = 0 THEN 'country_year'
            WHEN grouping(country) = 0 THEN 'country' ELSE 'total' END AS level,
       country, year, count(*) AS lines, CAST(sum(sales_amount) AS BIGINT) AS sales_amount
FROM (SELECT country, CAST(year(order_date) AS INTEGER) AS year, sales_amount FROM sales_flat) AS f
GROUP BY ROLLUP (country, year)"""

ORDER_SIZE_DISTRIBUTION_SQL = f"""WITH {SILVER_CTES},
s AS (SELECT sls_ord_num, count(*) AS n FROM silver_sales WHERE sls_ord_num IS NOT NULL GROUP BY 1)
SELECT n AS lines_per_order, count(*) AS orders,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM s GROUP BY n"""

SALES_BY_WEEKDAY_SQL = f"""WITH {SILVER_CTES}
SELECT CAST(isodow(sls_order_dt) AS INTEGER) AS weekday, count(*) AS lines,
       count(DISTINCT sls_ord_num) AS orders,
       coalesce(CAST(sum(sls_sales) AS BIGINT), 0) AS sales_amount
FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1"""

GROSS_MARGIN_BY_CATEGORY_SQL = f"""WITH {GOLD_CTES},
f AS (
    SELECT year(f.order_date) AS order_year, p.category, p.subcategory, f.sales_amount AS amount, f.quantity * p.production_cost AS cost,
           coalesce(f.sales_amount IS NOT NULL AND f.quantity IS NOT NULL AND p.production_cost > 0, false) AS costed
    FROM fact_sales f LEFT JOIN dim_products p ON p.product_key = f.product_key
),
s AS (
    SELECT order_year, category, subcategory, count(*) AS lines, count(*) FILTER (WHERE costed) AS costed_lines,
           CAST(coalesce(sum(amount) FILTER (WHERE costed), 0) AS BIGINT) AS sales_amount,
           CAST(coalesce(sum(cost) FILTER (WHERE costed), 0) AS BIGINT) AS cost_amount
    FROM f GROUP BY ALL
)
SELECT *, sales_amount - cost_amount AS margin, (sales_amount - cost_amount) / nullif(sales_amount, 0) AS margin_rate FROM s"""
