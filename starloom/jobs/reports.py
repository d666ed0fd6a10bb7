"""Report jobs: marts, customer analytics, product reports, quality checks and sketches.

Each job reads the bronze extracts under ``root``, builds (or reuses) the silver and gold layers
with the default as-of time and returns the report as a lazy DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.prefix import materialize
from ..plans import customers as CU
from ..plans import deliveries as DL
from ..plans import dependencies as DP
from ..plans import discovery as DC
from ..plans import drivers as DR
from ..plans import history as H
from ..plans import linkage as LK
from ..plans import marts as M
from ..plans import modeling as ML
from ..plans import products as P
from ..plans import quality as Q
from ..plans import recommend as RC
from ..plans import shifts as SH
from ..plans import sketches as SK
from ..plans.gold import FACT_COLUMNS, enriched_fact
from ..plans.silver import silver_sales
from ..sources.tables import BRONZE_TABLES
from . import context

log = logging.getLogger(__name__)


def _star(spark, root):
    return context.star(spark, root)


def sales_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales totals from the gold fact."""
    return M.sales_by_month(_star(spark, root).fact_sales)


def sales_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Sales totals and share per customer country."""
    return M.sales_by_country(_star(spark, root).sales_flat)


def sales_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Sales totals per product category and subcategory."""
    return M.sales_by_category(_star(spark, root).sales_flat)


def sales_by_product_line(spark: SparkSession, root: str) -> DataFrame:
    """Sales totals and mean unit price per production line."""
    return M.sales_by_product_line(_star(spark, root).sales_flat)


def sales_by_gender_marital(spark: SparkSession, root: str) -> DataFrame:
    """Sales totals by customer gender and marital status."""
    return M.sales_by_gender_marital(_star(spark, root).sales_flat)


def top_products_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-selling products by amount, ties at the boundary kept."""
    star = _star(spark, root)
    return M.top_products_by_revenue(star.fact_sales, star.dim_products)


def top_customers_by_country(spark: SparkSession, root: str) -> DataFrame:
    """The three highest-spending customers of each country, ties kept."""
    return M.top_customers_by_country(_star(spark, root).sales_flat)


def running_sales_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales with a year-to-date total and the previous month's figure."""
    return M.running_sales_by_year(_star(spark, root).fact_sales)


def sales_yoy_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Yearly sales per category with the prior year and growth."""
    return M.sales_yoy_by_category(_star(spark, root).sales_flat)


def shipping_lead_time(spark: SparkSession, root: str) -> DataFrame:
    """Days from order to shipment per production line: count, mean, extremes, median."""
    return M.shipping_lead_time(_star(spark, root).sales_flat)


def customer_age_bands(spark: SparkSession, root: str) -> DataFrame:
    """Customers and their sales by age band on the as-of date."""
    star = _star(spark, root)
    return M.customer_age_bands(star.dim_customers, star.sales_flat)


def sales_rollup_country_year(spark: SparkSession, root: str) -> DataFrame:
    """Sales by country and year with country subtotals and a grand total."""
    return M.sales_rollup_country_year(_star(spark, root).sales_flat)


def customer_order_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-customer orders, lines, spend, first and last order."""
    return CU.customer_order_stats(_star(spark, root).fact_sales)


def monthly_new_customers(spark: SparkSession, root: str) -> DataFrame:
    """New customers per first-order month, with a running total."""
    return CU.monthly_new_customers(_star(spark, root).fact_sales)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """For each first-order cohort, customers active in each later month."""
    return CU.cohort_retention(_star(spark, root).fact_sales)


def new_vs_returning_sales(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue split between first-time and returning customers."""
    return CU.new_vs_returning_sales(_star(spark, root).fact_sales)


def repeat_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of buying customers with two or more orders, per country."""
    return CU.repeat_purchase_rate(_star(spark, root).sales_flat)


def customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary value per customer with 1-5 scores."""
    return CU.customer_rfm_scores(_star(spark, root).fact_sales)


def revenue_pareto_customers(spark: SparkSession, root: str) -> DataFrame:
    """The smallest set of top customers bringing 80 % of revenue."""
    return CU.revenue_pareto_customers(_star(spark, root).fact_sales)


def median_order_value(spark: SparkSession, root: str) -> DataFrame:
    """Per year, the count, mean, exact median and largest order value."""
    return CU.median_order_value(_star(spark, root).fact_sales)


def customer_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Per year, the share of sales taken by the single largest customer."""
    return CU.customer_concentration(context.silver(spark, root).crm_sales_details)


def order_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How many orders have one, two, three or more lines."""
    return M.order_size_distribution(context.silver(spark, root).crm_sales_details)


def sales_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines and amount by ISO weekday of the order."""
    return M.sales_by_weekday(context.silver(spark, root).crm_sales_details)


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Segments of buying customers from recency, frequency and spend."""
    return ML.customer_segments(_star(spark, root).fact_sales)


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten current products for each buying customer to consider, none of them bought before.

    Logs how many held-out purchases the model and plain best sellers would have recommended.
    """
    silver = context.silver(spark, root)
    catalogue = materialize(RC.current_product_numbers(silver.crm_prod_info), "catalogue")
    bought = materialize(RC.purchases(silver.crm_sales_details, catalogue), "purchases")
    hits = RC.held_out_hits(bought, catalogue).first()
    if hits.held_out:
        log.info("of %d held-out purchases, the model recommends %.4f and best sellers %.4f",
                 hits.held_out, hits.by_model, hits.by_sales)
    return RC.recommend(bought, catalogue)[0]


def monthly_sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Linear-trend forecast of each category's next months of sales."""
    return ML.monthly_sales_forecast(_star(spark, root).sales_flat)


def product_version_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per product number: versions, ids, categories and start dates."""
    return P.product_version_counts(context.silver(spark, root).crm_prod_info)


def products_with_several_current_versions(spark: SparkSession, root: str) -> DataFrame:
    """Product numbers with more than one current version."""
    return P.products_with_several_current_versions(context.silver(spark, root).crm_prod_info)


def product_versions_ending_before_start(spark: SparkSession, root: str) -> DataFrame:
    """Product versions whose derived end precedes their start."""
    return P.product_versions_ending_before_start(context.silver(spark, root).crm_prod_info)


def product_cost_history(spark: SparkSession, root: str) -> DataFrame:
    """Each product version's cost beside the previous version's."""
    return P.product_cost_history(context.silver(spark, root).crm_prod_info)


def product_pairs_same_order(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products bought in the same order, with order counts."""
    return P.product_pairs_same_order(context.silver(spark, root).crm_sales_details)


def price_outliers_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Per product, the median price and lines sold far from it."""
    return P.price_outliers_by_product(context.silver(spark, root).crm_sales_details)


def fact_sales_as_of_version(spark: SparkSession, root: str) -> DataFrame:
    """Sales linked to the product version valid on the order date."""
    silver = context.silver(spark, root)
    return P.fact_sales_as_of_version(silver.crm_sales_details, silver.crm_prod_info)


def products_never_sold(spark: SparkSession, root: str) -> DataFrame:
    """Current products that no sales line names."""
    star = _star(spark, root)
    return P.products_never_sold(star.dim_products, star.silver.crm_sales_details)


def orphan_sales_products(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines whose product matches no current product."""
    star = _star(spark, root)
    return Q.orphan_sales_products(star.silver.crm_sales_details, star.dim_products)


def orphan_sales_customers(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines whose customer matches no cleaned customer."""
    silver = context.silver(spark, root)
    return Q.orphan_sales_customers(silver.crm_sales_details, silver.crm_cust_info)


def customers_without_sales(spark: SparkSession, root: str) -> DataFrame:
    """Customers of the dimension without any sales line."""
    star = _star(spark, root)
    return Q.customers_without_sales(star.dim_customers, star.silver.crm_sales_details)


def duplicate_customer_ids(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids keeping several cleaned records."""
    return Q.duplicate_customer_ids(context.silver(spark, root).crm_cust_info)


def duplicate_erp_ids(spark: SparkSession, root: str) -> DataFrame:
    """Customer numbers repeated within a cleaned ERP table."""
    silver = context.silver(spark, root)
    return Q.duplicate_erp_ids(silver.erp_cust_az12, silver.erp_loc_a101)


def erp_match_rates(spark: SparkSession, root: str) -> DataFrame:
    """How many cleaned CRM customers find demographics and location rows."""
    silver = context.silver(spark, root)
    return Q.erp_match_rates(silver.crm_cust_info, silver.erp_cust_az12, silver.erp_loc_a101)


def gender_source_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose CRM gender disagrees with a known ERP gender."""
    silver = context.silver(spark, root)
    return Q.gender_source_conflicts(silver.crm_cust_info, silver.erp_cust_az12)


def inconsistent_sales_after_repair(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned sales lines that still break amount = quantity x price."""
    return Q.inconsistent_sales_after_repair(context.silver(spark, root).crm_sales_details)


def invalid_sales_dates(spark: SparkSession, root: str) -> DataFrame:
    """Raw sales date values the cleaning turns into NULL, by column and fault."""
    return Q.invalid_sales_dates(context.bronze(spark, root).crm_sales_details)


def unmapped_code_values(spark: SparkSession, root: str) -> DataFrame:
    """Raw code values the cleaning rules do not recognise, with row counts."""
    b = context.bronze(spark, root)
    return Q.unmapped_code_values(b.crm_cust_info, b.crm_prod_info, b.erp_cust_az12, b.erp_loc_a101)


def raw_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, NULLs, distinct values, lengths and padding of every bronze column."""
    b = context.bronze(spark, root)
    return Q.raw_column_profile({name: b.table(name) for name in BRONZE_TABLES})


def ship_date_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Fact lines shipped before ordering or after the due date."""
    return Q.ship_date_anomalies(_star(spark, root).fact_sales)


def late_entered_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders dated far behind orders with smaller numbers."""
    return Q.late_entered_orders(context.silver(spark, root).crm_sales_details)


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Validity intervals of each customer id's CRM records."""
    return H.customer_history(context.bronze(spark, root).crm_cust_info)


def customer_history_changes(spark: SparkSession, root: str) -> DataFrame:
    """Attributes of each customer that changed between consecutive record dates."""
    return H.customer_history_changes(context.bronze(spark, root).crm_cust_info)


def silver_rejected_dates(spark: SparkSession, root: str) -> DataFrame:
    """Raw sales lines with an eight-character date that names no real day."""
    return Q.silver_rejected_dates(context.bronze(spark, root).crm_sales_details)


def revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Yearly sales amounts from the raw extract to the gold fact, with what changed on the way."""
    raw, star = context.bronze(spark, root).crm_sales_details, _star(spark, root)
    cleaned = silver_sales(raw.withColumn("delivered", F.col("sls_sales")), keep=("delivered",))
    return Q.revenue_reconciliation(raw, cleaned, star.fact_sales)


def approx_distinct_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buying customers per order month."""
    return SK.approx_distinct_customers_by_month(context.silver(spark, root).crm_sales_details)


def approx_sales_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amounts per year."""
    return SK.approx_sales_amount_quantiles(context.silver(spark, root).crm_sales_details)


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    """Products holding at least 1 % of all sales lines."""
    return SK.approx_top_products(context.silver(spark, root).crm_sales_details)


def sample_fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """A one-percent Bernoulli sample of the gold sales fact."""
    star = _star(spark, root)
    place = F.xxhash64("_metadata.file_name", "_metadata.row_index")  # of a line in the extract
    raw = context.bronze(spark, root).crm_sales_details.withColumn("_line", place)
    fact = enriched_fact(silver_sales(raw, keep=("_line",)), star.dim_products, star.dim_customers, keep=("_line",))
    return SK.sample_rows(fact, ["_line", "product_key", "customer_key"]).select(*FACT_COLUMNS)


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Delivered files whose lines repeat an earlier delivery of the same file."""
    from ..sources.tables import read_table

    return DL.duplicate_deliveries(read_table(spark, root, "landing_lines"))


def rejects_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """Rejected delivered lines per file and reason, with their share."""
    from ..sources.landing import data_lines
    from ..sources.tables import read_table

    return DL.rejects_by_reason(data_lines(read_table(spark, root, "landing_lines")))


def late_arriving_lines(spark: SparkSession, root: str) -> DataFrame:
    """Delivered lines that arrived over an hour after a later line of their delivery."""
    from ..sources.tables import read_table

    return DL.late_arriving_lines(read_table(spark, root, "landing_lines"))


def column_references(spark: SparkSession, root: str) -> DataFrame:
    """Which columns of the cleaned tables refer to which: the share of values found in the other."""
    silver = context.silver(spark, root)
    return DC.column_references({t: silver.table(t).drop("dwh_create_date") for t in BRONZE_TABLES})


def match_missed_customers(spark: SparkSession, root: str) -> DataFrame:
    """The ERP ids that most likely belong to customers whom the exact key match misses."""
    bronze = context.bronze(spark, root)
    return LK.match_missed_customers(context.silver(spark, root), bronze.erp_cust_az12, bronze.erp_loc_a101)


def keys_and_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Columns of each extract that identify its rows or determine other columns, but for a few dirty rows."""
    bronze = context.bronze(spark, root)
    return DP.keys_and_dependencies({t: bronze.table(t) for t in BRONZE_TABLES})


def delivery_value_shifts(spark: SparkSession, root: str) -> DataFrame:
    """How far the values of each cleansed column moved from one delivery of a file to the next."""
    from ..sources.tables import read_table

    bronze = context.bronze(spark, root)
    return SH.delivery_value_shifts({t: bronze.table(t) for t in SH.COMPARED}, read_table(spark, root, "landing_lines"))


def sales_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Countries, categories and customer groups, alone or combined, that carry the yearly change in sales."""
    return DR.sales_change_drivers(_star(spark, root).sales_flat)


def gross_margin_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Margin after production cost per year, category and subcategory."""
    star = _star(spark, root)
    return M.gross_margin_by_category(star.fact_sales, star.dim_products)
