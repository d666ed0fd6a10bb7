"""Every runnable job by name, for the command-line runner and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from . import layers, loads, reports

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # silver layer
    "silver_customers": layers.silver_customers,
    "silver_products": layers.silver_products,
    "silver_sales": layers.silver_sales,
    "silver_demographics": layers.silver_demographics,
    "silver_locations": layers.silver_locations,
    "silver_categories": layers.silver_categories,
    # gold star and derived gold tables
    "dim_customers": layers.dim_customers,
    "dim_products": layers.dim_products,
    "fact_sales": layers.fact_sales,
    "sales_flat": layers.sales_flat,
    "sales_summary": layers.sales_summary,
    # sales marts
    "sales_by_month": reports.sales_by_month,
    "sales_by_country": reports.sales_by_country,
    "sales_by_category": reports.sales_by_category,
    "sales_by_product_line": reports.sales_by_product_line,
    "sales_by_gender_marital": reports.sales_by_gender_marital,
    "top_products_by_revenue": reports.top_products_by_revenue,
    "top_customers_by_country": reports.top_customers_by_country,
    "running_sales_by_year": reports.running_sales_by_year,
    "sales_yoy_by_category": reports.sales_yoy_by_category,
    "shipping_lead_time": reports.shipping_lead_time,
    "customer_age_bands": reports.customer_age_bands,
    "sales_rollup_country_year": reports.sales_rollup_country_year,
    "order_size_distribution": reports.order_size_distribution,
    "sales_by_weekday": reports.sales_by_weekday,
    # customer analytics
    "customer_order_stats": reports.customer_order_stats,
    "monthly_new_customers": reports.monthly_new_customers,
    "cohort_retention": reports.cohort_retention,
    "new_vs_returning_sales": reports.new_vs_returning_sales,
    "repeat_purchase_rate": reports.repeat_purchase_rate,
    "customer_rfm_scores": reports.customer_rfm_scores,
    "revenue_pareto_customers": reports.revenue_pareto_customers,
    "median_order_value": reports.median_order_value,
    "customer_concentration": reports.customer_concentration,
    "customer_segments": reports.customer_segments,
    "monthly_sales_forecast": reports.monthly_sales_forecast,
    "product_recommendations": reports.product_recommendations,
    "customer_history": reports.customer_history,
    "customer_history_changes": reports.customer_history_changes,
    # product reports
    "product_version_counts": reports.product_version_counts,
    "products_with_several_current_versions": reports.products_with_several_current_versions,
    "product_versions_ending_before_start": reports.product_versions_ending_before_start,
    "product_cost_history": reports.product_cost_history,
    "product_pairs_same_order": reports.product_pairs_same_order,
    "price_outliers_by_product": reports.price_outliers_by_product,
    "fact_sales_as_of_version": reports.fact_sales_as_of_version,
    "products_never_sold": reports.products_never_sold,
    # data quality
    "orphan_sales_products": reports.orphan_sales_products,
    "orphan_sales_customers": reports.orphan_sales_customers,
    "customers_without_sales": reports.customers_without_sales,
    "duplicate_customer_ids": reports.duplicate_customer_ids,
    "duplicate_erp_ids": reports.duplicate_erp_ids,
    "erp_match_rates": reports.erp_match_rates,
    "gender_source_conflicts": reports.gender_source_conflicts,
    "inconsistent_sales_after_repair": reports.inconsistent_sales_after_repair,
    "invalid_sales_dates": reports.invalid_sales_dates,
    "revenue_reconciliation": reports.revenue_reconciliation,
    "silver_rejected_dates": reports.silver_rejected_dates,
    "unmapped_code_values": reports.unmapped_code_values,
    "raw_column_profile": reports.raw_column_profile,
    "ship_date_anomalies": reports.ship_date_anomalies,
    "late_entered_orders": reports.late_entered_orders,
    "duplicate_deliveries": reports.duplicate_deliveries,
    "rejects_by_reason": reports.rejects_by_reason,
    "late_arriving_lines": reports.late_arriving_lines,
    "gold_integrity_checks": loads.gold_integrity_checks,
    # sketches and sampling
    "approx_distinct_customers_by_month": reports.approx_distinct_customers_by_month,
    "approx_sales_amount_quantiles": reports.approx_sales_amount_quantiles,
    "approx_top_products": reports.approx_top_products,
    "sample_fact_sales": reports.sample_fact_sales,
    # loads
    "load_bronze_sales_csv": loads.load_bronze_sales_csv,
    "load_bronze_customers_csv": loads.load_bronze_customers_csv,
    "load_bronze_products_csv": loads.load_bronze_products_csv,
    "load_bronze_demographics_csv": loads.load_bronze_demographics_csv,
    "load_bronze_locations_csv": loads.load_bronze_locations_csv,
    "load_bronze_categories_csv": loads.load_bronze_categories_csv,
    "bronze_reject_lines": loads.bronze_reject_lines,
    "load_bronze": loads.load_bronze,
    "incremental_sales_load": loads.incremental_sales_load,
    "incremental_gold_refresh": loads.incremental_gold_refresh,
    "load_verified_deliveries": loads.load_verified_deliveries,
    # relations between tables
    "column_references": reports.column_references,
    "match_missed_customers": reports.match_missed_customers,
    "discover_keys_and_dependencies": reports.keys_and_dependencies,
    # changes
    "delivery_value_shifts": reports.delivery_value_shifts,
    "sales_change_drivers": reports.sales_change_drivers,
    "gross_margin_by_category": reports.gross_margin_by_category,
    "load_audit": loads.load_audit,
    "load_silver": loads.load_silver,
    "refresh_warehouse": loads.refresh_warehouse,
}
