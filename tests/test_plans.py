"""Physical plans: rows stay in the JVM, projections do not shuffle, and no step funnels table
rows into a single task."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from compare import data_root
from starloom.jobs import context
from starloom.jobs.catalog import JOBS
from starloom.plans import gold as G
from starloom.plans import marts as M
from starloom.sources.tables import BRONZE_SCHEMAS, LANDING_SCHEMA
from starloom.streaming import aggregates as A

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "MapInArrow")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def plans(spark):
    root = str(data_root() / "sf0.001")
    out = {}
    for name, job in JOBS.items():
        if name.startswith(("load_", "incremental_", "refresh_", "bronze_reject")):
            continue
        out[name] = plan_of(job(spark, root))
    context.forget(spark)
    return out


@pytest.mark.parametrize("table", ["crm_sales_details", "erp_cust_az12", "erp_loc_a101",
                                   "erp_px_cat_g1v2"])
def test_row_wise_silver_jobs_do_not_shuffle(spark, table):
    # A table read by fewer tasks than cores may be spread round-robin; nothing is keyed.
    silver = context.silver(spark, str(data_root() / "sf0.001"))
    plan = plan_of(silver.table(table))
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert all("RoundRobinPartitioning" in line for line in exchanges), exchanges


def test_newest_customer_records_limit_before_the_shuffle(spark):
    silver = context.silver(spark, str(data_root() / "sf0.001"))
    plan = plan_of(silver.crm_cust_info)
    assert "WindowGroupLimit" in plan and "Partial" in plan



def read_schemas(plan: str) -> list[str]:
    return [line.split("ReadSchema: ", 1)[1] for line in plan.splitlines() if "ReadSchema: " in line]


def test_narrow_reports_read_only_their_columns(plans):
    # Weekday sales need the order number, order date and the three amount columns (the amount
    # repair reads quantity and price); product, customer, ship and due columns stay unread.
    schemas = read_schemas(plans["sales_by_weekday"])
    sales = [s for s in schemas if "sls_order_dt" in s]
    assert sales
    for s in sales:
        for unused in ("sls_prd_key", "sls_cust_id", "sls_ship_dt", "sls_due_dt"):
            assert unused not in s, s


def test_customer_id_filter_reaches_the_scan(spark):
    silver = context.silver(spark, str(data_root() / "sf0.001"))
    plan = plan_of(silver.crm_cust_info)
    assert "PushedFilters: [IsNotNull(cst_id)]" in plan


def test_hot_keys_are_reduced_before_anti_joins(spark):
    root = str(data_root() / "sf0.001")
    for job in ("customers_without_sales", "products_never_sold"):
        plan = plan_of(JOBS[job](spark, root))
        assert re.search(r"LeftAnti.*?HashAggregate", plan, re.S), job


@pytest.mark.parametrize("name", ["orphan_sales_customers"])
def test_sales_lines_are_not_sorted_to_find_their_customer(spark, name):
    """One customer places a tenth of all sales: sorted, those lines would fill one task's memory."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for dimensions too large to broadcast
    try:
        plan = plan_of(JOBS[name](spark, str(data_root() / "sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        context.forget(spark)
    assert re.search(r"ShuffledHashJoin \[(sls_cust_id|cast\(sls_cust_id)", plan)
    assert not re.search(r"SortMergeJoin(\(skew=true\))? \[[^]]*sls_", plan)


def test_saved_fact_is_not_sorted_to_find_its_dimension_rows(spark):
    """As above, for the flat table over a saved star."""
    def rows(columns):
        return spark.range(9).select(*[F.col("id").alias(c) for c in columns])

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        flat = G.sales_flat(rows(G.FACT_COLUMNS), rows(G.DIM_CUSTOMERS_COLUMNS), rows(G.DIM_PRODUCTS_COLUMNS))
        plan = plan_of(flat)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("ShuffledHashJoin") >= 2 and "SortMergeJoin" not in plan


def test_lines_of_a_large_customer_are_spread_before_reports_group_them(spark):
    """The join by customer gathers them in one task, so the join by product comes after it."""
    def rows(columns):
        return spark.range(9).select(*[F.col("id").alias(c) for c in columns])

    sales = rows(BRONZE_SCHEMAS["crm_sales_details"].names)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(G.enriched_fact(sales, rows(G.DIM_PRODUCTS_COLUMNS), rows(G.DIM_CUSTOMERS_COLUMNS)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    last, first = re.findall(r"ShuffledHashJoin \[([^]]*)\]", plan)
    assert "sls_cust_id" in first and "sls_prd_key" in last


def test_saved_fact_sends_natural_keys_once(spark):
    """The saved fact keeps each line's natural keys; the joins already carry them, so no copies join in."""
    def rows(columns):
        return spark.range(9).select(*[F.col("id").alias(c) for c in columns])

    sales = rows([*BRONZE_SCHEMAS["crm_sales_details"].names, "delivery_id"])
    plan = plan_of(G.fact_with_sources(sales, rows(G.DIM_PRODUCTS_COLUMNS), rows(G.DIM_CUSTOMERS_COLUMNS)))
    result, joined = plan.split("Join", 1)
    for copy in ("sold_product", "sold_customer"):
        assert copy in result and copy not in joined


def test_margins_add_up_lines_before_they_look_up_costs(spark):
    def rows(columns):
        return spark.range(9).select(*[F.col("id").alias(c) for c in columns])

    fact = rows(G.FACT_COLUMNS).withColumn("order_date", F.lit("2024-01-01").cast("date"))
    plan = plan_of(M.gross_margin_by_category(fact, rows(G.DIM_PRODUCTS_COLUMNS)))
    assert re.search(r"Join.*?HashAggregate\(keys=\[[^]]*product_key", plan, re.S)


def test_daily_totals_remember_the_keys_of_all_lines_once(spark, tmp_path):
    stream = spark.readStream.schema(LANDING_SCHEMA).parquet(str(tmp_path))
    plan = A.daily_sales_totals(stream)._jdf.queryExecution().analyzed().toString()
    assert len(re.findall(r"Deduplicate \[delivery_id", plan)) == 1
    assert plan.count("Deduplicate [") == 2
