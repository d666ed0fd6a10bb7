"""Edge rows for each cleansing rule and silver job, built here with their expected results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.plans import gold as G
from starloom.plans import silver as S
from starloom.sources.tables import BRONZE_SCHEMAS

AS_OF = dt.datetime(2025, 1, 1)
D = dt.date


def frame(spark, table, rows):
    return spark.createDataFrame(rows, BRONZE_SCHEMAS[table])


def test_customers_keep_newest_records_and_decode(spark):
    rows = [
        (1, "K1", "Old", "x", "S", "M", D(2020, 1, 1)),
        (1, "K1", " Ari ", "x", " m ", "f", D(2021, 1, 1)),
        (1, "K1", "Undated", "x", "S", "M", None),
        (2, "K2", "Bo", "x", "S", "M", D(2021, 1, 1)),
        (2, "K2", "Beau", "x", "X", "Male", D(2021, 1, 1)),
        (3, "K3", "Cy", "x", None, None, None),
        (None, "K4", "Dee", "x", "M", "F", D(2021, 1, 1)),
    ]
    out = S.silver_customers(frame(spark, "crm_cust_info", rows), AS_OF)
    got = sorted((r.cst_id, r.cst_firstname, r.cst_marital_status, r.cst_gndr) for r in out.collect())
    assert got == [
        (1, "Ari", "Married", "Female"),
        (2, "Beau", "N/A", "N/A"),
        (2, "Bo", "Single", "Male"),
        (3, "Cy", "N/A", "N/A"),
    ]
    assert {r.dwh_create_date for r in out.collect()} == {AS_OF}


def test_products_split_keys_and_close_versions(spark):
    ts = dt.datetime
    rows = [
        (1, "AA-BB-P-1", "n", 10, "M", ts(2019, 1, 1), None),
        (2, "AA-BB-P-1", "n", None, "r ", ts(2020, 3, 1, 5), None),
        (3, "CC-DD-P-1", "n", -5, "S", ts(2021, 1, 1), None),
        (4, "AA-BB-P-2", "n", 7, "T", ts(2020, 1, 1), None),
        (5, "AA-BB-P-2", "n", 8, "X", ts(2020, 1, 1), ts(1999, 1, 1)),
        (6, "AB", "n", 1, None, None, None),
    ]
    out = S.silver_products(frame(spark, "crm_prod_info", rows), AS_OF)
    got = {r.prd_id: (r.cat_id, r.prd_key, r.prd_cost, r.prd_line, r.prd_end_dt) for r in out.collect()}
    assert got == {
        1: ("AA_BB", "P-1", 10, "Mountain", D(2020, 2, 29)),
        2: ("AA_BB", "P-1", 0, "Road", None),
        3: ("CC_DD", "P-1", -5, "Other Sales", None),
        4: ("AA_BB", "P-2", 7, "Touring", D(2019, 12, 31)),
        5: ("AA_BB", "P-2", 8, "n/a", None),
        6: ("AB", "", 1, "n/a", None),
    }


AMOUNTS = [
    # sales, qty, price -> sales, price
    ((100, 2, 50), (100, 50)),
    ((None, 2, 50), (100, 50)),
    ((0, 2, 50), (100, 50)),
    ((-100, 2, 50), (100, 50)),
    ((90, 2, 50), (100, 50)),
    ((100, 2, -50), (100, 50)),
    ((7, 2, None), (7, 3)),
    ((90, 2, -50), (100, 45)),
    ((100, 2, 0), (0, 50)),
    ((None, 2, -50), (100, None)),
    ((-100, 2, None), (None, 50)),
    ((None, 2, None), (None, None)),
    ((100, 0, None), (100, None)),
    ((100, None, 50), (100, 50)),
    ((100, -2, 50), (-100, 50)),
    ((-7, -2, None), (None, -3)),
]


def test_sales_repair_reads_original_values(spark):
    rows = [("SO1", "P", 1, 20240229, 20240301, None, s, q, p) for (s, q, p), _ in AMOUNTS]
    out = S.silver_sales(frame(spark, "crm_sales_details", rows)).collect()
    assert [(r.sls_sales, r.sls_price) for r in out] == [want for _, want in AMOUNTS]


@pytest.mark.parametrize(
    "value, want",
    [
        (20240229, D(2024, 2, 29)),
        (0, None),
        (2023011, None),
        (202301011, None),
        (None, None),
        (20230230, None),
        (-2023011, None),
        (20231301, None),
    ],
)
def test_integer_dates(spark, value, want):
    rows = [("SO1", "P", 1, value, value, value, 1, 1, 1)]
    r = S.silver_sales(frame(spark, "crm_sales_details", rows)).first()
    assert (r.sls_order_dt, r.sls_ship_dt, r.sls_due_dt) == (want, want, want)


def test_demographics(spark):
    rows = [
        ("NASCU1", D(1925, 1, 1), "F"),
        ("nasCU2", D(1924, 12, 31), " m "),
        ("CU3", D(2025, 1, 1), "Female"),
        ("NAS", D(2025, 1, 2), "null"),
        ("NASCU5", None, " "),
        ("NASCU6 ", D(1990, 5, 5), "female "),
        (None, None, None),
    ]
    out = S.silver_demographics(frame(spark, "erp_cust_az12", rows), AS_OF).collect()
    assert [(r.cid, r.bdate, r.gen) for r in out] == [
        ("CU1", D(1925, 1, 1), "Male"),
        ("CU2", None, "Female"),
        (None, D(2025, 1, 1), "Female"),
        ("", None, "n/a"),
        ("CU5", None, "n/a"),
        ("CU6 ", D(1990, 5, 5), "female "),
        (None, None, None),
    ]


def test_locations(spark):
    rows = [("CU-1", "de"), ("C-U-2", " usa "), ("CU3", "US"), ("CU-4", ""), ("CU-5", "NULL"),
            ("CU-6", None), ("CU-7", " France "), (None, "   ")]
    out = S.silver_locations(frame(spark, "erp_loc_a101", rows), AS_OF).collect()
    assert [(r.cid, r.cntry) for r in out] == [
        ("CU1", "Germany"), ("CU2", "United States"), ("CU3", "United States"), ("CU4", "n/a"),
        ("CU5", "n/a"), ("CU6", None), ("CU7", " France "), (None, "n/a"),
    ]


def test_gender_prefers_crm_unless_unknown(spark):
    from starloom.functions.cleansing import prefer_source

    df = spark.createDataFrame(
        [("Female", "Male"), ("N/A", "Male"), ("N/A", None), ("n/a ", "Female"), (None, "Male")],
        "crm string, erp string",
    )
    got = [r[0] for r in df.select(prefer_source(F.col("crm"), F.col("erp"))).collect()]
    assert got == ["Female", "Male", "n/a", "Female", "Male"]


def test_fact_lookups_fold_keys_and_fan_out(spark):
    ts = dt.datetime
    customers = S.silver_customers(frame(spark, "crm_cust_info", [
        (1, "K1", "A", "x", "M", "M", D(2021, 1, 1)),
        (2, "K2", "Bo", "x", "S", "M", D(2021, 1, 1)),
        (2, "K2", "Beau", "x", "X", "Male", D(2021, 1, 1)),
        (3, "K3", "Cy", "x", None, None, None),
    ]), AS_OF)
    products = S.silver_products(frame(spark, "crm_prod_info", [
        (1, "AA-BB-P-1", "n", 10, "M", ts(2019, 1, 1), None),
        (2, "AA-BB-P-1", "n", None, "r ", ts(2020, 3, 1, 5), None),
        (3, "CC-DD-P-1", "n", -5, "S", ts(2021, 1, 1), None),
        (4, "AA-BB-P-2", "n", 7, "T", ts(2020, 1, 1), None),
        (5, "AA-BB-P-2", "n", 8, "X", ts(2020, 1, 1), None),
    ]), AS_OF)
    empty_d = S.silver_demographics(frame(spark, "erp_cust_az12", []), AS_OF)
    empty_l = S.silver_locations(frame(spark, "erp_loc_a101", []), AS_OF)
    empty_k = S.silver_categories(frame(spark, "erp_px_cat_g1v2", []), AS_OF)
    dim_c = G.dim_customers(customers, empty_d, empty_l)
    dim_p = G.dim_products(products, empty_k)
    assert sorted(r.customer_key for r in dim_c.collect()) == [1, 2, 3, 4]
    assert sorted(r.product_key for r in dim_p.collect()) == [1, 2, 3]
    sales = S.silver_sales(frame(spark, "crm_sales_details", [
        ("SO1", "P-2", 1, 20240101, None, None, 1, 1, 1),
        ("SO2", "p-2 ", 3, 20240101, None, None, 1, 1, 1),
        ("SO3", "P-9", 99, 20240101, None, None, 1, 1, 1),
        ("SO4", "P-2", 2, 20240101, None, None, 1, 1, 1),
        ("SO5", "P-1", 2, 20240101, None, None, 1, 1, 1),
        ("SO6", " P-2", 1, 20240101, None, None, 1, 1, 1),
    ]))
    fact = G.fact_sales(sales, dim_p, dim_c)
    by_order = {}
    for r in fact.collect():
        by_order.setdefault(r.order_number, []).append((r.product_key, r.customer_key))
    assert by_order["SO1"] == [(1, 1)]
    assert by_order["SO2"] == [(1, 4)]
    assert by_order["SO3"] == [(None, None)]
    assert sorted(by_order["SO4"]) == [(1, 2), (1, 3)]
    assert sorted(by_order["SO5"]) == [(2, 2), (2, 3), (3, 2), (3, 3)]
    assert by_order["SO6"] == [(None, 1)]
