"""Approximate reports stay within their stated error; sampling keeps rows whole."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from compare import data_root, duckdb_for
from starloom.jobs import context
from starloom.jobs.catalog import JOBS
from starloom.plans.silver import SILVER_CTES

ROOTS = ["sf0.01", "odd"]


@pytest.mark.parametrize("root_name", ROOTS)
def test_distinct_customers_within_five_percent(spark, root_name):
    root = str(data_root() / root_name)
    exact = dict(duckdb_for(root).execute(f"""WITH {SILVER_CTES}
        SELECT date_trunc('month', sls_order_dt)::DATE, count(DISTINCT sls_cust_id) FROM silver_sales
        WHERE sls_order_dt IS NOT NULL AND sls_cust_id IS NOT NULL GROUP BY 1""").fetchall())
    got = {r.order_month: r.estimated_customers for r in JOBS["approx_distinct_customers_by_month"](spark, root).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


@pytest.mark.parametrize("root_name", ROOTS)
def test_quantiles_within_rank_error(spark, root_name):
    root = str(data_root() / root_name)
    con = duckdb_for(root)
    values = {}
    for year, v in con.execute(f"""WITH {SILVER_CTES} SELECT year(sls_order_dt), sls_sales
            FROM silver_sales WHERE sls_order_dt IS NOT NULL AND sls_sales IS NOT NULL""").fetchall():
        values.setdefault(year, []).append(v)
    rows = JOBS["approx_sales_amount_quantiles"](spark, root).collect()
    assert {r.year for r in rows} == set(values)
    for r in rows:
        vs = sorted(values[r.year])
        n = len(vs)
        assert r.lines == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks, f"{got} is not a value of year {r.year}"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n


@pytest.mark.parametrize("root_name", ROOTS)
def test_heavy_hitters(spark, root_name):
    root = str(data_root() / root_name)
    counts = dict(duckdb_for(root).execute(f"""WITH {SILVER_CTES}
        SELECT upper(rtrim(sls_prd_key, ' ')), count(*) FROM silver_sales
        WHERE sls_prd_key IS NOT NULL GROUP BY 1""").fetchall())
    n = sum(counts.values())
    got = {r.product: r.estimated_lines for r in JOBS["approx_top_products"](spark, root).collect()}
    for p, c in counts.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.009 * n:
            assert p not in got
    for p, e in got.items():
        assert abs(e - counts[p]) <= 0.001 * n


def test_segments_assign_each_buyer_once_in_value_order(spark):
    root = str(data_root() / "sf0.01")
    seg = JOBS["customer_segments"](spark, root)
    rows = seg.collect()
    keys = [r.customer_key for r in rows]
    assert len(keys) == len(set(keys))
    buyers = JOBS["customer_rfm_scores"](spark, root).count()
    assert len(keys) == buyers
    by_segment = {}
    for r in rows:
        by_segment.setdefault(r.segment, []).append(r.monetary)
    assert set(by_segment) <= {1, 2, 3, 4}
    means = [sum(v) / len(v) for _, v in sorted(by_segment.items())]
    assert means == sorted(means, reverse=True)
    assert all(r.segment_size == len(by_segment[r.segment]) for r in rows)
    context.forget(spark)
