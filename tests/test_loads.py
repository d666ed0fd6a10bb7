"""Load jobs: reruns leave identical tables, failures keep the previous version and are audited."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import data_root
from starloom.plans import loads as LD
from starloom.session import new_run_id
from starloom.sources.tables import BRONZE_SCHEMAS, Bronze
from starloom.sources.warehouse import Warehouse

AS_OF = dt.datetime(2025, 1, 1)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def fresh_warehouse(spark) -> Warehouse:
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))


def test_silver_load_is_repeatable(spark):
    wh = fresh_warehouse(spark)
    bronze = Bronze.read(spark, str(data_root() / "sf0.001"))
    LD.load_silver(wh, bronze, AS_OF, new_run_id())
    first = {t: rows(wh.read("silver", t)) for t in BRONZE_SCHEMAS}
    LD.load_silver(wh, bronze, AS_OF, new_run_id())
    second = {t: rows(wh.read("silver", t)) for t in BRONZE_SCHEMAS}
    assert first == second
    for t in BRONZE_SCHEMAS:
        if t != "crm_cust_info":
            assert sum(first[t].values()) == bronze.table(t).count()


def test_saved_tables_are_compressed_with_zstd(spark):
    wh = fresh_warehouse(spark)
    wh.save(spark.range(9), "gold", "numbers", "run")
    files = wh.read("gold", "numbers").inputFiles()
    assert files and all(f.endswith(".zstd.parquet") for f in files)


def test_failed_step_keeps_previous_table_and_is_audited(spark):
    wh = fresh_warehouse(spark)
    good = Bronze.read(spark, str(data_root() / "sf0.001"))
    LD.load_silver(wh, good, AS_OF, "run-good")
    before = rows(wh.read("silver", "crm_sales_details"))
    # Quantity times price overflows a 32-bit integer, which ANSI mode turns into an error.
    overflow = spark.createDataFrame(
        [("SO1", "P", 1, 20240101, 20240102, 20240103, 1, 2_000_000_000, 2_000_000_000)],
        BRONZE_SCHEMAS["crm_sales_details"],
    )
    bad = Bronze(**{**{t: good.table(t) for t in BRONZE_SCHEMAS}, "crm_sales_details": overflow})
    with pytest.raises(Exception):
        LD.load_silver(wh, bad, AS_OF, "run-bad")
    assert rows(wh.read("silver", "crm_sales_details")) == before
    audit = wh.audit().where(F.col("run_id") == "run-bad").collect()
    failed = [a for a in audit if a.status == "failed"]
    assert [a.table_name for a in failed] == ["crm_sales_details"]
    assert failed[0].rows_written is None and failed[0].error


def test_bronze_load_counts_add_up(spark):
    wh = fresh_warehouse(spark)
    landing = spark.read.parquet(str(data_root() / "odd" / "landing_lines.parquet"))
    counts = LD.load_bronze(wh, landing, new_run_id()).collect()
    assert counts
    for c in counts:
        assert c.data_lines == c.rows_loaded + c.rows_rejected


def test_incremental_load_restarts_without_loss_or_repeats(spark):
    from starloom.sources import landing as L

    wh = fresh_warehouse(spark)
    landing = spark.read.parquet(str(data_root() / "sf0.001" / "landing_lines.parquet"))
    ids = sorted(r.delivery_id for r in landing.select("delivery_id").distinct().collect())
    first = landing.where(F.col("delivery_id").isin(ids[: len(ids) // 2]))
    LD.incremental_sales_load(wh, first, "run-1")
    LD.incremental_sales_load(wh, first, "run-2")  # a rerun over the same deliveries adds nothing
    LD.incremental_sales_load(wh, landing, "run-3")
    got = rows(LD.read_incremental(wh))
    spec = L.FILES["crm_sales_details"]
    want = rows(L.load_file(landing, spec).select("delivery_id", "line_number", *spec.columns))
    assert got == want


def test_load_audit_reports_each_table_step_once(spark):
    from starloom.jobs.catalog import JOBS
    from starloom.sources.tables import BRONZE_TABLES

    rows = JOBS["load_audit"](spark, str(data_root() / "sf0.001")).collect()
    assert sorted((r.layer, r.table_name) for r in rows) == sorted(
        (layer, t) for layer in ("bronze", "silver") for t in BRONZE_TABLES
    )
    for r in rows:
        assert r.status == "succeeded" and r.error is None and r.rows_written >= 0 and r.seconds >= 0


def test_lines_that_arrive_late_are_loaded(spark):
    from starloom.sources import landing as L

    wh = fresh_warehouse(spark)
    landing = spark.read.parquet(str(data_root() / "sf0.001" / "landing_lines.parquet"))
    LD.incremental_sales_load(wh, landing.where("line_number % 3 <> 0"), "run-1")
    LD.incremental_sales_load(wh, landing, "run-2")
    spec = L.FILES["crm_sales_details"]
    want = rows(L.load_file(landing, spec).select("delivery_id", "line_number", *spec.columns))
    assert rows(LD.read_incremental(wh)) == want
