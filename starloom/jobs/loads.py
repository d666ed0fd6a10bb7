"""Load jobs over a folder of input tables, publishing into a warehouse in the shared folder.

The warehouse for an input folder lives at ``<spark.checkpoint.dir>/starloom/warehouse/<name>``
where ``<name>`` is derived from the input folder, so repeated runs replace that warehouse's
tables instead of accumulating copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import loads as LD
from ..plans import quality as Q
from ..plans import refresh as RF
from ..plans import verified as VF
from ..session import new_run_id, parse_as_of
from ..sources import landing as L
from ..sources.tables import BRONZE_TABLES, Bronze, read_table
from ..sources.warehouse import Warehouse
from . import context


def warehouse_for(spark: SparkSession, root: str) -> Warehouse:
    """The warehouse that jobs over input folder ``root`` publish into."""
    return context.warehouse(spark, root)


def _landing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landing_lines")


def _load_one(spark: SparkSession, root: str, table: str) -> DataFrame:
    wh = warehouse_for(spark, root)
    wh.create_layers()
    run_id = new_run_id()
    spec = L.FILES[table]
    lines = L.data_lines(_landing(spark, root).where(F.col("file_name") == spec.file_name))
    LD.load_bronze_file(wh, lines, table, run_id)
    return wh.read("bronze", table)


def load_bronze_customers_csv(spark: SparkSession, root: str) -> DataFrame:
    """Parse the delivered CRM customer files into the bronze customer table (rejects set aside)."""
    return _load_one(spark, root, "crm_cust_info")


def load_bronze_products_csv(spark: SparkSession, root: str) -> DataFrame:
    """Parse the delivered CRM product files into the bronze product table (rejects set aside)."""
    return _load_one(spark, root, "crm_prod_info")


def load_bronze_sales_csv(spark: SparkSession, root: str) -> DataFrame:
    """Parse the delivered sales files into the bronze sales table (rejects set aside)."""
    return _load_one(spark, root, "crm_sales_details")


def load_bronze_demographics_csv(spark: SparkSession, root: str) -> DataFrame:
    """Parse the delivered ERP demographics files into their bronze table (rejects set aside)."""
    return _load_one(spark, root, "erp_cust_az12")


def load_bronze_locations_csv(spark: SparkSession, root: str) -> DataFrame:
    """Parse the delivered ERP location files into their bronze table (rejects set aside)."""
    return _load_one(spark, root, "erp_loc_a101")


def load_bronze_categories_csv(spark: SparkSession, root: str) -> DataFrame:
    """Parse the delivered ERP category files into their bronze table (rejects set aside)."""
    return _load_one(spark, root, "erp_px_cat_g1v2")


def bronze_reject_lines(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine every delivered data line that breaks its file's rules, with the reason."""
    wh = warehouse_for(spark, root)
    wh.create_layers()
    run_id = new_run_id()
    lines = LD.stage_lines(wh, _landing(spark, root), run_id)
    wh.save(L.rejects_of(lines), "bronze", LD.REJECTS_TABLE, run_id)
    return wh.read("bronze", LD.REJECTS_TABLE)


def load_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Load all six delivered files into bronze; per file, data lines, rows loaded and rows rejected.
    """
    return LD.load_bronze(warehouse_for(spark, root), _landing(spark, root), new_run_id())


def load_silver(spark: SparkSession, root: str) -> DataFrame:
    """Clean and save all six silver tables in one run; rows written per table."""
    wh = warehouse_for(spark, root)
    run_id = new_run_id()
    LD.load_silver(wh, Bronze.read(spark, root), parse_as_of(None), run_id)
    return LD.silver_counts(wh, run_id)


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Run the bronze and silver loads once and return that run's audit rows.

    One row per table step of the six extracts in each layer; the reject table's step is in the
    log too but is not one of the extracts.
    """
    wh = warehouse_for(spark, root)
    run_id = new_run_id()
    as_of = parse_as_of(None)
    LD.load_bronze(wh, _landing(spark, root), run_id, as_of)
    LD.load_silver(wh, Bronze.read(spark, root), as_of, run_id)
    steps = wh.audit().where((F.col("run_id") == run_id) & F.col("table_name").isin(*BRONZE_TABLES))
    return steps.select("layer", "table_name", "rows_written", "status", "seconds", "error")


def refresh_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Refresh silver and the saved gold star from the bronze extracts; rows per published table."""
    wh = warehouse_for(spark, root)
    return LD.refresh_warehouse(wh, Bronze.read(spark, root), parse_as_of(None), new_run_id())


def incremental_sales_load(spark: SparkSession, root: str) -> DataFrame:
    """Append sales deliveries not loaded before, each exactly once, and return the bronze sales table.
    """
    wh = warehouse_for(spark, root)
    LD.incremental_sales_load(wh, _landing(spark, root), new_run_id())
    return LD.read_incremental(wh)


def incremental_gold_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Apply all delivered files to the saved gold star and return its flat table."""
    return RF.incremental_gold_refresh(
        warehouse_for(spark, root), Bronze.read(spark, root), _landing(spark, root), parse_as_of(None), new_run_id()
    )


def load_verified_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Load the files that arrived as their manifests say; per delivery, its status and rows loaded."""
    wh = Warehouse(spark, f"{warehouse_for(spark, root).root}/verified")
    manifests = read_table(spark, root, "delivery_manifests")
    return VF.load_verified_deliveries(wh, _landing(spark, root), manifests, new_run_id(), parse_as_of(None))


def gold_integrity_checks(spark: SparkSession, root: str) -> DataFrame:
    """Run the gold checks and append them to the warehouse's quality table."""
    star = context.star(spark, root)
    checks = Q.gold_integrity_checks(
        star.dim_customers, star.dim_products, star.fact_sales, star.silver.crm_sales_details
    )
    wh = warehouse_for(spark, root)
    run_id = new_run_id()
    from ..operators.prefix import materialize

    saved = materialize(checks, "checks")
    wh.append_quality(saved, "gold_integrity_checks", run_id, parse_as_of(None))
    return saved
