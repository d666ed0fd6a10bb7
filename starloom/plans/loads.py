"""Load jobs that move data between layers and publish tables.

* ``load_bronze``: the delivered CSV lines into six typed bronze tables plus a reject table.
* ``load_silver``: the six bronze tables into six cleaned silver tables.
* ``refresh_warehouse``: silver, then the gold dimensions and fact built from that silver set.
* ``build_from_files``: a folder of delivered CSV files through bronze and silver to gold.
* ``incremental_sales_load``: append each unseen sales delivery exactly once.

Every step runs through :meth:`Warehouse.run_step`, so each writes a complete new version,
publishes it only on success and leaves a log row either way.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import logging
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import int_date_fault
from ..operators.prefix import materialize
from ..sources import landing as L
from ..sources.csvfiles import load_csv
from ..sources.tables import BRONZE_TABLES, Bronze
from ..sources.warehouse import Warehouse
from . import gold as G
from .gold import GOLD_CTES
from .silver import SILVER_CTES, Silver

log = logging.getLogger(__name__)

REJECTS_TABLE = "load_rejects"
APPLIED_TABLE = "applied_deliveries"


def stage_lines(wh: Warehouse, landing: DataFrame, run_id: str) -> DataFrame:
    """Distinct data lines of the known files, written once for all six file loads of a run."""
    lines = L.data_lines(landing.where(F.col("file_name").isin(*L.FILES_BY_NAME)))
    path = f"{wh.root}/_staging/run={run_id}/lines"
    # Partitioned by file, so each of the six parses reads only its own file's lines.
    lines.write.mode("overwrite").partitionBy("file_name").parquet(path)
    return wh.spark.read.parquet(path)


def load_bronze_file(wh: Warehouse, lines: DataFrame, table: str, run_id: str,
                     as_of: dt.datetime | None = None) -> tuple[int, int]:
    """Parse one file's staged lines; publish its bronze table and its own reject table.

    Returns (rows loaded, rows rejected).
    """
    spec = L.FILES[table]
    parsed = L.parse_lines(lines, spec)
    loaded = wh.run_step(run_id, "bronze", table, as_of, L.valid_rows(parsed, spec))
    rejected = wh.run_step(run_id, "bronze", f"{table}_rejects", as_of, L.reject_rows(parsed))
    return loaded, rejected


def bronze_schemas() -> dict[str, T.StructType]:
    """Schemas of the bronze tables as loaded: delivery id, line number, then the file's fields."""
    return {table: L.FILES[table].schema() for table in BRONZE_TABLES}


def silver_schemas(spark, as_of: dt.datetime) -> dict[str, T.StructType]:
    """Schemas of the silver tables, from the cleaning plans over empty bronze tables."""
    from ..sources.tables import BRONZE_SCHEMAS

    empty = Bronze(**{t: spark.createDataFrame([], BRONZE_SCHEMAS[t]) for t in BRONZE_TABLES})
    return {name: df.schema for name, df in _silver_frames(empty, as_of).items()}


def load_bronze(wh: Warehouse, landing: DataFrame, run_id: str,
                as_of: dt.datetime | None = None) -> DataFrame:
    """Load all six delivered files; one row per file present with line, load and reject counts.

    The distinct data lines are staged once, partitioned by file; each bronze table is parsed
    from its own partition, and the rejects of all six files are written in one job.
    """
    wh.create_layers()
    wh.define_tables("bronze", bronze_schemas())
    lines = stage_lines(wh, landing, run_id)
    outputs = {
        table: L.valid_rows(L.parse_lines(lines, L.FILES[table]), L.FILES[table])
        for table in BRONZE_TABLES
    }
    outputs[REJECTS_TABLE] = L.rejects_of(lines)
    rows = wh.run_steps(run_id, "bronze", as_of, outputs)
    rejects = wh.spark.read.parquet(wh.version_path("bronze", REJECTS_TABLE, run_id)).groupBy(
        "file_name"
    ).agg(F.count(F.lit(1)).alias("rows_rejected"))
    present = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("data_lines"))
    counts = wh.spark.createDataFrame(
        [(L.FILES[t].file_name, rows[t]) for t in BRONZE_TABLES], "file_name string, rows_loaded bigint"
    )
    return (
        present.join(counts, "file_name")
        .join(rejects, "file_name", "left")
        .select(
            "file_name", "data_lines", "rows_loaded",
            F.coalesce("rows_rejected", F.lit(0).cast("long")).alias("rows_rejected"),
        )
    )


def _silver_frames(bronze: Bronze, as_of: dt.datetime) -> dict[str, DataFrame]:
    silver = Silver.build(bronze, as_of)
    return {name: silver.table(name) for name in BRONZE_TABLES}


def load_silver(wh: Warehouse, bronze: Bronze, as_of: dt.datetime, run_id: str) -> dict[str, str]:
    """Clean and publish the six silver tables; returns the path written for each table."""
    wh.create_layers()
    wh.define_tables("silver", silver_schemas(wh.spark, as_of))
    invalid = Observation(f"invalid_dates_{run_id}".replace("-", "_").replace(".", "_"))
    observed = dataclasses.replace(
        bronze, crm_sales_details=bronze.crm_sales_details.observe(invalid, invalid_date_count())
    )
    frames = _silver_frames(observed, as_of)
    wh.run_steps(run_id, "silver", as_of, frames)
    count = invalid.get.get("n") or 0
    if count:
        log.warning("run %s: %d sales date values are eight characters but name no real day",
                    run_id, count)
    return {name: wh.version_path("silver", name, run_id) for name in frames}


def invalid_date_count() -> Column:
    """Aggregate counting eight-character sales dates that name no real day, over all three."""
    faults = [F.when(int_date_fault(F.col(c)) == "not_a_date", 1).otherwise(0)
              for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")]
    return F.sum(faults[0] + faults[1] + faults[2]).alias("n")


def silver_counts(wh: Warehouse, run_id: str) -> DataFrame:
    """Rows written per silver table in one run, from the load log."""
    audit = wh.audit().where((F.col("run_id") == run_id) & (F.col("layer") == "silver"))
    return audit.select("table_name", "rows_written")


def refresh_warehouse(wh: Warehouse, bronze: Bronze, as_of: dt.datetime, run_id: str) -> DataFrame:
    """Silver, then gold dimensions and fact from exactly that silver set; one row per table.

    Gold is built from the versions this run wrote (not whatever is current), so it always
    matches one consistent silver set; a rerun with the same run id rewrites the same versions.
    """
    paths = load_silver(wh, bronze, as_of, run_id)
    spark = wh.spark
    silver = Silver(**{name: spark.read.parquet(path) for name, path in paths.items()})
    customers = G.dim_customers(silver.crm_cust_info, silver.erp_cust_az12, silver.erp_loc_a101)
    products = G.dim_products(silver.crm_prod_info, silver.erp_px_cat_g1v2)

    def fact() -> DataFrame:
        saved_c = spark.read.parquet(wh.version_path("gold", "dim_customers", run_id))
        saved_p = spark.read.parquet(wh.version_path("gold", "dim_products", run_id))
        lines = silver.crm_sales_details.withColumn("delivery_id", F.lit(None).cast("bigint"))
        return G.fact_with_sources(lines, saved_p, saved_c)

    # The fact's keys only fit these dimensions, so all become current together.  No delivery has been
    # applied to a new star.
    applied = spark.createDataFrame([], LOADED_SCHEMA)
    gold = {"dim_customers": customers, "dim_products": products, APPLIED_TABLE: applied, "fact_sales": fact}
    wh.run_steps(run_id, "gold", as_of, gold, as_one=True)
    for name in ("dim_customers", "dim_products", "fact_sales"):
        spark.read.parquet(wh.version_path("gold", name, run_id)).createOrReplaceTempView(name)
    steps = wh.audit().where((F.col("run_id") == run_id) & F.col("layer").isin("silver", "gold"))
    return steps.where(F.col("table_name") != APPLIED_TABLE).select(
        "layer", "table_name", F.col("rows_written").alias("rows")
    )


def load_bronze_files(wh: Warehouse, folder: str, as_of: dt.datetime, run_id: str) -> Bronze:
    """Load the delivered CSV files under ``folder`` into bronze; returns the tables as written.

    The files of a table lie in ``table=<name>``, directly or in folders ``delivery_id=<n>``.  A table
    without files is loaded empty.  Rejected lines of all files go to one reject table.  Lines of files
    read in parallel have no number, so ``line_number`` is NULL.  If a file fails, all bronze tables keep
    their previous versions.
    """
    wh.create_layers()
    wh.define_tables("bronze", bronze_schemas())
    number = F.lit(None).cast("bigint").alias("line_number")
    outputs, rejects = {}, []
    for table in BRONZE_TABLES:
        spec = L.FILES[table]
        rows, rejected = load_csv(wh.spark, f"{folder.rstrip('/')}/table={table}", table)
        outputs[table] = rows.select("delivery_id", number, *spec.columns)
        rejects.append(rejected.select("delivery_id", F.lit(spec.file_name).alias("file_name"), number, "line", "reason"))
    outputs[REJECTS_TABLE] = reduce(DataFrame.unionByName, rejects)
    wh.run_steps(run_id, "bronze", as_of, outputs, as_one=True)
    written = {t: wh.spark.read.parquet(wh.version_path("bronze", t, run_id)) for t in BRONZE_TABLES}
    return Bronze(**{t: rows.select(*L.FILES[t].columns) for t, rows in written.items()})


def build_from_files(wh: Warehouse, folder: str, run_id: str, as_of: dt.datetime | None = None,
                     reset: bool = False) -> DataFrame:
    """Take a folder of delivered CSV files to the saved gold star; returns its flat sales table.

    See :func:`load_bronze_files` for the folder.  ``as_of`` is the load time, by default the current
    time in UTC.  ``reset`` first withdraws all that was loaded before.
    """
    as_of = as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if reset:
        wh.create_layers(reset=True)
    refresh_warehouse(wh, load_bronze_files(wh, folder, as_of, run_id), as_of, run_id)
    star = {t: wh.spark.read.parquet(wh.version_path("gold", t, run_id)) for t in ("fact_sales", "dim_customers", "dim_products")}
    return G.sales_flat(star["fact_sales"], star["dim_customers"], star["dim_products"])


LOADED_TABLE = "loaded_deliveries"
LOADED_SCHEMA = "file_name string, delivery_id bigint, lines bigint"
PART_LINES = 1_000_000


def loaded_deliveries(wh: Warehouse) -> DataFrame:
    """Deliveries in bronze, with the number of distinct lines that were loaded of each."""
    path = wh.current_path("bronze", LOADED_TABLE)
    return wh.spark.read.parquet(path) if path else wh.spark.createDataFrame([], LOADED_SCHEMA)


def _delivered_path(wh: Warehouse, table: str) -> str:
    return f"{wh.root}/bronze/deliveries/{table}"


def load_deliveries(wh: Warehouse, landing: DataFrame, run_id: str, tables: tuple[str, ...] = BRONZE_TABLES,
                    as_of: dt.datetime | None = None) -> DataFrame:
    """Load the deliveries of ``tables`` that are new or have grown since; returns those loaded.

    Bronze is partitioned by delivery, and a delivery is always written whole, replacing what was
    loaded of it before.  A delivery spreads over tasks in proportion to its size.  Last, the list of
    loaded deliveries is published: lines that arrive late change a delivery's number of lines, and it
    is loaded again.  A run that stops part-way publishes no list, so a restart loads its deliveries
    once more, with the same result.
    """
    names = [L.FILES[t].file_name for t in tables]
    lines = landing.where(F.col("file_name").isin(names))
    counts = lines.groupBy("file_name", "delivery_id").agg(F.count_distinct("line_number").alias("lines"))
    loaded = loaded_deliveries(wh)
    done = materialize(counts.join(loaded, ["file_name", "delivery_id", "lines"], "left_anti"), "deliveries")
    if done.isEmpty():
        return done
    parts = (F.lit(1) + F.col("lines") / PART_LINES).cast("int")
    new = L.data_lines(lines.join(done.select("file_name", "delivery_id", parts.alias("_parts")), ["file_name", "delivery_id"]))
    staged = f"{wh.root}/_staging/run={run_id}/deliveries"
    spread = new.repartition("file_name", "delivery_id", F.col("line_number") % F.col("_parts")).drop("_parts")
    spread.write.mode("overwrite").partitionBy("file_name").parquet(staged)
    staged_lines = wh.spark.read.schema(new.drop("_parts").schema).parquet(staged)
    outputs = {t: L.valid_rows(L.parse_lines(staged_lines, L.FILES[t]), L.FILES[t]) for t in tables}
    outputs["rejects"] = L.rejects_of(staged_lines)
    for table, rows in outputs.items():
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("delivery_id").parquet(_delivered_path(wh, table))
    kept = loaded.join(done, ["file_name", "delivery_id"], "left_anti")
    wh.run_step(run_id, "bronze", LOADED_TABLE, as_of, kept.unionByName(done).coalesce(1))
    return done


def delivered_rows(wh: Warehouse, table: str, loaded: DataFrame) -> DataFrame:
    """A bronze table's rows from the ``loaded`` deliveries: delivery id, line number and the file's columns."""
    spec = L.FILES[table]
    own = loaded.where(F.col("file_name") == spec.file_name).select("delivery_id")
    try:
        rows = wh.spark.read.schema(spec.schema()).parquet(_delivered_path(wh, table))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = wh.spark.createDataFrame([], spec.schema())
    return rows.join(own, "delivery_id", "left_semi").select("delivery_id", "line_number", *spec.columns)


def incremental_sales_load(wh: Warehouse, landing: DataFrame, run_id: str) -> DataFrame:
    """Load the sales deliveries that are new or have grown since, and return those loaded."""
    return load_deliveries(wh, landing, run_id, ("crm_sales_details",))


def read_incremental(wh: Warehouse) -> DataFrame:
    """The bronze sales rows of all loaded deliveries, in table column order."""
    return delivered_rows(wh, "crm_sales_details", loaded_deliveries(wh))


_SILVER_TABLES_SQL = [
    ("crm_cust_info", "silver_customers"), ("crm_prod_info", "silver_products"),
    ("crm_sales_details", "silver_sales"), ("erp_cust_az12", "silver_demographics"),
    ("erp_loc_a101", "silver_locations"), ("erp_px_cat_g1v2", "silver_categories"),
]

# DuckDB statements over the bronze tables stating the row counts the loads report.
LOAD_SILVER_SQL = f"WITH {SILVER_CTES}\n" + "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, count(*) AS rows_written FROM {cte}"
    for table, cte in _SILVER_TABLES_SQL
)

REFRESH_WAREHOUSE_SQL = f"WITH {GOLD_CTES}\n" + "\nUNION ALL\n".join(
    [f"SELECT 'silver' AS layer, '{table}' AS table_name, count(*) AS rows FROM {cte}"
     for table, cte in _SILVER_TABLES_SQL]
    + [f"SELECT 'gold', '{name}', count(*) FROM {name}"
       for name in ("dim_customers", "dim_products", "fact_sales")]
)
