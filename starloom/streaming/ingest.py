"""Continuous bronze load of delivered sales lines, and the orphan-customer alert stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources import landing as L
from ..operators.prefix import materialize
from ..plans.silver import SILVER_CUSTOMERS_SQL
from .sources import sales_data_lines

SALES = L.FILES["crm_sales_details"]
SILVER_CUSTOMERS_CTE = f"silver_customers AS ({SILVER_CUSTOMERS_SQL})"


def parsed_sales(stream: DataFrame) -> DataFrame:
    """Distinct sales data lines with typed fields and ``_reason`` (NULL when the line is valid)."""
    return L.parse_lines(sales_data_lines(stream), SALES)


def write_batch_once(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``path/_batch=<id>``, replacing an earlier attempt.

    A micro-batch that is replayed after a failure carries the same rows, so overwriting its own
    folder makes the write idempotent; readers of ``path`` see every committed batch once.
    """
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/_batch={batch_id}")


def start_sales_ingest(
    stream: DataFrame,
    table_path: str,
    rejects_path: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Parse streamed sales lines; append valid rows to the bronze table, invalid ones to rejects.

    Duplicate lines are dropped by the stateful de-duplication before parsing, and each
    micro-batch is written idempotently, so the bronze table ends up with each valid line exactly
    once however often the query is stopped and restarted.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch_once(L.valid_rows(batch, SALES), table_path, batch_id)
            write_batch_once(L.reject_rows(batch), rejects_path, batch_id)
        finally:
            batch.unpersist()

    writer = parsed_sales(stream).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


def read_ingested(spark, table_path: str) -> DataFrame:
    """The bronze sales rows written by :func:`start_sales_ingest`, in the table's column order."""
    cols = ["delivery_id", "line_number", *SALES.columns]
    return spark.read.schema(SALES.schema()).parquet(table_path).select(*cols)


def read_rejects(spark, rejects_path: str) -> DataFrame:
    """The invalid lines written by :func:`start_sales_ingest`, with their reasons."""
    schema = "delivery_id bigint, file_name string, line_number bigint, line string, reason string"
    return spark.read.schema(schema).parquet(rejects_path)


def orphan_customer_alerts(stream: DataFrame, customer_ids: DataFrame) -> DataFrame:
    """Valid streamed sales lines whose customer id is NULL or names no cleaned customer.

    ``customer_ids`` is a static DataFrame with a ``cst_id`` column.  Its distinct ids are
    written once to the shared folder when the query is defined, so micro-batches anti-join a
    saved table instead of re-running the plan that produced the ids; Spark broadcasts it only
    when its statistics show it is small.
    """
    valid = parsed_sales(stream).where(F.col("_reason").isNull())
    known = materialize(customer_ids.select(F.col("cst_id").alias("_cid")).distinct(), "known-customers")
    return valid.join(known, F.col("sls_cust_id") == F.col("_cid"), "left_anti").select(
        "delivery_id", "line_number", "sls_ord_num", "sls_cust_id", "arrived_at"
    )


def start_orphan_alerts(
    stream: DataFrame,
    customer_ids: DataFrame,
    alerts_path: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append alerts to a Parquet sink; its commit log keeps each alert exactly once."""
    writer = (
        orphan_customer_alerts(stream, customer_ids)
        .writeStream.format("parquet")
        .option("path", alerts_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, available_now, processing_time).start()


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


# DuckDB statements over the landing table stating what the ingest and alert streams hold once
# every line has been processed.
STREAM_SALES_INGEST_SQL = L.LOAD_BRONZE_SALES_CSV_SQL

STREAM_ORPHAN_CUSTOMER_ALERTS_SQL = f"""WITH {SILVER_CUSTOMERS_CTE},
v AS (
    SELECT delivery_id, line_number, v.sls_ord_num AS sls_ord_num, v.sls_cust_id AS sls_cust_id,
           arrived_at
    FROM ({L.parsed_lines_sql(SALES)}) AS p WHERE reason IS NULL
)
SELECT delivery_id, line_number, sls_ord_num, sls_cust_id, arrived_at FROM v
WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.cst_id = v.sls_cust_id)"""
