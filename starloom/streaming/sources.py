"""Streaming sources: the landing area read as a stream of delivered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.landing import FILES
from ..sources.tables import LANDING_SCHEMA

SALES_FILE = FILES["crm_sales_details"].file_name


def landing_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Delivered lines from Parquet files dropped into ``folder``, oldest files first.

    ``files_per_trigger`` bounds each micro-batch, so a backlog is worked off in steps of a
    known size instead of one huge batch.
    """
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def distinct_lines(stream: DataFrame) -> DataFrame:
    """Each (delivery_id, line_number) once: a line read twice is a copy and is dropped.

    The keys of all lines stay in the query's durable state.  A watermark would bound it, but also
    drop every line of a backfill or late upload without a trace.  On a cluster, use the RocksDB
    state store, which keeps state on disk.
    """
    return stream.dropDuplicates(["delivery_id", "line_number"])


def sales_lines(stream: DataFrame) -> DataFrame:
    """Data lines (not headers) of the delivered sales files, copies included."""
    return stream.where((F.col("file_name") == F.lit(SALES_FILE)) & (F.col("line_number") > 1))


def sales_data_lines(stream: DataFrame) -> DataFrame:
    """Distinct data lines (not headers) of the delivered sales files."""
    return distinct_lines(sales_lines(stream))
