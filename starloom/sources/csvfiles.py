"""Bulk load of delivered CSV files into typed bronze rows and rejects.

The files are read as text, one row per line, and parsed by the same rules as the landing area
(:mod:`starloom.sources.landing`): one trailing carriage return dropped, a split on every comma,
fields bound by position, empty fields NULL, other text kept exactly.  The first line of each file
is its header and is skipped, whatever it holds.

A folder named ``delivery_id=<n>`` around the files supplies each row's delivery id.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .landing import FILES, parse_fields, split_fields


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` but for each file's first, with the file they came from.

    Only a line feed ends a line, so a carriage return before it stays part of the line, as
    delivered.  Files are split across tasks like any text input; ids rise along a task's lines, so
    the smallest id among those of a file's first part is its first line.  A missing folder has no lines.
    """
    try:
        lines = spark.read.option("lineSep", "\n").text(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "source_file string, line string")
    extra = ["delivery_id"] if "delivery_id" in lines.columns else []
    numbered = lines.select(
        *[F.col(c).cast("bigint").alias(c) for c in extra],
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("_id"),
    )
    first = numbered.where(F.col("_start") == 0).groupBy("source_file").agg(F.min("_id").alias("_id"))
    return numbered.join(first, ["source_file", "_id"], "left_anti").select(*extra, "source_file", "line")


def load_csv(spark: SparkSession, path: str, table: str) -> tuple[DataFrame, DataFrame]:
    """Typed rows and rejected lines of one table's delivered CSV files under ``path``.

    Returns ``(rows, rejects)``; ``rows`` has ``delivery_id`` (NULL without a delivery folder)
    and the table's columns in file order, ``rejects`` the raw line and reason of every data line
    that breaks the file's rules.
    """
    spec = FILES[table]
    lines = read_lines(spark, path)
    if "delivery_id" not in lines.columns:
        lines = lines.withColumn("delivery_id", F.lit(None).cast("bigint"))
    values, reason = parse_fields(split_fields(F.col("line")), spec)
    parsed = lines.select("delivery_id", "source_file", "line", *values, reason.alias("reason"))
    rows = parsed.where(F.col("reason").isNull()).select("delivery_id", *spec.columns)
    rejects = parsed.where(F.col("reason").isNotNull()).select(
        "delivery_id", "source_file", "line", "reason"
    )
    return rows, rejects
