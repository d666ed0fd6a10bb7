"""Loads only those delivered files that arrived as their sender's manifest says."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import BRONZE_TABLES
from ..sources.warehouse import Warehouse
from .loads import delivered_rows, load_deliveries, loaded_deliveries

STATUS_TABLE = "delivery_status"
HELD_BACK_TABLE = "held_back_lines"


def delivery_status(landing: DataFrame, manifests: DataFrame) -> DataFrame:
    """Compare each delivery with its manifest; lines and manifests that were read twice count once.

    ``status`` is the first that holds: ``no_manifest``; ``not_arrived``, without any line;
    ``incomplete``, with fewer lines than sent; ``altered``, with more lines or another checksum; or
    ``complete``.  The checksum adds up the CRC-32 of all lines, so it does not depend on their order.
    """
    lines = landing.dropDuplicates(["delivery_id", "line_number"])
    received = lines.groupBy("delivery_id").agg(
        F.max("file_name").alias("_file"), F.count("*").alias("_lines"), F.sum(F.crc32("line")).alias("_checksum")
    )
    sent = manifests.dropDuplicates(["delivery_id"]).select("delivery_id", "file_name", F.col("lines").alias("expected_lines"), "checksum")
    received_lines = F.coalesce("_lines", F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("expected_lines").isNull(), "no_manifest")
        .when(received_lines == 0, "not_arrived")
        .when(received_lines < F.col("expected_lines"), "incomplete")
        .when((received_lines > F.col("expected_lines")) | ~F.col("_checksum").eqNullSafe(F.col("checksum")), "altered")
        .otherwise("complete")
    )
    return received.join(sent, "delivery_id", "full").select(
        "delivery_id", F.coalesce("_file", "file_name").alias("file_name"), "expected_lines", received_lines.alias("received_lines"), status.alias("status")
    )


def verified_rows(wh: Warehouse, table: str) -> DataFrame:
    """A bronze table's rows from complete deliveries."""
    complete = wh.read("bronze", STATUS_TABLE).where("status = 'complete'")
    return delivered_rows(wh, table, loaded_deliveries(wh).join(complete, "delivery_id", "left_semi"))


def load_verified_deliveries(wh: Warehouse, landing: DataFrame, manifests: DataFrame, run_id: str,
                             as_of: dt.datetime | None = None) -> DataFrame:
    """Load the complete deliveries into bronze and hold the others back; returns all with their status.

    Lines of other deliveries are kept in ``bronze.held_back_lines`` with the reason.  When the missing
    lines or the manifest arrive, the next run loads the delivery and takes its lines from that table.
    A loaded delivery that no longer fits its manifest is held back again (see :func:`verified_rows`).
    """
    wh.run_step(run_id, "bronze", STATUS_TABLE, as_of, delivery_status(landing, manifests))
    status = wh.read("bronze", STATUS_TABLE)
    complete = status.where("status = 'complete'").select("delivery_id")
    load_deliveries(wh, landing.join(complete, "delivery_id", "left_semi"), run_id, as_of=as_of)
    held = landing.dropDuplicates(["delivery_id", "line_number"]).join(status.where("status <> 'complete'").select("delivery_id", "status"), "delivery_id")
    wh.run_step(run_id, "bronze", HELD_BACK_TABLE, as_of, held)
    rows = reduce(DataFrame.unionByName, [verified_rows(wh, t).select("delivery_id") for t in BRONZE_TABLES])
    loaded = rows.groupBy("delivery_id").agg(F.count("*").alias("rows_loaded"))
    return status.join(loaded, "delivery_id", "left").withColumn("rows_loaded", F.coalesce("rows_loaded", F.lit(0)).cast("bigint"))
