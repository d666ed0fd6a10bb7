"""Prefix scans (running sum, maximum or minimum) over a globally sorted table.

A window with ``orderBy`` and no ``partitionBy`` runs in a single task.  Here the rows are
range-partitioned on the sort key and written once to the shared folder (fixing the partition
assignment), each partition scans its own rows, and the partition totals, one row per partition,
are scanned in turn and broadcast back as offsets.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import job_dir


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared folder and read it back (cuts lineage)."""
    path = job_dir(df.sparkSession, "scratch", f"{label}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def prefix_scan(
    df: DataFrame,
    order: list[Column],
    value: str | list[str],
    out: str | list[str],
    how: str = "sum",
    inclusive: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum, max or min (``how``) of ``value`` over rows before this one in ``order``.

    ``order`` must be a total order over the rows (callers scan distinct keys).  With
    ``inclusive`` the row itself is included.  An empty prefix gives 0 for a sum and NULL for a
    max or min.  ``value`` may be a struct, compared field by field: a running minimum of
    (group, x) over an order that visits groups one after another yields, when its group field
    equals the row's, the minimum of x over the row's own group only.  Several columns may be
    scanned at once by passing lists for ``value`` and ``out``; they share one sort.
    """
    values = [value] if isinstance(value, str) else list(value)
    outs = [out] if isinstance(out, str) else list(out)
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = materialize(
        df.repartitionByRange(partitions, *order).withColumn("_scan_part", F.spark_partition_id()),
        "prefix",
    )
    agg = {"sum": F.sum, "max": F.max, "min": F.min}[how]
    upto = Window.currentRow if inclusive else -1
    frame = Window.partitionBy("_scan_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, upto)
    earlier = Window.orderBy("_scan_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = staged.groupBy("_scan_part").agg(
        *[agg(v).alias(f"_scan_total{i}") for i, v in enumerate(values)]
    )
    offsets = totals.select(
        "_scan_part",
        *[agg(f"_scan_total{i}").over(earlier).alias(f"_scan_before{i}") for i in range(len(values))],
    )
    scanned = staged.select(
        "*", *[agg(v).over(frame).alias(f"_scan_within{i}") for i, v in enumerate(values)]
    ).join(F.broadcast(offsets), "_scan_part", "left")
    temp = ["_scan_part"]
    for i, o in enumerate(outs):
        before, within = F.col(f"_scan_before{i}"), F.col(f"_scan_within{i}")
        if how == "sum":
            combined = F.coalesce(before, F.lit(0)) + F.coalesce(within, F.lit(0))
        elif how == "max":
            combined = F.greatest(before, within)
        else:
            combined = F.least(before, within)
        scanned = scanned.withColumn(o, combined)
        temp += [f"_scan_before{i}", f"_scan_within{i}"]
    return scanned.drop(*temp)
