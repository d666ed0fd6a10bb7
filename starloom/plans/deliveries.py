"""Deliveries of the landing area: which delivered files repeat an earlier delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.prefix import prefix_scan
from ..sources.landing import FILES, data_lines, parsed_lines_sql, rejects_of


def delivery_contents(landing: DataFrame) -> DataFrame:
    """One row per delivery: file, content size and an order-free 128-bit content fingerprint.

    The content is the set of distinct (line_number, line) data lines.  The fingerprint sums two
    independent 64-bit hashes of the lines as exact decimals, so it is the same for equal
    contents whatever the row order, and is computed by partial aggregation.
    """
    lines = data_lines(landing).select("delivery_id", "line_number", "line")
    h1 = F.xxhash64(F.col("line_number"), F.col("line")).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("content"), F.col("line_number"), F.col("line")).cast("decimal(38,0)")
    stats = lines.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("data_lines"), F.sum(h1).alias("_h1"), F.sum(h2).alias("_h2")
    )
    deliveries = landing.groupBy("delivery_id").agg(F.max("file_name").alias("file_name"))
    zero = F.lit(0).cast("decimal(38,0)")
    return deliveries.join(stats, "delivery_id", "left").select(
        "delivery_id",
        "file_name",
        F.coalesce("data_lines", F.lit(0).cast("long")).alias("data_lines"),
        F.coalesce("_h1", zero).alias("_h1"),
        F.coalesce("_h2", zero).alias("_h2"),
    )


def duplicate_deliveries(landing: DataFrame) -> DataFrame:
    """Deliveries whose content equals an earlier (smaller id) delivery of the same file.

    Deliveries are grouped by file and fingerprint; each is paired with the smallest id of its
    group, and the pair is confirmed line by line (equal sizes and every line of the copy found
    in the original), so a fingerprint collision can never report a false copy.
    """
    contents = delivery_contents(landing)
    group = ["file_name", "data_lines", "_h1", "_h2"]
    originals = contents.groupBy(*group).agg(F.min("delivery_id").alias("original_id"))
    candidates = contents.join(originals, group).where(F.col("delivery_id") > F.col("original_id"))
    lines = data_lines(landing).select("delivery_id", "line_number", "line")
    copy_lines = lines.join(
        candidates.select("delivery_id", "original_id"), "delivery_id"
    )
    orig_lines = lines.select(
        F.col("delivery_id").alias("original_id"), "line_number", "line"
    )
    found = copy_lines.join(orig_lines, ["original_id", "line_number", "line"]).groupBy(
        "delivery_id"
    ).agg(F.count(F.lit(1)).alias("_found"))
    confirmed = candidates.join(found, "delivery_id", "left").where(
        F.coalesce(F.col("_found"), F.lit(0)) == F.col("data_lines")
    )
    return confirmed.select("delivery_id", "file_name", "original_id", "data_lines")


def rejects_by_reason(lines: DataFrame) -> DataFrame:
    """Per delivered file and reason: rejected data lines, deliveries affected and the share of
    the file's data lines rejected.

    ``lines`` are distinct data lines (see :func:`data_lines`); one pass classifies every line,
    and the per-file totals are a partial aggregation.
    """
    rejects = rejects_of(lines).groupBy("file_name", "reason").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("delivery_id").alias("deliveries"),
    )
    totals = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("_all"))
    return rejects.join(totals, "file_name").select(
        "file_name", "reason", "lines", "deliveries",
        (F.col("lines") / F.col("_all")).alias("share"),
    )


# A line counts as late when it arrived more than this many hours after a later line of its file.
LATE_AFTER_HOURS = 1


def late_arriving_lines(landing: DataFrame, hours: float = LATE_AFTER_HOURS) -> DataFrame:
    """Delivered lines that arrived more than ``hours`` after a later line of the same delivery.

    A file's lines are sent in order, so a line that turns up after lines that follow it was held
    back.  ``next_arrival`` is the earliest arrival among the delivery's later lines (by line
    number, header included, copies counted once).  It comes from one cluster-wide running
    minimum over the lines in descending (delivery, line) order of the pair (delivery id, arrival
    time), so a delivery with a huge share of all lines is still scanned by many tasks.
    """
    lines = landing.dropDuplicates(["delivery_id", "line_number"]).select(
        "delivery_id", "file_name", "line_number", "arrived_at",
        F.struct(F.col("delivery_id").alias("d"), F.col("arrived_at").alias("t")).alias("_v"),
    )
    order = [F.col("delivery_id").desc(), F.col("line_number").desc()]
    scanned = prefix_scan(lines, order, "_v", "_later", how="min")
    nxt = F.when(F.col("_later.d") == F.col("delivery_id"), F.col("_later.t"))
    late_by = F.timestamp_diff("MICROSECOND", F.col("next_arrival"), F.col("arrived_at"))
    return (
        scanned.withColumn("next_arrival", nxt)
        .where(late_by > F.lit(int(hours * 3_600_000_000)))
        .select(
            "delivery_id", "file_name", "line_number", "arrived_at", "next_arrival",
            (late_by / F.lit(3_600_000_000.0)).alias("hours_late"),
        )
    )


LATE_ARRIVING_LINES_SQL = """
WITH d AS (
    SELECT * FROM landing_lines
    QUALIFY row_number() OVER (PARTITION BY delivery_id, line_number ORDER BY arrived_at) = 1
),
n AS (
    SELECT *, min(arrived_at) OVER (PARTITION BY delivery_id ORDER BY line_number
                                    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_arrival
    FROM d
)
SELECT delivery_id, file_name, line_number, arrived_at, next_arrival,
       (epoch_us(arrived_at) - epoch_us(next_arrival)) / 3600000000.0 AS hours_late
FROM n WHERE epoch_us(arrived_at) - epoch_us(next_arrival) > 3600000000
"""

DUPLICATE_DELIVERIES_SQL = """
WITH c AS (
    SELECT DISTINCT delivery_id, line_number, line FROM landing_lines WHERE line_number > 1
),
sz AS (
    SELECT dl.delivery_id, dl.file_name, count(c.line_number) AS n
    FROM (SELECT delivery_id, max(file_name) AS file_name FROM landing_lines GROUP BY 1) AS dl
    LEFT JOIN c ON c.delivery_id = dl.delivery_id GROUP BY 1, 2
),
pairs AS (
    SELECT a.delivery_id, a.file_name, b.delivery_id AS other, a.n
    FROM sz a JOIN sz b ON a.file_name = b.file_name AND a.n = b.n AND b.delivery_id < a.delivery_id
    WHERE (SELECT count(*) FROM c x JOIN c y ON x.line_number = y.line_number AND x.line = y.line
           WHERE x.delivery_id = a.delivery_id AND y.delivery_id = b.delivery_id) = a.n
)
SELECT delivery_id, file_name, min(other) AS original_id, n AS data_lines
FROM pairs GROUP BY delivery_id, file_name, n
"""

REJECTS_BY_REASON_SQL = """
WITH p AS (
""" + "\nUNION ALL\n".join(
    f"SELECT delivery_id, file_name, reason FROM ({parsed_lines_sql(spec)}) AS x"
    for spec in FILES.values()
) + """
)
SELECT r.file_name, r.reason, r.lines, r.deliveries, CAST(r.lines AS DOUBLE) / t.n AS share
FROM (SELECT file_name, reason, count(*) AS lines, count(DISTINCT delivery_id) AS deliveries
      FROM p WHERE reason IS NOT NULL GROUP BY 1, 2) AS r
JOIN (SELECT file_name, count(*) AS n FROM p GROUP BY 1) AS t ON t.file_name = r.file_name
"""
