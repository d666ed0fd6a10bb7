"""Running aggregates over the landing stream, kept in the query's durable state store.

* :func:`daily_sales_totals` - per cleaned order date: lines, distinct orders, quantity, amount.
* :func:`delivery_monitor` - per delivery: file, lines, rejects, arrival window, header check.
* :func:`start_weekly_sales` - per order week, closed by a watermark; late lines are set aside.

Distinct counts are not a streaming aggregate, so they are built from a de-duplicated branch:
the first sighting of each (group, value) pair contributes 1, which the state store remembers,
and the plain branch contributes the sums; both are summed per group in one aggregation.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.silver import SILVER_SALES_SQL, silver_sales
from ..sources import landing as L
from .ingest import SALES, _trigger, parsed_sales, write_batch_once
from .sources import distinct_lines, sales_lines

DAILY_COLUMNS = ["order_date", "lines", "orders", "quantity", "sales_amount"]


def cleaned_sales(stream: DataFrame) -> DataFrame:
    """Valid streamed sales lines, once each, cleaned by the silver sales rules."""
    return _cleaned(parsed_sales(stream))


def _cleaned(parsed: DataFrame) -> DataFrame:
    valid = parsed.where(F.col("_reason").isNull()).select(
        "delivery_id", "line_number", "arrived_at", *SALES.columns
    )
    cleaned = silver_sales(valid, keep=("delivery_id", "line_number", "arrived_at"))
    return cleaned.withColumnRenamed("sls_order_dt", "order_date")


def daily_sales_totals(stream: DataFrame) -> DataFrame:
    """Running totals per cleaned order date (NULL a date of its own).

    Copies of a line name the same order, so orders are told apart without remembering all lines again.
    """
    rows = cleaned_sales(stream)
    plain = rows.select(
        "order_date",
        F.lit(1).alias("_line"),
        F.lit(0).alias("_order"),
        F.col("sls_quantity").cast("long").alias("_qty"),
        F.col("sls_sales").cast("long").alias("_sales"),
    )
    first_of_order = (
        _cleaned(L.parse_lines(sales_lines(stream), SALES))
        .where(F.col("sls_ord_num").isNotNull())
        .dropDuplicates(["order_date", "sls_ord_num"])
        .select(
            "order_date",
            F.lit(0).alias("_line"),
            F.lit(1).alias("_order"),
            F.lit(None).cast("long").alias("_qty"),
            F.lit(None).cast("long").alias("_sales"),
        )
    )
    return (
        plain.unionByName(first_of_order)
        .groupBy("order_date")
        .agg(
            F.sum("_line").cast("long").alias("lines"),
            F.sum("_order").cast("long").alias("orders"),
            F.sum("_qty").cast("long").alias("quantity"),
            F.sum("_sales").cast("long").alias("sales_amount"),
        )
    )


MONITOR_COLUMNS = [
    "delivery_id", "file_name", "lines", "rejected", "first_arrival", "last_arrival", "header_ok",
]


def delivery_monitor(stream: DataFrame) -> DataFrame:
    """Per delivery: file name, distinct lines, rejected data lines, arrival window, header check.

    Copies of a line are identical, so the arrival window over distinct lines equals the window
    over all rows.
    """
    lines = distinct_lines(stream)
    is_data = F.col("line_number") > 1
    rejected = is_data & L.reject_reason(F.col("line"), F.col("file_name")).isNotNull()
    header = (F.col("line_number") == 1) & L.header_ok(F.col("line"), F.col("file_name"))
    return lines.groupBy("delivery_id").agg(
        F.max("file_name").alias("file_name"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(rejected, 1)).alias("rejected"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
        F.coalesce(F.max(header), F.lit(False)).alias("header_ok"),
    )


def start_complete_table(
    aggregate: DataFrame,
    result_path: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep ``result_path`` equal to the aggregate's current full result.

    Each micro-batch's complete result is written as a new version folder and then named in a
    pointer file, so readers see the old or the new table, and a replayed batch rewrites its own
    version.  The result is one row per group (dates or deliveries), so it stays small.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{result_path.rstrip('/')}/version={batch_id}")
        spark = batch.sparkSession
        spark.createDataFrame([(int(batch_id),)], "version long").write.mode("overwrite").json(
            f"{result_path.rstrip('/')}/_current"
        )

    writer = (
        aggregate.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, processing_time).start()


def read_complete_table(spark, result_path: str) -> DataFrame:
    """The newest complete result written by :func:`start_complete_table`."""
    root = result_path.rstrip("/")
    version = spark.read.json(f"{root}/_current").first()["version"]
    return spark.read.parquet(f"{root}/version={version}")


WEEKLY_COLUMNS = [
    "week_start", "week_end", "lines", "quantity", "sales_amount", "late_lines", "future_lines", "closed",
]
WEEKLY_DELAY_DAYS = 1826
OPEN_WEEKS = "week_start date, lines bigint, quantity bigint, sales_amount bigint, latest_order date"
SET_ASIDE = (
    "delivery_id bigint, line_number bigint, arrived_at timestamp_ntz, week_start date, order_date date, "
    "quantity bigint, sales_amount bigint, reason string"
)


def start_weekly_sales(
    stream: DataFrame,
    result_path: str,
    checkpoint: str,
    delay_days: int = WEEKLY_DELAY_DAYS,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Add up sales per ISO week (Monday to Sunday) of the cleaned order date, and close old weeks.

    The watermark is the greatest order date seen minus ``delay_days``.  A week that ends before it
    is written to ``closed`` once and never changes.  Lines of a closed week that arrive later go
    to ``set_aside``, as do lines ordered after they arrived, which would push the watermark past
    weeks still to come.  Every line with a usable order date is thus in exactly one place.

    Orders are delivered up to six years after their date, nineteen in twenty within about five,
    which is the default delay: a longer one would hardly ever close a week.

    Each micro-batch writes its own folders, the weeks still open last, so a replayed batch
    replaces its earlier attempt.  Spark's own watermark would drop late lines without a trace.
    """
    if delay_days < 0:
        raise ValueError("delay_days must not be negative")
    root = result_path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id:
            before = spark.read.schema(OPEN_WEEKS).parquet(f"{root}/open/_batch={batch_id - 1}")
        else:
            before = spark.createDataFrame([], OPEN_WEEKS)
        reason = F.when(F.col("order_date") > F.to_date("arrived_at"), "future").when(
            _ends_before("week_start", _watermark(before, delay_days)), "late"
        )
        lines = batch.withColumn("reason", reason).persist()
        try:
            write_batch_once(lines.where(F.col("reason").isNotNull()), f"{root}/set_aside", batch_id)
            in_time = lines.where(F.col("reason").isNull()).select(
                "week_start", F.lit(1).alias("lines"), "quantity", "sales_amount",
                F.col("order_date").alias("latest_order"),
            )
            weeks = before.unionByName(in_time).groupBy("week_start").agg(
                *(F.sum(c).alias(c) for c in ("lines", "quantity", "sales_amount")),
                F.max("latest_order").alias("latest_order"),
            ).persist()
            try:
                ended = _ends_before("week_start", _watermark(weeks, delay_days))
                write_batch_once(weeks.where(ended), f"{root}/closed", batch_id)
                write_batch_once(weeks.where(~ended), f"{root}/open", batch_id)
            finally:
                weeks.unpersist()
        finally:
            lines.unpersist()

    dated = cleaned_sales(stream).where(F.col("order_date").isNotNull()).select(
        "delivery_id", "line_number", "arrived_at",
        F.trunc("order_date", "week").alias("week_start"), "order_date",
        F.col("sls_quantity").cast("long").alias("quantity"),
        F.col("sls_sales").cast("long").alias("sales_amount"),
    )
    writer = dated.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


def _watermark(weeks: DataFrame, delay_days: int) -> date | None:
    """The greatest order date of ``weeks`` minus the delay; its own week is always still open."""
    return weeks.agg(F.date_sub(F.max("latest_order"), delay_days)).first()[0]


def _ends_before(week_start: str, watermark: date | None) -> Column:
    """Whether the week's Sunday lies before the watermark; no week does while there is none."""
    if watermark is None:
        return F.lit(False)
    return F.date_add(week_start, 6) < F.lit(watermark)


def read_weekly_sales(spark: SparkSession, result_path: str) -> DataFrame:
    """All dated sales lines per order week, from what :func:`start_weekly_sales` wrote.

    ``late_lines`` of them came after their week was closed and ``future_lines`` were ordered after
    they arrived; the others make up the week's own figures.
    """
    root = result_path.rstrip("/")
    of_batch = ", _batch bigint"
    weeks_open = spark.read.schema(OPEN_WEEKS + of_batch).parquet(f"{root}/open")
    newest = weeks_open.agg(F.max("_batch")).first()[0]
    none = F.lit(0).cast("long")
    figures = ["week_start", "lines", "quantity", "sales_amount"]

    def weeks(df: DataFrame, closed: bool) -> DataFrame:
        return df.select(*figures, none.alias("late_lines"), none.alias("future_lines"), F.lit(closed).alias("closed"))

    closed = spark.read.schema(OPEN_WEEKS + of_batch).parquet(f"{root}/closed").where(F.col("_batch") <= newest)
    late = F.col("reason") == "late"
    set_aside = read_set_aside(spark, root).where(F.col("_batch") <= newest).select(
        "week_start", F.lit(1).cast("long").alias("lines"), "quantity", "sales_amount",
        late.cast("long").alias("late_lines"), (~late).cast("long").alias("future_lines"), late.alias("closed"),
    )
    return (
        weeks(closed, True)
        .unionByName(weeks(weeks_open.where(F.col("_batch") == newest), False))
        .unionByName(set_aside)
        .groupBy("week_start")
        .agg(
            *(F.sum(c).alias(c) for c in (*figures[1:], "late_lines", "future_lines")),
            F.max("closed").alias("closed"),
        )
        .withColumn("week_end", F.date_add("week_start", 6))
        .select(*WEEKLY_COLUMNS)
    )


def read_set_aside(spark: SparkSession, result_path: str) -> DataFrame:
    """The late and future-dated lines that :func:`start_weekly_sales` set aside, with the reason."""
    return spark.read.schema(SET_ASIDE + ", _batch bigint").parquet(f"{result_path.rstrip('/')}/set_aside")


# DuckDB statements over the landing table stating what the running aggregates hold once every
# line has been processed.
_HEADERS_SQL = " ".join(f"WHEN '{spec.file_name}' THEN '{spec.header}'" for spec in L.FILES.values())

STREAM_DAILY_SALES_SQL = f"""WITH crm_sales_details AS (
    SELECT {", ".join(SALES.columns)} FROM ({L.LOAD_BRONZE_SALES_CSV_SQL}) AS loaded
),
silver_sales AS ({SILVER_SALES_SQL})
SELECT sls_order_dt AS order_date, count(*) AS lines, count(DISTINCT sls_ord_num) AS orders,
       CAST(sum(sls_quantity) AS BIGINT) AS quantity, CAST(sum(sls_sales) AS BIGINT) AS sales_amount
FROM silver_sales GROUP BY sls_order_dt"""

STREAM_DELIVERY_MONITOR_SQL = f"""WITH d AS (
    SELECT * FROM landing_lines
    QUALIFY row_number() OVER (PARTITION BY delivery_id, line_number ORDER BY arrived_at) = 1
),
rej AS (SELECT delivery_id, count(*) AS n FROM ({L.BRONZE_REJECT_LINES_SQL}) AS r GROUP BY 1),
arrivals AS (
    SELECT delivery_id, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
    FROM landing_lines GROUP BY 1
),
per AS (
    SELECT delivery_id, max(file_name) AS file_name, count(*) AS lines,
           coalesce(bool_or(line_number = 1 AND
               regexp_replace(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1)
                                   ELSE line END, '^' || chr(65279), '')
               = CASE file_name {_HEADERS_SQL} END), false) AS header_ok
    FROM d GROUP BY delivery_id
)
SELECT per.delivery_id, per.file_name, per.lines, coalesce(rej.n, 0) AS rejected,
       arrivals.first_arrival, arrivals.last_arrival, per.header_ok
FROM per JOIN arrivals ON arrivals.delivery_id = per.delivery_id
LEFT JOIN rej ON rej.delivery_id = per.delivery_id"""
