"""How far the values of delivered columns move from one delivery of a file to the next."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.prefix import materialize, prefix_scan
from ..sources.landing import FILES, load_file, load_sql

# Columns that the silver layer decodes or repairs, by table.
COMPARED = {
    "crm_cust_info": ("cst_marital_status", "cst_gndr"),
    "crm_prod_info": ("prd_line", "prd_cost"),
    "crm_sales_details": ("sls_sales", "sls_quantity", "sls_price"),
    "erp_cust_az12": ("gen", "bdate"),
    "erp_loc_a101": ("cntry",),
}
EXACT = "decimal(38,0)"


def value_counts(rows: DataFrame, table: str) -> DataFrame:
    """Rows per delivery, column and value; text is in ``text``, numbers and days in ``number``."""
    kinds = dict(FILES[table].fields)
    entries = []
    for name in COMPARED[table]:
        kind, value = kinds[name], F.col(name)
        number = F.unix_date(value) if kind == "date" else value
        entries.append(F.struct(
            F.lit(name).alias("column_name"), F.lit(kind != "text").alias("ordered"),
            (value if kind == "text" else F.lit(None).cast("string")).alias("text"),
            (F.lit(None) if kind == "text" else number).cast("bigint").alias("number"),
        ))
    values = rows.select(F.lit(table).alias("table"), "delivery_id", F.inline(F.array(*entries)))
    return values.groupBy(*values.columns).agg(F.count("*").alias("rows"))


def delivery_value_shifts(extracts: dict[str, DataFrame], landing: DataFrame) -> DataFrame:
    """Per delivery and column, the distance of its values from those of the file's delivery before.

    The first delivery is compared with the extract.  ``distance`` is half the sum of the differences
    between the values' shares for text, and the greatest difference between the shares of values up to
    any bound for numbers and dates.  NULLs are left out of it, and ``null_change`` tells how their share
    changed.  Deliveries without valid rows are passed over.

    Differences of shares are kept as whole numbers, multiplied by both numbers of values.  Those of a
    column then add up to exactly 0, so one running sum over all deliveries gives each its own.
    """
    counts = []
    for table in COMPARED:
        extract = extracts[table].withColumn("delivery_id", F.lit(None).cast("bigint"))
        rows = extract.unionByName(load_file(landing, FILES[table]).select(*extract.columns))
        counts.append(value_counts(rows, table))
    counted = materialize(reduce(DataFrame.unionByName, counts), "value-counts")

    filled = F.coalesce(F.col("text"), F.col("number").cast("string")).isNotNull()
    sizes = counted.groupBy("table", "delivery_id", "column_name").agg(
        F.sum("rows").alias("size"), F.sum(F.when(filled, F.col("rows")).otherwise(0)).alias("filled")
    )
    before = Window.partitionBy("table", "column_name").orderBy(F.col("delivery_id").asc_nulls_first())
    pairs = sizes.select(
        "*", *[F.lag(c).over(before).alias(f"previous_{c}") for c in ("delivery_id", "size", "filled")]
    ).where("delivery_id IS NOT NULL").withColumnRenamed("previous_delivery_id", "previous_id")
    pairs = materialize(pairs, "delivery-pairs")

    values = counted.where(filled)
    weights = pairs.select("table", "column_name", F.col("delivery_id").alias("compared"), "previous_id", "filled",
                           F.coalesce("previous_filled", F.lit(0)).alias("previous_filled"))
    weights = weights.where("filled > 0 AND previous_filled > 0")
    own = weights.withColumn("delivery_id", F.col("compared")).withColumn("weight", F.col("previous_filled"))
    other = weights.withColumn("delivery_id", F.col("previous_id")).withColumn("weight", -F.col("filled"))
    sides = own.unionByName(other).withColumnRenamed("table", "of").withColumnRenamed("column_name", "in")
    same = (F.col("table") == F.col("of")) & (F.col("column_name") == F.col("in")) & values["delivery_id"].eqNullSafe(sides["delivery_id"])
    moved = values.join(sides, same).groupBy("column_name", "compared", "ordered", "text", "number").agg(
        F.sum(F.col("rows").cast(EXACT) * F.col("weight")).cast(EXACT).alias("moved")
    )
    ordered = prefix_scan(moved.where("ordered"), [F.col(c) for c in ("column_name", "compared", "number")], "moved", "sum", inclusive=True)
    greatest = ordered.groupBy("column_name", "compared").agg(F.max(F.abs("sum")).cast("double").alias("distance"))
    halves = moved.where("NOT ordered").groupBy("column_name", "compared").agg((F.sum(F.abs("moved")).cast("double") / 2).alias("distance"))
    distances = greatest.unionByName(halves).withColumnRenamed("compared", "delivery_id")
    both = F.col("filled").cast("double") * F.col("previous_filled")
    return pairs.join(distances, ["delivery_id", "column_name"], "left").select(
        "delivery_id", "column_name", "previous_id", (F.col("distance") / both).alias("distance"),
        ((F.col("size") - F.col("filled")) / F.col("size") - (F.col("previous_size") - F.col("previous_filled")) / F.col("previous_size")).alias("null_change"),
    )


def _values_sql(table: str, column: str) -> str:
    kind = dict(FILES[table].fields)[column]
    text, number = (column, "NULL") if kind == "text" else ("NULL", f"date_diff('day', DATE '1970-01-01', {column})" if kind == "date" else column)
    return (f"SELECT '{column}' AS column_name, delivery_id, CAST({text} AS VARCHAR) AS text, CAST({number} AS BIGINT) AS number "
            f"FROM (SELECT -1 AS delivery_id, {column} FROM {table} UNION ALL SELECT delivery_id, {column} FROM ({load_sql(FILES[table])}))")


# Counts of every value, times the other delivery's number of values; -1 stands for the extract.
DELIVERY_VALUE_SHIFTS_SQL = "WITH v AS MATERIALIZED (" + "\nUNION ALL\n".join(
    _values_sql(table, column) for table, columns in COMPARED.items() for column in columns
) + """),
sizes AS (SELECT column_name, delivery_id, count(*) AS size, count(coalesce(text, CAST(number AS VARCHAR))) AS filled FROM v GROUP BY ALL),
pairs AS (
    SELECT *, lag(delivery_id) OVER w AS previous, lag(size) OVER w AS psize, lag(filled) OVER w AS pfilled
    FROM sizes WINDOW w AS (PARTITION BY column_name ORDER BY delivery_id)
),
counts AS (
    SELECT column_name, delivery_id, text, number, count(*) AS n FROM v WHERE text IS NOT NULL OR number IS NOT NULL GROUP BY ALL
),
moved AS (
    SELECT column_name, compared, text, number, sum(moved) AS moved FROM (
        SELECT p.column_name, p.delivery_id AS compared, c.text, c.number, c.n * p.pfilled AS moved
        FROM pairs p JOIN counts c ON c.column_name = p.column_name AND c.delivery_id = p.delivery_id WHERE p.pfilled > 0
        UNION ALL
        SELECT p.column_name, p.delivery_id, c.text, c.number, -c.n * p.filled
        FROM pairs p JOIN counts c ON c.column_name = p.column_name AND c.delivery_id = p.previous WHERE p.filled > 0
    ) GROUP BY ALL
),
running AS (SELECT *, sum(moved) OVER (PARTITION BY column_name, compared ORDER BY number) AS upto FROM moved),
distances AS (
    SELECT column_name, compared, CASE WHEN bool_or(text IS NOT NULL) THEN sum(abs(moved)) / 2 ELSE max(abs(upto)) END AS distance
    FROM running GROUP BY ALL
)
SELECT p.delivery_id, p.column_name, nullif(p.previous, -1) AS previous_id, d.distance / p.filled / p.pfilled AS distance,
       (p.size - p.filled) / p.size - (p.psize - p.pfilled) / p.psize AS null_change
FROM pairs p LEFT JOIN distances d ON d.column_name = p.column_name AND d.compared = p.delivery_id
WHERE p.delivery_id >= 0"""
