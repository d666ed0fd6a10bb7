"""Version history of CRM customer records (slowly changing dimension, type 2 style)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cleansing import decode_crm_gender, decode_marital_status, trim_name


def customer_history(bronze_customers: DataFrame) -> DataFrame:
    """Each distinct dated record with the interval during which it was the customer's latest.

    ``valid_to`` is the day before the customer's next greater create date; records sharing a
    date share an interval.  The next date is computed over distinct (id, date) pairs only, so
    repeated or same-day records do not enlarge the window.
    """
    records = bronze_customers.where(
        F.col("cst_id").isNotNull() & F.col("cst_create_date").isNotNull()
    ).distinct()
    dates = records.select("cst_id", "cst_create_date").distinct()
    nxt = F.lead("cst_create_date").over(Window.partitionBy("cst_id").orderBy("cst_create_date"))
    intervals = dates.select("cst_id", "cst_create_date", F.date_sub(nxt, 1).alias("valid_to"))
    return records.join(intervals, ["cst_id", "cst_create_date"]).select(
        "cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr",
        "cst_create_date",
        F.col("cst_create_date").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def customer_history_changes(bronze_customers: DataFrame) -> DataFrame:
    """Which cleaned attributes of a customer changed from one record date to the next.

    Records of one date form one step, which holds the set of their different values; an attribute
    changed when its set differs from that of the customer's previous date.  One row per customer and
    date with a change: name, marital status and gender.  NULL is a value like any other.
    """
    attributes = {
        "name_changed": F.struct(trim_name(F.col("cst_firstname")), trim_name(F.col("cst_lastname"))),
        "marital_status_changed": F.struct(decode_marital_status(F.col("cst_marital_status"))),
        "gender_changed": F.struct(decode_crm_gender(F.col("cst_gndr"))),
    }
    # Structs are kept by collect_set even where they hold NULL.
    steps = (
        bronze_customers.where(F.col("cst_id").isNotNull() & F.col("cst_create_date").isNotNull())
        .groupBy("cst_id", F.col("cst_create_date").alias("changed_on"))
        .agg(*[F.array_sort(F.collect_set(value)).alias(name) for name, value in attributes.items()])
    )
    by_date = Window.partitionBy("cst_id").orderBy("changed_on")
    compared = steps.select(
        "cst_id",
        "changed_on",
        F.lag("changed_on").over(by_date).alias("previous_date"),
        *[(~F.col(name).eqNullSafe(F.lag(name).over(by_date))).alias(name) for name in attributes],
    )
    changed = F.col("name_changed") | F.col("marital_status_changed") | F.col("gender_changed")
    return compared.where(F.col("previous_date").isNotNull() & changed)


# DuckDB statement over the bronze customer table stating which attributes changed.
CUSTOMER_HISTORY_CHANGES_SQL = """
WITH r AS (
    SELECT cst_id, cst_create_date AS d,
           coalesce('+' || trim(cst_firstname, ' '), '-') || chr(10) || coalesce('+' || trim(cst_lastname, ' '), '-') AS n,
           CASE upper(trim(cst_marital_status, ' ')) WHEN 'M' THEN 'M' WHEN 'S' THEN 'S' ELSE 'N/A' END AS m,
           CASE upper(trim(cst_gndr, ' ')) WHEN 'M' THEN 'M' WHEN 'F' THEN 'F' ELSE 'N/A' END AS g
    FROM crm_cust_info WHERE cst_id IS NOT NULL AND cst_create_date IS NOT NULL
),
s AS (
    SELECT cst_id, d, list_sort(list_distinct(list(n))) AS n, list_sort(list_distinct(list(m))) AS m,
           list_sort(list_distinct(list(g))) AS g
    FROM r GROUP BY cst_id, d
),
c AS (
    SELECT cst_id, d AS changed_on, lag(d) OVER w AS previous_date, n <> lag(n) OVER w AS name_changed,
           m <> lag(m) OVER w AS marital_status_changed, g <> lag(g) OVER w AS gender_changed
    FROM s WINDOW w AS (PARTITION BY cst_id ORDER BY d)
)
SELECT * FROM c
WHERE previous_date IS NOT NULL AND (name_changed OR marital_status_changed OR gender_changed)
"""

# DuckDB statement over the bronze customer table stating what the history returns.
CUSTOMER_HISTORY_SQL = """
WITH r AS (
    SELECT DISTINCT * FROM crm_cust_info WHERE cst_id IS NOT NULL AND cst_create_date IS NOT NULL
),
d AS (SELECT DISTINCT cst_id, cst_create_date FROM r),
n AS (
    SELECT cst_id, cst_create_date,
           lead(cst_create_date) OVER (PARTITION BY cst_id ORDER BY cst_create_date) - 1 AS valid_to
    FROM d
)
SELECT r.cst_id, r.cst_key, r.cst_firstname, r.cst_lastname, r.cst_marital_status, r.cst_gndr,
       r.cst_create_date, r.cst_create_date AS valid_from, n.valid_to, n.valid_to IS NULL AS is_current
FROM r JOIN n ON n.cst_id = r.cst_id AND n.cst_create_date = r.cst_create_date
"""
