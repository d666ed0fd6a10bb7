"""Data-quality reports: orphans, duplicate keys, unusable values and the gold validation gate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import cleansing as C
from ..functions.dates import int_date_fault
from ..functions.text import fold, norm
from ..sources.tables import BRONZE_SCHEMAS
from .gold import GOLD_CTES
from .silver import SILVER_CTES

ORPHAN_COLUMNS = ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt"]


def orphan_sales_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales lines naming no current product (a NULL product number is always an orphan)."""
    known = products.select(fold(F.col("product_number")).alias("_pnum"))
    return sales.join(known, fold(F.col("sls_prd_key")) == F.col("_pnum"), "left_anti").select(
        *ORPHAN_COLUMNS
    )


def orphan_sales_customers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales lines whose customer id has no cleaned customer record."""
    # Customers are hashed and lines streamed past them, so a customer's many lines are never sorted.
    known = customers.select(F.col("cst_id").alias("_cid")).hint("shuffle_hash")
    return sales.join(known, F.col("sls_cust_id") == F.col("_cid"), "left_anti").select(*ORPHAN_COLUMNS)


def customers_without_sales(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Customer ids of the dimension that no sales line names, with the smallest customer number and
    latest create date among their rows.
    """
    # An anti-join cannot split a hot key of its right side, so each buyer is kept once.
    buyers = sales.select(F.col("sls_cust_id").alias("_cid")).distinct()
    idle = customers.join(buyers, F.col("customer_id") == F.col("_cid"), "left_anti")
    return idle.groupBy("customer_id").agg(
        F.min("customer_number").alias("customer_number"), F.max("create_date").alias("create_date")
    )


def duplicate_customer_ids(customers: DataFrame) -> DataFrame:
    """Customer ids keeping two or more cleaned records (ties on the newest date, exact repeats), with
    their record and distinct-record counts.
    """
    record = F.struct(
        "cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr",
        "cst_create_date",
    )
    return (
        customers.groupBy("cst_id")
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct(record).alias("distinct_records"))
        .where(F.col("records") >= 2)
    )


def duplicate_erp_ids(demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Folded customer numbers occurring more than once in the cleaned demographics or locations, per
    source.
    """
    ids = demographics.select(F.lit("erp_cust_az12").alias("source"), fold(F.col("cid")).alias("cid_folded")).unionByName(
        locations.select(F.lit("erp_loc_a101").alias("source"), fold(F.col("cid")).alias("cid_folded"))
    )
    return (
        ids.where(F.col("cid_folded").isNotNull())
        .groupBy("source", "cid_folded")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") >= 2)
    )


def erp_match_rates(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """For each ERP source, how many distinct cleaned CRM customer numbers find one row there, and how
    many find several.
    """
    keys = customers.where(F.col("cst_key").isNotNull()).select("cst_key").distinct()

    def rate(source: str, erp: DataFrame) -> DataFrame:
        counts = erp.where(F.col("cid").isNotNull()).groupBy(fold(F.col("cid")).alias("_k")).agg(
            F.count(F.lit(1)).alias("_n")
        )
        matched = keys.join(counts, fold(F.col("cst_key")) == F.col("_k"), "left")
        return matched.agg(
            F.count(F.lit(1)).alias("customers"),
            F.count(F.when(F.col("_n") >= 1, 1)).alias("matched"),
            F.count(F.when(F.col("_n") >= 2, 1)).alias("multi_matched"),
        ).select(F.lit(source).alias("source"), "*")

    both = rate("erp_cust_az12", demographics).unionByName(rate("erp_loc_a101", locations))
    return both.withColumn("match_rate", F.try_divide(F.col("matched"), F.col("customers")))


def gender_source_conflicts(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Distinct customers whose CRM gender (Male or Female) disagrees with a known ERP gender of a
    matching demographics row.
    """
    d = demographics.select(F.col("cid").alias("_cid"), F.col("gen").alias("erp_gender"))
    pairs = customers.join(d, fold(F.col("cst_key")) == fold(F.col("_cid")))
    known = fold(F.col("erp_gender")).isin("MALE", "FEMALE")
    crm = F.col("cst_gndr").isin("Male", "Female")
    return (
        pairs.where(crm & known & (fold(F.col("cst_gndr")) != fold(F.col("erp_gender"))))
        .select("cst_id", "cst_key", F.col("cst_gndr").alias("crm_gender"), "erp_gender")
        .distinct()
    )


def inconsistent_sales_after_repair(sales: DataFrame) -> DataFrame:
    """Cleaned sales lines that still have a missing or non-positive amount, quantity or price, or
    whose amount differs from quantity times price, with the kind of problem.
    """
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    missing = s.isNull() | q.isNull() | p.isNull()
    non_positive = (s <= 0) | (q <= 0) | (p <= 0)
    problem = (
        F.when(missing, F.lit("missing"))
        .when(non_positive, F.lit("non_positive"))
        .when(s != q * p, F.lit("mismatch"))
    )
    return sales.withColumn("problem", problem).where(F.col("problem").isNotNull())


DATE_COLUMNS = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]


def invalid_sales_dates(bronze_sales: DataFrame) -> DataFrame:
    """Raw date values the cleansing turns into NULL, by column and fault."""
    cells = bronze_sales.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in DATE_COLUMNS])
        ).alias("cell")
    ).select("cell.column_name", "cell.value")
    faults = cells.withColumn("fault", int_date_fault(F.col("value"))).where(F.col("fault").isNotNull())
    return faults.groupBy("column_name", "fault").agg(
        F.count(F.lit(1)).alias("values_count"), F.count_distinct("value").alias("distinct_values")
    )


def silver_rejected_dates(bronze_sales: DataFrame) -> DataFrame:
    """Raw sales lines with a date of eight characters that names no real day, and how many they have.

    These are the values that the silver load counts and warns of.
    """
    rejected = [(F.coalesce(int_date_fault(F.col(c)), F.lit("")) == "not_a_date").cast("int") for c in DATE_COLUMNS]
    counted = bronze_sales.withColumn("rejected_values", rejected[0] + rejected[1] + rejected[2])
    return counted.where(F.col("rejected_values") > 0)


def revenue_reconciliation(bronze_sales: DataFrame, sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Per order year, what repairs and duplicate keys add to or take from the delivered sales amount.

    ``sales`` are the cleaned lines with the delivered amount as ``delivered``.  In each year,
    source_amount + repair_amount + fan_out_amount = gold_amount.  Lines without a usable order date
    have a year of their own, NULL; a NULL amount adds nothing.
    """
    def total(amount):
        return F.coalesce(F.sum(amount), F.lit(0)).cast("long")

    cleaned = sales.groupBy(F.year("sls_order_dt").alias("order_year")).agg(
        F.count(F.lit(1)).alias("source_lines"),
        total("delivered").alias("source_amount"),
        F.count(F.when(~F.col("delivered").eqNullSafe(F.col("sls_sales")), 1)).alias("repaired_lines"),
        total("sls_sales").alias("_cleaned"),
    )
    unlinked = F.col("customer_key").isNull() | F.col("product_key").isNull()
    gold = fact.groupBy(F.year("order_date").alias("_year")).agg(
        F.count(F.lit(1)).alias("gold_lines"),
        total("sales_amount").alias("gold_amount"),
        total(F.when(unlinked, F.col("sales_amount"))).alias("unlinked_amount"),
    )
    return cleaned.join(gold, F.col("order_year").eqNullSafe(F.col("_year"))).select(
        "order_year", "source_lines", "source_amount", "repaired_lines",
        (F.col("_cleaned") - F.col("source_amount")).alias("repair_amount"), "gold_lines",
        (F.col("gold_amount") - F.col("_cleaned")).alias("fan_out_amount"), "gold_amount", "unlinked_amount",
    )


def _unmapped(df: DataFrame, table: str, column: str, cleaned, fallback_cond) -> DataFrame:
    return (
        df.select(F.col(column).alias("raw_value"), cleaned.alias("cleaned_value"), fallback_cond.alias("_fb"))
        .where(F.col("_fb"))
        .groupBy("raw_value", "cleaned_value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "raw_value",
                "cleaned_value", "rows")
    )


def unmapped_code_values(customers: DataFrame, products: DataFrame, demographics: DataFrame,
                         locations: DataFrame) -> DataFrame:
    """Raw code values that fall back instead of mapping, per column (bronze rows counted)."""
    ms, g = F.col("cst_marital_status"), F.col("cst_gndr")
    line, gen, cntry = F.col("prd_line"), F.col("gen"), F.col("cntry")
    parts = [
        _unmapped(customers, "crm_cust_info", "cst_marital_status", C.decode_marital_status(ms),
                  ~F.coalesce(norm(ms).isin(*C.MARITAL_STATUS), F.lit(False))),
        _unmapped(customers, "crm_cust_info", "cst_gndr", C.decode_crm_gender(g),
                  ~F.coalesce(norm(g).isin(*C.CRM_GENDER), F.lit(False))),
        _unmapped(products, "crm_prod_info", "prd_line", C.decode_product_line(line),
                  ~F.coalesce(norm(line).isin(*C.PRODUCT_LINE), F.lit(False))),
        _unmapped(demographics, "erp_cust_az12", "gen", C.decode_erp_gender(gen),
                  gen.isNotNull() & ~norm(gen).isin(*C.ERP_GENDER)),
        _unmapped(locations, "erp_loc_a101", "cntry", C.standardize_country(cntry),
                  cntry.isNotNull() & ~norm(cntry).isin(*C.COUNTRY_CODES)),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def raw_column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, distinct values, text lengths and padded values of every column of ``tables``."""
    out = None
    for name, df in tables.items():
        strings = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
        cells = F.explode(F.array(*[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).cast("string").alias("value"),
                F.lit(c in strings).alias("is_text"),
            )
            for c in df.columns
        ])).alias("cell")
        long = df.select(cells).select("cell.*")
        text = F.col("is_text") & F.col("value").isNotNull()
        padded = text & (F.col("value").startswith(" ") | F.col("value").endswith(" "))
        prof = long.groupBy("column_name").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("value").isNull(), 1)).alias("nulls"),
            F.count_distinct("value").alias("distinct_values"),
            F.min(F.when(text, F.length("value"))).alias("min_length"),
            F.max(F.when(text, F.length("value"))).alias("max_length"),
            F.count(F.when(padded, 1)).alias("padded"),
        )
        # Joined to the list of columns, so that those of an empty table are reported too.
        columns = df.sparkSession.createDataFrame(
            [(c, c in strings) for c in df.columns], "column_name string, _text boolean"
        )
        zero = F.lit(0).cast("long")
        prof = columns.join(prof, "column_name", "left").select(
            F.lit(name).alias("table_name"), "column_name",
            *[F.coalesce(c, zero).alias(c) for c in ("rows", "nulls", "distinct_values")],
            "min_length", "max_length", F.when(F.col("_text"), F.coalesce("padded", zero)).alias("padded"),
        )
        out = prof if out is None else out.unionByName(prof)
    return out


def ship_date_anomalies(fact: DataFrame) -> DataFrame:
    """Fact lines shipped before they were ordered ('before_order', preferred) or after they were due
    ('after_due'), with the days by which the date is broken.
    """
    ship, order, due = F.col("shipping_date"), F.col("order_date"), F.col("due_date")
    before = order.isNotNull() & (ship < order)
    after = due.isNotNull() & (ship > due)
    anomaly = F.when(before, F.lit("before_order")).when(after, F.lit("after_due"))
    days = F.when(before, F.datediff(ship, order)).otherwise(F.datediff(ship, due))
    return (
        fact.where(ship.isNotNull() & (before | after))
        .select(
            "order_number", "product_key", "customer_key", "order_date", "shipping_date", "due_date",
            anomaly.alias("anomaly"), days.alias("days_off"),
        )
    )


def late_entered_orders(sales: DataFrame, days: int = 180) -> DataFrame:
    """Orders whose date lies more than ``days`` behind an order with a smaller number."""
    from ..operators.prefix import prefix_scan

    orders = (
        sales.where(F.col("sls_ord_num").isNotNull() & F.col("sls_order_dt").isNotNull())
        .groupBy("sls_ord_num")
        .agg(F.min("sls_order_dt").alias("order_date"))
    )
    scanned = prefix_scan(orders, [F.col("sls_ord_num").asc()], "order_date", "prior_max", how="max")
    late = F.col("prior_max").isNotNull() & (F.col("order_date") < F.date_sub("prior_max", days))
    return scanned.where(late).select(
        "sls_ord_num", "order_date", "prior_max", F.datediff("prior_max", "order_date").alias("days_behind")
    )


def gold_integrity_checks(customers: DataFrame, products: DataFrame, fact: DataFrame,
                          sales: DataFrame) -> DataFrame:
    """One row per check of the gold star: name, offending count and whether it passed."""

    def dense(df: DataFrame, key: str) -> DataFrame:
        n = df.count()
        per = df.groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
        bad = F.col(key).isNull() | (F.col(key) < 1) | (F.col(key) > n) | (F.col("_c") > 1)
        return per.agg(F.coalesce(F.sum(F.when(bad, F.col("_c"))), F.lit(0)).cast("long").alias("value"))

    def held_twice(keys) -> DataFrame:
        return (
            keys.groupBy("_k").agg(F.count(F.lit(1)).alias("_c"))
            .agg(F.count(F.when(F.col("_k").isNotNull() & (F.col("_c") > 1), 1)).cast("long").alias("value"))
        )

    fact_counts = fact.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(F.col("product_key").isNull(), 1)).alias("_np"),
        F.count(F.when(F.col("customer_key").isNull(), 1)).alias("_nc"),
    ).first()
    sales_rows = sales.count()
    spark = fact.sparkSession
    scalars = spark.createDataFrame(
        [
            ("fact_rows_extra", int(fact_counts["_rows"] - sales_rows)),
            ("fact_missing_product_key", int(fact_counts["_np"])),
            ("fact_missing_customer_key", int(fact_counts["_nc"])),
        ],
        "check_name string, value bigint",
    )
    checks = (
        dense(customers, "customer_key").select(F.lit("customer_keys_dense").alias("check_name"), "value")
        .unionByName(dense(products, "product_key").select(F.lit("product_keys_dense").alias("check_name"), "value"))
        .unionByName(scalars)
        .unionByName(
            held_twice(customers.select(F.col("customer_id").alias("_k")))
            .select(F.lit("duplicate_customer_ids").alias("check_name"), "value")
        )
        .unionByName(
            held_twice(products.select(fold(F.col("product_number")).alias("_k")))
            .select(F.lit("duplicate_product_numbers").alias("check_name"), "value")
        )
    )
    return checks.withColumn("passed", F.col("value") == 0)


# DuckDB statements over the bronze tables stating what each quality report returns.
ORPHAN_SALES_PRODUCTS_SQL = f"""WITH {GOLD_CTES}
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt FROM silver_sales s
WHERE NOT EXISTS (SELECT 1 FROM dim_products p
                  WHERE upper(rtrim(p.product_number, ' ')) = upper(rtrim(s.sls_prd_key, ' ')))"""

ORPHAN_SALES_CUSTOMERS_SQL = f"""WITH {SILVER_CTES}
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt FROM silver_sales s
WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.cst_id = s.sls_cust_id)"""

CUSTOMERS_WITHOUT_SALES_SQL = f"""WITH {GOLD_CTES}
SELECT customer_id, min(customer_number) AS customer_number, max(create_date) AS create_date
FROM dim_customers d
WHERE NOT EXISTS (SELECT 1 FROM silver_sales s WHERE s.sls_cust_id = d.customer_id)
GROUP BY customer_id"""

DUPLICATE_CUSTOMER_IDS_SQL = f"""WITH {SILVER_CTES}
SELECT cst_id, count(*) AS records,
       count(DISTINCT (cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr,
                       cst_create_date)) AS distinct_records
FROM silver_customers GROUP BY cst_id HAVING count(*) >= 2"""

DUPLICATE_ERP_IDS_SQL = f"""WITH {SILVER_CTES}
SELECT source, cid_folded, count(*) AS rows
FROM (SELECT 'erp_cust_az12' AS source, upper(rtrim(cid, ' ')) AS cid_folded FROM silver_demographics
      UNION ALL
      SELECT 'erp_loc_a101' AS source, upper(rtrim(cid, ' ')) AS cid_folded FROM silver_locations) AS ids
WHERE cid_folded IS NOT NULL GROUP BY source, cid_folded HAVING count(*) >= 2"""

ERP_MATCH_RATES_SQL = f"""WITH {SILVER_CTES},
k AS (SELECT DISTINCT cst_key FROM silver_customers WHERE cst_key IS NOT NULL),
d AS (SELECT upper(rtrim(cid, ' ')) AS k, count(*) AS n FROM silver_demographics
      WHERE cid IS NOT NULL GROUP BY 1),
l AS (SELECT upper(rtrim(cid, ' ')) AS k, count(*) AS n FROM silver_locations
      WHERE cid IS NOT NULL GROUP BY 1)
SELECT 'erp_cust_az12' AS source, count(*) AS customers, count(d.n) AS matched,
       count(*) FILTER (WHERE d.n >= 2) AS multi_matched,
       CAST(count(d.n) AS DOUBLE) / count(*) AS match_rate
FROM k LEFT JOIN d ON d.k = upper(rtrim(k.cst_key, ' '))
UNION ALL
SELECT 'erp_loc_a101' AS source, count(*) AS customers, count(l.n) AS matched,
       count(*) FILTER (WHERE l.n >= 2) AS multi_matched,
       CAST(count(l.n) AS DOUBLE) / count(*) AS match_rate
FROM k LEFT JOIN l ON l.k = upper(rtrim(k.cst_key, ' '))"""

GENDER_SOURCE_CONFLICTS_SQL = f"""WITH {SILVER_CTES}
SELECT DISTINCT c.cst_id, c.cst_key, c.cst_gndr AS crm_gender, d.gen AS erp_gender
FROM silver_customers c
JOIN silver_demographics d ON upper(rtrim(d.cid, ' ')) = upper(rtrim(c.cst_key, ' '))
WHERE c.cst_gndr IN ('Male', 'Female') AND upper(rtrim(d.gen, ' ')) IN ('MALE', 'FEMALE')
  AND upper(rtrim(c.cst_gndr, ' ')) <> upper(rtrim(d.gen, ' '))"""

INCONSISTENT_SALES_AFTER_REPAIR_SQL = f"""WITH {SILVER_CTES}
SELECT * FROM (
    SELECT *, CASE WHEN sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL THEN 'missing'
                   WHEN sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0 THEN 'non_positive'
                   WHEN sls_sales <> sls_quantity * sls_price THEN 'mismatch' END AS problem
    FROM silver_sales) AS s
WHERE problem IS NOT NULL"""

INVALID_SALES_DATES_SQL = """
WITH c AS (
    SELECT 'sls_order_dt' AS column_name, sls_order_dt AS v FROM crm_sales_details
    UNION ALL SELECT 'sls_ship_dt', sls_ship_dt FROM crm_sales_details
    UNION ALL SELECT 'sls_due_dt', sls_due_dt FROM crm_sales_details
),
f AS (
    SELECT column_name, v,
           CASE WHEN v IS NULL THEN 'null' WHEN v = 0 THEN 'zero'
                WHEN length(CAST(v AS VARCHAR)) <> 8 THEN 'length'
                WHEN try_strptime(CAST(v AS VARCHAR), '%Y%m%d') IS NULL THEN 'not_a_date' END AS fault
    FROM c
)
SELECT column_name, fault, count(*) AS values_count, count(DISTINCT v) AS distinct_values
FROM f WHERE fault IS NOT NULL GROUP BY column_name, fault
"""

_REJECTED_DATES = " + ".join(
    f"CASE WHEN length(CAST({c} AS VARCHAR)) = 8 AND try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') IS NULL THEN 1 ELSE 0 END"
    for c in DATE_COLUMNS
)
SILVER_REJECTED_DATES_SQL = f"""
SELECT * FROM (SELECT *, CAST({_REJECTED_DATES} AS INTEGER) AS rejected_values FROM crm_sales_details) AS s
WHERE rejected_values > 0"""

REVENUE_RECONCILIATION_SQL = f"""WITH {GOLD_CTES},
raw AS (
    SELECT s.*, d.sls_sales AS delivered FROM silver_sales s POSITIONAL JOIN crm_sales_details d
),
c AS (
    SELECT year(sls_order_dt) AS y, count(*) AS source_lines, coalesce(sum(delivered), 0) AS source_amount,
           count(*) FILTER (WHERE delivered IS DISTINCT FROM sls_sales) AS repaired_lines,
           coalesce(sum(sls_sales), 0) AS cleaned
    FROM raw GROUP BY 1
),
g AS (
    SELECT year(order_date) AS y, count(*) AS gold_lines, coalesce(sum(sales_amount), 0) AS gold_amount,
           coalesce(sum(sales_amount) FILTER (WHERE customer_key IS NULL OR product_key IS NULL), 0) AS unlinked
    FROM fact_sales GROUP BY 1
)
SELECT CAST(c.y AS INTEGER) AS order_year, source_lines, CAST(source_amount AS BIGINT) AS source_amount,
       repaired_lines, CAST(cleaned - source_amount AS BIGINT) AS repair_amount, gold_lines,
       CAST(gold_amount - cleaned AS BIGINT) AS fan_out_amount, CAST(gold_amount AS BIGINT) AS gold_amount,
       CAST(unlinked AS BIGINT) AS unlinked_amount
FROM c JOIN g ON c.y IS NOT DISTINCT FROM g.y"""

UNMAPPED_CODE_VALUES_SQL = """
SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name,
       cst_marital_status AS raw_value, 'N/A' AS cleaned_value, count(*) AS rows
FROM crm_cust_info WHERE coalesce(upper(trim(cst_marital_status, ' ')) NOT IN ('M', 'S'), true)
GROUP BY cst_marital_status
UNION ALL
SELECT 'crm_cust_info', 'cst_gndr', cst_gndr, 'N/A', count(*)
FROM crm_cust_info WHERE coalesce(upper(trim(cst_gndr, ' ')) NOT IN ('M', 'F'), true)
GROUP BY cst_gndr
UNION ALL
SELECT 'crm_prod_info', 'prd_line', prd_line, 'n/a', count(*)
FROM crm_prod_info WHERE coalesce(upper(trim(prd_line, ' ')) NOT IN ('M', 'R', 'S', 'T'), true)
GROUP BY prd_line
UNION ALL
SELECT 'erp_cust_az12', 'gen', gen,
       CASE WHEN upper(rtrim(gen, ' ')) IN ('NULL', '') THEN 'n/a' ELSE gen END, count(*)
FROM erp_cust_az12 WHERE gen IS NOT NULL AND upper(trim(gen, ' ')) NOT IN ('F', 'M')
GROUP BY gen
UNION ALL
SELECT 'erp_loc_a101', 'cntry', cntry,
       CASE WHEN upper(rtrim(cntry, ' ')) IN ('NULL', '') THEN 'n/a' ELSE cntry END, count(*)
FROM erp_loc_a101 WHERE cntry IS NOT NULL AND upper(trim(cntry, ' ')) NOT IN ('DE', 'US', 'USA')
GROUP BY cntry
"""


def _profile_sql(table: str, column: str, is_text: bool) -> str:
    if is_text:
        lengths = (f"CAST(min(length({column})) AS INTEGER), CAST(max(length({column})) AS INTEGER), "
                   f"count(*) FILTER (WHERE {column} LIKE ' %' OR {column} LIKE '% ')")
    else:
        lengths = "CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), CAST(NULL AS BIGINT)"
    return (f"SELECT '{table}', '{column}', count(*), count(*) - count({column}), "
            f"count(DISTINCT {column}), {lengths} FROM {table}")


RAW_COLUMN_PROFILE_SQL = (
    "SELECT * FROM (\n"
    + "\nUNION ALL\n".join(
        _profile_sql(t, f.name, f.dataType.simpleString() == "string")
        for t, schema in BRONZE_SCHEMAS.items() for f in schema.fields
    )
    + "\n) AS p(table_name, column_name, rows, nulls, distinct_values, min_length, max_length, padded)"
)

SHIP_DATE_ANOMALIES_SQL = f"""WITH {GOLD_CTES}
SELECT order_number, product_key, customer_key, order_date, shipping_date, due_date,
       CASE WHEN order_date IS NOT NULL AND shipping_date < order_date THEN 'before_order'
            ELSE 'after_due' END AS anomaly,
       CAST(CASE WHEN order_date IS NOT NULL AND shipping_date < order_date
                 THEN datediff('day', order_date, shipping_date)
                 ELSE datediff('day', due_date, shipping_date) END AS INTEGER) AS days_off
FROM fact_sales
WHERE shipping_date IS NOT NULL
  AND ((order_date IS NOT NULL AND shipping_date < order_date)
       OR (due_date IS NOT NULL AND shipping_date > due_date))"""

LATE_ENTERED_ORDERS_SQL = f"""WITH {SILVER_CTES},
o AS (
    SELECT sls_ord_num, min(sls_order_dt) AS order_date FROM silver_sales
    WHERE sls_ord_num IS NOT NULL AND sls_order_dt IS NOT NULL GROUP BY 1
),
p AS (
    SELECT *, max(order_date) OVER (ORDER BY sls_ord_num
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM o
)
SELECT sls_ord_num, order_date, prior_max,
       CAST(datediff('day', order_date, prior_max) AS INTEGER) AS days_behind
FROM p WHERE prior_max IS NOT NULL AND order_date < prior_max - 180"""

GOLD_INTEGRITY_CHECKS_SQL = f"""WITH {GOLD_CTES},
nc AS (SELECT count(*) AS n FROM dim_customers),
np AS (SELECT count(*) AS n FROM dim_products),
ck AS (SELECT customer_key AS k, count(*) AS c FROM dim_customers GROUP BY 1),
pk AS (SELECT product_key AS k, count(*) AS c FROM dim_products GROUP BY 1),
checks AS (
    SELECT 'customer_keys_dense' AS check_name,
           (SELECT coalesce(sum(c) FILTER (WHERE k IS NULL OR k < 1 OR k > n OR c > 1), 0)
            FROM ck, nc) AS value
    UNION ALL
    SELECT 'product_keys_dense',
           (SELECT coalesce(sum(c) FILTER (WHERE k IS NULL OR k < 1 OR k > n OR c > 1), 0)
            FROM pk, np)
    UNION ALL
    SELECT 'fact_rows_extra', (SELECT count(*) FROM fact_sales) - (SELECT count(*) FROM silver_sales)
    UNION ALL
    SELECT 'fact_missing_product_key', (SELECT count(*) FROM fact_sales WHERE product_key IS NULL)
    UNION ALL
    SELECT 'fact_missing_customer_key', (SELECT count(*) FROM fact_sales WHERE customer_key IS NULL)
    UNION ALL
    SELECT 'duplicate_customer_ids',
           (SELECT count(*) FROM (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL
                                  GROUP BY 1 HAVING count(*) > 1) AS x)
    UNION ALL
    SELECT 'duplicate_product_numbers',
           (SELECT count(*) FROM (SELECT upper(rtrim(product_number, ' ')) AS k FROM dim_products
                                  WHERE product_number IS NOT NULL GROUP BY 1 HAVING count(*) > 1) AS x)
)
SELECT check_name, CAST(value AS BIGINT) AS value, CAST(value AS BIGINT) = 0 AS passed FROM checks"""
