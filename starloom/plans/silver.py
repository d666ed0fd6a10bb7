"""Silver layer: one cleaning job per bronze extract.

Every job is a single ``select`` over its bronze table (so repaired columns all read the original
values), except customers, which keep only each id's newest records, and products, which derive
each version's end date from the next version's start.  Each cleaned row carries the load stamp
``dwh_create_date`` except sales lines.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import cleansing as C
from ..functions.dates import parse_int_date
from ..functions.text import fold
from ..sources.tables import Bronze


def _stamp(as_of: dt.datetime):
    return F.lit(as_of).cast("timestamp_ntz").alias("dwh_create_date")


def latest_per_key(df: DataFrame, key: str, order: str, ties: str = "keep") -> DataFrame:
    """Keep each ``key``'s rows with the greatest non-NULL ``order``; all rows if every one is NULL.

    Ties all survive (``ties="keep"``): ``rank() == 1`` over the key ordered newest first with
    NULLs last.  Spark plans this filter as a window group limit on both sides of the shuffle, so
    each task forwards only its newest rows per key and a key with many records costs no more
    than its ties.  ``ties="first"`` keeps one row per key among the newest.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc_nulls_last())
    rank = F.rank() if ties == "keep" else F.row_number()
    return df.withColumn("_rank", rank.over(w)).where(F.col("_rank") == 1).drop("_rank")


def silver_customers(bronze: DataFrame, as_of: dt.datetime, ties: str = "keep") -> DataFrame:
    """Drop id-less records, keep each id's newest records, trim names, decode codes."""
    kept = latest_per_key(bronze.where(F.col("cst_id").isNotNull()), "cst_id", "cst_create_date", ties)
    return kept.select(
        "cst_id",
        "cst_key",
        C.trim_name(F.col("cst_firstname")).alias("cst_firstname"),
        C.trim_name(F.col("cst_lastname")).alias("cst_lastname"),
        C.decode_marital_status(F.col("cst_marital_status")).alias("cst_marital_status"),
        C.decode_crm_gender(F.col("cst_gndr")).alias("cst_gndr"),
        "cst_create_date",
        _stamp(as_of),
    )


def version_order(start: str = "prd_start_dt") -> list:
    """Order of a product's versions: start (NULL first), then id, then the remaining columns."""
    return [
        F.col(start).asc_nulls_first(),
        F.col("prd_id").asc_nulls_first(),
        F.col("prd_key").asc_nulls_first(),
        F.col("prd_nm").asc_nulls_first(),
        F.col("prd_cost").asc_nulls_first(),
        F.col("prd_line").asc_nulls_first(),
        F.col("prd_end_dt").asc_nulls_first(),
    ]


def close_validity(df: DataFrame, key: str = "prd_key", start: str = "prd_start_dt") -> DataFrame:
    """Add ``_valid_to``: the day before the next version's start among rows with the same fold(key).

    NULL for the last version or when the next start is NULL.  Equal starts give an end before
    the start; that is how the warehouse has always behaved and reports flag it.
    """
    w = Window.partitionBy(fold(F.col(key))).orderBy(*version_order(start))
    nxt = F.lead(F.col(start)).over(w)
    return df.withColumn("_valid_to", F.date_sub(nxt.cast("date"), 1))


def silver_products(bronze: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Split the key, default the cost, decode the line and derive each version's end date."""
    key = F.col("prd_key")
    return close_validity(bronze).select(
        "prd_id",
        C.category_id(key).alias("cat_id"),
        C.product_number(key).alias("prd_key"),
        "prd_nm",
        C.default_cost(F.col("prd_cost")).alias("prd_cost"),
        C.decode_product_line(F.col("prd_line")).alias("prd_line"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        F.col("_valid_to").alias("prd_end_dt"),
        _stamp(as_of),
    )


def silver_sales(bronze: DataFrame, on_invalid: str = "null", keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse the three integer dates, repair amounts and derive missing prices; no shuffle.

    Eight-character dates that name no real day become NULL, or fail the job with
    ``on_invalid="error"``.  Columns named in ``keep`` (such as a line's key) pass through after
    the nine sales columns.
    """
    sales, qty, price = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    return bronze.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        parse_int_date(F.col("sls_order_dt"), on_invalid).alias("sls_order_dt"),
        parse_int_date(F.col("sls_ship_dt"), on_invalid).alias("sls_ship_dt"),
        parse_int_date(F.col("sls_due_dt"), on_invalid).alias("sls_due_dt"),
        C.repair_sales(sales, qty, price).cast("int").alias("sls_sales"),
        "sls_quantity",
        C.derive_price(sales, qty, price).cast("int").alias("sls_price"),
        *keep,
    )


def silver_demographics(
    bronze: DataFrame, as_of: dt.datetime, gender_codes: dict[str, str] = C.ERP_GENDER
) -> DataFrame:
    """Strip the NAS prefix, bound birth dates and decode gender (labels as the warehouse has them)."""
    return bronze.select(
        C.strip_key_prefix(F.col("cid")).alias("cid"),
        C.bound_birthdate(F.col("bdate"), as_of).alias("bdate"),
        C.decode_erp_gender(F.col("gen"), gender_codes).alias("gen"),
        _stamp(as_of),
    )


def silver_locations(bronze: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Remove hyphens from customer numbers and expand country codes."""
    return bronze.select(
        C.strip_key_separators(F.col("cid")).alias("cid"),
        C.standardize_country(F.col("cntry")).alias("cntry"),
        _stamp(as_of),
    )


def silver_categories(bronze: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Copy the categories unchanged with the load stamp."""
    return bronze.select("id", "cat", "subcat", "maintenance", _stamp(as_of))


@dataclass(frozen=True)
class Silver:
    """The six silver tables, named like their bronze sources."""

    crm_cust_info: DataFrame
    crm_prod_info: DataFrame
    crm_sales_details: DataFrame
    erp_cust_az12: DataFrame
    erp_loc_a101: DataFrame
    erp_px_cat_g1v2: DataFrame

    @classmethod
    def build(cls, bronze: Bronze, as_of: dt.datetime) -> "Silver":
        return cls(
            crm_cust_info=silver_customers(bronze.crm_cust_info, as_of),
            crm_prod_info=silver_products(bronze.crm_prod_info, as_of),
            crm_sales_details=silver_sales(bronze.crm_sales_details),
            erp_cust_az12=silver_demographics(bronze.erp_cust_az12, as_of),
            erp_loc_a101=silver_locations(bronze.erp_loc_a101, as_of),
            erp_px_cat_g1v2=silver_categories(bronze.erp_px_cat_g1v2, as_of),
        )

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


SILVER_JOBS = {
    "crm_cust_info": "silver_customers",
    "crm_prod_info": "silver_products",
    "crm_sales_details": "silver_sales",
    "erp_cust_az12": "silver_demographics",
    "erp_loc_a101": "silver_locations",
    "erp_px_cat_g1v2": "silver_categories",
}


# DuckDB statements over the bronze tables stating what each silver job returns; tests compare
# the Spark jobs with them.  fold(x) is upper(rtrim(x, ' ')) and norm(x) is upper(trim(x, ' ')).
SILVER_CUSTOMERS_SQL = """
SELECT cst_id, cst_key,
       trim(cst_firstname, ' ') AS cst_firstname,
       trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_marital_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single'
            ELSE 'N/A' END AS cst_marital_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female'
            ELSE 'N/A' END AS cst_gndr,
       cst_create_date,
       TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM (SELECT *, max(cst_create_date) OVER (PARTITION BY cst_id) AS newest
      FROM crm_cust_info WHERE cst_id IS NOT NULL) AS c
WHERE cst_create_date = newest OR newest IS NULL
"""

SILVER_PRODUCTS_SQL = """
SELECT prd_id,
       replace(substring(prd_key, 1, 5), '-', '_') AS cat_id,
       substring(prd_key, 7) AS prd_key,
       prd_nm,
       coalesce(prd_cost, 0) AS prd_cost,
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
            WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
       CAST(prd_start_dt AS DATE) AS prd_start_dt,
       CAST(lead(prd_start_dt) OVER (
           PARTITION BY upper(rtrim(prd_key, ' '))
           ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_key NULLS FIRST,
                    prd_nm NULLS FIRST, prd_cost NULLS FIRST, prd_line NULLS FIRST,
                    prd_end_dt NULLS FIRST) AS DATE) - 1 AS prd_end_dt,
       TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM crm_prod_info
"""


def _int_date_sql(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL OR {c} = 0 OR length(CAST({c} AS VARCHAR)) <> 8 THEN NULL "
        f"ELSE CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END"
    )


SILVER_SALES_SQL = f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       {_int_date_sql('sls_order_dt')} AS sls_order_dt,
       {_int_date_sql('sls_ship_dt')} AS sls_ship_dt,
       {_int_date_sql('sls_due_dt')} AS sls_due_dt,
       CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                 OR (sls_quantity * abs(sls_price) IS NOT NULL
                     AND sls_sales <> sls_quantity * abs(sls_price))
            THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS sls_sales,
       sls_quantity,
       CASE WHEN sls_price > 0 THEN sls_price
            ELSE CAST(abs(sls_sales) // nullif(sls_quantity, 0) AS INTEGER) END AS sls_price
FROM crm_sales_details
"""

SILVER_DEMOGRAPHICS_SQL = """
SELECT CASE WHEN upper(substring(cid, 1, 3)) = 'NAS' THEN substring(cid, 4) END AS cid,
       CASE WHEN bdate BETWEEN DATE '1925-01-01' AND DATE '2025-01-01' THEN bdate END AS bdate,
       CASE WHEN upper(trim(gen, ' ')) = 'F' THEN 'Male'
            WHEN upper(trim(gen, ' ')) = 'M' THEN 'Female'
            WHEN upper(rtrim(gen, ' ')) IN ('NULL', '') THEN 'n/a'
            ELSE gen END AS gen,
       TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM erp_cust_az12
"""

SILVER_LOCATIONS_SQL = """
SELECT replace(cid, '-', '') AS cid,
       CASE WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
            WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
            WHEN upper(rtrim(cntry, ' ')) IN ('NULL', '') THEN 'n/a'
            ELSE cntry END AS cntry,
       TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM erp_loc_a101
"""

SILVER_CATEGORIES_SQL = """
SELECT id, cat, subcat, maintenance, TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM erp_px_cat_g1v2
"""

# The six silver tables as common table expressions, for statements over later layers.
SILVER_CTES = (
    f"silver_customers AS ({SILVER_CUSTOMERS_SQL}),\n"
    f"silver_products AS ({SILVER_PRODUCTS_SQL}),\n"
    f"silver_sales AS ({SILVER_SALES_SQL}),\n"
    f"silver_demographics AS ({SILVER_DEMOGRAPHICS_SQL}),\n"
    f"silver_locations AS ({SILVER_LOCATIONS_SQL}),\n"
    f"silver_categories AS ({SILVER_CATEGORIES_SQL})"
)
