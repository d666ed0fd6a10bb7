"""The six bronze extracts and the landing area, read as Parquet with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()

BRONZE_SCHEMAS: dict[str, T.StructType] = {
    "crm_cust_info": T.StructType([
        T.StructField("cst_id", T.LongType()),
        T.StructField("cst_key", S),
        T.StructField("cst_firstname", S),
        T.StructField("cst_lastname", S),
        T.StructField("cst_marital_status", S),
        T.StructField("cst_gndr", S),
        T.StructField("cst_create_date", T.DateType()),
    ]),
    "crm_prod_info": T.StructType([
        T.StructField("prd_id", T.LongType()),
        T.StructField("prd_key", S),
        T.StructField("prd_nm", S),
        T.StructField("prd_cost", T.IntegerType()),
        T.StructField("prd_line", S),
        T.StructField("prd_start_dt", T.TimestampNTZType()),
        T.StructField("prd_end_dt", T.TimestampNTZType()),
    ]),
    "crm_sales_details": T.StructType([
        T.StructField("sls_ord_num", S),
        T.StructField("sls_prd_key", S),
        T.StructField("sls_cust_id", T.LongType()),
        T.StructField("sls_order_dt", T.IntegerType()),
        T.StructField("sls_ship_dt", T.IntegerType()),
        T.StructField("sls_due_dt", T.IntegerType()),
        T.StructField("sls_sales", T.IntegerType()),
        T.StructField("sls_quantity", T.IntegerType()),
        T.StructField("sls_price", T.IntegerType()),
    ]),
    "erp_cust_az12": T.StructType([
        T.StructField("cid", S),
        T.StructField("bdate", T.DateType()),
        T.StructField("gen", S),
    ]),
    "erp_loc_a101": T.StructType([
        T.StructField("cid", S),
        T.StructField("cntry", S),
    ]),
    "erp_px_cat_g1v2": T.StructType([
        T.StructField("id", S),
        T.StructField("cat", S),
        T.StructField("subcat", S),
        T.StructField("maintenance", S),
    ]),
}

BRONZE_TABLES = tuple(BRONZE_SCHEMAS)

LANDING_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("file_name", S),
    T.StructField("line_number", T.LongType()),
    T.StructField("line", S),
    T.StructField("arrived_at", T.TimestampNTZType()),
])


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives under an input folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``; bronze tables get their declared schema."""
    reader = spark.read
    if name in BRONZE_SCHEMAS:
        reader = reader.schema(BRONZE_SCHEMAS[name])
    elif name == "landing_lines":
        reader = reader.schema(LANDING_SCHEMA)
    return reader.parquet(table_path(root, name))


@dataclass(frozen=True)
class Bronze:
    """The six bronze extracts as lazy DataFrames."""

    crm_cust_info: DataFrame
    crm_prod_info: DataFrame
    crm_sales_details: DataFrame
    erp_cust_az12: DataFrame
    erp_loc_a101: DataFrame
    erp_px_cat_g1v2: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Bronze":
        """The six extracts under ``root``."""
        return cls(**{name: read_table(spark, root, name) for name in BRONZE_TABLES})

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
