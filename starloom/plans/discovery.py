"""What the tables themselves tell about their relations: which columns refer to which."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import fold
from .silver import SILVER_CTES, SILVER_JOBS


def _comparable(column: str, kind: str) -> tuple[str, Column]:
    """How values of a column are compared: their kind, and the value as text."""
    if kind == "string":
        return "text", fold(F.col(column))
    return ("date" if kind == "date" else "number"), F.col(column).cast("string")


def column_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Per ordered pair of columns that share a value, the share of the first one's values in the other.

    One aggregation collects the columns that hold each value, as the bits of a number, however many rows
    repeat it.  Values with the same set of columns are then counted together, so that pairs of columns
    are only formed for these sets and never for values.  Up to 63 columns can be compared.
    """
    columns = [(table, f.name, f.dataType.typeName()) for table, df in tables.items() for f in df.schema.fields]
    entries, number = [], 0
    for table, df in tables.items():
        own = []
        for f in df.schema.fields:
            kind, value = _comparable(f.name, f.dataType.typeName())
            own.append(F.struct(F.lit(1 << number).cast("bigint").alias("bit"), F.lit(kind).alias("kind"), value.alias("value")))
            number += 1
        entries.append(df.select(F.inline(F.array(*own))).where("value IS NOT NULL"))
    holders = reduce(DataFrame.unionByName, entries).groupBy("kind", "value").agg(F.bit_or("bit").alias("held"))
    sets = holders.groupBy("held").agg(F.count("*").alias("values"))
    names = F.array(*[F.struct(F.lit(1 << i).cast("bigint").alias("bit"), F.lit(t).alias("table"), F.lit(c).alias("column")) for i, (t, c, _) in enumerate(columns)])
    held = F.filter(names, lambda n: n["bit"].bitwiseAND(F.col("held")) != 0)
    pairs = sets.withColumn("one", F.explode(held)).withColumn("other", F.explode(held))
    counts = pairs.groupBy("one", "other").agg(F.sum("values").alias("shared"))
    same = F.col("one.bit") == F.col("other.bit")
    totals = counts.where(same).select(F.col("one").alias("of"), F.col("shared").alias("distinct_values"))
    return counts.where(~same).join(totals, F.col("one") == F.col("of")).select(
        F.col("one.table").alias("table_name"),
        F.col("one.column").alias("column_name"),
        F.col("other.table").alias("other_table"),
        F.col("other.column").alias("other_column"),
        "distinct_values",
        F.col("shared").alias("shared_values"),
        (F.col("shared") / F.col("distinct_values")).alias("share"),
    )


_COLUMNS = {
    "crm_cust_info": {"cst_id": "number", "cst_key": "text", "cst_firstname": "text", "cst_lastname": "text",
                      "cst_marital_status": "text", "cst_gndr": "text", "cst_create_date": "date"},
    "crm_prod_info": {"prd_id": "number", "cat_id": "text", "prd_key": "text", "prd_nm": "text", "prd_cost": "number",
                      "prd_line": "text", "prd_start_dt": "date", "prd_end_dt": "date"},
    "crm_sales_details": {"sls_ord_num": "text", "sls_prd_key": "text", "sls_cust_id": "number", "sls_order_dt": "date",
                          "sls_ship_dt": "date", "sls_due_dt": "date", "sls_sales": "number", "sls_quantity": "number",
                          "sls_price": "number"},
    "erp_cust_az12": {"cid": "text", "bdate": "date", "gen": "text"},
    "erp_loc_a101": {"cid": "text", "cntry": "text"},
    "erp_px_cat_g1v2": {"id": "text", "cat": "text", "subcat": "text", "maintenance": "text"},
}


def _values_sql(table: str, column: str, kind: str) -> str:
    value = f"replace(replace(upper(rtrim({column}, ' ')), 'ß', 'SS'), 'ẞ', 'SS')" if kind == "text" else f"CAST({column} AS VARCHAR)"
    return (f"SELECT DISTINCT '{table}' AS table_name, '{column}' AS column_name, '{kind}' AS kind, {value} AS value "
            f"FROM {SILVER_JOBS[table]} WHERE {column} IS NOT NULL")


COLUMN_REFERENCES_SQL = f"WITH {SILVER_CTES},\nheld AS (" + "\nUNION ALL\n".join(
    _values_sql(table, column, kind) for table, columns in _COLUMNS.items() for column, kind in columns.items()
) + """),
sizes AS (SELECT table_name, column_name, count(*) AS distinct_values FROM held GROUP BY ALL)
SELECT *, shared_values / distinct_values AS share FROM (
    SELECT a.table_name, a.column_name, b.table_name AS other_table, b.column_name AS other_column, s.distinct_values,
           count(*) AS shared_values
    FROM held a JOIN held b ON a.kind = b.kind AND a.value = b.value AND (a.table_name, a.column_name) <> (b.table_name, b.column_name)
    JOIN sizes s ON s.table_name = a.table_name AND s.column_name = a.column_name
    GROUP BY ALL
)"""
