"""Parse delivered CSV lines (the landing area) into typed bronze rows and rejects.

Each delivered file arrives as rows of ``(delivery_id, file_name, line_number, line,
arrived_at)``.  Line 1 of a delivery is the header and is skipped; a line read twice (same
delivery and line number) counts once.  One trailing carriage return is dropped and the rest is
split on every comma: quotes are ordinary characters.  Fields bind by position; an empty field is
NULL and any other text is kept exactly, spaces included.

A line is valid when it has exactly the file's number of fields and every field passes its type's
rule; otherwise it is rejected with reason ``field_count`` or ``bad_value``.  The rules are plain
Spark expressions, so parsing runs inside whole-stage code generation with no Python per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TEXT_MAX = 50

# "$" would also match before a final line break.
INT_PATTERN = r"^-?[0-9]+\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"

_SPARK_TYPES = {
    "text": T.StringType(),
    "int32": T.IntegerType(),
    "int64": T.LongType(),
    "date": T.DateType(),
    "timestamp": T.TimestampNTZType(),
}


@dataclass(frozen=True)
class FileSpec:
    """One delivered file: its path in the landing area, bronze table and ordered typed fields."""

    file_name: str
    table: str
    fields: tuple[tuple[str, str], ...]
    header: str

    @property
    def columns(self) -> list[str]:
        return [name for name, _ in self.fields]

    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField("delivery_id", T.LongType()), T.StructField("line_number", T.LongType())]
            + [T.StructField(n, _SPARK_TYPES[k]) for n, k in self.fields]
        )


def _spec(file_name: str, table: str, fields: list[tuple[str, str]], header: str) -> FileSpec:
    return FileSpec(file_name, table, tuple(fields), header)


# The six delivered files, their bronze tables, field types in file order and expected headers.
FILES: dict[str, FileSpec] = {
    s.table: s
    for s in [
        _spec("source_crm/cust_info.csv", "crm_cust_info", [
            ("cst_id", "int64"), ("cst_key", "text"), ("cst_firstname", "text"),
            ("cst_lastname", "text"), ("cst_marital_status", "text"), ("cst_gndr", "text"),
            ("cst_create_date", "date"),
        ], "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date"),
        _spec("source_crm/prd_info.csv", "crm_prod_info", [
            ("prd_id", "int64"), ("prd_key", "text"), ("prd_nm", "text"), ("prd_cost", "int32"),
            ("prd_line", "text"), ("prd_start_dt", "timestamp"), ("prd_end_dt", "timestamp"),
        ], "prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt"),
        _spec("source_crm/sales_details.csv", "crm_sales_details", [
            ("sls_ord_num", "text"), ("sls_prd_key", "text"), ("sls_cust_id", "int64"),
            ("sls_order_dt", "int32"), ("sls_ship_dt", "int32"), ("sls_due_dt", "int32"),
            ("sls_sales", "int32"), ("sls_quantity", "int32"), ("sls_price", "int32"),
        ], "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,"
           "sls_quantity,sls_price"),
        _spec("source_erp/CUST_AZ12.csv", "erp_cust_az12", [
            ("cid", "text"), ("bdate", "date"), ("gen", "text"),
        ], "CID,BDATE,GEN"),
        _spec("source_erp/LOC_A101.csv", "erp_loc_a101", [
            ("cid", "text"), ("cntry", "text"),
        ], "CID,CNTRY"),
        _spec("source_erp/PX_CAT_G1V2.csv", "erp_px_cat_g1v2", [
            ("id", "text"), ("cat", "text"), ("subcat", "text"), ("maintenance", "text"),
        ], "ID,CAT,SUBCAT,MAINTENANCE"),
    ]
}

FILES_BY_NAME: dict[str, FileSpec] = {s.file_name: s for s in FILES.values()}


def drop_trailing_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def _typed(raw: Column, kind: str) -> tuple[Column, Column]:
    """(value, ok) for one raw field; an empty field is a valid NULL."""
    empty = raw == F.lit("")
    if kind == "text":
        return F.when(~empty, raw), F.length(raw) <= TEXT_MAX
    if kind in ("int32", "int64"):
        value = raw.try_cast("int" if kind == "int32" else "bigint")
        ok = empty | (raw.rlike(INT_PATTERN) & value.isNotNull())
    elif kind == "date":
        value = raw.try_cast("date")
        ok = empty | (raw.rlike(DATE_PATTERN) & value.isNotNull())
    elif kind == "timestamp":
        value = raw.try_cast("timestamp_ntz")
        ok = empty | (raw.rlike(TIMESTAMP_PATTERN) & value.isNotNull())
    else:
        raise ValueError(f"unknown field kind {kind!r}")
    return F.when(~empty & ok, value), ok


def data_lines(landing: DataFrame) -> DataFrame:
    """Distinct data lines (line 1 is the header); a line read twice is kept once."""
    return landing.where(F.col("line_number") > 1).dropDuplicates(["delivery_id", "line_number"])


def split_fields(line: Column) -> Column:
    """The fields of a line: one trailing carriage return dropped, split on every comma."""
    return F.split(drop_trailing_cr(line), ",", -1)


def parse_fields(fields: Column, spec: FileSpec) -> tuple[list[Column], Column]:
    """Typed values (aliased by column name) and the reject reason (NULL when valid) of a line.

    ``fields`` is the array from :func:`split_fields`.  The reason is ``field_count`` when the
    line does not have the file's number of fields, else ``bad_value`` when a field breaks its
    type's rule.
    """
    values, oks = [], []
    for i, (name, kind) in enumerate(spec.fields):
        value, ok = _typed(F.get(fields, i), kind)
        values.append(value.alias(name))
        oks.append(F.coalesce(ok, F.lit(False)))
    count_ok = F.size(fields) == F.lit(len(spec.fields))
    all_ok = oks[0]
    for ok in oks[1:]:
        all_ok = all_ok & ok
    reason = F.when(~count_ok, F.lit("field_count")).when(~all_ok, F.lit("bad_value"))
    return values, reason


def reject_reason(line: Column, file_name: Column) -> Column:
    """Reject reason of a data line of any of the six known files (NULL when it parses)."""
    fields = split_fields(line)
    out = F.lit(None).cast("string")
    for spec in FILES.values():
        _, reason = parse_fields(fields, spec)
        out = F.when(file_name == F.lit(spec.file_name), reason).otherwise(out)
    return out


def parse_lines(lines: DataFrame, spec: FileSpec) -> DataFrame:
    """Parse one file's data lines: typed fields plus ``_reason`` (NULL for a valid line).

    ``lines`` must already hold distinct data lines (see :func:`data_lines`).
    """
    mine = lines.where(F.col("file_name") == F.lit(spec.file_name)).withColumn(
        "_fields", split_fields(F.col("line"))
    )
    values, reason = parse_fields(F.col("_fields"), spec)
    return mine.select(
        "delivery_id", "file_name", "line_number", "line", "arrived_at", *values,
        reason.alias("_reason"),
    )


def valid_rows(parsed: DataFrame, spec: FileSpec) -> DataFrame:
    """Rows of parsed lines that passed every rule: delivery id, line number and the typed fields.
    """
    return parsed.where(F.col("_reason").isNull()).select("delivery_id", "line_number", *spec.columns)


def reject_rows(parsed: DataFrame) -> DataFrame:
    """Rows of parsed lines that failed a rule: the raw line and the reason."""
    return parsed.where(F.col("_reason").isNotNull()).select(
        "delivery_id", "file_name", "line_number", "line", F.col("_reason").alias("reason")
    )


def load_file(landing: DataFrame, spec: FileSpec) -> DataFrame:
    """Valid typed rows of one delivered file over the whole landing area."""
    return valid_rows(parse_lines(data_lines(landing), spec), spec)


def rejects_of(lines: DataFrame) -> DataFrame:
    """Rejected lines among distinct data lines of the six known files, in one pass."""
    known = lines.where(F.col("file_name").isin(*FILES_BY_NAME))
    reason = reject_reason(F.col("line"), F.col("file_name"))
    return known.select(
        "delivery_id", "file_name", "line_number", "line", reason.alias("reason")
    ).where(F.col("reason").isNotNull())



def header_ok(line: Column, file_name: Column) -> Column:
    """True when a header line equals its file's header, ignoring a leading BOM and trailing CR."""
    text = F.regexp_replace(drop_trailing_cr(line), "^\ufeff", "")
    expected = F.lit(None).cast("string")
    for spec in FILES.values():
        expected = F.when(file_name == F.lit(spec.file_name), F.lit(spec.header)).otherwise(expected)
    return F.coalesce(text == expected, F.lit(False))


def _field_ok_sql(f: str, kind: str) -> str:
    if kind == "text":
        return f"length({f}) <= {TEXT_MAX}"
    if kind in ("int32", "int64"):
        sql_type = "INTEGER" if kind == "int32" else "BIGINT"
        return f"({f} = '' OR (regexp_full_match({f}, '-?[0-9]+') AND try_cast({f} AS {sql_type}) IS NOT NULL))"
    if kind == "date":
        return (f"({f} = '' OR (regexp_full_match({f}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"AND try_cast({f} AS DATE) IS NOT NULL))")
    return (f"({f} = '' OR (regexp_full_match({f}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}"
            f"( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') AND try_cast({f} AS TIMESTAMP) IS NOT NULL))")


_SQL_TYPES = {"text": "VARCHAR", "int32": "INTEGER", "int64": "BIGINT", "date": "DATE",
              "timestamp": "TIMESTAMP"}

# Distinct data lines with their fields, as DuckDB sees them.
_DATA_LINES_SQL = """
SELECT delivery_id, file_name, line_number, line, arrived_at,
       string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END,
                    ',') AS f
FROM landing_lines WHERE line_number > 1
QUALIFY row_number() OVER (PARTITION BY delivery_id, line_number ORDER BY arrived_at) = 1
"""


def parsed_lines_sql(spec: FileSpec) -> str:
    """DuckDB rows of one file's distinct data lines: the reject reason and, when valid, a
    struct ``v`` of typed fields."""
    fields = [f"f[{i + 1}]" for i in range(len(spec.fields))]
    values = ", ".join(
        f"{name} := CASE WHEN {f} = '' THEN NULL ELSE try_cast({f} AS {_SQL_TYPES[kind]}) END"
        for f, (name, kind) in zip(fields, spec.fields)
    )
    oks = " AND ".join(_field_ok_sql(f, kind) for f, (_, kind) in zip(fields, spec.fields))
    return f"""
SELECT delivery_id, file_name, line_number, line, arrived_at,
       CASE WHEN len(f) <> {len(spec.fields)} THEN 'field_count'
            WHEN NOT ({oks}) THEN 'bad_value' END AS reason,
       CASE WHEN len(f) = {len(spec.fields)} AND ({oks}) THEN struct_pack({values}) END AS v
FROM ({_DATA_LINES_SQL}) AS d WHERE file_name = '{spec.file_name}'
"""


def load_sql(spec: FileSpec) -> str:
    cols = ", ".join(f"v.{name} AS {name}" for name in spec.columns)
    return (f"SELECT delivery_id, line_number, {cols} FROM ({parsed_lines_sql(spec)}) AS p "
            f"WHERE reason IS NULL")


# DuckDB statements over the landing table stating what each bronze load returns.
LOAD_BRONZE_SALES_CSV_SQL = load_sql(FILES["crm_sales_details"])
LOAD_BRONZE_CUSTOMERS_CSV_SQL = load_sql(FILES["crm_cust_info"])
LOAD_BRONZE_PRODUCTS_CSV_SQL = load_sql(FILES["crm_prod_info"])
LOAD_BRONZE_DEMOGRAPHICS_CSV_SQL = load_sql(FILES["erp_cust_az12"])
LOAD_BRONZE_LOCATIONS_CSV_SQL = load_sql(FILES["erp_loc_a101"])
LOAD_BRONZE_CATEGORIES_CSV_SQL = load_sql(FILES["erp_px_cat_g1v2"])
INCREMENTAL_SALES_LOAD_SQL = LOAD_BRONZE_SALES_CSV_SQL

BRONZE_REJECT_LINES_SQL = "\nUNION ALL\n".join(
    f"SELECT delivery_id, file_name, line_number, line, reason FROM ({parsed_lines_sql(spec)}) AS p "
    f"WHERE reason IS NOT NULL"
    for spec in FILES.values()
)

LOAD_BRONZE_SQL = "SELECT file_name, count(*) AS data_lines, count(*) FILTER (WHERE reason IS NULL) AS rows_loaded, count(*) FILTER (WHERE reason IS NOT NULL) AS rows_rejected FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT file_name, reason FROM ({parsed_lines_sql(spec)}) AS p" for spec in FILES.values()
) + "\n) AS all_lines GROUP BY file_name"
