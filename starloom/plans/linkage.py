"""Finds the ERP ids of customers whom the exact match of keys misses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import fold
from .silver import SILVER_CTES, Silver


def one_left_out(text: Column) -> Column:
    """A text and all texts with one of its characters left out.

    Two texts that are one slip apart have one of these in common.
    """
    places = F.sequence(F.lit(0), F.length(text))
    return F.array_distinct(F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))))


def one_slip(a: Column, b: Column) -> Column:
    """True where one character is changed, added or removed, or two neighbouring ones are swapped."""
    places = F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1)))
    swapped = F.exists(places, lambda i: F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.length(a))
    ) == b)
    return (F.levenshtein(a, b) == 1) | ((F.length(a) == F.length(b)) & (a != b) & swapped)


def _candidates(numbers: DataFrame, matched: DataFrame, ids: DataFrame, source: str) -> DataFrame:
    """Rows of one source: missed numbers with the ids that are equal or one slip away.

    Each text meets only those that share a text with one character left out, so groups are as small as
    the alphabet and the length of a number allow.
    """
    missed = numbers.join(matched, numbers["customer_number"] == matched["id"], "left_anti")
    exact = missed.join(ids, F.col("customer_number") == F.col("erp_id")).select("customer_number", "erp_id", F.lit(0).alias("slips"))
    open_numbers = missed.join(exact.select("customer_number"), "customer_number", "left_anti")
    open_ids = ids.join(numbers, F.col("erp_id") == F.col("customer_number"), "left_anti")
    left = open_numbers.select("customer_number", F.explode(one_left_out(F.col("customer_number"))).alias("shared"))
    right = open_ids.select("erp_id", F.explode(one_left_out(F.col("erp_id"))).alias("shared"))
    near = left.join(right, "shared").where(one_slip(F.col("customer_number"), F.col("erp_id")))
    near = near.select("customer_number", "erp_id", F.lit(1).alias("slips")).distinct()
    return exact.union(near).select(F.lit(source).alias("source"), "customer_number", "erp_id", "slips")


def match_missed_customers(silver: Silver, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Per source and missed customer number, the ERP ids that belong to it or differ by one slip.

    ``demographics`` and ``locations`` are the bronze tables, whose ids still have what cleaning drops.  An
    id that equals a customer number belongs to that customer alone, and a number with such an id takes
    no other.
    """
    numbers = silver.crm_cust_info.select(fold(F.col("cst_key")).alias("customer_number")).where("customer_number IS NOT NULL").distinct()

    def matched(table: DataFrame) -> DataFrame:
        return table.select(fold(F.col("cid")).alias("id")).where("id IS NOT NULL").distinct()

    def cleaned(table: DataFrame, clean) -> DataFrame:
        return table.select(clean(F.ltrim(fold(F.col("cid")))).alias("erp_id")).where("erp_id IS NOT NULL").distinct()

    people = cleaned(demographics, lambda cid: F.regexp_replace(cid, "^NAS", ""))
    places = cleaned(locations, lambda cid: F.replace(cid, F.lit("-"), F.lit("")))
    return _candidates(numbers, matched(silver.erp_cust_az12), people, "erp_cust_az12").union(
        _candidates(numbers, matched(silver.erp_loc_a101), places, "erp_loc_a101")
    )


def _source_sql(source: str, silver: str, clean: str) -> str:
    return f"""SELECT '{source}' AS source, n.customer_number, i.erp_id, CAST(n.customer_number <> i.erp_id AS INTEGER) AS slips
FROM (SELECT * FROM numbers WHERE customer_number NOT IN (SELECT upper(rtrim(cid, ' ')) FROM {silver} WHERE cid IS NOT NULL)) n
JOIN (SELECT DISTINCT {clean} AS erp_id FROM (SELECT ltrim(upper(rtrim(cid, ' ')), ' ') AS cid FROM {source} WHERE cid IS NOT NULL)) i
  ON i.erp_id = n.customer_number
  OR damerau_levenshtein(i.erp_id, n.customer_number) = 1 AND i.erp_id NOT IN (SELECT customer_number FROM numbers)
QUALIFY slips = min(slips) OVER (PARTITION BY n.customer_number)"""


MATCH_MISSED_CUSTOMERS_SQL = f"""WITH {SILVER_CTES},
numbers AS (SELECT DISTINCT upper(rtrim(cst_key, ' ')) AS customer_number FROM silver_customers WHERE cst_key IS NOT NULL)
{_source_sql("erp_cust_az12", "silver_demographics", "regexp_replace(cid, '^NAS', '')")}
UNION ALL
{_source_sql("erp_loc_a101", "silver_locations", "replace(cid, '-', '')")}"""
