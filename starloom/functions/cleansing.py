"""Cleansing rules: each maps raw bronze columns to one cleaned column.

The code tables below are the warehouse's published decodings.  Two of them are surprising and are
kept on purpose because downstream reports were built on them:

* ERP gender maps ``F`` to ``Male`` and ``M`` to ``Female`` (the opposite of the CRM rule).  Pass
  ``ERP_GENDER_CORRECTED`` to :func:`decode_erp_gender` for the intuitive mapping.
* ERP customer ids without the ``NAS`` prefix become NULL, so those customers lose their
  demographics.  ``strip_key_prefix(..., unmatched="keep")`` keeps them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import decode, fold, strip_prefix

# CRM marital status codes and their labels; anything else becomes 'N/A'.
MARITAL_STATUS = {"M": "Married", "S": "Single"}
# CRM gender codes and their labels; anything else (even 'Male') becomes 'N/A'.
CRM_GENDER = {"M": "Male", "F": "Female"}
# CRM product line codes and their labels; anything else becomes 'n/a'.
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
# ERP gender codes as the warehouse decodes them (labels swapped relative to CRM).
ERP_GENDER = {"F": "Male", "M": "Female"}
# ERP gender codes with the labels the codes suggest.
ERP_GENDER_CORRECTED = {"F": "Female", "M": "Male"}
# ERP country codes and the country names they stand for.
COUNTRY_CODES = {"DE": "Germany", "US": "United States", "USA": "United States"}

BIRTHDATE_LOW = dt.date(1925, 1, 1)


def trim_name(c: Column) -> Column:
    """Strip leading and trailing spaces from a name; inner spacing and case stay."""
    return F.trim(c)


def decode_marital_status(c: Column) -> Column:
    """CRM marital status: 'M' -> 'Married', 'S' -> 'Single' (trimmed, any case); anything else, NULL
    included, -> 'N/A'.
    """
    return decode(c, MARITAL_STATUS, default="N/A")


def decode_crm_gender(c: Column) -> Column:
    """CRM gender: 'M' -> 'Male', 'F' -> 'Female' (trimmed, any case); anything else, even 'Male', ->
    'N/A'.
    """
    return decode(c, CRM_GENDER, default="N/A")


def decode_product_line(c: Column) -> Column:
    """Product line code to its name ('M', 'R', 'S', 'T'); anything else -> 'n/a'."""
    return decode(c, PRODUCT_LINE, default="n/a")


def decode_erp_gender(c: Column, mapping: dict[str, str] = ERP_GENDER) -> Column:
    """Decode ERP gender; blanks and the text NULL give 'n/a', other values pass unchanged."""
    return decode(c, mapping, blanks="n/a")


def standardize_country(c: Column) -> Column:
    """Expand country codes; blanks and the text NULL give 'n/a', other values pass unchanged."""
    return decode(c, COUNTRY_CODES, blanks="n/a")


def category_id(prd_key: Column) -> Column:
    """Characters 1-5 of the CRM product key with '-' changed to '_' (the ERP category id)."""
    return F.replace(F.substring(prd_key, 1, 5), F.lit("-"), F.lit("_"))


def product_number(prd_key: Column) -> Column:
    """The CRM product key from character 7 on: the product number sales lines refer to."""
    return F.substring(prd_key, 7, 2147483647)


def default_cost(c: Column) -> Column:
    """Missing cost becomes 0; negative costs pass unchanged."""
    return F.coalesce(c, F.lit(0))


def strip_key_prefix(c: Column, prefix: str = "NAS", unmatched: str = "null") -> Column:
    """ERP customer id without its 'NAS' prefix (any case); ids without it become NULL unless
    ``unmatched='keep'``.
    """
    return strip_prefix(c, prefix, unmatched)


def strip_key_separators(c: Column) -> Column:
    """Customer number with every hyphen removed (case and spaces kept)."""
    return F.replace(c, F.lit("-"), F.lit(""))


def bound_birthdate(c: Column, as_of: dt.datetime, low: dt.date = BIRTHDATE_LOW) -> Column:
    """Keep birth dates from ``low`` to the as-of date, both bounds included; NULL otherwise."""
    return F.when(c.between(F.lit(low), F.lit(as_of.date())), c)


def repair_sales(sales: Column, qty: Column, price: Column) -> Column:
    """Recompute the amount as quantity x |price| when it is missing, not positive or inconsistent.

    Reads the original price: a NULL product keeps a positive amount; a zero price zeroes it.
    """
    expected = qty * F.abs(price)
    bad = sales.isNull() | (sales <= 0) | (expected.isNotNull() & (sales != expected))
    return F.when(bad, expected).otherwise(sales)


def derive_price(sales: Column, qty: Column, price: Column) -> Column:
    """Keep a positive price; otherwise |original amount| divided by quantity, truncated to zero."""
    derived = F.call_function("div", F.abs(sales), F.nullif(qty, F.lit(0)))
    return F.when(price > 0, price).otherwise(derived.cast("int"))


def prefer_source(primary: Column, fallback: Column, unknown: str = "n/a") -> Column:
    """Take ``primary`` unless it is NULL or folds to 'N/A'; then ``fallback``; then ``unknown``."""
    usable = primary.isNotNull() & (fold(primary) != F.lit("N/A"))
    return F.when(usable, primary).otherwise(F.coalesce(fallback, F.lit(unknown)))
