"""Text keys and code decoding.

Two normal forms are used throughout the warehouse:

* ``fold(c)`` upper-cases and removes trailing spaces.  It is the key for every comparison and
  join between tables, so ``'n/a'`` equals ``'N/A'`` and ``'p-2 '`` equals ``'P-2'``.  Leading
  spaces still distinguish values.
* ``norm(c)`` also removes leading spaces.  It is the key for decoding short codes such as
  ``' m '``.

Only the space character is removed; tabs, carriage returns and no-break spaces stay.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: Column | str) -> Column:
    """Upper-case ``c`` and strip trailing spaces: the comparison and join key."""
    return F.upper(F.rtrim(_col(c)))


def norm(c: Column | str) -> Column:
    """Upper-case ``c`` and strip leading and trailing spaces: the code-decoding key."""
    return F.upper(F.trim(_col(c)))


def decode(
    c: Column | str,
    mapping: Mapping[str, str],
    default: str | Column | None = None,
    blanks: str | None = None,
) -> Column:
    """Map ``norm(c)`` through ``mapping``; the first matching code wins.

    Unmatched values become ``default``.  When ``blanks`` is given, values whose fold is empty or
    the text ``NULL`` become ``blanks`` and every other unmatched value passes through unchanged
    (padding included), while a real NULL stays NULL.  That is how the ERP gender and country
    columns are cleaned.
    """
    col = _col(c)
    key = norm(col)
    expr = None
    for code, label in mapping.items():
        cond = key == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if blanks is not None:
        blank = fold(col).isin("NULL", "")
        expr = F.when(blank, F.lit(blanks)) if expr is None else expr.when(blank, F.lit(blanks))
        return expr.otherwise(col)
    fallback = default if isinstance(default, Column) else F.lit(default)
    return fallback if expr is None else expr.otherwise(fallback)


def strip_prefix(c: Column | str, prefix: str, unmatched: str = "null") -> Column:
    """Remove a leading ``prefix`` matched in any letter case.

    Values without the prefix become NULL (``unmatched="null"``, the warehouse's rule, which makes
    those customers lose their ERP attributes) or stay unchanged (``unmatched="keep"``).
    """
    col = _col(c)
    has = F.upper(F.substring(col, 1, len(prefix))) == F.lit(prefix.upper())
    rest = F.substring(col, len(prefix) + 1, 2147483647)
    return F.when(has, rest) if unmatched == "null" else F.when(has, rest).otherwise(col)
