"""Left lookups on folded text keys.  Adaptive execution decides which side is small enough to broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from ..functions.text import fold


def lookup(
    left: DataFrame,
    right: DataFrame,
    left_key: Column,
    right_key: Column,
    folded: bool = True,
) -> DataFrame:
    """Left outer equi-join; keys compared after :func:`fold` unless ``folded`` is False.

    NULL keys never match, unmatched left rows keep NULLs and repeated right keys multiply rows.
    """
    lk = fold(left_key) if folded else left_key
    rk = fold(right_key) if folded else right_key
    return left.join(right, lk == rk, "left")
