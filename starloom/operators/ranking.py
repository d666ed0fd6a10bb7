"""Ranking with ties kept: competition rank (1 + number of strictly better rows)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(
    df: DataFrame,
    by: Column,
    k: int,
    partition: list[str] | None = None,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows whose competition rank by ``by`` (descending) is at most ``k``, ties at the boundary kept.

    Spark plans a window group limit below the exchange, so each task forwards at most its own
    top rows per group before the shuffle.
    """
    window = Window.partitionBy(*(partition or [])).orderBy(by.desc())
    return df.withColumn(rank_col, F.rank().over(window)).where(F.col(rank_col) <= k)
