"""Dense surrogate keys 1..N in a global order, without funnelling rows through one task.

A plain ``row_number()`` over an unpartitioned window moves the whole table into a single
partition.  Instead the rows are range-partitioned on the sort key followed by every remaining
column (so a run of rows sharing a hot sort key still spreads over several partitions, and the
order is total up to identical rows), sorted within each partition and written once to the shared
folder so that positions are fixed.  Per-partition counts (one row per partition, a bounded
table) give each partition its offset, which is broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .prefix import materialize


def dense_key(
    df: DataFrame,
    order: list[Column],
    key: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``key`` numbering all rows 1..N by ``order``; rows equal in ``order`` get consecutive keys.

    ``order`` holds sort expressions such as ``F.col("x").asc_nulls_first()``.  Rows equal in
    ``order`` are numbered by their remaining columns in column order (ascending, NULL first),
    so the keys depend only on the rows, not on how they are partitioned.  The numbered rows
    are written to the shared folder before keys are assigned, so keys are stable for every
    later use of the returned DataFrame.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    full = [*order, *[F.col(c).asc_nulls_first() for c in df.columns]]
    staged = materialize(
        df.repartitionByRange(partitions, *full)
        .sortWithinPartitions(*full)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id()),
        key,
    )
    counts = staged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_seq").alias("_first")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    numbered = staged.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(
        key, (F.col("_offset") + F.col("_seq") - F.col("_first") + F.lit(1)).cast("long")
    ).drop("_part", "_seq", "_first", "_offset")


def carried_keys(rows: DataFrame, old: DataFrame, key: str, identity: Column) -> DataFrame:
    """Add ``key`` to ``rows``, taking over the keys that an earlier table gave.

    ``old`` has the columns of ``rows`` and ``key``.  A row that is the same in all columns keeps its key.
    The others take over the keys left free by rows of the same ``identity``, so that a changed row
    usually keeps its key as well, and what is left gets new keys beyond the greatest.
    """
    columns = rows.columns
    same = Window.partitionBy(*columns)
    numbered = rows.withColumn("_copy", F.row_number().over(same.orderBy(F.lit(0))))
    known = old.select(*[F.col(c).alias(f"_old_{c}") for c in columns], key).withColumn(
        "_old__copy", F.row_number().over(Window.partitionBy(*[f"_old_{c}" for c in columns]).orderBy(key))
    )
    equal = [F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in [*columns, "_copy"]]
    matched = materialize(numbered.join(known, equal, "left").select(*columns, key), "kept-keys")

    kept = matched.where(F.col(key).isNotNull())
    ordinal = F.row_number().over(Window.partitionBy("_identity").orderBy(*[F.col(c).asc_nulls_first() for c in columns]))
    changed = matched.where(F.col(key).isNull()).drop(key).withColumn("_identity", identity).withColumn("_ordinal", ordinal)
    free = old.join(kept.select(key), key, "left_anti").select(identity.alias("_free"), key)
    free = free.withColumn("_free_ordinal", F.row_number().over(Window.partitionBy("_free").orderBy(key)))
    taken = materialize(
        changed.join(free, F.col("_identity").eqNullSafe(F.col("_free")) & (F.col("_ordinal") == F.col("_free_ordinal")), "left").select(*columns, key),
        "taken-keys",
    )
    greatest = old.agg(F.max(key)).first()[0] or 0
    added = dense_key(taken.where(F.col(key).isNull()).drop(key), [F.col(columns[0]).asc_nulls_first()], key)
    added = added.withColumn(key, F.col(key) + F.lit(greatest))
    return kept.unionByName(taken.where(F.col(key).isNotNull())).unionByName(added)
