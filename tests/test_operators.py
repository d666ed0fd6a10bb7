"""Generic operators against brute force, on inputs with a hot key, NULLs and repeated rows."""

from __future__ import annotations

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.operators.keys import dense_key
from starloom.operators.prefix import prefix_scan
from starloom.operators.ranking import top_k_with_ties
from starloom.operators.stats import exact_median


def skewed_rows(n=3000, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = 7 if i % 3 == 0 else rng.choice([None, *range(50)])  # a third of rows share key 7
        rows.append((key, rng.choice(["a", "b", None]), rng.randint(-5, 5)))
    rows += rows[:40]  # exact repeats
    return rows


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_dense_key_is_one_to_n_in_order(spark, partitions):
    df = spark.createDataFrame(skewed_rows(), "k int, s string, v int").repartition(partitions)
    keyed = dense_key(df, [F.col("k").asc_nulls_first()], "key", partitions=partitions).collect()
    keys = sorted(r.key for r in keyed)
    assert keys == list(range(1, len(keyed) + 1))
    ordered = sorted(keyed, key=lambda r: r.key)
    order = [(-1 if r.k is None else r.k) for r in ordered]
    assert order == sorted(order)
    expected = spark.createDataFrame(skewed_rows(), "k int, s string, v int").withColumn(
        "key", F.row_number().over(Window.orderBy(F.col("k").asc_nulls_first(),
                                                  F.col("s").asc_nulls_first(),
                                                  F.col("v").asc_nulls_first()))
    )
    assert Counter(tuple(r) for r in keyed) == Counter(tuple(r) for r in expected.collect())


def test_dense_key_spreads_a_hot_key_over_partitions(spark):
    df = spark.createDataFrame(skewed_rows(), "k int, s string, v int")
    keyed = dense_key(df, [F.col("k").asc_nulls_first()], "key", partitions=8)
    hot = keyed.where(F.col("k") == 7).select(F.spark_partition_id().alias("p")).distinct()
    assert hot.count() > 1


@pytest.mark.parametrize("how", ["sum", "max"])
def test_prefix_scan_against_brute_force(spark, how):
    rng = random.Random(3)
    rows = [(i, rng.randint(-100, 100)) for i in range(2000)]
    df = spark.createDataFrame(rows, "pos int, v int")
    out = prefix_scan(df, [F.col("pos").asc()], "v", "before", how=how, partitions=5).collect()
    got = {r.pos: r.before for r in out}
    run = None
    for pos, v in rows:
        if how == "sum":
            assert got[pos] == (run or 0)
            run = (run or 0) + v
        else:
            assert got[pos] == run
            run = v if run is None else max(run, v)


def test_exact_median_against_statistics(spark):
    rng = random.Random(5)
    rows = [(g, rng.choice([None, rng.randint(0, 30)])) for g in ("a", "b", "c") for _ in range(rng.randint(1, 400))]
    rows += [("hot", 1)] * 1000 + [("hot", 2)] * 999
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    for g in {g for g, _ in rows}:
        vals = [v for gg, v in rows if gg == g and v is not None]
        if vals:
            assert got[g] == pytest.approx(statistics.median(vals))


def test_top_k_keeps_boundary_ties(spark):
    df = spark.createDataFrame([("x", 10), ("y", 9), ("z", 9), ("w", 8)], "id string, r int")
    got = sorted((r.id, r.rank) for r in top_k_with_ties(df, F.col("r"), 2).collect())
    assert got == [("x", 1), ("y", 2), ("z", 2)]


def test_product_pairs_split_large_orders_exactly(spark):
    from itertools import combinations

    from starloom.plans.products import product_pairs_same_order

    rng = random.Random(11)
    rows = [("BIG", f"p{i} ") for i in range(60)]  # one large order, padded keys
    rows += [(f"O{o}", f"P{rng.randint(0, 70)}") for o in range(300) for _ in range(rng.randint(1, 4))]
    rows += [("O1", None), (None, "p1")]
    df = spark.createDataFrame(rows, "sls_ord_num string, sls_prd_key string")
    got = {(r.product_a, r.product_b): r.orders
           for r in product_pairs_same_order(df, large_order=10, splits=4).collect()}
    want = Counter()
    orders = {}
    for o, p in rows:
        if o is not None and p is not None:
            orders.setdefault(o, set()).add(p.rstrip(" ").upper())
    for products in orders.values():
        for a, b in combinations(sorted(products), 2):
            want[(a, b)] += 1
    assert got == dict(want)


def test_invalid_dates_can_fail_the_load(spark):
    from starloom.functions.dates import parse_int_date

    ok = spark.createDataFrame([(20240229,), (0,), (2023011,), (None,)], "d int")
    assert ok.select(parse_int_date(F.col("d"), "error")).count() == 4
    bad = spark.createDataFrame([(20230230,)], "d int")
    with pytest.raises(Exception, match="not a yyyyMMdd date"):
        bad.select(parse_int_date(F.col("d"), "error")).collect()


def test_running_min_of_group_structs_stays_within_the_group(spark):
    rng = random.Random(13)
    rows = [(g, i, rng.randint(0, 1000)) for g in range(6) for i in range(rng.choice([1, 2, 50, 400]))]
    rows += [(99, i, rng.randint(0, 1000)) for i in range(1500)]  # one group holding most rows
    df = spark.createDataFrame(rows, "g int, i int, t int").select(
        "g", "i", "t", F.struct(F.col("g").alias("d"), F.col("t").alias("t")).alias("v")
    )
    out = prefix_scan(df, [F.col("g").desc(), F.col("i").desc()], "v", "later", how="min", partitions=7)
    got = {(r.g, r.i): (r.later.t if r.later is not None and r.later.d == r.g else None)
           for r in out.collect()}
    for g, i, _ in rows:
        later = [t for gg, ii, t in rows if gg == g and ii > i]
        assert got[(g, i)] == (min(later) if later else None)
