"""Customer numbers that differ by one slip, against all pairs; the numbers are made up."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from starloom.plans.linkage import one_left_out, one_slip


def slips(text, letters):
    """All texts one slip away."""
    for i in range(len(text) + 1):
        yield from (text[:i] + c + text[i:] for c in letters)
        yield from (text[:i] + c + text[i + 1 :] for c in letters if i < len(text))
        yield text[:i] + text[i + 1 :]
        yield text[:i] + text[i + 1 : i + 2] + text[i : i + 1] + text[i + 2 :]


def test_all_slips_are_found_and_nothing_else(spark):
    pick = random.Random(8)
    texts = sorted({"".join(pick.choices("AB1", k=pick.randint(0, 6))) for _ in range(150)})
    table = spark.createDataFrame([(t,) for t in texts], "a string")
    sides = table.select("a", F.explode(one_left_out(F.col("a"))).alias("shared"))
    pairs = sides.join(sides.withColumnRenamed("a", "b"), "shared").where(one_slip(F.col("a"), F.col("b")))
    expected = {(a, b) for a, b in itertools.product(texts, texts) if a != b and b in set(slips(a, "AB1"))}
    assert {(r.a, r.b) for r in pairs.select("a", "b").distinct().collect()} == expected
