"""Fixed-point text of alert messages, against Python's own."""

import random

from pyspark.sql import functions as F

from wayledger.functions.formatting import fixed


def test_fixed_text_rounds_like_python(spark):
    rng = random.Random(5)
    halfway = [n / 1000 for n in range(5, 20_000, 10)] + [n / 20 for n in range(1, 2_000, 2)] + [n / 8 for n in range(200)]
    values = halfway + [rng.uniform(-60, 60) for _ in range(3_000)] + [10 ** rng.uniform(-9, 11) for _ in range(3_000)]
    values += [0.0, 0.995, 999999.995, -0.001, 1e11 + 0.5]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    for r in rows.select("v", fixed(F.col("v"), 1).alias("one"), fixed(F.col("v"), 2).alias("two")).collect():
        assert (r.one, r.two) == (f"{r.v:.1f}", f"{r.v:.2f}"), r.v


def test_fixed_text_of_what_is_no_number(spark):
    rows = spark.createDataFrame([(None,), (float("nan"),)], "v double")
    assert [r[0] for r in rows.select(fixed(F.col("v"), 2)).collect()] == [None, None]
