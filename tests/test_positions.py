"""Positions over data that fills many partitions, with Spark's default settings."""

import pytest
from pyspark.sql import functions as F

from wayledger.operators.ordering import with_global_position
from wayledger.operators.percentiles import medians, values_at_ranks


@pytest.fixture
def default_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_every_row_of_a_wide_table_gets_its_own_position(spark, default_partitions):
    n = 3_000_000
    rows = spark.range(n).select(
        F.xxhash64("id").alias("key"), "id", F.sha2(F.col("id").cast("string"), 256).alias("wide"), F.rand(3).alias("other")
    )
    placed = with_global_position(rows, [F.col("key")], "pos", "total")
    found = placed.agg(F.count("*"), F.min("pos"), F.max("pos"), F.count_distinct("pos"), F.max("total")).first()
    assert tuple(found) == (n, 0, n - 1, n, n)


def test_medians_for_all_group_sizes(spark):
    rows = [(size, float((i * 7) % size)) for size in range(1, 201) for i in range(size)] + [(None, 1.0), (None, 2.0)]
    df = spark.createDataFrame(rows, "g int, v double")
    values = {}
    for g, v in rows:
        values.setdefault(g, []).append(v)
    found = {r.g: r.m for r in medians(df, ["g"], "v", "m").collect()}
    for g, own in values.items():
        own.sort()
        assert found[g] == (own[(len(own) - 1) // 2] + own[len(own) // 2]) / 2
    ninth = values_at_ranks(df, ["g"], "v", {"p": lambda n: F.floor((n - 1) * 0.9)})
    assert all(r.p == values[r.g][int((r.n - 1) * 0.9)] for r in ninth.collect())
