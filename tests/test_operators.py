import random

import pytest
from pyspark.sql import functions as F

from wayledger.operators.ordering import rolling_over_last, with_global_position
from wayledger.operators.percentiles import rank_index_stats
from wayledger.operators.relational import (
    MERGE_ROWCOUNT_ERROR,
    MergeCardinalityError,
    checked_left_join,
    keep_first,
)


def test_global_position_matches_sorted_order(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.choice([None, rnd.randint(0, 50)])) for i in range(400)]
    df = spark.createDataFrame(rows, "id int, t int").repartition(6)
    placed = with_global_position(df, [F.col("t").asc_nulls_last(), F.col("id")], "pos", "n")
    got = {r.id: (r.pos, r.n) for r in placed.collect()}
    expected = sorted(rows, key=lambda r: (r[1] is None, r[1] if r[1] is not None else 0, r[0]))
    assert {rid: pos for pos, (rid, _) in enumerate(expected)} == {k: v[0] for k, v in got.items()}
    assert {v[1] for v in got.values()} == {400}


def test_global_position_empty(spark):
    df = spark.createDataFrame([], "id int, t int")
    assert with_global_position(df, [F.col("t")], "pos").count() == 0


@pytest.mark.parametrize("block", [5, 7, 1000])
def test_rolling_last_n_brute_force(spark, block):
    rnd = random.Random(block)
    values = [rnd.choice([None, round(rnd.uniform(0, 20), 2)]) for _ in range(60)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "pos long, v double").repartition(3)
    out = rolling_over_last(df, "pos", 4, {"m": F.avg("v"), "c": F.count("v")}, block_size=block)
    got = {r.pos: (r.m, r.c) for r in out.collect()}
    assert len(got) == 60
    for i in range(60):
        frame = [v for v in values[max(0, i - 3): i + 1] if v is not None]
        mean = sum(frame) / len(frame) if frame else None
        assert got[i][1] == len(frame)
        if mean is None:
            assert got[i][0] is None
        else:
            assert got[i][0] == pytest.approx(mean)


def test_rank_index_percentiles_brute_force(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice("abc"), float(rnd.randint(0, 30))) for _ in range(500)] + [("d", 5.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in rank_index_stats(df, "g", "v").collect()}
    for g in "abcd":
        vals = sorted(v for k, v in rows if k == g)
        n = len(vals)
        assert got[g].n == n
        assert got[g].p50 == vals[int(n * 0.50)]
        assert got[g].p95 == vals[int(n * 0.95)]
        assert got[g].p99 == vals[int(n * 0.99)]
        assert got[g].min == vals[0] and got[g].max == vals[-1]
        assert got[g].mean == pytest.approx(sum(vals) / n)


def test_keep_first_takes_smallest_order(spark):
    df = spark.createDataFrame(
        [("a", 3, "late"), ("a", 1, "first"), ("b", 2, "only"), ("a", 2, "middle")], "k string, line int, v string"
    )
    got = {r.k: r.v for r in keep_first(df, ["k"], ["line"]).collect()}
    assert got == {"a": "first", "b": "only"}


def _bookings(spark, rows):
    return spark.createDataFrame(rows, "booking_id long, customer_id long, amount string")


def _customers(spark, rows):
    return spark.createDataFrame(rows, "customer_id long, name string")


def test_checked_join_keeps_rows_and_orphans(spark):
    bookings = _bookings(spark, [(101, 1, "XAF 1,500"), (102, 2, "2,000"), (103, 3, "3000"), (104, 9999, "1")])
    customers = _customers(spark, [(1, "Alice"), (2, "Bob"), (3, "Charlie")])
    out = checked_left_join(bookings, customers, "customer_id").collect()
    assert len(out) == 4
    assert {r.booking_id: r.name for r in out}[104] is None


def test_checked_join_empty_left(spark):
    bookings = _bookings(spark, [])
    customers = _customers(spark, [(1, "Alice")])
    assert checked_left_join(bookings, customers, "customer_id").count() == 0


def test_checked_join_fails_on_repeated_match(spark):
    bookings = _bookings(spark, [(101, 1, "1")])
    customers = _customers(spark, [(1, "Alice"), (1, "Alice"), (2, "Bob")])
    with pytest.raises(MergeCardinalityError, match=MERGE_ROWCOUNT_ERROR.replace(".", r"\.")):
        checked_left_join(bookings, customers, "customer_id")


def test_checked_join_ignores_unused_duplicates(spark):
    bookings = _bookings(spark, [(101, 1, "1")])
    customers = _customers(spark, [(1, "Alice"), (2, "Bob"), (2, "Bob")])
    assert checked_left_join(bookings, customers, "customer_id").count() == 1
