import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wayledger.functions.parsing import parse_money, status_is, truthy_flag, with_timestamp


def _ts(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    parsed = with_timestamp(df, "t", "ts", "bad")
    return [(r.ts, r.bad) for r in parsed.orderBy("i").collect()]


def test_three_formats_same_day(spark):
    out = _ts(spark, ["2026-05-15 14:30:00", "15/05/2026 14:30:00", "1778803200"])
    assert {r[0].date() for r in out} == {dt.date(2026, 5, 15)}
    assert not any(r[1] for r in out)


def test_month_first_then_day_first(spark):
    out = _ts(spark, ["01/05/2026 10:00", "15/05/2026 14:30:00", "5/1/2026", "30/12/2026 1:05", "02/30/2026"])
    assert out[0][0] == dt.datetime(2026, 1, 5, 10, 0)
    assert out[1][0] == dt.datetime(2026, 5, 15, 14, 30)
    assert out[2][0] == dt.datetime(2026, 5, 1)
    # month 30 is no valid date -> day first: 30 December
    assert out[3][0] == dt.datetime(2026, 12, 30, 1, 5)
    # neither order is a valid date
    assert out[4] == (None, True)


def test_epoch_and_iso_variants(spark):
    out = _ts(spark, ["1761076800", "20250105", "2024-09-20T09:11:35", "2025-01-04 01:06", "  2025-02-08  "])
    assert out[0][0] == dt.datetime(2025, 10, 21, 20, 0)
    # eight digits are epoch seconds, not a date
    assert out[1][0] == dt.datetime(1970, 1, 1) + dt.timedelta(seconds=20250105)
    assert out[2][0] == dt.datetime(2024, 9, 20, 9, 11, 35)
    assert out[3][0] == dt.datetime(2025, 1, 4, 1, 6)
    assert out[4][0] == dt.datetime(2025, 2, 8)


def test_unparseable_and_empty(spark):
    out = _ts(spark, ["N/A", "2025-02-30", "31/31/2024", "2025-01-01 25:00:00", "2025-01-01 10:00:60", "", None, "   ", "2025-1-5"])
    assert [r[0] for r in out] == [None] * 9
    assert [r[1] for r in out] == [True, True, True, True, True, False, False, False, True]


@pytest.mark.parametrize(
    "text,amount,bad",
    [
        ("1500", Decimal("1500.00"), False),
        ("1,500.50", Decimal("1500.50"), False),
        ("XAF 5,000", Decimal("5000.00"), False),
        ("XAF 1,500", Decimal("1500.00"), False),
        ("12 500 FCFA", Decimal("12500.00"), False),
        ("-300", Decimal("-300.00"), False),
        ("12.345", Decimal("12.35"), False),
        (None, Decimal("0.00"), False),
        ("", Decimal("0.00"), False),
        ("FCFA", Decimal("0.00"), False),
        ("1-2", None, True),
        (".", None, True),
        ("-", None, True),
        ("12.500.00", None, True),
        ("12.", None, True),
    ],
)
def test_money(spark, text, amount, bad):
    df = spark.createDataFrame([(text,)], "t string")
    value, flag = parse_money(F.col("t"))
    row = df.select(value.alias("a"), flag.alias("b")).first()
    assert row.a == amount
    assert row.b is bad


def test_truthy_flag(spark):
    values = ["yes", "YES", "1", "True", "true", "no", "0", "False", "N", "y", "1.0", None, " yes"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    got = [r.f for r in df.select("i", truthy_flag(F.col("t")).alias("f")).orderBy("i").collect()]
    assert got == [1, 1, 1, 1, 1, 0, 0, 0, None, None, None, None, None]


def test_status_comparison(spark):
    df = spark.createDataFrame([(" Confirmed",), ("CONFIRMED",), ("Completed",), (None,)], "s string")
    got = [r.c for r in df.select(status_is(F.col("s"), "confirmed").alias("c")).collect()]
    assert got == [True, True, False, None]
