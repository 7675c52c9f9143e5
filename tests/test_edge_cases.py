"""Edge cases: ties, nulls and empty inputs on small hand-built frames."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from wayledger.operators.ordering import rank_within_groups, running_total_within_groups, with_previous_in_group
from wayledger.plans import deliveries

T = dt.datetime


def _bookings(spark):
    rows = [
        ("B1", "C1", T(2025, 1, 1, 10), Decimal("100.00")),
        ("B2", "C1", T(2025, 1, 1, 10), Decimal("50.00")),  # tie with B1
        ("B3", "C1", T(2025, 1, 3, 9), Decimal("10.00")),
        ("B4", "C1", None, Decimal("7.00")),  # undated
        ("B5", "C1", None, Decimal("3.00")),  # undated, ties with B4
        ("B6", "C2", T(2025, 2, 1), Decimal("1.00")),
        ("B7", None, T(2025, 2, 1), Decimal("2.00")),  # null group key
    ]
    return spark.createDataFrame(rows, "booking_id string, customer_id string, booked_ts timestamp_ntz, amount_xaf decimal(18,2)")


def test_running_total_ties_and_undated(spark):
    out = {r.booking_id: r.total for r in running_total_within_groups(
        _bookings(spark), "customer_id", "booked_ts", "amount_xaf", "total").collect()}
    assert out["B1"] == out["B2"] == Decimal("150.00")
    assert out["B3"] == Decimal("160.00")
    assert out["B4"] == out["B5"] == Decimal("170.00")
    assert out["B6"] == Decimal("1.00") and out["B7"] == Decimal("2.00")


def test_rank_newest_first_with_undated_first(spark):
    ranked = rank_within_groups(
        _bookings(spark), "customer_id", [F.col("booked_ts").desc_nulls_first(), F.col("booking_id")], "rank"
    )
    got = {r.booking_id: r.rank for r in ranked.collect()}
    assert [got[b] for b in ("B4", "B5", "B3", "B1", "B2")] == [1, 2, 3, 4, 5]
    assert got["B6"] == 1 and got["B7"] == 1


def test_previous_row_stays_inside_group(spark):
    prev = with_previous_in_group(
        _bookings(spark), "customer_id", [F.col("booked_ts").asc_nulls_last(), F.col("booking_id")], ["booked_ts"]
    )
    got = {r.booking_id: r.prev_booked_ts for r in prev.collect()}
    assert got["B1"] is None and got["B2"] == T(2025, 1, 1, 10) and got["B4"] == T(2025, 1, 3, 9)
    assert got["B6"] is None and got["B7"] is None


def test_enrich_with_null_and_unknown_keys(spark):
    clean = spark.createDataFrame(
        [("D1", None, "Nowhere", None), ("D2", "R1", "Akwa", "Akwa")],
        "delivery_id string, rider_id string, pickup_zone string, dropoff_zone string",
    )
    for c, t in [("requested_at", "timestamp_ntz"), ("distance_km", "double"), ("package_type", "string"),
                 ("raining", "int"), ("actual_minutes", "double"), ("predicted_minutes_v1", "double"),
                 ("model_version", "string")]:
        clean = clean.withColumn(c, F.lit(None).cast(t))
    riders = spark.createDataFrame([(1, "R1", None, "car", 5, "Akwa")],
                                   "line_no long, rider_id string, joined_on timestamp_ntz, vehicle string, experience_months int, home_zone string")
    zones = spark.createDataFrame([("Akwa", 1.0, 50.0, 1)], "zone string, congestion_index double, tarred_share_pct double, market_zone int")
    out = {r.delivery_id: r for r in deliveries.enrich_deliveries_from(clean, riders, zones).collect()}
    assert len(out) == 2
    assert out["D1"].vehicle is None and out["D1"].zone is None and out["D1"].market_zone_dropoff is None
    assert out["D2"].vehicle == "car" and out["D2"].market_zone == 1 and out["D2"].market_zone_dropoff == 1
